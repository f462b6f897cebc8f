"""Alerts on what does not happen: symbols without ticks, quotes that never come back, ticks that come too late."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.operators.decode import analytic_ticks
from tickbars.operators.quotes import validated_replies
from tickbars.streaming import sinks

#: How far messages may arrive out of order.
DISORDER = "30 seconds"


def start_silence_alerts(messages: DataFrame, path: str, checkpoint: str, silence_seconds: int = 300,
                         available_now: bool = False) -> StreamingQuery:
    """Alert once a symbol has had no tick for ``silence_seconds``, while it is still silent.

    Ticks of a symbol form a session until they pause that long. The watermark, moved by
    the ticks of all symbols, ends the session; that raises the alert and drops the symbol's state.
    """
    ticks = analytic_ticks(messages, broker_time=True).select("symbol", "broker_time").withWatermark("broker_time", DISORDER)
    sessions = ticks.groupBy(F.session_window("broker_time", f"{silence_seconds} seconds"), "symbol").agg(F.max("broker_time").alias("last_seen"))
    alerts = sessions.select("symbol", "last_seen", (F.col("last_seen") + F.expr(f"INTERVAL {silence_seconds} SECONDS")).alias("silent_at"))
    return sinks.start_append_table(alerts, path, checkpoint, None, "silent_symbols", available_now)


def sent_quotes(replies: DataFrame) -> DataFrame:
    """The quotes that a stream of vendor replies publishes: ``request_id, symbol, fetched_at``."""
    return validated_replies(replies).where("reason IS NULL").select("request_id", "symbol", "fetched_at")


def start_unconfirmed_quotes(sent: DataFrame, returned: DataFrame, path: str, checkpoint: str, within_seconds: int = 60,
                             available_now: bool = False) -> StreamingQuery:
    """Report once each sent quote that does not return within ``within_seconds``.

    ``sent`` and ``returned (request_id, returned_at)`` are streams. Both watermarks bound the
    state: a quote is let go when it is reported, and a return when no quote can need it.
    """
    quotes = sent.withWatermark("fetched_at", DISORDER).dropDuplicates(["request_id", "symbol", "fetched_at"])
    back = returned.select(F.col("request_id").alias("returned_id"), "returned_at").withWatermark("returned_at", DISORDER)
    in_time = F.expr(f"request_id = returned_id AND returned_at >= fetched_at AND returned_at <= fetched_at + INTERVAL {within_seconds} SECONDS")
    open_quotes = quotes.join(back, in_time, "left_outer").where("returned_id IS NULL").select("request_id", "symbol", "fetched_at")
    return sinks.start_append_table(open_quotes, path, checkpoint, None, "unconfirmed_quotes", available_now)


LATE_SCHEMA = ("analytic string, output_mode string, batch_id long, watermark timestamp, input_rows long, dropped_rows long")


def late_data(spark: SparkSession, queries: Iterable[tuple[StreamingQuery, str]]) -> DataFrame:
    """What running queries, each given with its output mode, dropped as too late in their recent micro-batches.

    ``dropped_rows`` is what Spark itself reports: rows behind the watermark as they reach the
    state, where ticks of one symbol and window may already be combined. Complete mode drops none.
    Spark keeps as many batches as ``spark.sql.streaming.numRecentProgressUpdates`` says.
    """
    rows = []
    for query, mode in queries:
        for p in map(lambda progress: progress if isinstance(progress, dict) else progress.jsonValue, query.recentProgress):
            dropped = sum(state["numRowsDroppedByWatermark"] for state in p["stateOperators"])
            rows.append((query.name, mode, p["batchId"], p.get("eventTime", {}).get("watermark"), p["numInputRows"], dropped))
    table = spark.createDataFrame(rows, LATE_SCHEMA.replace("timestamp", "string"))
    return table.withColumn("watermark", F.to_timestamp("watermark")).dropDuplicates(["analytic", "batch_id", "watermark", "input_rows"])
