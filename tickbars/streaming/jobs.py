"""Streaming jobs over a tick stream, and runs of them over a landed topic.

Each ``start_*`` function takes a streaming DataFrame of topic messages and
starts one query with its own checkpoint and output folder. Each
``run_*(spark, folder)`` replays the landed ``tick_messages`` table in
``folder`` through that job with an ``availableNow`` trigger and returns the
job's result read back from its sink, as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.config import fresh_dir
from tickbars.functions import utc_date
from tickbars.operators import analytics, decode, serving
from tickbars.operators.analytics import mover_order
from tickbars.operators.ranking import global_position
from tickbars.operators.watchlist import listed_symbols, sized_broadcast
from tickbars.functions import normalized_symbol
from tickbars.sources import streams, tables
from tickbars.sources.schemas import SERVING_COLUMNS, TICK_COLUMNS
from tickbars.streaming import sinks
from tickbars.streaming.gaps import gap_writer


@dataclass
class Outputs:
    """Where a job keeps its data: result folder and checkpoint."""

    path: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Outputs":
        root = fresh_dir(spark, name)
        return cls(f"{root}/data", f"{root}/checkpoint")


def _stream_ticks(messages: DataFrame) -> DataFrame:
    return decode.analytic_ticks(messages)


# --- jobs -------------------------------------------------------------------------

def start_landing(messages: DataFrame, out: Outputs, available_now: bool = False) -> StreamingQuery:
    """Decode every message and land it, partitioned by UTC trade date, exactly once.

    No watermark: late messages land too. The file sink's commit log plus the
    checkpointed offsets make restarts resume with no gap and no duplicate.
    """
    ticks = decode.decode_ticks(messages).withColumn("trade_date", utc_date(F.col("event_time")))
    return sinks.start_append_table(ticks, out.path, out.checkpoint, ["trade_date"], "land_decoded_ticks", available_now)


def start_serving(messages: DataFrame, out: Outputs, lateness: str = "1 minute",
                  available_now: bool = False) -> StreamingQuery:
    """Rolling 30 s / 10 s bars in update mode, appended per batch to the serving log.

    Each batch's changed bars are written with its batch_id; a retried batch
    overwrites its own folder, so the log never holds one batch_id twice.
    """
    bars = analytics.rolling_metrics(_stream_ticks(messages), watermark=lateness)
    return sinks.start_revision_log(bars, out.path, out.checkpoint, "update", serving.serving_rows,
                                    "rolling_metrics_serving", available_now)


def start_bar_messages(messages: DataFrame, out: Outputs, send: Callable[[DataFrame], None] | None = None,
                       lateness: str = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Send the 30-second bars that each batch changes to a result topic, keyed by symbol.

    Each batch's messages are logged under its batch_id first. ``send`` then writes their
    ``key``/``value`` rows, for instance with ``streams.publish_batch``; without it, others read the log.
    A batch that is retried after a failure is sent again; the last message of a bar counts.
    """
    bars = analytics.rolling_metrics(_stream_ticks(messages), watermark=lateness)
    log = sinks.revision_log_writer(out.path)

    def write(rows: DataFrame, batch_id: int) -> None:
        log(rows, batch_id)
        if send is not None:
            send(rows.sparkSession.read.parquet(f"{out.path}/batch_id={batch_id}").select("key", "value"))

    return sinks.start_batches(serving.bar_messages(bars), out.checkpoint, write, "update", "bar_messages", available_now)


def start_update(bars: DataFrame, out: Outputs, name: str, available_now: bool = False) -> StreamingQuery:
    return sinks.start_revision_log(bars, out.path, out.checkpoint, "update", None, name, available_now)


def start_movers_complete(messages: DataFrame, out: Outputs, available_now: bool = False) -> StreamingQuery:
    """Top movers in complete mode, re-ranked over the whole table in every batch."""
    bars = analytics.mover_bars(_stream_ticks(messages), watermark=None)
    staging = out.checkpoint.rstrip("/")

    def staged(df: DataFrame, step: str) -> DataFrame:
        # Batches run one at a time, so one staging table is overwritten each batch.
        df.write.mode("overwrite").parquet(f"{staging}-{step}")
        return df.sparkSession.read.parquet(f"{staging}-{step}")

    def rank(bars: DataFrame) -> DataFrame:
        # Sorting reads its input twice, which would update the whole state twice.
        return global_position(staged(bars, "bars"), mover_order(), materialize=lambda df: staged(df, "ranking"))

    ranked = sinks.version_writer(out.path, rank)
    return sinks.start_batches(bars, out.checkpoint, ranked, "complete", "top_movers", available_now)


def start_spikes_append(messages: DataFrame, out: Outputs, lateness: str = "1 minute",
                        available_now: bool = False) -> StreamingQuery:
    """Spike alerts, each emitted once when the watermark closes its minute."""
    spikes = analytics.price_spikes(_stream_ticks(messages), watermark=lateness)
    return sinks.start_append_table(spikes, out.path, out.checkpoint, None, "price_spikes", available_now)


def start_watchlist_ticks(messages: DataFrame, watchlist: DataFrame, out: Outputs, list_name: str = "core",
                          available_now: bool = False) -> StreamingQuery:
    """Stream-static semi join of the tick stream with one watchlist."""
    listed = sized_broadcast(listed_symbols(watchlist, list_name))
    t = decode.decode_ticks(messages).withColumn("_norm", normalized_symbol(F.col("symbol")))
    t = t.join(listed, "_norm", "left_semi").select("partition", "offset", "symbol", "event_time", "price", "percent_change")
    return sinks.start_append_table(t, out.path, out.checkpoint, None, "watchlist_ticks", available_now)


def start_dedupe(messages: DataFrame, out: Outputs, horizon_minutes: int = 10,
                 available_now: bool = False) -> StreamingQuery:
    """Drop retried deliveries (same key and value bytes) within ``horizon_minutes`` of broker time.

    A message that arrives late but was never seen is kept. Digests are
    stored for a little longer than the horizon, then dropped.
    """
    m = messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
    t = decode.decode_ticks(m, envelope=True).select(
        F.sha2(F.to_json(F.struct("key", "value")), 256).alias("digest"), "broker_time",
        F.col("key").cast("string").alias("key_text"), F.col("value").cast("string").alias("raw"),
        "symbol", "event_time", "price",
    )
    return sinks.start_first_copies(t, out.path, out.checkpoint, "digest", "broker_time", horizon_minutes,
                                    name="dedupe", available_now=available_now)


def deduped(spark: SparkSession, path: str) -> DataFrame:
    """The messages kept by :func:`start_dedupe`."""
    return sinks.read_log(spark, path).select("key_text", "raw", "symbol", "event_time", "price")


@dataclass
class Pipeline:
    """Several queries over one source, awaited and stopped together."""

    spark: SparkSession
    queries: dict[str, StreamingQuery] = field(default_factory=dict)

    def await_all(self) -> None:
        """Wait until every query ends; on the first failure stop the rest and raise it."""
        try:
            while active := [q for q in self.queries.values() if q.isActive]:
                self._raise_failure()
                active[0].awaitTermination(1)
            self._raise_failure()
        except BaseException:
            self.stop()
            raise

    def _raise_failure(self) -> None:
        for q in self.queries.values():
            if not q.isActive and q.exception() is not None:
                raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")

    def stop(self) -> None:
        for q in self.queries.values():
            if q.isActive:
                q.stop()


def start_analytics(messages: DataFrame, root: dict[str, Outputs], available_now: bool = False) -> Pipeline:
    """The full analytics job: moving averages, spikes, serving metrics and movers.

    One source definition feeds four queries, each with its own sink and
    checkpoint. Moving averages use update mode with 2 minutes of lateness,
    so their state is released once a window can no longer change.
    """
    ticks = _stream_ticks(messages)
    p = Pipeline(messages.sparkSession)
    p.queries["moving_averages"] = start_update(
        analytics.moving_averages(ticks, watermark="2 minutes"), root["moving_averages"], "moving_averages", available_now)
    p.queries["price_spikes"] = start_spikes_append(messages, root["price_spikes"], available_now=available_now)
    p.queries["rolling_metrics_serving"] = start_serving(messages, root["rolling_metrics_serving"], available_now=available_now)
    p.queries["top_movers"] = start_movers_complete(messages, root["top_movers"], available_now=available_now)
    return p


# --- runs over a landed topic ---------------------------------------------------------

def landed_topic(spark: SparkSession, folder: str, batch_bytes: int = 8 << 30) -> DataFrame:
    """The landed ``tick_messages`` table of ``folder``, one file or many, read as a stream.

    A micro-batch takes files of about ``batch_bytes`` together, so replaying a
    long history needs no more memory than a live stream.
    """
    # As a pattern, the name matches a single file as well as a folder of part files.
    path = tables.table_path(folder, "{tick_messages}")
    return streams.file_tick_stream(spark, path, max_bytes_per_trigger=batch_bytes)


def _finish(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def run_simple_aggregation(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-second tumbling summary, update mode, 1-minute lateness: last revision per bar."""
    out = Outputs.fresh(spark, "simple_aggregation")
    bars = analytics.simple_summary(_stream_ticks(landed_topic(spark, folder)), watermark="1 minute")
    _finish(start_update(bars, out, "simple_aggregation", available_now=True))
    log = sinks.read_log(spark, out.path)
    return sinks.latest_revisions(log, ["symbol", "window_start"]).drop("batch_id")


def run_bar_messages(spark: SparkSession, folder: str, send: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """The last message of each 30-second bar that the stream sent."""
    out = Outputs.fresh(spark, "bar_messages")
    _finish(start_bar_messages(landed_topic(spark, folder), out, send, available_now=True))
    return sinks.latest_revisions(sinks.read_log(spark, out.path), ["symbol", "period_start"]).drop("batch_id")


def run_stream_spikes_append(spark: SparkSession, folder: str) -> DataFrame:
    out = Outputs.fresh(spark, "stream_spikes_append")
    _finish(start_spikes_append(landed_topic(spark, folder), out, available_now=True))
    return spark.read.parquet(out.path)


def _run_update(spark: SparkSession, folder: str, name: str, build, key: list[str]) -> DataFrame:
    out = Outputs.fresh(spark, name)
    bars = build(_stream_ticks(landed_topic(spark, folder)))
    _finish(start_update(bars, out, name, available_now=True))
    return sinks.latest_revisions(sinks.read_log(spark, out.path), key).drop("batch_id")


def run_stream_metrics_update(spark: SparkSession, folder: str) -> DataFrame:
    return _run_update(spark, folder, "stream_metrics_update",
                       lambda t: analytics.rolling_metrics(t, watermark="1 minute"), ["symbol", "period_start"])


def run_stream_moving_averages_update(spark: SparkSession, folder: str) -> DataFrame:
    return _run_update(spark, folder, "stream_moving_averages_update",
                       lambda t: analytics.moving_averages(t, watermark="2 minutes"), ["symbol", "window_start"])


def run_stream_movers_complete(spark: SparkSession, folder: str) -> DataFrame:
    out = Outputs.fresh(spark, "stream_movers_complete")
    _finish(start_movers_complete(landed_topic(spark, folder), out, available_now=True))
    return sinks.latest_version(sinks.read_log(spark, out.path)).drop("batch_id")


def run_stream_watchlist_ticks(spark: SparkSession, folder: str, list_name: str = "core") -> DataFrame:
    out = Outputs.fresh(spark, "stream_watchlist_ticks")
    _finish(start_watchlist_ticks(landed_topic(spark, folder), tables.watchlist(spark, folder), out, list_name, True))
    return spark.read.parquet(out.path)


def run_stream_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    out = Outputs.fresh(spark, "stream_dedupe")
    _finish(start_dedupe(landed_topic(spark, folder), out, available_now=True))
    return deduped(spark, out.path)


def start_feed_gaps(messages: DataFrame, out: Outputs, threshold_seconds: float = 300.0,
                    available_now: bool = False) -> StreamingQuery:
    """Stale-feed alerts from the tick stream, logged per batch."""
    ticks = decode.decode_ticks(messages).select("symbol", "event_time")
    return sinks.start_batches(ticks, out.checkpoint, gap_writer(out.path, threshold_seconds), "append", "feed_gaps", available_now)


def run_stream_feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    out = Outputs.fresh(spark, "stream_feed_gaps")
    _finish(start_feed_gaps(landed_topic(spark, folder), out, available_now=True))
    return sinks.read_log(spark, out.path).drop("batch_id")


def run_land_decoded_ticks(spark: SparkSession, folder: str) -> DataFrame:
    out = Outputs.fresh(spark, "land_decoded_ticks")
    _finish(start_landing(landed_topic(spark, folder), out, available_now=True))
    return spark.read.parquet(out.path).select(*TICK_COLUMNS, "trade_date")


def serving_current(spark: SparkSession, path: str) -> DataFrame:
    """Current view of a serving log written by :func:`start_serving`."""
    return serving.current_view(sinks.read_log(spark, path), with_revisions=False).select(*SERVING_COLUMNS)


def run_rolling_metrics_serving(spark: SparkSession, folder: str) -> DataFrame:
    out = Outputs.fresh(spark, "rolling_metrics_serving")
    _finish(start_serving(landed_topic(spark, folder), out, available_now=True))
    return serving_current(spark, out.path)


def run_streaming_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four-query analytics job; report the rows each sink holds at the end."""
    names = ["moving_averages", "price_spikes", "rolling_metrics_serving", "top_movers"]
    outs = {n: Outputs.fresh(spark, f"analytics-{n}") for n in names}
    p = start_analytics(landed_topic(spark, folder), outs, available_now=True)
    p.await_all()
    results = {
        "moving_averages": sinks.latest_revisions(sinks.read_log(spark, outs["moving_averages"].path), ["symbol", "window_start"]),
        "price_spikes": spark.read.parquet(outs["price_spikes"].path),
        "rolling_metrics_serving": serving_current(spark, outs["rolling_metrics_serving"].path),
        "top_movers": sinks.latest_version(sinks.read_log(spark, outs["top_movers"].path)),
    }
    parts = [df.groupBy().count().select(F.lit(n).alias("sink"), F.col("count").alias("rows")) for n, df in results.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
