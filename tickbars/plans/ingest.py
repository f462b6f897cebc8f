"""The quote ingestion job: validate landed replies and publish new quotes once.

A ledger table of published request ids makes reruns publish only what is
new. Kafka gives no transaction across two runs, so a crash between the send
and the ledger write can repeat that one run's messages; downstream,
``dedupe_ticks`` and ``stream_dedupe`` absorb such retries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tickbars.config import fresh_dir
from tickbars.operators.decode import analytic_ticks, repaired_messages
from tickbars.operators.quotes import message_key, quote_messages, validated_replies
from tickbars.operators.recovery import lost_quotes
from tickbars.sources import streams, tables
from tickbars.sources.versions import VersionedTable

LEDGER_SCHEMA = T.StructType([T.StructField("request_id", T.LongType())])


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # First run: nothing published yet.
        return spark.createDataFrame([], LEDGER_SCHEMA)


def unpublished(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Messages whose id, which is all columns of the ledger, the ledger does not hold."""
    return messages.join(ledger, ledger.columns, "left_anti")


def publish_new_quotes(
    spark: SparkSession,
    folder: str,
    ledger_path: str,
    send: Callable[[DataFrame], None] | None = None,
    servers: str | None = None,
    topic: str | None = None,
    source: str = "quotes_api",
) -> int:
    """Publish the kept quotes of ``folder`` not yet in the ledger; return how many.

    ``send`` writes a DataFrame of ``key``/``value`` rows; by default it is
    the Kafka batch writer for ``servers`` and ``topic``.
    """
    if send is None:
        if not (servers and topic):
            raise ValueError("give either send or servers and topic")
        def send(df: DataFrame) -> None:
            streams.publish_batch(df, servers, topic)
    todo = unpublished(quote_messages(tables.vendor_responses(spark, folder), source), read_ledger(spark, ledger_path))
    # Materialise once so the messages sent and the ids recorded are the same rows.
    from tickbars.operators.ranking import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    todo = todo.checkpoint(eager=True)
    send(todo)
    todo.select("request_id").write.mode("append").parquet(ledger_path)
    return todo.count()


OUTBOX_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])


def outbox(spark: SparkSession, path: str) -> VersionedTable:
    """Messages on their way to a topic. A message and its request id are stored in one step, so none is posted twice or lost."""
    return VersionedTable(spark, path, OUTBOX_SCHEMA)


def post(messages: DataFrame, box: VersionedTable, ids: tuple[str, ...] = ("request_id",)) -> None:
    """Post the messages whose ``ids`` the outbox does not hold yet."""
    box.append(unpublished(messages, box.read().select(*ids)))


def relay(box: VersionedTable, send: Callable[[DataFrame], None], after: int = 0) -> int:
    """Send what was posted after version ``after``; returns the version to go on from.

    Store the returned version only after this call: a relay that breaks off sends its messages again.
    """
    version = box.state()["version"]
    if version > after:
        send(box.read(after=after).select("key", "value"))
    return version


def quote_ingest(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Post the kept quotes of ``folder`` to the outbox at ``path`` (a new one by default), each request once; returns the outbox."""
    box = outbox(spark, path or fresh_dir(spark, "quote_ingest"))
    post(quote_messages(tables.vendor_responses(spark, folder)), box)
    return box.read()


def lost_quote_recovery(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Quotes that never reached the tick feed; they are posted to the outbox at ``path`` for sending again, each request once."""
    replies = tables.vendor_responses(spark, folder)
    kept = validated_replies(replies).where("reason IS NULL").select("request_id", "symbol", "fetched_at", F.col("c").alias("current_price"))
    root = fresh_dir(spark, "lost_quotes")
    lost_quotes(kept, analytic_ticks(tables.tick_messages(spark, folder))).write.parquet(f"{root}/lost")
    lost = spark.read.parquet(f"{root}/lost")
    post(quote_messages(replies).join(lost.select("request_id"), "request_id", "left_semi"), outbox(spark, path or f"{root}/outbox"))
    return lost


REPAIRED_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                                T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])
QUARANTINE_SCHEMA = T.StructType([*REPAIRED_SCHEMA.fields[:2], *(T.StructField(n, T.StringType()) for n in ("key_text", "raw", "reason"))])


def quarantine_repair(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Repair faulty tick messages where possible, and say which could be.

    Repaired ones are posted to ``outbox`` under ``path`` for the tick topic, keyed by symbol;
    the others are kept as they came in ``quarantine`` beside it. A rerun adds neither again.
    """
    tried, path = fresh_dir(spark, "quarantine_repair"), path or fresh_dir(spark, "repaired")
    repaired_messages(tables.tick_messages(spark, folder)).write.parquet(tried)
    rows = spark.read.parquet(tried)
    single = rows.dropDuplicates(["partition", "offset"])
    post(single.where("repaired").withColumn("key", message_key(F.col("symbol"))),
         VersionedTable(spark, f"{path}/outbox", REPAIRED_SCHEMA), ("partition", "offset"))
    post(single.where("NOT repaired"), VersionedTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA), ("partition", "offset"))
    return rows.select("partition", "offset", "repaired", "symbol", "price", "event_time")
