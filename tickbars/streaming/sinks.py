"""Idempotent streaming sinks built on ``foreachBatch`` and the file sink.

Every sink has its own checkpoint and its own output folder; a micro-batch
that is retried after a failure carries the same ``batch_id`` and the same
rows, so writing ``<path>/batch_id=<id>`` with overwrite makes the retry a
no-op instead of a duplicate. Batch ids start anew with a new checkpoint, so a
new checkpoint is refused where batches already exist.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickbars.sources.versions import VersionedTable


def _exists(spark: SparkSession, pattern: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    return found is not None and len(found) > 0


def _refuse_new_checkpoint(spark: SparkSession, path: str, checkpoint: str) -> None:
    if _exists(spark, f"{path}/batch_id=*") and not _exists(spark, f"{checkpoint}/offsets/*"):
        raise ValueError(f"{path} holds batches of another checkpoint than {checkpoint}; a new one would overwrite them")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def revision_log_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function appending each batch's rows under its batch_id.

    Used with update output mode it keeps every revision of every window; the
    current state is the highest batch_id per key (see :func:`latest_revisions`).
    """
    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df) if transform else df
        _write_batch(out, path, batch_id)

    return write


def version_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function that keeps the last two versions of a whole table.

    Versions take turns in two folders, so the newest complete one stays
    readable while the next is written. See :func:`latest_version`.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df) if transform else df
        out.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/turn={batch_id % 2}")

    return write


def start_batches(df: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], mode: str = "append",
                  name: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``write(rows, batch_id)``."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.foreachBatch(write).start()


def start_revision_log(df: DataFrame, path: str, checkpoint: str, mode: str = "update",
                       transform: Callable[[DataFrame], DataFrame] | None = None, name: str | None = None,
                       available_now: bool = False) -> StreamingQuery:
    _refuse_new_checkpoint(df.sparkSession, path, checkpoint)
    return start_batches(df, checkpoint, revision_log_writer(path, transform), mode, name, available_now)


def start_append_table(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                       name: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Append output to a Parquet table; the file sink's log makes it exactly-once."""
    w = df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(path)


def start_first_copies(df: DataFrame, path: str, checkpoint: str, digest: str, time: str, horizon_minutes: int,
                       disorder_minutes: int = 60, name: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Log only the first row of each ``digest``; rows seen first however late are kept.

    The digests of each batch are stored beside the log, in groups of one horizon
    of ``time`` each. A batch reads the groups from one horizon before its earliest row on. Groups older than
    the newest row by more than the horizon and ``disorder_minutes`` are dropped, so the
    state stays small; only copies that come more out of order than that are kept twice.
    """
    _refuse_new_checkpoint(df.sparkSession, path, checkpoint)
    length = horizon_minutes * 60
    kept = 2 + -(-disorder_minutes // horizon_minutes)
    schema = T.StructType([df.schema[digest], df.schema[time]])
    seen = VersionedTable(df.sparkSession, f"{path.rstrip('/')}-seen", schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        state = seen.state()
        if state["marks"].get("batches", -1) >= batch_id:
            return  # broke off after its last step
        group = F.floor(F.unix_seconds(time) / length)
        oldest, newest = batch.agg(F.min(group), F.max(group)).first()
        if newest is None:
            return
        groups = set(state["parts"].values())
        newest = max([newest, *map(int, groups)])
        earlier = seen.read([g for g in groups if int(g) >= oldest - 1]).select(digest)
        first = batch.dropDuplicates([digest]).join(earlier, digest, "left_anti")
        _write_batch(first, path, batch_id)
        logged = batch.sparkSession.read.parquet(f"{path}/batch_id={batch_id}").select(digest, time, group.alias("_group"))
        seen.append(logged.where(F.col("_group") > newest - kept), "batches", batch_id, "_group", lambda g: int(g) <= newest - kept)

    return start_batches(df, checkpoint, write, "append", name, available_now)


def read_log(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a revision log written by :func:`revision_log_writer` (``batch_id`` column included)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest_revisions(log: DataFrame, key: list[str]) -> DataFrame:
    """Last revision per key: the row of the highest batch_id (NULL keys group together).

    The highest batch per key is a hash aggregate joined back null-safely, so
    a key revised in many batches is combined map-side.
    """
    latest = log.groupBy(*key).agg(F.max("batch_id").alias("_latest")).select(
        *[F.col(c).alias(f"_k_{c}") for c in key], "_latest"
    )
    same = F.col("batch_id") == F.col("_latest")
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    return log.join(latest, same).select(*log.columns).dropDuplicates(key)


def latest_version(log: DataFrame) -> DataFrame:
    """The newest whole-table version of a complete-mode log."""
    top = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == F.lit(top)).drop("turn")
