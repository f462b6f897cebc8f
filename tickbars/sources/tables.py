"""Batch readers for landed tables kept as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.sources.schemas import (
    MESSAGE_SCHEMA,
    SERVING_SCHEMA,
    VENDOR_RESPONSE_SCHEMA,
    WATCHLIST_SCHEMA,
)

_SCHEMAS = {
    "tick_messages": MESSAGE_SCHEMA,
    "vendor_responses": VENDOR_RESPONSE_SCHEMA,
    "stock_aggregates": SERVING_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    A declared schema skips footer inference and keeps column pruning and
    filter push-down at the scan. See :func:`spread` for small inputs.
    """
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return spread(reader.parquet(table_path(folder, name)))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer splits than the cluster has cores.

    A file with one row group is one task, and JSON decoding is CPU-bound, so
    a few-split input would decode on a single core. Large inputs already
    have thousands of splits and pass through untouched.
    """
    try:
        want = df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:  # e.g. a Spark Connect session, which exposes neither
        return df
    return df.repartition(want) if have < want else df


def tick_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tick_messages")


def vendor_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vendor_responses")


def stock_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_aggregates")


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watchlist")


def decoded_ticks(spark: SparkSession, path: str, start_date: str | None = None,
                  end_date: str | None = None) -> DataFrame:
    """Ticks landed by the landing job, partitioned by ``trade_date``.

    Date bounds (inclusive, ``YYYY-MM-DD``) prune whole partitions at the
    scan, and reports read typed columns instead of re-parsing JSON.
    """
    from pyspark.sql import functions as F

    df = spark.read.parquet(path)
    if start_date:
        df = df.where(F.col("trade_date") >= F.lit(start_date).cast("date"))
    if end_date:
        df = df.where(F.col("trade_date") <= F.lit(end_date).cast("date"))
    return df
