"""Streaming stale-feed alerts from a small table of last quote times.

After each micro-batch the latest quote time of every symbol is stored, one
row a symbol. The next batch compares each of its ticks with the one before
it, and each symbol's first tick with the stored time. A tick older than the
stored time (delivered late) cannot reopen a gap that was already passed and is
ignored. With data in time order the alerts equal the batch feed_gaps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_writer(path: str, threshold_seconds: float = 300.0) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that logs the gaps each batch of ticks ends, under its batch_id."""
    last_path = f"{path.rstrip('/')}-last"

    def write(ticks: DataFrame, batch_id: int) -> None:
        spark = ticks.sparkSession
        times = ticks.where(F.col("symbol").isNotNull()).select("symbol", F.col("event_time").alias("gap_end")).distinct()
        # Two tables take turns: a retried batch finds what the batch before it stored.
        last = (spark.read.parquet(f"{last_path}/turn={(batch_id - 1) % 2}") if batch_id
                else spark.createDataFrame([], "symbol string, last timestamp"))
        new = times.join(last, "symbol", "left").where("last IS NULL OR gap_end > last")
        before = F.lag("gap_end").over(Window.partitionBy("symbol").orderBy("gap_end"))
        seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1_000_000.0)
        gaps = (new.withColumn("gap_start", F.coalesce(before, "last")).withColumn("gap_seconds", seconds)
                .where(F.col("gap_seconds") > threshold_seconds))
        gaps.select("symbol", "gap_start", "gap_end", "gap_seconds").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        latest = last.unionByName(times.withColumnRenamed("gap_end", "last")).groupBy("symbol").agg(F.max("last").alias("last"))
        latest.write.mode("overwrite").parquet(f"{last_path}/turn={batch_id % 2}")

    return write
