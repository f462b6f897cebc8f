"""Total-order positions without funnelling rows through one task.

``row_number()`` over a window with no partition moves every row to a single
task. Here the rows are range-partitioned by the sort (balanced by sampling,
so a hot key spreads over several partitions), each row gets its index
inside its partition, and a table with one row per partition turns those
into global offsets. That table has exactly as many rows as the sort has
partitions, which is the only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.config import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id(): partition id << 33 | row index


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: the server's checkpoint settings apply
        return
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/tickbars-rdd")


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order`` (a total order).

    The sorted, id-tagged rows are materialised once so both uses see the
    same ids: by default with ``DataFrame.checkpoint``; ``materialize`` can
    instead write and re-read a table (a long-running stream overwrites one
    staging folder rather than leaving a checkpoint per batch).
    """
    mid = F.monotonically_increasing_id()
    indexed = df.orderBy(*order).withColumn("_mid", mid)
    if materialize is None:
        ensure_checkpoint_dir(df.sparkSession)
        # Cut lineage so the ids are computed exactly once, even on task retry.
        indexed = indexed.checkpoint(eager=True)
    else:
        indexed = materialize(indexed)
    indexed = indexed.select(
        *df.columns,
        F.shiftright("_mid", _LOCAL_BITS).alias("_pid"),
        (F.col("_mid") - F.shiftleft(F.shiftright("_mid", _LOCAL_BITS), _LOCAL_BITS)).alias("_local"),
    )
    sizes = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        indexed.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )
