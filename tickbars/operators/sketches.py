"""Approximate and statistical summaries: quantiles, distinct counts, heavy hitters, outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions import floor_time


def approx_window_quantiles(ticks: DataFrame, size: str = "5 minutes", accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of price per symbol and window.

    ``percentile_approx`` keeps a mergeable sketch per group (relative rank
    error ``1 / accuracy``), combined map-side like any partial aggregate.
    """
    t = ticks.where(F.col("price").isNotNull())
    q = t.groupBy(F.window("event_time", size).alias("w"), "symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select(
        F.col("w.start").alias("window_start"), "symbol", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
    )


def approx_distinct_symbols(ticks: DataFrame, size: str = "1 minute", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbols quoting per minute, with exact tick counts."""
    d = ticks.groupBy(F.window("event_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.approx_count_distinct("symbol", rsd).cast("double").alias("est_symbols"),
    )
    return d.select(F.col("w.start").alias("window_start"), "ticks", "est_symbols")


def heavy_hitter_symbols(ticks: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``share`` of all ticks, with their tick counts.

    Counts per symbol are a partial aggregate (one small buffer per symbol and
    task), exact and as cheap as a sketch. The total is summed over that
    per-symbol table, so the ticks are read once.
    """
    counts = ticks.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    return counts.withColumn("_total", total).where(F.col("_n") >= F.lit(share) * F.col("_total")).select(
        "symbol", F.col("_n").cast("double").alias("est_ticks")
    )


def price_outliers(ticks: DataFrame, size_seconds: int = 300, z_threshold: float = 4.0, min_ticks: int = 10) -> DataFrame:
    """Ticks more than ``z_threshold`` sample deviations from their window mean.

    Each window's rows meet in one group, so the ticks are decoded once and no
    table of windows is sent to every task. A group holds one symbol's ticks of
    one window and spills to disk if it must.
    """
    t = ticks.where(F.col("price").isNotNull())
    window = Window.partitionBy("symbol", floor_time(F.col("event_time"), size_seconds))
    t = t.select(
        "partition", "offset", "symbol", "event_time", "price",
        F.avg("price").over(window).alias("window_mean"),
        F.stddev_samp("price").over(window).alias("window_stddev"),
        F.count(F.lit(1)).over(window).alias("_n"),
    ).where(F.col("_n") >= min_ticks)
    z = F.try_divide(F.col("price") - F.col("window_mean"), F.col("window_stddev"))  # null if all prices are equal
    return t.withColumn("z", z).where(F.abs("z") > z_threshold).drop("_n")
