"""Tick-by-tick operators: returns, gaps, runs, sessions, EWMA, as-of snapshots.

They need each tick's predecessor inside its symbol. A window partitioned
by symbol alone would put a hot symbol - possibly a third of the feed - in
one task. Instead each symbol's ordered ticks are cut into contiguous
*segments*: by default the partitions of a range repartitioning on
(symbol, time, offset, partition), whose boundaries Spark picks by sampling
so every segment holds about the same number of rows however hot a symbol
is; optionally fixed time buckets. Window functions run per (symbol,
segment), and a small table with one row per (symbol, segment) carries the
last tick, or a running count, across segment borders.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbars.functions import floor_time, percent_change, seconds_between
from tickbars.operators.bars import merge_panes, pane_summaries
from tickbars.operators.decode import ANALYTIC_TICKS_SQL
from tickbars.operators.ranking import ensure_checkpoint_dir

ORDER = ("event_time", "offset", "partition")
SEGMENT = "_segment"


def _segment_count(spark: SparkSession) -> int:
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)


def segmented(df: DataFrame, keys: list[str], order: tuple[str, ...] = ORDER,
              bucket_seconds: int | None = None) -> DataFrame:
    """Add ``_segment``: a number that grows along ``order`` within each key.

    With ``bucket_seconds`` it is the time bucket of ``order[0]``. Otherwise
    the rows are range-partitioned on ``keys + order`` and the segment is the
    partition index; the result is checkpointed so every later use sees the
    same boundaries.
    """
    if SEGMENT in df.columns:
        return df
    if bucket_seconds:
        return df.withColumn(SEGMENT, F.unix_micros(floor_time(F.col(order[0]), bucket_seconds)))
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(_segment_count(spark), *keys, *order)
    return ranged.withColumn(SEGMENT, F.spark_partition_id().cast("long")).checkpoint(eager=True)


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def with_previous(df: DataFrame, cols: list[str], key: str | list[str] = "symbol", order: tuple[str, ...] = ORDER,
                  bucket_seconds: int | None = None, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the previous row of the key.

    Rows are ordered by ``order``; the first row of a key gets NULL.
    """
    keys = _keys(key)
    b = segmented(df, keys, order, bucket_seconds)
    base = b.columns
    w = Window.partitionBy(*keys, SEGMENT).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    b = b.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols],
        *[F.last(c).over(whole).alias(f"_tail_{c}") for c in cols],
    )
    tails = b.where(F.col("_rn") == 1).select(*keys, SEGMENT, *[f"_tail_{c}" for c in cols])
    across = Window.partitionBy(*keys).orderBy(SEGMENT)
    carry = tails.select(*keys, SEGMENT, *[F.lag(f"_tail_{c}").over(across).alias(f"_carry_{c}") for c in cols])
    out = b.join(carry, [*keys, SEGMENT], "left")
    first = F.col("_rn") == 1
    return out.select(
        *base,
        *[F.when(first, F.col(f"_carry_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}") for c in cols],
    )


def with_running_count(df: DataFrame, flag: str, name: str, key: str | list[str] = "symbol",
                       order: tuple[str, ...] = ORDER, bucket_seconds: int | None = None) -> DataFrame:
    """Add ``name``: how many rows of the key up to this one have ``flag`` true."""
    keys = _keys(key)
    b = segmented(df, keys, order, bucket_seconds)
    base = b.columns
    one = F.col(flag).cast("long")
    w = Window.partitionBy(*keys, SEGMENT).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_local", F.sum(one).over(w))
    totals = b.groupBy(*keys, SEGMENT).agg(F.sum(one).alias("_total"))
    before = Window.partitionBy(*keys).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, SEGMENT, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    return b.join(offsets, [*keys, SEGMENT]).select(*base, (F.col("_before") + F.col("_local")).alias(name))


def priced(ticks: DataFrame) -> DataFrame:
    return ticks.where(F.col("price").isNotNull())


def tick_returns(ticks: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Each priced tick with the previous priced tick of its symbol.

    ``return_pct`` is ``(price - prev_price) / prev_price * 100`` (NULL for the
    first tick or a zero previous price); ``gap_seconds`` is the time since it.
    """
    t = priced(ticks).select("partition", "offset", "symbol", "event_time", "price")
    t = with_previous(t, ["price", "event_time"], bucket_seconds=bucket_seconds)
    return t.select(
        "partition", "offset", "symbol", "event_time", "price", "prev_price",
        F.col("prev_event_time").alias("prev_time"),
        percent_change(F.col("prev_price"), F.col("price")).alias("return_pct"),
        seconds_between(F.col("prev_event_time"), F.col("event_time")).alias("gap_seconds"),
    )


def feed_gaps(ticks: DataFrame, threshold_seconds: float = 300.0, bucket_seconds: int | None = None) -> DataFrame:
    """Stale-feed alerts: consecutive ticks of a symbol further apart than the threshold."""
    t = ticks.select("partition", "offset", "symbol", "event_time")
    t = with_previous(t, ["event_time"], bucket_seconds=bucket_seconds)
    gap = seconds_between(F.col("prev_event_time"), F.col("event_time"))
    return t.where(gap > threshold_seconds).select(
        "symbol",
        F.col("prev_event_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def frozen_prices(ticks: DataFrame, min_ticks: int = 10, bucket_seconds: int | None = None) -> DataFrame:
    """Runs of at least ``min_ticks`` consecutive priced ticks with one price."""
    t = priced(ticks).select("partition", "offset", "symbol", "event_time", "price")
    t = with_previous(t, ["price"], bucket_seconds=bucket_seconds)
    t = t.withColumn("_starts", F.col("prev_price").isNull() | (F.col("price") != F.col("prev_price")))
    t = with_running_count(t, "_starts", "_run", bucket_seconds=bucket_seconds)
    runs = t.groupBy("symbol", "_run").agg(
        F.min("event_time").alias("run_start"),
        F.max("event_time").alias("run_end"),
        F.count(F.lit(1)).alias("ticks"),
        F.min("price").alias("price"),
    )
    return runs.where(F.col("ticks") >= min_ticks).select("symbol", "run_start", "run_end", "ticks", "price")


def session_windows(ticks: DataFrame, gap_seconds: float = 300.0, bucket_seconds: int | None = None) -> DataFrame:
    """Activity sessions: runs of a symbol's ticks with no gap above ``gap_seconds``."""
    t = ticks.select("partition", "offset", "symbol", "event_time", "price")
    t = with_previous(t, ["event_time"], bucket_seconds=bucket_seconds)
    t = t.withColumn(
        "_starts",
        F.col("prev_event_time").isNull() | (seconds_between(F.col("prev_event_time"), F.col("event_time")) > gap_seconds),
    )
    t = with_running_count(t, "_starts", "_session", bucket_seconds=bucket_seconds)
    # Merge one-minute pane states per session: hash aggregates, no sort.
    s = merge_panes(pane_summaries(t, 60, ["symbol", "_session"]), ["symbol", "_session"])
    return s.select(
        "symbol",
        F.col("first_time").alias("session_start"),
        F.col("last_time").alias("session_end"),
        F.col("tick_count").alias("ticks"),
        F.col("priced_count").alias("priced"),
        "open", "close",
    )


def realized_volatility(ticks: DataFrame, size_seconds: int = 300, bucket_seconds: int | None = None) -> DataFrame:
    """Realized volatility per symbol and tumbling window from log returns.

    Returns are ``ln(p2 / p1)`` between consecutive ticks (price above 0) of a
    symbol inside the same window; the predecessor comes from the segmented
    scan keyed by (symbol, window), so a hot window is split too.
    """
    t = ticks.where(F.col("price") > 0).select("partition", "offset", "symbol", "event_time", "price").withColumn(
        "window_start", floor_time(F.col("event_time"), size_seconds))
    t = with_previous(t, ["price"], key=["symbol", "window_start"], bucket_seconds=bucket_seconds)
    t = t.select("symbol", "window_start", F.log(F.col("price") / F.col("prev_price")).alias("_r"))
    return t.groupBy("window_start", "symbol").agg(
        F.count("_r").alias("n_returns"),
        F.sqrt(F.sum(F.col("_r") * F.col("_r"))).alias("realized_vol"),
        F.max(F.abs("_r")).alias("max_abs_return"),
    ).select(
        "window_start", "symbol", "n_returns",
        F.when(F.col("n_returns") > 0, F.col("realized_vol")).alias("realized_vol"),
        "max_abs_return",
    )


def ewma_prices(ticks: DataFrame, alpha: float = 0.1, bucket_seconds: int | None = None) -> DataFrame:
    """Exponentially weighted moving average of price, updated tick by tick.

    ``ewma = price`` on a symbol's first tick, then
    ``ewma = alpha * price + (1 - alpha) * previous ewma``.

    The recurrence is evaluated as a blocked scan. Ticks are cut into blocks:
    segments (see the module notes), split further into runs of at most ``L`` rows so the
    closed form ``y_j = a^j * sum_{m<=j} alpha * a^-m * x_m`` (``a = 1 -
    alpha``) cannot overflow. Spark computes every block's zero-start values
    with window sums; one pass over the block summaries (one row per block,
    partitioned by symbol and sorted) gives the value entering each block;
    one more projection adds ``a^(j+1) * carry``.
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be in (0, 1]")
    a = 1.0 - alpha
    # Largest block whose weights a^-m stay below ~1e300.
    block_rows = 1 if a == 0 else max(1, min(1 << 20, int(690.0 / -math.log(a))))
    t = segmented(priced(ticks).select("partition", "offset", "symbol", "event_time", "price"), ["symbol"],
                  ORDER, bucket_seconds)
    in_segment = Window.partitionBy("symbol", SEGMENT).orderBy(*ORDER)
    t = t.withColumn("_k", F.row_number().over(in_segment) - 1)
    t = t.withColumn("_chunk", F.floor(F.col("_k") / block_rows)).withColumn("_j", F.col("_k") % block_rows)
    in_block = Window.partitionBy("symbol", SEGMENT, "_chunk").orderBy("_j").rowsBetween(Window.unboundedPreceding, 0)
    weight = F.lit(alpha) * F.pow(F.lit(a), -F.col("_j"))
    t = t.withColumn("_local", F.pow(F.lit(a), F.col("_j")) * F.sum(weight * F.col("price")).over(in_block))
    blocks = t.groupBy("symbol", SEGMENT, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("_local", "_j").alias("_end"),
        F.min_by("price", "_j").alias("_first"),
    )
    bucket = SEGMENT

    # A closure, so executors need only pandas, not this package. Rows come
    # sorted by (symbol, bucket, chunk) within each partition, and one
    # symbol's blocks never span partitions, so a single pass carries the
    # scan from block to block (and across Arrow batches).
    def carry_in(batches):
        symbol, carry = None, 0.0
        for pdf in batches:
            syms = pdf["symbol"].to_numpy()
            ns = pdf["_n"].to_numpy()
            ends = pdf["_end"].to_numpy(dtype=float)
            firsts = pdf["_first"].to_numpy(dtype=float)
            carries = np.empty(len(pdf))
            for i in range(len(pdf)):
                if syms[i] != symbol:
                    symbol, carry = syms[i], firsts[i]  # the first tick's ewma is its own price
                carries[i] = carry
                carry = a ** int(ns[i]) * carry + ends[i]
            yield pd.DataFrame({"symbol": syms, bucket: pdf[bucket].to_numpy(),
                                "_chunk": pdf["_chunk"].to_numpy(), "_carry": carries})

    carry_schema = T.StructType([
        T.StructField("symbol", T.StringType()), T.StructField(bucket, T.LongType()),
        T.StructField("_chunk", T.LongType()), T.StructField("_carry", T.DoubleType()),
    ])
    ordered = blocks.repartition("symbol").sortWithinPartitions("symbol", SEGMENT, "_chunk")
    carries = ordered.mapInPandas(carry_in, carry_schema)
    out = t.join(carries, ["symbol", SEGMENT, "_chunk"])
    ewma = F.pow(F.lit(a), F.col("_j") + 1) * F.col("_carry") + F.col("_local")
    return out.select(
        "partition", "offset", "symbol", "event_time", "price", ewma.alias("ewma"),
    ).withColumn("deviation_pct", F.when(F.col("ewma") != 0, (F.col("price") - F.col("ewma")) / F.col("ewma") * 100))


def _ceil_minute(ts: Column) -> Column:
    step = 60_000_000
    us = F.unix_micros(ts)
    return F.timestamp_micros(F.when(us % step == 0, us).otherwise(us - F.pmod(us, F.lit(step)) + step))


def price_snapshots(ticks: DataFrame) -> DataFrame:
    """As-of price per symbol at every whole minute of the feed's span.

    Grid: whole minutes from the earliest priced tick rounded up to the latest
    rounded down. A symbol appears from its first tick on; the snapshot holds
    the last priced tick at or before the minute and its age in seconds.
    """
    t = priced(ticks).withColumn("snapshot_time", _ceil_minute(F.col("event_time")))
    # Order inside a minute: microseconds before the snapshot, offset, partition,
    # packed in one decimal so the aggregate stays hash-based.
    dec = "decimal(38,0)"
    rank = ((F.unix_micros("event_time") - F.unix_micros("snapshot_time") + F.lit(60_000_000)).cast(dec)
            * F.lit(Decimal(10**29)) + F.col("offset").cast(dec) * F.lit(Decimal(10**10)) + F.col("partition").cast(dec))
    last = t.groupBy("symbol", "snapshot_time").agg(
        F.max_by("price", rank).alias("_p"), F.max_by("event_time", rank).alias("_t")
    ).select("symbol", "snapshot_time", F.struct(F.col("_p").alias("p"), F.col("_t").alias("t")).alias("_last"))
    # The end of the grid is one scalar, taken from the per-minute table (the
    # latest tick of the feed is the latest of the minutes' last ticks).
    span = last.agg(F.unix_micros(F.max("_last.t")).alias("hi")).first()
    if span is None or span["hi"] is None:
        return last.select(
            "symbol", "snapshot_time", F.lit(None).cast("double").alias("last_price"),
            F.lit(None).cast("timestamp").alias("last_time"), F.lit(None).cast("double").alias("age_seconds"),
        ).where(F.lit(False))
    hi = floor_time(F.timestamp_micros(F.lit(span["hi"])), 60)
    starts = last.groupBy("symbol").agg(F.min("snapshot_time").alias("_from"))
    grid = starts.where(F.col("_from") <= hi).select(
        "symbol", F.explode(F.sequence(F.col("_from"), hi, F.expr("INTERVAL 1 MINUTE"))).alias("snapshot_time")
    )
    filled = grid.join(last, ["symbol", "snapshot_time"], "left")
    upto = Window.partitionBy("symbol").orderBy("snapshot_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = filled.withColumn("_asof", F.last("_last", ignorenulls=True).over(upto))
    return filled.select(
        "symbol", "snapshot_time",
        F.col("_asof.p").alias("last_price"),
        F.col("_asof.t").alias("last_time"),
        seconds_between(F.col("_asof.t"), F.col("snapshot_time")).alias("age_seconds"),
    )


# Reference SQL (DuckDB dialect) for the tick-by-tick reports, over
# decode.ANALYTIC_TICKS_SQL; each tick's predecessor in its symbol's order.
_ORDERED_SQL = f"""
SELECT *, lag(price) OVER w AS prev_price, lag(event_time) OVER w AS prev_time, lag(us) OVER w AS prev_us
FROM (SELECT *, epoch_us(event_time) AS us FROM ({ANALYTIC_TICKS_SQL}) {{where}})
WINDOW w AS (PARTITION BY symbol ORDER BY us, "offset", "partition")
"""

TICK_RETURNS_SQL = f"""
SELECT "partition", "offset", symbol, event_time, price, prev_price, prev_time,
       CASE WHEN prev_price <> 0 THEN (price - prev_price) / prev_price * 100 END AS return_pct,
       (us - prev_us) / 1e6 AS gap_seconds
FROM ({_ORDERED_SQL.replace("{where}", "WHERE price IS NOT NULL")})
"""

FEED_GAPS_SQL = f"""
SELECT symbol, prev_time AS gap_start, event_time AS gap_end, (us - prev_us) / 1e6 AS gap_seconds
FROM ({_ORDERED_SQL.replace("{where}", "")}) WHERE (us - prev_us) / 1e6 > 300
"""

FROZEN_PRICES_SQL = f"""
WITH r AS (
  SELECT *, sum(CASE WHEN prev_price IS NULL OR price <> prev_price THEN 1 ELSE 0 END)
            OVER (PARTITION BY symbol ORDER BY us, "offset", "partition" ROWS UNBOUNDED PRECEDING) AS run
  FROM ({_ORDERED_SQL.replace("{where}", "WHERE price IS NOT NULL")})
)
SELECT symbol, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS ticks, min(price) AS price
FROM r GROUP BY symbol, run HAVING count(*) >= 10
"""

SESSION_WINDOWS_SQL = f"""
WITH r AS (
  SELECT *, sum(CASE WHEN prev_us IS NULL OR (us - prev_us) / 1e6 > 300 THEN 1 ELSE 0 END)
            OVER (PARTITION BY symbol ORDER BY us, "offset", "partition" ROWS UNBOUNDED PRECEDING) AS session
  FROM ({_ORDERED_SQL.replace("{where}", "")})
)
SELECT symbol, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS ticks,
       count(price) AS priced,
       first(price ORDER BY us, "offset", "partition") FILTER (WHERE price IS NOT NULL) AS open,
       last(price ORDER BY us, "offset", "partition") FILTER (WHERE price IS NOT NULL) AS close
FROM r GROUP BY symbol, session
"""

PRICE_SNAPSHOTS_SQL = f"""
WITH t AS (SELECT *, epoch_us(event_time) AS us FROM ({ANALYTIC_TICKS_SQL}) WHERE price IS NOT NULL),
span AS (SELECT max(us) - ((max(us) % 60000000) + 60000000) % 60000000 AS hi FROM t),
firsts AS (
  SELECT symbol, min(us) AS first_us FROM t GROUP BY symbol
), grid AS (
  SELECT symbol, unnest(range(
           CASE WHEN first_us % 60000000 = 0 THEN first_us ELSE first_us - ((first_us % 60000000) + 60000000) % 60000000 + 60000000 END,
           (SELECT hi FROM span) + 1, 60000000)) AS snap
  FROM firsts
), seen AS (
  SELECT g.symbol, g.snap,
         arg_max(t.price, (t.us, t."offset", t."partition")) AS last_price, max(t.us) AS last_us
  FROM grid g JOIN t ON t.symbol = g.symbol AND t.us <= g.snap
  GROUP BY g.symbol, g.snap
)
SELECT symbol, make_timestamp(snap) AS snapshot_time, last_price, make_timestamp(last_us) AS last_time,
       (snap - last_us) / 1e6 AS age_seconds
FROM seen
"""
