"""Named bar analytics: moving averages, spikes, rolling metrics, movers.

Each takes decoded ticks (``symbol, event_time, price, percent_change`` and
the ``offset, partition`` tie-break) and returns the analytic's columns. The
same function serves a batch table and a streaming DataFrame; ``watermark``
only matters on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.operators.bars import window_bars
from tickbars.operators.decode import ANALYTIC_TICKS_SQL
from tickbars.operators.ranking import global_position



def _avg_change() -> dict:
    return {"avg_change_pct": "percent_change"}


def moving_averages(ticks: DataFrame, size: str = "5 minutes", slide: str = "1 minute",
                    suffix: str = "5min", watermark: str | None = "2 minutes") -> DataFrame:
    """Sliding moving average and volatility bars (5 min sliding by 1 min).

    Volatility is the sample standard deviation of prices in the window.
    ``suffix`` names the columns, e.g. ``ma_15min`` for a 15-minute window.
    """
    b = window_bars(ticks, size, slide, watermark=watermark)
    s = suffix
    return b.select(
        "window_start", "window_end", "symbol",
        F.col("mean_price").alias(f"ma_{s}"),
        F.col("priced_count").alias(f"count_{s}"),
        F.col("high").alias(f"high_{s}"),
        F.col("low").alias(f"low_{s}"),
        F.col("price_stddev").alias(f"volatility_{s}"),
        F.col("open").alias(f"open_{s}"),
        F.col("close").alias(f"close_{s}"),
        F.col("change_pct").alias(f"change_pct_{s}"),
    )


def minute_bars(ticks: DataFrame, size: str = "1 minute", watermark: str | None = "1 minute") -> DataFrame:
    """Full tumbling OHLC bars with mean, spread and counts (every bar)."""
    b = window_bars(ticks, size, watermark=watermark)
    return b.select(
        "window_start", "symbol", "open", "high", "low", "close", "mean_price",
        "price_stddev", "tick_count", "priced_count", "change_pct",
    )


def hourly_bars(ticks: DataFrame, size: str = "1 hour") -> DataFrame:
    """One OHLC bar per symbol and UTC hour, for dashboards over long histories."""
    return minute_bars(ticks, size=size, watermark=None)


def price_spikes(ticks: DataFrame, threshold: float = 2.0, size: str = "1 minute",
                 watermark: str | None = "1 minute") -> DataFrame:
    """One-minute bars whose open-to-close move is beyond ``threshold`` percent.

    The filter is a HAVING on the aggregate; a NULL change (zero or missing
    open) is never a spike, and exactly the threshold is not one.
    """
    b = window_bars(ticks, size, watermark=watermark)
    return b.where(F.abs(F.col("change_pct")) > threshold).select(
        "window_start", "symbol",
        F.col("open").alias("start_price"),
        F.col("close").alias("end_price"),
        F.col("high").alias("max_price"),
        F.col("low").alias("min_price"),
        "tick_count",
        "change_pct",
    )


def rolling_metrics(ticks: DataFrame, size: str = "30 seconds", slide: str = "10 seconds",
                    watermark: str | None = "1 minute") -> DataFrame:
    """Short sliding bars that also average the vendor's percent change."""
    b = window_bars(ticks, size, slide, watermark=watermark, extra_means=_avg_change())
    return b.select(
        F.col("window_start").alias("period_start"),
        F.col("window_end").alias("period_end"),
        "symbol",
        F.col("mean_price").alias("avg_price"),
        F.col("high").alias("max_price"),
        F.col("low").alias("min_price"),
        F.col("priced_count").alias("tick_count"),
        "price_stddev",
        "avg_change_pct",
        F.col("open").alias("period_open"),
        F.col("close").alias("period_close"),
        F.col("change_pct").alias("period_change_pct"),
    )


def mover_bars(ticks: DataFrame, size: str = "5 minutes", watermark: str | None = "2 minutes") -> DataFrame:
    """Five-minute open, close, change and mean vendor change per symbol."""
    b = window_bars(ticks, size, watermark=watermark, extra_means=_avg_change())
    return b.select(
        "window_start", "symbol",
        F.col("open").alias("start_price"),
        F.col("close").alias("current_price"),
        "change_pct",
        F.col("avg_change_pct").alias("avg_change"),
    )


def mover_order() -> list:
    """Total order of movers: change desc (NULL last), window start, symbol."""
    return [F.col("change_pct").desc_nulls_last(), F.col("window_start").asc(), F.col("symbol").asc_nulls_last()]


def top_movers(ticks: DataFrame, limit: int | None = None, size: str = "5 minutes") -> DataFrame:
    """All five-minute bars ranked together by change, biggest gain first.

    ``position`` is the 1-based place in the total order (change desc, NULL
    last, then window start, then symbol). With ``limit`` only the first
    rows are kept, computed as a distributed top-k; without it the position
    is computed by a distributed sort, never in a single task.
    """
    bars = mover_bars(ticks, size, watermark=None)
    if limit is not None:
        top = bars.orderBy(*mover_order()).limit(limit)
        return top.withColumn("position", F.row_number().over(Window.orderBy(*mover_order())).cast("bigint"))
    return global_position(bars, mover_order())


def gainers_losers(ticks: DataFrame, k: int = 5, size: str = "5 minutes") -> DataFrame:
    """Per window, the top ``k`` gainers (change > 0) and losers (change < 0).

    Ties break on symbol. Ranking is per window, so each group holds at most
    one row per symbol and Spark trims it to ``k`` before the shuffle.
    """
    bars = mover_bars(ticks, size, watermark=None)
    sided = bars.where(F.col("change_pct") != 0).withColumn(
        "side", F.when(F.col("change_pct") > 0, F.lit("gainer")).otherwise(F.lit("loser"))
    )
    strength = F.when(F.col("side") == "gainer", -F.col("change_pct")).otherwise(F.col("change_pct"))
    w = Window.partitionBy("window_start", "side").orderBy(strength.asc(), F.col("symbol").asc_nulls_last())
    return (
        sided.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("window_start", "side", "rank", "symbol", "change_pct", "start_price", "current_price")
    )


def simple_summary(ticks: DataFrame, size: str = "30 seconds", watermark: str | None = "1 minute") -> DataFrame:
    """Thirty-second tumbling mean, count of all ticks, high and low."""
    b = window_bars(ticks, size, watermark=watermark)
    return b.select(
        "window_start", "window_end", "symbol",
        F.col("mean_price").alias("avg_price"),
        F.col("tick_count").alias("count"),
        F.col("high").alias("max_price"),
        F.col("low").alias("min_price"),
    )


def tick_activity(ticks: DataFrame, size: str = "1 minute") -> DataFrame:
    """Ticks per symbol and minute: the feed's stand-in for traded volume.

    ``distinct_quotes`` counts distinct ``(event_time, price)`` among priced
    ticks, so retried deliveries count once there.
    """
    quote = F.when(F.col("price").isNotNull(), F.struct("event_time", "price"))
    b = ticks.groupBy(F.window("event_time", size).alias("window"), "symbol").agg(
        F.count(F.lit(1)).alias("tick_count"),
        F.count("price").alias("priced_count"),
        F.count_distinct(quote).alias("distinct_quotes"),
    )
    return b.select(
        F.col("window.start").alias("window_start"), "symbol", "tick_count", "priced_count",
        (F.col("tick_count") - F.col("priced_count")).alias("unpriced_count"), "distinct_quotes",
    )


# Reference SQL (DuckDB dialect) for bar reports whose values are exact
# (counts, prices, open-to-close changes); see decode.ANALYTIC_TICKS_SQL.

_MINUTE_OPEN_CLOSE_SQL = f"""
SELECT symbol, ws, count(*) AS n, count(price) AS np, max(price) AS hi, min(price) AS lo,
       first(price ORDER BY us, "offset", "partition") FILTER (WHERE price IS NOT NULL) AS o,
       last(price ORDER BY us, "offset", "partition") FILTER (WHERE price IS NOT NULL) AS c
FROM (SELECT *, epoch_us(event_time) AS us, epoch_us(event_time) - ((epoch_us(event_time) % 60000000) + 60000000) % 60000000 AS ws
      FROM ({ANALYTIC_TICKS_SQL}))
GROUP BY symbol, ws
"""

MINUTE_CHANGES_SQL = f"""
SELECT symbol, ws, n, np, hi, lo, o, c, CASE WHEN o <> 0 THEN (c - o) / o * 100 END AS chg
FROM ({_MINUTE_OPEN_CLOSE_SQL})
"""

PRICE_SPIKES_SQL = f"""
SELECT make_timestamp(ws) AS window_start, symbol, o AS start_price, c AS end_price, hi AS max_price,
       lo AS min_price, n AS tick_count, chg AS change_pct
FROM ({MINUTE_CHANGES_SQL}) WHERE abs(chg) > 2.0
"""

TICK_ACTIVITY_SQL = f"""
SELECT make_timestamp(ws) AS window_start, symbol, count(*) AS tick_count, count(price) AS priced_count,
       count(*) - count(price) AS unpriced_count,
       count(DISTINCT CASE WHEN price IS NOT NULL THEN {{'t': us, 'p': price}} END) AS distinct_quotes
FROM (SELECT *, epoch_us(event_time) AS us, epoch_us(event_time) - ((epoch_us(event_time) % 60000000) + 60000000) % 60000000 AS ws
      FROM ({ANALYTIC_TICKS_SQL}))
GROUP BY symbol, ws
"""
