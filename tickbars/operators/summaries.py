"""Analytics derived from bars: summaries, spike statistics, breadth, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions import percent_change, utc_date
from tickbars.operators.analytics import MINUTE_CHANGES_SQL, minute_bars, moving_averages, price_spikes
from tickbars.operators.bars import merge_panes, pane_summaries
from tickbars.operators.ranking import global_position


def symbol_summary(ticks: DataFrame, pane_seconds: int = 60) -> DataFrame:
    """Whole-history summary per symbol: counts, time span, OHLC, mean, change.

    Built by merging one-minute pane states, so the raw ticks go through a
    single hash aggregate.
    """
    b = merge_panes(pane_summaries(ticks, pane_seconds), ["symbol"])
    return b.select(
        "symbol",
        F.col("tick_count").alias("ticks"),
        F.col("priced_count").alias("priced"),
        "first_time", "last_time", "open", "close", "high", "low", "mean_price",
        percent_change(F.col("open"), F.col("close")).alias("change_pct"),
    )


def daily_bars(ticks: DataFrame, pane_seconds: int = 60) -> DataFrame:
    """One OHLC bar per symbol and UTC date, with the times of open and close."""
    panes = pane_summaries(ticks, pane_seconds).withColumn(
        "trade_date", utc_date(F.timestamp_micros("_pane"))
    )
    b = merge_panes(panes, ["trade_date", "symbol"])
    return b.select(
        "trade_date", "symbol", "open", "high", "low", "close",
        percent_change(F.col("open"), F.col("close")).alias("change_pct"),
        F.col("open_time").alias("first_time"), F.col("close_time").alias("last_time"),
        "tick_count", "priced_count",
    )


def spike_counts(ticks: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Per symbol: minute bars, up and down spikes, and the largest move."""
    bars = minute_bars(ticks, watermark=None)
    c = F.col("change_pct")
    return bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(c > threshold, 1)).alias("up_spikes"),
        F.count(F.when(c < -threshold, 1)).alias("down_spikes"),
        F.max(F.abs(c)).alias("max_abs_change"),
    )


def spike_episodes(ticks: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Merge spikes of one symbol and direction in consecutive minutes.

    Islands: within (symbol, direction), minute number minus row number is
    constant along a run of consecutive minutes. The window holds spike bars
    of one symbol, at most one per minute of the feed.
    """
    s = price_spikes(ticks, threshold, watermark=None).withColumn(
        "direction", F.when(F.col("change_pct") > 0, F.lit("up")).otherwise(F.lit("down"))
    )
    w = Window.partitionBy("symbol", "direction").orderBy("window_start")
    minute = F.floor(F.unix_micros("window_start") / F.lit(60_000_000))
    s = s.withColumn("_island", minute - F.row_number().over(w))
    e = s.groupBy("symbol", "direction", "_island").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_start").alias("_last"),
        F.count(F.lit(1)).alias("minutes"),
        F.min_by("start_price", "window_start").alias("_open"),
        F.max_by("end_price", "window_start").alias("_close"),
    )
    return e.select(
        "symbol", "episode_start",
        (F.col("_last") + F.expr("INTERVAL 1 MINUTE")).alias("episode_end"),
        "minutes", "direction",
        percent_change(F.col("_open"), F.col("_close")).alias("total_change_pct"),
    )


def volatility_ranking(ticks: DataFrame) -> DataFrame:
    """Symbols ranked by mean five-minute volatility (ties by symbol)."""
    ma = moving_averages(ticks, watermark=None).where(F.col("volatility_5min").isNotNull())
    per = ma.groupBy("symbol").agg(
        F.avg("volatility_5min").alias("mean_volatility"),
        F.count(F.lit(1)).alias("windows"),
    )
    ranked = global_position(per, [F.col("mean_volatility").desc(), F.col("symbol").asc()], "rank")
    return ranked.select("symbol", "mean_volatility", "windows", "rank")


def market_breadth(ticks: DataFrame) -> DataFrame:
    """Per minute: symbols advancing, declining, unchanged, or without a change."""
    bars = minute_bars(ticks, watermark=None)
    c = F.col("change_pct")
    return bars.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count(F.when(c > 0, 1)).alias("advancers"),
        F.count(F.when(c < 0, 1)).alias("decliners"),
        F.count(F.when(c == 0, 1)).alias("unchanged"),
        F.count(F.when(c.isNull(), 1)).alias("unknown"),
    )


# Reference SQL (DuckDB dialect) for the exact-valued minute-bar summaries.
SPIKE_COUNTS_SQL = f"""
SELECT symbol, count(*) AS bars, count(*) FILTER (WHERE chg > 2.0) AS up_spikes,
       count(*) FILTER (WHERE chg < -2.0) AS down_spikes, max(abs(chg)) AS max_abs_change
FROM ({MINUTE_CHANGES_SQL}) GROUP BY symbol
"""

MARKET_BREADTH_SQL = f"""
SELECT make_timestamp(ws) AS window_start, count(*) AS symbols, count(*) FILTER (WHERE chg > 0) AS advancers,
       count(*) FILTER (WHERE chg < 0) AS decliners, count(*) FILTER (WHERE chg = 0) AS unchanged,
       count(*) FILTER (WHERE chg IS NULL) AS unknown
FROM ({MINUTE_CHANGES_SQL}) GROUP BY ws
"""

SPIKE_EPISODES_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN chg > 0 THEN 'up' ELSE 'down' END AS direction FROM ({MINUTE_CHANGES_SQL}) WHERE abs(chg) > 2.0
), i AS (
  SELECT *, ws // 60000000 - row_number() OVER (PARTITION BY symbol, direction ORDER BY ws) AS island FROM s
), e AS (
  SELECT symbol, direction, min(ws) AS first_ws, max(ws) AS last_ws, count(*) AS minutes,
         arg_min(o, ws) AS first_open, arg_max(c, ws) AS last_close
  FROM i GROUP BY symbol, direction, island
)
SELECT symbol, make_timestamp(first_ws) AS episode_start, make_timestamp(last_ws + 60000000) AS episode_end,
       minutes, direction,
       CASE WHEN first_open <> 0 THEN (last_close - first_open) / first_open * 100 END AS total_change_pct
FROM e
"""
