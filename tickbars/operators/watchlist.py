"""Watchlists: restrict the feed to listed symbols and report coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions import normalized_symbol, percent_change, utc_date
from tickbars.operators.bars import pane_summaries, window_bars
from tickbars.operators.decode import DECODED_MESSAGES_SQL

# Largest list (distinct symbols) shipped to every task as a broadcast.
BROADCAST_MAX_SYMBOLS = 200_000


def listed_symbols(watchlist: DataFrame, list_name: str) -> DataFrame:
    """Distinct normalised symbols of one list (NULL symbols never match)."""
    return (
        watchlist.where((F.col("list_name") == list_name) & F.col("symbol").isNotNull())
        .select(normalized_symbol(F.col("symbol")).alias("_norm"))
        .distinct()
    )


def sized_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_SYMBOLS) -> DataFrame:
    """Broadcast ``small`` only when a count proves it fits; else leave it to a shuffle join."""
    return F.broadcast(small) if small.count() <= max_rows else small


def watchlist_filter(ticks: DataFrame, watchlist: DataFrame, list_name: str = "core") -> DataFrame:
    """Ticks whose trimmed, upper-cased symbol is on the list; each tick once.

    A semi join against the distinct listed symbols, so a symbol listed twice
    cannot duplicate ticks.
    """
    listed = sized_broadcast(listed_symbols(watchlist, list_name))
    t = ticks.withColumn("_norm", normalized_symbol(F.col("symbol")))
    return t.join(listed, "_norm", "left_semi").drop("_norm")


def watchlist_coverage(ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per (list, normalised symbol): entries, matching ticks, priced, last time."""
    entries = (
        watchlist.where(F.col("symbol").isNotNull())
        .groupBy("list_name", normalized_symbol(F.col("symbol")).alias("symbol"))
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    per_symbol = (
        ticks.where(F.col("symbol").isNotNull())
        .groupBy(normalized_symbol(F.col("symbol")).alias("symbol"))
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.count("price").alias("priced"),
            F.max("event_time").alias("last_time"),
        )
    )
    out = entries.join(per_symbol, "symbol", "left")
    return out.select(
        "list_name", "symbol", "entries",
        F.coalesce(F.col("ticks"), F.lit(0)).alias("ticks"),
        F.coalesce(F.col("priced"), F.lit(0)).alias("priced"),
        "last_time",
        (F.coalesce(F.col("ticks"), F.lit(0)) > 0).alias("covered"),
    )


def watchlist_digest(ticks: DataFrame, watchlist: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Daily report of every list: how each listed symbol moved, how often it spiked, and its place in the list.

    Days and their spikes come from the same one-minute states of the priced ticks.
    Symbols are matched trimmed and upper-cased; entries made twice count once.
    """
    listed = watchlist.select("list_name", normalized_symbol(F.col("symbol")).alias("symbol")).where("symbol IS NOT NULL").distinct()
    t = ticks.where("price IS NOT NULL").withColumn("symbol", normalized_symbol(F.col("symbol")))
    minutes = pane_summaries(t.join(sized_broadcast(listed.select("symbol").distinct()), "symbol", "left_semi"), 60)
    spike = F.abs(percent_change(F.col("_open"), F.col("_close"))) > threshold
    days = minutes.groupBy("symbol", utc_date(F.timestamp_micros("_pane")).alias("trade_date")).agg(
        F.min_by("_open", "_pane").alias("open"), F.max("_hi").alias("high"), F.min("_lo").alias("low"),
        F.max_by("_close", "_pane").alias("close"), F.count(F.when(spike, 1)).alias("spikes"))
    days = days.withColumn("change_pct", percent_change(F.col("open"), F.col("close")))
    place = Window.partitionBy("list_name", "trade_date").orderBy(F.col("change_pct").desc_nulls_last(), "symbol")
    return listed.join(days, "symbol").select(
        "list_name", "trade_date", "symbol", "open", "high", "low", "close", "change_pct", "spikes",
        F.row_number().over(place).cast("long").alias("position"))


def minute_returns(ticks: DataFrame) -> DataFrame:
    """Close-to-close percent return of each minute against the minute just before."""
    bars = window_bars(ticks, "1 minute").select("symbol", "window_start", "close")
    w = Window.partitionBy("symbol").orderBy("window_start")
    prev_start = F.lag("window_start").over(w)
    prev_close = F.lag("close").over(w)
    adjacent = prev_start == F.col("window_start") - F.expr("INTERVAL 1 MINUTE")
    ret = F.when(
        adjacent & F.col("close").isNotNull() & prev_close.isNotNull() & (prev_close != 0),
        (F.col("close") - prev_close) / prev_close * 100,
    )
    return bars.select("symbol", "window_start", ret.alias("ret")).where(F.col("ret").isNotNull())


def return_correlations(ticks: DataFrame, watchlist: DataFrame, list_name: str = "core") -> DataFrame:
    """Pearson correlation of one-minute returns for each pair of listed symbols.

    Symbols are matched trimmed and upper-cased. The output is by definition
    one row per pair of the list's symbols with ticks, so the work is bounded
    by the list's size, not by the feed: the pair join runs per minute over
    the listed symbols' returns.
    """
    listed = sized_broadcast(listed_symbols(watchlist, list_name))
    t = ticks.where(F.col("symbol").isNotNull()).withColumn("_norm", normalized_symbol(F.col("symbol")))
    t = t.join(listed, "_norm", "left_semi").withColumn("symbol", F.col("_norm")).drop("_norm")
    # Every pair of the list's symbols that have ticks, built from one
    # list-sized array (the list is bounded; see sized_broadcast).
    names = t.select("symbol").distinct().agg(F.array_sort(F.collect_list("symbol")).alias("s"))
    pairs = names.select(
        F.explode(
            F.flatten(F.transform("s", lambda x, i: F.transform(F.slice("s", i + 2, F.size("s")), lambda y: F.struct(
                x.alias("symbol_a"), y.alias("symbol_b")))))
        ).alias("p")
    ).select("p.symbol_a", "p.symbol_b")
    r = minute_returns(t)
    ra = r.select(F.col("symbol").alias("symbol_a"), "window_start", F.col("ret").alias("x"))
    rb = r.select(F.col("symbol").alias("symbol_b"), "window_start", F.col("ret").alias("y"))
    joint = ra.join(rb, "window_start").where(F.col("symbol_a") < F.col("symbol_b"))
    stats = joint.groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.covar_samp("x", "y").alias("_cov"),
        F.var_samp("x").alias("_vx"),
        F.var_samp("y").alias("_vy"),
    )
    out = pairs.join(stats, ["symbol_a", "symbol_b"], "left")
    n = F.coalesce(F.col("n_obs"), F.lit(0))
    ok = (n >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return out.select("symbol_a", "symbol_b", n.alias("n_obs"), F.when(ok, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("corr"))


# Reference SQL (DuckDB dialect) for the watchlist filter of the 'core' list.
_NORM_SQL = "upper(regexp_replace({c}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'))"
WATCHLIST_FILTER_SQL = f"""
SELECT "partition", "offset", symbol, event_time, price, percent_change
FROM ({DECODED_MESSAGES_SQL})
WHERE {_NORM_SQL.format(c="symbol")} IN (
  SELECT {_NORM_SQL.format(c="symbol")} FROM watchlist WHERE list_name = 'core' AND symbol IS NOT NULL)
"""

WATCHLIST_COVERAGE_SQL = f"""
WITH e AS (
  SELECT list_name, {_NORM_SQL.format(c="symbol")} AS symbol, count(*) AS entries
  FROM watchlist WHERE symbol IS NOT NULL GROUP BY 1, 2
), t AS (
  SELECT {_NORM_SQL.format(c="symbol")} AS symbol, count(*) AS ticks, count(price) AS priced, max(event_time) AS last_time
  FROM ({DECODED_MESSAGES_SQL}) WHERE symbol IS NOT NULL GROUP BY 1
)
SELECT e.list_name, e.symbol, e.entries, coalesce(t.ticks, 0) AS ticks, coalesce(t.priced, 0) AS priced, t.last_time,
       coalesce(t.ticks, 0) > 0 AS covered
FROM e LEFT JOIN t ON e.symbol = t.symbol
"""
