"""What the feed lost or corrected afterwards: quotes that never arrived, bars that late ticks changed, gaps filled by the vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions import floor_time, normalized_symbol, percent_change
from tickbars.operators.bars import tick_rank

MINUTE_US = 60_000_000


def lost_quotes(quotes: DataFrame, ticks: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Quotes without a tick of their symbol within ``within_seconds`` of ``fetched_at``, with the nearest ticks around them.

    ``quotes`` has ``request_id, symbol, fetched_at, current_price``. Ticks are first
    reduced to the earliest and latest of each slot of ``within_seconds``. A tick in
    a quote's own slot confirms it, so the nearest ticks of a lost quote are the
    ends of the slots before and after: the search sorts slots, never ticks.
    """
    slot = lambda time: F.floor(F.unix_micros(time) / F.lit(within_seconds * 1_000_000))
    slots = ticks.where("symbol IS NOT NULL").groupBy("symbol", slot("event_time").alias("slot")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    both = slots.unionByName(quotes.select("symbol", slot("fetched_at").alias("slot"), "request_id", "fetched_at", "current_price"),
                             allowMissingColumns=True)
    symbol = Window.partitionBy("symbol")
    around = both.withColumn("prev_tick_time", F.max("last").over(symbol.orderBy("slot"))).withColumn(
        "next_tick_time", F.min("first").over(symbol.orderBy(F.desc("slot"))))
    far = lambda time: F.coalesce(F.abs(F.unix_micros(time) - F.unix_micros("fetched_at")) > within_seconds * 1_000_000, F.lit(True))
    return around.where(F.col("request_id").isNotNull() & far("prev_tick_time") & far("next_tick_time")).select(
        "request_id", "symbol", "fetched_at", "current_price", "prev_tick_time", "next_tick_time")


def late_restatements(ticks: DataFrame, lateness_seconds: int = 60, threshold: float = 2.0) -> DataFrame:
    """One-minute bars that hold late ticks: their change as first reported and in the end, and what became of the alert.

    A tick is late if it was sent (``broker_time``) more than ``lateness_seconds``
    after its ``event_time``. One aggregation keeps both states of a bar: open and
    close of all ticks, and of those on time.
    """
    start = floor_time(F.col("event_time"), 60)
    late = F.unix_micros("broker_time") - F.unix_micros("event_time") > lateness_seconds * 1_000_000
    rank = F.when(F.col("price").isNotNull(), tick_rank(F.unix_micros("event_time") - F.unix_micros(start)))
    on_time = F.when(~late, rank)
    bars = ticks.groupBy("symbol", start.alias("window_start")).agg(
        F.count(F.when(late, 1)).alias("late_ticks"),
        F.min_by("price", on_time).alias("first_open"), F.max_by("price", on_time).alias("first_close"),
        F.min_by("price", rank).alias("open"), F.max_by("price", rank).alias("close"))
    changes = bars.where("late_ticks > 0").select(
        "symbol", "window_start", "late_ticks", percent_change(F.col("first_open"), F.col("first_close")).alias("first_change_pct"),
        percent_change(F.col("open"), F.col("close")).alias("final_change_pct"))
    spike = lambda change: F.coalesce(F.abs(change) > threshold, F.lit(False))
    first, final = spike("first_change_pct"), spike("final_change_pct")
    return changes.withColumn("alert", F.when(first & final, "kept").when(final, "missed").when(first, "withdrawn").otherwise("none"))


def merged_price_history(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """The last price of each symbol and minute, from the feed or, where it has none, from the vendor.

    Symbols are trimmed and upper-cased. ``ticks`` are decoded ticks, ``quotes`` have
    ``request_id, symbol, fetched_at, current_price``. Prices must be above 0.
    """
    def last(prices: DataFrame, source: str, time: str, *ties: str) -> DataFrame:
        usable = prices.where((F.col("price") > 0) & ~F.isnan("price")).withColumn("symbol", normalized_symbol(F.col("symbol")))
        latest = F.struct(F.col(time).alias("time"), *ties, "price")
        return usable.where("symbol != ''").groupBy("symbol", floor_time(F.col(time), 60).alias("minute")).agg(
            F.max(latest).alias("last")).select("symbol", "minute", F.struct("last.price", "last.time", F.lit(source).alias("source")).alias(source))

    feed = last(ticks, "feed", "event_time", "offset", "partition")
    vendor = last(quotes.withColumnRenamed("current_price", "price"), "vendor", "fetched_at", "request_id")
    chosen = F.coalesce("feed", "vendor")
    return feed.join(vendor, ["symbol", "minute"], "full").select(
        "symbol", "minute", chosen["price"].alias("price"), chosen["time"].alias("price_time"), chosen["source"].alias("source"))
