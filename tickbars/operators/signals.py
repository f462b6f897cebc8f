"""Signals and risk figures for traders: average crossovers, what follows a spike, drawdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions import floor_time, percent_change
from tickbars.operators.analytics import minute_bars
from tickbars.operators.bars import tick_rank
from tickbars.operators.sequences import ORDER

MINUTE = 60_000_000


def minute_prices(ticks: DataFrame) -> DataFrame:
    """Sum and number of each symbol's prices per minute, and the first and last price above 0 with their times."""
    us = F.unix_micros("event_time")
    start = us - F.pmod(us, F.lit(MINUTE))
    rank = F.when(F.col("price") > 0, tick_rank(us - start))
    return ticks.where("price IS NOT NULL").groupBy("symbol", F.timestamp_micros(start).alias("minute")).agg(
        F.sum("price").alias("total"), F.count("price").alias("n"),
        F.min_by("price", rank).alias("open"), F.min_by("event_time", rank).alias("open_time"),
        F.max_by("price", rank).alias("close"), F.max_by("event_time", rank).alias("close_time"))


def ma_crossovers(ticks: DataFrame, fast: int = 5, slow: int = 15) -> DataFrame:
    """Minutes at which a symbol's ``fast``-minute average crosses its ``slow``-minute average; see :func:`crossings`."""
    return crossings(minute_prices(ticks), fast, slow)


def crossings(minutes: DataFrame, fast: int = 5, slow: int = 15) -> DataFrame:
    """Average crossovers from :func:`minute_prices`.

    Both averages come from one set of minute sums, each of which counts for
    the windows of the next ``slow`` minutes. Minutes without a fast average, or
    with equal averages, take no side.
    """
    windows = minutes.withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(slow))))
    recent = F.col("age") <= fast
    averages = windows.groupBy(
        "symbol", F.timestamp_micros(F.unix_micros("minute") + F.col("age") * MINUTE).alias("cross_time"),
    ).agg(
        (F.sum(F.when(recent, F.col("total"))) / F.sum(F.when(recent, F.col("n")))).alias("ma_5min"),
        (F.sum("total") / F.sum("n")).alias("ma_15min"),
    )
    apart = F.col("ma_5min") - F.col("ma_15min")
    differ = F.abs(apart) > 1e-9 * F.greatest(F.abs("ma_5min"), F.abs("ma_15min"))
    sided = averages.where(differ).withColumn("direction", F.when(apart > 0, "up").otherwise("down"))
    before = F.lag("direction").over(Window.partitionBy("symbol").orderBy("cross_time"))
    return (sided.withColumn("before", before).where("direction != before")
            .select("symbol", "cross_time", "direction", "ma_5min", "ma_15min"))


def crossover_trades(minutes: DataFrame) -> DataFrame:
    """Trades that follow the crossings: buy at one upwards, sell at the next one downwards.

    Each takes the first price above 0 from the crossing on. Without such a price
    there is no purchase, and a sale takes the symbol's last price. One sort per symbol of
    minutes, not ticks, finds all of these prices.
    """
    priced = minutes.where("open IS NOT NULL").select(
        "symbol", "minute", F.struct(F.col("open_time").alias("time"), F.col("open").alias("price")).alias("first"),
        F.struct(F.col("close_time").alias("time"), F.col("close").alias("price")).alias("last"))
    crossed = crossings(minutes).select("symbol", F.col("cross_time").alias("minute"), "direction")
    # From the latest minute back, the last price seen is the first one from a minute on.
    back = Window.partitionBy("symbol").orderBy(F.desc("minute")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    fills = priced.unionByName(crossed, allowMissingColumns=True).select(
        "symbol", "minute", "direction", F.last("first", ignorenulls=True).over(back).alias("fill"),
        F.first("last", ignorenulls=True).over(back).alias("last")).where("direction IS NOT NULL")
    next_one = F.lead("fill").over(Window.partitionBy("symbol").orderBy("minute"))  # directions alternate
    trades = fills.withColumn("sale", F.coalesce(next_one, "last")).where("direction = 'up' AND fill IS NOT NULL")
    return trades.select("symbol", F.col("fill.time").alias("bought_at"), F.col("fill.price").alias("bought_for"),
                         F.col("sale.time").alias("sold_at"), F.col("sale.price").alias("sold_for"),
                         F.col("minute").alias("signal"), F.col("last.price").alias("last_price"))


def crossover_backtest(trades: DataFrame) -> DataFrame:
    """What :func:`crossover_trades` earned for each symbol, beside holding it since the first purchase. No fees."""
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(F.col("sold_for") > F.col("bought_for")).alias("wins"),
        F.product(F.col("sold_for") / F.col("bought_for")).alias("strategy_growth"),
        (F.max("last_price") / F.min_by("bought_for", "signal")).alias("hold_growth"))


def spike_aftermath(ticks: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Each spike alert with the price's further change over the next 5 and 15 minutes.

    The last price of a period is the close of its last minute that has one, so
    minute bars are enough and the ticks are read once.
    """
    bars = minute_bars(ticks, watermark=None).withColumn("minute", F.floor(F.unix_micros("window_start") / MINUTE))
    ahead = Window.partitionBy("symbol").orderBy("minute")

    def change(minutes: int):
        return percent_change(F.col("close"), F.last("close", ignorenulls=True).over(ahead.rangeBetween(1, minutes)))

    followed = bars.withColumns({"after_5min_pct": change(5), "after_15min_pct": change(15)})
    return followed.where(F.abs("change_pct") > threshold).select(
        "symbol", "window_start", "change_pct", F.col("close").alias("end_price"), "after_5min_pct", "after_15min_pct")


def max_drawdown(ticks: DataFrame) -> DataFrame:
    """The deepest fall of each symbol from an earlier high, with its peak and trough.

    The highest price so far is the higher of two: that of the tick's own
    minute up to the tick, and that of all minutes before. So a busy symbol is
    sorted minute by minute, in many tasks. Peak and trough are NULL where the
    price never fell.
    """
    t = ticks.where("price > 0").select(
        "symbol", *ORDER, "price", floor_time(F.col("event_time"), 60).alias("minute"),
        F.struct("price", (-F.unix_micros("event_time")).alias("us"), (-F.col("offset")).alias("offset"),
                 (-F.col("partition")).alias("partition")).alias("high"))  # the largest is the first highest price
    earlier = Window.partitionBy("symbol").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = t.groupBy("symbol", "minute").agg(F.max("high").alias("high")).select(
        "symbol", "minute", F.max("high").over(earlier).alias("carried"))
    so_far = Window.partitionBy("symbol", "minute").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    peaks = t.withColumn("high", F.max("high").over(so_far)).join(carried, ["symbol", "minute"])
    peaks = peaks.withColumn("peak", F.greatest("high", "carried"))
    fall = percent_change(F.col("peak.price"), F.col("price"))
    worst = peaks.groupBy("symbol").agg(F.min(F.struct(fall.alias("fall"), *ORDER, "price", "peak")).alias("worst"))
    fell = F.col("worst.fall") < 0
    return worst.select(
        "symbol", F.col("worst.fall").alias("drawdown_pct"),
        F.when(fell, F.col("worst.peak.price")).alias("peak_price"),
        F.when(fell, F.timestamp_micros(-F.col("worst.peak.us"))).alias("peak_time"),
        F.when(fell, F.col("worst.price")).alias("trough_price"),
        F.when(fell, F.col("worst.event_time")).alias("trough_time"),
    )


def market_beta(ticks: DataFrame) -> DataFrame:
    """How strongly each symbol moves with the market, the mean one-minute return of all symbols.

    The market is one row a minute, joined back to the returns, so symbols are never paired.
    ``beta`` and ``r2`` are NULL under three returns or if nothing varies.
    """
    closes = minute_bars(ticks, watermark=None).where("close > 0").select("symbol", F.unix_micros("window_start").alias("minute"), "close")
    before = Window.partitionBy("symbol").orderBy("minute")
    moved = closes.withColumns({"last_minute": F.lag("minute").over(before), "last_close": F.lag("close").over(before)})
    returns = moved.where(F.col("minute") - F.col("last_minute") == MINUTE).select(
        "symbol", "minute", ((F.col("close") - F.col("last_close")) / F.col("last_close") * 100).alias("ret"))
    market = returns.groupBy("minute").agg(F.avg("ret").alias("market"))
    sums = returns.join(market, "minute").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_obs"), F.covar_pop("ret", "market").alias("both"),
        F.var_pop("ret").alias("own"), F.var_pop("market").alias("all"))
    enough = (F.col("n_obs") >= 3) & (F.col("all") > 0)
    return sums.select("symbol", "n_obs", F.when(enough, F.col("both") / F.col("all")).alias("beta"),
                       F.when(enough & (F.col("own") > 0), F.col("both") * F.col("both") / (F.col("own") * F.col("all"))).alias("r2"))
