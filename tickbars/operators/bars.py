"""One windowed bar operator behind every per-symbol analytic.

Each bar is a group of ``(window(event_time), symbol)``: open, high, low,
close, mean, sample standard deviation and counts.

Batch plan (panes). Windows of ``size`` sliding by ``slide`` are unions of
slide-long panes. Ticks are aggregated once per (symbol, pane) - a hash
aggregate with a partial step before the shuffle, so a hot symbol is
pre-combined on every map task - and the few pane rows are then merged into
each window they belong to. Raw ticks are never copied ``size / slide``
times, and open/close use a decimal order key (pane-relative microseconds,
offset, partition) that keeps the aggregate hash-based instead of sorting.
Standard deviations merge exactly with Chan's formula:
``M2 = sum(m2_i + n_i * (mean_i - mean)^2)``.

Streaming plan. A stream allows one stateful aggregation per query in update
mode, so streams aggregate ticks directly per window, bounded by the
watermark.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions import order_key, percent_change

# Panes up to this length keep the decimal order key inside 38 digits:
# 9 digits of pane-relative microseconds, 19 of offset, 10 of partition.
_MAX_PANE_US = 10**9 - 1


def bar_aggregates(price: str = "price", time: str = "event_time",
                   tiebreak: tuple[str, ...] = ("offset", "partition")) -> list[Column]:
    """Aggregates of one bar over the rows of a group (direct plan)."""
    p = F.col(price)
    key = order_key(p, time, tiebreak)
    return [
        F.min_by(p, key).alias("open"),
        F.max(p).alias("high"),
        F.min(p).alias("low"),
        F.max_by(p, key).alias("close"),
        F.avg(p).alias("mean_price"),
        F.stddev_samp(p).alias("price_stddev"),
        F.count(F.lit(1)).alias("tick_count"),
        F.count(p).alias("priced_count"),
    ]


def _seconds(interval: str) -> int:
    n, unit = interval.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600,
             "day": 86400, "days": 86400}[unit.lower()]
    return int(float(n) * scale)


def _finish(bars: DataFrame, key: str) -> DataFrame:
    return bars.select(
        "window_start", "window_end", F.col(key),
        *[c for c in bars.columns if c not in ("window_start", "window_end", key)],
    ).withColumn("change_pct", percent_change(F.col("open"), F.col("close")))


def _direct_bars(ticks, size, slide, key, time, price, tiebreak, watermark, extras) -> DataFrame:
    if watermark and ticks.isStreaming:
        ticks = ticks.withWatermark(time, watermark)
    w = F.window(time, size, slide) if slide and slide != size else F.window(time, size)
    if tuple(tiebreak) == ("offset", "partition") and _seconds(size) * 1_000_000 <= _MAX_PANE_US:
        # Rank ticks inside their window with the decimal key (window-relative
        # microseconds, offset, partition): a hash-based aggregate, also in
        # the streaming state store.
        ticks = ticks.withColumn("window", w)
        p = F.col(price)
        rank = F.when(p.isNotNull(), tick_rank(F.unix_micros(time) - F.unix_micros(F.col("window.start"))))
        aggs = [
            F.min_by(p, rank).alias("open"), F.max(p).alias("high"), F.min(p).alias("low"),
            F.max_by(p, rank).alias("close"), F.avg(p).alias("mean_price"), F.stddev_samp(p).alias("price_stddev"),
            F.count(F.lit(1)).alias("tick_count"), F.count(p).alias("priced_count"),
        ]
        bars = ticks.groupBy(F.col("window"), F.col(key)).agg(*aggs, *[c.alias(n) for n, c in extras.items()])
    else:
        bars = ticks.groupBy(w.alias("window"), F.col(key)).agg(
            *bar_aggregates(price, time, tiebreak), *[c.alias(n) for n, c in extras.items()]
        )
    bars = bars.withColumn("window_start", F.col("window.start")).withColumn("window_end", F.col("window.end")).drop("window")
    return _finish(bars, key)


def tick_rank(relative_us: Column) -> Column:
    """Exact order key: relative microseconds, then offset, then partition, in decimal(38,0)."""
    dec = "decimal(38,0)"
    return (relative_us.cast(dec) * F.lit(Decimal(10**29))
            + F.col("offset").cast(dec) * F.lit(Decimal(10**10)) + F.col("partition").cast(dec))


def pane_summaries(ticks: DataFrame, pane_s: int, key: str | list[str] = "symbol", time: str = "event_time",
                   price: str = "price", extra_means: dict[str, Column] | None = None) -> DataFrame:
    """One row per (key, pane): the mergeable state of a bar over that pane.

    ``key`` is one grouping column or a list of them.

    ``_pane`` is the pane start in epoch microseconds. Open and close carry
    their event times, so merged bars can report when they happened.
    """
    pane_us = pane_s * 1_000_000
    if pane_us > _MAX_PANE_US:
        raise ValueError("panes longer than about 16 minutes overflow the decimal order key")
    us = F.unix_micros(time)
    start_us = us - F.pmod(us, F.lit(pane_us))
    p = F.col(price)
    rank = F.when(p.isNotNull(), tick_rank(us - start_us))
    aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.count(p).alias("_np"),
        F.sum(p).alias("_sum"),
        F.avg(p).alias("_mean"),
        (F.var_pop(p) * F.count(p)).alias("_m2"),
        F.max(p).alias("_hi"),
        F.min(p).alias("_lo"),
        F.min_by(p, rank).alias("_open"),
        F.max_by(p, rank).alias("_close"),
        F.min_by(F.col(time), rank).alias("_open_t"),
        F.max_by(F.col(time), rank).alias("_close_t"),
        F.min(time).alias("_tmin"),
        F.max(time).alias("_tmax"),
    ]
    for name, col in (extra_means or {}).items():
        aggs += [F.sum(col).alias(f"_{name}_s"), F.count(col).alias(f"_{name}_n")]
    keys = [key] if isinstance(key, str) else list(key)
    return ticks.groupBy(*[F.col(k) for k in keys], start_us.alias("_pane")).agg(*aggs)


def merge_panes(panes: DataFrame, group: list[str], extra_means: list[str] = ()) -> DataFrame:
    """Merge pane states into one bar per ``group``.

    Counts, sums and extremes add up directly; open and close are the
    earliest and latest priced panes' values; the variance merges exactly
    with Chan's formula against the group mean.
    """
    win = Window.partitionBy(*group)
    n = F.sum("_np").over(win)
    panes = panes.withColumn("_gmean", F.when(n > 0, F.sum("_sum").over(win) / n))
    gap = F.col("_mean") - F.col("_gmean")
    dev = F.col("_m2") + F.col("_np") * gap * gap
    priced_pane = F.when(F.col("_np") > 0, F.col("_pane"))
    out = [
        F.min_by("_open", priced_pane).alias("open"),
        F.max("_hi").alias("high"),
        F.min("_lo").alias("low"),
        F.max_by("_close", priced_pane).alias("close"),
        F.first("_gmean").alias("mean_price"),
        F.sum(F.when(F.col("_np") > 0, dev)).alias("_M2"),
        F.sum("_n").alias("tick_count"),
        F.sum("_np").alias("priced_count"),
        F.min_by("_open_t", priced_pane).alias("open_time"),
        F.max_by("_close_t", priced_pane).alias("close_time"),
        F.min("_tmin").alias("first_time"),
        F.max("_tmax").alias("last_time"),
    ]
    for name in extra_means:
        out.append(F.when(F.sum(f"_{name}_n") > 0, F.sum(f"_{name}_s") / F.sum(f"_{name}_n")).alias(name))
    bars = panes.groupBy(*group).agg(*out)
    priced = F.col("priced_count")
    return bars.withColumn(
        "price_stddev", F.when(priced >= 2, F.sqrt(F.greatest(F.col("_M2"), F.lit(0.0)) / (priced - 1)))
    ).drop("_M2")


def pane_length(size_s: int, slide_s: int) -> int | None:
    """Longest pane (seconds) that tiles both size and slide and fits the order key."""
    g = math.gcd(size_s, slide_s)
    for pane in range(min(g, _MAX_PANE_US // 1_000_000), 0, -1):
        if g % pane == 0:
            return pane
    return None


def _windows_of_panes(panes, size_s, slide_s, key, extra_means) -> DataFrame:
    slide_us = slide_s * 1_000_000
    span = size_s // slide_s
    # A pane lies in the `span` windows starting 0..span-1 slides before the
    # slide-aligned start at or before it.
    last_ws = F.col("_pane") - F.pmod(F.col("_pane"), F.lit(slide_us))
    if span > 1:
        panes = panes.withColumn(
            "_ws", F.explode(F.sequence(last_ws - F.lit((span - 1) * slide_us), last_ws, F.lit(slide_us)))
        )
    else:
        panes = panes.withColumn("_ws", last_ws)
    bars = merge_panes(panes, [key, "_ws"], list(extra_means))
    ordered = ["window_start", "window_end", key, "open", "high", "low", "close", "mean_price",
               "price_stddev", "tick_count", "priced_count", *extra_means]
    bars = bars.select(
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(size_s * 1_000_000)).alias("window_end"),
        *[c for c in bars.columns if c != "_ws"],
    )
    return _finish(bars.select(*ordered), key)


def window_bars(
    ticks: DataFrame,
    size: str,
    slide: str | None = None,
    key: str = "symbol",
    time: str = "event_time",
    price: str = "price",
    tiebreak: tuple[str, ...] = ("offset", "partition"),
    watermark: str | None = None,
    extra: dict[str, Column] | None = None,
    extra_means: dict[str, str] | None = None,
) -> DataFrame:
    """Bars per ``key`` over epoch-aligned ``[start, start + size)`` windows.

    ``slide`` makes the windows overlap (a tick lands in ``size / slide`` of
    them). ``watermark`` only applies to streaming input, where it bounds the
    state kept for open windows. ``extra_means`` adds means of other columns
    (name -> input column), e.g. the vendor's percent change; ``extra`` adds
    arbitrary aggregates and forces the direct plan.

    ``ticks`` may also be pane states (see :func:`pane_summaries`) whose
    length divides the slide; their means must have the names in ``extra_means``.
    """
    extras = dict(extra or {})
    means = dict(extra_means or {})
    size_s = _seconds(size)
    slide_s = _seconds(slide) if slide else size_s
    if "_pane" in ticks.columns:
        return _windows_of_panes(ticks, size_s, slide_s, key, means)
    pane_s = pane_length(size_s, slide_s) if size_s % slide_s == 0 else None
    pane_ok = (
        not ticks.isStreaming
        and not extras
        and tuple(tiebreak) == ("offset", "partition")
        and pane_s is not None
    )
    if pane_ok:
        panes = pane_summaries(ticks, pane_s, key, time, price, {n: F.col(c) for n, c in means.items()})
        return _windows_of_panes(panes, size_s, slide_s, key, means)
    extras.update({n: F.avg(c) for n, c in means.items()})
    return _direct_bars(ticks, size, slide, key, time, price, tiebreak, watermark, extras)
