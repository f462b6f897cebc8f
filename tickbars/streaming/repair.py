"""One-minute bars of a live stream that lose no late tick.

A bar closes once the newest broker time is a minute past its end, and is then
stored once. Ticks for closed bars go to a table of late ticks, which
:meth:`RepairedBars.merge_late` merges into the stored bars. Spark's own
watermark would drop those ticks, and a quote time from a wrong clock could
close bars too early; broker times only grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions import floor_time, percent_change, utc_date
from tickbars.operators.bars import tick_rank
from tickbars.operators.decode import analytic_ticks
from tickbars.sources.versions import VersionedTable
from tickbars.streaming import sinks
from tickbars.streaming.stored import DAY, TICK_SCHEMA, compact_days

MINUTE = 60_000_000
KEY = ["symbol", "window_start"]
#: Group of the bars that may still change; closed ones are grouped by date.
OPEN = "open"
#: Parts of one date that are joined into one.
JOIN_AT = 50

#: A bar that can be merged with another part of itself: ranks tell which open or close counts,
#: and ``squares`` is the sum of squared distances from the mean.
BAR_STATE = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("open", T.DoubleType()), T.StructField("open_rank", T.DecimalType(38, 0)),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("close_rank", T.DecimalType(38, 0)),
    T.StructField("mean_price", T.DoubleType()), T.StructField("squares", T.DoubleType()),
    T.StructField("tick_count", T.LongType()), T.StructField("priced_count", T.LongType()), T.StructField("late_ticks", T.LongType())])


def bar_states(ticks: DataFrame, late: bool = False) -> DataFrame:
    """One mergeable row per symbol and minute of ``ticks``."""
    price, start = F.col("price"), floor_time(F.col("event_time"), 60)
    rank = F.when(price.isNotNull(), tick_rank(F.unix_micros("event_time") - F.unix_micros(start)))
    return ticks.groupBy("symbol", start.alias("window_start")).agg(
        F.min_by(price, rank).alias("open"), F.min(rank).alias("open_rank"), F.max(price).alias("high"), F.min(price).alias("low"),
        F.max_by(price, rank).alias("close"), F.max(rank).alias("close_rank"), F.avg(price).alias("mean_price"),
        (F.var_pop(price) * F.count(price)).alias("squares"), F.count(F.lit(1)).alias("tick_count"), F.count(price).alias("priced_count"),
        (F.count(F.lit(1)) if late else F.lit(0).cast("long")).alias("late_ticks"))


def merge_states(states: DataFrame) -> DataFrame:
    """One row per bar from several parts of it; a bar has at most a stored and a new part."""
    n, parts = F.col("priced_count"), Window.partitionBy(*KEY)
    mean = F.sum(F.col("mean_price") * n).over(parts) / F.nullif(F.sum(n).over(parts), F.lit(0))
    gap = F.col("mean_price") - F.col("_mean")
    return states.withColumn("_mean", mean).groupBy(*KEY).agg(
        F.min_by("open", "open_rank").alias("open"), F.min("open_rank").alias("open_rank"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "close_rank").alias("close"), F.max("close_rank").alias("close_rank"), F.first("_mean").alias("mean_price"),
        F.sum(F.col("squares") + n * gap * gap).alias("squares"), *[F.sum(c).alias(c) for c in ("tick_count", "priced_count", "late_ticks")])


class RepairedBars:
    """Stored one-minute bars and the ticks that came too late for them, under one folder."""

    def __init__(self, spark: SparkSession, path: str, lateness_seconds: int = 60):
        self.bars = VersionedTable(spark, f"{path}/bars", BAR_STATE)
        self.late = VersionedTable(spark, f"{path}/late", TICK_SCHEMA)
        self.lateness = lateness_seconds * 1_000_000

    def take(self, messages: DataFrame, writer: str, batch_id: int) -> None:
        """Add a micro-batch of messages. A repeated batch changes nothing."""
        marks = self.bars.state()["marks"]
        if marks.get(writer, -1) >= batch_id:
            return
        ticks = analytic_ticks(messages, broker_time=True).persist()
        try:
            newest = ticks.agg(F.max(F.unix_micros("broker_time"))).first()[0]
            if newest is None:
                return
            closed = marks.get("closed_until", 0)
            until = max(closed, newest - self.lateness)
            is_late = F.unix_micros(floor_time(F.col("event_time"), 60)) + MINUTE <= closed
            # Late ticks come first: if the run ends here, the repeated batch finds the same ones and keeps them once.
            self.late.append(ticks.where(is_late).withColumn(DAY, utc_date(F.col("event_time")).cast("string")), writer, batch_id, DAY)
            new = bar_states(ticks.where(~is_late))
            self.bars.rewrite(lambda still_open: self._placed(merge_states(still_open.unionByName(new)), until),
                              writer, batch_id, DAY, [OPEN], {"closed_until": until})
        finally:
            ticks.unpersist()
        compact_days(self.bars, JOIN_AT, lambda rows: rows)

    @staticmethod
    def _placed(bars: DataFrame, until: int) -> DataFrame:
        closed = F.unix_micros("window_start") + MINUTE <= until
        return bars.withColumn(DAY, F.when(closed, utc_date(F.col("window_start")).cast("string")).otherwise(OPEN))

    def merge_late(self) -> None:
        """Merge the late ticks that came since the last merge into their bars. Other dates stay untouched."""
        version, done = self.late.state()["version"], self.bars.state()["marks"].get("late", 0)
        if version == done:
            return
        new, day = self.late.read(after=done), utc_date(F.col("window_start")).cast("string")
        late = bar_states(new, late=True)
        days = [r[0] for r in late.select(day).distinct().collect()]
        self.bars.rewrite(lambda stored: merge_states(stored.unionByName(late)).withColumn(DAY, day), "late", version, DAY, days)

    def table(self) -> DataFrame:
        """All bars, also those still open, and how many ticks of each came late."""
        n = F.col("priced_count")
        return self.bars.read().select(
            "window_start", "symbol", "open", "high", "low", "close", "mean_price",
            F.when(n > 1, F.sqrt(F.col("squares") / (n - 1))).alias("price_stddev"), "tick_count", "priced_count",
            percent_change(F.col("open"), F.col("close")).alias("change_pct"), "late_ticks")


def start_repaired_bars(messages: DataFrame, bars: RepairedBars, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep ``bars`` current as messages arrive in order of broker time. Run ``bars.merge_late`` as often as repairs are wanted."""
    return sinks.start_batches(messages, checkpoint, lambda rows, batch_id: bars.take(rows, checkpoint, batch_id),
                               "append", "repaired_bars", available_now)
