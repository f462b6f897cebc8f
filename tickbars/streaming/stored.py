"""Stored results that are kept current as messages land: a compacted serving log, ten-second bars, and the table behind the dashboard.

Each step takes what the table before it gained since the step's last run, and
notes in its own table how far it came, in the same change as its rows. A step
that broke off can simply run again, and a repeated delivery changes nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickbars.config import fresh_dir
from tickbars.functions import floor_time, utc_date
from tickbars.operators.bars import pane_summaries
from tickbars.operators.decode import ANALYTIC_COLUMNS, analytic_ticks
from tickbars.operators.quotes import quote_messages
from tickbars.operators.serving import compact_log, recomputed_serving_rows
from tickbars.plans.ingest import outbox, post
from tickbars.sources.schemas import SERVING_COLUMNS, SERVING_SCHEMA
from tickbars.sources.versions import VersionedTable
from tickbars.streaming import sinks

DAY = "_day"
BAR_SECONDS = 10
#: Parts of one day in a serving log that set off its compaction.
COMPACT_AT = 4

TICK_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("price", T.DoubleType()), T.StructField("percent_change", T.DoubleType())])
BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("open", T.DoubleType()), T.StructField("open_time", T.TimestampType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()), T.StructField("close_time", T.TimestampType()),
    T.StructField("mean_price", T.DoubleType()), T.StructField("price_stddev", T.DoubleType()),
    T.StructField("tick_count", T.LongType()), T.StructField("priced_count", T.LongType()),
    T.StructField("avg_change_pct", T.DoubleType()), T.StructField("change_count", T.LongType())])


def _days(rows: DataFrame, time: str) -> list[str]:
    """The UTC dates in ``rows``, one value for each."""
    return [str(r[0]) for r in rows.select(utc_date(F.col(time))).distinct().collect()]


def _with_day(rows: DataFrame, time: str) -> DataFrame:
    return rows.withColumn(DAY, utc_date(F.col(time)).cast("string"))


# --- serving log ---------------------------------------------------------------------

def serving_log(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, SERVING_SCHEMA)


def compact_days(log: VersionedTable, parts: int = COMPACT_AT, change: Callable[[DataFrame], DataFrame] = compact_log,
                 time: str = "window_start") -> None:
    """Reduce each day that has at least ``parts`` parts to one, by default with only the current revision of its bars.

    Other days stay untouched.
    """
    counts = Counter(log.state()["parts"].values())
    if days := [day for day, n in counts.items() if n >= parts]:
        log.rewrite(lambda rows: _with_day(change(rows), time), by=DAY, groups=days)


def start_compacted_log(revisions: DataFrame, log: VersionedTable, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append each micro-batch of bar revisions to ``log`` once, and compact the days that have grown in between."""
    def write(rows: DataFrame, batch_id: int) -> None:
        log.append(_with_day(rows, "window_start"), checkpoint, batch_id, DAY)
        compact_days(log)

    return sinks.start_batches(revisions, checkpoint, write, "append", "serving_log", available_now)


def merge_bars(view: VersionedTable, bars: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the days of ``view`` that ``bars`` touch by ``merge(stored rows, bars)``, in one step. Other days stay untouched."""
    path = fresh_dir(view.spark, "bars")
    bars.write.parquet(path)
    bars = view.spark.read.parquet(path)
    view.rewrite(lambda stored: _with_day(merge(stored, bars), "window_start"), by=DAY, groups=_days(bars, "window_start"))


def stored_view(spark: SparkSession, path: str, bars: DataFrame) -> VersionedTable:
    """The table of current bars at ``path``, which begins with ``bars`` if there is none yet."""
    view = VersionedTable(spark, path, T.StructType([f for f in SERVING_SCHEMA if f.name in bars.columns]))
    view.append(_with_day(bars, "window_start"), "first", 0, DAY)
    return view


# --- stored ten-second bars ------------------------------------------------------------

class StoredBars:
    """Ticks as they landed and the ten-second bars made of them, both by date, under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.ticks = VersionedTable(spark, f"{path}/ticks", TICK_SCHEMA)
        self.bars = VersionedTable(spark, f"{path}/bars", BAR_SCHEMA)

    def land(self, messages: DataFrame, writer: str | None = None, mark: int | None = None) -> None:
        """Add the ticks of a delivery that are not there yet, by partition and offset."""
        path = fresh_dir(self.spark, "delivery")
        analytic_ticks(messages).dropDuplicates(["partition", "offset"]).write.parquet(path)
        ticks = self.spark.read.parquet(path)
        known = self.ticks.read(_days(ticks, "event_time")).select("partition", "offset")
        new = ticks.join(known, ["partition", "offset"], "left_anti")
        self.ticks.append(_with_day(new, "event_time"), writer, mark, DAY)

    def refresh(self) -> None:
        """Make the bars of ticks landed since the last refresh anew; dates without such ticks stay untouched."""
        version, done = self.ticks.state()["version"], self.bars.state()["marks"].get("ticks", 0)
        if version == done:
            return
        new, key = self.ticks.read(after=done), ["symbol", "window_start"]
        days = _days(new, "event_time")
        start = floor_time(F.col("event_time"), BAR_SECONDS).alias("window_start")
        touched = new.select("symbol", start).distinct()
        ticks = self.ticks.read(days).select("*", start).join(touched, key, "left_semi")
        made = ten_second_bars(ticks)
        self.bars.rewrite(lambda old: _with_day(old.join(touched, key, "left_anti").unionByName(made), "window_start"),
                          "ticks", version, DAY, days)

    def states(self, days: list[str] | None = None) -> DataFrame:
        """The bars as states that every bar report takes in place of ticks, for instance ``analytics.moving_averages``."""
        bars, n = self.bars.read(days), F.col("priced_count")
        return bars.select(
            "symbol", F.unix_micros("window_start").alias("_pane"), F.col("tick_count").alias("_n"), n.alias("_np"),
            (F.col("mean_price") * n).alias("_sum"), F.col("mean_price").alias("_mean"),
            F.coalesce(F.col("price_stddev") * F.col("price_stddev") * (n - 1), F.when(n > 0, 0.0)).alias("_m2"),
            F.col("high").alias("_hi"), F.col("low").alias("_lo"), F.col("open").alias("_open"), F.col("close").alias("_close"),
            F.col("open_time").alias("_open_t"), F.col("close_time").alias("_close_t"), F.col("open_time").alias("_tmin"), F.col("close_time").alias("_tmax"),
            (F.col("avg_change_pct") * F.col("change_count")).alias("_avg_change_pct_s"), F.col("change_count").alias("_avg_change_pct_n"))


def ten_second_bars(ticks: DataFrame) -> DataFrame:
    """One row per symbol and ten seconds, with all that wider bars need."""
    s = pane_summaries(ticks.select(*ANALYTIC_COLUMNS), BAR_SECONDS, extra_means={"change": F.col("percent_change")})
    return s.select(
        "symbol", F.timestamp_micros("_pane").alias("window_start"), F.col("_open").alias("open"), F.col("_open_t").alias("open_time"),
        F.col("_hi").alias("high"), F.col("_lo").alias("low"), F.col("_close").alias("close"), F.col("_close_t").alias("close_time"),
        F.col("_mean").alias("mean_price"), F.when(F.col("_np") > 1, F.sqrt(F.col("_m2") / (F.col("_np") - 1))).alias("price_stddev"),
        F.col("_n").alias("tick_count"), F.col("_np").alias("priced_count"),
        F.when(F.col("_change_n") > 0, F.col("_change_s") / F.col("_change_n")).alias("avg_change_pct"), F.col("_change_n").alias("change_count"))


def start_stored_bars(messages: DataFrame, stored: StoredBars, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Land each delivery of tick messages and refresh the bars it touches, late ticks included."""
    def write(rows: DataFrame, batch_id: int) -> None:
        stored.land(rows, checkpoint, batch_id)
        stored.refresh()

    return sinks.start_batches(messages, checkpoint, write, "append", "stored_bars", available_now)


# --- from vendor replies to the dashboard ------------------------------------------------

class Dashboard:
    """Everything between vendor replies and the dashboard's table: the outbox of quotes, their bars, and the serving log.

    ``sink(rows, version)`` may also write each change elsewhere, for instance
    ``sources.jdbc.merge_writer``; the same version always has the same bars.
    """

    def __init__(self, spark: SparkSession, path: str, sink: Callable[[DataFrame, int], None] | None = None):
        self.box, self.stored, self.log = outbox(spark, f"{path}/outbox"), StoredBars(spark, f"{path}/stored"), serving_log(spark, f"{path}/serving")
        self.sink = sink

    def take(self, replies: DataFrame) -> None:
        """Post the valid replies as tick messages, once each, and bring bars and serving table up to date."""
        post(quote_messages(replies), self.box)
        version, done = self.box.state()["version"], self.stored.ticks.state()["marks"].get("outbox", 0)
        if version > done:
            sent = self.box.read(after=done).select(
                "key", "value", F.lit(0).alias("partition"), F.col("request_id").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"))
            self.stored.land(sent, "outbox", version)
        self.stored.refresh()
        self.serve()

    def serve(self) -> None:
        """Write the 30-second bars that new ticks changed to the serving log."""
        ticks = self.stored.ticks
        version, done = ticks.state()["version"], self.log.state()["marks"].get("ticks", 0)
        if version == done:
            return
        new = ticks.read(after=done)
        # A tick counts for the windows that start up to 20 seconds before its own ten seconds.
        starts = F.explode(F.array(*[floor_time(F.col("event_time"), BAR_SECONDS) - F.expr(f"INTERVAL {s} SECONDS") for s in (0, 10, 20)]))
        touched = new.select("symbol", starts.alias("window_start")).distinct()
        around = new.select(F.explode(F.array(*[F.col("event_time") + F.expr(f"INTERVAL {s} SECONDS") for s in (-30, 0, 30)])).alias("time"))
        # Those windows need the ten-second bars from 20 seconds before to 20 seconds after.
        near = touched.select("symbol", F.explode(F.array(*[F.unix_micros("window_start") + s * 1_000_000 for s in (0, 10, 20)])).alias("_pane")).distinct()
        states = self.stored.states(_days(around, "time")).join(near, ["symbol", "_pane"], "left_semi")
        bars = recomputed_serving_rows(states).join(touched, ["symbol", "window_start"], "left_semi")
        rows = bars.withColumn("batch_id", F.lit(version).cast("long"))
        if self.sink is not None:
            self.sink(rows, version)
        self.log.append(_with_day(rows, "window_start"), "ticks", version, DAY)
        compact_days(self.log)

    def table(self) -> DataFrame:
        """The serving table: one row per bar."""
        return compact_log(self.log.read()).select(*SERVING_COLUMNS)


def start_dashboard(replies: DataFrame, dashboard: Dashboard, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the dashboard's table current as vendor replies land."""
    return sinks.start_batches(replies, checkpoint, lambda rows, _: dashboard.take(rows), "append", "quotes_to_dashboard", available_now)
