"""Reports over ticks already landed by the landing job.

The landing job decodes every message once and stores typed ticks
partitioned by ``trade_date``. Reports built here read only the columns they
need and only the dates asked for, instead of re-parsing JSON per report.
Each function is ``report(spark, landed_path, start_date=None, end_date=None)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import analytics, sequences, summaries
from tickbars.sources import tables

_COLUMNS = ["partition", "offset", "symbol", "event_time", "price", "percent_change"]


def landed_ticks(spark: SparkSession, path: str, start_date: str | None = None,
                 end_date: str | None = None) -> DataFrame:
    """Analytic ticks (symbol present) from the landed table, pruned by date and column."""
    t = tables.decoded_ticks(spark, path, start_date, end_date)
    return t.where(F.col("symbol").isNotNull()).select(*_COLUMNS)


def moving_averages(spark, path, start_date=None, end_date=None) -> DataFrame:
    return analytics.moving_averages(landed_ticks(spark, path, start_date, end_date))


def rolling_metrics(spark, path, start_date=None, end_date=None) -> DataFrame:
    return analytics.rolling_metrics(landed_ticks(spark, path, start_date, end_date))


def minute_bars(spark, path, start_date=None, end_date=None) -> DataFrame:
    return analytics.minute_bars(landed_ticks(spark, path, start_date, end_date))


def price_spikes(spark, path, start_date=None, end_date=None) -> DataFrame:
    return analytics.price_spikes(landed_ticks(spark, path, start_date, end_date))


def top_movers(spark, path, start_date=None, end_date=None) -> DataFrame:
    return analytics.top_movers(landed_ticks(spark, path, start_date, end_date))


def daily_bars(spark, path, start_date=None, end_date=None) -> DataFrame:
    return summaries.daily_bars(landed_ticks(spark, path, start_date, end_date))


def tick_returns(spark, path, start_date=None, end_date=None) -> DataFrame:
    return sequences.tick_returns(landed_ticks(spark, path, start_date, end_date))
