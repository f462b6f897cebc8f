"""Batch jobs: read the landed tables in ``folder`` and build one report.

Every job has the signature ``job(spark, folder) -> DataFrame``; ``folder``
holds ``tick_messages.parquet``, ``vendor_responses.parquet``,
``stock_aggregates.parquet`` and ``watchlist.parquet``. Jobs return lazy
DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.config import fresh_dir
from tickbars.operators import (
    analytics,
    decode,
    models,
    quality,
    quotes,
    recovery,
    sequences,
    serving,
    signals,
    sketches,
    summaries,
    watchlist,
)
from tickbars.sources import tables
from tickbars.sources.schemas import SERVING_COLUMNS
from tickbars.streaming.stored import merge_bars, stored_view


QUOTE_SOURCE = "quotes_api"


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return decode.analytic_ticks(tables.tick_messages(spark, folder))


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_ticks(tables.tick_messages(spark, folder))


# --- decoding and message hygiene -------------------------------------------

def decode_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded(spark, folder)


def corrupt_messages(spark: SparkSession, folder: str) -> DataFrame:
    return decode.corrupt_messages(tables.tick_messages(spark, folder))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return decode.payload_schema_drift(tables.tick_messages(spark, folder))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    from tickbars.operators.encode import encode_ticks

    return encode_ticks(_decoded(spark, folder).where(F.col("symbol").isNotNull()))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_deliveries(tables.tick_messages(spark, folder))


def dedupe_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_ticks(tables.tick_messages(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(tables.tick_messages(spark, folder))


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    return quality.feed_health(tables.tick_messages(spark, folder))


def quote_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quote_consistency(_decoded(spark, folder))


# --- bars --------------------------------------------------------------------

def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.moving_averages(_ticks(spark, folder))


def moving_averages_15min(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.moving_averages(_ticks(spark, folder), "15 minutes", "1 minute", "15min")


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_spikes(_ticks(spark, folder))


def rolling_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_metrics(_ticks(spark, folder))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_movers(_ticks(spark, folder))


def top_movers_20(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_movers(_ticks(spark, folder), limit=20)


def gainers_losers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.gainers_losers(_ticks(spark, folder))


def simple_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.simple_summary(_ticks(spark, folder))


def tick_activity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.tick_activity(_ticks(spark, folder))


def minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.minute_bars(_ticks(spark, folder))


def hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_bars(_ticks(spark, folder))


def daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.daily_bars(_ticks(spark, folder))


def symbol_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.symbol_summary(_ticks(spark, folder))


def spike_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.spike_counts(_ticks(spark, folder))


def spike_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.spike_episodes(_ticks(spark, folder))


def volatility_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.volatility_ranking(_ticks(spark, folder))


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.market_breadth(_ticks(spark, folder))


# --- signals -------------------------------------------------------------------

def crossover_backtest(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Result of trading by average crossovers; the single trades are stored in ``trades`` under ``path``."""
    path = path or fresh_dir(spark, "crossover_backtest")
    signals.minute_prices(_ticks(spark, folder)).write.parquet(f"{path}/minutes")
    signals.crossover_trades(spark.read.parquet(f"{path}/minutes")).write.parquet(f"{path}/trades")
    return signals.crossover_backtest(spark.read.parquet(f"{path}/trades"))


def ma_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    return signals.ma_crossovers(_ticks(spark, folder))


def spike_aftermath(spark: SparkSession, folder: str) -> DataFrame:
    return signals.spike_aftermath(_ticks(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return signals.max_drawdown(_ticks(spark, folder))


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    return signals.market_beta(_ticks(spark, folder))


def late_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.late_restatements(decode.analytic_ticks(tables.tick_messages(spark, folder), broker_time=True))


# --- tick sequences -----------------------------------------------------------

def tick_returns(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.tick_returns(_ticks(spark, folder))


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.realized_volatility(_ticks(spark, folder))


def ewma_prices(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.ewma_prices(_ticks(spark, folder))


def price_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.price_snapshots(_ticks(spark, folder))


def session_windows(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.session_windows(_ticks(spark, folder))


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.feed_gaps(_ticks(spark, folder))


def frozen_prices(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.frozen_prices(_ticks(spark, folder))


# --- sketches -----------------------------------------------------------------

def approx_window_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_window_quantiles(_ticks(spark, folder))


def approx_distinct_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_symbols(_ticks(spark, folder))


def heavy_hitter_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_symbols(_ticks(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.price_outliers(_ticks(spark, folder))


# --- vendor quotes ---------------------------------------------------------------

def normalize_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return quotes.normalize_quotes(tables.vendor_responses(spark, folder), QUOTE_SOURCE)


def rejected_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return quotes.rejected_quotes(tables.vendor_responses(spark, folder))


def vendor_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quotes.vendor_status_summary(tables.vendor_responses(spark, folder))


def _valid_quotes(spark: SparkSession, folder: str) -> DataFrame:
    replies = quotes.validated_replies(tables.vendor_responses(spark, folder))
    return replies.where(F.col("reason").isNull()).select("request_id", "symbol", "fetched_at", F.col("c").alias("current_price"))


def feed_vs_vendor_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.feed_vs_vendor_check(_valid_quotes(spark, folder), _decoded(spark, folder))


def merged_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.merged_price_history(_ticks(spark, folder), _valid_quotes(spark, folder))


# --- watchlists -------------------------------------------------------------------

def watchlist_filter(spark: SparkSession, folder: str, list_name: str = "core") -> DataFrame:
    t = watchlist.watchlist_filter(_decoded(spark, folder), tables.watchlist(spark, folder), list_name)
    return t.select("partition", "offset", "symbol", "event_time", "price", "percent_change")


def watchlist_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return watchlist.watchlist_coverage(_decoded(spark, folder), tables.watchlist(spark, folder))


def watchlist_digest(spark: SparkSession, folder: str) -> DataFrame:
    return watchlist.watchlist_digest(_ticks(spark, folder), tables.watchlist(spark, folder))


def return_correlations(spark: SparkSession, folder: str, list_name: str = "core") -> DataFrame:
    return watchlist.return_correlations(_ticks(spark, folder), tables.watchlist(spark, folder), list_name)


# --- serving table -----------------------------------------------------------------

def serving_rows(spark: SparkSession, folder: str) -> DataFrame:
    return serving.recomputed_serving_rows(_ticks(spark, folder))


def serving_current_view(spark: SparkSession, folder: str) -> DataFrame:
    return serving.current_view(tables.stock_aggregates(spark, folder))


def serving_compaction(spark: SparkSession, folder: str) -> DataFrame:
    return serving.compact_log(tables.stock_aggregates(spark, folder))


def serving_upsert(spark: SparkSession, folder: str, batch_id: int | None = None, path: str | None = None) -> DataFrame:
    """Merge the log's batches after ``batch_id`` into the table of current bars at ``path``, and return the table.

    A new table begins with the bars up to ``batch_id``. Merging again changes nothing.
    """
    log = tables.stock_aggregates(spark, folder)
    if batch_id is None:
        # Lower median of the distinct batch ids; one scalar reaches the driver.
        distinct = log.select("batch_id").distinct()
        batch_id = distinct.agg(F.percentile_approx("batch_id", 0.5, 1_000_000)).first()[0]
    target = serving.current_view(log.where(F.col("batch_id") <= batch_id), with_revisions=False)
    view = stored_view(spark, path or fresh_dir(spark, "serving_upsert"), target)
    merge_bars(view, log.where(F.col("batch_id") > batch_id), serving.upsert)
    return view.read()


def latest_bars(spark: SparkSession, folder: str, n: int = 50, since=None) -> DataFrame:
    return serving.latest_bars(serving.current_view(tables.stock_aggregates(spark, folder), False), n, since)


def dashboard_latest(spark: SparkSession, folder: str) -> DataFrame:
    return latest_bars(spark, folder, 50)


def dashboard_api_json(spark: SparkSession, folder: str) -> DataFrame:
    return serving.dashboard_payload(latest_bars(spark, folder, 50))


def bar_messages(spark: SparkSession, folder: str) -> DataFrame:
    return serving.bar_messages(analytics.rolling_metrics(_ticks(spark, folder)))


def serving_replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    return serving.replay_audit(tables.stock_aggregates(spark, folder))


def serving_backfill(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Replace bars of the table at ``path`` by those recomputed from ticks, and return the table.

    A new table begins with the current bars of the serving log. A rerun changes nothing.
    """
    current = serving.current_view(tables.stock_aggregates(spark, folder), False).select(*SERVING_COLUMNS)
    view = stored_view(spark, path or fresh_dir(spark, "serving_backfill"), current)
    merge_bars(view, serving.recomputed_serving_rows(_ticks(spark, folder)), serving.backfill)
    return view.read()


def serving_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    view = serving.current_view(tables.stock_aggregates(spark, folder), False)
    return serving.reconciliation(view, serving.recomputed_serving_rows(_ticks(spark, folder)))


# --- models -------------------------------------------------------------------------

def spike_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.spike_forecast(_ticks(spark, folder))


def volatility_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.volatility_forecast(_ticks(spark, folder))


def symbol_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.symbol_clusters(_ticks(spark, folder))
