"""The serving table: an insert-only log of 30-second bar revisions.

Each write appends the revisions of one micro-batch tagged with its
``batch_id``; the current view keeps the highest batch per bar key
``(symbol, window_start, window_end)``. Replays write identical rows, so the
view is idempotent under retries, and merges are plain "latest wins".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions import utc_text
from tickbars.operators.analytics import rolling_metrics
from tickbars.operators.quotes import json_value, message_key
from tickbars.sources.schemas import SERVING_COLUMNS, SERVING_KEY

DISPLAY_COLUMNS = ["symbol", "window_start", "window_end", "avg_price", "max_price", "min_price"]


def serving_rows(metrics: DataFrame) -> DataFrame:
    """Rolling-metrics bars reshaped into the serving table's eleven columns."""
    return metrics.select(
        "symbol",
        F.col("period_start").alias("window_start"),
        F.col("period_end").alias("window_end"),
        "avg_price", "max_price", "min_price", "tick_count", "price_stddev",
        "period_open", "period_close", "period_change_pct",
    )


def current_view(log: DataFrame, with_revisions: bool = True) -> DataFrame:
    """Latest revision (highest batch_id) of each bar; a NULL symbol is a key of its own.

    One hash aggregate takes all columns from the winning revision, so the log is
    dealt out once, and revisions and replayed copies of a bar are combined before that.
    """
    values = [F.max_by(c, "batch_id").alias(c) for c in SERVING_COLUMNS if c not in SERVING_KEY]
    revisions = [F.count_distinct("batch_id").alias("revisions")] if with_revisions else []
    latest = log.where(F.col("batch_id").isNotNull()).groupBy(*SERVING_KEY).agg(*values, F.max("batch_id").alias("batch_id"), *revisions)
    return latest.select(*SERVING_COLUMNS, "batch_id", *(["revisions"] if with_revisions else []))


def upsert(target: DataFrame, incoming_log: DataFrame) -> DataFrame:
    """Merge newer log rows into a current view: the higher batch_id wins per bar.

    Merging the same rows again changes nothing.
    """
    cols = SERVING_COLUMNS + ["batch_id"]
    return current_view(target.select(*cols).unionByName(incoming_log.select(*cols)), with_revisions=False)


def compact_log(log: DataFrame) -> DataFrame:
    """The serving log reduced to the current revision of each bar, with its batch_id.

    Readers of the compacted log see the same current view; older revisions
    and replayed copies are gone, which bounds the log's growth.
    """
    return current_view(log, with_revisions=False)


def latest_bars(view: DataFrame, n: int = 50, since=None) -> DataFrame:
    """Newest ``n`` bars: window_start desc, symbol asc (NULL last), window_end desc.

    A distributed top-n (each task keeps its best ``n``), then positions 1..n.
    """
    if since is not None:
        view = view.where(F.col("window_start") >= F.lit(since).cast("timestamp"))
    order = [F.col("window_start").desc(), F.col("symbol").asc_nulls_last(), F.col("window_end").desc()]
    top = view.select(*DISPLAY_COLUMNS).orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def dashboard_payload(latest: DataFrame) -> DataFrame:
    """The latest bars as one JSON document ``{"data": [...]}`` in position order."""
    item = F.struct(
        "position",
        "symbol",
        utc_text(F.col("window_start")).alias("window_start"),
        utc_text(F.col("window_end")).alias("window_end"),
        "avg_price", "max_price", "min_price",
    )
    rows = F.array_sort(F.collect_list(item))  # sorts by position, the first field
    data = F.transform(rows, lambda r: r.dropFields("position"))
    return latest.agg(F.to_json(F.struct(data.alias("data")), {"ignoreNullFields": "false"}).alias("payload"))


def bar_messages(metrics: DataFrame) -> DataFrame:
    """Rolling bars as keyed JSON messages for a result topic (nulls kept, UTC times)."""
    fields = [
        utc_text(F.col(c)).alias(c) if c in ("period_start", "period_end") else F.col(c)
        for c in metrics.columns
    ]
    return metrics.select(
        "symbol", "period_start",
        message_key(F.col("symbol")).alias("key"),
        json_value(fields, [name for name, kind in metrics.dtypes if kind == "double"]).alias("value"),
    )


def replay_audit(log: DataFrame) -> DataFrame:
    """Per micro-batch: rows, distinct rows, replayed copies, new and revised bars."""
    rows = log.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = log.distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    bars = log.select(*SERVING_KEY, "batch_id").distinct()
    first = Window.partitionBy(*SERVING_KEY)
    bars = bars.withColumn("_first", F.min("batch_id").over(first))
    kinds = bars.groupBy("batch_id").agg(
        F.count(F.when(F.col("batch_id") == F.col("_first"), 1)).alias("new_bars"),
        F.count(F.when(F.col("batch_id") > F.col("_first"), 1)).alias("revised_bars"),
    )
    out = rows.join(distinct_rows, "batch_id").join(kinds, "batch_id")
    return out.select(
        "batch_id", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        "new_bars", "revised_bars",
    )


def _null_safe_key(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def backfill(view: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Serving table after a backfill: recomputed bars replace stored ones by key."""
    stored = view.select(*SERVING_COLUMNS)
    fresh = recomputed.select(*SERVING_COLUMNS)
    kept = stored.join(fresh, _null_safe_key(stored, fresh, SERVING_KEY), "left_anti")
    return kept.unionByName(fresh)


_DOUBLES = ["avg_price", "max_price", "min_price", "price_stddev", "period_open", "period_close", "period_change_pct"]


def _close(a, b, rel: float):
    both_null = a.isNull() & b.isNull()
    near = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return both_null | (a.isNotNull() & b.isNotNull() & ((a == b) | near))


def reconciliation(view: DataFrame, recomputed: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Classify each bar as match, mismatch, only_stored or only_recomputed."""
    s = view.select(*[F.col(c).alias(f"s_{c}") for c in SERVING_COLUMNS])
    r = recomputed.select(*[F.col(c).alias(f"r_{c}") for c in SERVING_COLUMNS])
    j = s.join(
        r,
        F.col("s_symbol").eqNullSafe(F.col("r_symbol")) & (F.col("s_window_start") == F.col("r_window_start")),
        "full_outer",
    )
    same = F.col("s_tick_count") == F.col("r_tick_count")
    for c in _DOUBLES:
        same = same & _close(F.col(f"s_{c}"), F.col(f"r_{c}"), rel)
    status = (
        F.when(F.col("r_window_start").isNull(), F.lit("only_stored"))
        .when(F.col("s_window_start").isNull(), F.lit("only_recomputed"))
        .when(same, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        F.coalesce("s_symbol", "r_symbol").alias("symbol"),
        F.coalesce("s_window_start", "r_window_start").alias("window_start"),
        status.alias("status"),
        F.col("s_tick_count").alias("stored_count"),
        F.col("r_tick_count").alias("recomputed_count"),
    )


def recomputed_serving_rows(ticks: DataFrame) -> DataFrame:
    """Serving rows recomputed from ticks (30-second bars sliding by 10 seconds)."""
    return serving_rows(rolling_metrics(ticks, watermark=None))


# Reference SQL (DuckDB dialect, view ``stock_aggregates``) stating what the
# serving-table reports return; the tests compare the jobs with it.
CURRENT_VIEW_SQL = """
WITH rev AS (
  SELECT symbol, window_start, window_end, max(batch_id) AS latest, count(DISTINCT batch_id) AS revisions
  FROM stock_aggregates GROUP BY symbol, window_start, window_end
)
SELECT DISTINCT s.symbol, s.window_start, s.window_end, s.avg_price, s.max_price, s.min_price, s.tick_count,
       s.price_stddev, s.period_open, s.period_close, s.period_change_pct, s.batch_id, r.revisions
FROM stock_aggregates s JOIN rev r
  ON s.symbol IS NOT DISTINCT FROM r.symbol AND s.window_start = r.window_start
 AND s.window_end = r.window_end AND s.batch_id = r.latest
"""

LATEST_BARS_SQL = f"""
WITH cur AS ({CURRENT_VIEW_SQL})
SELECT symbol, window_start, window_end, avg_price, max_price, min_price,
       row_number() OVER (ORDER BY window_start DESC, symbol ASC NULLS LAST, window_end DESC) AS position
FROM cur ORDER BY position LIMIT 50
"""

REPLAY_AUDIT_SQL = """
WITH r AS (SELECT batch_id, count(*) AS rows FROM stock_aggregates GROUP BY batch_id),
d AS (SELECT batch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM stock_aggregates) GROUP BY batch_id),
b AS (SELECT DISTINCT symbol, window_start, window_end, batch_id FROM stock_aggregates),
f AS (SELECT *, min(batch_id) OVER (PARTITION BY symbol, window_start, window_end) AS first_batch FROM b)
SELECT r.batch_id, r.rows, d.distinct_rows, r.rows - d.distinct_rows AS duplicate_rows,
       count(*) FILTER (WHERE f.batch_id = f.first_batch) AS new_bars,
       count(*) FILTER (WHERE f.batch_id > f.first_batch) AS revised_bars
FROM r JOIN d USING (batch_id) JOIN f USING (batch_id)
GROUP BY r.batch_id, r.rows, d.distinct_rows
"""

COMPACT_LOG_SQL = f"""
SELECT symbol, window_start, window_end, avg_price, max_price, min_price, tick_count, price_stddev,
       period_open, period_close, period_change_pct, batch_id
FROM ({CURRENT_VIEW_SQL})
"""
