"""Feed quality: retried deliveries, lateness, faults and consistency checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions import floor_time, seconds_between
from tickbars.operators.decode import ANALYTIC_TICKS_SQL, DECODED_MESSAGES_SQL, decode_ticks
from tickbars.operators.quotes import VALIDATED_REPLIES_SQL
from tickbars.operators.sequences import SEGMENT, segmented
from tickbars.sources.schemas import TICK_COLUMNS


def _non_empty(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("value").isNotNull() & (F.length("value") > 0))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Groups of messages with the same key and payload bytes, seen twice or more.

    A NULL key is a group of its own; empty and NULL payloads are ignored.
    """
    g = _non_empty(messages).groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("partition").alias("partitions"),
    )
    return g.where(F.col("copies") >= 2).select(
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("raw"),
        "copies", "first_offset", "last_offset", "partitions",
    )


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One message per distinct non-empty (key, value): the smallest offset, then partition.

    A hash aggregate per (key, value) keeps the smallest ``offset * 10^10 +
    partition`` (exact in decimal(38,0)) and that delivery's broker time, so
    even a payload retried millions of times is combined map-side instead of
    landing in one task. Copies share key and value, so the kept message is
    rebuilt from the group.
    """
    dec = "decimal(38,0)"
    packed = F.col("offset").cast(dec) * F.lit(Decimal(10**10)) + F.col("partition").cast(dec)
    firsts = _non_empty(messages).groupBy("key", "value").agg(
        F.min(packed).alias("_first"),
        F.min_by("timestamp", packed).alias("timestamp"),
        F.min_by("topic", packed).alias("topic"),
        F.min_by("timestampType", packed).alias("timestampType"),
    )
    return firsts.select(
        "key", "value", "topic",
        (F.col("_first") % F.lit(Decimal(10**10))).cast("int").alias("partition"),
        F.floor(F.col("_first") / F.lit(Decimal(10**10))).cast("long").alias("offset"),
        "timestamp", "timestampType",
    )


def dedupe_ticks(messages: DataFrame) -> DataFrame:
    """Decoded ticks with retried deliveries removed (first delivery kept)."""
    return decode_ticks(first_deliveries(messages)).select(*TICK_COLUMNS)


def late_arrivals(messages: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Ticks whose broker time is more than ``threshold_seconds`` after their quote time."""
    t = decode_ticks(messages, envelope=True).where(F.col("symbol").isNotNull())
    late = seconds_between(F.col("event_time"), F.col("broker_time"))
    return t.where(late > threshold_seconds).select(
        "partition", "offset", "symbol", "event_time", "broker_time", late.alias("lateness_seconds")
    )


def feed_health(messages: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """Per minute of arrival: messages and counts of each kind of fault.

    ``repeats`` are messages whose (key, value) also arrived at a smaller
    offset (NULL keys and payloads group together); the other counts come
    from the decoded message.
    """
    t = decode_ticks(messages, envelope=True)
    # Smallest offset per (key, value) by a hash aggregate, joined back; a huge
    # group of copies is combined map-side and its join is split by AQE.
    first = messages.groupBy("key", "value").agg(F.min("offset").alias("_first")).select(
        F.col("key").alias("_k"), F.col("value").alias("_v"), "_first")
    same = F.col("key").eqNullSafe(F.col("_k")) & F.col("value").eqNullSafe(F.col("_v"))
    t = t.join(first, same, "left").withColumn("_repeat", F.col("offset") > F.col("_first"))
    sym = F.col("symbol")
    return t.groupBy(floor_time(F.col("broker_time"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("empty"), 1)).alias("empty"),
        F.count(F.when(F.col("corrupt"), 1)).alias("corrupt"),
        F.count(F.when(sym.isNull() & ~F.col("empty") & ~F.col("corrupt"), 1)).alias("no_symbol"),
        F.count(F.when(sym.isNotNull() & F.col("price").isNull(), 1)).alias("no_price"),
        F.count(F.when(F.col("time_fallback"), 1)).alias("fallback_time"),
        F.count(F.when(seconds_between(F.col("event_time"), F.col("broker_time")) > late_seconds, 1)).alias("late"),
        F.count(F.when(F.col("_repeat"), 1)).alias("repeats"),
    )


def quote_consistency(ticks: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """One row per tick and issue where the vendor's day fields contradict the price."""
    p, hi, lo = F.col("price"), F.col("high"), F.col("low")
    chg, pct, pc = F.col("change"), F.col("percent_change"), F.col("previous_close")
    issues = F.array(
        F.when(hi.isNotNull() & (p > hi), F.lit("above_high")),
        F.when(lo.isNotNull() & (p < lo), F.lit("below_low")),
        F.when(chg.isNotNull() & pc.isNotNull() & (F.abs(chg - (p - pc)) > tolerance), F.lit("change_mismatch")),
        F.when(pct.isNotNull() & pc.isNotNull() & (pc != 0)
               & (F.abs(pct - (p - pc) / pc * 100) > tolerance), F.lit("pct_mismatch")),
    )
    t = ticks.where(F.col("symbol").isNotNull() & p.isNotNull())
    return t.select(
        "partition", "offset", F.explode(F.array_compact(issues)).alias("issue"), "symbol", "price"
    )


def feed_vs_vendor_check(quotes: DataFrame, ticks: DataFrame, lookback_seconds: int = 60,
                         threshold_pct: float = 1.0, bucket_seconds: int | None = None) -> DataFrame:
    """As-of check of each vendor quote against the last tick received before it.

    Quotes and ticks are merged into one time line per symbol (ticks first at
    equal times); each quote takes the last tick seen so far. The line is cut
    into (symbol, bucket) groups, and a per-bucket table carries the last
    tick across bucket borders, so no group holds a whole symbol.
    """
    q = quotes.where(F.col("current_price").isNotNull() & ~F.isnan("current_price")).select(
        "symbol", F.col("fetched_at").alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"), "request_id", "fetched_at", "current_price",
        F.lit(None).cast("struct<price:double,event_time:timestamp>").alias("_tick"),
    )
    t = ticks.where(F.col("price").isNotNull() & F.col("symbol").isNotNull()).select(
        "symbol", F.col("event_time").alias("_t"), F.lit(0).alias("_kind"), "partition", "offset",
        F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("double").alias("current_price"),
        F.struct("price", "event_time").alias("_tick"),
    )
    order = ["_t", "_kind", "offset", "partition"]
    line = segmented(t.unionByName(q), ["symbol"], tuple(order), bucket_seconds)
    upto = Window.partitionBy("symbol", SEGMENT).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("symbol", SEGMENT).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    line = line.withColumn("_seen", F.last("_tick", ignorenulls=True).over(upto)).withColumn(
        "_tail", F.last("_tick", ignorenulls=True).over(whole))
    # One row per bucket: its last tick (grouping on it is a hash aggregate).
    tails = line.select("symbol", SEGMENT, "_tail").distinct()
    before = Window.partitionBy("symbol").orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select("symbol", SEGMENT, F.last("_tail", ignorenulls=True).over(before).alias("_carry"))
    matched = line.where(F.col("_kind") == 1).join(carry, ["symbol", SEGMENT], "left")
    tick = F.coalesce(F.col("_seen"), F.col("_carry"))
    fresh = seconds_between(tick["event_time"], F.col("fetched_at")) <= lookback_seconds
    tick = F.when(fresh, tick)
    diff = F.when(tick["price"] != 0, (F.col("current_price") - tick["price"]) / tick["price"] * 100)
    return matched.select(
        "request_id", "symbol", "fetched_at", "current_price",
        tick["price"].alias("tick_price"), tick["event_time"].alias("tick_time"),
        diff.alias("diff_pct"),
        F.coalesce(F.abs(diff) > threshold_pct, F.lit(False)).alias("flagged"),
    )



# Reference SQL (DuckDB dialect) for the exact-valued feed-quality reports.
LATE_ARRIVALS_SQL = f"""
SELECT "partition", "offset", symbol, event_time, broker_time,
       (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM ({ANALYTIC_TICKS_SQL}) WHERE (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 > 60
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT decode(key) AS key_text, decode(value) AS raw, count(*) AS copies, min("offset") AS first_offset,
       max("offset") AS last_offset, count(DISTINCT "partition") AS partitions
FROM tick_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY key, value HAVING count(*) >= 2
"""

DEDUPE_TICKS_SQL = f"""
SELECT "partition", "offset", symbol, price, change, percent_change, high, low, open, previous_close, source,
       event_time, corrupt
FROM (SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY "offset", "partition") AS copy
      FROM ({DECODED_MESSAGES_SQL}) WHERE NOT empty)
WHERE copy = 1
"""

FEED_HEALTH_SQL = f"""
WITH d AS (
  SELECT *, "offset" > min("offset") OVER (PARTITION BY key, value) AS repeat_
  FROM ({DECODED_MESSAGES_SQL})
)
SELECT make_timestamp(epoch_us(broker_time) - ((epoch_us(broker_time) % 60000000) + 60000000) % 60000000) AS minute,
       count(*) AS messages, count(*) FILTER (WHERE empty) AS empty, count(*) FILTER (WHERE corrupt) AS corrupt,
       count(*) FILTER (WHERE symbol IS NULL AND NOT empty AND NOT corrupt) AS no_symbol,
       count(*) FILTER (WHERE symbol IS NOT NULL AND price IS NULL) AS no_price,
       count(*) FILTER (WHERE time_fallback) AS fallback_time,
       count(*) FILTER (WHERE (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 > 60) AS late,
       count(*) FILTER (WHERE repeat_) AS repeats
FROM d GROUP BY 1
"""

QUOTE_CONSISTENCY_SQL = f"""
WITH t AS (SELECT * FROM ({ANALYTIC_TICKS_SQL}) WHERE price IS NOT NULL)
SELECT "partition", "offset", 'above_high' AS issue, symbol, price FROM t WHERE high IS NOT NULL AND price > high
UNION ALL
SELECT "partition", "offset", 'below_low', symbol, price FROM t WHERE low IS NOT NULL AND price < low
UNION ALL
SELECT "partition", "offset", 'change_mismatch', symbol, price FROM t
 WHERE change IS NOT NULL AND previous_close IS NOT NULL AND abs(change - (price - previous_close)) > 0.01
UNION ALL
SELECT "partition", "offset", 'pct_mismatch', symbol, price FROM t
 WHERE percent_change IS NOT NULL AND previous_close IS NOT NULL AND previous_close <> 0
   AND abs(percent_change - (price - previous_close) / previous_close * 100) > 0.01
"""

FEED_VS_VENDOR_CHECK_SQL = f"""
WITH q AS (
  SELECT request_id, symbol, fetched_at, c AS current_price
  FROM ({VALIDATED_REPLIES_SQL}) WHERE reason IS NULL AND c IS NOT NULL AND NOT isnan(c)
), t AS (
  SELECT symbol, price, event_time, epoch_us(event_time) AS us, "offset", "partition"
  FROM ({DECODED_MESSAGES_SQL}) WHERE price IS NOT NULL AND symbol IS NOT NULL
), m AS (
  SELECT q.request_id, arg_max({{'p': t.price, 't': t.event_time}}, (t.us, t."offset", t."partition")) AS tick
  FROM q JOIN t ON t.symbol = q.symbol AND t.us <= epoch_us(q.fetched_at) AND t.us >= epoch_us(q.fetched_at) - 60000000
  GROUP BY q.request_id
)
SELECT q.request_id, q.symbol, q.fetched_at, q.current_price, m.tick.p AS tick_price, m.tick.t AS tick_time,
       CASE WHEN m.tick.p <> 0 THEN (q.current_price - m.tick.p) / m.tick.p * 100 END AS diff_pct,
       coalesce(abs(CASE WHEN m.tick.p <> 0 THEN (q.current_price - m.tick.p) / m.tick.p * 100 END) > 1, false) AS flagged
FROM q LEFT JOIN m USING (request_id)
"""
