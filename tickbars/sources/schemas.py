"""Schemas of the message envelope, quote payloads and the serving table."""

from __future__ import annotations

from pyspark.sql import types as T

# Envelope of a message read from the tick topic (the columns of Spark's Kafka source).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Numeric fields of a tick payload, in payload order.
TICK_NUMBERS = ["current_price", "price", "change", "percent_change", "high", "low", "open", "previous_close"]

# JSON payload of one tick message; unknown keys are ignored.
TICK_PAYLOAD_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType())]
    + [T.StructField(n, T.DoubleType()) for n in TICK_NUMBERS]
    + [T.StructField("timestamp", T.StringType()), T.StructField("source", T.StringType())]
)

CORRUPT_COLUMN = "_corrupt_record"

# Columns of a decoded tick, in output order.
TICK_COLUMNS = [
    "partition", "offset", "symbol", "price", "change", "percent_change",
    "high", "low", "open", "previous_close", "source", "event_time", "corrupt",
]

# Vendor reply body keys and the tick fields they become.
VENDOR_FIELDS = [
    ("c", "current_price"),
    ("d", "change"),
    ("dp", "percent_change"),
    ("h", "high"),
    ("l", "low"),
    ("o", "open"),
    ("pc", "previous_close"),
]

VENDOR_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The serving table: one row per revision of a 30-second bar.
SERVING_KEY = ["symbol", "window_start", "window_end"]
SERVING_COLUMNS = [
    "symbol", "window_start", "window_end", "avg_price", "max_price", "min_price",
    "tick_count", "price_stddev", "period_open", "period_close", "period_change_pct",
]
SERVING_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("tick_count", T.LongType()),
        T.StructField("price_stddev", T.DoubleType()),
        T.StructField("period_open", T.DoubleType()),
        T.StructField("period_close", T.DoubleType()),
        T.StructField("period_change_pct", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

WATCHLIST_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)
