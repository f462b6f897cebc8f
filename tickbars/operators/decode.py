"""Decode raw tick messages into typed ticks, and classify faulty ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbars.functions import clean_price, parse_quote_time
from tickbars.functions.json_text import (
    is_other_than_text,
    one_object,
    parse_object,
    strict_numbers,
    text_value,
    the_object,
    unquoted_numbers,
)
from tickbars.sources.schemas import TICK_COLUMNS, TICK_PAYLOAD_SCHEMA

_NUMBERS = [f.name for f in TICK_PAYLOAD_SCHEMA if isinstance(f.dataType, T.DoubleType)]
_TEXTS = [f.name for f in TICK_PAYLOAD_SCHEMA if isinstance(f.dataType, T.StringType)]
#: Columns of the bar analytics, and the payload fields they come from.
ANALYTIC_COLUMNS = ["partition", "offset", "symbol", "event_time", "price", "percent_change"]
_ANALYTIC_FIELDS = {"symbol", "timestamp", "current_price", "price", "percent_change"}


def _parsed(messages: DataFrame, names: set[str]) -> DataFrame:
    """Messages with the payload fields ``names`` in ``_d``, and ``_no_object`` and ``_wrong_type``.

    Each value is parsed once, by its own JSON type: text fields arrive as VARIANT, which keeps the type.
    """
    text = F.col("value").cast("string")
    texts, numbers = [n for n in _TEXTS if n in names], [n for n in _NUMBERS if n in names]
    fields = ",".join([f"{n}:variant" for n in texts] + [f"{n}:double" for n in numbers])
    # A one-element explode keeps the parse in its own operator: without
    # it the optimizer inlines from_json into every pushed-down filter
    # and the payload is parsed once per reference.
    parsed = messages.withColumn("_p", F.explode(F.array(parse_object(strict_numbers(text, numbers), f"struct<{fields}>"))))
    d = the_object(F.col("_p"))
    wrong = F.col("_p.broken").isNotNull()
    for name in texts:
        wrong = wrong | is_other_than_text(d[name])
    values = [text_value(d[n]).alias(n) for n in texts] + [d[n].alias(n) for n in numbers]
    return parsed.select("*", F.when(d.isNotNull(), F.struct(*values)).alias("_d"),
                         (d.isNull() & (F.length("value") > 0)).alias("_no_object"), (d.isNotNull() & wrong).alias("_wrong_type"))


def _price() -> Column:
    return clean_price(F.coalesce(F.col("_d.current_price"), F.col("_d.price")))


def decode_ticks(messages: DataFrame, envelope: bool = False) -> DataFrame:
    """Typed ticks from tick-topic messages, one row per message.

    * ``value`` is UTF-8 JSON parsed against the tick payload schema; unknown
      keys are ignored and missing keys give NULL. A field of the wrong JSON
      type (a quoted number, a symbol that is a number) is NULL and marks the tick ``corrupt``; a value
      that is not one JSON object gives all-NULL fields and ``corrupt``. NULL and
      empty values are not corrupt.
    * ``price`` is ``current_price`` when that is not NULL, else the older
      ``price`` key; NaN becomes NULL.
    * ``event_time`` is the quote time (ISO text, 0-6 fraction digits, zone
      optional and UTC when absent); when that is missing or unparsable it
      falls back to the broker timestamp.

    Works unchanged on a streaming DataFrame. With ``envelope=True`` it also
    keeps the raw key/value, the broker time and fault flags used by the
    quarantine and feed-health reports.
    """
    quote_time = parse_quote_time(F.col("_d.timestamp"))
    empty = F.coalesce(F.length("value") == 0, F.lit(True))
    no_object = F.coalesce("_no_object", F.lit(False))
    cols = [
        F.col("partition"),
        F.col("offset"),
        F.col("_d.symbol").alias("symbol"),
        _price().alias("price"),
        *[F.col(f"_d.{n}").alias(n) for n in ("change", "percent_change", "high", "low", "open", "previous_close", "source")],
        F.coalesce(quote_time, F.col("timestamp")).alias("event_time"),
        (no_object | F.col("_wrong_type")).alias("corrupt"),
    ]
    if envelope:
        cols += [
            F.col("key"),
            F.col("value"),
            F.col("timestamp").alias("broker_time"),
            empty.alias("empty"),
            no_object.alias("malformed"),
            (~empty & quote_time.isNull()).alias("time_fallback"),
        ]
    return _parsed(messages, {*_NUMBERS, *_TEXTS}).select(*cols)


def analytic_ticks(messages: DataFrame, broker_time: bool = False) -> DataFrame:
    """Ticks that feed the bar analytics: decoded, symbol present (as sent).

    Retries and late ticks stay in. Only the payload fields that bars need are
    parsed. ``broker_time`` adds the time when the message was sent.
    """
    event_time = F.coalesce(parse_quote_time(F.col("_d.timestamp")), F.col("timestamp"))
    extra = ["broker_time"] if broker_time else []
    values = F.struct(F.col("_d.symbol").alias("symbol"), event_time.alias("event_time"), _price().alias("price"),
                      F.col("_d.percent_change").alias("percent_change"))
    # As in _parsed: otherwise each filter and group on the time parses the text again.
    ticks = _parsed(messages, _ANALYTIC_FIELDS).where(F.col("_d.symbol").isNotNull()).select(
        "partition", "offset", F.col("timestamp").alias("broker_time"), F.explode(F.array(values)).alias("_t"))
    return ticks.select("partition", "offset", "_t.*", *extra)


def quarantine_reason(ticks_with_envelope: DataFrame) -> Column:
    """First fault that makes a message unusable, NULL for a usable one."""
    symbol = F.col("symbol")
    return (
        F.when(F.col("empty"), F.lit("empty"))
        .when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("corrupt"), F.lit("bad_field"))
        .when(symbol.isNull() | (symbol == ""), F.lit("no_symbol"))
    )


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """Quarantine: messages that cannot yield a usable tick, with a reason.

    Reasons, first that applies: ``empty`` (NULL or no bytes), ``malformed``
    (not a JSON object), ``bad_field`` (a known field of the wrong JSON type),
    ``no_symbol`` (missing, NULL or empty symbol). A NULL or NaN price alone
    does not quarantine a message.
    """
    t = decode_ticks(messages, envelope=True)
    return (
        t.withColumn("reason", quarantine_reason(t))
        .where(F.col("reason").isNotNull())
        .select(
            "partition",
            "offset",
            F.col("key").cast("string").alias("key_text"),
            F.col("value").cast("string").alias("raw"),
            "reason",
        )
    )


def repaired_messages(messages: DataFrame) -> DataFrame:
    """Quarantined messages after an attempt to repair them.

    An array of one object becomes that object, and quoted numbers become numbers.
    ``repaired`` tells whether the message is usable then: ``value`` is its new
    JSON, and ``symbol``, ``price`` and ``event_time`` are decoded from it. Otherwise
    these are NULL. ``raw`` and ``reason`` are as in :func:`corrupt_messages`.
    """
    t = decode_ticks(messages, envelope=True)
    faulty = t.withColumn("reason", quarantine_reason(t)).where("reason IS NOT NULL").select(
        "partition", "offset", "key", F.col("value").alias("raw"), F.col("broker_time").alias("timestamp"), "reason")
    text = unquoted_numbers(one_object(F.col("raw").cast("string")), _NUMBERS)
    again = _parsed(faulty.withColumn("value", text.cast("binary")), {*_NUMBERS, *_TEXTS})
    good = F.coalesce((F.col("_d.symbol") != "") & ~F.col("_wrong_type"), F.lit(False))
    event_time = F.coalesce(parse_quote_time(F.col("_d.timestamp")), F.col("timestamp"))
    return again.select(
        "partition", "offset", good.alias("repaired"), *[F.when(good, value).alias(name) for name, value in (
            ("symbol", F.col("_d.symbol")), ("price", _price()), ("event_time", event_time), ("value", F.col("value")))],
        F.col("key").cast("string").alias("key_text"), F.col("raw").cast("string").alias("raw"), "reason")


def clean_ticks(messages: DataFrame) -> DataFrame:
    """The complement of :func:`corrupt_messages`: usable decoded ticks."""
    t = decode_ticks(messages, envelope=True)
    return t.where(quarantine_reason(t).isNull()).select(*TICK_COLUMNS)


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Every key and JSON type that occurs in the messages' objects: how often, since when, and whether the tick schema expects it."""
    parsed = messages.select("timestamp", F.explode(F.array(parse_object(F.col("value").cast("string"), "map<string,variant>"))).alias("p"))

    def typed(entry: Column) -> Column:
        kind = F.regexp_extract(F.schema_of_variant(entry["value"]), "^[A-Z]+", 0)
        name = F.when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind)).otherwise("number")
        return F.struct(entry["key"].alias("field"), name.alias("json_type"))

    # A key repeated in one message counts once for each type.
    fields = F.array_distinct(F.transform(F.map_entries(the_object(F.col("p"))), typed))
    rows = parsed.select("timestamp", F.explode(fields).alias("f")).select("timestamp", "f.*")
    counted = rows.groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    own = F.when(F.col("field").isin(_TEXTS), "string").when(F.col("field").isin(_NUMBERS), "number")
    return counted.withColumn("expected", F.coalesce(own.isNotNull() & F.col("json_type").isin("null", own), F.lit(False)))


# Reference SQL (DuckDB dialect, view ``tick_messages``) stating the decoding
# rules; times come out as naive UTC timestamps. The numeric fields repeat
# one rule, so their expressions are generated.
_NUMERIC_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT')"
_SQL_NUMBERS = ["current_price", "price", "change", "percent_change", "high", "low", "open", "previous_close"]
_SQL_VALUES = ",\n    ".join(
    f"CASE WHEN json_type(o, '$.{n}') IN {_NUMERIC_TYPES} "
    f"THEN CAST(json_extract_string(o, '$.{n}') AS DOUBLE) END AS j_{n}"
    for n in _SQL_NUMBERS
)
_SQL_WRONG = " OR ".join(
    f"coalesce(json_type(o, '$.{n}') NOT IN {_NUMERIC_TYPES} AND json_type(o, '$.{n}') <> 'NULL', false)"
    for n in _SQL_NUMBERS
)
DECODED_MESSAGES_SQL = f"""
WITH m AS (
  SELECT "partition", "offset", key, value, "timestamp" AS broker_time,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS v
  FROM tick_messages
), j AS (
  SELECT *, CASE WHEN v <> '' AND json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m
), f AS (
  SELECT *,
    json_extract_string(o, '$.symbol') AS j_symbol,
    json_extract_string(o, '$.source') AS j_source,
    json_extract_string(o, '$.timestamp') AS ts_text,
    {_SQL_VALUES},
    ({_SQL_WRONG}) AS wrong_type
  FROM j
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?')
         THEN try_cast(CASE WHEN regexp_matches(ts_text, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN replace(ts_text, 'Z', '+00:00')
                            ELSE ts_text || '+00:00' END AS TIMESTAMPTZ) END AS quote_time,
    coalesce(j_current_price, j_price) AS p
  FROM f
)
SELECT "partition", "offset", j_symbol AS symbol,
       CASE WHEN isnan(p) THEN NULL ELSE p END AS price,
       j_change AS change, j_percent_change AS percent_change, j_high AS high, j_low AS low, j_open AS open,
       j_previous_close AS previous_close, j_source AS source,
       make_timestamp(epoch_us(coalesce(quote_time, broker_time))) AS event_time,
       coalesce(v <> '' AND (o IS NULL OR wrong_type), false) AS corrupt,
       key, value, make_timestamp(epoch_us(broker_time)) AS broker_time,
       (v IS NULL OR v = '') AS empty,
       (v <> '' AND o IS NULL) AS malformed,
       (v <> '' AND quote_time IS NULL) AS time_fallback
FROM t
"""

DECODE_TICKS_SQL = f"""
SELECT "partition", "offset", symbol, price, change, percent_change, high, low, open, previous_close, source,
       event_time, corrupt
FROM ({DECODED_MESSAGES_SQL})
"""

CORRUPT_MESSAGES_SQL = f"""
SELECT "partition", "offset", decode(key) AS key_text, CASE WHEN value IS NOT NULL THEN decode(value) END AS raw,
       CASE WHEN empty THEN 'empty' WHEN malformed THEN 'malformed' WHEN corrupt THEN 'bad_field' ELSE 'no_symbol' END AS reason
FROM ({DECODED_MESSAGES_SQL})
WHERE empty OR malformed OR corrupt OR symbol IS NULL OR symbol = ''
"""

# Decoded ticks with a symbol, as the analytics see them.
ANALYTIC_TICKS_SQL = f"SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE symbol IS NOT NULL"
