import math

import pytest

from pyspark.sql import functions as F

from conftest import message, messages_df, ts, wall
from tickbars.operators.decode import clean_ticks, corrupt_messages, decode_ticks
from tickbars.operators.encode import encode_ticks

BROKER = "2024-01-01T10:00:00"


def decoded(spark, payloads):
    rows = [message(i, p, broker=BROKER) for i, p in enumerate(payloads)]
    return {r["offset"]: r for r in decode_ticks(messages_df(spark, rows)).collect()}


def test_price_unification_and_nan(spark):
    d = decoded(spark, [
        {"symbol": "A", "current_price": 10, "price": 9},
        {"symbol": "A", "price": 9},
        {"symbol": "A", "current_price": None, "price": 8},
        "{\"symbol\": \"A\", \"current_price\": NaN}",
    ])
    assert d[0]["price"] == 10 and d[1]["price"] == 9 and d[2]["price"] == 8
    assert d[3]["price"] is None and d[3]["corrupt"] is False


def test_quote_time_formats(spark):
    d = decoded(spark, [
        {"symbol": "A", "timestamp": "2024-01-01T09:30:00"},
        {"symbol": "A", "timestamp": "2024-01-01T09:30:00.123"},
        {"symbol": "A", "timestamp": "2024-01-01T09:30:00.123456"},
        {"symbol": "A", "timestamp": "2024-01-01T09:30:00+02:00"},
        {"symbol": "A", "timestamp": "2024-01-01T09:30:00.5Z"},
        {"symbol": "A", "timestamp": "09:30:00"},
        {"symbol": "A", "timestamp": "junk"},
        {"symbol": "A"},
    ])
    assert d[0]["event_time"] == wall("2024-01-01T09:30:00")
    assert d[1]["event_time"] == wall("2024-01-01T09:30:00.123")
    assert d[2]["event_time"] == wall("2024-01-01T09:30:00.123456")
    assert d[3]["event_time"] == wall("2024-01-01T07:30:00")
    assert d[4]["event_time"] == wall("2024-01-01T09:30:00.5")
    for i in (5, 6, 7):
        assert d[i]["event_time"] == wall(BROKER)


def test_corrupt_values(spark):
    d = decoded(spark, [
        {"symbol": "A", "price": "1.5", "change": 2.0},       # quoted number: field NULL, rest kept
        "{\"symbol\": \"A\", \"price\": 1.0, \"hi",            # truncated
        "[{\"symbol\": \"A\", \"price\": 1.0}]",              # top-level array
        "plain text",
        b"",
        None,
        {"symbol": "A", "price": 3.0, "venue": "V1"},         # unknown key ignored
    ])
    assert d[0]["price"] is None and d[0]["change"] == 2.0 and d[0]["corrupt"] is True
    for i in (1, 2, 3):
        assert d[i]["corrupt"] is True and d[i]["symbol"] is None and d[i]["price"] is None
    for i in (4, 5):
        assert d[i]["corrupt"] is False and d[i]["symbol"] is None
    assert d[6]["price"] == 3.0 and d[6]["corrupt"] is False


def test_quarantine_partitions_messages(spark):
    rows = [
        message(0, None), message(1, b""), message(2, "not json"), message(3, {"symbol": "A", "price": "x"}),
        message(4, {"symbol": "", "price": 1}), message(5, {"price": 1}), message(6, {"symbol": "A", "price": 1}),
        message(7, {"symbol": "A"}),
    ]
    df = messages_df(spark, rows)
    reasons = {r["offset"]: r["reason"] for r in corrupt_messages(df).collect()}
    assert reasons == {0: "empty", 1: "empty", 2: "malformed", 3: "bad_field", 4: "no_symbol", 5: "no_symbol"}
    clean = {r["offset"] for r in clean_ticks(df).collect()}
    assert clean == {6, 7}


def test_encode_round_trip(spark):
    rows = [
        message(0, {"symbol": "A", "current_price": 1.25, "percent_change": None, "timestamp": "2024-01-01T09:30:00.000001"}),
        message(1, {"symbol": "", "price": 2.0, "timestamp": "2024-01-01T09:30:00"}),
    ]
    ticks = decode_ticks(messages_df(spark, rows))
    enc = encode_ticks(ticks)
    out = {r["offset"]: r for r in enc.collect()}
    assert out[0]["key"] == b"A" and out[1]["key"] is None
    import json

    v = json.loads(out[0]["value"])
    assert v["percent_change"] is None and "change" in v
    assert v["event_time"] == "2024-01-01T09:30:00.000001"
    # Decoding the value (its time under the quote-time key) gives the same tick back.
    back = enc.select(
        "partition", "offset", "key", F.col("value").alias("v")
    ).select(
        "partition", "offset", "key",
        F.encode(F.regexp_replace(F.col("v").cast("string"), '"event_time"', '"timestamp"'), "UTF-8").alias("value"),
        F.lit("t").alias("topic"), F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    again = {r["offset"]: r for r in decode_ticks(back).collect()}
    orig = {r["offset"]: r for r in ticks.collect()}
    for k in (0, 1):
        assert again[k]["event_time"] == orig[k]["event_time"]
        assert again[k]["price"] == orig[k]["price"] and again[k]["symbol"] == orig[k]["symbol"]
    assert not math.isnan(again[0]["price"])


@pytest.mark.parametrize("value, expected", [
    ('{"symbol": 123, "price": 1.0}', (None, 1.0, True, "bad_field")),
    ('{"symbol": "A", "price": 1.0, "source": {"x": 1}}', ("A", 1.0, True, "bad_field")),
    ('{"symbol": "A", "meta": {"symbol": 1}, "price": 1.0}', ("A", 1.0, False, None)),
    ('{"symbol": "A", "current_price": "NaN", "price": 2.0}', ("A", 2.0, True, "bad_field")),
    ('{"symbol": "A", "current_price": NaN, "price": 2.0}', ("A", None, False, None)),
    ('{"a": {"b": 1}, "symbol": 5, "price": 1.0}', (None, 1.0, True, "bad_field")),
    ('{"a": "{", "symbol": 5, "price": 1.0}', (None, 1.0, True, "bad_field")),
    ('{"symbol": true, "price": 1.0}', (None, 1.0, True, "bad_field")),
    ('{"symbol": "A", "price": 1.0}{"symbol": "B"}', (None, None, True, "malformed")),
    ('{"symbol": "A", "price": 1.0},{"symbol": "B"}', (None, None, True, "malformed")),
    ('{"symbol": "A", "price": 1.0}]', (None, None, True, "malformed")),
    ('[{"symbol": "A", "price": 1.0}]', (None, None, True, "malformed")),
    ("null", (None, None, True, "malformed")),
    ("   ", (None, None, True, "malformed")),
    ('{"symbol": "A", "price": 1.0} junk', (None, None, True, "malformed")),
    ("{'symbol': 'A', 'price': 1.0}", (None, None, True, "malformed")),
])
def test_json_types_are_strict(spark, value, expected):
    """Made-up faulty messages."""
    messages = messages_df(spark, [message(0, value)])
    row = decode_ticks(messages).first()
    reasons = [r.reason for r in corrupt_messages(messages).collect()]
    assert (row.symbol, row.price, row.corrupt, reasons[0] if reasons else None) == expected
