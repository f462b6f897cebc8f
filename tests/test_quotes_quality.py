import datetime as dt
import json

from conftest import message, messages_df, ts
from tickbars.operators import quality

SCHEMA = "request_id long, symbol string, fetched_at timestamp, status int, body string"


def replies(spark):
    t = ts("2024-01-01T10:00:00")
    rows = [
        (1, "AAA", t, 200, '{"c":101,"d":1,"dp":1,"h":102,"l":99,"o":100,"pc":100}'),
        (1, "AAA", t, 200, '{"c":101,"d":1,"dp":1,"h":102,"l":99,"o":100,"pc":100}'),  # landed twice
        (2, "ZZZ", t + dt.timedelta(microseconds=5), 200, '{"c":0,"d":null,"dp":null,"h":0,"l":0,"o":0,"pc":0}'),
        (3, "AAA", t, 200, '{"c":null,"d":1,"dp":1,"h":102,"l":99,"o":100,"pc":100}'),
        (4, "AAA", t, 200, '{"c":101}'),
        (5, "AAA", t, 200, "junk"),
        (6, "AAA", t, 429, '{"error":"quota"}'),
        (7, "AAA", t, 200, '{"c":NaN,"d":1,"dp":1,"h":2,"l":1,"o":1,"pc":1}'),
        (8, "AAA", t, 200, '{"c":"5.5","d":1,"dp":1,"h":2,"l":1,"o":1,"pc":1}'),
        (9, "AAA", t, 503, None),
        (10, "", t, 200, '{"c":5,\n "d":1,\n "dp":1, "h":2,"l":1,"o":1,"pc":1, "ts": 1}'),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_duplicates_and_dedupe(spark):
    p = {"symbol": "A", "price": 1.0}
    rows = [message(0, p), message(5, p, broker="2024-01-01T10:00:01"), message(3, p, partition=1),
            message(1, {"symbol": "A", "price": 2.0}), message(2, b""), message(4, b""), message(6, p, key=None),
            message(7, p, key=None)]
    df = messages_df(spark, rows)
    groups = {(r["key_text"], r["copies"]) for r in quality.duplicate_deliveries(df).collect()}
    assert groups == {("AAA", 3), (None, 2)}
    kept = sorted((r["partition"], r["offset"]) for r in quality.dedupe_ticks(df).collect())
    assert kept == [(0, 0), (0, 1), (0, 6)]


def test_quote_consistency(spark):
    rows = [message(0, {"symbol": "A", "price": 11.0, "high": 10.5, "low": 9.0, "change": 1.0, "previous_close": 10.0,
                        "percent_change": 5.0})]
    got = {r["issue"] for r in quality.quote_consistency(
        __import__("tickbars.operators.decode", fromlist=["x"]).decode_ticks(messages_df(spark, rows))).collect()}
    assert got == {"above_high", "pct_mismatch"}


def test_feed_health_counts(spark):
    rows = [
        message(0, {"symbol": "A", "price": 1.0, "timestamp": "2024-01-01T09:55:00"}, broker="2024-01-01T10:00:10"),
        message(1, {"symbol": "A", "price": 1.0, "timestamp": "2024-01-01T09:55:00"}, broker="2024-01-01T10:00:20"),
        message(2, None, broker="2024-01-01T10:00:30"),
        message(3, "oops", broker="2024-01-01T10:00:40"),
        message(4, {"price": 1.0}, broker="2024-01-01T10:01:00"),
        message(5, {"symbol": "A"}, broker="2024-01-01T10:01:10"),
    ]
    h = {r["minute"].strftime("%H:%M"): r for r in quality.feed_health(messages_df(spark, rows)).collect()}
    a, b = h["10:00"], h["10:01"]
    assert (a["messages"], a["empty"], a["corrupt"], a["late"], a["repeats"], a["fallback_time"]) == (4, 1, 1, 2, 1, 1)
    assert (b["no_symbol"], b["no_price"], b["fallback_time"]) == (1, 1, 2)


def test_feed_vs_vendor(spark):
    from tickbars.operators.decode import decode_ticks

    ticks = decode_ticks(messages_df(spark, [
        message(0, {"symbol": "A", "price": 100.0, "timestamp": "2024-01-01T10:00:00"}),
        message(1, {"symbol": "A", "price": 104.0, "timestamp": "2024-01-01T10:01:30"}),
        message(2, {"symbol": "A", "price": 200.0, "timestamp": "2024-01-01T10:05:00"}),
    ]))
    q = spark.createDataFrame([
        (1, "A", ts("2024-01-01T10:00:30"), 100.5), (2, "A", ts("2024-01-01T10:02:00"), 100.0),
        (3, "A", ts("2024-01-01T10:04:00"), 1.0), (4, "A", ts("2024-01-01T10:05:00"), 200.0),
    ], "request_id long, symbol string, fetched_at timestamp, current_price double")
    got = {r["request_id"]: r for r in quality.feed_vs_vendor_check(q, ticks).collect()}
    assert got[1]["tick_price"] == 100.0 and not got[1]["flagged"]
    assert got[2]["tick_price"] == 104.0 and got[2]["flagged"]
    assert got[3]["tick_price"] is None and got[3]["flagged"] is False
    assert got[4]["tick_price"] == 200.0
