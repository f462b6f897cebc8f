import random

import pytest

from conftest import tick_rows, ts, wall
from tickbars.operators import analytics, summaries
from tickbars.operators.ranking import global_position
from pyspark.sql import functions as F

# seq, symbol, time, price, percent_change: ties, disorder, zero open, null prices.
EDGE = [
    (1, "AAA", "10:00:05", 100, 0), (2, "AAA", "10:00:50", 103, 3), (3, "AAA", "10:00:20", 98, -2),
    (4, "AAA", "10:01:00", 103, 3), (5, "BBB", "10:00:10", 50, 0), (6, "BBB", "10:00:40", 51, 2),
    (7, "CCC", "10:00:15", 200, 0), (8, "CCC", "10:00:15", 190, -5), (9, "DDD", "10:00:01", 0, None),
    (10, "DDD", "10:00:31", 5, None), (11, "EEE", "10:00:02", None, None), (12, "EEE", "10:00:30", 10, 1),
]

EXPECTED_MINUTE = {
    # symbol, start: ticks, priced, open, close, high, low, mean, stddev, change
    ("AAA", "10:00"): (3, 3, 100, 103, 103, 98, 100.333333, 2.516611, 3.0),
    ("AAA", "10:01"): (1, 1, 103, 103, 103, 103, 103, None, 0.0),
    ("BBB", "10:00"): (2, 2, 50, 51, 51, 50, 50.5, 0.707107, 2.0),
    ("CCC", "10:00"): (2, 2, 200, 190, 200, 190, 195, 7.071068, -5.0),
    ("DDD", "10:00"): (2, 2, 0, 5, 5, 0, 2.5, 3.535534, None),
    ("EEE", "10:00"): (2, 1, 10, 10, 10, 10, 10, None, 0.0),
}


def approx(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-6)


@pytest.fixture()
def edge(spark):
    return tick_rows(spark, EDGE)


def test_minute_bars(edge):
    rows = analytics.minute_bars(edge).collect()
    assert len(rows) == len(EXPECTED_MINUTE)
    for r in rows:
        e = EXPECTED_MINUTE[(r["symbol"], r["window_start"].strftime("%H:%M"))]
        got = (r["tick_count"], r["priced_count"], r["open"], r["close"], r["high"], r["low"],
               r["mean_price"], r["price_stddev"], r["change_pct"])
        for g, x in zip(got, e):
            assert approx(g, x), (r, e)


def test_spikes_threshold_is_strict(edge):
    got = {(r["symbol"], r["change_pct"]) for r in analytics.price_spikes(edge).collect()}
    assert got == {("AAA", 3.0), ("CCC", -5.0)}


def test_window_counts(edge):
    assert analytics.moving_averages(edge).count() == 26
    assert analytics.moving_averages(edge, "15 minutes", "1 minute", "15min").count() == 76
    assert analytics.rolling_metrics(edge).count() == 30
    assert analytics.simple_summary(edge).count() == 10


def test_top_movers_order(edge):
    rows = analytics.top_movers(edge).orderBy("position").collect()
    assert [r["symbol"] for r in rows] == ["AAA", "BBB", "EEE", "CCC", "DDD"]
    assert [r["position"] for r in rows] == [1, 2, 3, 4, 5]
    assert [r["symbol"] for r in analytics.top_movers(edge, limit=2).orderBy("position").collect()] == ["AAA", "BBB"]


def test_gainers_losers(edge):
    rows = analytics.gainers_losers(edge, k=1).collect()
    assert {(r["side"], r["rank"], r["symbol"]) for r in rows} == {("gainer", 1, "AAA"), ("loser", 1, "CCC")}


def test_open_close_ignore_row_order(spark):
    rows = list(EDGE)
    base = {(r["symbol"], r["window_start"]): (r["open"], r["close"]) for r in
            analytics.minute_bars(tick_rows(spark, rows)).collect()}
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        df = tick_rows(spark, rows).repartition(3)
        got = {(r["symbol"], r["window_start"]): (r["open"], r["close"]) for r in analytics.minute_bars(df).collect()}
        assert got == base


def test_summaries(edge):
    s = {r["symbol"]: r for r in summaries.symbol_summary(edge).collect()}
    assert s["AAA"]["ticks"] == 4 and s["AAA"]["open"] == 100 and s["AAA"]["close"] == 103
    assert s["EEE"]["priced"] == 1 and s["DDD"]["change_pct"] is None
    b = {r["window_start"].strftime("%H:%M"): r for r in summaries.market_breadth(edge).collect()}
    r = b["10:00"]
    assert (r["symbols"], r["advancers"], r["decliners"], r["unchanged"], r["unknown"]) == (5, 2, 1, 1, 1)
    c = {r["symbol"]: r for r in summaries.spike_counts(edge).collect()}
    assert (c["AAA"]["up_spikes"], c["CCC"]["down_spikes"], c["AAA"]["max_abs_change"]) == (1, 1, 3.0)
    d = summaries.daily_bars(edge).collect()
    assert len(d) == 5 and all(str(r["trade_date"]) == "2024-01-01" for r in d)


def test_spike_episodes(spark):
    rows = []
    off = 0
    # Up spikes at 10:00, 10:01, 10:02 then a down spike at 10:03; a gap, then up again at 10:05.
    for minute, (o, c) in enumerate([(100, 103), (103, 107), (107, 110), (110, 100), (100, 100), (100, 105)]):
        rows += [(off, "X", f"10:0{minute}:01", o, None), (off + 1, "X", f"10:0{minute}:59", c, None)]
        off += 2
    eps = {r["episode_start"].strftime("%H:%M"): r for r in summaries.spike_episodes(tick_rows(spark, rows)).collect()}
    assert set(eps) == {"10:00", "10:03", "10:05"}
    assert eps["10:00"]["minutes"] == 3 and eps["10:00"]["direction"] == "up"
    assert eps["10:00"]["episode_end"] == wall("2024-01-01T10:03:00")
    assert abs(eps["10:00"]["total_change_pct"] - 10.0) < 1e-9


def test_global_position_matches_row_number(spark):
    rnd = random.Random(5)
    data = [(i, rnd.choice([None, 1.0, 2.0, 3.0]), rnd.choice(["a", "b", "c"])) for i in range(500)]
    df = spark.createDataFrame(data, "id int, x double, s string").repartition(7)
    order = [F.col("x").desc_nulls_last(), F.col("s").asc(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in global_position(df, order).collect()}
    want = sorted(data, key=lambda t: (t[1] is None, -(t[1] or 0), t[2], t[0]))
    assert got == {t[0]: i + 1 for i, t in enumerate(want)}


def test_long_windows_use_panes_and_agree(edge):
    # A one-hour bar equals the merge of its minute bars.
    hour = {r["symbol"]: r for r in analytics.hourly_bars(edge).collect()}
    assert hour["AAA"]["tick_count"] == 4 and hour["AAA"]["open"] == 100 and hour["AAA"]["close"] == 103
    assert abs(hour["AAA"]["price_stddev"] - 2.449489742783178) < 1e-9  # sample stddev of 100, 103, 98, 103
    assert hour["DDD"]["change_pct"] is None and hour["EEE"]["priced_count"] == 1
