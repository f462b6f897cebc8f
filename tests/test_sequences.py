import math
import random

import pytest

from conftest import tick_rows
from tickbars.operators import sequences

ALPHA = 0.3


def brute(rows):
    """Per symbol, rows in (time, offset) order."""
    by = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by.setdefault(r[1], []).append(r)
    return by


@pytest.fixture(scope="module")
def feed(spark):
    rnd = random.Random(11)
    rows = []
    off = 0
    # A hot symbol spanning many one-minute buckets, with timestamp ties and
    # frozen stretches; a sparse symbol with long gaps; NULL prices mixed in.
    for i in range(900):
        sec = i // 2
        price = None if i % 37 == 0 else (100.0 if 200 <= i < 230 else round(100 + rnd.uniform(-2, 2), 2))
        rows.append((off, "HOT", f"10:{sec // 60:02d}:{sec % 60:02d}", price, None))
        off += 1
    for m in (0, 1, 9, 10, 30, 31):
        rows.append((off, "SPARSE", f"10:{m:02d}:30", 50.0 + m, None))
        off += 1
    return rows, tick_rows(spark, rows)


def test_tick_returns_and_gaps(feed):
    rows, df = feed
    got = {r["offset"]: r for r in sequences.tick_returns(df, bucket_seconds=60).collect()}
    want = {}
    for sym, rs in brute(rows).items():
        prev = None
        for r in rs:
            if r[3] is None:
                continue
            want[r[0]] = prev
            prev = r[3]
    assert set(got) == set(want)
    for off, prev in want.items():
        assert got[off]["prev_price"] == prev
    gaps = {(r["symbol"], r["gap_seconds"]) for r in sequences.feed_gaps(df).collect()}
    assert gaps == {("SPARSE", 480.0), ("SPARSE", 1200.0)}


def test_ewma_matches_recurrence(feed):
    rows, df = feed
    got = {r["offset"]: r["ewma"] for r in sequences.ewma_prices(df, alpha=ALPHA, bucket_seconds=60).collect()}
    for sym, rs in brute(rows).items():
        e = None
        for r in rs:
            if r[3] is None:
                continue
            e = r[3] if e is None else ALPHA * r[3] + (1 - ALPHA) * e
            assert math.isclose(got[r[0]], e, rel_tol=1e-12)


def test_ewma_small_blocks(spark):
    # alpha close to 1 forces blocks of a few rows; the carry must chain them.
    rows = [(i, "A", f"10:00:{i % 60:02d}", float(i % 7 + 1), None) for i in range(60)]
    got = {r["offset"]: r["ewma"] for r in sequences.ewma_prices(tick_rows(spark, rows), alpha=0.999).collect()}
    e = None
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        e = r[3] if e is None else 0.999 * r[3] + 0.001 * e
        assert math.isclose(got[r[0]], e, rel_tol=1e-9)


def test_frozen_runs_and_sessions(feed):
    rows, df = feed
    frozen = sequences.frozen_prices(df, min_ticks=10).collect()
    assert [(r["symbol"], r["price"]) for r in frozen] == [("HOT", 100.0)]
    assert frozen[0]["ticks"] == sum(1 for r in rows if r[1] == "HOT" and r[3] == 100.0 and 200 <= r[0] < 230)
    hot = [r for r in sequences.session_windows(df).collect() if r["symbol"] == "HOT"]
    assert len(hot) == 1 and hot[0]["ticks"] == 900
    s = sorted((r["session_start"].minute, r["ticks"]) for r in sequences.session_windows(df).collect() if r["symbol"] == "SPARSE")
    assert s == [(0, 2), (9, 2), (30, 2)]


def test_snapshots_as_of(spark):
    rows = [(0, "A", "10:00:30", 1.0, None), (1, "A", "10:02:00", 2.0, None), (2, "B", "10:01:10", 5.0, None),
            (3, "A", "10:03:59", 3.0, None)]
    got = {(r["symbol"], r["snapshot_time"].strftime("%H:%M")): (r["last_price"], r["age_seconds"])
           for r in sequences.price_snapshots(tick_rows(spark, rows)).collect()}
    assert got == {
        ("A", "10:01"): (1.0, 30.0), ("A", "10:02"): (2.0, 0.0), ("A", "10:03"): (2.0, 60.0),
        ("B", "10:02"): (5.0, 50.0), ("B", "10:03"): (5.0, 110.0),
    }


def test_realized_volatility(spark):
    rows = [(0, "A", "10:00:01", 100.0, None), (1, "A", "10:00:02", 110.0, None), (2, "A", "10:04:59", 0.0, None),
            (3, "A", "10:05:00", 121.0, None)]
    got = {r["window_start"].minute: r for r in sequences.realized_volatility(tick_rows(spark, rows)).collect()}
    assert got[0]["n_returns"] == 1 and math.isclose(got[0]["realized_vol"], math.log(1.1))
    assert got[5]["n_returns"] == 0 and got[5]["realized_vol"] is None


def test_hot_symbol_with_one_timestamp_is_split(spark):
    # Every tick of HOT carries the same quote time; only offsets order them.
    rows = [(i, "HOT", "10:00:00", float(i % 5), None) for i in range(400)] + [(1000, "COLD", "10:00:00", 1.0, None)]
    df = tick_rows(spark, rows)
    seg = sequences.segmented(df, ["symbol"])
    assert seg.where("symbol = 'HOT'").select(sequences.SEGMENT).distinct().count() > 1
    got = {r["offset"]: r["prev_price"] for r in sequences.tick_returns(df).collect()}
    assert got[0] is None and all(got[i] == float((i - 1) % 5) for i in range(1, 400))
    e = {r["offset"]: r["ewma"] for r in sequences.ewma_prices(df, alpha=ALPHA).collect()}
    y = None
    for i in range(400):
        y = float(i % 5) if y is None else ALPHA * (i % 5) + (1 - ALPHA) * y
        assert math.isclose(e[i], y, rel_tol=1e-12)


@pytest.mark.parametrize("bucket", [None, 60])
def test_both_segmentations_agree(feed, bucket):
    rows, df = feed
    got = {r["offset"]: r["prev_price"] for r in sequences.tick_returns(df, bucket_seconds=bucket).collect()}
    want = {}
    for sym, rs in brute(rows).items():
        prev = None
        for r in rs:
            if r[3] is None:
                continue
            want[r[0]] = prev
            prev = r[3]
    assert got == want


def test_snapshots_do_not_depend_on_the_local_clock(spark, monkeypatch):
    """In New York, 05:30 UTC on this day is an hour that the clocks run through twice."""
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        start = 1762061400  # 2025-11-02 05:30 UTC
        ticks = spark.range(2).selectExpr(
            "0 AS partition", "id AS offset", "'A' AS symbol", f"timestamp_seconds({start} + 1800 * id) AS event_time",
            "1.0D AS price", "CAST(NULL AS DOUBLE) AS percent_change")
        assert sequences.price_snapshots(ticks).count() == 31
    finally:
        monkeypatch.undo()
        time.tzset()
