import datetime as dt

from conftest import tick_rows
from tickbars.operators import watchlist

UTC = dt.timezone.utc


def lists(spark, rows):
    data = [(i, name, sym, dt.datetime(2024, 1, 1, tzinfo=UTC)) for i, (name, sym) in enumerate(rows)]
    return spark.createDataFrame(data, "entry_id long, list_name string, symbol string, added_at timestamp")


def test_filter_normalises_only_case_and_outer_space(spark):
    w = lists(spark, [("core", "aaa"), ("core", "\tBBB "), ("core", "BBB"), ("core", "ＣＣＣ"), ("core", None),
                      ("other", "DDD")])
    ticks = tick_rows(spark, [(0, "AAA", "10:00:00", 1, None), (1, "bbb ", "10:00:01", 2, None),
                              (2, "CCC", "10:00:02", 3, None), (3, "DDD", "10:00:03", 4, None),
                              (4, None, "10:00:04", 5, None), (5, "BBB", "10:00:05", 6, None)])
    got = sorted(r["offset"] for r in watchlist.watchlist_filter(ticks, w, "core").collect())
    assert got == [0, 1, 5]  # full-width CCC is not CCC; BBB listed twice still yields each tick once


def test_coverage_counts_entries_and_ticks(spark):
    w = lists(spark, [("core", "AAA"), ("core", " aaa"), ("core", "ZZZ")])
    ticks = tick_rows(spark, [(0, "AAA", "10:00:00", 1, None), (1, "aaa", "10:00:01", None, None)])
    got = {r["symbol"]: r for r in watchlist.watchlist_coverage(ticks, w).collect()}
    assert (got["AAA"]["entries"], got["AAA"]["ticks"], got["AAA"]["priced"], got["AAA"]["covered"]) == (2, 2, 1, True)
    assert (got["ZZZ"]["ticks"], got["ZZZ"]["covered"], got["ZZZ"]["last_time"]) == (0, False, None)
