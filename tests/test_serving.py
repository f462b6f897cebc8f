import datetime as dt

import pytest

from conftest import ts, wall
from tickbars.operators import serving
from tickbars.plans import jobs
from tickbars.sources.schemas import SERVING_SCHEMA


def bar(symbol, start, batch, count=1, price=1.0):
    s = ts(f"2024-01-01T{start}")
    return (symbol, s, s + dt.timedelta(seconds=30), price, price, price, count, None, price, price, 0.0, batch)


@pytest.fixture()
def log(spark):
    rows = [
        bar("A", "10:00:00", 1, 1), bar("A", "10:00:00", 2, 2), bar("A", "10:00:00", 2, 2),  # replayed copy
        bar("B", "10:00:00", 1, 1), bar(None, "10:00:00", 1, 1), bar(None, "10:00:00", 3, 4),
        bar("A", "10:00:10", 3, 1),
    ]
    return spark.createDataFrame(rows, SERVING_SCHEMA)


def test_current_view(log):
    v = {(r["symbol"], r["window_start"].second): r for r in serving.current_view(log).collect()}
    assert len(v) == 4
    assert v[("A", 0)]["batch_id"] == 2 and v[("A", 0)]["revisions"] == 2 and v[("A", 0)]["tick_count"] == 2
    assert v[(None, 0)]["batch_id"] == 3
    again = serving.current_view(serving.current_view(log).drop("revisions"), with_revisions=False)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, serving.current_view(log, False).collect()), key=str)


def test_upsert_equals_full_view(log):
    from pyspark.sql import functions as F

    target = serving.current_view(log.where(F.col("batch_id") <= 1), with_revisions=False)
    incoming = log.where(F.col("batch_id") > 1)
    merged = serving.upsert(target, incoming)
    full = serving.current_view(log, with_revisions=False)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    twice = serving.upsert(merged, incoming)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)


def test_latest_bars_total_order(spark):
    symbols = [f"S{i}" for i in range(8)]
    rows = [bar(s, f"10:00:{10 * k:02d}", 1) for k in range(6) for s in symbols]
    rows += [bar(s, "09:59:00", 1) for s in symbols]
    view = serving.current_view(spark.createDataFrame(rows, SERVING_SCHEMA), with_revisions=False)
    top = serving.latest_bars(view, n=50).orderBy("position").collect()
    assert len(top) == 50 and [r["position"] for r in top] == list(range(1, 51))
    assert [r["symbol"] for r in top[-2:]] == ["S0", "S1"] and top[-1]["window_start"] == wall("2024-01-01T09:59:00")
    since = serving.latest_bars(view, n=50, since="2024-01-01 10:00:50").collect()
    assert len(since) == 8
    payload = serving.dashboard_payload(serving.latest_bars(view, n=3)).first()["payload"]
    import json

    data = json.loads(payload)["data"]
    assert [d["symbol"] for d in data] == ["S0", "S1", "S2"] and data[0]["window_start"] == "2024-01-01T10:00:50.000000"


def test_replay_audit(log):
    a = {r["batch_id"]: r for r in serving.replay_audit(log).collect()}
    assert (a[2]["rows"], a[2]["distinct_rows"], a[2]["duplicate_rows"], a[2]["revised_bars"]) == (2, 1, 1, 1)
    assert (a[3]["new_bars"], a[3]["revised_bars"]) == (1, 1)


def test_backfill_and_reconcile(spark, log):
    view = serving.current_view(log, with_revisions=False)
    fresh = spark.createDataFrame([bar("A", "10:00:00", 0, 2), bar("C", "10:00:00", 0, 5)], SERVING_SCHEMA).drop("batch_id")
    out = serving.backfill(view, fresh)
    keys = {(r["symbol"], r["window_start"].second): r["tick_count"] for r in out.collect()}
    assert keys == {("A", 0): 2, ("B", 0): 1, (None, 0): 4, ("A", 10): 1, ("C", 0): 5}
    assert sorted(map(tuple, serving.backfill(out, fresh).collect()), key=str) == sorted(map(tuple, out.collect()), key=str)
    status = {(r["symbol"], r["window_start"].second): r["status"] for r in serving.reconciliation(view, fresh).collect()}
    assert status[("A", 0)] == "match" and status[("C", 0)] == "only_recomputed" and status[("B", 0)] == "only_stored"


def test_compaction_keeps_the_view(log):
    compact = serving.compact_log(log)
    assert compact.count() == 4
    a = serving.current_view(compact, with_revisions=False).collect()
    b = serving.current_view(log, with_revisions=False).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_stored_merges_change_nothing_when_repeated(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=str)

    view = jobs.serving_current_view(spark, folder).drop("revisions")
    merged = [rows(jobs.serving_upsert(spark, folder, path=str(tmp_path / "upsert"))) for _ in range(2)]
    assert merged[0] == merged[1] == rows(view)
    filled = [jobs.serving_backfill(spark, folder, path=str(tmp_path / "backfill")) for _ in range(2)]
    keys = {r[:3] for r in rows(filled[1])}
    recomputed = {tuple(r)[:3] for r in jobs.serving_rows(spark, folder).collect()}
    assert len(keys) == filled[1].count() == len(filled[0].collect())
    assert keys == recomputed | {r[:3] for r in rows(view)}


def test_current_view_deals_the_log_out_once(log):
    plan = serving.current_view(log, with_revisions=False)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
