"""Stream-versus-batch and late-data behaviour, replayed from small files."""

import os
import time

import pytest

from conftest import message, messages_df
from tickbars.streaming import jobs
from tickbars.operators import analytics, decode


def write_batches(spark, folder, batches):
    """One Parquet file per batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i, rows in enumerate(batches):
        part = f"{folder}/tmp-{i}"
        messages_df(spark, rows).coalesce(1).write.parquet(part)
        (name,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
        target = f"{folder}/batch-{i:03d}.parquet"
        os.rename(f"{part}/{name}", target)
        os.utime(target, (base + i, base + i))


def tick(offset, hhmmss, price, symbol="AAA"):
    return message(offset, {"symbol": symbol, "price": price, "timestamp": f"2024-01-01T{hhmmss}"}, key=symbol)


LATE_BATCHES = [
    [tick(0, "10:00:10", 100.0), tick(1, "10:00:50", 103.0)],
    [tick(2, "10:03:00", 104.0)],
    [tick(3, "10:03:10", 105.0)],
    [tick(4, "10:00:30", 90.0), tick(5, "10:02:30", 101.0)],
    [tick(6, "10:06:00", 106.0)],
]


def test_reports_from_landed_ticks_equal_raw(spark, data_dir, tmp_path):
    from tickbars.operators import analytics, decode
    from tickbars.plans import landed
    from tickbars.sources import tables

    folder = data_dir + "/sf0.001"
    out = jobs.Outputs(str(tmp_path / "landed"), str(tmp_path / "ck"))
    jobs.start_landing(jobs.landed_topic(spark, folder), out, available_now=True).awaitTermination()
    from_landed = landed.minute_bars(spark, out.path)
    from_raw = analytics.minute_bars(decode.analytic_ticks(tables.tick_messages(spark, folder)))
    key = ("symbol", "window_start")
    a = {tuple(r[k] for k in key): r for r in from_landed.collect()}
    b = {tuple(r[k] for k in key): r for r in from_raw.collect()}
    assert a.keys() == b.keys()
    for k, r in a.items():
        for c, v in r.asDict().items():
            w = b[k][c]
            if isinstance(v, float) and w is not None:
                assert abs(v - w) <= 1e-9 * max(1.0, abs(w))  # summation order may differ
            else:
                assert v == w
    plan = landed.landed_ticks(spark, out.path, "2020-01-01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "value" not in plan.split("ReadSchema")[-1].split("\n")[0]


def result(df):
    return sorted(map(str, (tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())))


def test_landed_topic_of_several_files(spark, data_dir, tmp_path):
    """A table written as a folder of part files gives the same result as one file, in one batch or in several."""
    from tickbars.sources import tables

    messages = tables.tick_messages(spark, data_dir + "/sf0.001")
    messages.repartition(4).write.parquet(str(tmp_path / "many" / "tick_messages.parquet"))
    for run in (jobs.run_simple_aggregation, jobs.run_stream_dedupe, jobs.run_land_decoded_ticks, jobs.run_stream_feed_gaps):
        one, many = run(spark, data_dir + "/sf0.001"), run(spark, str(tmp_path / "many"))
        if run is jobs.run_stream_dedupe:  # which of two copies stays is open, and their broker times differ
            one, many = one.select("key_text", "raw"), many.select("key_text", "raw")
        assert one.count() > 0 and result(one) == result(many)

    out = jobs.Outputs(str(tmp_path / "out"), str(tmp_path / "ck"))
    q = jobs.start_landing(jobs.landed_topic(spark, str(tmp_path / "many"), batch_bytes=1), out, available_now=True)
    q.awaitTermination()
    assert len(os.listdir(f"{out.checkpoint}/commits")) >= 4
    assert spark.read.parquet(out.path).count() == messages.count()
