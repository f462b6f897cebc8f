"""Stored results under retries, restarts and late ticks; alerts at their limits."""

import json
import os

import duckdb
import pytest
from conftest import message, messages_df, ts, wall
from test_streaming import LATE_BATCHES

from tickbars.operators import analytics
from tickbars.operators.decode import analytic_ticks
from tickbars.operators.serving import compact_log
from tickbars.sources import jdbc
from tickbars.sources.schemas import SERVING_COLUMNS, SERVING_SCHEMA, VENDOR_RESPONSE_SCHEMA
from tickbars.streaming import alerts, stored


def rounded(df):
    return sorted(repr([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.collect())


def lose_last_commit(checkpoint):
    """As if the process had ended between a batch's writes and its commit."""
    last = max(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def revision(start, batch_id, count):
    return ("A", ts(f"2024-01-01T{start}"), ts(f"2024-01-01T{start}"), 1.0, 1.0, 1.0, count, None, 1.0, 1.0, 0.0, batch_id)


def test_log_is_compacted_while_it_grows(spark, tmp_path):
    batches = [[revision("10:00:00", i, i), revision(f"10:{i:02d}:10", i, 1)] for i in (3, 1, 4, 2, 9, 5, 6, 7, 8)]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SERVING_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
    path, checkpoint = str(tmp_path / "log"), str(tmp_path / "checkpoint")
    read = lambda: spark.readStream.schema(SERVING_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/*")
    log = stored.serving_log(spark, path)
    stored.start_compacted_log(read(), log, checkpoint, True).awaitTermination()
    assert len(log.state()["parts"]) < stored.COMPACT_AT
    lose_last_commit(checkpoint)
    again = stored.serving_log(spark, path)
    stored.start_compacted_log(read(), again, checkpoint, True).awaitTermination()
    expected = compact_log(spark.createDataFrame([r for rows in batches for r in rows], SERVING_SCHEMA))
    assert rounded(compact_log(again.read())) == rounded(expected)
    stored.compact_days(again, 1)
    assert rounded(again.read()) == rounded(expected)
    stored.compact_days(again, 1)
    assert rounded(again.read()) == rounded(expected)


def test_stored_bars_serve_every_report(spark, tmp_path):
    """Late ticks, a delivery that is repeated, and a refresh that broke off."""
    bars = stored.StoredBars(spark, str(tmp_path / "bars"))
    for rows in LATE_BATCHES[:3]:
        bars.land(messages_df(spark, rows))
        bars.refresh()
    bars.land(messages_df(spark, LATE_BATCHES[3] + LATE_BATCHES[0]))  # landed, never refreshed
    bars = stored.StoredBars(spark, str(tmp_path / "bars"))
    bars.land(messages_df(spark, LATE_BATCHES[4]))
    bars.refresh()
    bars.refresh()
    ticks = analytic_ticks(messages_df(spark, [r for rows in LATE_BATCHES for r in rows]))
    for report in (analytics.moving_averages, analytics.price_spikes, analytics.rolling_metrics, analytics.minute_bars, analytics.top_movers):
        assert rounded(report(bars.states())) == rounded(report(ticks)) != []


def test_dates_without_new_ticks_stay_untouched(spark, tmp_path):
    bars = stored.StoredBars(spark, str(tmp_path / "bars"))
    day = lambda offset, date: message(offset, {"symbol": "A", "price": 1.0, "timestamp": f"{date}T10:00:00"})
    bars.land(messages_df(spark, [day(0, "2024-01-01"), day(1, "2024-01-02")]))
    bars.refresh()
    parts = bars.bars.state()["parts"]
    bars.land(messages_df(spark, [day(2, "2024-01-02")]))
    bars.refresh()
    kept = {p for p, date in parts.items() if date == "2024-01-01"}
    assert kept and kept == {p for p, date in bars.bars.state()["parts"].items() if date == "2024-01-01"}


def reply(request_id, at, price, symbol="A"):
    body = json.dumps({"c": price, "d": 0, "dp": 0, "h": 1, "l": 1, "o": 1, "pc": 1})
    return request_id, symbol, ts(f"2024-01-01T{at}"), 200, body


def test_dashboard_survives_retries_and_writes_a_relational_table(spark, tmp_path):
    """The ``MERGE`` runs in an in-memory DuckDB, which stands in for the database."""
    db = duckdb.connect()
    types = {"string": "VARCHAR", "timestamp": "TIMESTAMP", "double": "DOUBLE", "bigint": "BIGINT"}
    db.execute(f"CREATE TABLE bars ({', '.join(f'{f.name} {types[f.dataType.simpleString()]}' for f in SERVING_SCHEMA)})")
    written = []

    def stage(rows, name):
        values = [tuple(r) for r in rows.collect()]
        db.execute(f"CREATE OR REPLACE TABLE {name} AS FROM bars LIMIT 0")
        if values:  # a retried batch finds nothing new
            db.executemany(f"INSERT INTO {name} VALUES ({', '.join('?' * len(SERVING_SCHEMA))})", values)
            written.append(len(values))

    write = jdbc.merge_writer("bars", stage, db.execute)

    def twice(rows, version):
        write(rows, version)
        write(rows, version)

    deliveries = [[reply(1, "10:00:05", 1.0), reply(1, "10:00:05", 1.0)], [reply(3, "10:00:16", 3.0), reply(2, "10:00:15", 2.0)],
                  [reply(1, "10:00:05", 1.0), reply(4, "10:00:01", 9.0, "B")]]
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, VENDOR_RESPONSE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
    read = lambda: spark.readStream.schema(VENDOR_RESPONSE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/*")
    for _ in range(2):
        dashboard = stored.Dashboard(spark, str(tmp_path / "dashboard"), twice)
        stored.start_dashboard(read(), dashboard, str(tmp_path / "checkpoint"), True).awaitTermination()
        lose_last_commit(tmp_path / "checkpoint")
    rows = dashboard.table().collect()
    bars = {(r.symbol, r.window_start): (r.tick_count, r.period_open, r.period_close) for r in rows}
    assert len(bars) == len(rows) == 7 and dashboard.box.read().count() == 4
    assert bars["A", wall("2024-01-01T10:00:00")] == (3, 1.0, 3.0) and bars["A", wall("2024-01-01T10:00:10")] == (2, 2.0, 3.0)
    stored_rows = db.execute(f"SELECT {', '.join(SERVING_COLUMNS)} FROM bars").fetchall()
    assert sorted(map(repr, stored_rows)) == sorted(repr(tuple(r)) for r in rows) and len(written) == 6


def test_merge_keeps_the_newer_revision():
    db = duckdb.connect()
    names = [f.name for f in SERVING_SCHEMA]
    row = lambda batch, price: f"SELECT NULL::VARCHAR AS symbol, TIMESTAMP '2024-01-01' AS window_start, TIMESTAMP '2024-01-02' AS window_end, " + ", ".join(
        f"{batch if n == 'batch_id' else price} AS {n}" for n in names[3:])
    db.execute(f"CREATE TABLE t AS {row(5, 50)}")
    for batch, price in ((4, 40), (6, 60)):
        db.execute(f"CREATE OR REPLACE TABLE s AS {row(batch, price)}")
        db.execute(jdbc.merge_statement("t", "s"))
    assert db.execute("SELECT avg_price, batch_id FROM t").fetchall() == [(60, 6)]


def at(offset, broker, symbol="A"):
    return message(offset, {"symbol": symbol, "price": 1.0}, broker=f"2024-01-01T{broker}")


@pytest.mark.parametrize("seconds, reported", [(60, []), (61, [1])])
def test_unconfirmed_quotes(spark, tmp_path, seconds, reported):
    sent = [(1, "A", ts("2024-01-01T10:00:00")), (1, "A", ts("2024-01-01T10:00:00")), (2, "B", ts("2024-01-01T10:20:00"))]
    back = [(1, ts(f"2024-01-01T10:{seconds // 60:02d}:{seconds % 60:02d}")), (1, ts("2024-01-01T10:03:00")), (2, ts("2024-01-01T10:20:05"))]
    schemas = "request_id long, symbol string, fetched_at timestamp", "request_id long, returned_at timestamp"
    for name, rows, schema in (("sent", sent, schemas[0]), ("back", back, schemas[1])):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}")
    quotes, returned = (spark.readStream.schema(s).parquet(f"{tmp_path}/{n}") for n, s in zip(("sent", "back"), schemas, strict=True))
    alerts.start_unconfirmed_quotes(quotes, returned, f"{tmp_path}/out", f"{tmp_path}/ck", available_now=True).awaitTermination()
    assert [r.request_id for r in spark.read.schema(schemas[0]).parquet(f"{tmp_path}/out").collect()] == reported
