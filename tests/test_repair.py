"""Late ticks merged into stored bars, and price alerts, across micro-batches, retries and restarts."""

import numpy as np
import pyarrow as pa
import pytest
from conftest import message
from tickbars.operators.decode import analytic_ticks
from tickbars.streaming import moves


def tick(offset, broker, price, event=None, symbol="A", partition=0):
    payload = {"symbol": symbol, "price": price, "timestamp": f"2024-01-01T{event or broker}"}
    return message(offset, payload, partition=partition, broker=f"2024-01-01T{broker}")


#: The tick quoted in 2030 has a wrong clock and must not close any bar early.
BATCHES = [
    [tick(0, "10:00:10", 100.0), tick(1, "10:00:50", 103.0), tick(2, "10:00:51", 50.0, "10:00:50"), tick(3, "10:00:55", None)],
    [tick(4, "10:01:30", 104.0, symbol="B"), message(5, {"symbol": "A", "price": 9.0, "timestamp": "2030-01-01T00:00:00"}, broker="2024-01-01T10:01:31")],
    [tick(6, "10:01:59", 101.0, "10:00:59"), tick(7, "10:02:00", 102.0)],
    [tick(8, "10:02:30", 90.0, "10:00:05"), tick(9, "10:02:31", 91.0, "09:00:00"), tick(10, "10:02:40", 99.5)],
]


def replay_table(spark, tmp_path):
    return spark.read.parquet(*[f"{tmp_path}/src/batch-{i:03d}.parquet" for i in range(len(BATCHES))])


def test_moves_do_not_depend_on_the_size_of_arrow_batches():
    rng = np.random.default_rng(1)
    n = 3000
    table = pa.table({"partition": pa.array(np.zeros(n, np.int32)), "offset": pa.array(np.arange(n)), "symbol": ["A"] * 2000 + ["B"] * 1000,
                      "time": pa.array(rng.integers(0, 50, n) + np.arange(n)), "price": pa.array(100 + np.cumsum(rng.normal(0, 0.2, n)))})
    run = lambda size: [row for b in moves.follow(table.to_batches(max_chunksize=size), 2.0) for row in b.to_pylist()]
    assert run(n) == run(7) and len(run(n)) > 5


def test_exactly_two_percent_is_no_alert():
    assert moves.first_move(np.array([102.0, 98.0, 102.5]), 0, 100.0, 2.0) == 2
