import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tickbars.sources.schemas import MESSAGE_SCHEMA

UTC = dt.timezone.utc


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("tickbars-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tickbars-test-ck-"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def wall(text: str) -> dt.datetime:
    """Naive UTC wall-clock time, as collected rows carry it."""
    return dt.datetime.fromisoformat(text)


def message(offset, payload, key="AAA", partition=0, broker="2024-01-01T10:00:00"):
    """One topic message; ``payload`` is a dict (JSON-encoded), bytes, str or None."""
    if isinstance(payload, dict):
        value = json.dumps(payload).encode()
    elif isinstance(payload, str):
        value = payload.encode()
    else:
        value = payload
    return (key.encode() if isinstance(key, str) else key, value, "ticks", partition, offset, ts(broker), 0)


def messages_df(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def tick_rows(spark, rows):
    """Decoded-tick rows ``(offset, symbol, 'HH:MM:SS', price, percent_change)`` on 2024-01-01."""
    data = [
        (0, off, sym, ts(f"2024-01-01T{t}"), None if p is None else float(p), None if pc is None else float(pc))
        for off, sym, t, p, pc in rows
    ]
    return spark.createDataFrame(
        data, "partition int, offset long, symbol string, event_time timestamp, price double, percent_change double"
    )
