"""Alerts when a price has moved by some percent since the symbol's last alert.

Each alert depends on the one before it, so the ticks of a symbol are followed
in order. A task streams through its sorted symbols and holds one price and one
time of the current one, however many ticks a symbol has in a micro-batch. The
last price of each symbol is stored together with the batch's alerts, and
opens the next batch as if it were the symbol's first tick.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions import utc_date
from tickbars.operators.decode import analytic_ticks
from tickbars.sources.versions import VersionedTable
from tickbars.streaming import sinks
from tickbars.streaming.stored import DAY, compact_days

#: Group of the rows that hold each symbol's base price; they have partition -1.
BASES = "bases"
#: Parts of one date that are joined into one.
JOIN_AT = 50

ALERT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("base_price", T.DoubleType()), T.StructField("price", T.DoubleType()),
    T.StructField("change_pct", T.DoubleType())])
_FOUND = pa.schema([("partition", pa.int32()), ("offset", pa.int64()), ("symbol", pa.string()), ("time", pa.int64()),
                    ("base_price", pa.float64()), ("price", pa.float64()), ("change_pct", pa.float64())])


def first_move(prices: np.ndarray, start: int, base: float, percent: float) -> int | None:
    """Place of the first price from ``start`` on that lies more than ``percent`` from ``base``."""
    size = 64
    while start < len(prices):
        moved = np.flatnonzero(np.abs((prices[start : start + size] - base) / base * 100) > percent)
        if len(moved):
            return start + int(moved[0])
        start, size = start + size, size * 2
    return None


def follow(batches: Iterable[pa.RecordBatch], percent: float) -> Iterator[pa.RecordBatch]:
    """Alerts of ticks sorted by symbol and order, and after each symbol a row of partition -1 with its newest time and base price."""
    symbol = base = latest = None
    for batch in batches:
        names = batch["symbol"].to_numpy(zero_copy_only=False)
        partitions, offsets, times, prices = (batch[c].to_numpy() for c in ("partition", "offset", "time", "price"))
        found = []
        cuts = np.flatnonzero(names[1:] != names[:-1]) + 1
        for begin, end in pairwise([0, *cuts.tolist(), len(names)]) if len(names) else ():
            if names[begin] != symbol:
                if symbol is not None:
                    found.append((-1, -1, symbol, latest, None, base, None))
                symbol, base, latest = names[begin], float(prices[begin]), int(times[begin])
            newest = np.maximum(np.maximum.accumulate(times[begin:end]), latest)
            rows = begin + np.flatnonzero(times[begin:end] >= newest)  # others are outdated
            latest, at = int(newest[-1]), -1
            while (at := first_move(prices[rows], at + 1, base, percent)) is not None:
                i = rows[at]
                price = float(prices[i])
                found.append((int(partitions[i]), int(offsets[i]), symbol, int(times[i]), base, price, (price - base) / base * 100))
                base = price
        yield _rows(found)
    if symbol is not None:
        yield _rows([(-1, -1, symbol, latest, None, base, None)])


def _rows(found: list[tuple]) -> pa.RecordBatch:
    columns = zip(*found, strict=True) if found else [[]] * len(_FOUND)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND, strict=True)], schema=_FOUND)


def alert_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, ALERT_SCHEMA)


def start_move_alerts(messages: DataFrame, alerts: VersionedTable, checkpoint: str, percent: float = 2.0,
                      available_now: bool = False) -> StreamingQuery:
    """Store an alert for each tick whose price lies more than ``percent`` from its symbol's last alert, or first tick.

    Messages come in order of broker time; ties are ordered by offset and partition. A
    tick older than an earlier one of its symbol is ignored, and so are prices that are no positive number. A batch that is
    repeated after a failure changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        price = F.col("price")
        ticks = analytic_ticks(batch, broker_time=True).where((price > 0) & (price < float("inf")))

        def found(bases: DataFrame) -> DataFrame:
            rows = bases.withColumn("broker_time", F.lit(None).cast("timestamp")).unionByName(ticks, allowMissingColumns=True)
            ordered = rows.repartition("symbol").sortWithinPartitions("symbol", F.col("partition") >= 0, "broker_time", "offset", "partition")
            taken = ordered.select("partition", "offset", "symbol", F.unix_micros("event_time").alias("time"), "price")
            result = taken.mapInArrow(lambda batches: follow(batches, percent), "partition int, offset long, symbol string, time long, "
                                      "base_price double, price double, change_pct double")
            result = result.withColumn("event_time", F.timestamp_micros("time"))
            return result.withColumn(DAY, F.when(F.col("partition") < 0, BASES).otherwise(utc_date(F.col("event_time")).cast("string")))

        alerts.rewrite(found, checkpoint, batch_id, DAY, [BASES])
        compact_days(alerts, JOIN_AT, lambda rows: rows, "event_time")

    return sinks.start_batches(messages, checkpoint, write, "append", "move_alerts", available_now)


def stored_alerts(alerts: VersionedTable) -> DataFrame:
    """All alerts so far."""
    return alerts.read().where("partition >= 0")
