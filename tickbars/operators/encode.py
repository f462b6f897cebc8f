"""Encode decoded ticks back into keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions import utc_text
from tickbars.operators.quotes import json_value, message_key

ENCODED_FIELDS = ["symbol", "price", "change", "percent_change", "high", "low", "open", "previous_close", "source"]


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Key = symbol (NULL when empty); value = JSON of the decoded fields.

    Nulls are written as null and ``event_time`` as UTC text with six
    fraction digits, so decoding the value gives back the same tick.
    """
    fields = [F.col(c) for c in ENCODED_FIELDS] + [utc_text(F.col("event_time")).alias("event_time")]
    return ticks.select(
        "partition", "offset",
        message_key(F.col("symbol")).alias("key"),
        json_value(fields).alias("value"),
    )
