"""Price expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_price(col: Column) -> Column:
    """NaN becomes NULL, so a broken quote can never pass a threshold test."""
    return F.when(~F.isnan(col), col)


def percent_change(open_: Column, close: Column) -> Column:
    """``(close - open) / open * 100``; NULL when open is 0 or NULL.

    The subtraction comes first on purpose: 100 -> 102 gives exactly 2.0,
    so a move of exactly two percent is not reported as a spike.
    """
    return F.when(open_ != 0, (close - open_) / open_ * 100)


def order_key(price: Column, time: str = "event_time", tiebreak: tuple[str, ...] = ("offset", "partition")) -> Column:
    """Total order of priced ticks inside a symbol; NULL for unpriced ticks.

    ``min_by``/``max_by`` skip NULL keys, so open and close come from the
    first and last *priced* tick whatever order the rows arrive in.
    """
    return F.when(price.isNotNull(), F.struct(F.col(time), *[F.col(c) for c in tiebreak]))
