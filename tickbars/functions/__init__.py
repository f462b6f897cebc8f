"""Column expressions shared by the operators (all built-in, JVM-side)."""

from tickbars.functions.prices import (
    clean_price,
    order_key,
    percent_change,
)
from tickbars.functions.symbols import normalized_symbol
from tickbars.functions.times import (
    floor_time,
    parse_quote_time,
    seconds_between,
    utc_date,
    utc_text,
)

__all__ = [
    "clean_price",
    "floor_time",
    "normalized_symbol",
    "order_key",
    "parse_quote_time",
    "percent_change",
    "seconds_between",
    "utc_date",
    "utc_text",
]
