"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO quote times: date, 'T', time, 0-6 fraction digits, optional zone.
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def parse_quote_time(text: Column) -> Column:
    """Parse ISO quote time text to a timestamp, NULL when it is not one.

    Text without a zone is read as UTC (a ``Z`` is appended), so the result
    never depends on the session time zone. A bare time of day or junk gives
    NULL instead of being read as "today".
    """
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    # The cast takes more than ISO times, but reads them several times as fast as a pattern does.
    return F.when(text.rlike(_ISO_SHAPE), zoned.try_cast("timestamp"))


def utc_text(ts: Column, fraction: str = "always") -> Column:
    """UTC text ``yyyy-MM-ddTHH:mm:ss.ffffff``.

    ``fraction="always"`` keeps six digits; ``"nonzero"`` drops the fraction
    when the microseconds are zero (Python's ``isoformat`` style).
    """
    wall = F.to_utc_timestamp(ts, F.current_timezone())
    full = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if fraction == "always":
        return full
    short = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(F.unix_micros(ts) % 1_000_000 == 0, short).otherwise(full)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def floor_time(ts: Column, seconds: int) -> Column:
    """Floor to a multiple of ``seconds`` since the epoch."""
    step = seconds * 1_000_000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def seconds_between(earlier: Column, later: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
