"""Time arithmetic on ``timestamp_ntz`` that never consults a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def epoch_micros(col: Column | str) -> Column:
    """Wall-clock microseconds since 1970-01-01 00:00:00."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_MINUTE))


def week_start(day: Column | str) -> Column:
    """The Monday on or before ``day``."""
    return F.date_trunc("week", _col(day)).cast("date")
