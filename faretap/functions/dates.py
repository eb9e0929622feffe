"""Dates and times of taps and assignments.

Tap times are wall-clock values without a zone (``timestamp_ntz``), so the
session time zone can never move a tap to another day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Assignment days are written month/day/year without padding, e.g. 3/7/2026.
ASSIGNMENT_DATE_FORMAT = "M/d/yyyy"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tap_date(col: Column | str) -> Column:
    """Calendar day of a tap time; null stays null."""
    return F.to_date(_col(col))


def parse_assignment_date(col: Column | str, fmt: str = ASSIGNMENT_DATE_FORMAT) -> Column:
    """Parse an assignment day; text that is not a valid date fails the job.

    ``to_date`` with a pattern raises on unparsable text under ANSI mode, and
    the explicit check below makes the failure independent of that setting.
    """
    c = _col(col)
    parsed = F.try_to_timestamp(c, F.lit(fmt)).cast("date")
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        parsed.isNotNull(), parsed
    ).otherwise(F.raise_error(F.concat(F.lit("unparsable assignment date: "), c)).cast("date"))


def parse_tap_time(col: Column | str, fmt: str | None = None) -> Column:
    """Parse a tap time text to ``timestamp_ntz``; bad text fails the job.

    With no format, ISO text such as ``2026-03-01 07:03:29.5`` or
    ``2026-03-01T07:03:29`` is accepted.  A pattern such as
    ``dd/MM/yyyy HH:mm`` may be given for other notations.
    """
    c = _col(col)
    if fmt:
        parsed = F.to_timestamp_ntz(c, F.lit(fmt))
    else:
        parsed = c.try_cast("timestamp_ntz")
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNotNull(), parsed
    ).otherwise(F.raise_error(F.concat(F.lit("unparsable tap time: "), c)).cast("timestamp_ntz"))
