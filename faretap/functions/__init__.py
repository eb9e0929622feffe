"""Column -> Column building blocks, all native Spark expressions."""

from faretap.functions.body_number import normalise_body_number
from faretap.functions.dates import parse_assignment_date, parse_tap_time, tap_date
from faretap.functions.flags import coerce_flag

__all__ = [
    "coerce_flag",
    "normalise_body_number",
    "parse_assignment_date",
    "parse_tap_time",
    "tap_date",
]
