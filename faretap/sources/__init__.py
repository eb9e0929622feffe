"""Readers for tap tables, lookups and raw CSV tap files."""

from faretap.sources.tables import (
    TapInputs,
    load_inputs,
    read_assignments_raw,
    read_corridors,
    read_routes,
    read_table,
    read_taps,
    with_table_position,
)

__all__ = [
    "TapInputs",
    "load_inputs",
    "read_assignments_raw",
    "read_corridors",
    "read_routes",
    "read_table",
    "read_taps",
    "with_table_position",
]
