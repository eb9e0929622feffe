"""Typing and cleaning of raw taps.

Typing reads the flag texts as booleans (see ``functions.flags``).  Cleaning
then follows the daily job's order, which matters for the results:

1. keep the first copy of each ``uuid`` in table order (all statuses);
2. bus taps only: keep the raw body number in ``no_body_var_original`` and
   normalise ``no_body_var``;
3. fill defaults: null card type and shelter name become ``'UNKNOWN'``, null
   money columns become 0; nothing else is filled;
4. derive ``tanggal``, the calendar day of the tap;
5. keep successful taps: ``status_var`` exactly ``'S'`` (case-sensitive,
   untrimmed, null dropped).

A tap whose first copy failed is therefore lost even if a later copy
succeeded; ``plans.quality.duplicate_uuid_conflicts`` reports such taps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretap.functions import coerce_flag, normalise_body_number, tap_date
from faretap.operators.dedup import keep_first
from faretap.schemas import FLAG_COLUMNS

SUCCESS = "S"
UNKNOWN = "UNKNOWN"

BUS_DEFAULTS = {
    "card_type_var": UNKNOWN,
    "fare_int": 0,
    "balance_before_int": 0,
    "balance_after_int": 0,
}
SHELTER_DEFAULTS = {**BUS_DEFAULTS, "shelter_name_var": UNKNOWN}


def type_taps(raw: DataFrame) -> DataFrame:
    """Read flag texts as booleans; other columns keep their values."""
    return raw.withColumns({c: coerce_flag(c) for c in FLAG_COLUMNS if c in raw.columns})


def successful(df: DataFrame) -> DataFrame:
    return df.where(F.col("status_var") == F.lit(SUCCESS))


def add_body_numbers(df: DataFrame) -> DataFrame:
    """Keep the raw body number and normalise ``no_body_var``."""
    return df.withColumn("no_body_var_original", F.col("no_body_var")).withColumn(
        "no_body_var", normalise_body_number("no_body_var")
    )


def deduplicated_bus(raw_bus: DataFrame) -> DataFrame:
    """Typed, first-copy bus taps with both body numbers; no filter, no defaults."""
    return add_body_numbers(keep_first(type_taps(raw_bus)))


def deduplicated_shelter(raw_shelter: DataFrame) -> DataFrame:
    """Typed, first-copy shelter taps; no filter, no defaults."""
    return keep_first(type_taps(raw_shelter))


def successful_bus(first_copies: DataFrame) -> DataFrame:
    """Defaults, day and status filter over the rows of ``deduplicated_bus``."""
    return successful(first_copies.fillna(BUS_DEFAULTS).withColumn("tanggal", tap_date("waktu_transaksi")))


def successful_shelter(first_copies: DataFrame) -> DataFrame:
    """Defaults, day and status filter over the rows of ``deduplicated_shelter``."""
    return successful(first_copies.fillna(SHELTER_DEFAULTS).withColumn("tanggal", tap_date("waktu_transaksi")))


def clean_bus(raw_bus: DataFrame, keep_pos: bool = False) -> DataFrame:
    """Clean bus taps: 16 columns, ``no_body_var_original`` and ``tanggal``."""
    df = successful_bus(deduplicated_bus(raw_bus))
    return df if keep_pos else df.drop("_pos")


def clean_shelter(raw_shelter: DataFrame, keep_pos: bool = False) -> DataFrame:
    """Clean shelter taps: 16 columns and ``tanggal``."""
    df = successful_shelter(deduplicated_shelter(raw_shelter))
    return df if keep_pos else df.drop("_pos")


def pooled(bus: DataFrame, shelter: DataFrame, columns: list[str], source: bool = False) -> DataFrame:
    """``UNION ALL`` of bus and shelter rows on shared columns.

    With ``source=True`` a ``source`` column says where each row came from.
    """
    b = bus.select(*columns)
    s = shelter.select(*columns)
    if source:
        b = b.withColumn("source", F.lit("bus"))
        s = s.withColumn("source", F.lit("shelter"))
    return b.unionByName(s)
