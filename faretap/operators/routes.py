"""Matching bus taps to the route each bus ran that day.

Assignments say which route a bus (by body number) ran on a day.  A clean bus
tap matches every assignment row of its day and normalised body number, and
each assignment matches every routes row with its route code.  Null keys
match each other (a tap without a body number matches that day's assignment
without one), and repeated lookup rows multiply taps: a bus with two
assignment rows on a day has each tap counted twice.

Both joins are left equi-joins on null-safe keys.  No broadcast is forced:
assignments grow with time, so adaptive execution picks a broadcast only when
the runtime size of a side is under ``spark.sql.autoBroadcastJoinThreshold``,
and otherwise a sort-merge join whose skewed partitions (a few buses carry
many taps) it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretap.functions import normalise_body_number, parse_assignment_date


def load_assignments(raw: DataFrame) -> DataFrame:
    """Parse the day, keep the raw body number and normalise it; repeats stay."""
    return raw.select(
        parse_assignment_date("tanggal_realisasi").alias("tanggal_realisasi"),
        F.col("bus_body_no").alias("bus_body_no_original"),
        normalise_body_number("bus_body_no").alias("bus_body_no"),
        F.col("rute_realisasi"),
    )


def attach_routes(clean_bus: DataFrame, assignments: DataFrame, routes: DataFrame) -> DataFrame:
    """Every clean bus tap with each matching assignment and route.

    A tap with no assignment gives one row with null ``rute_realisasi``,
    ``route_code`` and ``route_name``; an assignment whose code is not in
    ``routes`` gives one row with null ``route_code`` and ``route_name``.
    """
    a = assignments.select("tanggal_realisasi", "bus_body_no", "rute_realisasi")
    with_assignment = clean_bus.join(
        a,
        F.col("tanggal").eqNullSafe(F.col("tanggal_realisasi"))
        & F.col("no_body_var").eqNullSafe(F.col("bus_body_no")),
        "left",
    )
    r = routes.select("route_code", "route_name")
    return with_assignment.join(r, F.col("rute_realisasi") == F.col("route_code"), "left")


def routed_taps(clean_bus: DataFrame, assignments: DataFrame, routes: DataFrame) -> DataFrame:
    """The matched rows behind the route report.

    Rows that reached a routes row, with non-null day and route name.  The
    outer joins become inner joins here, which Catalyst derives by itself.
    """
    m = attach_routes(clean_bus, assignments, routes)
    return m.where(
        F.col("route_code").isNotNull()
        & F.col("tanggal").isNotNull()
        & F.col("route_name").isNotNull()
    )


def routed_counts(clean_bus: DataFrame, assignments: DataFrame, routes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Bus taps summed per day, body number and ``keys``, then matched to routes.

    Every route-level figure is a sum over matched taps, and all taps of one
    bus and day match the same assignment rows, so summing first and joining
    the sums gives the same figures while the lookup joins see one row per
    bus, day and key instead of one per tap.  A sum row matching two
    assignments counts twice, as its taps would.  Measures: ``taps`` (rows),
    ``n`` (taps with a card number) and ``amount`` (fares).
    """
    grain = ["tanggal", "no_body_var"] + [k for k in (keys or []) if k not in ("tanggal", "no_body_var")]
    sums = clean_bus.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("taps"),
        F.count("card_number_var").alias("n"),
        F.sum("fare_int").alias("amount"),
    )
    return attach_routes(sums, assignments, routes)
