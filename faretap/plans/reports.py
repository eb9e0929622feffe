"""The three daily reports: by card type, by fare and by route.

All three share two measures: ``jumlah_pelanggan`` counts taps with a card
number (taps, not distinct riders; a tap without a card still adds its fare)
and ``total_amount`` sums the fare.  Groups with a null key are left out.
Each is one partial aggregation per task and one small shuffle of partial
sums, so the cost is a single pass over the clean taps.  The jobs return the
rows unordered; the CSV sink sorts a report by its keys when it writes it.

The card-type and fare reports pool bus and shelter taps and so have equal
totals per day and direction.  The route report covers only bus taps that
reached a known route, with repeated assignments multiplying taps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.plans.common import CLEAN_TAPS_SQL, Cleaned, cleaned
from faretap.schemas import STACKED_REPORT_COLUMNS


def measures() -> list[Column]:
    return [
        F.count("card_number_var").alias("jumlah_pelanggan"),
        F.sum("fare_int").alias("total_amount"),
    ]


def card_type_report(taps: DataFrame) -> DataFrame:
    """Daily taps and revenue per card type and direction over pooled taps."""
    return (
        taps.where(F.col("tanggal").isNotNull())
        .groupBy("tanggal", F.col("card_type_var").alias("card_type"), "gate_in_boo")
        .agg(*measures())
    )


def fare_report(taps: DataFrame) -> DataFrame:
    """Daily taps and revenue per exact fare and direction over pooled taps."""
    return (
        taps.where(F.col("tanggal").isNotNull())
        .groupBy("tanggal", F.col("fare_int").alias("tarif"), "gate_in_boo")
        .agg(*measures())
    )


def route_report(routed: DataFrame) -> DataFrame:
    """Daily taps and revenue per route and direction over routed bus taps."""
    return routed.groupBy("tanggal", "route_code", "route_name", "gate_in_boo").agg(*measures())


REPORT_INPUT = ["tanggal", "card_type_var", "gate_in_boo", "fare_int", "card_number_var"]
CUBE_KEYS = ["tanggal", "card_type_var", "fare_int", "gate_in_boo"]


def tap_cube(taps: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Clean taps with a day, summed to the finest grain any report needs.

    ``n`` counts taps with a card number and ``amount`` sums fares per day,
    card type, fare, direction (and ``extra`` keys such as the bus).  Every
    report is a sum over this cube, so the taps are aggregated once, with
    partial aggregation in each task, and later steps see only cube rows.
    """
    keys = CUBE_KEYS + (extra or [])
    return (
        taps.where(F.col("tanggal").isNotNull())
        .groupBy(*keys)
        .agg(F.count("card_number_var").alias("n"), F.sum("fare_int").alias("amount"))
    )


def _summed(cube: DataFrame, keys) -> DataFrame:
    return cube.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("jumlah_pelanggan"), F.sum("amount").cast("bigint").alias("total_amount")
    )


def route_report_from_cube(bus_cube: DataFrame, assignments: DataFrame, routes: DataFrame) -> DataFrame:
    """The route report from the bus cube (keyed also by body number).

    The assignment and route joins run on cube rows, one per day, bus, card
    type, fare and direction, instead of on taps; a cube row matching two
    assignments is counted twice, exactly as its taps would be.
    """
    from faretap.operators.routes import attach_routes

    matched = attach_routes(bus_cube, assignments, routes).where(
        F.col("route_code").isNotNull() & F.col("route_name").isNotNull()
    )
    return _summed(matched, ["tanggal", "route_code", "route_name", "gate_in_boo"])


def reports_of(c: Cleaned) -> dict[str, DataFrame]:
    """All three reports from one aggregation of each source's clean taps."""
    bus_cube = tap_cube(c.bus, ["no_body_var"])
    return reports_of_cubes(bus_cube.drop("no_body_var").unionByName(tap_cube(c.shelter)), bus_cube, c.assignments, c.routes)


def reports_of_cubes(pooled_cube: DataFrame, bus_cube: DataFrame, assignments: DataFrame, routes: DataFrame) -> dict[str, DataFrame]:
    """All three reports from the cube of both sources and that of the bus taps, which is keyed also by body number."""
    return {
        "by_card_type": _summed(pooled_cube, ["tanggal", F.col("card_type_var").alias("card_type"), "gate_in_boo"]),
        "by_route": route_report_from_cube(bus_cube, assignments, routes),
        "by_tarif": _summed(pooled_cube, ["tanggal", F.col("fare_int").alias("tarif"), "gate_in_boo"]),
    }


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Stack reports into one layout; other reports' columns are null."""
    types = {
        "tanggal": "date",
        "card_type": "string",
        "route_code": "string",
        "route_name": "string",
        "tarif": "bigint",
        "gate_in_boo": "boolean",
        "jumlah_pelanggan": "bigint",
        "total_amount": "bigint",
    }
    parts = []
    for name, df in reports.items():
        cols = [F.lit(name).alias("report")]
        for c in STACKED_REPORT_COLUMNS[1:]:
            src = F.col(c) if c in df.columns else F.lit(None)
            cols.append(src.cast(types[c]).alias(c))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_by_card_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily taps and revenue per day, card type and direction; the flagship."""
    c = cleaned(spark, tables_dir)
    return card_type_report(c.pooled(REPORT_INPUT))


def report_by_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily taps and revenue per day, exact fare and direction."""
    c = cleaned(spark, tables_dir)
    return fare_report(c.pooled(REPORT_INPUT))


def report_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily taps and revenue per day, route and direction over routed bus taps."""
    c = cleaned(spark, tables_dir)
    return route_report_from_cube(tap_cube(c.bus, ["no_body_var"]), c.assignments, c.routes)


def build_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three reports from one cleaning of the taps, stacked.

    Each source is deduplicated and aggregated into its cube once; Spark
    reuses that stage (exchange reuse) for every report built from it.
    """
    return stack_reports(reports_of(cleaned(spark, tables_dir)))


# The three reports stated in SQL (DuckDB), over views named as the tables.
CARD_TYPE_REPORT_SQL = (
    CLEAN_TAPS_SQL
    + "\nSELECT tanggal, card_type_var AS card_type, gate_in_boo, "
    "count(card_number_var) AS jumlah_pelanggan, CAST(sum(fare_int) AS BIGINT) AS total_amount "
    "FROM pooled WHERE tanggal IS NOT NULL GROUP BY ALL"
)
FARE_REPORT_SQL = (
    CLEAN_TAPS_SQL
    + "\nSELECT tanggal, fare_int AS tarif, gate_in_boo, "
    "count(card_number_var) AS jumlah_pelanggan, CAST(sum(fare_int) AS BIGINT) AS total_amount "
    "FROM pooled WHERE tanggal IS NOT NULL GROUP BY ALL"
)
ROUTE_REPORT_SQL = (
    CLEAN_TAPS_SQL
    + "\nSELECT tanggal, route_code, route_name, gate_in_boo, "
    "count(card_number_var) AS jumlah_pelanggan, CAST(sum(fare_int) AS BIGINT) AS total_amount "
    "FROM routed GROUP BY ALL"
)
BUILD_REPORTS_SQL = (
    CLEAN_TAPS_SQL
    + "\nSELECT 'by_card_type' AS report, tanggal, card_type_var AS card_type, NULL::VARCHAR AS route_code, "
    "NULL::VARCHAR AS route_name, NULL::BIGINT AS tarif, gate_in_boo, count(card_number_var) AS jumlah_pelanggan, "
    "CAST(sum(fare_int) AS BIGINT) AS total_amount FROM pooled WHERE tanggal IS NOT NULL "
    "GROUP BY tanggal, card_type_var, gate_in_boo "
    "UNION ALL SELECT 'by_route', tanggal, NULL, route_code, route_name, NULL, gate_in_boo, "
    "count(card_number_var), CAST(sum(fare_int) AS BIGINT) FROM routed "
    "GROUP BY tanggal, route_code, route_name, gate_in_boo "
    "UNION ALL SELECT 'by_tarif', tanggal, NULL, NULL, NULL, fare_int, gate_in_boo, count(card_number_var), "
    "CAST(sum(fare_int) AS BIGINT) FROM pooled WHERE tanggal IS NOT NULL GROUP BY tanggal, fare_int, gate_in_boo"
)
