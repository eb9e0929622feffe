"""Cleaned inputs shared by the jobs, built once per call."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from faretap.operators.cleaning import clean_bus, clean_shelter, pooled
from faretap.operators.routes import load_assignments, routed_taps
from faretap.sources.tables import load_inputs


@dataclass
class Cleaned:
    bus: DataFrame
    shelter: DataFrame
    assignments: DataFrame
    routes: DataFrame
    corridors: DataFrame

    def pooled(self, columns: list[str], source: bool = False) -> DataFrame:
        return pooled(self.bus, self.shelter, columns, source=source)

    def routed(self) -> DataFrame:
        return routed_taps(self.bus, self.assignments, self.routes)


def cleaned(spark: SparkSession, tables_dir: str) -> Cleaned:
    inputs = load_inputs(spark, tables_dir)
    return Cleaned(
        bus=clean_bus(inputs.bus),
        shelter=clean_shelter(inputs.shelter),
        assignments=load_assignments(inputs.assignments),
        routes=inputs.routes,
        corridors=inputs.corridors,
    )


# ---------------------------------------------------------------------------
# The cleaning stated in SQL, for DuckDB over views of the same tables.
# Jobs that state their result in SQL build on these common table expressions.
# ---------------------------------------------------------------------------


def flag_sql(col: str) -> str:
    """SQL of the flag rule: false for 'false' in any case or a numeric zero."""
    t = f"trim({col})"
    return (
        f"(CASE WHEN {col} IS NULL THEN true "
        f"WHEN lower({t}) = 'false' THEN false "
        f"WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"AND CAST({t} AS DOUBLE) = 0 THEN false ELSE true END)"
    )


def body_sql(col: str) -> str:
    """SQL of the body-number rule."""
    t = f"regexp_replace(upper({col}), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"
    letters = f"regexp_extract({t}, '[A-Z]+')"
    digits = f"regexp_extract({t}, '\\p{{Nd}}+')"
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN length({letters}) > 0 AND length({digits}) > 0 THEN "
        f"substr({letters}, 1, 3) || '-' || lpad({digits}, CAST(greatest(3, length({digits})) AS INTEGER), '0') "
        f"ELSE {t} END)"
    )


def _first_sql(table: str) -> str:
    return (
        f"{table}_pos AS (SELECT *, row_number() OVER () AS pos FROM {table}),\n"
        f"{table}_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY uuid ORDER BY pos) AS rn FROM {table}_pos) WHERE rn = 1)"
    )


# First copy of each uuid per table, typed, with defaults not yet filled.
FIRST_TAPS_SQL = (
    "WITH "
    + _first_sql("bus_taps")
    + ",\n"
    + _first_sql("shelter_taps")
    + ",\n"
    + "bus_dedup AS (SELECT * REPLACE ("
    + body_sql("no_body_var")
    + " AS no_body_var, "
    + flag_sql("gate_in_boo")
    + " AS gate_in_boo, "
    + flag_sql("free_service_boo")
    + " AS free_service_boo), no_body_var AS no_body_var_original FROM bus_taps_first),\n"
    + "shelter_dedup AS (SELECT * REPLACE ("
    + flag_sql("gate_in_boo")
    + " AS gate_in_boo, "
    + flag_sql("free_service_boo")
    + " AS free_service_boo) FROM shelter_taps_first)"
)

# Clean taps: first copies, defaults filled, day derived, status exactly 'S'.
CLEAN_TAPS_SQL = (
    FIRST_TAPS_SQL
    + ",\n"
    + "bus_clean AS (SELECT * REPLACE (coalesce(card_type_var, 'UNKNOWN') AS card_type_var, "
    + "coalesce(fare_int, 0) AS fare_int, coalesce(balance_before_int, 0) AS balance_before_int, "
    + "coalesce(balance_after_int, 0) AS balance_after_int), "
    + "CAST(waktu_transaksi AS DATE) AS tanggal FROM bus_dedup WHERE status_var = 'S'),\n"
    + "shelter_clean AS (SELECT * REPLACE (coalesce(card_type_var, 'UNKNOWN') AS card_type_var, "
    + "coalesce(shelter_name_var, 'UNKNOWN') AS shelter_name_var, "
    + "coalesce(fare_int, 0) AS fare_int, coalesce(balance_before_int, 0) AS balance_before_int, "
    + "coalesce(balance_after_int, 0) AS balance_after_int), "
    + "CAST(waktu_transaksi AS DATE) AS tanggal FROM shelter_dedup WHERE status_var = 'S'),\n"
    + "pooled AS (SELECT 'bus' AS source, uuid, waktu_transaksi, card_number_var, card_type_var, "
    + "fare_int, gate_in_boo, free_service_boo, balance_before_int, balance_after_int, tanggal FROM bus_clean "
    + "UNION ALL SELECT 'shelter', uuid, waktu_transaksi, card_number_var, card_type_var, "
    + "fare_int, gate_in_boo, free_service_boo, balance_before_int, balance_after_int, tanggal FROM shelter_clean),\n"
    + "assignments AS (SELECT CAST(strptime(tanggal_realisasi, '%m/%d/%Y') AS DATE) AS tanggal_realisasi, "
    + body_sql("bus_body_no")
    + " AS bus_body_no, rute_realisasi FROM bus_assignments),\n"
    + "matched AS (SELECT b.*, a.rute_realisasi, r.route_code, r.route_name FROM bus_clean b "
    + "LEFT JOIN assignments a ON b.tanggal IS NOT DISTINCT FROM a.tanggal_realisasi "
    + "AND b.no_body_var IS NOT DISTINCT FROM a.bus_body_no "
    + "LEFT JOIN routes r ON a.rute_realisasi = r.route_code),\n"
    + "routed AS (SELECT * FROM matched WHERE route_code IS NOT NULL AND tanggal IS NOT NULL "
    + "AND route_name IS NOT NULL)"
)
