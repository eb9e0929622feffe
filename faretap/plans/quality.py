"""Data-quality figures and diagnostics of the raw and cleaned taps.

These are the figures the daily job logs (duplicates, null profile, row
counts, a body-number sample), returned as DataFrames, plus checks that help
find faulty readers, late uploads and inconsistent lookups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretap.functions import coerce_flag, normalise_body_number, tap_date
from faretap.functions.times import hours_between
from faretap.operators.cleaning import SUCCESS, add_body_numbers, type_taps
from faretap.operators.dedup import duplicate_rows, keep_first, mark_first
from faretap.operators.routes import load_assignments
from faretap.plans.common import CLEAN_TAPS_SQL, FIRST_TAPS_SQL, body_sql, cleaned, flag_sql
from faretap.plans.reports import reports_of
from faretap.schemas import BUS_COLUMNS, FLAG_COLUMNS, SHELTER_COLUMNS
from faretap.sources.tables import (
    read_assignments_raw,
    read_corridors,
    read_routes,
    read_taps,
    with_table_position,
)

SOURCES = ("bus", "shelter")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _first_copies(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    """Typed first copies of one source, any status, no defaults."""
    first = keep_first(type_taps(read_taps(spark, tables_dir, source)))
    return add_body_numbers(first) if source == "bus" else first


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First copy of each uuid per source, with its status, fare and load time."""
    frames = []
    for source in SOURCES:
        first = keep_first(read_taps(spark, tables_dir, source))
        frames.append(
            first.select(
                F.lit(source).alias("source"), "uuid", "status_var", "fare_int", "insert_on_dtm"
            )
        )
    return _union(frames)


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, rows loaded and rows that keep-first removes."""
    return _union(
        [
            duplicate_rows(read_taps(spark, tables_dir, s)).select(
                F.lit(s).alias("source"), "loaded", "duplicates"
            )
            for s in SOURCES
        ]
    )


def normalise_body_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw body number of taps and assignments, normalised."""
    taps = read_taps(spark, tables_dir, "bus").select(F.col("no_body_var").alias("raw"))
    assignments = read_assignments_raw(spark, tables_dir).select(F.col("bus_body_no").alias("raw"))
    distinct = taps.unionByName(assignments).distinct()
    return distinct.select("raw", normalise_body_number("raw").alias("normalised"))


def coerce_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct flag text of both sources and the boolean it reads as."""
    texts = [
        read_taps(spark, tables_dir, s).select(F.col(c).alias("flag_text"))
        for s in SOURCES
        for c in FLAG_COLUMNS
    ]
    distinct = _union(texts).distinct()
    return distinct.select("flag_text", coerce_flag("flag_text").alias("flag"))


def null_counts(df: DataFrame, source: str, columns: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], columns, "column_name", "null_count")
    return long.where(F.col("null_count") > 0).select(
        F.lit(source).alias("source"), "column_name", "null_count"
    )


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column after dedup, before defaults and the status filter."""
    bus = _first_copies(spark, tables_dir, "bus")
    shelter = _first_copies(spark, tables_dir, "shelter")
    return null_counts(bus, "bus", BUS_COLUMNS + ["no_body_var_original"]).unionByName(
        null_counts(shelter, "shelter", SHELTER_COLUMNS)
    )


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of inputs, of taps before and after cleaning, and of reports."""

    def count(df: DataFrame, item: str, stage: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(item).alias("item"), F.lit(stage).alias("stage"), "row_count"
        )

    frames = []
    for s in SOURCES:
        raw = read_taps(spark, tables_dir, s).select("uuid", "status_var", "_pos")
        first = keep_first(raw)
        frames += [
            count(raw, s, "loaded"),
            count(first, s, "deduplicated"),
            count(first.where(F.col("status_var") == SUCCESS), s, "successful"),
        ]
    frames += [
        count(read_assignments_raw(spark, tables_dir), "bus_assignments", "loaded"),
        count(read_routes(spark, tables_dir), "routes", "loaded"),
        count(read_corridors(spark, tables_dir), "shelter_corridors", "loaded"),
    ]
    for name, report in reports_of(cleaned(spark, tables_dir)).items():
        frames.append(count(report, name, "output"))
    return _union(frames)


def _body_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = with_table_position(read_taps(spark, tables_dir, "bus").select("uuid", "no_body_var", "_pos"))
    first = keep_first(raw)
    return first.groupBy(F.col("no_body_var").alias("no_body_var_original")).agg(
        F.min("position").alias("first_seen")
    )


def distinct_body_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw body number of deduplicated bus taps with its normalised form."""
    pairs = _body_pairs(spark, tables_dir)
    return pairs.select(
        "no_body_var_original",
        normalise_body_number("no_body_var_original").alias("no_body_var"),
        "first_seen",
    )


def normalisation_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten raw-to-normalised pairs by first appearance."""
    top = distinct_body_pairs(spark, tables_dir).orderBy("first_seen").limit(10)
    return top.select(
        F.row_number().over(Window.orderBy("first_seen")).cast("int").alias("rank"),
        "no_body_var_original",
        "no_body_var",
    )


def duplicate_uuid_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated ids whose copies disagree, and taps lost to a failed first copy.

    One partial aggregation per source: copies, distinct versions (all raw
    columns but the load time, nulls equal), the first copy's status by table
    order, and whether any copy succeeded.
    """
    frames = []
    for s in SOURCES:
        raw = read_taps(spark, tables_dir, s).where(F.col("uuid").isNotNull())
        columns = BUS_COLUMNS if s == "bus" else SHELTER_COLUMNS
        version = F.struct(*[F.col(c) for c in columns if c != "insert_on_dtm"])
        agg = raw.groupBy("uuid").agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.min_by("status_var", "_pos").alias("kept_status"),
            F.max((F.col("status_var") == SUCCESS).cast("int")).alias("_any_success"),
        )
        frames.append(
            agg.where(F.col("copies") >= 2).select(
                F.lit(s).alias("source"),
                "uuid",
                "copies",
                "versions",
                "kept_status",
                (~F.col("kept_status").eqNullSafe(F.lit(SUCCESS)) & (F.col("_any_success") == 1)).alias("lost"),
            )
        )
    return _union(frames)


def data_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily raw rows, duplicates, successful taps, taps without a card and late rows."""
    frames = []
    for s in SOURCES:
        raw = read_taps(spark, tables_dir, s).select(
            "uuid", "waktu_transaksi", "insert_on_dtm", "status_var", "card_number_var", "_pos"
        )
        flagged = mark_first(raw)
        ok = F.col("is_first") & (F.col("status_var") == SUCCESS)
        late = hours_between("waktu_transaksi", "insert_on_dtm") > 24
        frames.append(
            flagged.groupBy(tap_date("waktu_transaksi").alias("tanggal")).agg(
                F.count(F.lit(1)).alias("raw_rows"),
                F.count_if(~F.col("is_first")).alias("duplicate_rows"),
                F.count_if(ok).alias("successful"),
                F.count_if(ok & F.col("card_number_var").isNull()).alias("no_card"),
                F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
            ).select(F.lit(s).alias("source"), "*")
        )
    return _union(frames)


def late_arriving_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and source, first copies that reached the back office over a day late."""
    frames = []
    for s in SOURCES:
        first = keep_first(read_taps(spark, tables_dir, s).select("uuid", "waktu_transaksi", "insert_on_dtm", "_pos"))
        first = first.where(F.col("waktu_transaksi").isNotNull() & F.col("insert_on_dtm").isNotNull())
        delay = hours_between("waktu_transaksi", "insert_on_dtm")
        frames.append(
            first.groupBy(tap_date("waktu_transaksi").alias("tanggal")).agg(
                F.count(F.lit(1)).alias("taps"),
                F.count_if(delay > 24).alias("late_taps"),
                F.max(delay).alias("max_delay_hours"),
            ).select("tanggal", F.lit(s).alias("source"), "taps", "late_taps", "max_delay_hours")
        )
    return _union(frames)


def failed_tap_rate_by_bus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bus and day, the share of first copies that did not succeed."""
    first = keep_first(read_taps(spark, tables_dir, "bus").select("uuid", "waktu_transaksi", "no_body_var", "status_var", "_pos"))
    first = first.withColumn("no_body_var", normalise_body_number("no_body_var")).where(
        F.col("waktu_transaksi").isNotNull() & F.col("no_body_var").isNotNull()
    )
    failed = ~F.col("status_var").eqNullSafe(F.lit(SUCCESS))
    out = first.groupBy("no_body_var", tap_date("waktu_transaksi").alias("tanggal")).agg(
        F.count(F.lit(1)).alias("taps"), F.count_if(failed).alias("failed")
    )
    return out.withColumn("failure_rate", F.col("failed") / F.col("taps"))


# Service area of the network, in degrees, bounds inclusive.
SERVICE_AREA = {"lat_min": 4.5, "lat_max": 5.2, "lon_min": 101.6, "lon_max": 102.3}


def gps_out_of_area_taps(spark: SparkSession, tables_dir: str, area: dict | None = None) -> DataFrame:
    """Raw rows whose reader position is missing, zero or outside the service area."""
    a = area or SERVICE_AREA
    frames = []
    for s in SOURCES:
        raw = read_taps(spark, tables_dir, s)
        lat, lon = F.col("p_latitude_flo"), F.col("p_longitude_flo")
        problem = (
            F.when(lat.isNull() | lon.isNull(), "missing")
            .when((lat == 0) & (lon == 0), "zero")
            .when(
                ~lat.between(a["lat_min"], a["lat_max"]) | ~lon.between(a["lon_min"], a["lon_max"]),
                "outside",
            )
        )
        frames.append(
            raw.select(problem.alias("problem"))
            .where(F.col("problem").isNotNull())
            .groupBy("problem")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(s).alias("source"), "problem", "rows")
        )
    return _union(frames)


def balance_mismatch_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful first copies whose balance after is not balance before minus fare."""
    frames = []
    for s in SOURCES:
        first = keep_first(read_taps(spark, tables_dir, s))
        first = first.where(F.col("status_var") == SUCCESS)
        before, fare, after = F.col("balance_before_int"), F.col("fare_int"), F.col("balance_after_int")
        gap = after - (before - fare)
        frames.append(
            first.where(before.isNotNull() & fare.isNotNull() & after.isNotNull() & (gap != 0)).select(
                F.lit(s).alias("source"), "uuid", "balance_before_int", "fare_int", "balance_after_int", gap.alias("gap")
            )
        )
    return _union(frames)


def insufficient_balance_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and source, failed first copies and how many lacked balance."""
    frames = []
    for s in SOURCES:
        first = keep_first(read_taps(spark, tables_dir, s))
        failed = first.where((F.col("status_var") == "F") & F.col("waktu_transaksi").isNotNull())
        short = F.col("balance_before_int") < F.col("fare_int")
        frames.append(
            failed.groupBy(tap_date("waktu_transaksi").alias("tanggal")).agg(
                F.count(F.lit(1)).alias("failed"),
                F.count_if(F.coalesce(short, F.lit(False))).alias("short_balance"),
            ).select("tanggal", F.lit(s).alias("source"), "failed", "short_balance")
        )
    return _union(frames)


def assignment_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus-days with more than one assignment row after normalisation."""
    a = load_assignments(read_assignments_raw(spark, tables_dir))
    out = a.groupBy(F.col("tanggal_realisasi").alias("tanggal"), "bus_body_no").agg(
        F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("rute_realisasi")).alias("routes")
    )
    return out.where(F.col("rows") >= 2)


def load_assignments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignments with parsed day and normalised body number; repeats stay."""
    return load_assignments(read_assignments_raw(spark, tables_dir))


# Expected results stated in SQL (DuckDB).
DUPLICATE_COUNT_SQL = (
    "SELECT 'bus' AS source, count(*) AS loaded, count(*) - count(DISTINCT struct_pack(u := uuid)) AS duplicates "
    "FROM bus_taps UNION ALL SELECT 'shelter', count(*), count(*) - count(DISTINCT struct_pack(u := uuid)) "
    "FROM shelter_taps"
)
DEDUP_KEEP_FIRST_SQL = (
    FIRST_TAPS_SQL
    + "\nSELECT 'bus' AS source, uuid, status_var, fare_int, insert_on_dtm FROM bus_dedup "
    "UNION ALL SELECT 'shelter', uuid, status_var, fare_int, insert_on_dtm FROM shelter_dedup"
)
NORMALISED_BODY_NUMBERS_SQL = (
    "WITH raw AS (SELECT no_body_var AS raw FROM bus_taps UNION SELECT bus_body_no FROM bus_assignments) "
    f"SELECT raw, {body_sql('raw')} AS normalised FROM raw"
)
COERCED_FLAGS_SQL = (
    "WITH t AS (SELECT gate_in_boo AS flag_text FROM bus_taps UNION SELECT free_service_boo FROM bus_taps "
    "UNION SELECT gate_in_boo FROM shelter_taps UNION SELECT free_service_boo FROM shelter_taps) "
    f"SELECT flag_text, {flag_sql('flag_text')} AS flag FROM t"
)
LATE_ARRIVING_TAPS_SQL = (
    FIRST_TAPS_SQL
    + ",\nd AS (SELECT 'bus' AS source, waktu_transaksi, insert_on_dtm FROM bus_dedup UNION ALL "
    "SELECT 'shelter', waktu_transaksi, insert_on_dtm FROM shelter_dedup) "
    "SELECT CAST(waktu_transaksi AS DATE) AS tanggal, source, count(*) AS taps, "
    "count(*) FILTER (WHERE epoch_us(insert_on_dtm) - epoch_us(waktu_transaksi) > 86400000000) AS late_taps, "
    "max((epoch_us(insert_on_dtm) - epoch_us(waktu_transaksi)) / 3600000000.0) AS max_delay_hours "
    "FROM d WHERE waktu_transaksi IS NOT NULL AND insert_on_dtm IS NOT NULL GROUP BY ALL"
)
BALANCE_MISMATCH_TAPS_SQL = (
    FIRST_TAPS_SQL
    + ",\nd AS (SELECT 'bus' AS source, * FROM (SELECT uuid, status_var, balance_before_int, fare_int, "
    "balance_after_int FROM bus_dedup) UNION ALL SELECT 'shelter', uuid, status_var, balance_before_int, fare_int, "
    "balance_after_int FROM shelter_dedup) "
    "SELECT source, uuid, balance_before_int, fare_int, balance_after_int, "
    "balance_after_int - (balance_before_int - fare_int) AS gap FROM d WHERE status_var = 'S' AND "
    "balance_before_int IS NOT NULL AND fare_int IS NOT NULL AND balance_after_int IS NOT NULL AND "
    "balance_after_int <> balance_before_int - fare_int"
)
CLEAN_BUS_TAPS_SQL = CLEAN_TAPS_SQL + "\nSELECT * EXCLUDE (pos) FROM bus_clean"
CLEAN_SHELTER_TAPS_SQL = CLEAN_TAPS_SQL + "\nSELECT * EXCLUDE (pos) FROM shelter_clean"


def clean_bus_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bus taps: first copies, body numbers normalised, defaults, day, status 'S'."""
    return cleaned(spark, tables_dir).bus


def clean_shelter_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean shelter taps: first copies, defaults, day, status 'S'."""
    return cleaned(spark, tables_dir).shelter
