"""Route, fleet and shelter analytics.

Bus taps reach routes through the day's assignments (see
``operators.routes``).  Where a job needs one figure per bus-day from the
lookups, it aggregates the lookups first (assignments joined to routes, per
day and body number) and joins that unique-keyed table to the taps, so no
tap is multiplied and no group of taps is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretap.functions.times import week_start
from faretap.operators.routes import attach_routes, routed_counts
from faretap.plans.common import CLEAN_TAPS_SQL, cleaned
from faretap.plans.reports import REPORT_INPUT, card_type_report, fare_report, measures, route_report_from_cube, tap_cube


def _strip_fold(col: str):
    """Shelter name key: surrounding white space removed, case folded."""
    return F.lower(F.upper(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "")))


def match_bus_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean bus tap with every matching assignment and route."""
    c = cleaned(spark, tables_dir)
    m = attach_routes(c.bus, c.assignments, c.routes)
    return m.select(
        "uuid", "tanggal", "no_body_var", "rute_realisasi", "route_code", "route_name",
        "gate_in_boo", "card_number_var", "fare_int",
    )


def bus_day_routes(c) -> DataFrame:
    """Per assignment day and body number: whether any row reached a route,
    and the distinct route codes reached."""
    a = c.assignments.select("tanggal_realisasi", "bus_body_no", "rute_realisasi")
    r = c.routes.select("route_code")
    joined = a.join(r, F.col("rute_realisasi").eqNullSafe(F.col("route_code")), "left")
    return joined.groupBy("tanggal_realisasi", "bus_body_no").agg(
        F.max(F.col("route_code").isNotNull().cast("int")).alias("_reached"),
        F.array_sort(F.collect_set("route_code")).alias("_codes"),
    )


def unmatched_bus_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bus taps that reach no route, with the reason."""
    c = cleaned(spark, tables_dir)
    taps = c.bus.where(F.col("tanggal").isNotNull()).select("uuid", "tanggal", "no_body_var")
    keys = bus_day_routes(c)
    joined = taps.join(
        keys,
        F.col("tanggal").eqNullSafe(F.col("tanggal_realisasi")) & F.col("no_body_var").eqNullSafe(F.col("bus_body_no")),
        "left",
    )
    reason = F.when(F.col("_reached").isNull(), "no_assignment").when(F.col("_reached") == 0, "unknown_route")
    return joined.select("uuid", "tanggal", "no_body_var", reason.alias("reason")).where(F.col("reason").isNotNull())


def fleet_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bus and day: clean taps, first and last tap and the routes matched."""
    c = cleaned(spark, tables_dir)
    taps = c.bus.where(F.col("tanggal").isNotNull() & F.col("no_body_var").isNotNull())
    per_bus = taps.groupBy("no_body_var", "tanggal").agg(
        F.count(F.lit(1)).alias("taps"),
        F.min("waktu_transaksi").alias("first_tap"),
        F.max("waktu_transaksi").alias("last_tap"),
    )
    keys = bus_day_routes(c)
    joined = per_bus.join(
        keys,
        (F.col("tanggal") == F.col("tanggal_realisasi")) & (F.col("no_body_var") == F.col("bus_body_no")),
        "left",
    )
    return joined.select(
        "no_body_var", "tanggal", "taps", "first_tap", "last_tap",
        F.coalesce(F.col("_codes"), F.array().cast("array<string>")).alias("routes"),
    )


def route_fleet_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and route: buses that served it and taps per bus."""
    c = cleaned(spark, tables_dir)
    m = routed_counts(c.bus, c.assignments, c.routes).where(
        F.col("route_code").isNotNull() & F.col("tanggal").isNotNull() & F.col("no_body_var").isNotNull()
    )
    out = m.groupBy("tanggal", "route_code").agg(
        F.count_distinct("no_body_var").alias("buses"), F.sum("taps").cast("bigint").alias("taps")
    )
    return out.withColumn("taps_per_bus", F.col("taps") / F.col("buses"))


def card_type_mix_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each card type in the matched bus taps of each route."""
    c = cleaned(spark, tables_dir)
    m = routed_counts(c.bus, c.assignments, c.routes, ["card_type_var"]).where(F.col("route_code").isNotNull())
    counts = m.groupBy("route_code", F.col("card_type_var").alias("card_type")).agg(
        F.sum("taps").cast("bigint").alias("taps")
    )
    total = F.sum("taps").over(Window.partitionBy("route_code"))
    return counts.withColumn("share", F.col("taps") / total)


def _routed_counts(c, keys: list[str] | None = None) -> DataFrame:
    """Sums behind the route report: matched, with day and route name."""
    m = routed_counts(c.bus, c.assignments, c.routes, keys)
    return m.where(F.col("route_code").isNotNull() & F.col("tanggal").isNotNull() & F.col("route_name").isNotNull())


def peak_hour_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route and day, the hour with the most routed taps; earliest on ties."""
    c = cleaned(spark, tables_dir)
    bus = c.bus.withColumn("h", F.hour("waktu_transaksi"))
    m = routed_counts(bus, c.assignments, c.routes, ["h"]).where(
        F.col("route_code").isNotNull() & F.col("tanggal").isNotNull() & F.col("route_name").isNotNull()
    )
    hourly = m.where(F.col("h").isNotNull()).groupBy("tanggal", "route_code", "h").agg(F.sum("taps").alias("n"))
    best = hourly.groupBy("tanggal", "route_code").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("h"))).alias("b"))
    return best.select(
        "tanggal", "route_code", F.col("b.h").cast("int").alias("peak_hour"), (-F.col("b.k")).cast("bigint").alias("peak_taps")
    )


def top_routes_by_revenue(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` routes with the most revenue each day, ties included."""
    c = cleaned(spark, tables_dir)
    report = route_report_from_cube(tap_cube(c.bus, ["no_body_var"]), c.assignments, c.routes)
    per_route = report.groupBy("tanggal", "route_code").agg(F.sum("total_amount").alias("total_amount"))
    w = Window.partitionBy("tanggal").orderBy(F.col("total_amount").desc())
    ranked = per_route.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("tanggal", "route_code", "rank", "total_amount")


def top_shelters_by_entries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` shelters with the most clean entries each day, ties included."""
    s = cleaned(spark, tables_dir).shelter
    entries = s.where(F.col("gate_in_boo") & F.col("tanggal").isNotNull())
    counts = entries.groupBy("tanggal", "shelter_name_var").agg(F.count(F.lit(1)).alias("entries"))
    w = Window.partitionBy("tanggal").orderBy(F.col("entries").desc())
    ranked = counts.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("tanggal", "shelter_name_var", "rank", "entries")


def week_over_week_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly routed taps per route with change against the week before."""
    m = _routed_counts(cleaned(spark, tables_dir))
    weekly = m.groupBy(week_start("tanggal").alias("week_start"), "route_code").agg(
        F.sum("taps").cast("bigint").alias("taps")
    )
    prev = weekly.select(
        F.date_add("week_start", 7).alias("_next"), F.col("route_code").alias("_rc"), F.col("taps").alias("prev_taps")
    )
    joined = weekly.join(
        prev, (F.col("week_start") == F.col("_next")) & (F.col("route_code") == F.col("_rc")), "left"
    )
    return joined.select(
        "week_start", "route_code", "taps", "prev_taps",
        (F.col("taps") / F.col("prev_taps") - 1).alias("change"),
    )


def daily_totals_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily taps and revenue of the card-type, fare and route reports side by side."""
    c = cleaned(spark, tables_dir)
    taps = c.pooled(REPORT_INPUT)

    def totals(report: DataFrame, prefix: str) -> DataFrame:
        return report.groupBy("tanggal", "gate_in_boo").agg(
            F.sum("jumlah_pelanggan").alias(f"{prefix}_taps"), F.sum("total_amount").alias(f"{prefix}_amount")
        )

    ct = totals(card_type_report(taps), "card_type")
    fr = totals(fare_report(taps), "fare")
    rt = totals(route_report_from_cube(tap_cube(c.bus, ["no_body_var"]), c.assignments, c.routes), "route")
    out = ct.join(fr, ["tanggal", "gate_in_boo"], "left").join(rt, ["tanggal", "gate_in_boo"], "left")
    return out.select(
        "tanggal", "gate_in_boo", "card_type_taps", "fare_taps",
        F.coalesce("route_taps", F.lit(0)).cast("bigint").alias("route_taps"),
        "card_type_amount", "fare_amount",
        F.coalesce("route_amount", F.lit(0)).cast("bigint").alias("route_amount"),
    )


def _corridor_keys(c) -> DataFrame:
    return c.corridors.distinct().select(
        _strip_fold("shelter_name_var").alias("_key"), "corridor_code", "corridor_name"
    )


def shelter_ridership_by_corridor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily shelter taps and revenue per corridor of the shelter list."""
    c = cleaned(spark, tables_dir)
    taps = c.shelter.where(F.col("tanggal").isNotNull()).withColumn("_key", _strip_fold("shelter_name_var"))
    joined = taps.join(_corridor_keys(c), "_key")
    return joined.groupBy("tanggal", "corridor_code", "corridor_name", "gate_in_boo").agg(*measures())


def unknown_shelter_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shelter names of clean taps that the corridor list does not know."""
    c = cleaned(spark, tables_dir)
    counts = c.shelter.groupBy("shelter_name_var").agg(F.count(F.lit(1)).alias("taps"))
    keyed = counts.withColumn("_key", _strip_fold("shelter_name_var"))
    known = _corridor_keys(c).select("_key").where(F.col("_key").isNotNull())
    return keyed.join(known, "_key", "left_anti").select("shelter_name_var", "taps")


# Expected results stated in SQL (DuckDB).
_FOLD = "lower(regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))"
MATCH_BUS_ROUTES_SQL = (
    CLEAN_TAPS_SQL
    + "\nSELECT uuid, tanggal, no_body_var, rute_realisasi, route_code, route_name, gate_in_boo, card_number_var, "
    "fare_int FROM matched"
)
UNMATCHED_BUS_TAPS_SQL = (
    CLEAN_TAPS_SQL
    + "\nSELECT uuid, tanggal, no_body_var, CASE WHEN NOT EXISTS (SELECT 1 FROM assignments a WHERE "
    "a.tanggal_realisasi IS NOT DISTINCT FROM b.tanggal AND a.bus_body_no IS NOT DISTINCT FROM b.no_body_var) "
    "THEN 'no_assignment' ELSE 'unknown_route' END AS reason FROM bus_clean b WHERE tanggal IS NOT NULL AND "
    "NOT EXISTS (SELECT 1 FROM matched m WHERE m.uuid IS NOT DISTINCT FROM b.uuid AND m.route_code IS NOT NULL)"
)
ROUTE_FLEET_SIZE_SQL = (
    CLEAN_TAPS_SQL
    + "\nSELECT tanggal, route_code, count(DISTINCT no_body_var) AS buses, count(*) AS taps, "
    "count(*) / count(DISTINCT no_body_var) AS taps_per_bus FROM matched WHERE route_code IS NOT NULL AND "
    "tanggal IS NOT NULL AND no_body_var IS NOT NULL GROUP BY ALL"
)
CARD_TYPE_MIX_BY_ROUTE_SQL = (
    CLEAN_TAPS_SQL
    + ",\nt AS (SELECT route_code, card_type_var AS card_type, count(*) AS taps FROM matched "
    "WHERE route_code IS NOT NULL GROUP BY ALL) "
    "SELECT *, taps / sum(taps) OVER (PARTITION BY route_code) AS share FROM t"
)
PEAK_HOUR_BY_ROUTE_SQL = (
    CLEAN_TAPS_SQL
    + ",\nh AS (SELECT tanggal, route_code, hour(waktu_transaksi) AS h, count(*) AS n FROM routed "
    "WHERE waktu_transaksi IS NOT NULL GROUP BY ALL) SELECT tanggal, route_code, CAST(arg_min(h, struct_pack(a := -n, b := h)) AS INTEGER) "
    "AS peak_hour, max(n) AS peak_taps FROM h GROUP BY ALL"
)
TOP_ROUTES_BY_REVENUE_SQL = (
    CLEAN_TAPS_SQL
    + ",\nt AS (SELECT tanggal, route_code, CAST(sum(fare_int) AS BIGINT) AS total_amount FROM routed GROUP BY ALL), "
    "r AS (SELECT *, CAST(rank() OVER (PARTITION BY tanggal ORDER BY total_amount DESC) AS INTEGER) AS rank FROM t) "
    "SELECT tanggal, route_code, rank, total_amount FROM r WHERE rank <= 5"
)
TOP_SHELTERS_BY_ENTRIES_SQL = (
    CLEAN_TAPS_SQL
    + ",\nt AS (SELECT tanggal, shelter_name_var, count(*) AS entries FROM shelter_clean WHERE gate_in_boo AND "
    "tanggal IS NOT NULL GROUP BY ALL), r AS (SELECT *, CAST(rank() OVER (PARTITION BY tanggal ORDER BY entries DESC) "
    "AS INTEGER) AS rank FROM t) SELECT tanggal, shelter_name_var, rank, entries FROM r WHERE rank <= 10"
)
WEEK_OVER_WEEK_CHANGE_SQL = (
    CLEAN_TAPS_SQL
    + ",\nw AS (SELECT CAST(date_trunc('week', tanggal) AS DATE) AS week_start, route_code, count(*) AS taps "
    "FROM routed GROUP BY ALL) SELECT w.week_start, w.route_code, w.taps, p.taps AS prev_taps, "
    "w.taps / p.taps - 1 AS change FROM w LEFT JOIN w p ON p.route_code = w.route_code AND "
    "p.week_start = w.week_start - 7"
)
SHELTER_RIDERSHIP_BY_CORRIDOR_SQL = (
    CLEAN_TAPS_SQL
    + ",\nc AS (SELECT " + _FOLD.format(c="shelter_name_var") + " AS k, corridor_code, corridor_name "
    "FROM (SELECT DISTINCT * FROM shelter_corridors)) SELECT s.tanggal, c.corridor_code, c.corridor_name, s.gate_in_boo, "
    "count(s.card_number_var) AS jumlah_pelanggan, CAST(sum(s.fare_int) AS BIGINT) AS total_amount "
    "FROM shelter_clean s JOIN c ON " + _FOLD.format(c="s.shelter_name_var") + " = c.k WHERE s.tanggal IS NOT NULL "
    "GROUP BY ALL"
)
UNKNOWN_SHELTER_NAMES_SQL = (
    CLEAN_TAPS_SQL
    + "\nSELECT shelter_name_var, count(*) AS taps FROM shelter_clean WHERE " + _FOLD.format(c="shelter_name_var")
    + " NOT IN (SELECT " + _FOLD.format(c="shelter_name_var") + " FROM shelter_corridors WHERE shelter_name_var "
    "IS NOT NULL) GROUP BY ALL"
)


def report_by_shelter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily taps and revenue per shelter and direction over clean shelter taps,
    the shelter-side counterpart of the route report."""
    s = cleaned(spark, tables_dir).shelter.where(F.col("tanggal").isNotNull())
    return s.groupBy("tanggal", "shelter_name_var", "gate_in_boo").agg(*measures())


REPORT_BY_SHELTER_SQL = (
    CLEAN_TAPS_SQL
    + "\nSELECT tanggal, shelter_name_var, gate_in_boo, count(card_number_var) AS jumlah_pelanggan, "
    "CAST(sum(fare_int) AS BIGINT) AS total_amount FROM shelter_clean WHERE tanggal IS NOT NULL GROUP BY ALL"
)
