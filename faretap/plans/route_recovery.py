"""Routes for bus taps that no assignment names by body number.

Readers and depots spell body numbers differently or leave them out, and such
taps are lost to the route reports.  Each bus also carries a fleet id.  The
taps themselves tell which fleet id a body number belongs to, and through it a
tap meets the assignments of its bus under any spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.plans.common import CLEAN_TAPS_SQL, cleaned


def body_owners(clean_bus: DataFrame) -> DataFrame:
    """``body`` and ``owner``: the fleet id on more than half of the taps that have this body number and a fleet id."""
    both = clean_bus.where("no_body_var is not null and armada_id_var is not null")
    counts = both.groupBy("no_body_var", "armada_id_var").agg(F.count("*").alias("n"))
    tops = counts.groupBy(F.col("no_body_var").alias("body")).agg(
        F.max_by("armada_id_var", "n").alias("owner"), F.max("n").alias("most"), F.sum("n").alias("all")
    )
    return tops.where(F.col("most") * 2 > F.col("all")).select("body", "owner")


def recovered_routes(clean_bus: DataFrame, assignments: DataFrame, routes: DataFrame) -> DataFrame:
    """uuid, tanggal, fleet_id and found_routes of each dated clean bus tap that reaches no route by its body number.

    ``found_routes`` has the route codes, sorted, that the tap's bus was assigned
    that day under any body number; it is empty if there are none.
    """
    routed = assignments.join(routes.select(F.col("route_code").alias("rute_realisasi")), "rute_realisasi", "left_semi")
    same_bus = F.col("tanggal").eqNullSafe(F.col("tanggal_realisasi")) & F.col("no_body_var").eqNullSafe(F.col("bus_body_no"))
    lost = clean_bus.where("tanggal is not null").join(routed, same_bus, "left_anti")
    owners = body_owners(clean_bus)
    found = routed.join(owners, F.col("bus_body_no") == F.col("body")).groupBy(
        F.col("owner").alias("fleet_id"), F.col("tanggal_realisasi").alias("tanggal")
    ).agg(F.array_sort(F.collect_set("rute_realisasi")).alias("found"))
    named = lost.join(owners, F.col("no_body_var") == F.col("body"), "left").select(
        "uuid", "tanggal", F.coalesce("armada_id_var", "owner").alias("fleet_id")
    )
    return named.join(found, ["fleet_id", "tanggal"], "left").select(
        "uuid", "tanggal", "fleet_id", F.coalesce("found", F.array().cast("array<string>")).alias("found_routes")
    )


def recover_bus_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes of bus taps whose body number is missing or spelled unlike the assignment's, by fleet id."""
    c = cleaned(spark, tables_dir)
    return recovered_routes(c.bus, c.assignments, c.routes)


# Expected result stated in SQL (DuckDB).
RECOVER_BUS_ROUTES_SQL = (
    CLEAN_TAPS_SQL
    + ",\nc AS (SELECT no_body_var AS body, armada_id_var AS owner, count(*) AS n FROM bus_clean WHERE no_body_var IS NOT NULL "
    "AND armada_id_var IS NOT NULL GROUP BY ALL), "
    "o AS (SELECT body, owner FROM c WHERE 2 * n > (SELECT sum(n) FROM c AS d WHERE d.body = c.body)), "
    "lost AS (SELECT b.uuid, b.tanggal, coalesce(b.armada_id_var, o.owner) AS fleet_id FROM bus_clean b LEFT JOIN o ON b.no_body_var = o.body "
    "WHERE b.tanggal IS NOT NULL AND NOT EXISTS (SELECT 1 FROM matched m WHERE m.uuid IS NOT DISTINCT FROM b.uuid AND m.route_code IS NOT NULL)), "
    "f AS (SELECT o.owner, a.tanggal_realisasi AS day, list_sort(list_distinct(list(a.rute_realisasi))) AS codes FROM assignments a "
    "JOIN o ON a.bus_body_no = o.body WHERE a.rute_realisasi IN (SELECT route_code FROM routes WHERE route_code IS NOT NULL) GROUP BY ALL) "
    "SELECT uuid, tanggal, fleet_id, coalesce(f.codes, []) AS found_routes FROM lost LEFT JOIN f ON f.owner = fleet_id AND f.day = tanggal"
)
