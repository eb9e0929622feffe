"""Rider trips, transfers and sessions built from each card's time line.

A shelter trip is an entry directly followed, in the card's taps ordered by
time then tap id, by an exit of the same card within 180 minutes.  All
scans use ``operators.timeline``, which partitions by card and time bucket,
so a card holding a large share of the taps is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.functions import tap_date
from faretap.functions.times import MICROS_PER_MINUTE, epoch_micros, micros_between
from faretap.operators.quantiles import exact_median
from faretap.operators.timeline import first_candidate_after, next_within, sessions
from faretap.plans.common import CLEAN_TAPS_SQL, cleaned

TRIP_MINUTES = 180
TRANSFER_MINUTES = 60
SESSION_GAP_MINUTES = 30


def trips_of(shelter_clean: DataFrame, max_minutes: int = TRIP_MINUTES, extra: list[str] | None = None) -> DataFrame:
    """Entry-exit pairs of clean shelter taps (see the module docstring).

    Columns named in ``extra`` are added as ``entry_...`` and ``exit_...``.
    """
    extra = extra or []
    taps = shelter_clean.where(F.col("card_number_var").isNotNull() & F.col("waktu_transaksi").isNotNull()).select(
        "uuid", "card_number_var", "waktu_transaksi", "gate_in_boo", "shelter_name_var", *extra,
        epoch_micros("waktu_transaksi").alias("t_us"),
    )
    with_next = next_within(
        taps,
        key=["card_number_var"],
        t_us="t_us",
        tie=["uuid"],
        payload=["waktu_transaksi", "gate_in_boo", "shelter_name_var", *extra],
        horizon_us=max_minutes * MICROS_PER_MINUTE,
    )
    trips = with_next.where(F.col("gate_in_boo") & (F.col("next.gate_in_boo") == F.lit(False)))
    return trips.select(
        F.col("uuid").alias("entry_uuid"),
        F.col("next.uuid").alias("exit_uuid"),
        "card_number_var",
        F.col("shelter_name_var").alias("origin"),
        F.col("next.shelter_name_var").alias("destination"),
        F.col("waktu_transaksi").alias("entry_time"),
        F.col("next.waktu_transaksi").alias("exit_time"),
        (micros_between("waktu_transaksi", F.col("next.waktu_transaksi")) / F.lit(float(MICROS_PER_MINUTE))).alias(
            "minutes"
        ),
        *[F.col(c).alias(f"entry_{c}") for c in extra],
        *[F.col("next")[c].alias(f"exit_{c}") for c in extra],
    )


def card_trip_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per shelter trip: entry and exit, origin, destination, minutes."""
    return trips_of(cleaned(spark, tables_dir).shelter)


def origin_destination_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips between each pair of shelters (day of the entry)."""
    trips = card_trip_chains(spark, tables_dir)
    return trips.groupBy(tap_date("entry_time").alias("tanggal"), "origin", "destination").agg(
        F.count(F.lit(1)).alias("trips")
    )


def trip_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and exact mean and median minutes per origin and destination."""
    trips = card_trip_chains(spark, tables_dir)
    stats = exact_median(trips, ["origin", "destination"], "minutes", F.floor(F.col("minutes") * 60).cast("bigint"))
    return stats.select(
        "origin", "destination", F.col("n").alias("trips"),
        F.col("mean").alias("mean_minutes"), F.col("median").alias("median_minutes"),
    )


def approx_trip_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of ride minutes per origin.

    ``percentile_approx`` keeps a fixed-size sketch per group; with accuracy
    ``a`` the rank error is at most ``trips / a``.
    """
    trips = card_trip_chains(spark, tables_dir)
    q = trips.groupBy("origin").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("origin", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def bus_to_shelter_transfers(spark: SparkSession, tables_dir: str, max_minutes: int = TRANSFER_MINUTES) -> DataFrame:
    """Bus taps followed within an hour by a shelter entry of the same card."""
    c = cleaned(spark, tables_dir)
    ok = F.col("card_number_var").isNotNull() & F.col("waktu_transaksi").isNotNull()
    bus = c.bus.where(ok).select(
        F.col("uuid").alias("bus_uuid"), "card_number_var", "waktu_transaksi", epoch_micros("waktu_transaksi").alias("t_us")
    )
    entries = c.shelter.where(ok & F.col("gate_in_boo")).select(
        "card_number_var", epoch_micros("waktu_transaksi").alias("t_us"), "uuid", "shelter_name_var"
    )
    matched = first_candidate_after(
        bus, entries, key=["card_number_var"], t_us="t_us", value_cols=["uuid", "shelter_name_var"],
        horizon_us=max_minutes * MICROS_PER_MINUTE,
    )
    matched = matched.where(F.col("match").isNotNull())
    return matched.select(
        "bus_uuid",
        F.col("match.uuid").alias("shelter_uuid"),
        "card_number_var",
        F.col("match.shelter_name_var").alias("shelter_name_var"),
        ((F.col("match.t") - F.col("t_us")) / F.lit(float(MICROS_PER_MINUTE))).alias("minutes"),
    )


def sessions_of(taps: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Gap-separated sessions of pooled clean taps with a ``source`` column."""
    rows = taps.where(F.col("card_number_var").isNotNull() & F.col("waktu_transaksi").isNotNull()).select(
        "card_number_var", "waktu_transaksi", "source", epoch_micros("waktu_transaksi").alias("t_us")
    )
    s = sessions(rows, ["card_number_var"], "t_us", gap_minutes * MICROS_PER_MINUTE)
    return s.groupBy("card_number_var", "session_start_us").agg(
        F.min("waktu_transaksi").alias("session_start"),
        F.max("waktu_transaksi").alias("session_end"),
        F.count(F.lit(1)).alias("taps"),
        F.array_sort(F.collect_set("source")).alias("sources"),
    ).drop("session_start_us")


def card_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each card's clean taps, split by over 30 minutes of inactivity."""
    taps = cleaned(spark, tables_dir).pooled(["card_number_var", "waktu_transaksi"], source=True)
    return sessions_of(taps)


# Expected results stated in SQL (DuckDB).
_TRIPS_SQL = (
    CLEAN_TAPS_SQL
    + ",\nst AS (SELECT *, lead(struct_pack(uuid := uuid, t := waktu_transaksi, g := gate_in_boo, "
    "s := shelter_name_var)) OVER (PARTITION BY card_number_var ORDER BY waktu_transaksi, uuid NULLS FIRST) AS nx "
    "FROM shelter_clean WHERE card_number_var IS NOT NULL AND waktu_transaksi IS NOT NULL),\n"
    "trips AS (SELECT uuid AS entry_uuid, nx.uuid AS exit_uuid, card_number_var, shelter_name_var AS origin, "
    "nx.s AS destination, waktu_transaksi AS entry_time, nx.t AS exit_time, "
    "(epoch_us(nx.t) - epoch_us(waktu_transaksi)) / 60000000.0 AS minutes FROM st WHERE gate_in_boo AND "
    "NOT nx.g AND epoch_us(nx.t) - epoch_us(waktu_transaksi) <= 10800000000)"
)
CARD_TRIP_CHAINS_SQL = _TRIPS_SQL + "\nSELECT * FROM trips"
ORIGIN_DESTINATION_MATRIX_SQL = (
    _TRIPS_SQL + "\nSELECT CAST(entry_time AS DATE) AS tanggal, origin, destination, count(*) AS trips FROM trips "
    "GROUP BY ALL"
)
TRIP_DURATION_STATS_SQL = (
    _TRIPS_SQL + "\nSELECT origin, destination, count(*) AS trips, avg(minutes) AS mean_minutes, "
    "median(minutes) AS median_minutes FROM trips GROUP BY ALL"
)
BUS_TO_SHELTER_TRANSFERS_SQL = (
    CLEAN_TAPS_SQL
    + ",\np AS (SELECT b.uuid AS bus_uuid, s.uuid AS shelter_uuid, b.card_number_var, s.shelter_name_var, "
    "(epoch_us(s.waktu_transaksi) - epoch_us(b.waktu_transaksi)) / 60000000.0 AS minutes, "
    "row_number() OVER (PARTITION BY b.uuid ORDER BY s.waktu_transaksi, s.uuid) AS rn FROM bus_clean b JOIN "
    "shelter_clean s ON s.card_number_var = b.card_number_var AND s.gate_in_boo AND "
    "epoch_us(s.waktu_transaksi) > epoch_us(b.waktu_transaksi) AND "
    "epoch_us(s.waktu_transaksi) - epoch_us(b.waktu_transaksi) <= 3600000000) "
    "SELECT bus_uuid, shelter_uuid, card_number_var, shelter_name_var, minutes FROM p WHERE rn = 1"
)
CARD_SESSIONS_SQL = (
    CLEAN_TAPS_SQL
    + ",\nt AS (SELECT card_number_var, waktu_transaksi, source, lag(waktu_transaksi) OVER (PARTITION BY "
    "card_number_var ORDER BY waktu_transaksi) AS prev FROM pooled WHERE card_number_var IS NOT NULL AND "
    "waktu_transaksi IS NOT NULL), f AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(waktu_transaksi) - "
    "epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END AS st FROM t), g AS (SELECT *, sum(st) OVER (PARTITION BY "
    "card_number_var ORDER BY waktu_transaksi RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f) "
    "SELECT card_number_var, min(waktu_transaksi) AS session_start, max(waktu_transaksi) AS session_end, "
    "count(*) AS taps, list_sort(list_distinct(list(source))) AS sources FROM g GROUP BY card_number_var, sid"
)


def shelter_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of shelters in the network of rider trips."""
    from faretap.operators.pagerank import pagerank
    from faretap.session import checkpoint_dir

    checkpoint_dir(spark)
    trips = card_trip_chains(spark, tables_dir)
    edges = trips.groupBy(F.col("origin").alias("src"), F.col("destination").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )
    ranks = pagerank(edges)
    return ranks.select(F.col("node").alias("shelter_name_var"), "rank")


def transfer_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, clean bus taps with a card, how many were followed within an
    hour by a shelter entry of the same card, and that share."""
    c = cleaned(spark, tables_dir)
    bus = c.bus.where(F.col("card_number_var").isNotNull() & F.col("waktu_transaksi").isNotNull())
    daily = bus.groupBy("tanggal").agg(F.count(F.lit(1)).alias("bus_taps"))
    transfers = bus_to_shelter_transfers(spark, tables_dir)
    days = bus.select("uuid", "tanggal")
    moved = transfers.join(days, F.col("bus_uuid").eqNullSafe(F.col("uuid"))).groupBy("tanggal").agg(
        F.count(F.lit(1)).alias("transfers")
    )
    out = daily.join(moved, "tanggal", "left").select(
        "tanggal", "bus_taps", F.coalesce(F.col("transfers"), F.lit(0)).cast("bigint").alias("transfers")
    )
    return out.withColumn("transfer_rate", F.col("transfers") / F.col("bus_taps"))


TRANSFER_RATE_BY_DAY_SQL = (
    BUS_TO_SHELTER_TRANSFERS_SQL.replace(
        "SELECT bus_uuid, shelter_uuid, card_number_var, shelter_name_var, minutes FROM p WHERE rn = 1",
        ", x AS (SELECT bus_uuid, 1 AS hit FROM p WHERE rn = 1), d AS (SELECT tanggal, uuid FROM bus_clean WHERE "
        "card_number_var IS NOT NULL AND waktu_transaksi IS NOT NULL) SELECT d.tanggal, count(*) AS bus_taps, "
        "count(x.hit) AS transfers, count(x.hit) / count(*) AS transfer_rate FROM d LEFT JOIN x "
        "ON x.bus_uuid IS NOT DISTINCT FROM d.uuid GROUP BY d.tanggal",
    )
)
