"""What each card's line of taps tells beyond the taps themselves.

All clean taps of a card, from buses and shelters, are put in one order: by
time, then bus before shelter, then tap id.  Comparing neighbours shows where
riders of buses got off, cards that are in two places at once, and money that
moved without a tap.  Taps without a card number or a time have no place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.functions.positions import great_circle_km, usable_position
from faretap.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, epoch_micros
from faretap.operators.cleaning import deduplicated_bus, deduplicated_shelter, pooled, successful
from faretap.operators.timeline import neighbour
from faretap.plans.common import CLEAN_TAPS_SQL, cleaned
from faretap.sources.tables import read_taps

ORDER = ["source", "uuid"]
LATITUDE, LONGITUDE = "p_latitude_flo", "p_longitude_flo"
#: A pair of taps is impossible beyond this distance and speed.
LEAST_KM, MOST_KM_PER_HOUR = 1.0, 120.0


def _placed_in_time(taps: DataFrame) -> DataFrame:
    known = F.col("card_number_var").isNotNull() & F.col("waktu_transaksi").isNotNull()
    return taps.where(known).withColumn("t_us", epoch_micros("waktu_transaksi"))


def alighting_points(taps: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Where the rider of each bus boarding got off, from pooled clean taps with ``source``.

    A rider gets off where the card's next tap of the day is made; after the
    last tap of the day, where its first tap of the day was made, as people
    return to where they set out.  Columns of the boarding named in ``extra`` are kept.
    """
    line = neighbour(
        _placed_in_time(taps), ["card_number_var", "tanggal"], "t_us", ORDER, [LATITUDE, LONGITUDE], MICROS_PER_HOUR,
        later=True, name="next", first="start",
    )
    alone = (F.col("start.t") == F.col("t_us")) & (F.col("start.source") == F.col("source")) & F.col("start.uuid").eqNullSafe(F.col("uuid"))
    rule = F.when(F.col("next").isNotNull(), "next_tap").when(alone, "none").otherwise("day_start")
    place = F.when(F.col("rule") == "next_tap", F.col("next")).when(F.col("rule") == "day_start", F.col("start"))
    boardings = line.withColumn("rule", rule).where((F.col("source") == "bus") & F.col("gate_in_boo")).withColumn("place", place)
    usable = usable_position(F.col("place")[LATITUDE], F.col("place")[LONGITUDE])
    return boardings.select(
        "uuid", "card_number_var", "tanggal", "rule",
        F.when(usable, F.col("place")[LATITUDE]).alias("latitude"), F.when(usable, F.col("place")[LONGITUDE]).alias("longitude"),
        *(extra or []),
    )


def bus_alighting_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where bus riders got off, inferred from where their card tapped next."""
    columns = ["uuid", "card_number_var", "waktu_transaksi", "tanggal", "gate_in_boo", LATITUDE, LONGITUDE]
    return alighting_points(cleaned(spark, tables_dir).pooled(columns, source=True))


def _from_to() -> list:
    return [
        "card_number_var", F.col("before.source").alias("from_source"), F.col("before.uuid").alias("from_uuid"),
        F.col("source").alias("to_source"), F.col("uuid").alias("to_uuid"),
    ]


def impossible_journeys(taps: DataFrame) -> DataFrame:
    """Neighbouring taps of a card too far apart for the time between, from pooled clean taps with ``source``."""
    usable = _placed_in_time(taps).where(usable_position(LATITUDE, LONGITUDE))
    line = neighbour(usable, ["card_number_var"], "t_us", ORDER, [LATITUDE, LONGITUDE], 24 * MICROS_PER_HOUR, name="before")
    km = great_circle_km(F.col("before")[LATITUDE], F.col("before")[LONGITUDE], F.col(LATITUDE), F.col(LONGITUDE))
    pairs = line.where("before is not null").select(
        *_from_to(), km.alias("km"), ((F.col("t_us") - F.col("before.t")) / F.lit(float(MICROS_PER_MINUTE))).alias("minutes")
    )
    return pairs.where((F.col("km") > LEAST_KM) & (F.col("km") > F.col("minutes") * (MOST_KM_PER_HOUR / 60)))


def impossible_card_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards that tapped at two places too far apart for the time between, a sign of cloned cards."""
    columns = ["uuid", "card_number_var", "waktu_transaksi", LATITUDE, LONGITUDE]
    return impossible_journeys(cleaned(spark, tables_dir).pooled(columns, source=True))


def unrecorded_movements(taps: DataFrame) -> DataFrame:
    """Changes of a card's balance between neighbouring taps, from pooled successful taps with ``source``.

    Balances must be as recorded, with nulls: a pair with a null balance says nothing.
    """
    line = neighbour(_placed_in_time(taps), ["card_number_var"], "t_us", ORDER, ["balance_after_int"], 24 * MICROS_PER_HOUR, name="before")
    amount = F.col("balance_before_int") - F.col("before.balance_after_int")
    moved = line.withColumn("amount", amount).where("amount != 0")
    return moved.select(*_from_to(), F.when(F.col("amount") > 0, "top_up").otherwise("missing_charge").alias("kind"), "amount")


def unrecorded_card_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money that moved on a card without a record: top-ups, and charges whose taps never arrived."""
    bus = successful(deduplicated_bus(read_taps(spark, tables_dir, "bus")))
    shelter = successful(deduplicated_shelter(read_taps(spark, tables_dir, "shelter")))
    columns = ["uuid", "card_number_var", "waktu_transaksi", "balance_before_int", "balance_after_int"]
    return unrecorded_movements(pooled(bus, shelter, columns, source=True))


# Expected results stated in SQL (DuckDB).
_COLUMNS_SQL = "uuid, card_number_var, waktu_transaksi AS t, gate_in_boo, balance_before_int, balance_after_int, p_latitude_flo AS lat, p_longitude_flo AS lon"
_USABLE_SQL = "lat BETWEEN 4.5 AND 5.2 AND lon BETWEEN 101.6 AND 102.3"


def _line_sql(bus: str, shelter: str) -> str:
    return (
        CLEAN_TAPS_SQL
        + f",\nline AS (SELECT * FROM (SELECT 'bus' AS source, {_COLUMNS_SQL} FROM {bus} UNION ALL SELECT 'shelter', {_COLUMNS_SQL} "
        f"FROM {shelter}) WHERE card_number_var IS NOT NULL AND t IS NOT NULL)"
    )


BUS_ALIGHTING_POINTS_SQL = (
    _line_sql("bus_clean", "shelter_clean")
    + ",\nn AS (SELECT *, CAST(t AS DATE) AS tanggal, lead(struct_pack(lat := lat, lon := lon)) OVER w AS nx, "
    "first_value(struct_pack(lat := lat, lon := lon)) OVER w AS st, count(*) OVER (PARTITION BY card_number_var, CAST(t AS DATE)) AS c "
    "FROM line WINDOW w AS (PARTITION BY card_number_var, CAST(t AS DATE) ORDER BY t, source, uuid NULLS FIRST)), "
    "r AS (SELECT uuid, card_number_var, tanggal, CASE WHEN nx IS NOT NULL THEN 'next_tap' WHEN c = 1 THEN 'none' ELSE 'day_start' END AS rule, "
    "CASE WHEN nx IS NOT NULL THEN nx WHEN c > 1 THEN st END AS p FROM n WHERE source = 'bus' AND gate_in_boo), "
    "q AS (SELECT *, p.lat AS lat, p.lon AS lon FROM r) "
    f"SELECT uuid, card_number_var, tanggal, rule, CASE WHEN {_USABLE_SQL} THEN lat END AS latitude, CASE WHEN {_USABLE_SQL} THEN lon END AS longitude FROM q"
)
IMPOSSIBLE_CARD_JOURNEYS_SQL = (
    _line_sql("bus_clean", "shelter_clean")
    + ",\np AS (SELECT *, lag(struct_pack(source := source, uuid := uuid, t := t, lat := lat, lon := lon)) OVER (PARTITION BY card_number_var "
    f"ORDER BY t, source, uuid NULLS FIRST) AS b FROM line WHERE {_USABLE_SQL}), "
    "d AS (SELECT card_number_var, b.source AS from_source, b.uuid AS from_uuid, source AS to_source, uuid AS to_uuid, "
    "2 * 6371 * asin(sqrt(pow(sin(radians(lat - b.lat) / 2), 2) + cos(radians(lat)) * cos(radians(b.lat)) * pow(sin(radians(lon - b.lon) / 2), 2))) AS km, "
    "(epoch_us(t) - epoch_us(b.t)) / 60000000.0 AS minutes FROM p WHERE b IS NOT NULL) SELECT * FROM d WHERE km > 1 AND km > 2 * minutes"
)
UNRECORDED_CARD_MOVEMENTS_SQL = (
    _line_sql("(SELECT * FROM bus_dedup WHERE status_var = 'S')", "(SELECT * FROM shelter_dedup WHERE status_var = 'S')")
    + ",\np AS (SELECT *, lag(struct_pack(source := source, uuid := uuid, after := balance_after_int)) OVER (PARTITION BY card_number_var "
    "ORDER BY t, source, uuid NULLS FIRST) AS b FROM line), "
    "m AS (SELECT card_number_var, b.source AS from_source, b.uuid AS from_uuid, source AS to_source, uuid AS to_uuid, "
    "balance_before_int - b.after AS amount FROM p WHERE b IS NOT NULL) "
    "SELECT * EXCLUDE (amount), CASE WHEN amount > 0 THEN 'top_up' ELSE 'missing_charge' END AS kind, amount FROM m WHERE amount != 0"
)
