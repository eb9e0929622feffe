"""Whole journeys of riders, across buses and gated shelters.

A leg is a bus boarding or a trip between two gates.  Legs of a card belong
to one journey as long as each starts within an hour of the latest end so far.
A leg marks its time on the card's time line at its start, its end and every
hour between, so that journeys are the runs of marks without a longer gap.
Such runs are found per card and slice of time, however many legs a card has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.functions.positions import usable_position
from faretap.functions.times import MICROS_PER_MINUTE, epoch_micros
from faretap.operators.cleaning import pooled
from faretap.operators.timeline import sessions
from faretap.plans.common import CLEAN_TAPS_SQL, cleaned
from faretap.plans.movements import BUS_ALIGHTING_POINTS_SQL, LATITUDE, LONGITUDE, alighting_points
from faretap.plans.trips import CARD_TRIP_CHAINS_SQL, trips_of
from faretap.sources.staging import written_once

CHANGE_MINUTES = 60


def _position(latitude: str, longitude: str) -> Column:
    """A struct of latitude and longitude, both null unless usable."""
    usable = usable_position(latitude, longitude)
    return F.struct(F.when(usable, F.col(latitude)).alias("latitude"), F.when(usable, F.col(longitude)).alias("longitude"))


def legs_of(bus_rides: DataFrame, shelter_trips: DataFrame) -> DataFrame:
    """Rides from ``alighting_points`` and trips from ``trips_of`` in the same columns."""
    rides = bus_rides.select(
        "card_number_var", F.col("waktu_transaksi").alias("start"), F.col("waktu_transaksi").alias("end"), F.lit("bus").alias("kind"), "uuid",
        F.col("fare_int").cast("bigint").alias("fare"), _position(LATITUDE, LONGITUDE).alias("from"), _position("latitude", "longitude").alias("to"),
    )
    trips = shelter_trips.select(
        "card_number_var", F.col("entry_time").alias("start"), F.col("exit_time").alias("end"), F.lit("trip").alias("kind"), F.col("entry_uuid").alias("uuid"),
        (F.col("entry_fare_int").cast("bigint") + F.col("exit_fare_int")).alias("fare"),
        _position(f"entry_{LATITUDE}", f"entry_{LONGITUDE}").alias("from"), _position(f"exit_{LATITUDE}", f"exit_{LONGITUDE}").alias("to"),
    )
    return rides.unionByName(trips)


def journeys_of(legs: DataFrame, change_minutes: int = CHANGE_MINUTES) -> DataFrame:
    """One row per journey, from the columns of ``legs_of``.

    It leads from where its first leg started to where its last leg ended, in
    the order of start, kind (bus first) and tap id.
    """
    gap = change_minutes * MICROS_PER_MINUTE
    leg = F.struct("start", "kind", "uuid", "end", "fare", "from", "to")
    timed = legs.select("card_number_var", leg.alias("leg"), epoch_micros("start").alias("start_us"), epoch_micros("end").alias("end_us"))
    between = F.sequence("start_us", "end_us", F.lit(gap))
    marks = timed.select("card_number_var", "leg", "start_us", F.explode(F.array_union(between, F.array("end_us"))).alias("t_us"))
    marks = marks.withColumn("leg", F.when(F.col("t_us") == F.col("start_us"), F.col("leg"))).drop("start_us")
    runs = sessions(marks, ["card_number_var"], "t_us", gap, "journey").where("leg is not null")
    order = F.struct("leg.start", "leg.kind", "leg.uuid")
    journeys = runs.groupBy("card_number_var", "journey").agg(
        F.min("leg.start").alias("journey_start"), F.max("leg.end").alias("journey_end"),
        F.count_if(F.col("leg.kind") == "bus").alias("bus_legs"), F.count_if(F.col("leg.kind") == "trip").alias("shelter_trips"),
        F.sum("leg.fare").alias("fare"), F.min_by("leg.from", order).alias("from"), F.max_by("leg.to", order).alias("to"),
    )
    ends = [F.col(f"{end}.{part}").alias(f"{end}_{part}") for end in ("from", "to") for part in ("latitude", "longitude")]
    return journeys.select("card_number_var", "journey_start", "journey_end", "bus_legs", "shelter_trips", "fare", *ends)


def door_to_door_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where riders travel from and to over all their bus rides and gated trips, and what they pay."""
    c = cleaned(spark, tables_dir)
    kept = ["waktu_transaksi", "fare_int", LATITUDE, LONGITUDE]
    columns = ["uuid", "card_number_var", "tanggal", "gate_in_boo", *kept]
    bus = written_once(c.bus.select(*columns), "journey-bus")
    shelter = written_once(c.shelter.select(*columns, "shelter_name_var"), "journey-shelter")
    rides = alighting_points(pooled(bus, shelter, columns, source=True), kept)
    legs = legs_of(rides, trips_of(shelter, extra=["fare_int", LATITUDE, LONGITUDE]))
    return journeys_of(written_once(legs, "journey-legs"))


# Expected result stated in SQL (DuckDB).
_OK_SQL = "{p}lat BETWEEN 4.5 AND 5.2 AND {p}lon BETWEEN 101.6 AND 102.3"
DOOR_TO_DOOR_JOURNEYS_SQL = (
    CLEAN_TAPS_SQL
    + f",\nrides AS ({BUS_ALIGHTING_POINTS_SQL}), chains AS ({CARD_TRIP_CHAINS_SQL}), "
    "legs AS (SELECT r.card_number_var AS card, b.waktu_transaksi AS s, b.waktu_transaksi AS e, 'bus' AS kind, r.uuid AS id, b.fare_int AS fare, "
    "b.p_latitude_flo AS flat, b.p_longitude_flo AS flon, r.latitude AS tlat, r.longitude AS tlon "
    "FROM rides r JOIN bus_clean b ON r.uuid IS NOT DISTINCT FROM b.uuid "
    "UNION ALL SELECT c.card_number_var, entry_time, exit_time, 'trip', entry_uuid, i.fare_int + o.fare_int, i.p_latitude_flo, i.p_longitude_flo, "
    "o.p_latitude_flo, o.p_longitude_flo FROM chains c JOIN shelter_clean i ON entry_uuid IS NOT DISTINCT FROM i.uuid "
    "JOIN shelter_clean o ON exit_uuid IS NOT DISTINCT FROM o.uuid), "
    "p AS (SELECT *, max(e) OVER (PARTITION BY card ORDER BY s, kind, id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM legs), "
    "j AS (SELECT *, sum(CASE WHEN before IS NULL OR epoch_us(s) - epoch_us(before) > 3600000000 THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY card ORDER BY s, kind, id NULLS FIRST ROWS UNBOUNDED PRECEDING) AS no FROM p), "
    "g AS (SELECT card, min(s) AS s, max(e) AS e, count(*) FILTER (kind = 'bus') AS buses, count(*) FILTER (kind = 'trip') AS trips, sum(fare) AS fare, "
    "first(struct_pack(lat := flat, lon := flon) ORDER BY s, kind, id NULLS FIRST) AS f, "
    "last(struct_pack(lat := tlat, lon := tlon) ORDER BY s, kind, id NULLS FIRST) AS t FROM j GROUP BY card, no) "
    "SELECT card AS card_number_var, s AS journey_start, e AS journey_end, buses AS bus_legs, trips AS shelter_trips, CAST(fare AS BIGINT) AS fare, "
    + ", ".join(
        f"CASE WHEN {_OK_SQL.format(p=end[0] + '.')} THEN {end[0]}.{part[:3]} END AS {end}_{part}"
        for end in ("from", "to") for part in ("latitude", "longitude")
    )
    + " FROM g"
)
