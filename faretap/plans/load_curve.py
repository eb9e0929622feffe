"""How many riders are inside the gated network at the same time.

A trip is inside from its entry up to its exit.  It is cut at quarter hours,
so each slot is worked out from its own parts of trips: those that began
earlier enter at its start.  Within a slot, entries and exits are counted per
moment and summed along each minute; the count at a minute's start comes from
the minutes before.  A busy slot is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretap.functions.times import MICROS_PER_MINUTE, epoch_micros
from faretap.plans.trips import _TRIPS_SQL, card_trip_chains

SLOT_MINUTES = 15


def load_curve(trips: DataFrame, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """slot_start, peak_riders and mean_riders from trips with entry_time and exit_time.

    Only slots with a rider inside at some moment have a row.  A trip that
    ends when another begins does not overlap it, and a trip without length is
    never inside.
    """
    slot_us = slot_minutes * MICROS_PER_MINUTE
    spans = trips.select(epoch_micros("entry_time").alias("begin"), epoch_micros("exit_time").alias("end")).where("begin < end")
    slots = F.sequence(F.floor(F.col("begin") / slot_us), F.floor((F.col("end") - 1) / slot_us))
    parts = spans.select(F.explode(slots).alias("slot"), "begin", "end").select(
        "slot", F.greatest("begin", F.col("slot") * slot_us).alias("begin"), F.least("end", (F.col("slot") + 1) * slot_us).alias("end")
    )
    # An exit at the slot's end falls into a minute of its own, which has no effect.
    moves = F.explode(F.array(F.struct(F.col("begin").alias("t"), F.lit(1).alias("change")), F.struct(F.col("end").alias("t"), F.lit(-1).alias("change"))))
    moments = parts.select("slot", (F.col("end") - F.col("begin")).alias("spent"), moves.alias("move")).groupBy("slot", F.col("move.t").alias("t")).agg(
        F.sum("move.change").alias("change"), F.sum(F.when(F.col("move.change") > 0, F.col("spent"))).alias("spent")
    )
    minute = F.floor(F.col("t") / MICROS_PER_MINUTE)
    along = Window.partitionBy("slot", "minute").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    minutes = moments.withColumn("minute", minute).withColumn("inside", F.sum("change").over(along)).groupBy("slot", "minute").agg(
        F.max("inside").alias("top"), F.sum("change").alias("change"), F.sum("spent").alias("spent")
    )
    earlier = Window.partitionBy("slot").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    counted = minutes.withColumn("carried", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    curve = counted.groupBy("slot").agg(F.max(F.col("carried") + F.col("top")).alias("peak_riders"), (F.sum("spent") / slot_us).alias("mean_riders"))
    start = F.timestamp_add("MINUTE", (F.col("slot") * slot_minutes).cast("int"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return curve.select(start.alias("slot_start"), "peak_riders", "mean_riders")


def network_load_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Riders inside the gated network per quarter hour: the most at one moment, and the mean."""
    return load_curve(card_trip_chains(spark, tables_dir))


# Expected result stated in SQL (DuckDB): riders are counted anew at the start of each slot and at each entry.
NETWORK_LOAD_CURVE_SQL = (
    _TRIPS_SQL
    + ",\nspan AS (SELECT entry_time AS a, exit_time AS b FROM trips WHERE exit_time > entry_time), "
    "slot AS (SELECT DISTINCT unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, a), b - INTERVAL 1 MICROSECOND, INTERVAL 15 MINUTE)) AS s FROM span), "
    "moment AS (SELECT s, s AS t FROM slot UNION SELECT time_bucket(INTERVAL 15 MINUTE, a), a FROM span), "
    "inside AS (SELECT s, t, count(*) AS n FROM moment JOIN span ON a <= t AND b > t GROUP BY s, t), "
    "peak AS (SELECT s, max(n) AS peak_riders FROM inside GROUP BY s), "
    "mean AS (SELECT s, sum(epoch_us(least(b, s + INTERVAL 15 MINUTE)) - epoch_us(greatest(a, s))) / 900000000.0 AS mean_riders "
    "FROM slot JOIN span ON a < s + INTERVAL 15 MINUTE AND b > s GROUP BY s) "
    "SELECT s AS slot_start, peak_riders, mean_riders FROM peak JOIN mean USING (s)"
)
