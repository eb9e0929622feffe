"""All trips between shelters, estimated from those that were seen whole.

A trip is seen only if the same card taps at both ends.  The gates count more
entries and exits than that.  Seen trips are scaled until they agree with
the gates: one factor for each origin and one for each destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.operators.balancing import balance
from faretap.plans.common import cleaned
from faretap.plans.network import _strip_fold
from faretap.plans.trips import trips_of
from faretap.session import checkpoint_dir

#: Trips that every pair of shelters has to begin with, so that unseen pairs can get some.
UNSEEN_TRIPS = 0.01


def estimated_trips(shelter_clean: DataFrame) -> DataFrame:
    """origin, destination, observed_trips and estimated_trips of each shelter with entries and each with exits.

    Estimates sum to the entries of each origin, and to the exits of each
    destination once all exits are scaled to the number of entries.  Names
    compare without blanks around them and in any case.  Without entries or
    without exits there are no rows.  The result has a row for each pair of
    shelters; its size depends on the network, not on the number of taps.
    """
    checkpoint_dir(shelter_clean.sparkSession)
    gates = shelter_clean.groupBy(_strip_fold("shelter_name_var").alias("name")).agg(
        F.count_if("gate_in_boo").alias("entries"), F.count_if(~F.col("gate_in_boo")).alias("exits")
    ).checkpoint()
    seen = trips_of(shelter_clean).groupBy(_strip_fold("origin").alias("row"), _strip_fold("destination").alias("column")).agg(
        F.count("*").alias("n")
    ).checkpoint()
    all_entries, all_exits = gates.agg(F.sum("entries"), F.sum("exits")).first()
    scale = all_entries / all_exits if all_exits else 0.0
    rows = gates.where("entries > 0").select(F.col("name").alias("row"), F.col("entries").cast("double").alias("total"))
    columns = gates.where("exits > 0").select(F.col("name").alias("column"), (F.col("exits") * F.lit(scale)).alias("total"))
    if not all_entries or not all_exits:
        rows, columns = rows.limit(0), columns.limit(0)
    down, across = balance(seen, rows, columns, UNSEEN_TRIPS)
    pairs = down.withColumnRenamed("factor", "down").crossJoin(across.withColumnRenamed("factor", "across"))
    observed = F.coalesce("n", F.lit(0))
    return pairs.join(seen, ["row", "column"], "left").select(
        F.col("row").alias("origin"), F.col("column").alias("destination"), observed.alias("observed_trips"),
        ((observed + UNSEEN_TRIPS) * F.col("down") * F.col("across")).alias("estimated_trips"),
    )


def complete_od_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between all pairs of shelters, in agreement with the gate counts."""
    return estimated_trips(cleaned(spark, tables_dir).shelter)
