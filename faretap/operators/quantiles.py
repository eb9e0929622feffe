"""Exact medians without gathering a group in one task.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, and a window sort puts a whole group in one task.  Here a group's
values are first counted per bin (a partial aggregation), the bins holding
the middle ranks are found from running counts over the bins, and only the
values of those bins are ranked.  A task then holds the values of one bin of
one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: list[str], value: str, bin_of: Column) -> DataFrame:
    """One row per group of ``keys``: ``n``, ``mean`` and exact ``median``.

    ``bin_of`` maps a value to an integer bin and must not decrease as the
    value grows (for example whole seconds of a duration).  Null values are
    left out.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, value, bin_of.alias("_bin"))
    bins = rows.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_c"), F.sum(value).alias("_s"))
    w = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = bins.withColumn("_hi", F.sum("_c").over(w))
    groups = bins.groupBy(*keys).agg(F.sum("_c").alias("n"), (F.sum("_s") / F.sum("_c")).alias("mean"))
    # 1-based middle ranks: equal for an odd count, neighbours for an even one.
    groups = groups.withColumn("_k1", F.floor((F.col("n") + 1) / 2)).withColumn("_k2", F.floor(F.col("n") / 2) + 1)
    targets = bins.join(groups.select(*keys, "_k1", "_k2"), keys).select(
        *keys, "_bin", (F.col("_hi") - F.col("_c")).alias("_lo"), "_hi", "_k1", "_k2"
    )
    targets = targets.where(
        ((F.col("_k1") > F.col("_lo")) & (F.col("_k1") <= F.col("_hi")))
        | ((F.col("_k2") > F.col("_lo")) & (F.col("_k2") <= F.col("_hi")))
    )
    picked = rows.join(targets, keys + ["_bin"])
    rank = F.row_number().over(Window.partitionBy(*keys, "_bin").orderBy(value)) + F.col("_lo")
    picked = picked.withColumn("_r", rank).where((F.col("_r") == F.col("_k1")) | (F.col("_r") == F.col("_k2")))
    mid = picked.groupBy(*keys).agg(
        F.max(F.when(F.col("_r") == F.col("_k1"), F.col(value))).alias("_v1"),
        F.max(F.when(F.col("_r") == F.col("_k2"), F.col(value))).alias("_v2"),
    )
    out = groups.join(mid, keys)
    return out.select(*keys, "n", "mean", ((F.col("_v1") + F.col("_v2")) / 2).alias("median"))
