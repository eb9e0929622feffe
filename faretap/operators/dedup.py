"""Keep-first deduplication in table order.

A tap id (``uuid``) may arrive more than once.  The first copy in arrival
order wins, whatever its status, and all null ids count as one id.

``keep_first`` is ``row_number() == 1`` over a window partitioned by the id
and ordered by ``_pos``.  Spark plans it with a partial ``WindowGroupLimit``
before the shuffle and a final one after it, so a hot id (or the null id)
sends at most one row per map task across the network, and the shuffle
carries only the columns later steps read.

``mark_first`` keeps every row and flags the first copy.  It finds the first
position of each id with a partial aggregation, then joins back on the pair
(id, position), which is unique, so no single id lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretap.sources.tables import POS

UUID = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def compact_id(name: str = "uuid") -> Column:
    """A tap id in fewer bytes, equal exactly where the ids are equal; null stays null.

    An id in the usual form becomes its 16 bytes.  Any other keeps its text
    behind 16 zero bytes and one more, so that the two kinds differ in length.
    """
    text = F.col(name)
    other = F.concat(F.unhex(F.lit("00" * 17)), F.encode(text, "UTF-8"))
    return F.when(F.length(text).eqNullSafe(36) & text.rlike(UUID), F.unhex(F.replace(text, F.lit("-"), F.lit("")))).otherwise(other)


def keep_first(df: DataFrame, key: str = "uuid", order: str = POS) -> DataFrame:
    """The first row of each ``key`` by ``order``; null keys form one group."""
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def mark_first(df: DataFrame, key: str = "uuid", order: str = POS, name: str = "is_first") -> DataFrame:
    """Every row, with ``name`` true on the first row of each ``key``."""
    firsts = df.groupBy(F.col(key).alias("_fk")).agg(F.min(order).alias("_fpos"))
    joined = df.join(
        firsts,
        F.col(key).eqNullSafe(F.col("_fk")) & (F.col(order) == F.col("_fpos")),
        "left",
    )
    return joined.withColumn(name, F.col("_fpos").isNotNull()).drop("_fk", "_fpos")


def duplicate_rows(df: DataFrame, key: str = "uuid") -> DataFrame:
    """One row: ``loaded`` rows and ``duplicates`` that keep-first removes.

    The distinct count runs on ``struct(key)`` so that the null id counts as
    one id, as keep-first treats it.  Spark plans it as a two-level partial
    aggregation, so no task sees more than its share of ids.
    """
    return df.agg(
        F.count(F.lit(1)).alias("loaded"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(key)))).alias("duplicates"),
    )
