"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is its target share of all characters over the
share that it has.  Each document appears as often as a Poisson variable with
that mean says; the variable is drawn by inverting its distribution at a
number hashed from the document and a seed, so a rerun or a repeated task
draws the same.  The copies are then shuffled over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.llm.tables import broadcast_if_small, row_key, saved
from faretap.sources.tables import read_table

SEED = 20
#: Without target weights, shares follow size to this power: small sources gain, large ones shrink.
FLATTEN = 0.5


def poisson_steps(rate: float) -> np.ndarray:
    """P(count <= k) for k = 0, 1, ... until nothing is left above a double's precision."""
    if not rate > 0:
        return np.zeros(0)
    most = int(rate + 12 * np.sqrt(rate) + 40)
    k = np.arange(1, most + 1)
    logs = np.concatenate([[-rate], -rate + np.cumsum(np.log(rate / k))])
    steps = np.cumsum(np.exp(logs))
    return steps[: np.searchsorted(steps, 1 - 1e-15) + 1]


def source_rates(docs: DataFrame, targets: Mapping[str, float] | None = None) -> DataFrame:
    """(source, rate, steps) for each source; the rates keep the corpus's number of characters."""
    sizes = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + 1).alias("chars"))
    if targets is None:
        wanted = sizes.withColumn("wanted", F.pow("chars", F.lit(FLATTEN)))
    else:
        listed = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in targets.items()], "source string, wanted double")
        wanted = sizes.join(listed, "source", "left").fillna(0.0, ["wanted"])
    wanted = saved(wanted, "source-sizes")
    total = wanted.agg(F.sum("chars").alias("chars"), F.sum("wanted").alias("wanted")).first()
    scale = total["chars"] / total["wanted"] if total["wanted"] else 0.0
    rates = wanted.select("source", (F.col("wanted") * scale / F.col("chars")).alias("rate"))

    @F.pandas_udf("array<double>")
    def steps(rates: pd.Series) -> pd.Series:
        return rates.map(poisson_steps)

    return saved(rates.withColumn("steps", steps("rate")), "source-rates")


def unit(*parts: Column | str, seed: int) -> Column:
    """A number in [0, 1) hashed from the given columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, targets: Mapping[str, float] | None = None, seed: int = SEED) -> DataFrame:
    """Documents repeated to the target weights of their ``source``, in random order, with ``copy`` from 1.

    ``targets`` gives relative weights; a source that it leaves out is not
    drawn.  Rows with a null source are a source of their own, which only
    the default weights draw.  Rows that repeat draw alike.  All columns are
    kept, but for an earlier ``copy``.
    """
    docs = docs.drop("copy")
    rates = broadcast_if_small(source_rates(docs, targets).select(F.col("source").alias("_from"), "steps"))
    rows = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("doc"))
    drawn = rows.join(rates, F.col("row.source").eqNullSafe(F.col("_from"))).withColumn("place", unit("doc", seed=seed))
    count = F.size(F.filter("steps", lambda step: step <= F.col("place")))
    copies = drawn.where(count > 0).select("row", "doc", F.explode(F.sequence(F.lit(1), count)).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), "doc", "copy")
    mixed = copies.withColumn("order", order).repartition(F.col("order")).sortWithinPartitions("order")
    return mixed.select("row.*", "copy")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, mixed so that large sources weigh less."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
