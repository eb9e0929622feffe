"""Exact search for the vectors with the highest inner product, as a Voronoi join.

Queries are grouped by their nearest pivot.  A group's centre c and radius r
bound the score of any of its queries with a vector x: it lies within
r * |x| of c.x.  Every part of the data sums itself up, for each group, by
its highest guaranteed scores, one for each id; the k-th of these over all
data, plus one for the query itself, is a score that every query of the group
reaches.  Only vectors that may beat it are
sent to the group, which then solves its share exactly.

Large groups are cut into blocks of queries and the data into slices, so no
task holds more than a block against a slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretap.llm.tables import saved
from faretap.sources.tables import read_table

TOP = 5
SCALE = 256
BLOCK = 512
SLICE = 10_000
MOST_PIVOTS = 256


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as floor(256 * x), padded with zeros to ``width``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    out = np.zeros((len(column), width))
    sizes = np.asarray(column.value_lengths(), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * out)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer products; those beyond 64 bits stop at its limits."""
    largest = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    if largest < 2**53:
        return (left @ right.T).astype(np.int64)
    whole = [np.array([[int(v) for v in row] for row in side], dtype=object) for side in (left, right)]
    return np.clip(whole[0] @ whole[1].T, -(2**63), 2**63 - 1).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, own: int, top: int) -> list[tuple[int, int]]:
    """The ``top`` highest (score, id) of one query without its own id, ties to smaller ids."""
    others = ids != own
    scores, ids = scores[others], ids[others]
    if len(scores) > top:
        chosen = scores >= np.partition(scores, -top)[-top]
        scores, ids = scores[chosen], ids[chosen]
    order = np.lexsort((ids, -scores.astype(float), -scores))[:top]
    return [(int(scores[i]), int(ids[i])) for i in order]


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (as doubles) of rows with an id and only finite components."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & whole)


def nearest(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """query_id, rank, vec_id, score: the ``top`` best partners of each query, over all other ids.

    Vectors that are null or hold a null or a non-finite component take no
    part, nor do rows without an id.  Shorter vectors count as padded with
    zeros.  An id is never its own partner.  A repeated query id is asked
    once, and equal rows of another id count as often as they occur.
    """
    data = usable(vectors)
    queries = data.where(is_query).dropDuplicates(["vec_id"])
    size = data.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    asked, width = queries.count(), size["width"] or 1
    slices = max(1, -(-size["n"] // SLICE))
    few = queries.orderBy(F.xxhash64("vec_id")).limit(min(MOST_PIVOTS, -(-asked // BLOCK))).toArrow()
    pivots = matrix(few.column("embedding"), width) if few.num_rows else np.zeros((1, width))

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("embedding"), width)
            far = np.stack([np.sqrt(((rows - p) ** 2).sum(axis=1)) for p in pivots], axis=1)
            yield pa.record_batch([*batch.columns, pa.array(far.argmin(axis=1)), pa.array(far.min(axis=1))], names=["vec_id", "embedding", "cell", "far"])

    grouped = saved(queries.mapInArrow(group, "vec_id long, embedding array<double>, cell long, far double"), "query-groups")
    radius, blocks = np.zeros(len(pivots)), np.zeros(len(pivots), dtype=int)
    for row in grouped.groupBy("cell").agg(F.max("far").alias("far"), F.count("*").alias("n")).collect():
        radius[row["cell"]], blocks[row["cell"]] = row["far"], -(-row["n"] // BLOCK)

    def bounds(rows: np.ndarray, sign: int) -> np.ndarray:
        """The lowest (-1) or highest (1) score of each row with each group, with room for rounding."""
        length = np.sqrt((rows**2).sum(axis=1))[:, None]
        return rows @ pivots.T + sign * length * (radius + 1e-9 * (1 + np.sqrt((pivots**2).sum(axis=1))))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch.column("vec_id").to_numpy()
            order = np.argsort(ids)
            ids, first = np.unique(ids[order], return_index=True)
            lowest = np.maximum.reduceat(bounds(matrix(batch.column("embedding"), width), -1)[order], first, axis=0)
            leading = np.argsort(lowest, axis=0)[-(top + 1) :]
            cells = np.tile(np.arange(len(pivots)), len(leading))
            found = np.take_along_axis(lowest, leading, axis=0)
            yield pa.record_batch([pa.array(cells), pa.array(ids[leading.ravel()]), pa.array(found.ravel())], names=["cell", "vec_id", "bound"])

    order = Window.partitionBy("cell").orderBy(F.desc("bound"))
    summaries = data.mapInArrow(summarise, "cell long, vec_id long, bound double").groupBy("cell", "vec_id").agg(F.max("bound").alias("bound"))
    summaries = summaries.withColumn("rank", F.row_number().over(order))
    reached = np.full(len(pivots), -np.inf)
    for row in summaries.where(F.col("rank") == top + 1).collect():
        reached[row["cell"]] = row["bound"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hopeful = (bounds(matrix(batch.column("embedding"), width), 1) >= reached) & (blocks > 0)
            for cell in np.flatnonzero(hopeful.any(axis=0)):
                part = batch.filter(pa.array(hopeful[:, cell]))
                yield pa.record_batch([*part.columns, pa.array(np.full(len(part), cell)), pa.array(np.full(len(part), blocks[cell]))], names=["vec_id", "embedding", "cell", "blocks"])

    sent = data.mapInArrow(send, "vec_id long, embedding array<double>, cell long, blocks long")
    sent = sent.select("vec_id", "embedding", "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    sent = sent.withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)))
    counts = F.array(*[F.lit(int(b)) for b in blocks])
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.greatest(F.get(counts, F.col("cell").cast("int")), F.lit(1)).cast("long"))
    waiting = grouped.select("vec_id", "embedding", "cell", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"))

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, asking = right.column("vec_id").to_numpy(), left.column("vec_id").to_numpy()
        found = []
        if len(ids) and len(asking):
            scores = inner_products(matrix(left.column("embedding"), width), matrix(right.column("embedding"), width))
            found = [(own, i, s) for own, row in zip(asking.tolist(), scores) for s, i in best(row, ids, own, top)]
        return pa.table({name: pa.array([f[k] for f in found], pa.int64()) for k, name in enumerate(("query_id", "vec_id", "score"))})

    keys = ["cell", "block", "slice"]
    partial = waiting.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best partners of every fiftieth embedding."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
