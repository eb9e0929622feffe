"""Weighted PageRank by power iteration on DataFrames.

Each step joins the normalised edge list with the current ranks and sums the
contributions per target node.  Rank held by nodes without out-edges is
spread evenly over all nodes, which together with the teleport term gives

    rank'(v) = d * contrib(v) + (1 - d * sum(contrib)) / N

so a step needs only the total of the contributions, taken by a window over
the node table.  Each step's ranks are written with ``checkpoint()`` (to the
session's checkpoint folder), which keeps every plan one step long, and every
``check_every`` steps the total change of the ranks decides convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 1000,
    check_every: int = 5,
) -> DataFrame:
    """Ranks (``node``, ``rank``) of the graph of weighted ``edges``; ranks sum to 1."""
    e = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.sum(weight).alias("w"))
    out = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = e.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share")).checkpoint()
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    everything = Window.partitionBy()
    nodes = nodes.checkpoint()
    n = nodes.count()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))

    done = 0
    while done < max_iter:
        prev = ranks
        contrib = links.join(ranks.select(F.col("node").alias("src"), "rank"), "src").select(
            F.col("dst").alias("node"), (F.col("share") * F.col("rank")).alias("c")
        )
        # Every node appears once with no contribution, so nodes without
        # in-edges keep their teleport share; one aggregation sums both.
        summed = contrib.unionByName(nodes.select("node", F.lit(0.0).alias("c"))).groupBy("node").agg(
            (F.lit(damping) * F.sum("c")).alias("r0")
        )
        ranks = summed.select(
            "node", (F.col("r0") + (F.lit(1.0) - F.sum("r0").over(everything)) / F.lit(float(n))).alias("rank")
        ).checkpoint()
        done += 1
        if done % check_every == 0 or done == max_iter:
            delta = ranks.join(prev.select("node", F.col("rank").alias("_old")), "node").agg(
                F.sum(F.abs(F.col("rank") - F.col("_old")))
            ).first()[0]
            if delta is None or delta < tol:
                return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change after {max_iter} steps")
