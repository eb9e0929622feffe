"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretap.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the component's smallest node.

    Each step takes the smallest root among a node and its neighbours and
    then follows that root's own root, so long chains halve at every step.
    Steps are stored tables; only one flag reaches the driver.
    """
    both = saved(edges.select("a", "b").union(edges.select("b", "a")), "component-edges")
    roots = saved(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")), "component-roots")
    while True:
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        step = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = saved(step.join(above, "root").select("node", "old", F.col("top").alias("root")), "component-roots")
        if roots.where("root != old").isEmpty():
            return roots.select("node", "root")
