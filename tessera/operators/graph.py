"""Breadth-first search over an edge DataFrame.

Each level is one join of the frontier with the adjacency table, an anti
join against the nodes already reached, and a grouped ``min`` that keeps the
smallest path per new node.  Levels are checkpointed to the shared
checkpoint folder so the plan stays one level deep and a lost executor
recomputes one level, not the whole search.  The loop ends when a level
reaches no new node, so cycles terminate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def undirected(edges: DataFrame, src: str = "child", dst: str = "parent") -> DataFrame:
    """Distinct (node, neighbour) pairs in both directions."""
    fwd = edges.select(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
    back = edges.select(F.col(dst).alias("node"), F.col(src).alias("neighbour"))
    return fwd.unionByName(back).distinct()


def shortest_paths(adjacency: DataFrame, root: str) -> DataFrame:
    """(node, depth, path) for every node reachable from ``root``.

    Among several shortest paths the smallest, comparing node names element
    by element, is kept: extending the smallest path of each frontier node
    and taking the minimum per new node gives exactly that.
    """
    spark = adjacency.sparkSession
    checkpoint_root(spark)
    adj = adjacency.select("node", "neighbour").where(F.col("node").isNotNull() & F.col("neighbour").isNotNull())
    adj = adj.checkpoint(eager=True)
    reached = spark.createDataFrame([(root, 0, [root])], "node string, depth int, path array<string>")
    present = adj.where(F.col("node") == root).limit(1).count() > 0
    if not present:
        return reached.limit(0)
    frontier = reached
    level = 0
    while True:
        level += 1
        step = (frontier.join(adj, "node")
                .select(F.col("neighbour").alias("node"), F.concat("path", F.array("neighbour")).alias("path"))
                .join(reached.select("node"), "node", "left_anti")
                .groupBy("node").agg(F.min("path").alias("path"))
                .select("node", F.lit(level).alias("depth"), "path"))
        step = step.checkpoint(eager=True)
        if step.limit(1).count() == 0:
            break
        reached = reached.unionByName(step).checkpoint(eager=True)
        frontier = step
    return reached
