"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Every round, each node takes the smallest label next to it and then that
    label's own label, so the distance covered doubles.  Rounds are
    checkpointed and end when no label changes; nothing is gathered on the driver.
    """
    both = cut_lineage(edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
                       .unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other"))))
    labels = cut_lineage(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    while True:
        around = (both.join(labels.withColumnRenamed("node", "other"), "other")
                  .groupBy("node").agg(F.min("component").alias("near")))
        closer = labels.join(around, "node").select("node", "component", F.least("component", "near").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        step = cut_lineage(closer.join(jump, "near").select(
            "node", F.least("near", "far").alias("component"),
            (F.least("near", "far") < F.col("component")).alias("moved")))
        labels = step.select("node", "component")
        if step.where("moved").isEmpty():
            return labels
