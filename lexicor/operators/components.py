"""Connected components of an undirected graph given as an edge table.

Labels start as the node ids.  Each round every node takes the smallest
label among itself and its neighbours, then jumps to the label of its label
(pointer doubling), so long chains collapse in logarithmically many rounds.
Every round is checkpointed, which keeps the plan small and lets a lost
executor cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicor.session import reliable_checkpoint


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 1000) -> DataFrame:
    """``node, component``: each node of an edge with the smallest node of its component."""
    both = reliable_checkpoint(
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .union(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .filter(F.col("a") != F.col("b")).distinct())
    labels = reliable_checkpoint(both.select(F.col("a").alias("node")).distinct().withColumn(
        "label", F.col("node")))
    for _ in range(max_rounds):
        offered = both.join(labels.withColumnRenamed("node", "b"), "b").select(
            F.col("a").alias("node"), "label")
        smallest = labels.union(offered).groupBy("node").agg(F.min("label").alias("label"))
        parent = smallest.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = smallest.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label"))
        jumped = reliable_checkpoint(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").filter(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
