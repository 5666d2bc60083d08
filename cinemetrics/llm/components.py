"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.rows import stored

MAX_ROUNDS = 200


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b).

    The component is its smallest node.  Every node takes the smallest label
    among its neighbours, then the label of that label, until nothing changes;
    the second step doubles the distance that labels travel in a round.
    """
    both = stored(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links"
    )
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    for _ in range(MAX_ROUNDS):
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        stepped = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("target")
        )
        jumped = stepped.join(
            labels.select(F.col("node").alias("target"), F.col("component").alias("beyond")), "target"
        ).select("node", "old", F.least("target", "beyond").alias("component"))
        rounds = stored(jumped, "labels")
        labels = rounds.select("node", "component")
        if rounds.where("old != component").isEmpty():
            return labels
    raise RuntimeError("labels did not settle")
