"""Connected components of a link table, by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.storage import cut_lineage


def component_labels(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``links(a, b)``; label is the component's smallest node.

    In each step a node takes the smallest label among its neighbours, then the
    label of that label, so long chains shorten fast. Every step is checkpointed:
    the plan stays small and a lost executor repeats one step at most. An empty
    link table gives an empty result.
    """
    edges = cut_lineage(
        links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .union(links.select("b", "a"))
        .distinct()
    )
    labels = cut_lineage(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("label")))
    while True:
        heard = edges.join(labels.withColumnRenamed("node", "other"), "other").select("node", "label")
        nearest = labels.union(heard).groupBy("node").agg(F.min("label").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("beyond"))
        stepped = cut_lineage(
            nearest.join(jump, "label", "left")
            .select("node", F.least("label", "beyond").alias("label"))
            .join(labels.withColumnRenamed("label", "was"), "node")
        )
        labels = stepped.select("node", "label")
        if stepped.where("label <> was").isEmpty():
            return labels
