"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the component's smallest node.

    Each round gives a node the smallest label among its neighbours, then the label
    of that label, so labels travel twice as far every round.  Labels are stored
    after each round, which keeps the plan short and lost tasks cheap.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.where("a <> b").distinct(), "links")
    labels = both.df.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root"))
    labels = materialize(labels, "labels").df
    changed = both.rows
    while changed:
        neighbours = (
            both.df.join(labels.withColumnsRenamed({"node": "b", "root": "near"}), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("near").alias("near"))
        )
        step = labels.join(neighbours, "node").withColumn("next", F.least("root", "near"))
        jump = labels.withColumnsRenamed({"node": "next", "root": "far"})
        moved = step.join(jump, "next").select("node", "root", F.least("next", "far").alias("next"))
        moved = materialize(moved, "labels").df
        changed = moved.where("next <> root").count()
        labels = moved.select("node", F.col("next").alias("root"))
    return labels
