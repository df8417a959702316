"""Connected components of large graphs with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """node and its component's smallest node, for every node of the edges (a, b).

    Each pass gives every node the smallest label around it and then that
    label's own label, so long chains shrink by a constant factor.  Every pass
    is written to the shared checkpoint folder.
    """
    both = stored(edges.union(edges.select("b", "a")).filter("a <> b").distinct().toDF("node", "other"), "edges")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        # The label is itself a node; following it once more halves the way to the smallest.
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("further"))
        after = stored(lower.join(jump, "next", "left").select(
            "node", F.col("label").alias("before"), F.least("next", F.coalesce("further", "next")).alias("label")), "labels")
        labels = after.drop("before")
        if after.filter("label <> before").isEmpty():
            return labels
