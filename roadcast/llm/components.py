"""Connected components of a large graph, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges`` (columns a, b).

    In each round a node takes the smallest label around it and then the label
    of that label, so that long chains close in a logarithmic number of rounds.
    Each round is stored in the cluster's shared folder.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct()
    both = stored(both, "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = stored(labels, "labels")
    while True:
        around = both.join(labels.toDF("b", "offer"), "b").groupBy(F.col("a").alias("node")).agg(F.min("offer").alias("offer"))
        nearer = labels.join(around, "node").select("node", F.col("component").alias("before"), F.least("component", "offer").alias("via"))
        jumped = nearer.join(labels.toDF("via", "beyond"), "via", "left")
        after = jumped.select("node", "before", F.least("via", "beyond").alias("component"))
        after = stored(after, "labels")
        labels = after.select("node", "component")
        if after.where("component != before").isEmpty():
            return labels
