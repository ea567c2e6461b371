"""Connected components of a graph of documents, by passing on the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.workspace import cut


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) for ``nodes`` (node) under undirected ``links`` (a, b).

    ``component`` is the smallest node that links reach. Each turn a node takes
    the smallest label around it and then its label's own label, so chains
    shorten by more than half a turn. Every turn is a written table.
    """
    both = cut(links.select("a", "b").union(links.select("b", "a")).distinct())
    linked = cut(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "node"))
    while True:
        around = both.join(linked.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        lower = linked.join(around.withColumnRenamed("a", "node"), "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        onward = linked.select(F.col("node").alias("component"), F.col("component").alias("next"))
        turned = cut(lower.join(onward, "component").select("node", "old", F.least("component", "next").alias("component")))
        changed = not turned.filter("old != component").isEmpty()
        linked = turned.select("node", "component")
        if not changed:
            break
    return cut(nodes.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component")))
