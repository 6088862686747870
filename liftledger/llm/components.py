"""Connected components of a large graph, by alternating star operations.

Each round links every node to the smallest node around it, first on the side of
larger and then of smaller neighbours, until nothing changes. The number of
rounds grows with the logarithm of a component's diameter. Minima are combined
before rows are shuffled, and no task holds the neighbours of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.llm.tables import stored


def _star(edges: DataFrame) -> DataFrame:
    """For edges (node, other): those pairs with the least of node and its others as ``least``."""
    least = edges.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return edges.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (node, other); a component is named by its least node.

    Nodes may be of any ordered type. Links may repeat, in either direction;
    links with a null end are ignored. An empty table gives an empty result.
    """
    edges = stored(links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links")
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.select("node", F.col("other").alias("component")).union(
                edges.select("other", "other")).distinct()
        state = found
        both = edges.union(edges.select("other", "node"))
        large = _star(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _star(large.where("node <> other").distinct())
        edges = stored(small.select("node", F.col("least").alias("other")).union(
            small.where("other <> least").select("other", "least")).distinct(), "links")
