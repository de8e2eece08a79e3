"""Connected components in a number of rounds that grows with the logarithm of the graph's size.

Each round has two steps, known as large-star and small-star. In the first, every node links its larger
neighbours to the smallest node it knows. In the second, it links its smaller neighbours and itself
to that node. Links only ever move towards smaller nodes, and paths shrink by half or so each round, until every
component is a star around its smallest node. Both steps are an aggregation that combines map-side and a
join. Each round is checkpointed to the session's checkpoint folder, so the plan does not grow and a
lost executor recomputes one round only.

People are linked when they held the same issue. Emitting every pair of people per issue would be quadratic in the
busiest issue, so each person is linked to the issue's smallest person instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the undirected ``links``.

    Links with a NULL end are ignored; a node linked only to itself is a component of its own.
    """
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    pairs = pairs.distinct().checkpoint()
    alone = pairs.where("u = v").select("u", "v")
    edges = pairs.where("u <> v")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        nearest = both.groupBy("u").agg(F.min("v").alias("m"))
        edges = (
            both.join(nearest, "u").where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        )
        nearest = edges.groupBy("u").agg(F.min("v").alias("m"))
        joined = edges.join(nearest, "u")
        edges = (
            joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(nearest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    labels = edges.union(edges.select("v", "v")).union(alone)
    return labels.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))


def linked_by(links: DataFrame, node: str, via: str) -> DataFrame:
    """Component of each ``node`` of a bipartite ``(node, via)`` link table.

    Returns ``node``, ``component`` (the smallest node value in its component)
    and ``component_size``. Nodes must not be NULL; links with a NULL ``via``
    only make their node appear.
    """
    edges = links.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct().checkpoint()
    smallest = edges.where(F.col("v").isNotNull()).groupBy("v").agg(F.min("n").alias("first"))
    pairs = edges.join(smallest, "v", "left").select("n", F.coalesce("first", "n").alias("first"))
    labels = connected_components(pairs, "n", "first")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias(node), "component", "component_size")
