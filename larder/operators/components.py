"""Connected components of a graph given as pairs of linked nodes.

Two steps alternate.  The first links all larger neighbours of a node to the smallest node around it,
the second links a node's smaller neighbours and itself to the smallest of them.  Chains so shrink by a
factor with each round, until every node is linked to the smallest one of its component and to no other.
Both steps are grouped minima joined back to the links, so a node with very many links costs one row
per task where it is grouped, and Spark can split it where it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.lookup import materialise


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of its neighbours and itself."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("_smallest"))
    near = both.where("other > node").join(smallest, "node")
    return near.select(F.col("other").alias("high"), F.least("_smallest", "node").alias("low")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = links.groupBy("high").agg(F.min("low").alias("_smallest"))
    others = links.join(smallest, "high").where("low > _smallest").select(F.col("low").alias("high"), F.col("_smallest").alias("low"))
    return others.union(smallest.toDF("high", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of its component for every other node, as ``node`` and ``component``.

    ``links`` has two columns of one type; their order, repeated links, links of a node to itself and
    those with a null don't matter.  The smallest node of a component has no row of its own.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialise(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = None
    while True:
        # Equal sums of hashes and counts: the links have stopped changing.
        digest = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        now = tuple(links.agg(F.count("*"), digest).first())
        if now == state or not now[0]:
            return links.toDF("node", "component")
        state, links = now, materialise(_smaller_to_smallest(_larger_to_smallest(links)))
