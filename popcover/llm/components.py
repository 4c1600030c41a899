"""Connected components of a large edge table, by alternating stars.

Every round first hangs each node's larger neighbours on its smallest
neighbour, then its smaller ones; the edge set turns into one star per
component in a number of rounds that grows with the logarithm of the
longest path.  Only grouped minima and equi-joins are used, so a hub with a
large share of the edges is combined before the shuffle and its join can be
split by adaptive execution.  Each round is written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popcover.session import cut_lineage


def _mark(edges: DataFrame) -> tuple:
    """Row count and order-free digest of an edge set."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with an edge to another node.

    ``component`` is the smallest node of the component.  Edges may be
    repeated, point either way or join a node to itself; edges with a null
    end are ignored.  An empty edge table gives an empty result.
    """
    a, b = F.col(left), F.col(right)
    stars = cut_lineage(
        edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before = _mark(stars)
    while before[0]:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _least_neighbour(both).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _least_neighbour(large)
        small = (large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", "low")).distinct())
        stars = cut_lineage(small)
        after = _mark(stars)
        if after == before:
            break
        before = after
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(stars.select("b", "b").distinct()))
