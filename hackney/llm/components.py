"""Connected components of a large undirected graph, by alternating stars.

Every round replaces edges by edges to the smallest known neighbour, first from
the larger neighbours and then from the smaller ones, until each node has one
edge to the smallest node of its component.  Rounds grow with the logarithm of
the longest chain.  Neighbour lists are never gathered: a hub costs one minimum,
combined before the shuffle.  The minima are written before they are joined to the
edges, so Spark can broadcast them while they are few, and split a hub's edges later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.llm.common import staged


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``u``, ``v``) but the roots.

    A root is its component's smallest node.  Loops and repeated edges are
    allowed; no edges give no rows.
    """
    edges = staged(edges.where("u != v").select("u", "v").distinct(), "edges")
    before = _digest(edges)
    while True:
        edges = staged(_small_star(staged(_large_star(edges), "large-star")), "small-star")
        after = _digest(edges)
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = after


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = staged(both.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "lowest-neighbours")
    linked = both.where("v > u").join(lowest, "u")
    return linked.select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = staged(down.groupBy("u").agg(F.min("v").alias("low")), "lowest-neighbours")
    moved = down.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct()
