"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.storage import land


def _fingerprint(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()


def _least_neighbour(edges: DataFrame) -> DataFrame:
    # Written out before it is joined: a join of two plain scans can be split at a hub
    # that has very many neighbours, a join with an aggregate can't.
    return land(edges.groupBy("u").agg(F.min("v").alias("least")), "least_neighbour")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component``.

    ``links`` has two long columns, the ends of each link, in any order; repeated links,
    links of a node to itself and links with a null end are ignored. ``component`` is the
    smallest node id that can be reached. Nodes without a link to another node don't
    appear in the result.

    A large-star step links the larger neighbours of each node to its smallest
    neighbour, a small-star step does the same with the smaller ones. Both only replace
    links, so the graph never grows; after a logarithmic number of steps every node
    points at the smallest id of its component.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = land(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    before = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_least_neighbour(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("least", "u").alias("v")).distinct())
        large = land(large, "large_star")
        least = _least_neighbour(large)
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(least.select("u", F.col("least").alias("v"))))
        edges = land(small.where("u != v").distinct(), "small_star")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
