"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of ``links(a, b)`` the smallest node it can reach: ``(node, root)``.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger ones, then to its smaller ones. The number of links
    never grows, and chains shorten by half a round. Each node's smallest
    neighbour is an aggregate that is joined back, so a node with very many
    links is spread over tasks. Nodes without links do not appear.
    """
    directed = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(directed.distinct(), "links")
    state = _fingerprint(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        outward = (both.join(least, F.col("a") == F.col("u")).where("b > a")
                   .select(F.col("b").alias("a"), F.least("m", "u").alias("b")).distinct())
        smallest = outward.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        inward = outward.join(smallest, F.col("a") == F.col("u")).where("b <> m").select("b", "m")
        edges = stored(inward.union(smallest).toDF("a", "b").distinct(), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
