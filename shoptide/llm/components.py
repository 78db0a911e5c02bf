"""Distributed union-find: connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.common import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node on an edge.

    ``edges`` has two long columns ``a`` and ``b``.  Edges are rewired to the smallest
    neighbour, first from larger nodes and then from smaller ones, until every
    component is a star; the passes grow with the logarithm of its size.  Each pass is
    keyed joins and minima, so no component is ever gathered in one place.  Edges with
    a null end and loops are ignored.
    """
    stars = stage(_ordered(edges).distinct(), "edges")
    state = _fingerprint(stars)
    while state[0]:
        stars = stage(_small_star(_large_star(stars)), "edges")
        if (found := _fingerprint(stars)) == state:
            break
        state = found
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Changes whenever the edges do."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b") % 1_000_003)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Links the larger neighbours of each node to its smallest neighbour or itself."""
    both = edges.select("a", "b").union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(lowest.select("a", "m")).distinct()
