"""Connected components of an undirected graph by alternating large-star and small-star.

Each half-round connects neighbours to the smallest node nearby (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014), which turns every component into a star
around its smallest node within a logarithmic number of rounds.

A hub can touch nearly every edge.  ``min`` is combined before the shuffle, and the minima
are written as a table before they are joined back: both sides of that join then come
straight from a shuffle, which is what lets adaptive execution split the hub's partition.
Every half-round is a table in the session's shared working folder, so a lost executor
repeats one step and not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.session import materialise


def both_directions(edges: DataFrame) -> DataFrame:
    """Each edge ``(a, b)`` as the two rows ``(u, v)``."""
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _ordered(links: DataFrame) -> DataFrame:
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where(
        F.col("a") != F.col("b")
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    both = both_directions(edges)
    smallest = materialise(
        both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "large-star"
    )
    # repeats are left for small-star, whose minimum ignores them and which removes them
    return _ordered(
        both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    )


def small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    down = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    smallest = materialise(down.groupBy("u").agg(F.min("v").alias("m")), "small-star")
    linked = down.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _ordered(linked.unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b")))).distinct()


def is_star_forest(edges: DataFrame) -> bool:
    """Whether every component is a star around its smallest node.

    With ``a < b`` that holds when no node is both a centre (``a``) and a leaf (``b``) and no
    leaf has two centres: one aggregation keyed by node, no join.
    """
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("centre"), F.lit(0).alias("leaf")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("centre"), F.lit(1).alias("leaf"))
    )
    bad = roles.groupBy("node").agg(F.max("centre").alias("c"), F.sum("leaf").alias("l")).where(
        ((F.col("c") > 0) & (F.col("l") > 0)) | (F.col("l") > 1)
    )
    return bad.isEmpty()


def component_stars(edges: DataFrame) -> DataFrame:
    """Edges ``(component, member)`` from each component's smallest node to its other members.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type; direction, repeats and
    self-edges don't matter.
    """
    edges = materialise(_ordered(edges).distinct(), "edges")
    while not is_star_forest(edges):
        edges = materialise(small_star(materialise(large_star(edges), "large-star-edges")), "edges")
    return edges.select(F.col("a").alias("component"), F.col("b").alias("member"))
