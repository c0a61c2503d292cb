"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import settled


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``links(a, b)``.

    ``component`` is the smallest node reachable; that node itself is not listed.  Each pass gives every node's
    larger neighbours to its smallest neighbour, then every node's smaller
    neighbours to the smallest of them, until all links point at their
    component's smallest node (alternating large-star and small-star steps);
    the number of passes grows with the logarithm of the longest chain.  Only
    minima are gathered per node, so a node with very many links is no burden.
    """
    links = settled(_ordered(links.select("a", "b")))
    signature = None
    while True:
        links = settled(_small_star(_large_star(links)))
        # Unchanged links mean that every node points at its component's smallest.
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == signature:
            break
        signature = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _ordered(links: DataFrame) -> DataFrame:
    """Links once each, the larger end first, none from a node to itself."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    joined = links.join(least, "a")
    return _ordered(joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m")))
