"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _least(pairs: DataFrame) -> DataFrame:
    """``a, least``: each node's smallest neighbour.

    It is stored, so that the join with ``pairs`` shuffles two plain tables.  Only then can Spark deal
    the pairs of a node that holds a large share of them to several tasks.
    """
    return stored(pairs.groupBy("a").agg(F.min("b").alias("least")), "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours are tied to the smallest one."""
    both = edges.union(edges.select("b", "a"))
    return (both.where("b > a").join(_least(both), "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node's smaller neighbours, and itself, are tied to the smallest one; ``a > b`` in each edge."""
    least = _least(edges)
    return (edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least))


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for each node in ``edges`` (``a, b``, long); the root is its component's smallest node.

    Both star steps keep the components and shorten the paths, so their number grows with the
    logarithm of the longest path.  Each round is written, and only its count and a hash sum reach
    the driver, to see whether anything changed.
    """
    edges = stored(edges.where("a <> b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = stored(_small_star(stored(_large_star(edges), "stars")).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
