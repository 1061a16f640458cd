"""Connected components of large edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lofkit.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has an edge to a smaller one in its component.

    ``edges`` has the columns ``a`` and ``b``. ``root`` is the component's smallest node, which itself has no
    row. Each round ties every node's larger neighbours, then its smaller ones, to its smallest neighbour
    (large and small star), so the rounds grow with the logarithm of the longest path. Only minima per node
    are grouped, which Spark combines before it shuffles; a node with very many neighbours is safe.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = materialize(edges.where(F.col("a") != F.col("b")).select(
        high.alias("a"), low.alias("b")).distinct())
    state = _fingerprint(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where(F.col("b") > F.col("a"))
        larger = larger.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where(F.col("b") != F.col("m"))
        edges = materialize(smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
