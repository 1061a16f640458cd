"""Neighbour lists returned by an external search.

A list table has one row per searched point: ``point_id, dataset, search_k, neighbors``
with ``neighbors`` an array of ``(neighbor_id, distance)``, nearest first. Deliveries may
repeat a row; a point whose rows differ has no trustworthy list and is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIST_COLS = ["point_id", "dataset", "search_k", "neighbors"]


def distinct_lists(lists: DataFrame) -> DataFrame:
    """One row per point_id: identical repeats count once, conflicting point_ids are dropped.

    One aggregation by point_id compares the smallest and largest full row of each key.
    """
    row = F.struct(*[F.col(c) for c in LIST_COLS[1:]])
    agg = lists.groupBy("point_id").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.where(F.col("_lo") == F.col("_hi")).select(
        "point_id", *[F.col(f"_lo.{c}").alias(c) for c in LIST_COLS[1:]]
    )


def list_edges(lists: DataFrame) -> DataFrame:
    """Edges ``id, rank, neighbor_id, distance`` (rank from 1, in list order) plus ``dataset``.

    Entries are taken as given: not re-sorted, deduplicated or checked against points.
    """
    return lists.select(
        F.col("point_id").alias("id"), "dataset",
        F.posexplode("neighbors").alias("_pos", "_e"),
    ).select(
        "id", "dataset", (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_e.neighbor_id").alias("neighbor_id"), F.col("_e.distance").alias("distance"),
    )


def truncate_lists(lists: DataFrame, k: int) -> DataFrame:
    """Each list cut to its first k entries, with the new ``list_size``."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    cut = F.slice("neighbors", 1, k)
    return lists.select("point_id", cut.alias("neighbors"), F.size(cut).alias("list_size"))


def lists_from_edges(edges: DataFrame, keys=("id",)) -> DataFrame:
    """Collects edges back into lists ordered by rank (the inverse of :func:`list_edges`)."""
    entry = F.struct("rank", "neighbor_id", "distance")
    return edges.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("_l")).select(
        *keys,
        F.transform("_l", lambda e: F.struct(e["neighbor_id"].alias("neighbor_id"),
                                             e["distance"].alias("distance"))).alias("neighbors"),
    )
