"""Exact nearest neighbours of points with few dimensions, without comparing all pairs.

Space is cut into cells of about ``cell_rows`` points: into slabs of equal counts along the first
dimension, each slab along the second, and so on. A point is first compared with its own cell.
The distance of its k-th neighbour there bounds the search: only cells that reach into that ball can
hold a closer point. With two or three dimensions those are a few cells, however many points there are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lofkit.operators.knn import exact_knn, knn_against_reference
from lofkit.operators.tiles import TILE_ROWS, query_topk, rank_candidates, tile_topk
from lofkit.session import materialize

#: Keeps cells whose distance differs from the bound by rounding only.
SLACK = 1 + 1e-9


def cut_cells(points: DataFrame, dims: int, parts: int) -> DataFrame:
    """``id, features, cell``: every dimension cut into ``parts`` of near-equal counts, equal values together."""
    cells = points.select("id", "features", F.lit(0).cast("long").alias("cell"))
    shares = [i / parts for i in range(1, parts)]
    for d in range(dims):
        x = F.col("features")[d]
        cuts = cells.groupBy("cell").agg(F.percentile_approx(x, shares).alias("cuts"))
        if d == 0:
            cuts = F.broadcast(cuts)  # one row
        below = F.size(F.filter("cuts", lambda cut: cut < x))
        cells = materialize(cells.join(cuts, "cell").select(
            "id", "features", (F.col("cell") * parts + below).alias("cell")))
    return cells


def cells_in_reach(cells: DataFrame, radius: DataFrame, dims: int, parts: int,
                   asked: DataFrame | None = None) -> DataFrame:
    """``id, features, cell`` for every other cell that a point's ball touches.

    Covers the points of ``asked`` (default: of all ``cells``). ``radius`` has ``id, radius``; a point without one reaches all cells. The cells are found
    dimension by dimension, so those far away are never listed.
    """
    bound = F.coalesce(F.col("radius") * SLACK, F.lit(float("inf")))
    reach = (cells if asked is None else asked).join(radius, "id", "left").select(
        "id", "features", F.col("cell").alias("own"), (bound * bound).alias("most"),
        F.lit(0).cast("long").alias("cell"), F.lit(0.0).alias("gap"))
    for d in range(dims):
        x = F.col("features")[d]
        inside = F.floor(F.col("cell") / parts ** (dims - 1 - d))
        extents = cells.groupBy(inside.alias("part")).agg(F.min(x).alias("low"), F.max(x).alias("high"))
        below = extents.groupBy(F.floor(F.col("part") / parts).alias("cell")).agg(
            F.collect_list(F.struct("part", "low", "high")).alias("below"))
        if d == 0:
            below = F.broadcast(below)  # one row of at most ``parts`` entries

        def with_gap(part):
            away = F.greatest(part["low"] - x, x - part["high"], F.lit(0.0))
            return F.struct(part["part"].alias("cell"), (F.col("gap") + away * away).alias("gap"))

        near = F.filter(F.transform("below", with_gap), lambda part: part["gap"] <= F.col("most"))
        reach = reach.join(below, "cell").select("id", "features", "own", "most", F.inline(near))
    return reach.where(F.col("cell") != F.col("own")).select("id", "features", "cell")


def few_dimension_knn(points: DataFrame, k: int, asked: DataFrame | None = None, cell_rows: int = TILE_ROWS,
                      all_pairs_below: int = 32 * TILE_ROWS) -> DataFrame:
    """The edges of :func:`lofkit.operators.knn.exact_knn` for one set of finite ``id, features``.

    With ``asked``, some of the points, only their edges are searched and returned.

    Meant for two or three dimensions; with more, balls touch too many cells to save work. Points
    in a cell of at most k points have no bound and are compared with all cells. Sets of fewer than
    ``all_pairs_below`` points are compared pair by pair, which gives the same edges and takes less time there.
    """
    points = materialize(points.select("id", "features"))
    n, dims = points.agg(F.count(F.lit(1)), F.max(F.size("features"))).first()
    parts = math.ceil((n / cell_rows) ** (1 / dims)) if n and dims else 1
    if parts == 1 or n < all_pairs_below:
        return exact_knn(points, k) if asked is None else knn_against_reference(asked, points, k)
    cells = cut_cells(points, dims, parts)
    if asked is None:
        searched, inside = cells, tile_topk(cells, ["cell"], ["cell"], k)
    else:
        searched = materialize(cells.join(asked.select("id"), "id", "left_semi"))
        inside = query_topk(searched, cells, ["cell"], k)
    own = materialize(rank_candidates(inside, ["cell"], k).drop("cell"))
    radius = own.where(F.col("rank") == k).select("id", F.col("distance").alias("radius"))
    visits = materialize(cells_in_reach(cells, radius, dims, parts, searched))
    others = query_topk(visits, cells, ["cell"], k)
    return rank_candidates(own.drop("rank").unionByName(others.drop("cell")), [], k)
