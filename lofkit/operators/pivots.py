"""Exact nearest neighbours in many dimensions, without comparing all pairs.

Some points of a set serve as pivots, and every point belongs to the cell of its nearest one. A point is first
compared with its own cell, which bounds the distance of its k-th neighbour. Its distances to the other pivots
then tell which cells can hold anything as close: a cell ends at its farthest point, and halfway between its pivot and
any other. All other cells are left out. In clustered data few remain, whatever the number of dimensions. Evenly
spread points in many dimensions visit most cells and gain nothing.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lofkit.operators.tiles import (BLOCK_ROWS, TILE_ROWS, pairwise_distances, query_topk, rank_candidates,
                                    tile_topk)
from lofkit.session import materialize, ship_package

#: Keeps cells whose distance differs from the bound by rounding only.
SLACK = 1e-9
#: Sets of this many points are searched by pivots, smaller ones pair by pair.
PIVOTS_FROM = 64 * TILE_ROWS
#: Points in a cell, on average. Each point is copied once per cell that it must be compared with.
CELL_ROWS = 16 * TILE_ROWS
DISTANCES_AT_ONCE = 1 << 20


def choose_pivots(points: DataFrame, sizes: DataFrame, scope: list[str]) -> DataFrame:
    """``scope + [pivot, at]``: about ``pivots`` points of each set, by hashed id, and one at least."""
    share = F.pmod(F.xxhash64("id", F.lit(41)), F.lit(1 << 30)) / (1 << 30)
    hashed = points.join(sizes, scope).withColumn("share", share)
    some = hashed.where(F.col("share") * F.col("n") < F.col("pivots")).select(*scope, "id", "features")
    first = hashed.groupBy(*scope).agg(F.min(F.struct("share", "id", "features")).alias("first")).select(
        *scope, "first.id", "first.features")
    return some.unionByName(first).dropDuplicates([*scope, "id"]).withColumnsRenamed({"id": "pivot", "features": "at"})


def _with_pivots(points: DataFrame, pivots: DataFrame, sizes: DataFrame, scope: list[str],
                 judge: Callable[[pd.DataFrame, pd.DataFrame, np.ndarray], dict], schema: str) -> DataFrame:
    """``points`` with the columns that ``judge`` finds from the distances to all pivots of their set.

    It sees a bounded number of points at a time.
    """
    block = F.pmod(F.xxhash64("id", F.lit(43)), F.col("blocks"))
    left = points.join(sizes.select(*scope, "blocks"), scope).withColumn("block", block).drop("blocks")
    right = pivots.join(sizes.select(*scope, "blocks"), scope).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    right = right.select(*(F.col(name).alias(name) for name in right.columns))  # apart from the left side's columns
    keys = [*scope, "block"]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema)

    def compare(rows: pd.DataFrame, against: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or against.empty:
            return pd.DataFrame(columns=[*points_columns, *new_columns])
        against = against.sort_values("pivot", ignore_index=True)
        at = np.stack(against["at"].to_list())
        step = max(1, DISTANCES_AT_ONCE // len(at))
        found = []
        for start in range(0, len(rows), step):
            part = rows.iloc[start:start + step].reset_index(drop=True)
            far = pairwise_distances(np.stack(part["features"].to_list()), at)
            found.append(part[points_columns].assign(**judge(part, against, far)))
        return pd.concat(found, ignore_index=True)

    points_columns, new_columns = points.columns, [field.split()[0] for field in schema.split(", ")]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, f"{kinds}, {schema}")


def _nearest(rows: pd.DataFrame, against: pd.DataFrame, far: np.ndarray) -> dict:
    pivot = far.argmin(1)
    return {"cell": against["pivot"].to_numpy()[pivot], "away": far[np.arange(len(rows)), pivot]}


def _in_reach(rows: pd.DataFrame, against: pd.DataFrame, far: np.ndarray) -> dict:
    """Other cells whose ring around their pivot a point's ball touches, and whose side of the border it reaches."""
    pivots, at = against["pivot"].to_numpy(), np.stack(against["at"].to_list())
    own, radius = rows["away"].to_numpy()[:, None], rows["radius"].to_numpy()[:, None]
    apart = pairwise_distances(at[np.searchsorted(pivots, rows["cell"].to_numpy())], at)
    both = far + own
    slack = SLACK * both
    near, edge = against["nearest"].to_numpy(), against["farthest"].to_numpy()
    reach = (far - edge <= radius + slack) & (near - far <= radius + slack)
    with np.errstate(invalid="ignore"):  # the own cell is 0 apart; it isn't visited again
        reach &= (far - own) * both <= 2 * apart * radius + slack * both
    reach &= pivots != rows["cell"].to_numpy()[:, None]
    return {"cells": [pivots[row] for row in reach]}


def pivot_cells(points: DataFrame, k: int, scope: list[str], cell_rows: int, ties: str = "row",
                keys_col: str | None = None, asked: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The points with their ``cell``; each one's nearest neighbours there; and ``scope + [id, features, radius, cell]``
    for all other cells that may hold closer ones.

    With ``asked``, neighbours and cells are those of other points.
    """
    n = F.count(F.lit(1))
    sizes = points.groupBy(*scope).agg(n.alias("n"), F.ceil(F.least(n / cell_rows, F.sqrt(n))).alias("pivots"))
    most = F.col("n") if asked is None else F.greatest("n", "asked")
    if asked is not None:
        sizes = sizes.join(asked.groupBy(*scope).agg(n.alias("asked")), scope)
    sizes = materialize(sizes.withColumn("blocks", F.ceil(most / (8 * TILE_ROWS))))
    pivots = materialize(choose_pivots(points, sizes, scope))
    cells = materialize(_with_pivots(points, pivots, sizes, scope, _nearest, "cell long, away double"))
    group = [*scope, "cell"]
    if asked is None:
        sought, own = cells, tile_topk(cells, group, scope, k, ties, keys_col=keys_col)
    else:
        sought = materialize(_with_pivots(asked, pivots, sizes, scope, _nearest, "cell long, away double"))
        own = query_topk(sought, cells, group, k, ties, keys_col=keys_col).drop("cell")
    own = materialize(rank_candidates(own, scope, k, ties=ties))
    radius = own.groupBy(*scope, "id").agg(n.alias("found"), F.max("distance").alias("radius")).where(
        F.col("found") >= k).drop("found")
    rings = cells.groupBy(*scope, F.col("cell").alias("pivot")).agg(
        F.min("away").alias("nearest"), F.max("away").alias("farthest"))
    bounded = sought.join(radius, [*scope, "id"], "left").withColumn("radius", F.coalesce("radius", F.lit(float("inf"))))
    visits = _with_pivots(bounded, pivots.join(rings, [*scope, "pivot"]), sizes, scope, _in_reach, "cells array<long>")
    kept = [*scope, "id", "features", *([keys_col] if keys_col else []), "radius"]
    return cells, own, materialize(visits.select(*kept, F.explode("cells").alias("cell")))


def pivot_candidates(points: DataFrame, k: int, scope, cell_rows: int = TILE_ROWS, ties: str = "row",
                     keys_col: str | None = None, asked: DataFrame | None = None) -> DataFrame:
    """``scope + [id, neighbor_id, distance]``, which hold every point's k nearest others of its set.

    A set of n points gets a pivot for every ``cell_rows`` points, but at most the square root of n. Points that find
    fewer than k others in their cell have no bound and are compared with all cells. ``ties`` and ``keys_col`` are
    those of :func:`lofkit.operators.tiles.tile_topk`. With ``asked``, other points look for neighbours in ``points``.
    """
    scope = list(scope)
    ship_package(points.sparkSession)
    kept = [*scope, "id", "features", *([keys_col] if keys_col else [])]
    cells, own, visits = pivot_cells(materialize(points.select(*kept)), k, scope, cell_rows, ties, keys_col,
                                     None if asked is None else materialize(asked.select(*kept)))
    others = query_topk(visits, cells, [*scope, "cell"], k, ties, keys_col=keys_col, within_col="radius").drop("cell")
    return own.drop("rank").unionByName(others)


def pivot_knn(points: DataFrame, k: int, scope=(), cell_rows: int = TILE_ROWS) -> DataFrame:
    """The edges of :func:`lofkit.operators.knn.exact_knn`, ties included, for finite ``scope + [id, features]``."""
    if not scope:
        return pivot_knn(points.withColumn("_set", F.lit(0)), k, ["_set"], cell_rows).drop("_set")
    return rank_candidates(pivot_candidates(points, k, scope, cell_rows), scope, k)


def _large_sets(points: DataFrame, group: list[str], pivots_from: int) -> DataFrame | None:
    large = materialize(points.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= pivots_from).drop("_n"))
    return None if large.isEmpty() else F.broadcast(large)  # few: each has many points


def near_candidates(points: DataFrame, k: int, group, scope=None, tile_rows: int = BLOCK_ROWS, ties: str = "row",
                    k_col: str | None = None, keys_col: str | None = None, pivots_from: int = PIVOTS_FROM) -> DataFrame:
    """The candidates of :func:`lofkit.operators.tiles.tile_topk`, by pivots in groups of ``pivots_from`` points on."""
    group = list(group)
    scope = group if scope is None else list(scope)
    large = _large_sets(points, group, pivots_from)
    if large is None:
        return tile_topk(points, group, scope, k, ties, tile_rows, k_col, keys_col)
    far = points.join(large, group, "left_semi")
    found = pivot_candidates(far, k, group, min(tile_rows, CELL_ROWS), ties, keys_col)
    if k_col:
        found = found.join(far.select(*group, F.col(k_col).cast("int").alias("_k")).distinct(), group)
    found = found.select(*scope, "id", "neighbor_id", "distance", *(["_k"] if k_col else []))
    return found.unionByName(tile_topk(points.join(large, group, "left_anti"), group, scope, k, ties, tile_rows,
                                       k_col, keys_col))


def near_reference(queries: DataFrame, reference: DataFrame, k: int, scope, tile_rows: int = BLOCK_ROWS,
                   pivots_from: int = PIVOTS_FROM) -> DataFrame:
    """The candidates of :func:`lofkit.operators.tiles.query_topk`, by pivots where many queries meet a large set."""
    scope = list(scope)
    many = queries.groupBy(*scope).agg(F.count(F.lit(1)).alias("_q")).where(F.col("_q") >= TILE_ROWS)
    large = _large_sets(reference.join(many, scope, "left_semi"), scope, pivots_from) if scope else None
    if large is None:
        return query_topk(queries, reference, scope, k, tile_rows=tile_rows)
    found = pivot_candidates(reference.join(large, scope, "left_semi"), k, scope, min(tile_rows, CELL_ROWS),
                             asked=queries.join(large, scope, "left_semi"))
    return found.unionByName(query_topk(queries.join(large, scope, "left_anti"), reference, scope, k, tile_rows=tile_rows))


def near_edges(points: DataFrame, k: int, scope, tile_rows: int = BLOCK_ROWS, k_col: str | None = None,
               keys_col: str | None = None, pivots_from: int = PIVOTS_FROM, dedupe: bool = False) -> DataFrame:
    """``scope + [id, rank, neighbor_id, distance]``: each point's k nearest of :func:`near_candidates`.

    Sets of one tile get whole lists at once, so only larger ones have lists to merge.
    """
    scope = list(scope)
    columns = [*scope, "id", "rank", "neighbor_id", "distance"]
    large = _large_sets(points, scope, min(tile_rows + 1, pivots_from))
    small = points if large is None else points.join(large, scope, "left_anti")
    found = tile_topk(small, scope, scope, k, "row", tile_rows, k_col, keys_col, True, dedupe).select(*columns)
    if large is None:
        return found
    merged = near_candidates(points.join(large, scope, "left_semi"), k, scope, tile_rows=tile_rows, k_col=k_col,
                             keys_col=keys_col, pivots_from=pivots_from)
    return found.unionByName(rank_candidates(merged, scope, k, dedupe))
