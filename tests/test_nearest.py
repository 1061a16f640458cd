"""Nearest columns found through matrix products equal those of comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lofkit.operators.knn import exact_knn
from lofkit.operators.nearest import near_pairs, nearest
from lofkit.operators.scoring import lof_every_k, lof_sweep_shared
from lofkit.operators.tiles import _share_label, pairwise_distances, rank_candidates, select_topk, tile_topk


def _listed(parts):
    return sorted(row for part in parts for row in zip(*map(np.ndarray.tolist, part)))


@pytest.mark.parametrize("scale,shift", [(1, 0), (1e-3, 1e3), (1e-170, 0), (1e160, 0)])
@pytest.mark.parametrize("restricted", [False, True])
@pytest.mark.parametrize("ties", ["row", "rank"])
def test_rows_equal_all_pairs(scale, shift, restricted, ties):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(0, 2, (1900, 4)), 1)
    x[::7], x[5::90] = x[0], x[5::90] * 1e7
    x, ids = x * scale + shift, rng.permutation(len(x))
    rows, cols = slice(0, 300), slice(200, None)
    labels = rng.integers(0, 40, (3, len(x))) if restricted else None
    within = np.where(rng.random(300) < 0.3, np.inf, 2 * scale) if restricted else None
    valid = ids[rows, None] != ids[cols]
    both = None
    if restricted:
        both = labels[:, rows], labels[:, cols]
        valid &= _share_label(*both)
    with np.errstate(over="ignore"):
        expected = select_topk(pairwise_distances(x[rows], x[cols]), ids[rows], ids[cols], 9, ties, valid, within)
        assert _listed(nearest(x[rows], x[cols], ids[rows], ids[cols], 9, ties, both, within)) == _listed([expected])


def test_few_pairs_get_a_distance_of_their_own():
    x, ids = np.random.default_rng(5).normal(0, 1, (4000, 8)), np.arange(4000)
    assert sum(len(far) for _, _, far in near_pairs(x, x, ids, ids, 10)) < 15 * len(x)


def test_whole_sets_are_searched_and_scored_without_moving_their_edges_twice(spark):
    rng = np.random.default_rng(9)
    points = spark.createDataFrame(
        [(name, i, np.round(rng.normal(0, 3, 2)).tolist()) for name, n in (("a", 150), ("b", 40), ("c", 5))
         for i in range(n)], "dataset string, id long, features array<double>")
    whole, tiled = (exact_knn(points, 6, ["dataset"], rows) for rows in (1000, 30))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, tiled.select(whole.columns).collect()))
    # lists of c are short, and a fifth of the points of a have none
    edges = whole.where(~((F.col("dataset") == "a") & (F.col("id") % 5 == 0)))
    together, joined = ({(r.dataset, r.k, r.id): r.lof for r in lof_sweep_shared(edges, [2, 4, 6], ["dataset"], most).collect()}
                        for most in (10_000, 0))
    assert together.keys() == joined.keys() and len(joined) > 400
    assert all(np.isclose(together[key], joined[key], rtol=1e-9, equal_nan=True) for key in joined)
    every = {(r.k, r.id): r.lof for r in lof_every_k(edges.where("dataset = 'a'"), 6, ["dataset"], 0).collect()}
    assert all(np.isclose(every[k, i], together[name, k, i], rtol=1e-9, equal_nan=True)
               for name, k, i in together if name == "a")


def test_points_with_the_same_id_share_one_list(spark):
    rows = [("a", i, [float(i * i % 23), float(i)]) for i in range(40)]
    points = spark.createDataFrame(rows + rows[3:6], "dataset string, id long, features array<double>")
    whole = exact_knn(points, 6, ["dataset"])
    merged = rank_candidates(tile_topk(points, ["dataset"], ["dataset"], 6), ["dataset"], 6)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, merged.select(whole.columns).collect()))
