"""Search by pivots gives the rows of the pairwise search, ties included, for far fewer distances."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lofkit.operators.knn import exact_knn
from lofkit.operators.pivots import near_candidates, near_reference, pivot_candidates, pivot_cells, pivot_knn
from lofkit.operators.tiles import rank_candidates

POINTS = "dataset string, id long, features array<double>"


def _clusters(spark, n: int, dims: int, clusters: int, seed: int, dataset: str = "a"):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 100, (clusters, dims))
    x = centres[rng.integers(0, clusters, n)] + rng.normal(0, 1, (n, dims))
    x[::17] = x[0]  # copies tie at distance 0
    x[1::5] = np.round(x[1::5])
    return spark.createDataFrame([(dataset, i * 3, v.tolist()) for i, v in enumerate(x)], POINTS)


def _rows(edges):
    return sorted(map(tuple, edges.select("dataset", "id", "rank", "neighbor_id", "distance").collect()))


@pytest.mark.parametrize("dims,clusters", [(10, 30), (64, 30), (3, 1)])
def test_rows_equal_pairwise_search(spark, dims, clusters):
    points = _clusters(spark, 1500, dims, clusters, dims)
    points = points.unionByName(_clusters(spark, 7, 2, 1, 5, "b")).unionByName(_clusters(spark, 1, 4, 1, 5, "c"))
    assert _rows(pivot_knn(points, 10, ["dataset"], 50)) == _rows(exact_knn(points, 10, ["dataset"]))


def test_clustered_points_need_few_distances(spark):
    n = 4000
    points = _clusters(spark, n, 32, 60, 1)
    cells, _, visits = pivot_cells(points, 10, ["dataset"], 64)
    size = cells.groupBy("cell").agg(F.count("*").alias("size"))
    compared = sum(rows.join(size, "cell").agg(F.sum("size")).first()[0] or 0 for rows in (cells, visits))
    assert 2 * n * size.count() + compared < 0.2 * n * n


def test_large_sets_go_by_pivots(spark):
    points = _clusters(spark, 600, 12, 10, 3).unionByName(_clusters(spark, 90, 5, 3, 4, "b"))
    assert _rows(exact_knn(points, 5, ["dataset"], 40, pivots_from=300)) == _rows(exact_knn(points, 5, ["dataset"]))
    alone = points.where("dataset = 'a'")
    assert _rows(exact_knn(alone, 5, [], 40, 300).withColumn("dataset", F.lit("a"))) == _rows(
        exact_knn(alone, 5, ["dataset"]))


@pytest.mark.parametrize("ties", ["row", "rank"])
def test_candidates_of_large_sets_hold_the_nearest_that_share_a_bucket(spark, ties):
    points = _clusters(spark, 700, 4, 6, 8).withColumn("_keys", F.array(F.col("id") % 2, F.lit(1), F.lit(7), F.col("id") % 5))
    ranked = [rank_candidates(near_candidates(points, 6, ["dataset"], tile_rows=50, ties=ties, keys_col="_keys",
                                              pivots_from=least), ["dataset"], 6, ties=ties) for least in (100, 10_000)]
    assert _rows(ranked[0]) == _rows(ranked[1])


def test_other_cells_add_only_closer_candidates(spark):
    points = _clusters(spark, 3000, 5, 1, 2)
    found = pivot_candidates(points, 10, ["dataset"], 60).count()
    assert found < 3 * 10 * 3000


def test_new_points_find_neighbours_in_a_large_set(spark):
    points, asked = _clusters(spark, 2500, 4, 9, 6), _clusters(spark, 1100, 4, 9, 6)
    by_pivots, by_pairs = (rank_candidates(near_reference(asked, points, 5, ["dataset"], 50, least), ["dataset"], 5)
                           for least in (2000, 10_000))
    assert _rows(by_pivots) == _rows(by_pairs)
