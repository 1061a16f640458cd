"""The search by cells finds the same neighbours as the comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lofkit.operators.cells import cells_in_reach, cut_cells, few_dimension_knn
from lofkit.operators.knn import exact_knn


def _points(spark, x):
    return spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)],
                                 "id long, features array<double>")


def _rows(edges):
    return sorted(tuple(r) for r in edges.select("id", "rank", "neighbor_id", "distance").collect())


def test_same_neighbours_with_ties_copies_and_far_points(spark):
    rng = np.random.default_rng(3)
    grid = rng.integers(0, 12, (500, 2))  # many equal points and equal distances
    spread = np.concatenate([grid, rng.normal(5, 0.1, (200, 2)), [[900, -900], [901, -900]]])
    points = _points(spark, spread)
    assert _rows(few_dimension_knn(points, 4, cell_rows=60, all_pairs_below=0)) == _rows(exact_knn(points, 4))


def test_search_for_some_points_only(spark):
    points = _points(spark, np.random.default_rng(6).integers(0, 15, (400, 2)))
    asked = points.where("id % 7 = 0")
    expected = _rows(exact_knn(points, 4).where("id % 7 = 0"))
    for all_pairs_below in (0, 1_000):
        assert _rows(few_dimension_knn(points, 4, asked, 40, all_pairs_below)) == expected


@pytest.mark.parametrize("n", [0, 1, 3, 200])
def test_small_sets_and_three_dimensions(spark, n):
    points = _points(spark, np.random.default_rng(n).random((n, 3)))
    assert _rows(few_dimension_knn(points, 5, cell_rows=20, all_pairs_below=0)) == _rows(exact_knn(points, 5))


def test_cells_visited_by_a_point_do_not_grow_with_the_set(spark):
    visited = []
    for n in (1_000, 16_000):
        points = _points(spark, np.random.default_rng(1).random((n, 2)))
        parts = round((n / 40) ** 0.5)
        ball = points.select("id", F.lit(0.5 / parts).alias("radius"))  # half a cell wide
        visited.append(cells_in_reach(cut_cells(points, 2, parts), ball, 2, parts).count() / n)
    assert visited[1] < 4 and visited[1] < 1.5 * visited[0]
