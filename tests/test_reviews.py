"""Review jobs and score updates against a brute-force scorer, over made-up readings."""

from __future__ import annotations

import datetime
import math
import os

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from lofkit.sources.feature_columns import feature_points

POINTS = ("point_id long, dataset string, features array<double>, tag int, observed_at timestamp, "
          "loaded_at timestamp")
START = datetime.datetime(2026, 3, 1)
K = 3


def brute(points, k=K):
    """Neighbour lists and scores of ``{id: vector}``."""
    ids = sorted(points)
    dist = {p: sorted((math.dist(points[p], points[o]), o) for o in ids if o != p)[:k] for p in ids}
    lrd = {p: k / sum(max(d, dist[o][-1][0]) for d, o in dist[p]) for p in ids}
    return dist, {p: sum(lrd[o] for _, o in dist[p]) / k / lrd[p] for p in ids}


@pytest.fixture(scope="module")
def readings():
    """Rows of two sets; the last day brings new points, a correction and a point that moves to the other set."""
    rng = np.random.default_rng(5)
    rows = [(i, "ab"[i % 2], rng.normal(size=2).tolist(), 0) for i in range(1, 121)]
    rows += [(201 + i, "a", [9 + i * i / 10, 9.0], 0) for i in range(3)]
    rows += [(301, "a", [0.1, 0.2], 5), (8, "b", [2.5, 2.5], 5), (11, "b", [0.0, 0.1], 5)]
    return rows


def state(rows, before):
    current = {i: (dataset, x) for i, dataset, x, day in sorted(rows, key=lambda r: r[3]) if day < before}
    return {s: {i: x for i, (dataset, x) in current.items() if dataset == s} for s in "ab"}


@pytest.fixture(scope="module")
def tables(spark, readings, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, s, x, None, *[START + datetime.timedelta(days=day)] * 2) for i, s, x, day in readings]
    spark.createDataFrame(rows, POINTS).write.parquet(os.path.join(folder, "points.parquet"))
    return folder


def test_features_from_numbers_arrays_and_vectors(spark):
    rows = [(1, 2, [3.0], Vectors.sparse(2, {1: 5.0}), "x"), (2, None, [3.0], Vectors.dense(1, 2), "y"),
            (3, 4, [float("nan")], Vectors.dense(1, 2), None)]
    table = spark.createDataFrame(rows, ["key", "n", "list", "vector", "note"])
    assert [tuple(r) for r in feature_points(table, "key", ["n", "list", "vector"]).collect()] == [(1, [2, 3, 0, 5])]
    assert [tuple(r) for r in feature_points(table, "key").orderBy("id").collect()] == [(1, [2.0]), (3, [4.0])]
