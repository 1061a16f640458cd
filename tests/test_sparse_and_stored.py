"""Sparse points, scores at every k, and the saved hash index, each against a plain counterpart."""

from __future__ import annotations

import os

import numpy as np
import pytest

from lofkit.operators import scoring as S
from lofkit.operators.knn import exact_knn

SPARSE = "dataset string, id long, cells array<struct<feature long, value double>>"


def _rows(edges):
    return sorted(map(tuple, edges.select("dataset", "id", "rank", "neighbor_id", "distance").collect()))


def test_every_k_in_one_pass_equals_the_sweep(spark):
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(size=(50, 2)), np.ones((8, 2))])  # copies make infinite densities
    points = spark.createDataFrame([("ab"[i % 7 == 0], i, v.tolist()) for i, v in enumerate(x)],
                                   "dataset string, id long, features array<double>")
    edges = exact_knn(points, 12, ["dataset"]).where("id % 5 > 0 or rank < 6").checkpoint()  # some lists are short
    found = {tuple(r[:3]): r["lof"] for r in S.lof_every_k(edges, 12, ["dataset"]).collect()}
    expected = {tuple(r[:3]): r["lof"] for r in S.lof_sweep_shared(edges, range(1, 13), ["dataset"]).collect()}
    assert found.keys() == expected.keys()
    assert all(found[i] == pytest.approx(lof, nan_ok=True) for i, lof in expected.items())
