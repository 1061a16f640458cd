"""Candidate pairs of whole tiles and of joined buckets against comparing every pair's buckets."""

from __future__ import annotations

import numpy as np
import pytest

from lofkit.operators.knn import candidate_pairs
from lofkit.operators.lsh import bucket_keys, hash_points, signatures
from lofkit.operators.tiles import pairs_in_tiles


def _expected(x, width, seed):
    keys = np.stack(bucket_keys(signatures(x, width, seed)))
    shared = (keys[:, :, None] == keys[:, None]).all(axis=0).any(axis=2)
    return {(int(i), int(j)): float(np.linalg.norm(x[i] - x[j])) for i, j in np.argwhere(np.triu(shared, 1))}


def _found(pairs):
    rows = pairs.collect()
    found = {(r["id"], r["neighbor_id"]): r["distance"] for r in rows}
    assert len(found) == len(rows)
    return found


def _points(spark, x):
    return spark.createDataFrame([("a", i, p.tolist()) for i, p in enumerate(x)],
                                 "dataset string, id long, features array<double>")


@pytest.mark.parametrize("width", [0.5, 20.0, 1e9])  # few pairs, some, all
def test_pairs_share_a_bucket_and_come_once(spark, width):
    x = np.random.default_rng(8).normal(size=(300, 3))
    x[7] = x[200]
    points, expected = _points(spark, x), _expected(x, width, 11)
    assert (7, 200) in expected
    assert _found(candidate_pairs(points, width, 11, ["dataset"])) == pytest.approx(expected)
    assert _found(candidate_pairs(points.drop("dataset"), width, 11)) == pytest.approx(expected)
    assert _found(pairs_in_tiles(hash_points(points, width, 11), ["dataset"], tile_rows=64)) == pytest.approx(expected)


def test_pairs_of_close_points_are_not_shuffled(spark):
    points = _points(spark, np.random.default_rng(9).normal(size=(200, 2)))
    plan = candidate_pairs(points, 1e9, 3, ["dataset"])._jdf.queryExecution().optimizedPlan().toString()
    assert "neighbor_id" in plan and "Aggregate [dataset" in plan
    assert not any("Aggregate" in line and "neighbor_id" in line for line in plan.splitlines())
