"""Reading CSV folders, scaled features and the highest score over several k."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from lofkit.plans import csv, points


def test_csv_folder_read_in_small_blocks(spark, out_dir):
    files = {"a b+c/part-0.csv": [f"{i},{i}.5\r" for i in range(500)], "a b+c/part-1.csv": ["7, 8", "9,1e2"],
             "007/x.csv": ["1,2"], "_x/y.csv": ["5,6"], "bad/x.csv": ["1,2", "", "3,4"]}
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{out_dir}/{name}"), exist_ok=True)
        with open(f"{out_dir}/{name}", "w", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        found = csv.csv_files_to_points(spark, out_dir).orderBy("dataset", "id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = [("007", 0, [1.0, 2.0]), ("_x", 0, [5.0, 6.0])] + [("a b+c", i, [float(i), i + 0.5]) for i in range(500)]
    expected += [("a b+c", 500, [7.0, 8.0]), ("a b+c", 501, [9.0, 100.0])]
    assert [(r["dataset"], r["id"], r["features"]) for r in found] == expected


def test_scaling_takes_out_units_and_constant_features(spark):
    rows = [(i, "a", [float(i), i * 1000.0, 0.1]) for i in range(5)]
    pts = spark.createDataFrame(rows, "id long, dataset string, features array<double>")
    for scaling, unit in (("zscore", 2 ** 0.5), ("minmax", 4.0)):
        for r in points.scaled_sets(pts, scaling).collect():
            x = (r["id"] - (2 if scaling == "zscore" else 0)) / unit
            assert max(abs(a - b) for a, b in zip(r["features"], [x, x, 0.0])) < 1e-12


def test_scaling_keeps_differences_whose_squares_are_zero(spark):
    pts = spark.createDataFrame([(i, "a", [i * 1e-200]) for i in (1, 2)], "id long, dataset string, features array<double>")
    found = sorted(r["features"][0] for r in points.scaled_sets(pts).collect())
    assert found == [pytest.approx(-1), pytest.approx(1)]


def test_highest_score_over_k_matches_the_sweep(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    best = {}
    sweep = points.points_lof_by_dataset(spark, tables, [3, 6]).where(~F.isnan("lof"))
    for r in sweep.orderBy(F.col("k").desc()).collect():
        old = best.get(r["point_id"], (float("-inf"), 0, 0))
        best[r["point_id"]] = (*((r["lof"], r["k"]) if r["lof"] >= old[0] else old[:2]), old[2] + 1)
    found = points.lof_max_over_k(spark, tables, [3, 6]).collect()
    assert {r["point_id"]: r["ks_scored"] for r in found} == {i: b[2] for i, b in best.items()}
    assert all(abs(r["max_lof"] - best[r["point_id"]][0]) <= 1e-9 * r["max_lof"] or r["max_lof"] == best[
        r["point_id"]][0] for r in found)
