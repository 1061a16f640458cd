"""Fitted hash widths, full reports of rejected datasets, and streams whose points move."""

from __future__ import annotations

import datetime
import logging
import os
import random

from pyspark.sql import functions as F

from lofkit.operators.knn import candidate_pairs, exact_knn, fitted_approx_knn, neighbor_widths
from lofkit.plans import csv, points

POINTS = ("point_id long, dataset string, features array<double>, tag int, observed_at timestamp, "
          "loaded_at timestamp")


def _row(point_id, dataset, features, minute):
    at = datetime.datetime(2026, 3, 1) + datetime.timedelta(minutes=minute)
    return (point_id, dataset, features, None, at, at)


def test_fitted_widths_prune_clusters_and_keep_neighbours(spark):
    rng = random.Random(1)
    rows = [(i, "a", [i % 20 * 1e5 + rng.gauss(0, 1), rng.gauss(0, 1)]) for i in range(1200)]
    pts = spark.createDataFrame(rows, "id long, dataset string, features array<double>")
    found = fitted_approx_knn(pts, 5, scope=["dataset"]).select("id", "neighbor_id")
    exact = exact_knn(pts, 5, ["dataset"]).select("id", "neighbor_id")
    assert found.join(exact, ["id", "neighbor_id"]).count() >= 0.95 * exact.count()
    sized = pts.join(neighbor_widths(pts, 5, ["dataset"]), "dataset")
    pairs = candidate_pairs(sized, None, 7, ["dataset"], width_col="width").count()
    assert pairs <= 20 * 60 * 59 / 2  # of 719,400 pairs only those within the clusters


def test_every_rejected_dataset_is_reported(spark, caplog):
    rows = [(f"d{i}", f"d{i}/part-00000.csv", 1, "1,x") for i in range(60)]
    lines = spark.createDataFrame(rows, "dataset string, file_name string, line_no long, line string")
    with caplog.at_level(logging.WARNING):
        csv.load_points(lines)
    assert sum("rejected dataset" in r.message for r in caplog.records) == 60


def test_width_search_chooses_for_every_set_that_can_have_full_lists(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    sizes = points.current_sets(spark, tables).groupBy("dataset").count()
    able = {r["dataset"] for r in sizes.where(F.col("count") > 10).collect()}
    chosen = points.bucket_width_search(spark, tables).where("chosen").collect()
    assert sorted(r["dataset"] for r in chosen) == sorted(able)
