"""Order, user-day and cause jobs, and the stability of top lists, against plain or step-by-step versions."""

from __future__ import annotations

import datetime
import os

import pytest
from lofkit.plans import events
from lofkit.plans.points import current_sets, lof_top_outliers_per_dataset
from tests.test_reviews import  readings


def test_user_days_count_types_exactly(spark, out_dir):
    day = datetime.datetime(2026, 3, 1, 23, 59)
    kinds = [(u, kind) for u in range(40) for kind in ["view"] * (1 + u % 6) + ["View"] * (u % 4)] + [(77, "view ")] * 30
    rows = [(i, day, user, kind, 0.5) for i, (user, kind) in enumerate(kinds)]
    rows += rows[:50] + [(1, None, 1, "view", 1.0), (2, day, None, "view", 1.0), (3, day, 1, None, 1.0)]
    spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double").write.parquet(
        f"{out_dir}/events.parquet")
    points = {r["user_id"]: r["features"] for r in events.user_day_points(spark.read.parquet(f"{out_dir}/events.parquet")).collect()}
    assert len(points) == 41 and sorted(points[77]) == [0, 0, 30] and sorted(points[11]) == [0, 3, 6]
    found = {r["user_id"]: r["lof"] for r in events.user_day_outliers(spark, out_dir, 3).collect()}
    assert found.keys() == points.keys() and max(found, key=found.get) == 77
