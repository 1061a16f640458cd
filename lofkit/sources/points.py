"""Keyed feature vectors loaded from devices, merged into one current row per key.

Rows arrive with a ``loaded_at`` time; a later row for the same ``point_id`` is a correction
and replaces the earlier ones, an exact re-delivery counts once, and two different rows tied
at the latest ``loaded_at`` leave the key without a trustworthy version. A current row is
valid when its features are present, finite and of the point set's usual dimension (the most
common length among the set's current rows, ties to the smaller).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lofkit.functions.numeric import is_finite, no_negative_zero

POINT_COLS = ["point_id", "dataset", "features", "tag", "observed_at", "loaded_at"]
REASONS = ["conflicting_versions", "null_features", "null_value", "non_finite",
           "wrong_dimension"]


def latest_versions(points: DataFrame) -> DataFrame:
    """Per point_id its rows at the latest loaded_at, as ``point_id, _lo, _hi, loaded_at``.

    ``_lo`` and ``_hi`` are the smallest and largest full row among them; they are equal
    when the key has one current version. One shuffle by point_id serves both steps.
    """
    w = Window.partitionBy("point_id").orderBy(F.col("loaded_at").desc())
    top = points.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1)
    row = F.struct(*[F.col(c) for c in POINT_COLS])
    return top.groupBy("point_id").agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi"), F.max("loaded_at").alias("loaded_at")
    )


def classify_current(points: DataFrame) -> DataFrame:
    """Every key with its current row's columns, ``dimension`` and ``reason`` (null if valid)."""
    lv = latest_versions(points)
    cur = lv.select(
        "point_id", (F.col("_lo") != F.col("_hi")).alias("_conflict"),
        *[F.col(f"_lo.{c}").alias(c) for c in POINT_COLS[1:]],
    )
    usable = cur.where(~F.col("_conflict") & F.col("features").isNotNull())
    counts = usable.groupBy("dataset", F.size("features").alias("_len")).count()
    wd = Window.partitionBy("dataset").orderBy(F.col("count").desc(), F.col("_len").asc())
    dims = counts.withColumn("_r", F.row_number().over(wd)).where(F.col("_r") == 1).select(
        "dataset", F.col("_len").cast("int").alias("dimension")
    )
    f = F.col("features")
    reason = (
        F.when(F.col("_conflict"), F.lit(REASONS[0]))
        .when(f.isNull(), F.lit(REASONS[1]))
        .when(F.exists(f, lambda x: x.isNull()), F.lit(REASONS[2]))
        .when(~F.forall(f, lambda x: is_finite(x)), F.lit(REASONS[3]))
        .when(F.col("dimension").isNull() | (F.size(f) != F.col("dimension")),
              F.lit(REASONS[4]))
    )
    return cur.join(dims, "dataset", "left").withColumn("reason", reason)


def points_current(points: DataFrame) -> DataFrame:
    """The current valid row of every key, columns unchanged."""
    return classify_current(points).where(F.col("reason").isNull()).select(*POINT_COLS)


def points_quarantine(points: DataFrame) -> DataFrame:
    """Keys whose current row cannot be scored: ``point_id, dataset, loaded_at, reason``."""
    return classify_current(points).where(F.col("reason").isNotNull()).select(
        "point_id", "dataset", "loaded_at", "reason"
    )


def point_sets(current: DataFrame) -> DataFrame:
    """Current valid points in the search form ``dataset, id, features``."""
    return current.select("dataset", F.col("point_id").alias("id"), "features")


def quality_report(points: DataFrame) -> DataFrame:
    """Per dataset: rows, keys, copies, corrected, late, invalid and dimension."""
    late = F.col("loaded_at") > F.col("observed_at") + F.expr("INTERVAL 1 DAY")
    raw = points.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("point_id").alias("keys"),
        F.count_if(late).alias("late"),
    )
    distinct_rows = points.select(*POINT_COLS).distinct()
    per_key = distinct_rows.groupBy("dataset", "point_id").agg(F.count(F.lit(1)).alias("_v"))
    corr = per_key.groupBy("dataset").agg(
        F.sum("_v").alias("_distinct"), F.count_if(F.col("_v") > 1).alias("corrected")
    )
    cls = classify_current(points)
    inv = cls.groupBy("dataset").agg(
        F.count_if(F.col("reason").isNotNull()).alias("invalid"),
        F.max("dimension").alias("dimension"),
    )
    return (
        raw.join(corr, "dataset", "left")
        .join(inv, "dataset", "left")
        .select(
            "dataset", "rows", "keys",
            (F.col("rows") - F.col("_distinct")).alias("copies"),
            F.coalesce("corrected", F.lit(0)).cast("bigint").alias("corrected"),
            F.col("late").cast("bigint").alias("late"),
            F.coalesce("invalid", F.lit(0)).cast("bigint").alias("invalid"),
            F.col("dimension").cast("int").alias("dimension"),
        )
    )


def normalized_features(col: str = "features"):
    """Features with -0.0 written as 0.0, so that equal vectors compare and group as equal."""
    return no_negative_zero(F.col(col))
