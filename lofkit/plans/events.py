"""Unusual behaviour in the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lofkit.operators.dedup import distinct_neighbor_lof
from lofkit.session import materialize
from lofkit.sources.tables import read_table


def user_day_points(events: DataFrame) -> DataFrame:
    """``id, user_id, day, features``: how many events of each type a user had on a day.

    Repeated rows count once; rows without user, time or type are left out.
    """
    rows = events.distinct().dropna(subset=["user_id", "ts", "event_type"])
    kind = F.concat(F.lit("t"), F.hex(F.encode("event_type", "UTF-8")))  # column names ignore case, types don't
    counts = rows.withColumn("kind", kind).groupBy("user_id", F.to_date("ts").alias("day")).pivot("kind").count()
    features = F.array(*[F.coalesce(F.col(name), F.lit(0)).cast("double") for name in counts.columns[2:]])
    return materialize(counts.select(
        F.monotonically_increasing_id().alias("id"), "user_id", "day", features.alias("features")))


def user_day_outliers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """How unlike the usual patterns each user's mix of events was on each day, as with misuse or a broken client."""
    points = user_day_points(read_table(spark, tables_dir, "events"))
    scores = distinct_neighbor_lof(points.select(F.lit(0).alias("all"), "id", "features"), [k], ["all"])
    return points.join(scores, "id").select("user_id", "day", "lof")
