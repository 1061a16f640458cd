"""Sorting, numbering and top-n without funnelling rows through one task.

A window ``row_number() over (order by ...)`` without a partition moves every row into one
task. Here the rows are range-partitioned by the sort order instead; each task's row count is
gathered into a small table, its running total gives each task's starting position, and a
row's position is that start plus its place inside its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lofkit.session import materialize

_SHIFT = 1 << 33


def score_order(col: str = "lof", tie: str = "id"):
    """Ascending score then id; Spark orders Infinity after finite values and NaN last."""
    return [F.col(col).asc(), F.col(tie).asc()]


def with_positions(df: DataFrame, order, group_cols=(), name: str = "pos") -> DataFrame:
    """Adds ``name`` = 1, 2, ... in ``order`` within each group (bigint).

    Rows are sorted once across the cluster; a group spanning several tasks is numbered
    through per-task counts, so no task receives a whole group.
    """
    group_cols = list(group_cols)
    gcols = [F.col(c).asc_nulls_first() for c in group_cols]
    sorted_df = df.orderBy(*gcols, *order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sorted_df = materialize(sorted_df)
    counts = sorted_df.groupBy(*group_cols, "_pid").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0")
    )
    w = Window.partitionBy(*group_cols).orderBy("_pid") if group_cols else Window.orderBy("_pid")
    starts = counts.withColumn(
        "_start", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1))
    ).select(*group_cols, "_pid", "_m0", F.coalesce("_start", F.lit(0)).alias("_start"))
    out = sorted_df.join(starts, [*group_cols, "_pid"])
    pos = F.col("_start") + (F.col("_mid") - F.col("_m0")) + 1
    return out.withColumn(name, pos.cast("bigint")).drop("_pid", "_mid", "_m0", "_start")


def top_n(df: DataFrame, n: int, order, group_cols=(), name: str = "rank") -> DataFrame:
    """The first n rows of each group in ``order``, numbered 1..n as int.

    Spark limits each group to n rows before the shuffle (window group limit), so only
    n rows per group and task cross the network.
    """
    if n is None or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")
    group_cols = list(group_cols)
    if not group_cols:
        top = df.orderBy(*order).limit(n)
        w = Window.orderBy(*order)
        return top.withColumn(name, F.row_number().over(w).cast("int"))
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n).withColumn(
        name, F.col(name).cast("int")
    )


def running_totals(df: DataFrame, order, value_cols, group_cols=(), prefix: str = "cum_"):
    """Adds inclusive running sums of ``value_cols`` in ``order`` within each group.

    Computed like :func:`with_positions`: a global sort, per-task totals turned into task
    offsets on a small table, and a running sum inside each task's slice of a group.
    """
    group_cols = list(group_cols)
    gcols = [F.col(c).asc_nulls_first() for c in group_cols]
    sorted_df = materialize(df.orderBy(*gcols, *order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")))
    sums = sorted_df.groupBy(*group_cols, "_pid").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    w = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*group_cols, "_pid", *[
        F.coalesce(F.sum(f"_t_{c}").over(w), F.lit(0)).alias(f"_o_{c}") for c in value_cols])
    inner = Window.partitionBy(*group_cols, "_pid").orderBy("_mid").rowsBetween(
        Window.unboundedPreceding, 0)
    out = sorted_df.join(starts, [*group_cols, "_pid"])
    for c in value_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_o_{c}") + F.sum(c).over(inner))
    return out.drop("_pid", "_mid", *[f"_o_{c}" for c in value_cols])
