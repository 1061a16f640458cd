"""Diagnostics over scores and neighbour graphs: explanations, coverage and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lofkit.functions.numeric import inf
from lofkit.operators import scoring as S
from lofkit.operators.ordering import score_order, with_positions


def explain_points(edges: DataFrame, watch: DataFrame, k: int, keys=()) -> DataFrame:
    """For each watched id (``watch`` has ``keys + [id]``) and each entry of rank <= k:
    ``neighbor_id, distance, neighbor_k_distance, reach_distance, neighbor_lrd`` and the
    point's own ``k_distance, lrd, lof`` (null where undefined).

    All values come from the whole graph; only the result is restricted to watched ids,
    since a score depends on points up to three hops away.
    """
    keys = list(keys)
    st = S.lof_stages(edges, k, keys)
    kd, lrd = st["k_distance"], st["lrd"]
    entries = S.within_k(edges, k).join(watch.select(*keys, "id").distinct(), [*keys, "id"],
                                        "left_semi")
    nkd = kd.select(*keys, F.col("id").alias("neighbor_id"),
                    F.col("k_distance").alias("neighbor_k_distance"))
    nlrd = lrd.select(*keys, F.col("id").alias("neighbor_id"),
                      F.col("lrd").alias("neighbor_lrd"))
    reach = st["reach"].select(*keys, "id", "rank", "reach_distance")
    return (
        entries.join(nkd, [*keys, "neighbor_id"], "left")
        .join(reach, [*keys, "id", "rank"], "left")
        .join(nlrd, [*keys, "neighbor_id"], "left")
        .join(kd, [*keys, "id"], "left")
        .join(lrd.select(*keys, "id", "lrd"), [*keys, "id"], "left")
        .join(st["lof"].select(*keys, "id", "lof"), [*keys, "id"], "left")
        .select(*keys, "id", "rank", "neighbor_id", "distance", "neighbor_k_distance",
                "reach_distance", "neighbor_lrd", "k_distance", "lrd", "lof")
    )


def score_summary(scores: DataFrame, keys=("dataset",)) -> DataFrame:
    """Per key: scored, nan_count, inf_count, min/max/lower-median of finite scores and the
    number of finite scores above 1.5.

    The median is exact: finite scores are numbered in order across the cluster and the
    row at position (n + 1) / 2 (rounded down) is picked, so no group is gathered in one task.
    """
    keys = list(keys)
    x = F.col("lof")
    finite = ~F.isnan(x) & (F.abs(x) != inf())
    fx = F.when(finite, x)
    stats = scores.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.isnan(x)).alias("nan_count"),
        F.count_if(x == inf()).alias("inf_count"),
        F.min(fx).alias("min_lof"),
        F.max(fx).alias("max_lof"),
        F.count_if(finite).alias("_n"),
        F.count_if(finite & (x > 1.5)).alias("above_1_5"),
    )
    numbered = with_positions(scores.where(finite), score_order(), keys)
    med = numbered.join(stats.select(*keys, "_n"), keys).where(
        F.col("pos") == F.floor((F.col("_n") + 1) / 2)
    ).select(*keys, F.col("lof").alias("median_lof"))
    return stats.join(med, keys, "left").select(
        *keys, "scored", "nan_count", "inf_count", "min_lof", "max_lof", "median_lof",
        "above_1_5",
    )


def score_band(x) -> F.Column:
    """'le_1', '1_to_1_5', '1_5_to_2', 'gt_2', 'inf' or 'nan'."""
    return (
        F.when(F.isnan(x), F.lit("nan"))
        .when(x == inf(), F.lit("inf"))
        .when(x <= 1.0, F.lit("le_1"))
        .when(x <= 1.5, F.lit("1_to_1_5"))
        .when(x <= 2.0, F.lit("1_5_to_2"))
        .otherwise(F.lit("gt_2"))
    )
