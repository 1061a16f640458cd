"""Novelty scoring: new points scored against a fitted reference set without refitting it.

The reference's k-distances and densities are computed once from the reference alone. A
new point q gets N(q), its k nearest reference points (never its own key), then
``reach(q, o) = max(kdist(o), d(q, o))``, its density and its LOF against the reference
densities.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lofkit.functions.numeric import ieee_divide
from lofkit.operators import scoring as S
from lofkit.operators.knn import exact_knn, knn_against_reference
from lofkit.session import materialize


@dataclass
class ReferenceModel:
    """A fitted reference: its points, k-distances and densities per point set."""

    points: DataFrame
    k_distance: DataFrame
    lrd: DataFrame
    k: int
    scope: list


def fit_reference(reference: DataFrame, k: int, scope=("dataset",)) -> ReferenceModel:
    """Fits on ``scope + [id, features]``; point sets of at most k points are left out."""
    scope = list(scope)
    sizes = reference.groupBy(*scope).agg(F.count(F.lit(1)).alias("_n"))
    ref = materialize(reference.join(sizes.where(F.col("_n") > k).select(*scope), scope,
                                     "left_semi"))
    st = S.lof_stages(materialize(exact_knn(ref, k, scope)), k, scope)
    return ReferenceModel(ref, materialize(st["k_distance"]), materialize(st["lrd"]), k, scope)


def score_queries(model: ReferenceModel, queries: DataFrame, own_col: str | None = None):
    """``scope + [id, lof]`` for query points ``scope + [id, features]``.

    The search skips a reference point whose id equals the query id; with ``own_col`` it
    instead skips the reference point named in that column (for queries keyed otherwise).
    """
    scope, k = model.scope, model.k
    dims = model.points.groupBy(*scope).agg(F.first(F.size("features")).alias("_d"))
    q = queries.join(dims, scope).where(F.size("features") == F.col("_d"))
    if own_col is None:
        edges = knn_against_reference(q.select(*scope, "id", "features"), model.points, k, scope)
    else:
        own = q.select(*scope, F.col("id").alias("_q"), own_col)
        e = knn_against_reference(q.select(*scope, "id", "features"), model.points, k + 1, scope)
        e = e.join(own, [*scope]).where(
            (F.col("id") == F.col("_q")) & (F.col("neighbor_id") != F.col(own_col)))
        w = Window.partitionBy(*scope, "id").orderBy("rank")
        edges = e.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
            *scope, "id", "rank", "neighbor_id", "distance")
    kd = model.k_distance.select(*scope, F.col("id").alias("neighbor_id"),
                                 F.col("k_distance").alias("_nkd"))
    lrd = model.lrd.select(*scope, F.col("id").alias("neighbor_id"), F.col("lrd").alias("_nl"))
    j = edges.join(kd, [*scope, "neighbor_id"]).join(lrd, [*scope, "neighbor_id"])
    g = j.groupBy(*scope, "id").agg(
        F.count(F.lit(1)).alias("_c"), F.sum(F.greatest("distance", "_nkd")).alias("_s"),
        F.collect_list("_nl").alias("_l"))
    g = g.withColumn("_own", S.density(F.col("_c"), F.col("_s")))
    ratios = F.transform("_l", lambda v: ieee_divide(v, F.col("_own")))
    mean = F.aggregate(ratios, F.lit(0.0), lambda a, v: a + v) / F.size(ratios)
    return g.select(*scope, "id", mean.alias("lof"))
