"""Scoring keyed device readings: one point set per dataset of current valid points.

``points`` rows are merged into one current version per key (see
:mod:`lofkit.sources.points`); each dataset's current valid points form a point set whose
ids are the ``point_id`` values. Searches and scores never mix datasets.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lofkit.functions.numeric import inf
from lofkit.operators import scoring as S
from lofkit.operators.knn import (
    BUCKET,
    approx_knn,
    candidate_pairs,
    exact_knn,
    fitted_approx_knn,
    neighbor_widths,
)
from lofkit.operators.dedup import distinct_neighbor_lof
from lofkit.operators.lsh import DEFAULT_SEED, lsh_index
from lofkit.operators.novelty import fit_reference, score_queries
from lofkit.operators.ordering import running_totals, score_order, top_n, with_positions
from lofkit.operators.reports import explain_points as explain_graph
from lofkit.operators.reports import score_band, score_summary
from lofkit.session import materialize, output_root
from lofkit.sources import points as P
from lofkit.sources.neighbor_lists import LIST_COLS, distinct_lists, list_edges
from lofkit.sources.tables import read_table
from lofkit.sources.text_output import score_lines, write_grouped_text
from lofkit.plans import sql_parts as Q

DEFAULT_KS = (5, 10, 20)
SCOPE = ["dataset"]


def raw_points(spark, tables_dir):
    return read_table(spark, tables_dir, "points")


def current_sets(spark, tables_dir) -> DataFrame:
    """Current valid points as ``dataset, id, features``, materialised once."""
    return materialize(P.point_sets(P.points_current(raw_points(spark, tables_dir))))


def points_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.points_current(raw_points(spark, tables_dir))


def points_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.points_quarantine(raw_points(spark, tables_dir))


def points_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.quality_report(raw_points(spark, tables_dir))


def _as_points(df: DataFrame, *cols) -> DataFrame:
    return df.select("dataset", F.col("id").alias("point_id"), *cols)


def with_widths(pts: DataFrame, width: float | None, k: int = 10) -> DataFrame:
    """Adds the hash ``width``: the given one, or one fitted to each set's neighbour distances."""
    if width is not None:
        return pts.withColumn("width", F.lit(float(width)))
    return pts.join(neighbor_widths(pts, k, SCOPE), SCOPE)


def exact_knn_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    e = exact_knn(current_sets(spark, tables_dir), k, SCOPE)
    return _as_points(e, "rank", "neighbor_id", "distance")


def approx_knn_job(spark: SparkSession, tables_dir: str, k: int = 10,
                   width: float | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    e = fitted_approx_knn(current_sets(spark, tables_dir), k, width, seed, SCOPE)
    return _as_points(e, "rank", "neighbor_id", "distance")


def lsh_index_job(spark: SparkSession, tables_dir: str, width: float | None = None,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    pts = with_widths(current_sets(spark, tables_dir), width)
    idx = lsh_index(pts, None, seed, width_col="width", keep_features=False, with_signature=True)
    return idx.select("dataset", F.col("id").alias("point_id"), "table_id", "signature",
                      "key1", "key2")


def lsh_candidates(spark: SparkSession, tables_dir: str, width: float | None = None,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    pts = with_widths(current_sets(spark, tables_dir), width)
    pairs = candidate_pairs(pts, None, seed, SCOPE, width_col="width")
    return pairs.select("dataset", F.col("id").alias("point_id"), "neighbor_id", "distance")


def set_scores(pts: DataFrame, ks, exact: bool = True, width=None, seed=DEFAULT_SEED):
    """``dataset, k, id, lof`` for every k from one search at the largest k."""
    ks = S.normalize_ks(ks)
    if exact:
        edges = exact_knn(pts, ks[0], SCOPE)
    else:
        edges = fitted_approx_knn(pts, ks[0], width, seed, SCOPE)
    edges = materialize(edges)
    return S.lof_sweep_shared(edges, ks, SCOPE).select(
        "dataset", F.col("k").cast("int").alias("k"), "id", "lof")


def points_lof_by_dataset(spark: SparkSession, tables_dir: str, ks=DEFAULT_KS) -> DataFrame:
    s = set_scores(current_sets(spark, tables_dir), ks)
    return s.select("dataset", "k", F.col("id").alias("point_id"), "lof")


def points_lof_lsh_by_dataset(spark: SparkSession, tables_dir: str, ks=DEFAULT_KS,
                              width: float | None = None, seed: int = DEFAULT_SEED):
    s = set_scores(current_sets(spark, tables_dir), ks, exact=False, width=width, seed=seed)
    return s.select("dataset", "k", F.col("id").alias("point_id"), "lof")


def points_lof_distinct(spark: SparkSession, tables_dir: str, ks=DEFAULT_KS) -> DataFrame:
    """Scores that count distinct neighbouring vectors, so that many identical readings don't make
    densities infinite."""
    s = distinct_neighbor_lof(current_sets(spark, tables_dir), ks, SCOPE)
    return s.select("dataset", "k", F.col("id").alias("point_id"), "lof")


def scaled_sets(pts: DataFrame, scaling: str = "zscore") -> DataFrame:
    """``pts`` with each feature scaled over its dataset; a feature with one value becomes 0.

    ``zscore`` subtracts the mean and divides by the standard deviation; ``minmax`` maps to 0..1.
    """
    x = F.col("x")
    deviation = F.stddev_pop(x)
    tiny = F.stddev_pop(x * 1e200) / 1e200  # where the squares of the differences come out as 0
    center, spread = {"zscore": (F.avg(x), F.when(deviation > 0, deviation).when(tiny > 0, tiny)),
                      "minmax": (F.min(x), F.max(x) - F.min(x))}[scaling]
    by_feature = pts.select("dataset", F.posexplode("features").alias("j", "x")).groupBy("dataset", "j").agg(
        center.alias("center"), F.when(F.max(x) > F.min(x), spread).alias("spread"))
    scales = by_feature.groupBy("dataset").agg(
        F.array_sort(F.collect_list(F.struct("j", "center", "spread"))).alias("_scales"))
    scaled = F.zip_with("features", "_scales", lambda v, s: F.coalesce(
        (v - s["center"]) / s["spread"], F.lit(0.0)))
    return pts.join(scales, "dataset").withColumn("features", scaled).drop("_scales")


def scaled_feature_lof(spark: SparkSession, tables_dir: str, ks=DEFAULT_KS,
                       scaling: str = "zscore") -> DataFrame:
    """Exact scores after scaling, so that columns with large ranges don't drown the others."""
    pts = materialize(scaled_sets(current_sets(spark, tables_dir), scaling))
    return set_scores(pts, ks).select("dataset", "k", F.col("id").alias("point_id"), "lof")


def lof_max_over_k(spark: SparkSession, tables_dir: str, ks=DEFAULT_KS) -> DataFrame:
    """Each point's highest score over several neighbourhood sizes, NaN aside, and the smallest k with it."""
    scores = set_scores(current_sets(spark, tables_dir), ks).where(~F.isnan("lof"))
    best = scores.groupBy("dataset", "id").agg(
        F.max(F.struct("lof", (-F.col("k")).alias("k"))).alias("best"),
        F.count(F.lit(1)).cast("int").alias("ks_scored"))
    return best.select("dataset", F.col("id").alias("point_id"), F.col("best.lof").alias("max_lof"),
                       (-F.col("best.k")).alias("k_at_max"), "ks_scored")


def scores_at(spark, tables_dir, k: int) -> DataFrame:
    """``dataset, id, lof`` with exact neighbours at one k."""
    return materialize(set_scores(current_sets(spark, tables_dir), [k]).drop("k"))


def lof_top_outliers_per_dataset(spark: SparkSession, tables_dir: str, k: int = 10,
                                 n: int = 10) -> DataFrame:
    s = scores_at(spark, tables_dir, k).where(~F.isnan("lof"))
    top = top_n(s, n, [F.col("lof").desc(), F.col("id").asc()], SCOPE)
    return top.select("dataset", "rank", F.col("id").alias("point_id"), "lof")


def lof_dataset_summary(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return score_summary(scores_at(spark, tables_dir, k), SCOPE)


def lof_score_bands(spark: SparkSession, tables_dir: str, ks=DEFAULT_KS) -> DataFrame:
    s = set_scores(current_sets(spark, tables_dir), ks)
    return s.groupBy("dataset", "k", score_band(F.col("lof")).alias("band")).agg(
        F.count(F.lit(1)).alias("points"))


def outlier_status_by_k(spark: SparkSession, tables_dir: str, ks=DEFAULT_KS,
                        threshold: float = 1.5) -> DataFrame:
    s = set_scores(current_sets(spark, tables_dir), ks)
    x = F.col("lof")
    flag = F.isnan(x) | (x == inf()) | (x > threshold)
    g = s.groupBy("dataset", "id").agg(
        F.sort_array(F.collect_list(F.when(flag, F.col("k")))).alias("flagged_ks"),
        F.sort_array(F.collect_list(F.when(~flag, F.col("k")))).alias("clear_ks"),
    )
    return g.where((F.size("flagged_ks") > 0) & (F.size("clear_ks") > 0)).select(
        "dataset", F.col("id").alias("point_id"), "flagged_ks", "clear_ks")


def tag_auc(scores: DataFrame, keys) -> DataFrame:
    """Per key: positives, negatives and the AUC of ``lof`` for ``tag`` 1 against 0.

    Ties count one half and NaN ranks highest. Points are grouped by distinct score and the
    negatives below each score come from a distributed running total.
    """
    keys = list(keys)
    x = F.col("lof")
    skey = F.when(F.isnan(x), inf()).otherwise(x)
    nan_rank = F.isnan(x).cast("int")
    by_score = scores.groupBy(*keys, skey.alias("_s"), nan_rank.alias("_nan")).agg(
        F.count_if(F.col("tag") == 1).alias("_p"), F.count_if(F.col("tag") == 0).alias("_n"))
    cum = running_totals(by_score, [F.col("_s").asc(), F.col("_nan").asc()], ["_n"], keys)
    part = F.col("_p") * (F.col("cum__n") - F.col("_n") + F.col("_n") * 0.5)
    agg = cum.groupBy(*keys).agg(
        F.sum("_p").alias("positives"), F.sum("_n").alias("negatives"), F.sum(part).alias("_u"))
    return agg.where((F.col("positives") > 0) & (F.col("negatives") > 0)).select(
        *keys, F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        (F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("auc"))


def lof_tag_auc(spark: SparkSession, tables_dir: str, ks=DEFAULT_KS) -> DataFrame:
    cur = materialize(P.points_current(raw_points(spark, tables_dir)))
    s = set_scores(P.point_sets(cur), ks)
    tags = cur.where(F.col("tag").isNotNull()).select(F.col("point_id").alias("id"), "tag")
    return tag_auc(s.join(tags, "id"), ["dataset", "k"])


def duplicate_vector_groups(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    pts = P.point_sets(P.points_current(raw_points(spark, tables_dir)))
    g = pts.groupBy("dataset", P.normalized_features("features").alias("features")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("min_point_id"))
    return g.where(F.col("copies") >= 2).withColumn("nan_at_k10", F.col("copies") > k)


def approx_distinct_vectors(spark: SparkSession, tables_dir: str,
                            exact_below: int = 1000) -> DataFrame:
    pts = P.point_sets(P.points_current(raw_points(spark, tables_dir)))
    h = F.xxhash64(P.normalized_features("features"))
    approx = pts.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("points"),
        F.approx_count_distinct(h, 0.01).alias("_approx"))
    small = approx.where(F.col("points") <= exact_below).select("dataset")
    exact = pts.join(small, "dataset", "left_semi").groupBy("dataset").agg(
        F.countDistinct(P.normalized_features("features")).alias("_exact"))
    return approx.join(exact, "dataset", "left").select(
        "dataset", "points",
        F.coalesce("_exact", "_approx").cast("bigint").alias("distinct_estimate"))


def approx_lof_quantiles(spark: SparkSession, tables_dir: str, k: int = 10,
                         probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    s = scores_at(spark, tables_dir, k)
    x = F.col("lof")
    finite = s.where(~F.isnan(x) & (F.abs(x) != inf()))
    q = finite.groupBy("dataset").agg(
        F.percentile_approx("lof", list(probabilities), 10000).alias("_v"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return q.select("dataset", F.posexplode(F.arrays_zip(probs.alias("q"), F.col("_v"))
                                            ).alias("_i", "_z")).select(
        "dataset", F.col("_z.q").alias("q"), F.col("_z._v").alias("value"))


def watch_list_scores(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    watch = read_table(spark, tables_dir, "watch_ids")
    w = Window.partitionBy("point_id").orderBy(F.col("added_at").desc())
    typed = watch.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1).groupBy(
        "point_id").agg(F.min("dataset").alias("typed_dataset"))
    raw = raw_points(spark, tables_dir)
    known = raw.select("point_id").distinct().withColumn("_known", F.lit(True))
    cur = P.points_current(raw).select("point_id", "dataset")
    scores = scores_at(spark, tables_dir, k).select(F.col("id").alias("point_id"), "lof")
    j = (typed.join(known, "point_id", "left").join(cur, "point_id", "left")
         .join(scores, "point_id", "left"))
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown"))
        .when(F.col("dataset").isNull(), F.lit("invalid"))
        .when(F.col("lof").isNull(), F.lit("unscored"))
        .when(F.col("typed_dataset").isNotNull() & (F.col("typed_dataset") != F.col("dataset")),
              F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return j.select("point_id", "typed_dataset", "dataset", "lof", status.alias("status"))


def default_cutoff(points: DataFrame, share: float = 0.8):
    """``share`` of the way through the load times, as a timestamp column literal: it parts older
    rows from newer ones. An empty table has no load times; then the cutoff is null."""
    r = points.agg(F.min("loaded_at").alias("a"), F.max("loaded_at").alias("b")).first()
    if r.a is None:
        return F.lit(None).cast(points.schema["loaded_at"].dataType)
    t = r.a + (r.b - r.a) * share
    return F.lit(t.isoformat(sep=" ")).cast(points.schema["loaded_at"].dataType)


def novelty(points: DataFrame, cutoff, k: int = 10) -> DataFrame:
    """``dataset, id, lof`` of current points loaded at or after ``cutoff``, scored against
    the current points built from rows loaded before it."""
    ref = P.point_sets(P.points_current(points.where(F.col("loaded_at") < cutoff)))
    model = fit_reference(ref, k, SCOPE)
    cur = P.points_current(points).where(F.col("loaded_at") >= cutoff)
    return score_queries(model, P.point_sets(cur))


def novelty_scores(spark: SparkSession, tables_dir: str, cutoff=None, k: int = 10):
    pts = raw_points(spark, tables_dir)
    cutoff = cutoff if cutoff is not None else default_cutoff(pts)
    return novelty(pts, cutoff, k).select("dataset", F.col("id").alias("point_id"), "lof")


def list_recall_against_exact(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    sets = current_sets(spark, tables_dir)
    truth = exact_knn(sets, k, SCOPE)
    lists = list_edges(distinct_lists(read_table(spark, tables_dir, "neighbor_lists")))
    lists = lists.where(F.col("rank") <= k).drop("dataset")
    has_list = lists.select("id").distinct()
    t = truth.join(has_list, "id", "left_semi")
    found = lists.join(t.select("id", "neighbor_id"), ["id", "neighbor_id"], "left_semi") \
        .join(t.select("id", "dataset").distinct(), "id")
    per_t = t.groupBy("dataset").agg(F.countDistinct("id").alias("points_with_lists"),
                                     F.count(F.lit(1)).alias("truth_pairs"))
    per_f = found.groupBy("dataset").agg(F.count(F.lit(1)).alias("found"))
    return per_t.join(per_f, "dataset", "left").select(
        "dataset", "points_with_lists", "truth_pairs",
        F.coalesce("found", F.lit(0)).cast("bigint").alias("found"),
        (F.coalesce("found", F.lit(0)) / F.col("truth_pairs")).alias("recall"))


def neighbor_list_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "neighbor_lists").select(*LIST_COLS)
    rows = raw.groupBy("dataset").agg(F.count(F.lit(1)).alias("_rows"))
    d = materialize(raw.distinct())
    dist = F.transform("neighbors", lambda e: e["distance"])
    unsorted = F.exists(F.sequence(F.lit(2), F.greatest(F.size("neighbors"), F.lit(2))),
                        lambda i: F.element_at(dist, i) < F.element_at(dist, i - 1))
    per = d.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("lists"),
        F.count_if(F.size("neighbors") < F.col("search_k")).alias("short"),
        F.count_if(F.size("neighbors") == 0).alias("empty"),
        F.sum(F.size(F.filter("neighbors", lambda e: e["neighbor_id"] == F.col("point_id"))))
        .alias("self_refs"),
        F.count_if((F.size("neighbors") >= 2) & unsorted).alias("unsorted"),
    )
    ids = read_table(spark, tables_dir, "points").select(
        F.col("point_id").alias("neighbor_id")).distinct()
    entries = d.select("dataset", F.explode("neighbors").alias("_e")).select(
        "dataset", F.col("_e.neighbor_id").alias("neighbor_id"))
    dangling = entries.join(ids, "neighbor_id", "left_anti").groupBy("dataset").agg(
        F.count(F.lit(1)).alias("dangling"))
    return per.join(rows, "dataset").join(dangling, "dataset", "left").select(
        "dataset", "lists", (F.col("_rows") - F.col("lists")).alias("repeated_rows"),
        F.col("short").cast("bigint").alias("short"), F.col("empty").cast("bigint").alias("empty"),
        F.col("self_refs").cast("bigint").alias("self_refs"),
        F.col("unsorted").cast("bigint").alias("unsorted"),
        F.coalesce("dangling", F.lit(0)).cast("bigint").alias("dangling"))


def neighborhood_coverage(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    sets = current_sets(spark, tables_dir).select("dataset", "id")
    lists = distinct_lists(read_table(spark, tables_dir, "neighbor_lists"))
    edges = materialize(list_edges(lists).drop("dataset"))
    scored = S.lof(edges, k).select("id", F.lit(True).alias("_scored"))
    sizes = lists.select(F.col("point_id").alias("id"), F.size("neighbors").alias("_len"))
    j = sets.join(sizes, "id", "left").join(scored, "id", "left")
    return j.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("_len") > 0).alias("with_list"),
        F.count_if(F.col("_len") >= k).alias("with_k"),
        F.count_if(F.col("_scored")).alias("scored"),
        F.min("_len").cast("int").alias("min_list"),
        F.max("_len").cast("int").alias("max_list"),
    )


def explain_points(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    watch = read_table(spark, tables_dir, "watch_ids").select(F.col("point_id").alias("id"))
    edges = materialize(list_edges(distinct_lists(
        read_table(spark, tables_dir, "neighbor_lists"))).drop("dataset"))
    e = explain_graph(edges, watch, k)
    return e.withColumnRenamed("id", "point_id")


def points_lof_sweep_export(spark: SparkSession, tables_dir: str, ks=DEFAULT_KS,
                            out_root: str | None = None) -> DataFrame:
    """Writes one sorted ``(point_id,lof)`` text output per dataset and k."""
    scores = materialize(set_scores(current_sets(spark, tables_dir), ks))
    root = out_root or os.path.join(output_root(spark), f"points-sweep-{uuid.uuid4().hex}")
    write_grouped_text(scores, root, ["dataset", "k"])
    lines = with_positions(scores, score_order(), ["dataset", "k"])
    return lines.select("dataset", "k", "pos", score_lines("id", "lof").alias("line"))


def diameters(pts: DataFrame) -> DataFrame:
    """An upper bound of each set's diameter: the length of its bounding box diagonal."""
    d = pts.select("dataset", F.posexplode("features").alias("_j", "_x")).groupBy(
        "dataset", "_j").agg((F.max("_x") - F.min("_x")).alias("_r"))
    return d.groupBy("dataset").agg(F.sqrt(F.sum(F.col("_r") * F.col("_r"))).alias("diameter"))


def lsh_bucket_profile(spark: SparkSession, tables_dir: str, relative_width: float = 0.25,
                       seed: int = DEFAULT_SEED, oversized: int = 1024) -> DataFrame:
    """Bucket sizes per dataset and table at ``relative_width`` times each set's diameter."""
    pts = current_sets(spark, tables_dir)
    w = diameters(pts).select("dataset", (F.greatest(F.col("diameter"), F.lit(1e-12))
                                          * relative_width).alias("_w"))
    idx = lsh_index(pts.join(w, "dataset"), width_col="_w", seed=seed, keep_features=False)
    b = idx.groupBy("dataset", *BUCKET).agg(F.count(F.lit(1)).alias("size"))
    return b.groupBy("dataset", "table_id").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.count_if(F.col("size") == 1).alias("singletons"),
        F.max("size").alias("max_size"),
        F.avg("size").alias("mean_size"),
        F.sum(F.col("size") * F.col("size")).alias("candidate_pairs_bound"),
        F.sum(F.when(F.col("size") > oversized, F.col("size")).otherwise(0)).alias(
            "points_in_oversized"),
    )


def bucket_width_search(spark: SparkSession, tables_dir: str, k: int = 10,
                        target: float = 0.99, seed: int = DEFAULT_SEED,
                        first: float = 1 / 64, factor: float = 4.0) -> DataFrame:
    """Per dataset, the smallest tried width (a multiple of its diameter) at which at least
    ``target`` of its points get a full list of k hash candidates.

    The width starts at ``first`` diameters and grows by ``factor`` until the target is met, which
    is certain once one bucket holds the whole set. Sets of at most k points, which can have no full
    list, are tried once and get no choice.
    """
    pts = current_sets(spark, tables_dir)
    sizes = pts.groupBy("dataset").agg(F.count(F.lit(1)).alias("_n"))
    remaining = materialize(diameters(pts).join(sizes, "dataset"))
    out, step = None, first
    while remaining.limit(1).count():
        w = remaining.select("dataset", "diameter", "_n",
                             (F.greatest("diameter", F.lit(1e-12)) * step).alias("width"))
        edges = approx_knn(pts.join(w.select("dataset", "width"), "dataset"), k, None, seed,
                           ["dataset", "width"], width_col="width")
        full = edges.where(F.col("rank") == k).groupBy("dataset").agg(
            F.count(F.lit(1)).alias("_full"))
        res = materialize(w.join(full, "dataset", "left").withColumn(
            "full_list_share", F.coalesce("_full", F.lit(0)) / F.col("_n")))
        tried = res.select("dataset", F.lit(step).alias("relative_width"), "width",
                           "full_list_share", (F.col("full_list_share") >= target).alias("chosen"))
        out = tried if out is None else out.unionByName(tried)
        remaining = res.where((F.col("full_list_share") < target) & (F.col("_n") > k)).select(
            "dataset", "diameter", "_n")
        step *= factor
    if out is None:
        return spark.createDataFrame([], "dataset string, relative_width double, width double, "
                                         "full_list_share double, chosen boolean")
    return out


def exact_vs_lsh_score_gap(spark: SparkSession, tables_dir: str, k: int = 10,
                           relative_width: float = 1.0, seed: int = DEFAULT_SEED,
                           threshold: float = 1.5) -> DataFrame:
    """Per dataset: how many exactly scored points the hashed search leaves unscored (and
    how many of those are outliers), and the score differences of the rest."""
    pts = current_sets(spark, tables_dir)
    w = diameters(pts).select("dataset", (F.greatest("diameter", F.lit(1e-12))
                                          * relative_width).alias("width"))
    ex = materialize(exact_knn(pts, k, SCOPE))
    ap = materialize(approx_knn(pts.join(w, "dataset"), k, None, seed, ["dataset", "width"],
                                width_col="width").drop("width"))
    se = S.lof(ex, k, SCOPE).withColumnRenamed("lof", "exact_lof")
    sa = S.lof(ap, k, SCOPE).withColumnRenamed("lof", "lsh_lof")
    kde = S.k_distance(ex, k, SCOPE).withColumnRenamed("k_distance", "_ke")
    kda = S.k_distance(ap, k, SCOPE).withColumnRenamed("k_distance", "_ka")
    j = se.join(sa, ["dataset", "id"], "left").join(kde, ["dataset", "id"], "left") \
        .join(kda, ["dataset", "id"], "left")
    gap = F.abs(F.col("lsh_lof") - F.col("exact_lof"))
    missing = F.col("lsh_lof").isNull()
    return j.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("scored_exact"),
        F.count_if(~missing).alias("scored_lsh"),
        F.count_if(missing).alias("missing"),
        F.count_if(missing & (F.col("exact_lof") > threshold)).alias("missing_outliers"),
        F.avg(gap).alias("mean_abs_gap"),
        F.max(gap).alias("max_abs_gap"),
        F.count_if(F.col("_ka") < F.col("_ke")).alias("kdist_below_exact"),
    )


# Reference SQL (DuckDB) for the jobs above, at their default parameters.
POINTS_CURRENT_SQL = f"""WITH {Q.CURRENT_POINTS}
SELECT * FROM current_points"""

POINTS_QUARANTINE_SQL = f"""WITH {Q.CURRENT_POINTS},
conflicts AS (
  SELECT point_id, any_value(dataset) AS dataset, max(loaded_at) AS loaded_at,
         'conflicting_versions' AS reason
  FROM latest GROUP BY point_id HAVING count(*) > 1
)
SELECT point_id, dataset, loaded_at, reason FROM classified WHERE reason IS NOT NULL
UNION ALL
SELECT point_id, NULL AS dataset, loaded_at, reason FROM conflicts"""

EXACT_KNN_SQL = f"""WITH {Q.CURRENT_POINTS},
{Q.exact_edges("sets", 10, ["dataset"])}
SELECT dataset, id AS point_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM edges"""

APPROX_KNN_SQL = EXACT_KNN_SQL

POINTS_LOF_BY_DATASET_SQL = f"""WITH {Q.CURRENT_POINTS},
{Q.exact_edges("sets", 20, ["dataset"])},
multi AS (SELECT e.*, t.k FROM edges e, (VALUES (5), (10), (20)) t(k) WHERE e.rank <= t.k),
{Q.lof_stages("k", ["dataset", "k"], "multi")}
SELECT dataset, CAST(k AS INTEGER) AS k, id AS point_id, lof FROM lof"""

POINTS_LOF_LSH_BY_DATASET_SQL = POINTS_LOF_BY_DATASET_SQL

_SCORES_AT_10 = f"""{Q.CURRENT_POINTS},
{Q.exact_edges("sets", 10, ["dataset"])},
{Q.lof_stages(10, ["dataset"])}"""

LOF_TOP_OUTLIERS_PER_DATASET_SQL = f"""WITH {_SCORES_AT_10}
SELECT dataset, CAST(rank AS INTEGER) AS rank, point_id, lof FROM (
  SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY lof DESC, id) AS rank,
         id AS point_id, lof
  FROM lof WHERE NOT isnan(lof)) WHERE rank <= 10"""

LOF_DATASET_SUMMARY_SQL = f"""WITH {_SCORES_AT_10},
fin AS (SELECT dataset, lof FROM lof WHERE isfinite(lof)),
med AS (
  SELECT dataset, lof AS median_lof FROM (
    SELECT dataset, lof, row_number() OVER (PARTITION BY dataset ORDER BY lof) AS r,
           count(*) OVER (PARTITION BY dataset) AS n FROM fin)
  WHERE r = (n + 1) // 2
)
SELECT dataset, count(*) AS scored, count(*) FILTER (WHERE isnan(lof)) AS nan_count,
       count(*) FILTER (WHERE lof = 'Infinity'::DOUBLE) AS inf_count,
       min(lof) FILTER (WHERE isfinite(lof)) AS min_lof,
       max(lof) FILTER (WHERE isfinite(lof)) AS max_lof,
       any_value(median_lof) AS median_lof,
       count(*) FILTER (WHERE isfinite(lof) AND lof > 1.5) AS above_1_5
FROM lof LEFT JOIN med USING (dataset) GROUP BY dataset"""

LOF_SCORE_BANDS_SQL = f"""WITH {Q.CURRENT_POINTS},
{Q.exact_edges("sets", 20, ["dataset"])},
multi AS (SELECT e.*, t.k FROM edges e, (VALUES (5), (10), (20)) t(k) WHERE e.rank <= t.k),
{Q.lof_stages("k", ["dataset", "k"], "multi")}
SELECT dataset, CAST(k AS INTEGER) AS k,
       CASE WHEN isnan(lof) THEN 'nan' WHEN lof = 'Infinity'::DOUBLE THEN 'inf'
            WHEN lof <= 1 THEN 'le_1' WHEN lof <= 1.5 THEN '1_to_1_5'
            WHEN lof <= 2 THEN '1_5_to_2' ELSE 'gt_2' END AS band,
       count(*) AS points
FROM lof GROUP BY ALL"""

DUPLICATE_VECTOR_GROUPS_SQL = f"""WITH {Q.CURRENT_POINTS}
SELECT dataset, list_transform(features, lambda x: x + 0.0) AS features, count(*) AS copies,
       min(point_id) AS min_point_id, count(*) > 10 AS nan_at_k10
FROM current_points GROUP BY dataset, list_transform(features, lambda x: x + 0.0)
HAVING count(*) >= 2"""

POINTS_QUALITY_REPORT_SQL = f"""WITH {Q.CURRENT_POINTS},
per_key AS (SELECT dataset, point_id, count(*) AS v FROM (SELECT DISTINCT * FROM points)
            GROUP BY ALL),
conflict AS (SELECT point_id FROM latest GROUP BY point_id HAVING count(*) > 1),
key_ds AS (SELECT point_id, min(dataset) AS dataset FROM latest GROUP BY point_id)
SELECT p.dataset, count(*) AS rows, count(DISTINCT p.point_id) AS keys,
       count(*) - (SELECT sum(v) FROM per_key k WHERE k.dataset = p.dataset) AS copies,
       (SELECT count(*) FROM per_key k WHERE k.dataset = p.dataset AND v > 1) AS corrected,
       count(*) FILTER (WHERE p.loaded_at > p.observed_at + INTERVAL 1 DAY) AS late,
       (SELECT count(*) FROM classified c WHERE c.dataset = p.dataset AND c.reason IS NOT NULL)
         + (SELECT count(*) FROM conflict JOIN key_ds USING (point_id)
            WHERE key_ds.dataset = p.dataset) AS invalid,
       (SELECT CAST(d AS INTEGER) FROM dims WHERE dims.dataset = p.dataset) AS dimension
FROM points p GROUP BY p.dataset"""

NEIGHBORHOOD_COVERAGE_SQL = f"""WITH {Q.CURRENT_POINTS}, {Q.LISTS},
{Q.lof_stages(10)}
SELECT s.dataset, count(*) AS points,
       count(*) FILTER (WHERE len(l.neighbors) > 0) AS with_list,
       count(*) FILTER (WHERE len(l.neighbors) >= 10) AS with_k,
       count(lof.lof) AS scored,
       CAST(min(len(l.neighbors)) AS INTEGER) AS min_list,
       CAST(max(len(l.neighbors)) AS INTEGER) AS max_list
FROM sets s LEFT JOIN lists l ON l.point_id = s.id LEFT JOIN lof ON lof.id = s.id
GROUP BY s.dataset"""

EXPLAIN_POINTS_SQL = f"""WITH {Q.LISTS},
{Q.lof_stages(10)}
SELECT e.id AS point_id, e.rank, e.neighbor_id, e.distance, nk.k_distance AS neighbor_k_distance,
       r.reach_distance, nl.lrd AS neighbor_lrd, ok.k_distance, ol.lrd, lof.lof
FROM edges e
LEFT JOIN kd nk ON nk.id = e.neighbor_id
LEFT JOIN reach r ON r.id = e.id AND r.rank = e.rank
LEFT JOIN lrd nl ON nl.id = e.neighbor_id
LEFT JOIN kd ok ON ok.id = e.id
LEFT JOIN lrd ol ON ol.id = e.id
LEFT JOIN lof ON lof.id = e.id
WHERE e.rank <= 10 AND e.id IN (SELECT point_id FROM watch_ids)"""

WATCH_LIST_SCORES_SQL = f"""WITH {_SCORES_AT_10},
typed AS (
  SELECT point_id, min(dataset) AS typed_dataset FROM (
    SELECT * FROM watch_ids
    QUALIFY rank() OVER (PARTITION BY point_id ORDER BY added_at DESC) = 1)
  GROUP BY point_id
)
SELECT t.point_id, t.typed_dataset, c.dataset, lof.lof,
  CASE WHEN t.point_id NOT IN (SELECT point_id FROM points) THEN 'unknown'
       WHEN c.dataset IS NULL THEN 'invalid'
       WHEN lof.lof IS NULL THEN 'unscored'
       WHEN t.typed_dataset IS NOT NULL AND t.typed_dataset <> c.dataset THEN 'mismatch'
       ELSE 'ok' END AS status
FROM typed t LEFT JOIN current_points c ON c.point_id = t.point_id
LEFT JOIN lof ON lof.id = t.point_id"""

LIST_RECALL_AGAINST_EXACT_SQL = f"""WITH {Q.CURRENT_POINTS},
{Q.exact_edges("sets", 10, ["dataset"])},
truth AS (SELECT * FROM edges),
{Q.LISTS.replace("edges AS", "list_edges AS")},
t AS (SELECT * FROM truth WHERE id IN (SELECT id FROM list_edges)),
found AS (
  SELECT t.dataset, count(*) AS found FROM list_edges l
  JOIN t ON t.id = l.id AND t.neighbor_id = l.neighbor_id
  WHERE l.rank <= 10 GROUP BY t.dataset
)
SELECT t.dataset, count(DISTINCT t.id) AS points_with_lists, count(*) AS truth_pairs,
       coalesce(any_value(f.found), 0) AS found,
       coalesce(any_value(f.found), 0) / count(*) AS recall
FROM t LEFT JOIN found f USING (dataset) GROUP BY t.dataset"""

NEIGHBOR_LIST_QUALITY_SQL = """WITH d AS (SELECT DISTINCT point_id, dataset, search_k, neighbors
                                 FROM neighbor_lists),
raw AS (SELECT dataset, count(*) AS n FROM neighbor_lists GROUP BY dataset),
ids AS (SELECT DISTINCT point_id FROM points),
dangling AS (
  SELECT dataset, count(*) AS dangling FROM (SELECT dataset, unnest(neighbors) AS e FROM d)
  WHERE e.neighbor_id NOT IN (SELECT point_id FROM ids) GROUP BY dataset
),
q AS (
  SELECT dataset, count(*) AS lists,
    count(*) FILTER (WHERE len(neighbors) < search_k) AS short,
    count(*) FILTER (WHERE len(neighbors) = 0) AS empty,
    sum(len(list_filter(neighbors, lambda e: e.neighbor_id = point_id))) AS self_refs,
    count(*) FILTER (WHERE len(neighbors) >= 2 AND list_bool_or(list_transform(
        range(2, len(neighbors) + 1), lambda i: neighbors[i].distance < neighbors[i - 1].distance)))
      AS unsorted
  FROM d GROUP BY dataset
)
SELECT q.dataset, q.lists, raw.n - q.lists AS repeated_rows, q.short, q.empty,
       CAST(q.self_refs AS BIGINT) AS self_refs, q.unsorted,
       coalesce(dangling.dangling, 0) AS dangling
FROM q JOIN raw USING (dataset) LEFT JOIN dangling USING (dataset)"""
