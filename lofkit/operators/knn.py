"""Nearest-neighbour graphs: exact search, hashed (LSH) search and list completion.

All searches return **edges** ``scope + [id, rank, neighbor_id, distance]``: each point's
neighbours within its point set (the ``scope`` columns), nearest first, ties to the lower
neighbour id, rank counted from 1. A point is never its own neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lofkit.operators.lsh import (
    DEFAULT_SEED,
    NUM_TABLES,
    SIGNATURE_LENGTH,
    explode_tables,
    hash_points,
)
from lofkit.operators.pivots import PIVOTS_FROM, near_candidates, near_edges, near_reference
from lofkit.operators.tiles import BLOCK_ROWS, pairs_in_tiles, rank_candidates
from lofkit.session import materialize

BUCKET = ["table_id", "key1", "key2"]


def exact_knn(points: DataFrame, k: int, scope=(), tile_rows: int = BLOCK_ROWS,
              pivots_from: int = PIVOTS_FROM) -> DataFrame:
    """Each point's k exact nearest other points of its point set (fewer if the set is small).

    Sets of fewer than ``pivots_from`` points are compared pair by pair, in tiles of at most
    ``2 * tile_rows`` points. Larger ones are cut into cells around pivots, and a point is only
    compared with cells that can hold a closer one; see :mod:`lofkit.operators.pivots`.
    """
    _check_k(k)
    if not scope:
        return exact_knn(points.withColumn("_set", F.lit(0)), k, ["_set"], tile_rows, pivots_from).drop("_set")
    scope = list(scope)
    return near_edges(points.select(*scope, "id", "features"), k, scope, tile_rows, pivots_from=pivots_from)


def hashed_buckets(index: DataFrame, scope=(), min_size: int = 2) -> DataFrame:
    """Buckets with at least ``min_size`` members, one table kept per identical member set.

    When several tables put exactly the same points together (common with wide buckets), only
    one of those buckets is searched, which gives the same candidates for less work. Member
    sets are compared by size and two order-independent hashes of the member ids.
    """
    scope = list(scope)
    stats = index.groupBy(*scope, *BUCKET).agg(
        F.count(F.lit(1)).alias("size"),
        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("_f1"),
        F.bit_xor(F.xxhash64("id", F.lit(2))).alias("_f2"),
    ).where(F.col("size") >= min_size)
    keep = stats.groupBy(*scope, "size", "_f1", "_f2").agg(
        F.min(F.struct(*BUCKET)).alias("_b")
    )
    return keep.select(*scope, *[F.col(f"_b.{c}").alias(c) for c in BUCKET], "size")


DENSE_SHARE = 0.25
#: Comparing two points' buckets costs about this share of moving a pair through a join.
PAIRED_SHARE = 1 / 256


def search_plan(index: DataFrame, scope=(), dense_share: float = DENSE_SHARE) -> DataFrame:
    """Per point set: ``n``, the pair work of its distinct buckets (sum of squared sizes) and
    ``dense``, true when that work is at least ``dense_share`` of all n * n pairs, and
    ``one_bucket``, true when some bucket holds the whole set.

    A dense set is searched once as a whole with a shared-bucket mask (no mask
    when one bucket holds the whole set, since every pair shares it); a sparse one bucket by
    bucket. Both give the same candidates.
    """
    scope = list(scope)
    per_point = index.groupBy(*scope).agg(F.countDistinct("id").alias("n"))
    work = hashed_buckets(index, scope).groupBy(*scope).agg(
        F.sum(F.col("size") * F.col("size")).alias("work"), F.max("size").alias("_max"))
    return per_point.join(work, scope, "left").select(
        *scope, "n", F.coalesce("work", F.lit(0)).alias("work"),
        (F.coalesce("work", F.lit(0)) >= F.lit(dense_share) * F.col("n") * F.col("n"))
        .alias("dense"),
        (F.coalesce("_max", F.lit(0)) == F.col("n")).alias("one_bucket"))


def _hashed_with_plan(points: DataFrame, width, seed, scope, width_col, seed_col, k_col, num_tables,
                      signature_length, dense_share) -> tuple[DataFrame, DataFrame]:
    extra = [c for c in (width_col, seed_col, k_col) if c and c not in scope]
    hashed = materialize(hash_points(
        points.select(*scope, *extra, "id", "features"), width, seed, width_col=width_col,
        seed_col=seed_col, num_tables=num_tables, signature_length=signature_length))
    return hashed, materialize(search_plan(explode_tables(hashed.drop("features")), scope, dense_share))


def lsh_candidate_lists(points: DataFrame, k: int, width=None, seed=DEFAULT_SEED, scope=(),
                        *, width_col=None, seed_col=None, num_tables: int = NUM_TABLES,
                        signature_length: int = SIGNATURE_LENGTH,
                        tile_rows: int = BLOCK_ROWS, k_col: str | None = None,
                        dense_share: float = DENSE_SHARE) -> DataFrame:
    """Per-tile top-k hash candidates (unranked, with repeats across tables)."""
    scope = list(scope)
    if not scope:
        return lsh_candidate_lists(
            points.withColumn("_all", F.lit(0)), k, width, seed, ["_all"], width_col=width_col,
            seed_col=seed_col, num_tables=num_tables, signature_length=signature_length,
            tile_rows=tile_rows, k_col=k_col, dense_share=dense_share).drop("_all")
    hashed, plan = _hashed_with_plan(points, width, seed, scope, width_col, seed_col, k_col, num_tables,
                                     signature_length, dense_share)
    return hashed_candidate_lists(hashed, plan, k, scope, tile_rows, k_col)


def _dense_sets(hashed: DataFrame, plan: DataFrame, scope, kcols) -> DataFrame:
    """Points of the sets that are searched whole, with bucket keys where not every pair shares one."""
    dense = hashed.join(plan.where(F.col("dense")).select(*scope, "one_bucket"), scope)
    return dense.select(*scope, *kcols, "id", "features",
                        F.when(~F.col("one_bucket"), F.concat("_k1", "_k2")).alias("_keys"))


def _bucket_candidates(hashed: DataFrame, plan: DataFrame, k: int, scope, tile_rows: int,
                       k_col: str | None) -> DataFrame:
    """Candidates of the sets that are searched bucket by bucket."""
    kcols = [k_col] if k_col else []
    index = explode_tables(hashed.drop("features"))
    sparse_index = index.join(plan.where(~F.col("dense")).select(*scope), scope, "left_semi")
    buckets = hashed_buckets(sparse_index, scope).drop("size")
    members = sparse_index.join(buckets, [*scope, *BUCKET], "left_semi").join(
        hashed.select(*scope, "id", "features"), [*scope, "id"])
    return near_candidates(members.select(*scope, *BUCKET, *kcols, "id", "features"), k, [*scope, *BUCKET], scope,
                           tile_rows, k_col=k_col)


def hashed_candidate_lists(hashed: DataFrame, plan: DataFrame, k: int, scope,
                           tile_rows: int = BLOCK_ROWS, k_col: str | None = None) -> DataFrame:
    """Per-tile top-k candidates of hashed points, for the point sets in ``plan``."""
    keyed = _dense_sets(hashed, plan, scope, [k_col] if k_col else [])
    whole = near_candidates(keyed, k, scope, tile_rows=tile_rows, k_col=k_col, keys_col="_keys")
    return whole.unionByName(_bucket_candidates(hashed, plan, k, scope, tile_rows, k_col))


def hashed_edges(hashed: DataFrame, plan: DataFrame, k: int, scope, tile_rows: int = BLOCK_ROWS,
                 k_col: str | None = None) -> DataFrame:
    """Each hashed point's k nearest candidates, for the point sets in ``plan``; lists found whole aren't merged."""
    keyed = _dense_sets(hashed, plan, scope, [k_col] if k_col else [])
    whole = near_edges(keyed, k, scope, tile_rows, k_col, "_keys", dedupe=True)
    if plan.where(~F.col("dense")).isEmpty():
        return whole
    return whole.unionByName(rank_candidates(
        _bucket_candidates(hashed, plan, k, scope, tile_rows, k_col), scope, k, dedupe=True))


def approx_knn(points: DataFrame, k: int, width=None, seed=DEFAULT_SEED, scope=(), *,
               width_col=None, seed_col=None, num_tables: int = NUM_TABLES,
               signature_length: int = SIGNATURE_LENGTH, tile_rows: int = BLOCK_ROWS,
               k_col: str | None = None) -> DataFrame:
    """Each point's k nearest hash candidates, nearest first; may be fewer than k or none.

    Candidates are points sharing a whole signature in at least one table; their distances
    are exact. Width and seed may be per-row columns that are part of ``scope``. With
    ``k_col`` (a column constant within a point set, at most ``k``) each set uses its own k.
    """
    _check_k(k)
    if not scope:
        return approx_knn(points.withColumn("_all", F.lit(0)), k, width, seed, ["_all"], width_col=width_col,
                          seed_col=seed_col, num_tables=num_tables, signature_length=signature_length,
                          tile_rows=tile_rows, k_col=k_col).drop("_all")
    hashed, plan = _hashed_with_plan(points, width, seed, list(scope), width_col, seed_col, k_col, num_tables,
                                     signature_length, DENSE_SHARE)
    return hashed_edges(hashed, plan, k, list(scope), tile_rows, k_col)


def complete_short_lists(edges: DataFrame, points: DataFrame, k: int, scope=(),
                         tile_rows: int = BLOCK_ROWS, search=None) -> DataFrame:
    """Replaces every list shorter than k (or missing) with the point's exact k nearest.

    Only the short-listed points are searched, against all points of their set, or by
    ``search(points, k, short)`` where the points allow a faster exact search.
    """
    scope = list(scope)
    edges = materialize(edges)  # read three times below
    full = edges.where(F.col("rank") == k).select(*scope, "id")
    short = materialize(points.select(*scope, "id", "features").join(full, [*scope, "id"], "left_anti"))
    if search:
        exact = search(points, k, short)
    else:
        exact = rank_candidates(
            near_reference(short, points.select(*scope, "id", "features"), k, scope, tile_rows),
            scope, k,
        )
    kept = edges.join(full, [*scope, "id"], "left_semi")
    return kept.unionByName(exact.select(*kept.columns))


def knn_against_reference(queries: DataFrame, reference: DataFrame, k: int, scope=(),
                          tile_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each query point's k nearest reference points of the same set, skipping a reference
    point with the query's own id."""
    _check_k(k)
    scope = list(scope)
    cands = near_reference(queries.select(*scope, "id", "features"),
                           reference.select(*scope, "id", "features"), k, scope, tile_rows)
    return rank_candidates(cands, scope, k)


def neighbor_widths(points: DataFrame, k: int, scope, sample: int = 64,
                    factor: float = 100.0) -> DataFrame:
    """``scope + [width]``: a hash width for each point set that keeps most true neighbours.

    At 100 times a neighbour's distance, 10 tables of 64 values miss it once in 10,000 times, at 50
    times once in 80, while points much further away share no bucket. The distance is the median k-distance
    of the ``sample`` points with the smallest hashed ids, each compared with its whole set. Sets
    of fewer points or of copies only, where that is missing or 0, get width 1.
    """
    scope = list(scope)
    first = Window.partitionBy(*scope).orderBy(F.xxhash64("id"), "id")
    chosen = points.select(*scope, "id", "features").withColumn(
        "_n", F.row_number().over(first)).where(F.col("_n") <= sample).drop("_n")
    near = knn_against_reference(chosen, points, k, scope).where(F.col("rank") == k)
    median = near.where(F.col("distance") > 0).groupBy(*scope).agg(
        F.percentile_approx("distance", 0.5).alias("_d"))
    return points.select(*scope).distinct().join(median, scope, "left").select(
        *scope, F.coalesce(F.col("_d") * factor, F.lit(1.0)).alias("width"))


def fitted_approx_knn(points: DataFrame, k: int, width=None, seed=DEFAULT_SEED,
                      scope=()) -> DataFrame:
    """:func:`approx_knn` at ``width`` or, without one, at each set's :func:`neighbor_widths`."""
    if width is not None:
        return approx_knn(points, k, width, seed, scope)
    keys = list(scope) or ["_set"]
    sets = points if scope else points.withColumn("_set", F.lit(0))
    sized = materialize(sets.join(neighbor_widths(sets, k, keys), keys))
    edges = approx_knn(sized, k, None, seed, [*keys, "width"], width_col="width")
    return edges.select(*scope, "id", "rank", "neighbor_id", "distance")


def candidate_pairs(points: DataFrame, width, seed=DEFAULT_SEED, scope=(), *, width_col=None,
                    num_tables: int = NUM_TABLES,
                    signature_length: int = SIGNATURE_LENGTH) -> DataFrame:
    """All unordered candidate pairs (id < neighbor_id) of each point set, with exact distance.

    This lists every pair sharing a bucket, so its size is the sum of squared bucket
    sizes; use :func:`approx_knn` for searches, which never emits the pairs. Sets of which more than
    ``PAIRED_SHARE`` of all pairs share a bucket are compared in tiles, others joined by bucket.
    """
    scope = list(scope)
    if not scope:
        return candidate_pairs(points.withColumn("_all", F.lit(0)), width, seed, ["_all"], width_col=width_col,
                               num_tables=num_tables, signature_length=signature_length).drop("_all")
    hashed, plan = _hashed_with_plan(points, width, seed, scope, width_col, None, None, num_tables,
                                     signature_length, PAIRED_SHARE)
    listed = pairs_in_tiles(hashed.join(plan.where("dense").select(*scope), scope, "left_semi"), scope)
    if plan.where("NOT dense AND work > 0").isEmpty():
        return listed
    return listed.unionByName(_pairs_by_bucket(
        hashed.join(plan.where("NOT dense").select(*scope), scope, "left_semi"), scope))


def _pairs_by_bucket(hashed: DataFrame, scope: list[str]) -> DataFrame:
    """The pairs of :func:`candidate_pairs` from a join of all buckets, for sets where few points share one."""
    a = explode_tables(hashed, keep_features=False).select(*scope, *BUCKET, "id")
    pairs = a.join(a.withColumnRenamed("id", "neighbor_id"), [*scope, *BUCKET]).where(
        F.col("id") < F.col("neighbor_id")).select(*scope, "id", "neighbor_id").distinct()
    for name, features in (("id", "fa"), ("neighbor_id", "fb")):  # vectors join once, not once per shared bucket
        pairs = pairs.join(hashed.select(*scope, F.col("id").alias(name), F.col("features").alias(features)),
                           [*scope, name])
    return pairs.select(*scope, "id", "neighbor_id", euclidean(F.col("fa"), F.col("fb")).alias("distance"))


def euclidean(a, b):
    """Euclidean distance of two equal-length arrays, summed from the first coordinate."""
    sq = F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                     lambda acc, v: acc + v)
    return F.sqrt(sq)


def _check_k(k):
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
