"""Small hand-checked point sets: every stage of the scoring pipeline against exact values."""

from __future__ import annotations

import math
from fractions import Fraction as Fr

import pytest
from pyspark.sql import functions as F

from lofkit.operators import scoring as S
from lofkit.operators.knn import approx_knn, complete_short_lists, exact_knn
from lofkit.operators.ordering import score_order, with_positions

LINE = [[0.0], [1.0], [3.0], [7.0], [20.0]]


def points(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)],
                                 "id long, features array<double>")


def by_id(df, col):
    return {r["id"]: r[col] for r in df.collect()}


def close(a, b):
    if math.isnan(b):
        return math.isnan(a)
    if math.isinf(b):
        return a == b
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_line_neighbours_and_k_distance(spark):
    e = exact_knn(points(spark, LINE), 2)
    lists = {}
    for r in e.orderBy("id", "rank").collect():
        lists.setdefault(r.id, []).append((r.neighbor_id, r.distance))
    assert lists == {0: [(1, 1), (2, 3)], 1: [(0, 1), (2, 2)], 2: [(1, 2), (0, 3)],
                     3: [(2, 4), (1, 6)], 4: [(3, 13), (2, 17)]}
    assert by_id(S.k_distance(e, 2), "k_distance") == {0: 3, 1: 2, 2: 3, 3: 6, 4: 17}
    lrd = by_id(S.local_reachability_density(e, 2), "lrd")
    for i, v in {0: Fr(2, 5), 1: Fr(1, 3), 2: Fr(2, 5), 3: Fr(1, 5), 4: Fr(1, 15)}.items():
        assert close(lrd[i], float(v))


@pytest.mark.parametrize("k,expected", [
    (1, [1, 1, 2, 2, Fr(13, 4)]),
    (2, [Fr(11, 12), Fr(6, 5), Fr(11, 12), Fr(11, 6), Fr(9, 2)]),
    (3, [Fr(503, 540), Fr(171, 170), Fr(530, 459), Fr(503, 540), Fr(24647, 9180)]),
])
def test_line_lof(spark, k, expected):
    got = by_id(S.lof(exact_knn(points(spark, LINE), k), k), "lof")
    assert sorted(got) == list(range(5))
    for i, v in enumerate(expected):
        assert close(got[i], float(v)), (i, got[i], float(v))


def test_line_too_few_points_gives_nothing(spark):
    assert S.lof(exact_knn(points(spark, LINE), 5), 5).count() == 0


def test_square_scores_one(spark):
    square = points(spark, [[0.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 1.0]])
    got = by_id(S.lof(exact_knn(square, 2), 2), "lof")
    assert all(close(v, 1.0) for v in got.values()) and len(got) == 4


def test_tie_goes_to_lower_id(spark):
    e = exact_knn(points(spark, [[0.0], [2.0], [4.0], [5.0]]), 1)
    assert {r.id: r.neighbor_id for r in e.collect()}[1] == 0
    got = by_id(S.lof(e, 1), "lof")
    assert all(close(v, 1.0) for v in got.values())


def test_duplicates_infinite_density(spark):
    pts = points(spark, [[0.0], [0.0], [0.0], [1.0], [5.0]])
    e = exact_knn(pts, 2)
    kd = by_id(S.k_distance(e, 2), "k_distance")
    assert kd == {0: 0, 1: 0, 2: 0, 3: 1, 4: 5}
    lrd = by_id(S.local_reachability_density(e, 2), "lrd")
    assert [lrd[i] for i in range(3)] == [math.inf] * 3
    assert close(lrd[3], 1.0) and close(lrd[4], 2 / 9)
    scores = S.lof(e, 2)
    got = by_id(scores, "lof")
    assert all(math.isnan(got[i]) for i in range(3)) and got[3] == got[4] == math.inf
    order = [r.id for r in with_positions(scores, score_order()).orderBy("pos").collect()]
    assert order == [3, 4, 0, 1, 2]


def test_short_lists_keep_partial_values(spark):
    rows = [(0, [(1, 1.0), (2, 3.0)]), (1, [(0, 1.0), (2, 2.0)]), (2, [(1, 2.0), (0, 3.0)]),
            (3, [(2, 4.0), (4, 13.0)]), (4, [(3, 13.0)]), (5, [(6, 1.0)]), (6, [(5, 1.0)])]
    edges = spark.createDataFrame(
        [(i, r + 1, n, d) for i, lst in rows for r, (n, d) in enumerate(lst)],
        "id long, rank int, neighbor_id long, distance double")
    st = S.lof_stages(edges, 2)
    assert by_id(st["k_distance"], "k_distance") == {0: 3, 1: 2, 2: 3, 3: 13}
    lrd = by_id(st["lrd"], "lrd")
    assert set(lrd) == {0, 1, 2, 3, 4}
    assert close(lrd[3], 0.25) and close(lrd[4], 1 / 13)
    lof = by_id(st["lof"], "lof")
    expected = {0: Fr(11, 12), 1: Fr(6, 5), 2: Fr(11, 12), 3: Fr(62, 65), 4: Fr(13, 4)}
    assert set(lof) == set(expected)
    for i, v in expected.items():
        assert close(lof[i], float(v))


def test_density_from_arrays_edge_cases(spark):
    df = spark.createDataFrame(
        [(1, [1.0, 3.0]), (2, []), (3, [0.0, 0.0]), (4, None), (5, [1.0, None])],
        "point_id long, reach_distances array<double>")
    got = {r.point_id: r.lrd for r in S.density_from_arrays(df).collect()}
    assert got[1] == 0.5 and math.isnan(got[2]) and got[3] == math.inf
    assert got[4] is None and got[5] is None


def test_wide_buckets_equal_exact(spark):
    import random

    rnd = random.Random(9)
    pts = points(spark, [[rnd.uniform(-50, 50) for _ in range(4)] for _ in range(300)])
    exact = by_id(S.lof(exact_knn(pts, 10), 10), "lof")
    approx = approx_knn(pts, 10, width=1e9, seed=3)
    got = by_id(S.lof(approx, 10), "lof")
    assert set(got) == set(exact) and all(close(got[i], exact[i]) for i in exact)


def test_narrow_buckets_never_undercut_exact_k_distance(spark):
    import random

    rnd = random.Random(11)
    pts = points(spark, [[rnd.gauss(0, 1) for _ in range(3)] for _ in range(400)])
    exact = by_id(S.k_distance(exact_knn(pts, 5), 5), "k_distance")
    approx = by_id(S.k_distance(approx_knn(pts, 5, width=20.0, seed=1), 5), "k_distance")
    assert approx and all(approx[i] >= exact[i] - 1e-12 for i in approx)
    full = complete_short_lists(approx_knn(pts, 5, width=0.5, seed=1), pts, 5)
    assert full.where(F.col("rank") == 5).count() == 400


def test_shared_sweep_equals_independent_sweep(spark):
    import random

    rnd = random.Random(2)
    pts = points(spark, [[rnd.uniform(0, 10), rnd.uniform(0, 10)] for _ in range(120)])
    shared = S.lof_sweep_shared(exact_knn(pts, 8), [8, 3, 5, 3])
    indep = S.lof_sweep_independent(lambda k: exact_knn(pts, k), [3, 5, 8])
    a = {(r.k, r.id): r.lof for r in shared.collect()}
    b = {(r.k, r.id): r.lof for r in indep.collect()}
    assert set(a) == set(b) and all(close(a[x], b[x]) for x in b)


def test_shared_sweep_joins_the_edges_once_for_all_k(spark):
    edges = spark.createDataFrame([(0, 1, 1, 2.0), (1, 1, 0, 2.0)], "id long, rank int, neighbor_id long, distance double")
    few, many = (S.lof_sweep_shared(edges, ks)._jdf.queryExecution().optimizedPlan().toString() for ks in ([3], [1, 2, 3]))
    assert few.count("Join ") == many.count("Join ") <= 2
    assert "Generate explode" not in many


def test_scores_invariant_under_translation_and_scaling(spark):
    import random

    rnd = random.Random(4)
    base = [[rnd.uniform(0, 1), rnd.uniform(0, 1), rnd.uniform(0, 1)] for _ in range(80)]
    moved = [[3.0 * x + 7.0 for x in v] for v in base]
    a = by_id(S.lof(exact_knn(points(spark, base), 6), 6), "lof")
    b = by_id(S.lof(exact_knn(points(spark, moved), 6), 6), "lof")
    assert all(abs(a[i] - b[i]) <= 1e-6 for i in a)


def test_tiles_equal_one_block(spark):
    import random

    rnd = random.Random(8)
    pts = points(spark, [[float(rnd.randint(0, 9)), float(rnd.randint(0, 9))]
                         for _ in range(150)])
    one = {(r.id, r.rank): (r.neighbor_id, r.distance) for r in exact_knn(pts, 7).collect()}
    tiled = {(r.id, r.rank): (r.neighbor_id, r.distance)
             for r in exact_knn(pts, 7, tile_rows=16).collect()}
    assert one == tiled


def test_dense_and_bucket_searches_find_the_same_candidates(spark):
    import random

    from lofkit.operators.knn import lsh_candidate_lists
    from lofkit.operators.tiles import rank_candidates

    rnd = random.Random(12)
    pts = spark.createDataFrame(
        [(i % 2, i, [rnd.gauss(0, 1), rnd.gauss(0, 1)]) for i in range(300)],
        "dataset int, id long, features array<double>")
    got = {}
    for share in (0.0, float("inf")):
        c = lsh_candidate_lists(pts, 6, 8.0, 5, ["dataset"], dense_share=share)
        e = rank_candidates(c, ["dataset"], 6, dedupe=True)
        got[share] = {(r.id, r.rank): (r.neighbor_id, r.distance) for r in e.collect()}
    assert got[0.0] == got[float("inf")] and len(got[0.0]) > 300


def test_per_set_width_seed_and_k_match_brute_force_at_any_tile_size(spark):
    import random

    from pyspark.sql import Window

    from lofkit.operators.knn import approx_knn, candidate_pairs

    rnd = random.Random(3)
    pts = spark.createDataFrame(
        [(ds, i, [rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.gauss(0, 1)])
         for ds, n in ((0, 260), (1, 90), (2, 30)) for i in range(n)],
        "dataset int, id long, features array<double>")
    sets = [(0, 4.0, 5, 9), (0, 16.0, 5, 4), (0, 1e6, 5, 2), (1, 16.0, 7, 6), (2, 32.0, 9, 3)]
    params = spark.createDataFrame(sets, "dataset int, bucket_width double, seed long, kk int")
    scope = ["dataset", "bucket_width", "seed"]
    want = []
    for ds, w, seed, kk in sets:
        cp = candidate_pairs(pts.where(F.col("dataset") == ds), w, seed, ["dataset"])
        both = cp.unionByName(cp.select("dataset", F.col("neighbor_id").alias("id"),
                                        F.col("id").alias("neighbor_id"), "distance"))
        r = both.withColumn("rank", F.row_number().over(
            Window.partitionBy("dataset", "id").orderBy("distance", "neighbor_id")))
        want += [(ds, w, seed, x.id, x.rank, x.neighbor_id)
                 for x in r.where(F.col("rank") <= kk).collect()]
    for tile_rows in (32, 1024):
        e = approx_knn(pts.join(params, "dataset"), 9, None, None, scope,
                       width_col="bucket_width", seed_col="seed", k_col="kk",
                       tile_rows=tile_rows)
        got = [tuple(r) for r in e.select(*scope, "id", "rank", "neighbor_id").collect()]
        assert sorted(got) == sorted(want)
