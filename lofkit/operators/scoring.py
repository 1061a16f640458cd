"""Local Outlier Factor from a neighbour graph (Breunig et al., SIGMOD 2000).

Input is an **edge** table ``keys + [id, rank, neighbor_id, distance]`` (rank from 1, nearest
first). ``keys`` names the point set, and ``k`` when several neighbourhood sizes are scored
at once. The formulas, with N(p) the first k entries of p's list:

* ``kdist(o)``: distance of o's k-th entry; only defined when o's list has k entries.
* ``reach(p, o) = max(kdist(o), d(p, o))`` for o in N(p) that have a kdist; other edges drop.
* ``lrd(p) = count / sum`` of p's reach values; Infinity when the sum is 0.
* ``lof(p)``: mean of ``lrd(o) / lrd(p)`` over o in N(p) that have an lrd, with IEEE results.

Inner joins drop what is undefined, so a point with a short list has no kdist of its own but
can still get a density and a score. Every step is a join or an aggregation keyed by point,
so work spreads over the cluster however the point sets are sized. Sets of bounded size are scored whole instead, each in
one task, so that their edges move only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lofkit.functions.numeric import inf, ieee_divide
from lofkit.session import materialize, ship_package


def _kcol(k) -> Column:
    return F.col("k") if k is None else F.lit(int(k))


def _keys(keys, k) -> list[str]:
    keys = list(keys)
    if k is None and "k" not in keys:
        keys.append("k")
    return keys


def within_k(edges: DataFrame, k=None) -> DataFrame:
    """Edges of rank at most k (k from a ``k`` column when None)."""
    return edges.where(F.col("rank") <= _kcol(k))


def k_distance(edges: DataFrame, k=None, keys=()) -> DataFrame:
    """``keys + [id, k_distance]`` for points whose list has a k-th entry."""
    keys = _keys(keys, k)
    return edges.where(F.col("rank") == _kcol(k)).select(
        *keys, "id", F.col("distance").alias("k_distance")
    )


def reachability_distance(edges: DataFrame, k=None, keys=(), kdist: DataFrame | None = None):
    """``keys + [id, rank, neighbor_id, reach_distance]`` for edges within rank k whose
    neighbour has a k-distance."""
    keys = _keys(keys, k)
    kd = kdist if kdist is not None else k_distance(edges, k, keys)
    kd = kd.select(*keys, F.col("id").alias("neighbor_id"),
                   F.col("k_distance").alias("_nkd"))
    return within_k(edges, k).join(kd, [*keys, "neighbor_id"]).select(
        *keys, "id", "rank", "neighbor_id",
        F.greatest(F.col("distance"), F.col("_nkd")).alias("reach_distance"),
    )


def density(count: Column, total: Column) -> Column:
    """Local reachability density ``count / total``: Infinity for a zero total."""
    return F.when(total == 0, inf()).otherwise(count / total)


def local_reachability_density(edges: DataFrame, k=None, keys=(), reach=None) -> DataFrame:
    """``keys + [id, lrd, edges_used]`` for points with at least one reach value."""
    keys = _keys(keys, k)
    r = reach if reach is not None else reachability_distance(edges, k, keys)
    return r.groupBy(*keys, "id").agg(
        F.count(F.lit(1)).alias("edges_used"), F.sum("reach_distance").alias("_s")
    ).select(*keys, "id", density(F.col("edges_used"), F.col("_s")).alias("lrd"), "edges_used")


def density_from_arrays(arrays: DataFrame, column: str = "reach_distances") -> DataFrame:
    """Density from one array of reachability distances per row: ``size / sum``.

    An empty array gives NaN, a non-empty one summing to 0 gives Infinity, and a null array
    or any null element gives null.
    """
    a = F.col(column)
    total = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)
    has_null = F.exists(a, lambda x: x.isNull())
    n = F.size(a).cast("double")
    lrd = (
        F.when(a.isNull() | has_null, F.lit(None).cast("double"))
        .when(F.size(a) == 0, F.lit(float("nan")))
        .otherwise(density(n, total))
    )
    return arrays.withColumn("lrd", lrd)


def neighbor_densities(edges: DataFrame, k=None, keys=(), lrd: DataFrame | None = None):
    """``keys + [id, rank, neighbor_id, lrd, neighbor_lrd]`` for edges within rank k whose
    two ends both have a density."""
    keys = _keys(keys, k)
    d = lrd if lrd is not None else local_reachability_density(edges, k, keys)
    own = d.select(*keys, "id", "lrd")
    nbr = d.select(*keys, F.col("id").alias("neighbor_id"), F.col("lrd").alias("neighbor_lrd"))
    return (
        within_k(edges, k)
        .join(own, [*keys, "id"])
        .join(nbr, [*keys, "neighbor_id"])
        .select(*keys, "id", "rank", "neighbor_id", "lrd", "neighbor_lrd")
    )


def lof_from_densities(pairs: DataFrame, keys=(), k=None) -> DataFrame:
    """``keys + [id, lof, pairs_used]``: mean of ``neighbor_lrd / lrd`` per point."""
    keys = _keys(keys, k)
    ratio = ieee_divide(F.col("neighbor_lrd"), F.col("lrd"))
    return pairs.groupBy(*keys, "id").agg(
        F.avg(ratio).alias("lof"), F.count(F.lit(1)).alias("pairs_used")
    )


def lof_stages(edges: DataFrame, k=None, keys=()) -> dict[str, DataFrame]:
    """All intermediate tables of one scoring pass, sharing one k-distance and one density
    table: ``k_distance``, ``reach``, ``lrd``, ``pairs`` and ``lof``."""
    keys = _keys(keys, k)
    kd = k_distance(edges, k, keys)
    reach = reachability_distance(edges, k, keys, kd)
    lrd = local_reachability_density(edges, k, keys, reach)
    pairs = neighbor_densities(edges, k, keys, lrd)
    lof = lof_from_densities(pairs, keys, k)
    return {"k_distance": kd, "reach": reach, "lrd": lrd, "pairs": pairs, "lof": lof}


def lof(edges: DataFrame, k: int, keys=()) -> DataFrame:
    """``keys + [id, lof]`` for one k."""
    if k is not None and keys and "k" not in keys:
        return lof_sweep_shared(edges, [k], keys).drop("k")
    return lof_stages(edges, k, keys)["lof"].select(*keys, "id", "lof")


#: Sets with more edges are scored by joins instead of whole in one task.
SET_EDGES = 1 << 21


def _score_set(edges: pa.Table, ks: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """k, id and score of every scored point of one set."""
    ids, own = np.unique(edges["id"].to_numpy(), return_inverse=True)
    neighbor, rank, distance = (edges[c].to_numpy() for c in ("neighbor_id", "rank", "distance"))
    at = np.minimum(np.searchsorted(ids, neighbor), len(ids) - 1)
    listed = ids[at] == neighbor  # a neighbour without a list has no k-distance and no density
    found = []
    for k in ks:
        far, full = np.zeros(len(ids)), np.zeros(len(ids), dtype=bool)
        last = rank == k
        far[own[last]], full[own[last]] = distance[last], True
        near = listed & (rank <= k)
        use = near & full[at]
        count = np.bincount(own[use], minlength=len(ids))
        total = np.bincount(own[use], np.maximum(distance[use], far[at[use]]), minlength=len(ids))
        with np.errstate(divide="ignore", invalid="ignore"):
            lrd = np.where(total == 0, np.inf, count / total)
            use = near & (count[at] > 0) & (count[own] > 0)
            pairs = np.bincount(own[use], minlength=len(ids))
            lof = np.bincount(own[use], lrd[at[use]] / lrd[own[use]], minlength=len(ids)) / pairs
        scored = pairs > 0
        found.append((np.full(scored.sum(), k), ids[scored], lof[scored]))
    return tuple(map(np.concatenate, zip(*found)))


def _score_sets(edges: DataFrame, ks: list[int], keys: list[str]) -> DataFrame:
    """``keys + [k, id, lof]``, each point set in one task."""
    ship_package(edges.sparkSession)
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in edges.select(*keys).schema)

    def scores(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        k, ids, lof = _score_set(rows, ks)
        return pa.table([*(pa.repeat(value, len(k)) for value in key), pa.array(k, pa.int32()), ids, lof],
                        [*keys, "k", "id", "lof"])

    return edges.groupBy(*keys).applyInArrow(scores, f"{kinds}k int, id long, lof double")


def lof_sweep_shared(edges: DataFrame, ks: Iterable[int], keys=(), set_edges: int = SET_EDGES) -> DataFrame:
    """``keys + [k, id, lof]`` for every k, from one graph built at the largest k; each k uses a prefix of the lists.

    Point sets of up to ``set_edges`` edges are scored whole, larger ones by joins.
    """
    keys = [c for c in keys if c != "k"]
    ks = normalize_ks(ks)
    return _by_size(edges, ks, keys, set_edges, lambda large: _sweep_by_joins(large, ks, keys))


def _by_size(edges: DataFrame, ks: list[int], keys: list[str], set_edges: int,
             score_large: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Scores sets of up to ``set_edges`` edges whole, and larger ones by ``score_large``."""
    if not keys:
        return score_large(edges)
    edges = edges.where(F.col("rank") <= max(ks)).select(*keys, "id", "rank", "neighbor_id", "distance")
    large = materialize(edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > set_edges).drop("_n"))
    if large.isEmpty():
        return _score_sets(edges, ks, keys)
    large = F.broadcast(large)  # few: each has many edges
    return _score_sets(edges.join(large, keys, "left_anti"), ks, keys).unionByName(
        score_large(edges.join(large, keys, "left_semi")))


def _sweep_by_joins(edges: DataFrame, ks: list[int], keys: list[str]) -> DataFrame:
    """An edge is joined once for all k, with its neighbour's value at each."""
    own, rank, distance = [*keys, "id"], F.col("rank"), F.col("distance")
    edges = edges.where(rank <= ks[0]).select(*own, "rank", "neighbor_id", "distance")

    def from_neighbors(values: DataFrame) -> DataFrame:
        return edges.join(values.withColumnRenamed("id", "neighbor_id"), [*keys, "neighbor_id"])

    far = edges.groupBy(*own).agg(*[F.max(F.when(rank == k, distance)).alias(f"_d{k}") for k in ks])
    reach = {k: F.when((rank <= k) & F.col(f"_d{k}").isNotNull(), F.greatest(distance, f"_d{k}")) for k in ks}
    sums = from_neighbors(far).groupBy(*own).agg(
        *[f(reach[k]).alias(f"_{name}{k}") for k in ks for name, f in (("n", F.count), ("s", F.sum))])
    lrd = materialize(sums.select(*own, *[
        F.when(F.col(f"_n{k}") > 0, density(F.col(f"_n{k}"), F.col(f"_s{k}"))).alias(f"_l{k}") for k in ks]))
    mine = lrd.withColumnsRenamed({f"_l{k}": f"_o{k}" for k in ks})
    ratio = {k: F.when((rank <= k) & F.col(f"_l{k}").isNotNull() & F.col(f"_o{k}").isNotNull(),
                       ieee_divide(F.col(f"_l{k}"), F.col(f"_o{k}"))) for k in ks}
    scores = from_neighbors(lrd).join(mine, own).groupBy(*own).agg(*[F.avg(ratio[k]).alias(f"_f{k}") for k in ks])
    each = F.inline(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"_f{k}").alias("lof")) for k in ks]))
    return scores.select(*own, each).where(F.col("lof").isNotNull()).select(*keys, "k", "id", "lof")


def _by_k(entries: pa.ListArray, most: int) -> tuple[np.ndarray, ...]:
    """Every entry's owner, distance and values at k = 1 to ``most``, NaN where missing or below its rank."""
    each = entries.flatten()
    values = each.field("values")
    sizes = values.value_lengths().to_numpy(zero_copy_only=False)
    table = np.full((len(each), most), np.nan)
    table[np.arange(most) < sizes[:, None]] = values.flatten().to_numpy(zero_copy_only=False)
    table[np.arange(1, most + 1) < each.field("rank").to_numpy()[:, None]] = np.nan
    owner = np.repeat(np.arange(len(entries)), entries.value_lengths().to_numpy(zero_copy_only=False))
    return owner, each.field("distance").to_numpy(), table


def _count_and_sum(owner: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    there = ~np.isnan(table)
    return np.add.reduceat(there, first, dtype=float), np.add.reduceat(np.where(there, table, 0), first)


def _with_doubles(batch: pa.RecordBatch, name: str, table: np.ndarray) -> pa.RecordBatch:
    """``batch`` with the list column ``name`` in place of ``_e`` and ``_own``."""
    lists = pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1], table.ravel())
    kept = [c for c in batch.schema.names if c not in ("_e", "_own")]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], [*kept, name])


def lof_every_k(edges: DataFrame, most: int, keys=(), set_edges: int = SET_EDGES) -> DataFrame:
    """``keys + [k, id, lof]`` for every k from 1 to ``most``, the rows of :func:`lof_sweep_shared`."""
    keys = [c for c in keys if c != "k"]
    return _by_size(edges, list(range(1, most + 1)), keys, set_edges, lambda large: _every_k_by_joins(large, most, keys))


def _every_k_by_joins(edges: DataFrame, most: int, keys: list[str]) -> DataFrame:
    """Edges aren't copied per k. Each carries its neighbour's k-distances as one array, from which a point's densities
    at all k are computed together; scores follow from arrays of densities in the same way.
    """
    edges = edges.where(F.col("rank") <= most)
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in edges.select(*keys, "id").schema)

    def collected(values: DataFrame) -> DataFrame:
        joined = edges.join(values.withColumnRenamed("id", "neighbor_id"), [*keys, "neighbor_id"])
        return joined.groupBy(*keys, "id").agg(F.collect_list(F.struct("rank", "distance", "values")).alias("_e"))

    def densities(batches):
        for batch in batches:
            if batch.num_rows:
                owner, distance, far = _by_k(batch.column("_e"), most)
                count, total = _count_and_sum(owner, np.maximum(far, distance[:, None]))
                with np.errstate(divide="ignore", invalid="ignore"):
                    yield _with_doubles(batch, "values", np.where(count > 0, count / total, np.nan))

    def scores(batches):
        for batch in batches:
            if batch.num_rows:
                owner, _, near = _by_k(batch.column("_e"), most)
                own = batch.column("_own").flatten().to_numpy().reshape(-1, most)
                count, total = _count_and_sum(owner, near)
                with np.errstate(divide="ignore", invalid="ignore"):
                    found = total / count / own
                found[(count == 0) | np.isnan(own)] = -1  # no score; real ones aren't negative
                yield _with_doubles(batch, "lofs", found)

    entry = F.array_sort(F.collect_list(F.struct("rank", "distance")))
    far = edges.groupBy(*keys, "id").agg(F.transform(entry, lambda e: e["distance"]).alias("values"))
    lrd = materialize(collected(far).mapInArrow(densities, f"{kinds}values array<double>"))
    own = lrd.withColumnRenamed("values", "_own")
    found = collected(lrd).join(own, [*keys, "id"]).mapInArrow(scores, f"{kinds}lofs array<double>")
    return found.select(*keys, "id", F.posexplode("lofs").alias("_k", "lof")).where("lof >= 0").select(
        *keys, (F.col("_k") + 1).alias("k"), "id", "lof")


def lof_sweep_independent(search, ks: Iterable[int], keys=()) -> DataFrame:
    """``keys + [k, id, lof]``, running ``search(k)`` separately for each k, largest first.

    ``search`` returns an edge table for a given k. If it finds the same neighbours at every k, this
    equals :func:`lof_sweep_shared` at several times the cost; it is meant for searches that draw
    anew for each k.
    """
    out = None
    for k in normalize_ks(ks):
        edges = materialize(search(k))
        part = lof(edges, k, keys).withColumn("k", F.lit(k))
        out = part if out is None else out.unionByName(part)
    return out.select(*keys, "k", "id", "lof")


def normalize_ks(ks: Iterable[int]) -> list[int]:
    """Distinct k values, largest first; every k must be a positive integer."""
    if ks is None:
        raise ValueError("a list of k values is required")
    vals = sorted({int(k) for k in ks}, reverse=True)
    if not vals:
        raise ValueError("the list of k values is empty")
    if vals[-1] < 1:
        raise ValueError(f"every k must be at least 1, got {vals[-1]}")
    return vals
