"""Bounded-tile top-k distance kernel.

Every nearest-neighbour search in the package reduces to: within each group of points (a
point set, or a hash bucket), find each point's k closest other points. A group can hold a
large share of all rows, so it is never handed to one task whole. It is cut into blocks of at
most ``tile_rows`` points by a hash of the point id; each unordered pair of blocks (a tile) is
one unit of work that compares a slice of rows at a time and emits only each row's top k.
The per-tile lists are then merged by a ranking window in Spark. Each point is copied once per
block of its group, so the shuffle grows with ``n * n / tile_rows`` rather than with the
number of pairs, and no task holds more than two blocks.

Groups smaller than one block are packed many to a Python call, to keep per-group overhead
low when a search produces many small buckets.

Distances are Euclidean, summed coordinate by coordinate from the first, so equal difference
vectors give bit-identical distances and ties are broken consistently by neighbour id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lofkit.operators.nearest import nearest, pair_distances
from lofkit.session import materialize, ship_package, shuffle_partitions

TILE_ROWS = 1024
#: Points in a block of the distance kernel. Copies and candidates of a point grow with the number of blocks.
BLOCK_ROWS = 32 * TILE_ROWS
PACKS_PER_PARTITION = 64
PACK_ROWS = 8 * TILE_ROWS
SMALL_GROUP = 256
PAIR_CHUNK = 1 << 21
#: Pairs compared at once while listing those that share a bucket.
PAIR_SLICE = 1 << 18
_LARGE_PACK_SPACE = 1 << 62


def pairwise_distances(x1: np.ndarray, x2: np.ndarray) -> np.ndarray:
    """Euclidean distance matrix, accumulating squared differences in coordinate order."""
    acc = np.zeros((x1.shape[0], x2.shape[0]))
    diff = np.empty_like(acc)
    for j in range(x1.shape[1]):
        np.subtract.outer(x1[:, j], x2[:, j], out=diff)
        np.multiply(diff, diff, out=diff)
        acc += diff
    return np.sqrt(acc, out=acc)


def select_topk(dist, row_ids, col_ids, k, ties="row", valid=None, within=None):
    """Per row of ``dist``, the k smallest entries ordered by (distance, column id).

    ``ties='row'`` keeps exactly min(k, available) entries; ``ties='rank'`` also keeps every
    entry tied with the k-th distance. ``valid`` masks out entries (such as a point itself), and ``within``
    gives each row a greatest distance.
    Returns (row id, column id, distance) arrays.
    """
    r, c = dist.shape
    if r == 0 or c == 0:
        e = np.zeros(0, dtype=np.int64)
        return e, e, np.zeros(0)
    masked = dist if valid is None else np.where(valid, dist, np.inf)
    if within is not None:
        keep = masked <= within[:, None]
        many = np.flatnonzero(np.count_nonzero(keep, axis=1) > k)
        if len(many):
            keep[many] &= masked[many] <= np.partition(masked[many], k - 1, axis=1)[:, k - 1, None]
    elif c > k:
        kth = np.partition(masked, k - 1, axis=1)[:, k - 1]
        keep = masked <= kth[:, None]
    else:
        keep = np.ones((r, c), dtype=bool)
    if valid is not None:
        keep &= valid
    ii, jj = np.nonzero(keep)
    d = dist[ii, jj]
    nid = col_ids[jj]
    order = np.lexsort((nid, d, ii))
    ii, d, nid = ii[order], d[order], nid[order]
    if ties == "row" and len(ii):
        starts = np.flatnonzero(np.r_[True, ii[1:] != ii[:-1]])
        first = np.repeat(starts, np.diff(np.r_[starts, len(ii)]))
        sel = (np.arange(len(ii)) - first) < k
        ii, d, nid = ii[sel], d[sel], nid[sel]
    return row_ids[ii], nid, d


def _stack(features) -> np.ndarray:
    return np.stack([np.asarray(f, dtype=np.float64) for f in features])


def bucket_labels(keys: np.ndarray) -> np.ndarray:
    """One small integer per table (row) and point (column), equal where points share that table's bucket.

    Each row of ``keys`` holds the first bucket key of every table, then the second.
    """
    tables = keys.shape[1] // 2
    labels = np.empty((tables, len(keys)), dtype=np.int32)
    for t in range(tables):
        a, b = keys[:, t], keys[:, tables + t]
        order = np.lexsort((b, a))
        sa, sb = a[order], b[order]
        labels[t, order] = np.cumsum(np.r_[True, (sa[1:] != sa[:-1]) | (sb[1:] != sb[:-1])]) - 1
    return labels


def _share_label(labels1: np.ndarray, labels2: np.ndarray) -> np.ndarray:
    mask = np.zeros((labels1.shape[1], labels2.shape[1]), dtype=bool)
    for a, b in zip(labels1, labels2):
        mask |= np.equal.outer(a, b)
    return mask


def shared_buckets(keys1: np.ndarray, keys2: np.ndarray) -> np.ndarray:
    """True where two points share a bucket in at least one table; see :func:`bucket_labels` for the keys."""
    labels = bucket_labels(np.concatenate([keys1, keys2]))
    return _share_label(labels[:, :len(keys1)], labels[:, len(keys1):])


def count_shared(labels1: np.ndarray, labels2: np.ndarray) -> int:
    """Number of pairs with an equal :func:`bucket_labels` value in some table, a slice of points at a time."""
    step = max(1, (1 << 20) // max(1, labels2.shape[1]))
    return sum(int(np.count_nonzero(_share_label(labels1[:, at:at + step], labels2)))
               for at in range(0, labels1.shape[1], step))


def bucket_tiles(hashed: DataFrame, scope, tile_rows: int, columns=()) -> DataFrame:
    """Hashed points with their bucket ``keys``, copied to every tile of their set.

    A tile holds the ``block`` numbered ``first`` and the one numbered ``second``, of about ``tile_rows`` points each.
    """
    scope = list(scope)
    blocks = hashed.groupBy(*scope).agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("blocks"))
    tiles = hashed.join(blocks, scope).select(
        *scope, *columns, F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"),
        F.concat("_k1", "_k2").alias("keys"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return tiles.select(*scope, *columns, "block", "keys", F.least("block", "other").alias("first"),
                        F.greatest("block", "other").alias("second"))


def _doubles(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of an array."""
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in lists.chunks]).reshape(len(lists), -1)


def _tile_pairs(tile: pa.Table, same_block: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Lower id, higher id and distance of the tile's pairs that share a bucket, a slice of points at a time."""
    ids, x, labels = tile["id"].to_numpy(), _doubles(tile["features"]), bucket_labels(_doubles(tile["keys"]))
    first = np.flatnonzero(tile["block"].to_numpy() == tile["first"][0].as_py())
    second = first if same_block else np.setdiff1d(np.arange(len(ids)), first)
    at = 0
    while at < len(first):
        cols = second[at:] if same_block else second
        rows = first[at:at + max(1, PAIR_SLICE // max(1, len(cols)))]
        together = _share_label(labels[:, rows], labels[:, cols])
        if same_block:
            together = np.triu(together, 1)
        one, other = np.nonzero(together)
        with np.errstate(over="ignore"):
            if len(one) * 8 > together.size:
                far = pairwise_distances(x[rows], x[cols])[together]
            else:
                far = pair_distances(x[rows], x[cols], one, other)
        a, b = ids[rows[one]], ids[cols[other]]
        apart = a != b
        yield np.minimum(a, b)[apart], np.maximum(a, b)[apart], far[apart]
        at += len(rows)


def pairs_in_tiles(hashed: DataFrame, scope, tile_rows: int = 4 * TILE_ROWS) -> DataFrame:
    """``scope + [id, neighbor_id, distance]``: every pair of hashed points that share a bucket, once.

    Pairs are sent on as they are found, so neither they nor their vectors are shuffled.
    """
    scope = list(scope)
    ship_package(hashed.sparkSession)
    tile = [*scope, "first", "second"]
    tiles = bucket_tiles(hashed, scope, tile_rows, ["id", "features"]).repartition(
        shuffle_partitions(hashed.sparkSession), *tile)
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in hashed.select(*scope).schema)

    def pairs(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _tile_pairs(pa.Table.from_batches(batches), key[-2] == key[-1]):
            yield pa.RecordBatch.from_arrays([*(pa.repeat(value, len(found[0])) for value in key[:-2]),
                                              *map(pa.array, found)], [*scope, "id", "neighbor_id", "distance"])

    return tiles.groupBy(*tile).applyInArrow(pairs, f"{schema}id long, neighbor_id long, distance double")


def _block_topk(x, ids, rows, cols, k, ties, labels=None, within=None):
    """Each of the points ``rows``' k nearest among ``cols`` (masks or slices), some rows at a time.

    Points with the same id are never neighbours. ``labels`` restrict pairs to shared buckets.
    """
    return nearest(x[rows], x[cols], ids[rows], ids[cols], k, ties,
                   None if labels is None else (labels[:, rows], labels[:, cols]),
                   None if within is None else within[rows])


def _pairs_topk(groups, ids, feats, ks, keys, k, ties):
    """Top-k inside many small one-block groups in one vectorised pass per chunk of pairs.

    Gives the same rows as running :func:`pairwise_distances` and :func:`select_topk` on each
    group, without a Python step per group. Yields (pack row, id, neighbor id, distance).
    """
    sizes = np.array([len(g) for g in groups])
    dims = np.array([len(feats[g[0]]) for g in groups])
    for dim in np.unique(dims):
        sel = np.flatnonzero(dims == dim)
        chunk = np.cumsum(sizes[sel] * sizes[sel]) // PAIR_CHUNK
        for c in np.unique(chunk):
            gs = sel[chunk == c]
            rows = np.concatenate([groups[i] for i in gs])
            s = sizes[gs]
            pt_start = np.repeat(np.cumsum(s) - s, s)
            pt_size = np.repeat(s, s)
            pi = np.repeat(np.arange(len(rows)), pt_size)
            pj = pt_start[pi] + np.arange(len(pi)) - np.repeat(np.cumsum(pt_size) - pt_size,
                                                                pt_size)
            sid = ids[rows]
            ok = sid[pi] != sid[pj]
            if keys is not None:
                with_keys = np.array([keys[r] is not None for r in rows])
                if with_keys.any():
                    kx = np.zeros((len(rows), len(keys[rows[with_keys][0]])), dtype=np.int64)
                    kx[with_keys] = _stack(keys[rows[with_keys]]).astype(np.int64)
                    t = kx.shape[1] // 2
                    eq = kx[pi] == kx[pj]
                    shared = (eq[:, :t] & eq[:, t:]).any(axis=1)
                    ok &= shared | ~with_keys[pi]
            pi, pj = pi[ok], pj[ok]
            x = _stack(feats[rows])
            acc = np.zeros(len(pi))
            for j in range(dim):
                diff = x[pi, j] - x[pj, j]
                acc += diff * diff
            d = np.sqrt(acc)
            nid = sid[pj]
            order = np.lexsort((nid, d, pi))
            pi, d, nid = pi[order], d[order], nid[order]
            if not len(pi):
                continue
            starts = np.flatnonzero(np.r_[True, pi[1:] != pi[:-1]])
            counts = np.diff(np.r_[starts, len(pi)])
            first = np.repeat(starts, counts)
            kk = (ks[rows].astype(np.int64) if ks is not None
                  else np.full(len(rows), k, dtype=np.int64))[pi]
            pos = np.arange(len(pi)) - first
            if ties == "row":
                keep = pos < kk
            else:
                kth = d[np.minimum(first + kk - 1, len(pi) - 1)]
                keep = (np.repeat(counts, counts) <= kk) | (d <= kth)
            yield rows[pi[keep]], sid[pi[keep]], nid[keep], d[keep]


def _ranked(out: pd.DataFrame, group: np.ndarray, k, dedupe: bool) -> pd.DataFrame:
    """Whole lists with a ``rank`` column, as :func:`rank_candidates` gives; points with the same id share one list."""
    ids, others = out["id"].to_numpy(), out["neighbor_id"].to_numpy()
    order = np.lexsort((others, out["distance"].to_numpy(), ids, group))
    if dedupe and len(order):
        same = [np.diff(v[order]) == 0 for v in (group, ids, others, out["distance"].to_numpy())]
        order = order[np.r_[True, ~np.logical_and.reduce(same)]]
    first = np.flatnonzero(np.r_[True, (np.diff(group[order]) != 0) | (np.diff(ids[order]) != 0)][:len(order)])
    rank = np.arange(1, len(order) + 1) - np.repeat(first, np.diff(first, append=len(order)))
    near = rank <= (k if np.isscalar(k) else k[order])
    return out.iloc[order[near]].assign(rank=rank[near].astype(np.int32))


def _make_kernel(sub_cols, scope_cols, k, ties, with_k=False, ranked=False, dedupe=False):
    """Builds the pandas function run once per pack of tiles.

    Optional input columns: ``_k`` (a per-group k instead of the constant), ``_keys``
    (bucket keys; only pairs sharing a bucket in some table are candidates) and ``_within``
    (a query's greatest distance).
    """

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        out_cols = [*scope_cols, "id", "neighbor_id", "distance", *(["_k"] if with_k else []),
                    *(["rank"] if ranked else [])]
        if pdf.empty:
            return pd.DataFrame({c: [] for c in out_cols})
        feats = pdf["features"].to_numpy()
        ids = pdf["id"].to_numpy(dtype=np.int64)
        blk = pdf["_blk"].to_numpy()
        role = pdf["_role"].to_numpy()
        g1s = pdf["_g1"].to_numpy()
        g2s = pdf["_g2"].to_numpy()
        ks = pdf["_k"].to_numpy() if "_k" in pdf.columns else None
        keys = pdf["_keys"].to_numpy() if "_keys" in pdf.columns else None
        within = pdf["_within"].to_numpy() if "_within" in pdf.columns else None
        res_src, res_id, res_nid, res_d = [], [], [], []
        groups = list(pdf.groupby(sub_cols, sort=False, dropna=False).indices.values())
        group_of = np.empty(len(pdf), dtype=np.int64)
        for number, idx in enumerate(groups):
            group_of[idx] = number
        small = [idx for idx in groups if len(idx) <= SMALL_GROUP and role[idx[0]] == 0
                 and g1s[idx[0]] == g2s[idx[0]]]
        if small:
            for src, a, b, d in _pairs_topk(small, ids, feats, ks, keys, k, ties):
                res_src.append(src)
                res_id.append(a)
                res_nid.append(b)
                res_d.append(d)
            done = {id(idx) for idx in small}
            groups = [idx for idx in groups if id(idx) not in done]
        for idx in groups:
            sid = ids[idx]
            g1, g2 = g1s[idx[0]], g2s[idx[0]]
            kk = int(ks[idx[0]]) if ks is not None else k
            if role[idx[0]] == 0:
                first = blk[idx] == g1
                sides = [(slice(None), slice(None))] if g1 == g2 else [(first, ~first), (~first, first)]
            else:
                asks = role[idx] == 1
                if asks.all() or not asks.any():
                    continue
                sides = [(asks, ~asks)]
            x = _stack(feats[idx])
            labels = (bucket_labels(_stack(keys[idx]).astype(np.int64))
                      if keys is not None and keys[idx[0]] is not None else None)
            parts = (part for rows, cols in sides for part in _block_topk(
                x, sid, rows, cols, kk, ties, labels, within[idx] if within is not None else None))
            for a, b, d in parts:
                res_src.append(np.full(len(a), idx[0]))
                res_id.append(a)
                res_nid.append(b)
                res_d.append(d)
        if not res_id:
            return pd.DataFrame({c: [] for c in out_cols})
        src = np.concatenate(res_src)
        out = pdf[list(scope_cols)].iloc[src].reset_index(drop=True)
        out["id"] = np.concatenate(res_id)
        out["neighbor_id"] = np.concatenate(res_nid)
        out["distance"] = np.concatenate(res_d)
        if with_k:
            out["_k"] = ks[src].astype(np.int32)
        if ranked:
            return _ranked(out, group_of[src], k if ks is None else ks[src], dedupe)
        return out

    return kernel


def _out_schema(df: DataFrame, scope_cols, with_k: bool = False, ranked: bool = False) -> T.StructType:
    fields = [df.schema[c] for c in scope_cols]
    return T.StructType(
        [
            *[T.StructField(f.name, f.dataType, True) for f in fields],
            T.StructField("id", T.LongType(), False),
            T.StructField("neighbor_id", T.LongType(), False),
            T.StructField("distance", T.DoubleType(), False),
            *([T.StructField("_k", T.IntegerType(), False)] if with_k else []),
            *([T.StructField("rank", T.IntegerType(), False)] if ranked else []),
        ]
    )


def _pack_column(key_cols, nb_small: bool, num_packs: int):
    h = F.xxhash64(*key_cols)
    small = F.pmod(h, F.lit(num_packs))
    large = F.lit(-1) - F.pmod(h, F.lit(_LARGE_PACK_SPACE))
    return F.when(nb_small, small).otherwise(large)


def _num_packs(spark: SparkSession, rows: int) -> int:
    """How many Python calls share the small groups: about ``PACK_ROWS`` rows each at most."""
    return max(shuffle_partitions(spark) * PACKS_PER_PARTITION, -(-rows // PACK_ROWS))


def _by_pack(rows: DataFrame) -> DataFrame:
    """Spreads packs over exactly ``spark.sql.shuffle.partitions`` tasks.

    The kernel's input is small in bytes but heavy in compute, so adaptive execution would
    merge its partitions into too few tasks; an explicit partition count is kept as is, and
    the grouping by pack reuses this partitioning without another shuffle.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), "_pack")


def tile_topk(points: DataFrame, group_cols, scope_cols, k: int, ties: str = "row",
              tile_rows: int = BLOCK_ROWS, k_col: str | None = None,
              keys_col: str | None = None, ranked: bool = False, dedupe: bool = False) -> DataFrame:
    """Per-tile top-k candidates of every point against the other points of its group.

    ``points`` has ``group_cols + ['id', 'features']``; ids are unique within a group and
    features have one length per group. Returns ``scope_cols + [id, neighbor_id, distance]``,
    where each point's true top k within its group is contained in its rows. Groups of one
    point are dropped. ``k_col`` names a column giving the group's own k (at most ``k``),
    returned as ``_k`` so that :func:`rank_candidates` keeps that many;
    ``keys_col`` names per-point bucket keys that restrict candidates to pairs sharing a
    bucket in some hash table; null keys (for a whole group) mean no restriction. With ``ranked``, for groups of at
    most ``tile_rows`` points, the lists are whole and numbered by ``rank``; ``dedupe`` is then that of
    :func:`rank_candidates`.
    """
    group_cols = list(group_cols)
    if not group_cols:
        points, group_cols = points.withColumn("_all", F.lit(0)), ["_all"]
    spark = points.sparkSession
    ship_package(spark)
    sizes = materialize(
        points.groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .withColumn("_nb", F.ceil(F.col("_n") / F.lit(tile_rows)).cast("int"))
    )
    small_rows = sizes.where(F.col("_nb") == 1).agg(F.sum("_n")).first()[0] or 0
    num_packs = _num_packs(spark, small_rows)
    sizes = sizes.drop("_n")
    blocks = (
        points.join(sizes, group_cols)
        .withColumn("_blk", F.pmod(F.xxhash64("id", F.lit(17)), F.col("_nb")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)))
        .withColumn("_g1", F.least("_blk", "_other"))
        .withColumn("_g2", F.greatest("_blk", "_other"))
        .withColumn("_role", F.lit(0))
    )
    sub_cols = [*group_cols, "_g1", "_g2"]
    blocks = blocks.withColumn(
        "_pack", _pack_column([F.col(c) for c in sub_cols], F.col("_nb") == 1, num_packs)
    ).select("_pack", *sub_cols, "_blk", "_role", "id", "features",
             *([F.col(k_col).alias("_k")] if k_col else []),
             *([F.col(keys_col).alias("_keys")] if keys_col else []))
    with_k = bool(k_col) and not ranked
    kernel = _make_kernel(sub_cols, scope_cols, k, ties, with_k, ranked, dedupe)
    return _by_pack(blocks).groupBy("_pack").applyInPandas(kernel, _out_schema(points, scope_cols, with_k, ranked))


def query_topk(queries: DataFrame, reference: DataFrame, group_cols, k: int,
               ties: str = "row", tile_rows: int = BLOCK_ROWS, keys_col: str | None = None,
               within_col: str | None = None) -> DataFrame:
    """Per-tile top-k of each query point among the reference points of its group.

    Both inputs have ``group_cols + ['id', 'features']``. A reference point with the same id
    as the query is skipped. Returns ``group_cols + [id, neighbor_id, distance]``. ``keys_col`` of both inputs
    is that of :func:`tile_topk`; ``within_col`` of the queries bounds the distance of what is returned.
    """
    group_cols = list(group_cols)
    scope_cols = list(group_cols)
    if not group_cols:
        queries, reference = queries.withColumn("_all", F.lit(0)), reference.withColumn(
            "_all", F.lit(0))
        group_cols = ["_all"]
    ship_package(queries.sparkSession)
    qn = queries.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_nq"))
    rn = reference.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_nr"))
    sizes = materialize(
        qn.join(rn, group_cols)
        .withColumn("_nbq", F.ceil(F.col("_nq") / F.lit(tile_rows)).cast("int"))
        .withColumn("_nbr", F.ceil(F.col("_nr") / F.lit(tile_rows)).cast("int"))
    )
    small = (F.col("_nbq") == 1) & (F.col("_nbr") == 1)
    small_rows = sizes.where(small).agg(F.sum(F.col("_nq") + F.col("_nr"))).first()[0] or 0
    num_packs = _num_packs(queries.sparkSession, small_rows)
    sizes = sizes.drop("_nq", "_nr")
    q = (
        queries.join(sizes, group_cols)
        .withColumn("_g1", F.pmod(F.xxhash64("id", F.lit(17)), F.col("_nbq")).cast("int"))
        .withColumn("_g2", F.explode(F.sequence(F.lit(0), F.col("_nbr") - 1)))
        .withColumn("_role", F.lit(1))
    )
    r = (
        reference.join(sizes, group_cols)
        .withColumn("_g2", F.pmod(F.xxhash64("id", F.lit(23)), F.col("_nbr")).cast("int"))
        .withColumn("_g1", F.explode(F.sequence(F.lit(0), F.col("_nbq") - 1)))
        .withColumn("_role", F.lit(2))
    )
    sub_cols = [*group_cols, "_g1", "_g2"]
    cols = [*sub_cols, "_nbq", "_nbr", "_role", "id", "features", *([F.col(keys_col).alias("_keys")] if keys_col else [])]
    bound = [F.col(within_col).alias("_within")] if within_col else []
    both = q.select(*cols, *bound).unionByName(
        r.select(*cols, *([F.lit(None).cast("double").alias("_within")] if within_col else [])))
    both = both.withColumn(
        "_pack", _pack_column([F.col(c) for c in sub_cols], small, num_packs)
    ).withColumn("_blk", F.col("_g1")).select("_pack", *sub_cols, "_blk", "_role", "id", "features",
                                          *(["_keys"] if keys_col else []), *(["_within"] if within_col else []))
    kernel = _make_kernel(sub_cols, scope_cols, k, ties)
    return _by_pack(both).groupBy("_pack").applyInPandas(kernel,
                                                        _out_schema(queries, scope_cols))


def rank_candidates(cands: DataFrame, scope_cols, k: int, dedupe: bool = False,
                    ties: str = "row") -> DataFrame:
    """Merges per-tile candidates into each point's k nearest, as ranked edges.

    ``ties='row'`` numbers neighbours 1..k by (distance, neighbor_id); a ``_k`` column (from
    :func:`tile_topk` with ``k_col``) lowers k per point set. With ``dedupe`` the same
    pair found in several tiles counts once. ``ties='rank'`` keeps every neighbour tied with
    the k-th distance and gives tied entries the same rank.
    """
    scope_cols = list(scope_cols)
    part = [*scope_cols, "id"]
    if "_k" in cands.columns:
        # the constant bound lets Spark drop rows before the shuffle
        limit = (F.col("rank") <= k) & (F.col("rank") <= F.col("_k"))
    else:
        limit = F.col("rank") <= k
    if ties == "rank":
        if dedupe:
            raise ValueError("tie-inclusive ranking needs candidates without repeats")
        w = Window.partitionBy(*part).orderBy("distance")
        ranked = cands.withColumn("rank", F.rank().over(w)).where(limit)
        return ranked.select(*part, F.col("rank").cast("int").alias("rank"), "neighbor_id",
                             "distance")
    w = Window.partitionBy(*part).orderBy("distance", "neighbor_id")
    if dedupe:
        ranked = cands.withColumn("rank", F.dense_rank().over(w)).where(limit)
        ranked = ranked.dropDuplicates([*part, "rank"])
    else:
        ranked = cands.withColumn("rank", F.row_number().over(w)).where(limit)
    return ranked.select(*part, F.col("rank").cast("int").alias("rank"), "neighbor_id", "distance")
