"""Groups of near-identical documents by circulant MinHash and exact comparison.

A document is the set of its word shingles. Signatures come from two permutations only [Li and Li,
C-MinHash, 2022]: the first scatters the shingles, the second, shifted round by k, gives coordinate k.
Documents that agree on a whole band of coordinates may be near copies. Those candidates' texts are
brought together and compared exactly, all shingles against all, in tiles of bounded size.

Equal sets count as one from the start, so thousands of exact copies cost no more than one. Neither
pairs nor links within a group are ever listed: a tile reports for each text the smallest it is tied to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lofkit.llm.columns import broadcast_if_small
from lofkit.llm.text_arrays import SPACES, mix, shingles, text_slices, words
from lofkit.operators.components import connected_components
from lofkit.session import materialize

#: A pair with similarity 0.8 shares none of 30 bands of 5 with a chance below one in 100,000; with 6 rows to
#: a band, which bring fewer unlike texts together, the same holds from 0.83 on.
BANDS, BAND_ROWS = 30, 5


def _per_text(values: np.ndarray, starts: np.ndarray, combine: np.ufunc) -> np.ndarray:
    """``combine`` over each text's values, which must not be empty."""
    return combine.reduceat(values, starts[:-1])


def signatures(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """``size`` circulant MinHash coordinates of each (non-empty) set of 64-bit shingle hashes."""
    scattered = (mix(values) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts) - 1, size), np.uint32)
    x, shifted = np.empty_like(scattered), np.empty_like(scattered)
    for k in range(size):
        np.add(scattered, np.uint32(k), out=x)  # the circular shift: addition modulo 2**32
        for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):  # the second permutation
            np.right_shift(x, np.uint32(shift), out=shifted)
            np.bitwise_xor(x, shifted, out=x)
            np.multiply(x, np.uint32(factor), out=x)
        out[:, k] = _per_text(x, starts, np.minimum)
    return out


def _sign(size: int, bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]],
                                                        Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, first in text_slices(batch.column("text")):
                hashes, _, _, bounds = words(data, first, SPACES)
                values, starts = shingles(hashes, bounds, size)
                counts = np.diff(starts)
                full = np.flatnonzero(counts)
                own, keys = np.zeros(len(counts), np.uint64), np.zeros((len(full), bands), np.uint64)
                if len(full):
                    edges = np.append(starts[full], len(values))
                    own[full] = mix(_per_text(mix(values + np.uint64(1)), edges, np.add)
                                    + counts[full].astype(np.uint64))
                    found = signatures(values, edges, bands * rows).reshape(len(full), bands, rows)
                    keys += np.arange(bands, dtype=np.uint64)
                    for k in range(rows):
                        keys = mix(keys * np.uint64(0xA0761D6478BD642F) + found[:, :, k])
                ends = np.zeros(len(counts) + 1, np.int32)
                ends[1:] = np.cumsum((counts > 0) * bands)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(counts)), pa.array(counts),
                     pa.array(own.view(np.int64), mask=counts == 0),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64).ravel()))],
                    ["doc_id", "n_shingles", "text_set", "bands"])
    return sign


def _tied(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one that it is tied to by links, itself if none.

    With two blocks present only pairs across them are compared; each block has a tile of its own.
    """
    n, size = len(sets), np.array([len(s) for s in sets])
    sides = [np.flatnonzero(blocks == b) for b in np.unique(blocks)]
    left, right = sides[0], sides[-1]
    shingle, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), size)
    shared = np.bincount(column, minlength=len(shingle)) > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), 4096):  # shingles by the block, to bound the memory
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((n, 4096), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        both += has[left] @ has[right].T
    both = both.astype(np.int64)
    linked = 100 * both >= percent * (size[left][:, None] + size[right][None, :] - both)
    x, y = np.nonzero(linked)
    x, y = left[x], right[y]
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, x, label[y])
        np.minimum.at(new, y, new[x])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(size: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    def compare(rows: pa.Table) -> pa.Table:
        sets: dict[int, np.ndarray] = {}
        wanted = rows["text_set"].to_numpy()
        for row, data, first in text_slices(rows["text"]):
            hashes, _, _, bounds = words(data, first, SPACES)
            values, starts = shingles(hashes, bounds, size)
            for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
                if b > a:
                    own = mix(mix(values[a:b] + np.uint64(1)).sum(keepdims=True) + np.uint64(b - a))
                    if own.view(np.int64)[0] == wanted[row + i]:  # else another text under a repeated id
                        sets[row + i] = values[a:b]
        at = np.array(sorted(sets, key=lambda i: wanted[i]), np.int64)
        out = [np.zeros((0, 2), np.int64)]
        tiles = np.stack([rows[c].to_numpy()[at] for c in ("cluster", "tile")], 1)
        _, first = np.unique(np.column_stack([tiles, wanted[at]]), axis=0, return_index=True)
        first.sort()  # rows that repeat an id and its text count once
        at, tiles = at[first], tiles[first]
        blocks = rows["block"].to_numpy()[at]
        _, tile = np.unique(tiles, axis=0, return_inverse=True)
        tile = tile.ravel()
        order = np.argsort(tile, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(tile[order])) + 1):
            if len(part) > 1:
                label = _tied([sets[i] for i in at[part]], blocks[part], percent)
                own = wanted[at[part]]
                out.append(np.stack([own, own[label]], 1)[label != np.arange(len(part))])
        links = np.concatenate(out)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})
    return compare


def _tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Deals each candidate cluster to tiles: pairs of blocks of at most about ``tile_rows`` texts.

    ``members`` has ``text_set`` and ``cluster``. Small clusters share a task call (``pack``).
    """
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n"))
    n = members.count()
    of = members.join(sizes, "cluster").withColumn("blocks", F.ceil(F.col("n") / tile_rows).cast("int"))
    of = of.withColumn("block", F.pmod(F.xxhash64("text_set"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    of = of.select("text_set", "doc_id", "cluster", "block", "blocks", other)
    tile = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    pack = F.when(F.col("blocks") > 1, F.xxhash64("cluster", tile)).otherwise(
        F.pmod(F.xxhash64("cluster"), F.lit(1 + n // tile_rows * 4)))
    return of.select("text_set", "doc_id", "cluster", "block", tile.alias("tile"), pack.alias("pack"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          bands: int = BANDS, band_rows: int = BAND_ROWS, tile_rows: int = 1000
                          ) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Two documents are linked if their sets of ``shingle_words``-word shingles (case of A-Z aside) have at
    least ``percent`` per cent of their union in common. ``component_id`` is the smallest ``doc_id`` that links
    reach; only that document is ``kept``. A text of fewer words is one shingle; null and blank texts have no
    shingle and no link. A document without an id is compared like any other, but cannot stand for a group:
    where it has no id to point to, ``component_id`` is null, and ``kept`` is true. Rows that repeat an id are
    treated alike. An empty table gives an empty result.
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, text_set long, bands array<long>"
    signed = materialize(docs.select("doc_id", "text").mapInArrow(
        _sign(shingle_words, bands, band_rows), schema))
    classes = materialize(signed.where(F.col("text_set").isNotNull()).groupBy("text_set").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")))

    keys = classes.select("text_set", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("text_set").alias("b"), F.max("text_set").alias("most")
                                      ).where(F.col("b") != F.col("most")).drop("most")
    candidates = keys.join(shared, "band").select(F.col("text_set").alias("a"), "b")
    clusters = connected_components(candidates)
    clusters = materialize(clusters.unionByName(
        clusters.select(F.col("root").alias("node"), "root").distinct()))
    members = materialize(classes.drop("bands").join(clusters, classes["text_set"] == clusters["node"])
                          .select("text_set", "doc_id", F.col("root").alias("cluster")))
    tiled = materialize(_tiles(members, tile_rows))
    compared = docs.select(F.col("doc_id").alias("_id"), "text").join(
        broadcast_if_small(tiled), F.col("_id").eqNullSafe(F.col("doc_id"))).drop("_id", "doc_id")
    links = compared.groupBy("pack").applyInArrow(_compare(shingle_words, percent), "a long, b long")

    groups = materialize(connected_components(links))
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    named = groups.join(members.select(F.col("text_set").alias("node"), "doc_id"), "node")
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    linked = named.join(smallest, "root").select(F.col("node").alias("text_set"), "smallest")
    ids = classes.drop("bands").join(linked, "text_set", "left").select(
        F.col("text_set").alias("_set"), F.coalesce("smallest", "doc_id").alias("component_id"))
    out = signed.drop("bands").join(ids, F.col("text_set") == F.col("_set"), "left")
    component = F.when(F.col("text_set").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of near copies; see ``near_duplicate_groups``.

    Rows are told apart by id and text, so a repeated or missing id neither drops another text nor keeps a copy.
    The row with the smallest id stays, one without an id only if no row of the group has any. Rows without
    a word belong to no group and stay.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key"))
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), **options)
    rows = groups.where(F.col("n_shingles") > 0).groupBy(
        F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.text_key").alias("_key")).agg(
            F.bool_and("kept").alias("kept"), F.count("*").alias("copies"))
    treated = materialize(rows.where(~F.col("kept") | (F.col("copies") > 1)))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key"))
    single = docs.join(broadcast_if_small(treated.drop("kept", "copies")), same, "left_anti")
    repeated = treated.where("kept").drop("kept", "copies")
    if repeated.isEmpty():
        return single
    one = docs.join(broadcast_if_small(repeated), same).dropDuplicates(["_id", "_key"]).drop("_id", "_key")
    return single.unionByName(one)
