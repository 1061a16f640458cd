"""The tree of all turn sequences that logged conversations begin with.

Training on conversations that share their first turns repeats those turns. The tree has one node per distinct
prefix, so packing can store or compute each prefix once; ``saved_tokens`` says what that is worth.

Most prefixes belong to one conversation only. A count-min sketch over prefix digests proves that for nearly all of
them: an estimate of one can't be too low. From the first such prefix on, a conversation's nodes are its own and
are emitted where they stand. Only prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lofkit.session import materialize, ship_package

#: What names a prefix: its number of turns and two 64-bit digests of them.
PREFIX = ["depth", "a", "b"]
PARENT = ["depth - 1 AS depth", "parent_a AS a", "parent_b AS b"]


class Trie(NamedTuple):
    """``nodes`` has one row per prefix, ``ends`` one per conversation, with the node at which it ends."""

    nodes: DataFrame
    ends: DataFrame


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, depth, tokens, is_end`` and digests for every prefix of every conversation, from depth 0.

    ``tokens`` counts the code points of the prefix's last text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *(F.xxhash64(F.lit(salt), role, text).alias(name) for salt, name in ((1, "x"), (2, "y"))),
        F.length(text).cast("long").alias("tokens"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    numbered = hashed.withColumn("depth", F.row_number().over(order).cast("long")).withColumns(
        {name: F.xxhash64(name, "depth") for name in ("x", "y")})
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    deeper = numbered.withColumns({"a": F.expr("bit_xor(x)").over(so_far), "b": F.expr("bit_xor(y)").over(so_far),
                                   "is_end": F.lead("depth").over(so_far).isNull()})
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(
        conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    roots = ids.where(F.col("conv_id").isNotNull()).distinct().join(
        turns.select("conv_id").distinct().withColumn("has_turns", F.lit(True)), "conv_id", "left").select(
            "conv_id", *(zero.alias(name) for name in ("depth", "tokens", "a", "b", "parent_a", "parent_b")),
            F.col("has_turns").isNull().alias("is_end"))
    return deeper.select("conv_id", "depth", "tokens", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"),
                         F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"), "is_end").unionByName(roots)


def crowded_cells(prefixes: DataFrame, width: int) -> np.ndarray:
    """The count-min sketch of all prefixes, as one bit per counter: set where it stands above one.

    Two rows of ``width`` counters make 2 * width bits on the driver, however many prefixes there are.
    """
    cells = prefixes.where(F.col("depth") > 0).select(F.explode(F.array(
        F.pmod("a", F.lit(width)), F.pmod("b", F.lit(width)) + width)).alias("cell"))
    crowded = cells.groupBy("cell").count().where(F.col("count") > 1)
    words = crowded.groupBy(F.shiftright("cell", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(cell & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(2 * width // 64 + 1, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits


def _maybe_shared(bits, width: int) -> Callable[[Column, Column], Column]:
    """Whether the sketch's estimate for a prefix, its lowest counter, is above one."""
    @F.pandas_udf("boolean")
    def estimate(a: pd.Series, b: pd.Series) -> pd.Series:
        above = np.ones(len(a), bool)
        for row, digest in enumerate((a, b)):
            cell = digest.to_numpy(np.int64) % width + row * width
            above &= (bits.value[cell >> 6] >> (cell & 63) & 1).astype(bool)
        return pd.Series(above)
    return estimate


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = 1 << 24) -> Trie:
    """The tree of all prefixes of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``nodes``: ``conv_id`` (the smallest conversation starting with the prefix; with ``depth`` it names the node),
    ``depth`` (turns in the prefix; the root has 0), ``parent_conv_id`` (null at the root), ``n_convs``
    (conversations starting with it), ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself
    included) and ``saved_tokens``: over its subtree, the code points of each node's last text times the
    conversations beyond the first that have it. ``ends``: ``conv_id, depth`` of a node and ``member``, a
    conversation that ends there.

    Turns are ordered by ``turn``, nulls first; ties in an order given by their contents. Null roles and texts
    count as empty; repeated rows are repeated turns; rows without ``conv_id`` are left out. ``conversations`` may
    name further ones, which have no turns. Empty tables give no rows.

    ``width`` counters per row of the sketch suit about as many prefixes. With more the results stay
    the same, but more prefixes are shuffled.
    """
    spark = turns.sparkSession
    ship_package(spark)
    prefixes = materialize(conversation_prefixes(turns, conversations))
    shared = _maybe_shared(spark.sparkContext.broadcast(crowded_cells(prefixes, width)), width)
    path = Window.partitionBy("conv_id").orderBy("depth")
    marked = prefixes.withColumn("own", (F.col("depth") > 0) & ~shared("a", "b")).withColumn(
        "own", F.max("own").over(path))
    marked = materialize(marked.withColumn("branches", F.col("own") & ~F.lag("own").over(path)))
    tails, members = marked.where("own"), marked.where(~F.col("own"))

    groups = materialize(members.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("tokens").alias("tokens"),
        F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b")))
    below = groups.where("depth > 0").selectExpr(*PARENT).unionByName(tails.where("branches").selectExpr(*PARENT))
    nodes = materialize(groups.join(below.groupBy(*PREFIX).agg(F.count("*").alias("n_children")), PREFIX, "left")
                        .fillna(0, ["n_children"]))

    # Each node's savings are booked on its smallest conversation, and each leaf on one, so a subtree's sum is a sum
    # over its members.
    saved = (F.col("n_convs") - 1) * F.col("tokens")
    booked = nodes.select("conv_id", saved.alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaves"))
    booked = booked.unionByName(tails.where("branches").select(
        "conv_id", F.lit(0).cast("long").alias("saved"), F.lit(1).cast("long").alias("leaves")))
    totals = booked.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    sums = members.select("conv_id", *PREFIX).join(totals, "conv_id").groupBy(*PREFIX).agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("n_leaves"))
    above = F.coalesce(F.sum(saved).over(path.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    named = nodes.withColumn("above", above).join(sums, PREFIX)

    parents = groups.select(*PREFIX, F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]

    def with_parent(rows: DataFrame) -> DataFrame:
        rows = rows.withColumnsRenamed({"depth": "_depth", "a": "_a", "b": "_b"})
        return rows.join(parents, [rows["_depth"] - 1 == parents["depth"], rows["parent_a"] == parents["a"],
                                   rows["parent_b"] == parents["b"]], "left").drop("depth").withColumnRenamed(
                                       "_depth", "depth")

    one, nothing = F.lit(1).cast("long"), F.lit(0).cast("long")
    own = {"n_convs": one, "n_children": (~F.col("is_end")).cast("long"), "n_leaves": one, "saved_tokens": nothing}
    found = with_parent(named.withColumn("saved_tokens", F.col("saved") - F.col("above"))).select(*columns)
    found = found.unionByName(with_parent(tails.where("branches").withColumns(own)).select(*columns))
    found = found.unionByName(tails.where(~F.col("branches")).withColumns(
        own | {"parent_conv_id": F.col("conv_id")}).select(*columns))
    ends = members.where("is_end").select(*PREFIX, F.col("conv_id").alias("member")).join(
        groups.select(*PREFIX, "conv_id"), PREFIX).select("conv_id", "depth", "member")
    return Trie(found, ends.unionByName(tails.where("is_end").select(
        "conv_id", "depth", F.col("conv_id").alias("member"))))


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per run of rows with equal ``conv_id`` and ``depth``, over their comma-joined pieces."""
    names, key, digest = ["conv_id", "depth", "ends_sha256"], None, None
    for batch in batches:
        done = []
        for *own, piece in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "depth", "piece"))):
            if own == key:
                digest.update(b",")
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = own, hashlib.sha256()
            digest.update(piece.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*key, digest.hexdigest())], names)


def hash_members(ends: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256``: the SHA-256 of each node's members in ascending order, joined by commas.

    Members are first joined in pieces of neighbouring ids; the hash then runs over a node's pieces one by
    one, so a node with very many members is never held in memory.
    """
    ids = F.transform(F.array_sort(F.collect_list("member")), lambda x: x.cast("string"))
    pieces = ends.groupBy("conv_id", "depth", F.shiftright("member", 12).alias("part")).agg(
        F.array_join(ids, ",").alias("piece"))
    return pieces.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part").mapInArrow(
        _hash_runs, "conv_id long, depth long, ends_sha256 string")
