"""Mixing sources to target weights.

A mixture takes whole documents, some of them several times, so that each source's share of all
words comes to its target. It is laid out over output shards by a splitting tree: each source's
share is a number of equal blocks; every tree node deals its blocks to its two halves by drawing
without replacement (a multivariate hypergeometric draw of the sources' quotas), so that each leaf,
an output shard, gets an exact quota of each source. A source's blocks are disjoint stretches of its
documents in hashed order, and a shard's documents are again put in hashed order.

Only sums per source and per hash cell are shuffled. A source that holds a third of all rows is
summed in 1,024 cells, and no step sorts or collects a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lofkit.llm.columns import SPACED_WORD, broadcast_if_small, replace_columns
from lofkit.session import materialize

CELL_BITS = 10


def document_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def place(columns: list[Column], salt: int) -> Column:
    """A row's place in a source's permuted order, from 0 to under 2**62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *columns), 2)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Each source's size and target in words.

    ``weights`` repeat over the sources in code-point order, null last. The targets share the size of
    the whole corpus by weight, and stop at ``most`` times the source's size; what is cut off goes to
    the other sources by weight. With the sources sorted by cap per weight, the final rate (words per
    weight) is the largest of "what the sources before this one leave, per remaining weight".

    ``sizes`` has one row per source, so the one-task window here orders sources, not documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    picked = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", picked).withColumn("cap", most * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rest = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return (weighed.withColumn("rate", left / rest)
            .withColumn("rate", F.max("rate").over(every))
            .withColumn("target", F.least("cap", F.col("rate") * F.col("weight")))
            .select("source", "source_size", "target", "weight"))


def _draws(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How each source's documents are drawn: all of them ``rounds`` times, once more those whose
    place is up to ``upto``, and once more the one at ``closing``, which fills the gap best."""
    shift = 62 - CELL_BITS
    plan = targets.withColumn("rounds", _rounds())
    plan = plan.withColumn("gap", F.greatest(
        F.lit(0.0), F.col("target") - F.col("rounds") * F.col("source_size")))
    cell = F.shiftright("place", shift).alias("cell")
    running = Window.partitionBy("source").orderBy("cell")
    cells = (sizes.groupBy("source", cell).agg(F.sum("size").alias("words"))
             .withColumn("upto_cell", F.sum("words").over(running)))
    plan = _by_source(plan, cells, "inner").where(
        (F.col("upto_cell") > F.col("gap")) & (F.col("upto_cell") - F.col("words") <= F.col("gap"))
    ).select(*plan.columns, "cell", (F.col("gap") - F.col("upto_cell") + F.col("words")).alias("open"))
    # Sources whose gap no cell crosses have no words or no gap: they keep their full rounds.
    inside = sizes.withColumn("cell", cell)
    plan = materialize(plan)
    edges = plan.select(F.col("source").alias("_s"), F.col("cell").alias("_c"), "open")
    own = inside.join(broadcast_if_small(edges), F.col("source").eqNullSafe(F.col("_s"))
                      & (F.col("cell") == F.col("_c")))
    up = Window.partitionBy("source").orderBy("place")
    edge = (own.withColumn("upto", F.sum("size").over(up)).where(F.col("upto") <= F.col("open"))
            .groupBy("source").agg(F.max("place").alias("edge"), F.max("upto").alias("filled")))
    plan = _by_source(plan, edge, "left")
    plan = plan.withColumn("upto", F.coalesce("edge", F.shiftleft("cell", shift) - 1)).withColumn(
        "open", F.col("open") - F.coalesce("filled", F.lit(0)))
    plan = materialize(plan)
    later = _by_source(sizes, broadcast_if_small(plan.select("source", "upto", "open")), "inner").where(
        (F.col("place") > F.col("upto")) & (F.col("size") > 0)
        & (F.abs(F.col("size") - F.col("open")) < F.col("open")))
    closing = later.groupBy("source").agg(F.min_by(
        "place", F.struct(F.abs(F.col("size") - F.col("open")), "place")).alias("closing"))
    return _by_source(plan, closing, "left").select("source", "upto", "closing")


def _by_source(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Joins on ``source``, where null equals null."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def _shard_blocks(targets: DataFrame, shards: int, blocks_per_shard: int, seed: int) -> DataFrame:
    """For each source the shard of each of its blocks, by a splitting tree over the shards.

    There are about ``shards * blocks_per_shard`` blocks and at least one per source. A node over
    several shards deals its blocks to its halves in proportion to their shards, to the block.
    """
    total = F.greatest(F.sum("target").over(Window.partitionBy()), F.lit(1e-9))
    quota = F.greatest(F.lit(1), F.round(F.col("target") / total * shards * blocks_per_shard))
    # A few thousand rows and one per source: one task, so that no level shuffles them.
    blocks = targets.coalesce(1).withColumn("quota", quota.cast("int")).select(
        "source", F.explode(F.sequence(F.lit(0), F.col("quota") - 1)).alias("block"),
        F.lit(0).alias("low"), F.lit(shards).alias("high"))
    for level in range(max(shards - 1, 0).bit_length()):
        node = Window.partitionBy("low", "high")
        drawn = F.row_number().over(node.orderBy(
            F.xxhash64(F.lit(seed + level), "source", "block"), "source", "block"))
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        first = F.round(F.count("*").over(node) * (middle - F.col("low"))
                        / (F.col("high") - F.col("low")))
        blocks = blocks.select("source", "block", "low", "high", middle.alias("middle"),
                               (drawn <= first).alias("left"))
        blocks = blocks.select(
            "source", "block", F.when(F.col("left"), F.col("low")).otherwise(F.col("middle")).alias("low"),
            F.when(F.col("left") & (F.col("middle") > F.col("low")), F.col("middle"))
            .otherwise(F.col("high")).alias("high"))
    ordered = F.array_sort(F.collect_list(F.struct("block", F.col("low").alias("shard"))))
    return blocks.groupBy("source").agg(F.transform(ordered, lambda x: x["shard"]).alias("block_shards"))


def plan_mixture(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0,
                 shards: int = 32, blocks_per_shard: int = 64, seed: int = 11) -> DataFrame:
    """One row per source that says how ``draw_documents`` takes its documents."""
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(by_source, weights, most))
    plan = _by_source(targets, _draws(sizes, targets), "left")
    plan = _by_source(plan, _shard_blocks(targets, shards, blocks_per_shard, seed), "left")
    return materialize(plan.withColumn("rounds", _rounds()))


def draw_documents(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``draws`` to rows with a ``source`` and a ``place``."""
    packed = plan.select(F.col("source").alias("_source"),
                         F.struct(*plan.columns).alias("_plan"))
    p, at = F.col("_plan"), F.col("place")
    extra = F.coalesce((at <= p["upto"]) | (at == p["closing"]), F.lit(False)).cast("int")
    turns = p["rounds"] + extra
    span = F.greatest(F.lit(1e-9), p["target"] / F.greatest(p["source_size"], F.lit(1)))
    blocks = F.size(p["block_shards"])

    def draw(turn: Column) -> Column:
        along = turn + _unit(F.when(turn < p["rounds"], F.xxhash64(at, turn)).otherwise(
            F.shiftleft(at, 2)))
        block = F.least(blocks - 1, F.floor(along / span * blocks)).cast("int")
        return F.struct(F.get(p["block_shards"], block).alias("shard"),
                        F.xxhash64(at, turn).alias("rank"))

    draws = F.when(turns > 0, F.transform(F.sequence(F.lit(0), turns - 1), draw)).otherwise(
        F.array().cast("array<struct<shard:int,rank:bigint>>"))
    joined = rows.join(broadcast_if_small(packed), rows["source"].eqNullSafe(F.col("_source")))
    return replace_columns(joined, {"source_size": p["source_size"], "target": p["target"],
                                    "draws": draws}).drop("_source", "_plan")


def mixed_documents(docs: DataFrame, seed: int = 11, **options) -> DataFrame:
    """The mixture: a row of ``docs`` for each time it is drawn, with its ``shard`` and ``rank``.

    Sorting each shard by ``rank`` gives its training order. Options are those of ``plan_mixture``.

    Each source's drawn words differ from its target by less than the size of one document. Null is a
    source of its own. A null or empty text has no words; it goes with the documents around it, and a
    source without words is left out. Rows that are equal in ``doc_id``, ``source`` and ``text`` are
    drawn together. An empty table gives an empty result. Input columns named like an added one are
    replaced.
    """
    plan = plan_mixture(document_sizes(docs, seed), seed=seed, **options)
    rows = docs.select(F.struct(*map(_quoted, docs.columns)).alias("_row"), "source",
                       _own_place(docs, seed).alias("place"))
    drawn = draw_documents(rows, plan).select("_row", F.explode("draws").alias("_draw"))
    own = drawn.select("_draw", *(F.col("_row")[name].alias(name) for name in docs.columns))
    return replace_columns(own, {"shard": F.col("_draw")["shard"],
                                 "rank": F.col("_draw")["rank"]}).drop("_draw")


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def _rounds() -> Column:
    """How often a source is taken whole."""
    return F.when(F.col("source_size") > 0, F.floor(
        F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("int")


def _unit(hashed: Column) -> Column:
    """A 64-bit hash as a fraction from 0 to 1."""
    return F.shiftrightunsigned(hashed, 11) / float(1 << 53)


def _own_place(docs: DataFrame, seed: int) -> Column:
    return place([docs["doc_id"], docs["source"], docs["text"]], seed)


def document_sizes(docs: DataFrame, seed: int = 11) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words, with the place in the permuted order."""
    sizes = docs.select("doc_id", "source", document_words(F.col("text")).alias("size"),
                        _own_place(docs, seed).alias("place"))
    return materialize(sizes)
