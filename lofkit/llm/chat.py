"""Chat logs as training texts, without the snapshots that a growing conversation leaves behind.

A service that logs the whole conversation after every turn stores each one many times, each time a
little longer. Rolling hashes of the turns find the logged conversations that another one continues;
only those that nothing continues are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lofkit.session import materialize


def _turn_hash(salt: int) -> Column:
    """Hash of a turn's position, role and text; nulls differ from empty values."""
    return F.xxhash64(F.lit(salt), "position", F.col("role").isNull(), "role",
                      F.col("text").isNull(), "text")


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Numbers each conversation's turns and adds the rolling hash of all turns so far.

    The hashes of the turns, each with its position, are combined by exclusive or, so the running value
    names the exact sequence up to a turn. Two 64-bit values make chance matches negligible. Turns are
    ordered by ``turn``, then role and text, nulls first; a turn that is logged twice counts once.
    """
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.withColumn("position", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return (numbered.withColumns({"_a": _turn_hash(1), "_b": _turn_hash(2)})
            .withColumns({"prefix": F.struct(F.expr("bit_xor(_a)").over(so_far).alias("a"),
                                             F.expr("bit_xor(_b)").over(so_far).alias("b")),
                          "next": F.lead("position").over(order)}).drop("_a", "_b"))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """The conversations that no other one continues, as ``conv_id``, ``n_turns`` and ``copies``.

    Of equal conversations the one with the smallest id stays; ``copies`` counts them all.
    """
    ends = (prefixes.where(F.col("next").isNull())
            .groupBy("prefix", F.col("position").alias("n_turns"))
            .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")))
    continued = prefixes.where(F.col("next").isNotNull()).select(
        "prefix", F.col("position").alias("n_turns")).distinct()
    return ends.join(continued, ["prefix", "n_turns"], "left_anti").select(
        "conv_id", "n_turns", "copies")


def render_conversations(turns: DataFrame, turn_format: str = "<|%s|>\n%s\n",
                         unknown_role: str = "unknown") -> DataFrame:
    """One training text per conversation that no other logged conversation continues.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null role is
    rendered as ``unknown_role`` and a null text as empty. Rows without a ``conv_id`` belong to no
    conversation and are left out. An empty table gives an empty result. A conversation is rendered in
    one piece, so each must fit into a task.
    """
    prefixes = materialize(turn_prefixes(turns.where(F.col("conv_id").isNotNull())))
    kept = materialize(maximal_conversations(prefixes))
    line = F.format_string(turn_format, F.coalesce("role", F.lit(unknown_role)),
                           F.coalesce("text", F.lit("")))
    texts = (prefixes.join(kept.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("position", line.alias("line")))).alias("lines")))
    return kept.join(texts, "conv_id").select(
        "conv_id", "n_turns", "copies",
        F.array_join(F.transform("lines", lambda x: x["line"]), "").alias("text"))
