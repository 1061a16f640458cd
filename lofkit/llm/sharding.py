"""Contiguous output shards of near-equal bytes.

Documents get a place in one global order, which is cut into cells of about two thousand documents.
Prefix sums over the cells' byte totals and then inside each cell give every document its position in
bytes, and equal cuts of that line give the shards. Documents with equal texts lie next to each other
and stay in one shard, unless together they are larger than the longest document and hold a noticeable part of a
shard: such a group is dealt out one document at a time, so one text that makes up a third of the corpus fills no
cell and no shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lofkit.llm.columns import broadcast_if_small, replace_columns
from lofkit.session import materialize

#: High bits of a place that name the group of cells summed together.
GROUP_BITS = 10


def stored_bytes(text: Column, overhead: int = 16) -> Column:
    """UTF-8 bytes of a text (null: none) plus what each stored document costs besides."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead


def shard_rows(rows: DataFrame, size: str, text_key: str, shards: int = 40,
               group_share: float = 0.02, rows_per_cell: int = 2000) -> DataFrame:
    """Adds ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard) to ``rows``.

    ``size`` names a column of positive bytes, ``text_key`` one of 64-bit text hashes; ``doc_id``
    orders and spreads equal texts. Groups of equal texts are kept together while they are no larger than the
    largest row or hold at most ``group_share`` of a shard. Rows that are equal throughout get slots in any order. An empty table
    gives an empty result.
    """
    narrow = materialize(rows.select(F.col(size).alias("size"), F.col(text_key).alias("text_key"),
                                     "doc_id"))
    total = narrow.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"),
                       F.max("size").alias("largest")).first()
    target = max(1.0, (total["bytes"] or 0) / shards)
    # At most shards / group_share groups can be this large.
    heavy = broadcast_if_small(materialize(
        narrow.groupBy("text_key").agg(F.sum("size").alias("bytes"))
        .where(F.col("bytes") > max(group_share * target, total["largest"] or 0)).select(F.col("text_key").alias("_heavy"))))
    bits = (total["rows"] // rows_per_cell).bit_length() + GROUP_BITS

    def in_cells(df: DataFrame, size: str, text_key: str) -> DataFrame:
        key = F.when(F.col("_heavy").isNull(), F.xxhash64(text_key)).otherwise(
            F.xxhash64(text_key, "doc_id"))
        df = df.join(heavy, df[text_key] == F.col("_heavy"), "left")
        return df.withColumns({"_size": F.col(size), "_key": key}).drop("_heavy").withColumn(
            "_cell", F.shiftrightunsigned("_key", 64 - bits))

    starts = broadcast_if_small(materialize(_cell_starts(
        in_cells(narrow, "size", "text_key"), bits)))

    def in_shards(df: DataFrame) -> DataFrame:
        """Finds each row's shard and its rank in the global order, inside the cells."""
        df = df.repartition(F.col("_cell")).join(starts, F.col("_cell") == F.col("_of"))
        order = Window.partitionBy("_cell").orderBy("_key", "doc_id")
        upto = order.rowsBetween(Window.unboundedPreceding, 0)
        same = Window.partitionBy("_cell", "_key")
        df = df.withColumns({"_end": F.sum("_size").over(upto),
                             "_rank": F.col("_rows") + F.row_number().over(order)})
        middle = F.col("_bytes") + (F.min(F.col("_end") - F.col("_size")).over(same)
                                    + F.max("_end").over(same)) / 2
        return df.withColumn("_shard", F.least(F.lit(shards - 1),
                                               F.floor(middle / target)).cast("int"))

    firsts = materialize(in_shards(in_cells(narrow, "size", "text_key")).groupBy(
        F.col("_shard").alias("_s")).agg(F.min("_rank").alias("_first")))
    out = in_shards(in_cells(rows, size, text_key)).join(
        F.broadcast(firsts), F.col("_shard") == F.col("_s"))  # a row per shard
    new = {"shard": F.col("_shard"), "slot": F.col("_rank") - F.col("_first")}
    return replace_columns(out, new).select(
        *(f"`{name}`" for name in rows.columns if name.lower() not in new), *new)


def _cell_starts(placed: DataFrame, bits: int) -> DataFrame:
    """Bytes and rows before each cell: prefix sums over groups of cells, then inside each group."""
    cells = materialize(placed.groupBy("_cell").agg(
        F.sum("_size").alias("bytes"), F.count("*").alias("rows")).withColumn(
            "_group", F.shiftright("_cell", bits - GROUP_BITS)))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    inner = Window.partitionBy("_group").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)

    def prefix(column: str, over: Window) -> Column:
        return F.coalesce(F.sum(column).over(over), F.lit(0))

    groups = cells.groupBy("_group").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    groups = groups.select("_group", prefix("bytes", before).alias("group_bytes"),
                           prefix("rows", before).alias("group_rows"))
    return cells.join(F.broadcast(groups), "_group").select(  # 2 ** GROUP_BITS rows at most
        F.col("_cell").alias("_of"),
        (F.col("group_bytes") + prefix("bytes", inner)).alias("_bytes"),
        (F.col("group_rows") + prefix("rows", inner)).alias("_rows"))


def shard_documents(docs: DataFrame, shards: int = 40, **options) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``; see ``shard_rows``. A null text is stored as an empty one."""
    rows = docs.withColumns({"_stored": stored_bytes(docs["text"]),
                             "_text": F.xxhash64(F.coalesce(docs["text"], F.lit("")))})
    return shard_rows(rows, "_stored", "_text", shards, **options).drop("_stored", "_text")
