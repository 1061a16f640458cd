"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lofkit.session import materialize

#: A word for counting sizes and shingles: a run without ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def replace_columns(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    """``df`` with the columns ``new`` at its end; columns of the same names give way."""
    taken = {name.lower() for name in new}
    kept = [df[f"`{name}`"] for name in df.columns if name.lower() not in taken]
    return df.select(*kept, *(column.alias(name) for name, column in new.items()))


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus, F.lit(-1))


def sample_labels(labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows ``(doc_id, label, weight)`` of each label 0 and 1.

    ``weight`` is how many labelled rows each one stands for, so that a model fitted with it learns how common
    the labels are among all rows, not in the sample. The rows with the smallest hashed ids are taken, so reruns agree. The result holds at most
    ``2 * per_label`` rows, which is what allows a broadcast join with the documents.
    """
    rows = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    counts = {int(r["label"]): r["count"] for r in
              rows.where(F.col("label").isin(0, 1)).groupBy("label").count().collect()}  # two rows at most
    parts = [rows.where(F.col("label") == value)
                 .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
                 .withColumn("weight", F.lit(max(1.0, counts.get(value, 0) / per_label))) for value in (0, 1)]
    return materialize(parts[0].unionByName(parts[1]))


def broadcast_if_small(df: DataFrame, most_rows: int = 50_000) -> DataFrame:
    """Marks a materialised table for broadcast if it has at most ``most_rows`` short rows; a larger
    one is joined as Spark sees fit."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
