"""From raw documents to balanced training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps with their columns; the last
one adds the shard and the slot of each row. ``tables_dir`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from lofkit.llm import compression_quality, decontamination, mixing, near_dedup, sharding
from lofkit.session import output_root
from lofkit.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that compress like bad text."""
    model = compression_quality.train_quality(docs, read_table(spark, tables_dir, "labels"))
    return compression_quality.keep_good_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of benchmark items out of the texts."""
    return decontamination.remove_phrases(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes documents, some several times, so that the sources' shares come to their targets."""
    return mixing.mixed_documents(docs).select(*(f"`{name}`" for name in docs.columns))


def cut_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deals the rows to shards of near-equal bytes."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixture", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``.

    Each stage's result is written as Parquet to a new folder below the session's output folder, and the next
    stage reads it from there.
    """
    folder = os.path.join(output_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"{number}_{name.replace(' ', '_')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
