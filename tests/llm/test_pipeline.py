"""The whole corpus pipeline on the smallest tables."""

import os

import corpus_pipeline
from lofkit.llm import queries


def test_pipeline_ends_in_even_shards(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = corpus_pipeline.run(spark, tables)
    assert found.columns == [*docs.columns, "shard", "slot"]
    ids = {r[0] for r in docs.select("doc_id").collect()}
    rows = found.collect()
    assert 0 < len(rows) and {r["doc_id"] for r in rows} <= ids
    assert all(0 <= r["shard"] < 40 for r in rows)


def test_mixture_names_the_shard_of_each_draw(spark, data_root):
    rows = queries.mix_sources(spark, os.path.join(data_root, "sf0.001")).collect()
    assert all(r["taken"] == r["size"] * len(r["shards"]) for r in rows)
    found = {shard for r in rows for shard in r["shards"]}
    assert len(found) > 16 and found <= set(range(32))
