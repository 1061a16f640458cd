"""The corpus jobs over a folder of tables, one result row per document, page or conversation.

Each takes ``(spark, tables_dir)`` and reads whole tables: ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``conversations`` (conv_id,
turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lofkit.llm import (chat, compression_quality, decontamination, language_id, mixing, near_dedup,
                        prefix_trie, quality_rules, ranked_search, repeated_passages, sharding, toxicity,
                        url_filter)
from lofkit.llm.columns import id_remainder
from lofkit.session import materialize
from lofkit.sources.tables import read_table

#: Which addresses to crawl: host and path prefix, and whether pages below it are wanted.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes, and the output shard of each draw."""
    sizes = mixing.document_sizes(read_table(spark, tables_dir, "documents"))
    drawn = mixing.draw_documents(sizes, mixing.plan_mixture(sizes))
    return drawn.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("draws")).alias("taken"), F.col("draws.shard").alias("shards"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    found = decontamination.find_phrases(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        read_table(spark, tables_dir, "benchmark")).select("doc_id", "found.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def shard_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in 40 shards of near-equal bytes."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        "doc_id", sharding.stored_bytes(F.col("text")).alias("size"), F.crc32(text.cast("binary"))
        .alias("text_crc32"), F.xxhash64(text).alias("text_key")))
    return sharding.shard_rows(rows, "size", "text_key").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def _judged(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality; a quarter of the labels is held out."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = compression_quality.train_quality(docs, labels.where(~held_out))
    return _judged(compression_quality.score_quality(docs, model), held_out, 0.7)


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learnt from the language names of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    found = language_id.identify_languages(docs, language_id.train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def filter_by_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    judged = quality_rules.apply_quality_rules(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "class_distance", "word_distance")


def render_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation that no other one continues, as one training text."""
    return chat.render_conversations(read_table(spark, tables_dir, "conversations"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies: 85 per cent of the three-word shingles in common."""
    return near_dedup.near_duplicate_groups(read_table(spark, tables_dir, "documents"),
                                            shingle_words=3, percent=85, band_rows=6)


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to crawl, by rules and a model of their addresses."""
    judged = url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic; a quarter of the labels is held out."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    return _judged(toxicity.score_toxicity(docs, model), held_out, 0.3)


def measure_shared_prefixes(turns: DataFrame, conversations: DataFrame, width: int = 1 << 24) -> DataFrame:
    """Every distinct beginning of the conversations, how many share it, and the text that sharing saves."""
    trie = prefix_trie.build_trie(turns, conversations, width)
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return trie.nodes.join(prefix_trie.hash_members(trie.ends), ["conv_id", "depth"], "left").select(
        *trie.nodes.columns, F.coalesce("ends_sha256", nobody).alias("ends_sha256"))


def rank_documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search_documents(read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "benchmark"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands elsewhere too, in strings of 400 bytes, and a hash of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    whole = F.coalesce("text", F.lit("")).cast("binary")
    rest = F.coalesce("repeats.rest", whole)
    return repeated_passages.find_repeats(docs).select(
        "doc_id", F.octet_length(whole).cast("long").alias("n_bytes"),
        (F.octet_length(whole) - F.octet_length(rest)).cast("long").alias("n_removed"),
        F.size("repeats.spans").cast("long").alias("n_spans"), F.sha2(rest, 256).alias("kept_sha256"))
