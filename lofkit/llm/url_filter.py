"""Allowing or blocking page addresses by rules, and by boosted trees where no rule fits.

The trees see only lexical features of the address: its length, path depth, share of digits, entropy,
parameters, and how often addresses with its host suffix are blocked. They learn from the addresses
that a rule decides.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lofkit.llm.columns import broadcast_if_small, let
from lofkit.session import materialize

#: (host and path prefix, verdict); a rule holds for its host and all subdomains.
Rule = tuple[str, str]

FEATURES = ("length", "depth", "digit_share", "entropy", "parameters", "suffix_blocked", "suffix_seen",
            "host_length", "host_labels", "host_hyphens")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        of, slash, under = text.partition("/")
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(slash + under)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _entropy(text: Column) -> Column:
    """Bits per character."""
    def bits(characters: Column) -> Column:
        n = F.size(characters).cast("double")
        share = lambda c: F.size(F.filter(characters, lambda x: x == c)) / n
        return F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda sum_, c: sum_ - let(
            share(c), lambda p: p * F.log2(p)))

    return F.when(F.length(text) > 0, let(F.split(text, ""), bits)).otherwise(0.0)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the features of ``url``, ``host`` and ``path``; a null URL counts as empty."""
    url = F.coalesce("url", F.lit(""))
    count = lambda text, pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")).cast("double"),
        "digit_share": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "parameters": F.when(query == "", 0.0).otherwise(count(query, "&") + 1.0),
        "host_length": F.length("host").cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "host_hyphens": count(F.col("host"), "-").cast("double"),
        "suffix": F.substring_index("host", ".", -1),
    })


def _with_suffix_statistics(rows: DataFrame, statistics: DataFrame) -> DataFrame:
    joined = rows.join(statistics, "suffix", "left")
    return joined.fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0})


def train(labelled: DataFrame, most_rows: int, trees: int, depth: int, seed: int
          ) -> tuple[GBTClassificationModel | None, DataFrame]:
    """Boosted trees and suffix statistics from rows with features and ``label`` (1: block).

    The trees learn from the ``most_rows`` rows with the smallest hashed URLs, the statistics from
    all. There is no model if the rows don't hold both labels.
    """
    statistics = materialize(labelled.groupBy("suffix").agg(
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked"),
        F.log1p(F.count("*").cast("double")).alias("suffix_seen")))
    sample = labelled.orderBy(F.xxhash64("url"), "url").limit(most_rows)
    sample = materialize(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        _with_suffix_statistics(sample, broadcast_if_small(statistics))).select("features", "label"))
    if sample.select("label").distinct().count() < 2:
        return None, statistics
    model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=trees, maxDepth=depth,
                          maxBins=32, seed=seed, cacheNodeIds=False).fit(sample)
    return model, statistics


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], most_rows: int = 20_000, trees: int = 10,
               depth: int = 4, seed: int = 5) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` and ``score`` (of blocking) to ``page_id, url``.

    The verdict is the longest fitting rule's, else the trees' (block from a score of 0.5). Null and
    malformed URLs have an empty host and path, so no rule fits; the trees judge them too. Where the
    rules decide no URLs, or decide them all alike, there is nothing to learn and the rest is allowed.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    rows = lexical_features(parsed.withColumns({"rule": rule, "ruled": verdict}))
    labelled = rows.where(F.col("ruled").isNotNull()).withColumn(
        "label", (F.col("ruled") == "block").cast("double"))
    model, statistics = train(labelled, most_rows, trees, depth, seed)
    if model is None:
        scored = rows.withColumn("score", F.lit(0.0))
    else:
        from pyspark.ml.functions import vector_to_array

        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            _with_suffix_statistics(rows, broadcast_if_small(statistics)))
        scored = model.transform(vectors).withColumn(
            "score", vector_to_array("probability")[1])
    judged = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "url", "host", "path", "rule",
                         F.coalesce("ruled", judged).alias("verdict"), "score")
