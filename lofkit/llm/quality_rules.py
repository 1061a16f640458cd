"""Rule-based quality filter: counting rules and distribution divergence.

The counting rules reject short and repetitive texts. The rest is compared with ordinary text: how far are
its characters' classes from those of the corpus, and its choice among its language's commonest words from
that of other texts in the language? Each comparison is a Jensen-Shannon distance (0: equal, 1: nothing shared),
and each is made only for texts long enough to have a distribution.

All of a document's figures come from one pass over its row; only the few language references are
aggregated across documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lofkit.llm.columns import SPACED_WORD, let
from lofkit.session import materialize

#: Sixteen of the commonest words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem".split(),
    "en": "the of and to in a is that for it as was with be by on".split(),
    "es": "de la que el en y a los se del las un por con no una".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par".split(),
}

SYMBOLS = "[#*$%&|<>]"
#: Lower-case letters, and those of scripts without case, with the marks that belong to them.
SMALL_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
#: Sentence punctuation of Latin, Greek, Chinese, Japanese, Arabic and Indian scripts.
MARKS = "[.,;:!?'\"()\u00b7\u3002\uff0c\u3001\uff01\uff1f\uff1b\uff1a\u300c\u300d\uff08\uff09\u060c\u061b\u061f\u0964\u0965-]+"


def with_repeated_words(rows: DataFrame, words: str, out: str, size: int = 3) -> DataFrame:
    """Adds how many of the words lie in a window of ``size`` words found more than once in the text.

    Each window becomes one long, its hash above and its position below, with only as many bits for the
    position as the text needs. Sorting these brings equal windows together. Each step is a column of its
    own, so that Spark compiles it and computes it once.
    """
    shift = lambda x, by: F.call_function("shiftleft", x, by)
    rows = rows.withColumn("_bits", F.coalesce(F.length(F.bin(F.size(words))), F.lit(1)))
    windows = F.transform(F.slice(words, F.lit(1), F.size(words) - (size - 1)), lambda x, i: shift(
        F.xxhash64(x, *(F.get(words, i + k) for k in range(1, size))), F.col("_bits")) + i)
    rows = rows.withColumn("_packed", F.sort_array(F.when(F.size(words) > size, windows).otherwise(
        F.array().cast("array<bigint>"))))
    same = lambda x, y: F.call_function("shiftright", x.bitwiseXOR(y), F.col("_bits")) == 0
    twice = F.filter("_packed", lambda x, j: same(x, F.get("_packed", j + 1))
                     | same(x, F.get("_packed", j - 1)))
    position = lambda x: x.bitwiseAND(shift(F.lit(1).cast("bigint"), F.col("_bits")) - 1).cast("int")
    rows = rows.withColumn("_twice", F.sort_array(F.transform(twice, position)))
    start = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate("_twice", start, lambda acc, i: F.struct(
        i.alias("last"), (acc["n"] + F.least(F.lit(size), i - acc["last"])).alias("n")),
        lambda acc: acc["n"])
    return rows.withColumn(out, covered).drop("_bits", "_packed", "_twice")


def _left_without(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def text_figures(docs: DataFrame) -> DataFrame:
    """The counts that the rules need, one row per document.

    ``classes`` counts white space, letters (lower-case or without case), upper-case letters, digits, sentence
    punctuation and other characters; ``common`` counts every entry of ``COMMON_WORDS``, language after language.
    ``has_reference`` tells whether the text's language is one of these: by its ``lang``, if the row names one,
    else by whether it holds any of the words.
    """
    named = F.lower(F.substring_index("lang", "-", 1)) if "lang" in docs.columns else F.lit(None).cast("string")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       named.isin(list(COMMON_WORDS)).alias("named"))
    rows = rows.withColumn("words", F.regexp_extract_all("text", F.lit(SPACED_WORD), 0))
    rows = with_repeated_words(rows, "words", "n_repeat_words")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(SPACED_WORD))
    every = sorted({w for words in COMMON_WORDS.values() for w in words})
    terms = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w.isin(every))
    rest = _left_without(F.col("text"), rf"[{SMALL_LETTERS}\x20\x09-\x0D]+")
    rows = rows.select(
        "doc_id", "named", F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        "n_repeat_words",
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        F.length("text").alias("n_chars"), rest.alias("rest"),
        F.concat(F.lit("\n"), F.array_join(terms, "\n\n"), F.lit("\n")).alias("terms"))
    n = lambda pattern: F.length("rest") - F.length(_left_without(F.col("rest"), pattern))
    upper, digit, mark = n(r"\p{Lu}+"), n(r"\p{Nd}+"), n(MARKS)
    spaces = F.col("n_chars") - F.col("word_chars")
    classes = F.array(spaces, F.col("word_chars") - F.length("rest"), upper, digit, mark, F.length("rest") - upper - digit - mark)
    common = [(F.length("terms") - F.length(F.replace(F.col("terms"), F.lit(f"\n{w}\n"), F.lit(""))))
              / (len(w) + 2) for words in COMMON_WORDS.values() for w in words]
    return rows.select("doc_id", "n_words", "word_chars", n(f"{SYMBOLS}+").alias("n_symbols"),
                       "n_dup_lines", "n_repeat_words", classes.alias("classes"),
                       F.array(*common).cast("array<int>").alias("common"),
                       F.coalesce("named", F.length("terms") > 2).alias("has_reference"))


def _common_of(language: Column) -> Column:
    """The counts of one language's words, given its number."""
    size = len(next(iter(COMMON_WORDS.values())))
    return F.slice("common", language * size + 1, size)


def _language() -> Column:
    """Number of the language whose common words occur most often; the first of equals."""
    total = lambda i: F.aggregate(_common_of(F.lit(i)), F.lit(0), lambda a, x: a + x)
    totals = F.array(*map(total, range(len(COMMON_WORDS))))
    return let(totals, lambda t: F.array_position(t, F.array_max(t)).cast("int") - 1)


def shannon_distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, base 2, of two histograms; 0 if either is empty."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, v: a + v)

    def terms(p: Column, q: Column) -> Column:
        part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
        return (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2

    def distance(sums: Column) -> Column:
        parts = F.zip_with(counts, reference, lambda a, b: terms(a / sums[0], b / sums[1]))
        return F.when((sums[0] > 0) & (sums[1] > 0),
                      F.sqrt(F.greatest(F.lit(0.0), total(parts)))).otherwise(0.0)

    return let(F.array(total(counts), total(reference)), distance)


def apply_quality_rules(docs: DataFrame, min_words: int = 50, most_repeated: float = 0.5,
                        most_class_distance: float = 0.25, most_word_distance: float = 0.62,
                        min_characters: int = 200, min_distribution_words: int = 80) -> DataFrame:
    """Judges every document by its whole text.

    Returns ``doc_id``, the counts of ``text_figures``, ``class_distance`` and ``word_distance`` (null where the
    text is too short to compare), ``base_failed`` (too short or too repetitive) and ``kept``. A null text
    counts as empty. ``word_distance`` is null, too, where the text's language has no reference, and 1 for a long
    text in a language with one that holds none of its common words.
    """
    figures = materialize(text_figures(docs).withColumn("language", _language()))
    bins = [f"{name}[{i}]" for name, size in (("classes", 6), ("common", len(COMMON_WORDS) * 16))
            for i in range(size)]
    counted = lambda b: F.expr(b) if b in bins[:6] else F.when(F.col("has_reference"), F.expr(b)).otherwise(0)
    sums = figures.groupBy("language").agg(*(F.sum(counted(b)).cast("double").alias(b) for b in bins))
    every = Window.partitionBy()  # a row per language: their characters' classes are much alike
    reference = sums.select(
        F.col("language").alias("_language"),
        F.array(*(F.sum(f"`{b}`").over(every) for b in bins[:6])).alias("class_reference"),
        F.array(*(F.col(f"`{b}`") for b in bins[6:])).alias("common"))
    reference = reference.select("_language", "class_reference", _common_of(F.col("_language"))
                                 .alias("word_reference"))
    rows = figures.join(F.broadcast(reference), F.col("language") == F.col("_language"))  # one per language
    own = _common_of(F.col("language")).cast("array<double>")
    long_enough = (F.col("n_words") >= min_distribution_words) & F.col("has_reference")
    rows = rows.withColumns({
        "class_distance": F.when(F.col("word_chars") >= min_characters, shannon_distance(
            F.col("classes").cast("array<double>"), F.col("class_reference"))),
        "word_distance": F.when(long_enough & (F.array_max(own) > 0), shannon_distance(
            own, F.col("word_reference"))).when(long_enough, 1.0),
        "base_failed": (F.col("n_words") < min_words)
        | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))})
    ordinary = (F.coalesce("class_distance", F.lit(0.0)) <= most_class_distance) & (
        F.coalesce("word_distance", F.lit(0.0)) <= most_word_distance)
    return rows.select("doc_id", *(F.col(c).cast("long").alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "class_distance", "word_distance", "base_failed", (~F.col("base_failed") & ordinary).alias("kept"))
