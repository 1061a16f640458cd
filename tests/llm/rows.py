"""Small corpora for the tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    """``n`` made-up words, the common ones more often."""
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.random() ** 2 * vocabulary)}" for _ in range(n))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A table of (doc_id, text[, lang[, source]])."""
    full = [(r[0], r[1], *(r[2:] + (None, None))[:2], None if r[1] is None else len(r[1])) for r in rows]
    return spark.createDataFrame(full, DOCUMENTS)


#: Nulls, empty and blank texts, repeated rows, ties and one very long text.
ODD = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "two words"), (None, "no id here at all"), (5, prose(1, 80)),
       (6, prose(1, 80)), (6, prose(1, 80)), (7, prose(2, 30_000)), (8, "Ünïcode ß 漢字 😀 " * 30)]
