"""Language identification with hyperdimensional vectors.

Every letter has a random vector of +1 and -1. A run of three letters is their product, with each letter's
vector rotated by its place in the run (binding); a text is the sum of its runs (bundling), and so is a
language's prototype. Runs count by the logarithm of their number, so that one phrase repeated many times doesn't
drown the rest. A text has the language whose prototype makes the smallest angle with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lofkit.llm.text_arrays import row_slices
from lofkit.session import materialize

DIMENSIONS = 512
#: Letters a-z have classes 1 to 26, all others share 27 to 63 by code point; 0 is anything but a letter.
CLASSES = 64


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """The class of every code point."""
    classes = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            classes[code] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return classes


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (CLASSES, DIMENSIONS))


def _run_vectors(runs: np.ndarray) -> np.ndarray:
    """The vector of each run of three letter classes, given as a number in base 64."""
    letters = _letter_vectors()
    return (np.roll(letters, 2, 1)[runs >> 12] * np.roll(letters, 1, 1)[runs >> 6 & 63]
            * letters[runs & 63]).astype(np.float32)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """The vector of each text; null and texts without letters have zeros."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    step = 64  # texts at a time, to bound the table of counts
    for start in range(0, len(texts), step):
        part = texts[start:start + step]
        codes = []
        for text in part:
            letters = _letter_classes()[np.frombuffer(
                (text or "").encode("utf-32-le"), np.uint32)].astype(np.int32)
            letters = np.concatenate([[0], letters, [0]]).astype(np.int32)  # word edges count as a letter
            runs = letters[:-2] << 12 | letters[1:-1] << 6 | letters[2:]
            codes.append(runs[letters[1:-1] > 0])
        every = np.concatenate(codes)
        used = np.flatnonzero(np.bincount(every, minlength=1))
        number = np.zeros(CLASSES ** 3, np.int32)
        number[used] = np.arange(len(used))
        counts = np.stack([np.bincount(number[c], minlength=max(len(used), 1)) for c in codes])
        if len(used):
            out[start:start + step] = np.log1p(counts.astype(np.float32)) @ _run_vectors(used)
    return out


@dataclass
class LanguagePrototypes:
    languages: list[str]
    vectors: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's language and its cosine (0 to 1); ``und`` and 0 without letters or prototypes."""
        vectors = text_vectors(texts)
        norms = np.linalg.norm(vectors, axis=1)
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        cosines = vectors @ self.vectors.T / np.maximum(norms, 1e-9)[:, None]
        best = cosines.argmax(1)
        score = np.clip(cosines[np.arange(len(texts)), best], 0, 1) * (norms > 0)
        named = [self.languages[b] if n else "und" for b, n in zip(best, norms)]
        return named, score.astype(float)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sum of unit text vectors for each language in a batch."""
    for batch in row_slices(batches):
        vectors = text_vectors(batch["text"].to_pylist())
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
        names, which = np.unique(np.array(batch["lang"].to_pylist(), object).astype(str), return_inverse=True)
        sums = np.zeros((len(names), DIMENSIONS))
        np.add.at(sums, which, vectors)
        yield pa.RecordBatch.from_arrays([pa.array(names.tolist(), pa.string()), pa.array(
            list(sums), pa.list_(pa.float64()))], ["lang", "vector"])


def sample_languages(known: DataFrame, per_language: int) -> DataFrame:
    """``doc_id`` and ``lang`` of the ``per_language`` documents with the smallest hashed ids of each language.

    Only ids below a threshold are ranked, so that a common language doesn't meet in one task. The threshold lets
    through over twice as many ids as are needed, whatever the size of the language; repeated ids count once.
    """
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("ids"))
    share = (2.0 * per_language + 100) / F.col("ids")
    place = F.xxhash64("doc_id").cast("double") / 2.0 ** 64 + 0.5  # 0 to 1
    low = known.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(place <= share).select(
        "doc_id", "lang").distinct()  # one short row for each prototype is broadcast
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    return low.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= per_language).drop("nth")


def train_languages(docs: DataFrame, per_language: int = 2000) -> LanguagePrototypes:
    """Learns prototypes from the texts of ``docs`` with a ``lang``.

    Of each language the ``per_language`` documents with the smallest hashed ids are bundled, so what reaches
    the driver is bounded by the number of languages. Languages are sorted by name, which settles ties.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    sample = sample_languages(known, per_language).select("doc_id")
    chosen = F.broadcast(materialize(sample.distinct()))  # at most per_language rows a language
    sums = known.join(chosen, "doc_id", "left_semi").select("lang", "text").mapInArrow(
        _bundle, "lang string, vector array<double>").toArrow()
    languages, which = np.unique(np.array(sums["lang"].to_pylist(), str), return_inverse=True)
    vectors = np.zeros((len(languages), DIMENSIONS))
    if len(languages):
        np.add.at(vectors, which, np.array(sums["vector"].to_pylist()))
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
    return LanguagePrototypes(languages.tolist(), vectors.astype(np.float32))


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text; ``und`` for null and texts without letters."""
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            named, score = prototypes.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(named, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        identify, f"doc_id {kind}, lang_pred string, score double")
