"""Finding and removing benchmark passages in training texts.

Every ten consecutive words of a benchmark item form a phrase. The texts are indexed shard by shard, a
shard being a few megabytes of consecutive rows in one task: an FM-index over their words answers all
phrases at once by backward search. Only stretches made of benchmark words can hold a phrase, so only
those are indexed. The benchmark is a query set: it is broadcast in parts of bounded size, and the texts
pass through one mapping step per part, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lofkit.llm.columns import replace_columns
from lofkit.llm.fm_index import FMIndex
from lofkit.llm.text_arrays import NON_ALPHANUMERIC, text_slices, words

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("rest", T.StringType())])


@dataclass
class Phrases:
    """Phrases of benchmark words, by length. Words are numbered from 1."""

    vocabulary: np.ndarray
    #: length -> (phrases, the items of phrase i lie from bounds[i] to bounds[i + 1], item numbers)
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    names: list[str]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word; 0 for words that no item has."""
        out = np.zeros(len(hashes), np.int64)
        if len(self.vocabulary):
            likely = np.flatnonzero(self._seen[hashes >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.vocabulary, hashes[likely]), len(self.vocabulary) - 1)
            out[likely] = np.where(self.vocabulary[at] == hashes[likely], at + 1, 0)
        return out

    def __post_init__(self) -> None:
        self._seen = np.zeros(1 << 20, bool)
        self._seen[self.vocabulary >> np.uint64(44)] = True


def phrases_of(items: pa.Table, size: int) -> Phrases:
    """All windows of ``size`` words; an item with fewer words is one phrase, one without has none."""
    parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    hashed = []
    for row, data, starts in text_slices(items["text"]):
        found, _, _, first = words(data, starts, NON_ALPHANUMERIC)
        hashed += [(row + i, found[a:b]) for i, (a, b) in enumerate(zip(first[:-1], first[1:])) if b > a]
    vocabulary = np.unique(np.concatenate([h for _, h in hashed] or [np.zeros(0, np.uint64)]))
    for item, own in hashed:
        numbers = np.searchsorted(vocabulary, own) + 1
        length = min(size, len(own))
        windows = np.lib.stride_tricks.sliding_window_view(numbers, length)
        parts.setdefault(length, []).append((windows, np.full(len(windows), item)))
    by_length = {}
    for length, found in parts.items():
        rows, owner = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        distinct, which = np.unique(rows, axis=0, return_inverse=True)
        order = np.argsort(which.ravel(), kind="stable")
        bounds = np.searchsorted(which.ravel()[order], np.arange(len(distinct) + 1))
        by_length[length] = (distinct, bounds, owner[order])
    return Phrases(vocabulary, by_length, items["item_id"].cast(pa.string()).to_pylist())


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of each range, and the range it comes from."""
    n = high - low
    owner = np.repeat(np.arange(len(n)), n)
    return np.arange(len(owner)) - (np.cumsum(n) - n)[owner] + low[owner], owner


def find_in_shard(phrases: Phrases, hashes: np.ndarray, text_of: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Which words of a shard lie in a phrase, and the distinct pairs of text and item number."""
    hit = np.zeros(len(hashes) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    numbers = phrases.numbers(hashes)
    known = np.flatnonzero(numbers)
    if len(known):
        opens = np.ones(len(known), bool)
        opens[1:] = (np.diff(known) > 1) | (np.diff(text_of[known]) != 0)
        run = np.cumsum(opens) - 1
        long = np.bincount(run) >= min(phrases.by_length)
        known, run = known[long[run]], run[long[run]]
    if len(known):
        closes = np.append(np.flatnonzero(np.diff(run)) + 1, len(run))
        symbols = np.insert(numbers[known], closes, 0)
        word = np.insert(known, closes, -1)
        index = FMIndex(symbols, len(phrases.vocabulary))
        for length, (rows, bounds, owner) in phrases.by_length.items():
            low, high = index.search(rows)
            suffixes, phrase = _ranges(low, high)
            if len(suffixes):
                at = word[index.locate(suffixes)]
                np.add.at(hit, at, 1)
                np.add.at(hit, at + length, -1)
                entries, occurrence = _ranges(bounds[phrase], bounds[phrase + 1])
                pairs.append(np.unique(np.stack([text_of[at][occurrence], owner[entries]], 1), axis=0))
    return np.cumsum(hit)[:-1] > 0, np.unique(np.concatenate(pairs), axis=0)


def _scan(phrases, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds or extends the column ``column`` of type FOUND by what one part of the benchmark finds."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch.column(column).to_pylist() if column in batch.schema.names else None
            found: list[dict] = []
            for row, data, starts in text_slices(batch.column("text")):
                hashes, first, end, bounds = words(data, starts, NON_ALPHANUMERIC)
                counts = np.diff(bounds)
                text_of = np.repeat(np.arange(len(counts)), counts)
                hit, pairs = find_in_shard(phrases.value, hashes, text_of)
                items: dict[int, set[str]] = {}
                for text, item in pairs.tolist():
                    items.setdefault(text, set()).add(phrases.value.names[item])
                for i in range(len(counts)):
                    items.setdefault(i, set())
                    if before and before[row + i]["spans"]:
                        items[i].update(before[row + i]["items"])
                        spans = np.array(before[row + i]["spans"]) + starts[i]
                        own = slice(bounds[i], bounds[i + 1])
                        nth = np.searchsorted(spans[:, 0], first[own], "right") - 1
                        hit[own] |= (nth >= 0) & (first[own] < spans[nth, 1])
                hits = np.concatenate([[0], np.cumsum(hit)])[bounds]
                for i, n in enumerate(np.diff(hits)):
                    spans, rest = [], None
                    if n:
                        own = hit[bounds[i]:bounds[i + 1]].astype(np.int8)
                        edge = np.diff(np.concatenate([[0], own, [0]]))
                        a = first[bounds[i] + np.flatnonzero(edge == 1)]
                        b = end[bounds[i] + np.flatnonzero(edge == -1) - 1]
                        spans = np.stack([a, b], 1) - starts[i]
                        text = data[starts[i]:starts[i + 1]].tobytes()
                        cuts = [0, *spans.ravel().tolist(), len(text)]
                        rest = b"\n".join(text[x:y] for x, y in zip(cuts[::2], cuts[1::2])).decode()
                        spans = spans.tolist()
                    found.append({"n_words": int(counts[i]), "n_hit": int(n), "rest": rest,
                                  "items": sorted(items[i] - {None}), "spans": spans})
            kept = [name for name in batch.schema.names if name != column]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(found, _FOUND_ARROW)], [*kept, column])
    return scan


_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                          ("spans", pa.list_(pa.list_(pa.int64()))), ("rest", pa.string())])


def find_phrases(docs: DataFrame, items: DataFrame, size: int = 10, part_words: int = 500_000
                 ) -> DataFrame:
    """Adds ``found`` to ``docs``: what of each text also stands in ``items`` (``item_id``, ``text``).

    ``n_words`` and ``n_hit`` count all words and those inside a found phrase; ``items`` has the ids of items
    with found phrases, as sorted strings; ``spans`` are the merged byte ranges of the found words; ``rest``
    is the text without them (null if nothing was found). A phrase is ``size`` consecutive words of an item,
    or the whole of a shorter item. Case of A-Z and punctuation don't matter. Null and empty texts have no
    words and match nothing, on either side. Items without an id are found, but not named.

    The benchmark is taken in parts of about ``part_words`` words, each broadcast by itself.
    """
    spark, rows = docs.sparkSession, docs
    length = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + length // (6 * part_words)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        phrases = spark.sparkContext.broadcast(phrases_of(own.select("item_id", "text").toArrow(), size))
        fields = [field for field in rows.schema.fields if field.name != "found"]
        rows = rows.select(*(f"`{field.name}`" for field in fields), *(
            ["found"] if part else [])).mapInArrow(
                _scan(phrases, "found"), T.StructType([*fields, T.StructField("found", FOUND)]))
    return rows


def remove_phrases(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` with found benchmark passages cut out of ``text``; documents with nothing else are dropped.

    A line break takes the place of each passage. ``n_chars``, if there, is brought up to date. Documents
    without benchmark passages are returned as they are, null and empty texts too. Options are those of
    ``find_phrases``.
    """
    found = find_phrases(docs, items, **options)
    cut = F.col("found")["rest"].isNotNull()
    left = found.where(~cut | (F.col("found")["n_hit"] < F.col("found")["n_words"]))
    text = F.coalesce(F.col("found")["rest"], "text")
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(cut, F.length(text)).otherwise(F.col("n_chars")).cast(
            docs.schema["n_chars"].dataType)
    return replace_columns(left, new).select(*(f"`{name}`" for name in docs.columns))
