"""Long passages that stand in a corpus more than once, found byte for byte and cut out.

All windows of ``span`` bytes that are equal must meet in one task, though texts are never compared pair by pair. So
each window is filed under a key that only its bytes decide: the lowest hash of the shorter strings inside it.
Neighbouring windows mostly share their key and stay together as one string, little longer than a window. Keys whose
string stands once are dropped before any text moves. What is left is sorted by suffix, a few megabytes at a time, and the
common prefixes of neighbouring suffixes show which windows stand elsewhere too.

A short string that is very common among otherwise different texts would gather too many under its key. Their windows
are filed again by longer strings, in the last step by the whole window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lofkit.llm.columns import replace_columns
from lofkit.llm.suffix_sorting import common_prefixes, suffix_array
from lofkit.llm.text_arrays import mix, row_slices, text_slices
from lofkit.session import materialize, ship_package

ROW = ["row_a", "row_b"]
RUN = [*ROW, "key", "string", "first", "windows", "times"]
#: Longer runs of windows under one key, as in a text that repeats one letter, are cut at multiples of this.
LONGEST_RUN = 4096

_BASE = 0x9E3779B97F4A7C15
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` consecutive values."""
    n = len(values)
    blocks = np.full(-(-n // size) * size, np.iinfo(np.uint64).max)
    blocks[:n] = values
    blocks = blocks.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - size + 1], ahead[size - 1:n])


def window_runs(data: np.ndarray, starts: np.ndarray, span: int, inner: int, chosen: np.ndarray | None = None
                ) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same key: key, hash of the run's bytes, first window, number of windows, and how
    many times the string behind the key stands in the run.

    No window crosses a text's end. ``chosen`` marks the windows to take, by their first byte.
    """
    n = len(data)
    if n < span:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    powers, inverses = _powers(1 << max(20, n.bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers[:n], out=sums[1:])
    hashes = mix((sums[inner:] - sums[:-inner]) * inverses[:n - inner + 1])
    keys = _lowest(hashes, span - inner + 1)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:len(keys)]
    place = np.arange(len(keys)) - starts[text]
    inside = np.arange(len(keys)) + span <= starts[1:][text]
    if chosen is not None:
        inside &= chosen[:len(keys)]
    opens = inside & (place % LONGEST_RUN == 0)
    opens[1:] |= inside[1:] & (~inside[:-1] | (keys[1:] != keys[:-1]))
    first = np.flatnonzero(opens)
    ends = np.append(first[1:], len(keys))
    covered = np.concatenate([[0], np.cumsum(inside)])
    windows = covered[ends] - covered[first]
    strings = mix((sums[first + windows + span - 1] - sums[first]) * inverses[first])
    times = _count_between(hashes, keys[first], first, first + windows + span - inner)
    return keys[first].view(np.int64), strings.view(np.int64), first, windows, times


def _count_between(values: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How often each wanted value stands in ``values[low:high]``."""
    distinct, number = np.unique(wanted, return_inverse=True)
    if not len(distinct):
        return number
    seen = np.zeros(1 << 20, bool)
    seen[distinct >> np.uint64(44)] = True
    at = np.flatnonzero(seen[values >> np.uint64(44)])
    nth = np.minimum(np.searchsorted(distinct, values[at]), len(distinct) - 1)
    known = distinct[nth] == values[at]
    size = len(values) + 1
    places = np.sort(nth[known] * size + at[known])
    return np.searchsorted(places, number * size + high) - np.searchsorted(places, number * size + low)


def _file_windows(span: int, inner: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [batch.column(name).to_numpy() for name in ROW]
            areas = batch.column("areas").to_pylist() if "areas" in batch.schema.names else None
            for row, data, starts in text_slices(batch.column("text")):
                chosen = None if areas is None else np.zeros(len(data), bool)
                for i in range(len(starts) - 1 if areas else 0):
                    for area in areas[row + i]:
                        chosen[starts[i] + area["first"]:starts[i] + area["first"] + area["windows"]] = True
                key, string, first, windows, times = window_runs(data, starts, span, inner, chosen)
                text = np.searchsorted(starts, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (*(i[row + text] for i in ids), key, string, first - starts[text], windows,
                                           times)], RUN)
    return file


def repeated_windows(strings: list[bytes], copies: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that stand more than once in ``strings``, or in a string with ``copies``: string number,
    first window and number of windows."""
    joined = np.frombuffer(b"\xff".join([*strings, b"\xfe"]), np.uint8)  # neither byte occurs in UTF-8
    symbols = joined + np.uint8(2)
    order = suffix_array(symbols)
    shared, before = common_prefixes(symbols, order)
    long = shared >= span
    long[before[long]] = True
    ends = np.cumsum([len(s) + 1 for s in strings])
    starts = ends - [len(s) + 1 for s in strings]
    several = np.zeros(len(symbols) + 1, np.int64)
    several[starts[copies > 1]] += 1
    several[ends[copies > 1]] -= 1
    long |= np.cumsum(several)[:-1] > 0
    edge = np.zeros(len(symbols) + 1, np.int64)
    edge[starts] += 1
    edge[ends - span] -= 1  # the windows of a string end here
    long &= np.cumsum(edge)[:-1] > 0
    turns = np.flatnonzero(np.diff(long.astype(np.int8), prepend=0, append=0))
    first, end = turns[::2], turns[1::2]
    owner = np.searchsorted(ends, first, "right")
    return owner, first - starts[owner], end - first


def _sort_strings(span: int, most_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Looks for repeated windows among all strings of a key, several keys at a time."""
    def found(rows: list[tuple]) -> pa.RecordBatch:
        keys, strings, copies, texts = zip(*rows)
        owner, at, windows = repeated_windows(list(texts), np.array(copies), span)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(keys)[owner]), pa.array(np.array(strings)[owner]), pa.array(at), pa.array(windows)],
            ["key", "string", "at", "found"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("key", "string", "copies", "bytes"))):
                if size >= most_bytes and row[0] != waiting[-1][0]:
                    yield found(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[3])
        if waiting:
            yield found(waiting)
    return sort


def repeated_spans(texts: DataFrame, span: int, inner: tuple[int, ...], most_strings: int,
                   shard_bytes: int) -> DataFrame:
    """``row_a, row_b, first, windows``: runs of windows of ``texts`` (``row_a, row_b, text``) that occur twice or more."""
    out = None
    for size in (*inner, span):
        runs = texts.mapInArrow(_file_windows(span, size), ", ".join(f"{name} long" for name in RUN))
        again = runs.groupBy("key").agg(F.sum("times").alias("times")).where("times > 1").select("key")
        runs = materialize(runs.join(again, "key", "left_semi"))
        strings = materialize(runs.groupBy("key", "string").agg(
            F.count("*").alias("copies"), F.min(F.struct(*ROW, "first", "windows")).alias("one")))
        crowded = materialize(strings.groupBy("key").count().where(F.col("count") > most_strings).select("key"))
        split = size < span and not crowded.isEmpty()
        if split:
            strings = strings.join(crowded, "key", "left_anti")
        cut = F.substring(F.col("text").cast("binary"), F.col("first").cast("int") + 1,
                          (F.col("windows") + (span - 1)).cast("int"))
        cuts = texts.select(*ROW, "text").join(strings.select("key", "string", "copies", "one.*"), ROW).select(
            "key", "string", "copies", cut.alias("bytes"))
        found = cuts.repartition("key").sortWithinPartitions("key").mapInArrow(
            _sort_strings(span, shard_bytes), "key long, string long, at long, found long")
        spans = materialize(runs.join(found, ["key", "string"]).select(
            *ROW, (F.col("first") + F.col("at")).alias("first"), F.col("found").alias("windows")))
        out = spans if out is None else out.unionByName(spans)
        if not split:
            return out
        areas = runs.join(crowded, "key", "left_semi").groupBy(*ROW).agg(
            F.collect_list(F.struct("first", "windows")).alias("areas"))
        texts = texts.select(*ROW, "text").join(areas, ROW)


REPEATS = T.StructType([T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
                        T.StructField("rest", T.BinaryType())])


def _cut_out(span: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merges each row's runs of windows into byte ranges, and takes them out of the text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            out = []
            for text, runs in zip(batch.column("text"), batch.column("repeats").to_pylist()):
                spans: list[list[int]] = []
                for first, end in sorted((r["first"], r["first"] + r["windows"] + span - 1) for r in runs or ()):
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([first, end])
                rest = None
                if spans:
                    whole = text.as_buffer().to_pybytes()
                    cuts = [0, *(x for s in spans for x in s), len(whole)]
                    rest = b"".join(whole[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                out.append({"spans": spans, "rest": rest})
            kind = pa.struct([("spans", pa.list_(pa.list_(pa.int64()))), ("rest", pa.binary())])
            kept = [name for name in batch.schema.names if name != "repeats"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(out, kind)],
                                             [*kept, "repeats"])
    return cut


def find_repeats(docs: DataFrame, span: int = 400, inner: tuple[int, ...] = (100, 250), most_strings: int = 16_384,
                 shard_bytes: int = 1 << 21) -> DataFrame:
    """Adds ``repeats`` to ``docs``: what of each ``text`` also stands anywhere else, the same text included.

    A byte counts as repeated if it lies in a string of ``span`` bytes (UTF-8) that also starts at another place.
    Matches may overlap but never run from one text into another. ``repeats.spans`` are the merged byte ranges;
    ``repeats.rest`` is what remains of the text, as bytes since a cut may split a character, and null if nothing is
    repeated. Null and shorter texts have no repeats; copies of a row repeat each other. An existing column
    ``repeats`` gives way. An empty table stays empty.

    ``inner`` are the lengths of the strings that windows are filed by, and ``most_strings`` how many different
    strings may meet under one key before a longer length is tried. Neither changes the result.
    """
    ship_package(docs.sparkSession)
    same = [F.xxhash64(F.lit(salt), "text", *([F.col("doc_id")] if "doc_id" in docs.columns else [])) for salt in (1, 2)]
    keyed = replace_columns(docs, dict(zip(("_row_a", "_row_b"), same)))
    texts = keyed.where(F.octet_length("text") >= span).select(
        F.col("_row_a").alias("row_a"), F.col("_row_b").alias("row_b"), "text")
    spans = repeated_spans(texts, span, inner, most_strings, shard_bytes).groupBy(
        F.col("row_a").alias("_row_a"), F.col("row_b").alias("_row_b")).agg(
            F.collect_set(F.struct("first", "windows")).alias("repeats"))
    if "repeats" in docs.columns:
        keyed = keyed.drop("repeats")
    rows = keyed.join(spans, ["_row_a", "_row_b"], "left").drop("_row_a", "_row_b")
    fields = [field for field in rows.schema.fields if field.name != "repeats"]
    return rows.mapInArrow(_cut_out(span), T.StructType([*fields, T.StructField("repeats", REPEATS)]))
