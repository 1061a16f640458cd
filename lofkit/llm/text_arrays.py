"""Vectorised tokenising of whole Arrow text columns inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: ASCII characters that separate terms: all but digits and letters.
NON_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                          *range(0x7B, 0x80)])

_BASE = np.uint64(0x9E3779B97F4A7C17)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C17, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _byte_values() -> np.ndarray:
    """A 64-bit value for every byte; A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _byte_values()


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, _INVERSE):
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def text_slices(column: pa.Array, most_bytes: int = 1 << 20
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a text column into runs of rows of about ``most_bytes`` (one longer text stays whole).

    Yields the first row, the bytes, and each row's start in them, with the end as last entry.
    Null texts have no bytes.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(ends, ends[row] + most_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, whole[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def words(data: np.ndarray, starts: np.ndarray, separators: bytes
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of several texts that lie one after the other in ``data``.

    Returns a 64-bit hash of each word (A-Z and a-z count as equal), its first byte, the byte
    after its last, and for each text the number of its first word, with the total at the end.
    """
    n = len(data)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    flags = np.zeros(n + 1, bool)
    np.take(inside, data, out=flags[:n])
    begins = flags[:n].copy()
    begins[1:] &= ~flags[:n - 1]
    closes = np.zeros(n + 1, bool)
    closes[1:] = flags[:n] & ~flags[1:]
    border = starts[:-1][(starts[:-1] > 0) & (starts[:-1] < n)]
    border = border[flags[border] & flags[border - 1]]  # one text's word touches the next text's
    begins[border] = closes[border] = True
    first, end = np.flatnonzero(begins), np.flatnonzero(closes)
    powers, inverses = _powers(1 << max(20, n.bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[first]) * inverses[first])
    return hashes, first, end, np.searchsorted(first, starts)


def shingles(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word shingles, as sorted 64-bit hashes, and each text's start in them.

    A text with fewer words than ``size`` has its whole sequence as its one shingle; one without
    words has none.
    """
    counts = np.diff(starts)
    salt = np.uint64(0xA0761D6478BD642F)
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(size):  # order matters: each word is mixed in after the ones before it
        rest = hashes[k:]
        rolled[:len(rest)] = mix(rolled[:len(rest)] * salt + rest)
    text = np.repeat(np.arange(len(counts)), counts)
    left = starts[1:][text] - np.arange(len(hashes))
    whole = left >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    keep = np.flatnonzero(whole)
    values, owner = rolled[keep], text[keep]
    if len(short):
        extra = np.array([_sequence(hashes[starts[i]:starts[i + 1]]) for i in short], np.uint64)
        values, owner = np.concatenate([values, extra]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        values, owner = values[order], owner[order]
    bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
    parts = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    out = np.zeros(len(counts) + 1, np.int64)
    np.cumsum([len(p) for p in parts], out=out[1:])
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), out


def _sequence(hashes: np.ndarray) -> np.uint64:
    """One hash of a short word sequence, apart from those of full shingles."""
    value = np.array([len(hashes) + 1], np.uint64)
    for h in hashes:
        value = mix(value * np.uint64(0xE7037ED1A0B428DB) + h)
    return value[0]
