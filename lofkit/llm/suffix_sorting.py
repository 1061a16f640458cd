"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes, in whole-array steps.

A suffix is small if it sorts before the one after it. The leftmost small ones of each run are sorted first; one
scan up and one down then put all others in their places, since a suffix's place follows from its first symbol and
from the next suffix's place. The scans take a whole bucket of equal first symbols at a time.
"""

from __future__ import annotations

import numpy as np

from lofkit.llm.fm_index import suffix_array as doubled_suffix_array


class _Text:
    """A sequence of small integers that ends with its only 0, with the type and bucket of each suffix."""

    def __init__(self, symbols: np.ndarray):
        self.symbols, n = symbols, len(symbols)
        self.small = np.ones(n, bool)
        change = np.flatnonzero(symbols[1:] != symbols[:-1])
        rising = symbols[change] < symbols[change + 1]
        self.small[:-1] = np.repeat(rising, np.diff(change, prepend=-1))
        self.leftmost = self.small.copy()
        self.leftmost[0] = False
        self.leftmost[1:] &= ~self.small[:-1]
        counts = np.bincount(symbols)
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts
        self.splits = self.ends - np.bincount(symbols[self.small], minlength=len(counts))
        self.used = np.flatnonzero(counts)

    def _groups(self, suffixes: np.ndarray) -> tuple[np.ndarray, ...]:
        """The suffixes grouped by first symbol, else in their order; each one's symbol and place in its group."""
        first = self.symbols[suffixes]
        order = np.argsort(first, kind="stable")
        first = first[order]
        opens = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
        sizes = np.diff(opens, append=len(first))
        return suffixes[order], first, np.arange(len(first)) - np.repeat(opens, sizes), first[opens], sizes

    def induce(self, leftmost: np.ndarray) -> np.ndarray:
        """All suffixes in order, given the leftmost small ones in order."""
        out = np.zeros(len(self.symbols), np.int32)
        grouped, first, _, _, _ = self._groups(leftmost)
        bounds = np.searchsorted(first, np.arange(len(self.starts) + 1))
        heads, tails = self.starts.copy(), self.ends.copy()

        def put_large(after: np.ndarray) -> None:
            before = after - 1  # -1 stands for the last suffix, which is small
            before = before[~self.small[before]]
            if len(before):
                suffixes, first, nth, symbols, sizes = self._groups(before)
                out[heads[first] + nth] = suffixes
                heads[symbols] += sizes

        def put_small(after: np.ndarray) -> None:
            before = after[after > 0] - 1
            before = before[self.small[before]]
            if len(before):
                suffixes, first, nth, symbols, sizes = self._groups(before)
                out[tails[first] - 1 - nth] = suffixes
                tails[symbols] -= sizes

        for symbol in self.used:
            done = self.starts[symbol]
            while done < heads[symbol]:
                done, now = heads[symbol], slice(done, heads[symbol])
                put_large(out[now])
            put_large(grouped[bounds[symbol]:bounds[symbol + 1]])
        out[0] = len(out) - 1
        for symbol in self.used[:0:-1]:
            done = self.ends[symbol]
            while done > tails[symbol]:
                done, now = tails[symbol], slice(tails[symbol], done)
                put_small(out[now][::-1])
            put_small(out[self.starts[symbol]:self.splits[symbol]][::-1])
        return out

    def names(self, ordered: np.ndarray) -> np.ndarray:
        """Numbers for the substrings between leftmost small suffixes, in their order; equal ones get the same."""
        places = np.flatnonzero(self.leftmost)
        length = np.zeros(len(self.symbols), np.int32)
        length[places] = np.diff(places, append=places[-1])
        a, b = ordered[:-1], ordered[1:]
        equal = length[a] == length[b]
        left, step = np.flatnonzero(equal), 0
        while len(left):
            same = self.symbols[a[left] + step] == self.symbols[b[left] + step]
            equal[left[~same]] = False
            left = left[same & (step < length[a[left]])]
            step += 1
        out = np.zeros(len(self.symbols), np.int64)
        out[ordered[1:]] = np.cumsum(~equal)
        return out[places]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order. ``symbols`` are small whole numbers; the last is the only 0.

    The leftmost small suffixes are sorted by sorting the sequence of their substrings' names in the same way. Where
    names are nearly as many as places, buckets are too small to be worth a step each, and that shorter
    sequence is sorted by doubling.
    """
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    text = _Text(symbols)
    places = np.flatnonzero(text.leftmost)
    if len(places) < 2:
        return text.induce(places)
    ordered = text.induce(places)
    ordered = ordered[text.leftmost[ordered]]
    names = text.names(ordered)
    kinds = int(names.max()) + 1
    if kinds < len(names):
        ordered = places[(suffix_array if kinds * 64 < len(names) else doubled_suffix_array)(names)]
    return text.induce(ordered)


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, by place: how long a prefix it shares with the one before it in ``order``, and that one.

    Where both are preceded by the same symbol, the length is one less than at the place before. Only the others
    are compared. The first suffix in order shares nothing and has itself as neighbour.
    """
    n = len(symbols)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = order[0]
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (symbols[:-1] == symbols[before[1:] - 1]) & (before[1:] != np.arange(1, n))
    follows[1:] &= before[:-1] != np.arange(n - 1)  # nothing to carry on from the first suffix in order
    padded = np.zeros(n + 8, np.uint64)
    padded[:n] = symbols
    eight = np.zeros(n + 1, np.uint64)
    for i in range(8):
        eight[:n] |= padded[i:n + i] << np.uint64(8 * i)
    compared = np.flatnonzero(~follows & (before != np.arange(n)))
    length = np.zeros(n, np.int64)
    left = compared
    while len(left):
        differ = eight[left + length[left]] ^ eight[before[left] + length[left]]
        length[left] += sum(((differ & np.uint64((1 << 8 * i) - 1)) == 0).astype(np.int64) for i in range(1, 8))
        full = differ == 0
        length[left[full]] += 1
        left = left[full]
    start = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    return length[start] - (np.arange(n) - start), before
