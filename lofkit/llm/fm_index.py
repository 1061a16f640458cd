"""A compressed full-text index (FM-index) over a sequence of small integers."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling. Zeros are separators: they sort first, by position, so no
    comparison runs past one. The sequence ends with a separator."""
    n, ends = len(symbols), symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, ends.sum() - 1 + symbols).astype(np.int64)
    step = 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:max(n - step, 0)] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + ahead
        order = np.argsort(key, kind="stable")
        changed = np.ones(n, np.int64)
        changed[0] = 0
        changed[1:] = key[order][1:] != key[order][:-1]
        rank[order] = np.cumsum(changed)
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Finds phrases by backward search and their places by sampled suffix positions."""

    def __init__(self, symbols: np.ndarray, largest: int, every: int = 8):
        order = suffix_array(symbols)
        self.last = symbols[order - 1]
        counts = np.bincount(symbols, minlength=largest + 2)
        self.before = np.concatenate([[0], np.cumsum(counts)])[:largest + 2]
        self._build_wavelet(self.last, max(1, int(largest).bit_length()))
        self.starts = self._descend(np.arange(largest + 2), np.zeros(largest + 2, np.int64))
        marked = (order % every == 0) | (self.last == 0)  # no walk back crosses a separator
        self.marked, self.places = marked, order[marked]
        self.marks_before = np.cumsum(marked) - marked

    def _build_wavelet(self, symbols: np.ndarray, levels: int) -> None:
        """For each bit, from the highest: how many ones lie before each row, and how many zeros in all."""
        self.levels = []
        for bit in range(levels - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            ones_before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, ones_before, len(symbols) - ones_before[-1]))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def _descend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for bit, ones_before, zeros in self.levels:
            ones = ones_before[rows]
            rows = np.where(symbols >> bit & 1, zeros + ones, rows - ones)
        return rows

    def step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that put ``symbols`` before those at ``rows``."""
        return self.before[symbols] + self._descend(symbols, rows) - self.starts[symbols]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end row of the suffixes that start with each phrase (one per line)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            low, high = self.step(phrases[:, column], low), self.step(phrases[:, column], high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the sequence the suffixes at ``rows`` start."""
        rows, walked = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(~self.marked[rows])
        while len(open_):
            rows[open_] = self.step(self.last[rows[open_]], rows[open_])
            walked[open_] += 1
            open_ = open_[~self.marked[rows[open_]]]
        return self.places[self.marks_before[rows]] + walked
