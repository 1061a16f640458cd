"""A compressed quadtree over a sparse grid that finds the columns with the largest sums over given rows."""

from __future__ import annotations

import numpy as np

_POPCOUNT = np.array([bin(mask).count("1") for mask in range(16)], np.int64)


def _interleave(rows: np.ndarray, columns: np.ndarray, levels: int) -> np.ndarray:
    """Codes whose order is that of the quadtree: row and column bits in turn, from the highest."""
    code = np.zeros(len(rows), np.int64)
    for bit in range(levels):
        code |= (rows >> bit & 1) << (2 * bit + 1) | (columns >> bit & 1) << (2 * bit)
    return code


class K2Treap:
    """Each quadtree cell holds which of its quadrants have values, and the largest value inside.

    A cell's quadrants stand one after the other in the next level, so their places follow from counting bits and
    no pointers are kept. Cell 0 is empty and cell 1 the root.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.levels = max(1, int(max(rows.max(initial=0), columns.max(initial=0))).bit_length())
        code = _interleave(rows, columns, self.levels)
        order = np.argsort(code)
        code, largest = code[order], values[order]
        masks, maxima = [np.zeros(len(code), np.int64)], [largest]
        for _ in range(self.levels):
            opens = np.flatnonzero(np.diff(code >> 2, prepend=-1))
            masks.append(np.add.reduceat(1 << (code & 3), opens) if len(code) else opens)
            maxima.append(np.maximum.reduceat(maxima[-1], opens) if len(code) else opens)
            code = code[opens] >> 2
        self.mask = np.concatenate([[0], *masks[::-1]])
        self.largest = np.concatenate([[0], *maxima[::-1]])
        counts = _POPCOUNT[self.mask]
        self.first = 2 + np.cumsum(counts) - counts

    def quadrant(self, cells: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Quadrant ``which`` (0 to 3) of each cell; 0 where it is empty."""
        mask = self.mask[cells]
        return np.where(mask >> which & 1, self.first[cells] + _POPCOUNT[mask & ((1 << which) - 1)], 0)

    def best_columns(self, rows: np.ndarray, k: int, least: tuple[int, int], rank: np.ndarray,
                     at_once: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` columns with the largest sums over ``rows``, and the sums, all above 0.

        The paths of all rows go down together, each step halving a range of columns. The sum of their cells'
        maxima bounds every column of the range, and the ranges with the highest bounds go first.
        Equal sums go to the lower ``rank``, which must ascend over the columns. Columns that come after
        ``least`` (a sum and a rank) are left out. Neither rows nor columns are in order.
        """
        found, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, start = np.zeros(1, np.int64), np.zeros(1, np.int64)
        cells = np.ones((1, len(rows)), np.int64)
        bound = np.array([self.largest[1] * len(rows)]) if len(self.largest) > 1 else np.zeros(1, np.int64)
        while True:
            open_ = (bound > 0) & ((bound > least[0]) | (bound == least[0]) & (rank[start] < least[1]))
            depth, start, cells, bound = depth[open_], start[open_], cells[open_], bound[open_]
            if not len(bound):
                return found, sums
            now = np.zeros(len(bound), bool)
            now[np.argpartition(-bound, at_once)[:at_once] if len(bound) > at_once else slice(None)] = True
            done = now & (depth == self.levels)
            if done.any():
                found, sums = np.concatenate([found, start[done]]), np.concatenate([sums, bound[done]])
                best = np.lexsort((rank[found], -sums))[:k]
                found, sums = found[best], sums[best]
                if len(found) == k:
                    least = max(least, (int(sums[-1]), int(rank[found[-1]])), key=lambda x: (x[0], -x[1]))
            split = now & ~done
            size = 1 << (self.levels - 1 - depth[split])
            row_bit = ((rows & size[:, None]) > 0) * 2
            halves = [self.quadrant(cells[split], row_bit + half) for half in (0, 1)]
            starts = [start[split], start[split] + size]
            inside = starts[1] < len(rank)
            halves[1], starts[1] = halves[1][inside], starts[1][inside]
            depth = np.concatenate([depth[~now], depth[split] + 1, depth[split][inside] + 1])
            start = np.concatenate([start[~now], *starts])
            cells = np.concatenate([cells[~now], *halves])
            bound = np.concatenate([bound[~now], *(self.largest[half].sum(1) for half in halves)])
