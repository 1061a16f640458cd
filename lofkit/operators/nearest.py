"""Each row's nearest columns among many, found through matrix products.

A matrix product gives all squared distances of a slice of rows at once, up to rounding. It only decides which pairs can
be among the nearest; those few get their distance from the coordinates, so results equal those of comparing every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Products held at once.
SLICE_PRODUCTS = 1 << 19
#: A row's bound is the k-th smallest of the minima of this many groups of columns, or more for a large k.
GROUPS = 512


def pair_distances(x1: np.ndarray, x2: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Euclidean distances of the given pairs, accumulated in coordinate order."""
    acc = np.zeros(len(rows))
    for j in range(x1.shape[1]):
        diff = x1[rows, j] - x2[cols, j]
        acc += diff * diff
    return np.sqrt(acc)


def _kth(values: np.ndarray, k: int, groups: int) -> np.ndarray:
    """Per row, a value that at least k entries don't exceed, close to the k-th smallest."""
    if values.shape[1] > groups:
        values = values.reshape(len(values), -1, groups).min(axis=1)
    if values.shape[1] <= k:
        return np.full(len(values), np.inf)
    return np.partition(values, k - 1, axis=1)[:, k - 1]


def _same_ids(ids1: np.ndarray, ids2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every pair with equal ids, by row."""
    order = np.argsort(ids2, kind="stable")
    first, last = (np.searchsorted(ids2, ids1, side, sorter=order) for side in ("left", "right"))
    count = last - first
    rows = np.repeat(np.arange(len(ids1)), count)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
    return rows, order[first[rows] + at]


def _shared(labels1: np.ndarray, labels2: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    together = np.zeros(len(rows), dtype=bool)
    for a, b in zip(labels1, labels2):
        together |= a[rows] == b[cols]
    return together


def near_pairs(x1: np.ndarray, x2: np.ndarray, ids1: np.ndarray, ids2: np.ndarray, k: int,
               labels: tuple[np.ndarray, np.ndarray] | None = None, within: np.ndarray | None = None,
               ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and distances of pairs that hold each row's k nearest columns, ties included.

    Points with the same id are never paired. ``labels`` (tables, points) restrict pairs to those with an equal label in
    some table, and ``within`` gives each row a greatest distance.
    """
    if not len(x1) or not len(x2):
        return
    n, dims = x2.shape
    groups = max(GROUPS, 16 * k)
    middle = x2.mean(axis=0)
    with np.errstate(over="ignore", invalid="ignore"):
        a, b = x1 - middle, x2 - middle
        square1, square2 = np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)
    exact = not (np.isfinite(square1).all() and np.isfinite(square2).all())  # too large to square
    width = n if n <= groups else -(-n // groups) * groups
    factors = np.zeros((dims + 1, width))
    factors[-1] = np.inf
    factors[:dims, :n] = -2 * b.T
    factors[-1, :n] = square2
    a = np.column_stack([a, np.ones(len(a))])
    rounding = 16 * (dims + 8) * np.finfo(float).eps
    same_rows, same_cols = _same_ids(ids1, ids2)
    step = max(1, SLICE_PRODUCTS // width)

    for start in range(0, len(x1), step):
        rows = np.arange(start, min(start + step, len(x1)))
        own = slice(*np.searchsorted(same_rows, [start, rows[-1] + 1]))
        pending, mask_all = rows, exact and labels is not None
        while len(pending):
            if exact:
                squares = np.zeros((len(pending), n))
            else:
                squares = a[pending] @ factors  # less the row's own square
                if len(pending) == len(rows):
                    squares[same_rows[own] - start, same_cols[own]] = np.inf
                else:
                    squares[:, :n][ids1[pending, None] == ids2] = np.inf
            if mask_all:
                apart = np.ones((len(pending), n), dtype=bool)
                for one, other in zip(*labels):
                    apart &= np.not_equal.outer(one[pending], other)
                squares[:, :n][apart] = np.inf
            some = labels is not None and not mask_all
            bound = np.full(len(pending), np.inf) if exact else _kth(squares, 2 * k if some else k, groups)
            limit = bound
            if within is not None and not exact:
                limit = np.minimum(limit, np.square(within[pending]) * (1 + rounding) - square1[pending])
            limit = limit + rounding * (square1[pending] + np.abs(limit)) + np.finfo(float).tiny
            at, cols = np.divmod(np.flatnonzero(squares <= limit[:, None]), squares.shape[1])
            real = cols < n
            at, cols = at[real], cols[real]
            keep = ids1[pending[at]] != ids2[cols]
            if labels is not None:
                keep &= _shared(*labels, pending[at], cols)
            at, cols = at[keep], cols[keep]
            left = pending[:0]
            if some:  # the nearest points mostly share a bucket; other rows are searched again among those that do
                sure = squares[at, cols] <= bound[at]
                lacking = (np.bincount(at[sure], minlength=len(pending)) < k) & np.isfinite(limit)
                if within is not None:
                    lacking &= limit >= bound
                left = pending[lacking]
                done = ~lacking[at]
                at, cols = at[done], cols[done]
            far = pair_distances(x1, x2, pending[at], cols)
            if within is not None:
                close = far <= within[pending[at]]
                at, cols, far = at[close], cols[close], far[close]
            yield pending[at], cols, far
            pending, mask_all = left, True


def nearest(x1: np.ndarray, x2: np.ndarray, ids1: np.ndarray, ids2: np.ndarray, k: int, ties: str = "row",
            labels: tuple[np.ndarray, np.ndarray] | None = None, within: np.ndarray | None = None,
            ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Id, neighbour's id and distance of each row's k nearest columns, a slice of rows at a time.

    Equal distances go to the lower id. ``ties='rank'`` also keeps every column tied with the k-th.
    """
    for rows, cols, far in near_pairs(x1, x2, ids1, ids2, k, labels, within):
        others = ids2[cols]
        order = np.lexsort((others, far, rows))
        rows, others, far = rows[order], others[order], far[order]
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        count = np.diff(starts, append=len(rows))
        keep = np.arange(len(rows)) - np.repeat(starts, count) < k
        if ties == "rank" and len(rows):
            keep |= far <= np.repeat(far[starts + np.minimum(count, k) - 1], count)
        yield ids1[rows[keep]], others[keep], far[keep]
