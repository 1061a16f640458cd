"""Comparing a Spark result with an expected table, as multisets keyed by columns."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple, np.ndarray)) or isinstance(b, (list, tuple, np.ndarray)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dict) or isinstance(b, dict):
        return set(a) == set(b) and all(_close(a[k], b[k], rel) for k in a)
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    return v


def _hashable(v):
    if isinstance(v, list):
        return tuple(_hashable(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _hashable(x)) for k, x in v.items()))
    return v


def rows_of(df_rows, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df_rows]


def mismatches(actual, expected, cols, key, limit=5):
    """Differences between two row lists (tuples over ``cols``), matched on ``key``."""
    ki = [cols.index(k) for k in key]

    def keyed(rows):
        out = {}
        for r in rows:
            out.setdefault(tuple(_hashable(r[i]) for i in ki), []).append(r)
        return out

    a, e = keyed(actual), keyed(expected)
    problems = []
    for k in sorted(set(a) | set(e), key=repr):
        ra, re_ = a.get(k, []), e.get(k, [])
        if len(ra) != len(re_):
            problems.append((k, ra[:2], re_[:2]))
        elif len(ra) == 1 and not all(_close(x, y) for x, y in zip(ra[0], re_[0])):
            problems.append((k, ra[0], re_[0]))
        elif len(ra) > 1:
            sa, se = sorted(ra, key=repr), sorted(re_, key=repr)
            if not all(all(_close(x, y) for x, y in zip(p, q)) for p, q in zip(sa, se)):
                problems.append((k, sa[:2], se[:2]))
        if len(problems) >= limit:
            break
    return problems


def check_positions(rows, pos_i, score_i, descending=False):
    """Positions run 1..n and follow the scores, up to ties within 1e-9 relative."""
    rows = sorted(rows, key=lambda r: r[pos_i])
    assert [r[pos_i] for r in rows] == list(range(1, len(rows) + 1))

    def key(x):
        return (2, 0.0) if math.isnan(x) else (1 if math.isinf(x) else 0, x)

    for a, b in zip(rows, rows[1:]):
        x, y = (b[score_i], a[score_i]) if descending else (a[score_i], b[score_i])
        assert key(x) <= key(y) or _close(x, y), (a, b)
