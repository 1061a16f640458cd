"""Ranked search against scores computed one by one; all texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lofkit.llm.k2_treap import K2Treap
from lofkit.llm.ranked_search import search_documents
from tests.llm.rows import ODD, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    queries = defaultdict(set)
    for item, text in items:
        queries[item].update(_terms(text))
    out = set()
    for item, terms in queries.items():
        hits = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms)
            if score:
                hits.append((-score, i is None, i or 0))
        for rank, (score, missing, i) in enumerate(sorted(hits)[:k], 1):
            out.add((item, rank, None if missing else i, -score))
    return out


@pytest.mark.parametrize("k,part_words", [(5, 200_000), (50, 10)])
def test_hits_match_plain_scores(spark, k, part_words):
    docs = [*ODD, *((100 + i, prose(i, 5 + i % 90)) for i in range(300)), *((500 + i, prose(1, 40)) for i in range(80))]
    items = [("a", prose(1, 12)), ("b", "W3 w3, w399-w250"), ("c", None), ("d", "unheard"), (None, "one two"),
             ("b", "WORDS ünïcode 漢字"), ("e", "w1")]
    got = search_documents(documents(spark, docs).repartition(3), spark.createDataFrame(
        [(*i, "clash") for i in items], "item_id string, text string, doc_id string"), k, part_words).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _plain(docs, items, k)


def test_empty_tables_give_no_hits(spark):
    docs, items = documents(spark, [(1, "a b")]), spark.createDataFrame([("a", "b")], "item_id string, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_treap_finds_largest_column_sums(seed):
    rng = np.random.default_rng(seed)
    grid = rng.integers(0, 6, (rng.integers(1, 70), rng.integers(1, 300))) * (rng.random() > rng.random())
    grid[rng.random(grid.shape) < 0.7] = 0
    rows, columns = np.nonzero(grid)
    treap = K2Treap(rows, columns, grid[rows, columns])
    for _ in range(10):
        chosen = rng.choice(len(grid), rng.integers(1, len(grid) + 1), replace=False)
        sums = grid[chosen].sum(0)
        want = [c for c in np.lexsort((np.arange(len(sums)), -sums)) if sums[c]][:7]
        found, got = treap.best_columns(chosen, 7, (0, 1 << 60), np.arange(grid.shape[1]), at_once=3)
        assert sorted(found) == sorted(want) and sorted(got) == sorted(sums[want])
