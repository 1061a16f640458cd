"""Repeated passages and suffix arrays against plain versions; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from lofkit.llm.repeated_passages import find_repeats
from lofkit.llm.suffix_sorting import common_prefixes, suffix_array
from tests.llm.rows import ODD, documents, prose


def _plain(rows: list[tuple], span: int) -> list[tuple]:
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[p:p + span] for _, t in texts for p in range(len(t) - span + 1))
    out = []
    for i, t in texts:
        hit = bytearray(len(t))
        for p in range(len(t) - span + 1):
            if seen[t[p:p + span]] > 1:
                hit[p:p + span] = b"\1" * span
        out.append((i, sum(hit), len([x for x in bytes(hit).split(b"\0") if x]),
                    bytes(b for b, h in zip(t, hit) if not h)))
    return sorted(out, key=repr)


def _corpus(seed: int) -> list[tuple]:
    """Texts that share passages at, just below and above the length looked for."""
    rng, shared = random.Random(seed), [prose(90 + i, 40)[:60 + i] for i in range(6)]
    rows = [(i, "".join(rng.choice(shared) if rng.random() < 0.4 else prose(rng.random(), rng.randrange(30))
                        for _ in range(rng.randrange(6)))) for i in range(80)]
    return rows + [(500, "a" * 5000), (501, "ab" * 70), (502, "é" * 40 + "x" + "é" * 40), (503, "b" + "a" * 64)]


@pytest.mark.parametrize("options", [{"inner": (16, 40)}, {"inner": (8, 40), "most_strings": 1, "shard_bytes": 100}])
def test_repeats_match_plain_version(spark, options):
    rows = _corpus(2) + [(1000 if i is None else i + 1000, t if t is None else t[:9000]) for i, t in ODD] + [(None, None)]
    found = find_repeats(documents(spark, rows).withColumnRenamed("lang", "repeats").repartition(3), 64, **options)
    got = [(r["doc_id"], sum(b - a for a, b in r["repeats"]["spans"]), len(r["repeats"]["spans"]),
            (r["text"] or "").encode() if r["repeats"]["rest"] is None else bytes(r["repeats"]["rest"]))
           for r in found.collect()]
    assert sorted(got, key=repr) == _plain(rows, 64)


def test_empty_table_stays_empty(spark):
    assert find_repeats(documents(spark, [(1, "x")]).limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(60))
def test_suffix_order_and_common_prefixes(seed):
    rng = np.random.default_rng(seed)
    part = rng.integers(1, rng.integers(2, 5), rng.integers(0, 50))
    symbols = np.concatenate([np.tile(part, rng.integers(1, 4)), [0]]).astype(np.uint8)
    text = bytes(symbols)
    want = sorted(range(len(text)), key=lambda i: text[i:])
    order = suffix_array(symbols)
    assert order.tolist() == want
    shared, before = common_prefixes(symbols, order)
    for i, j in zip(want[1:], want):
        n = next(n for n in range(len(text)) if text[i + n] != text[j + n])
        assert (shared[i], before[i]) == (n, j)
