"""The tree of conversation prefixes against a plain version in memory; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from lofkit.llm import queries
from lofkit.llm.prefix_trie import build_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def _plain(rows: list[tuple], more: list[int]) -> set[tuple]:
    convs = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in convs.items()}
    nodes = defaultdict(list)
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            nodes[paths[c][:d]].append(c)
    out = set()
    for p, members in nodes.items():
        below = [q for q in nodes if q[:len(p)] == p]
        children = [q for q in below if len(q) == len(p) + 1]
        leaves = [q for q in below if not any(r[:len(q)] == q and len(r) > len(q) for r in below)]
        saved = sum((len(nodes[q]) - 1) * len(q[-1][1]) for q in below if q)
        ends = ",".join(str(c) for c in members if len(paths[c]) == len(p))
        out.add((members[0], len(p), nodes[p[:-1]][0] if p else None, len(members), len(children), len(leaves),
                 saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _conversations(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["hello", "héllo 😀", "", None]))
            for c in rng.sample(range(-9000, 9000), 60) for t in range(rng.randrange(1, 6))]
    return rows + [(9999, None, "user", "first"), (9999, 1, "user", "hello"), (9999, 1, "user", "hello"),
                   (None, 1, "user", "of nobody")]


@pytest.mark.parametrize("width", [1 << 16, 64])
def test_nodes_match_plain_version(spark, width):
    """With few counters most estimates are too high, which must not show."""
    rows, more = _conversations(5), [12345, -12345]
    found = queries.measure_shared_prefixes(spark.createDataFrame([(*r, "clash") for r in rows], TURNS),
                                            spark.createDataFrame([(c,) for c in more], "conv_id long"), width)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(rows, more)


def test_empty_table_has_no_nodes(spark):
    trie = build_trie(spark.createDataFrame([], TURNS))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0
