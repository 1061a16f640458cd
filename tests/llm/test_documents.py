"""Operators on documents against brute-force versions, over small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lofkit.llm import decontamination, mixing, near_dedup, quality_rules, sharding
from tests.llm.rows import ODD, documents, prose

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _near_copies() -> list[tuple]:
    """Chains of edited copies, exact copies and unrelated texts."""
    rng, rows = random.Random(3), []
    for base in range(12):
        words = prose(base, 60).split()
        for _ in range(8):
            rows.append((len(rows), " ".join(words).upper() if rng.random() < 0.2 else " ".join(words)))
            if rng.random() < 0.7:
                words[rng.randrange(60)] = f"edit{len(rows)}"
    return rows


@pytest.mark.parametrize("size,percent,tile_rows", [(3, 85, 1000), (5, 80, 1000), (3, 85, 4)])
def test_near_duplicate_groups_match_all_pairs(spark, size, percent, tile_rows):
    rows = _near_copies() + [(1000 + i, t) for i, t in ODD if i is not None and i != 6]
    sets = {}
    for i, text in rows:
        w = SPACED.findall(_lower(text))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = near_dedup.near_duplicate_groups(documents(spark, rows), size, percent, tile_rows=tile_rows)
    found = {r["doc_id"]: r for r in found.collect()}
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert all(r["kept"] == (i == group[i]) for i, r in found.items())


def test_documents_without_id_or_with_a_repeated_one(spark):
    found = near_dedup.near_duplicate_groups(documents(spark, ODD)).collect()
    assert len(found) == len(ODD)
    assert {r["component_id"] for r in found if r["doc_id"] == 6} == {5}
    assert [r["kept"] for r in found if r["doc_id"] is None] == [True]
    assert near_dedup.near_duplicate_groups(documents(spark, [])).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (prose(20 + i, 60) for i in range(4))
    rows = [(1, a), (2, f"{a} end"), (2, b), (3, c), (3, c), (None, d), (None, d), (None, f"{d} end"), (None, a),
            (4, ""), (4, "")]
    left = near_dedup.drop_near_duplicates(documents(spark, rows)).collect()
    found = Counter((r["doc_id"], r["text"].removesuffix(" end")) for r in left)
    assert found == Counter([(1, a), (2, b), (3, c), (None, d), (4, ""), (4, "")])
    assert left[0].asDict().keys() == set(documents(spark, []).columns)


@pytest.mark.parametrize("part_words", [4_000_000, 20])
def test_benchmark_phrases_match_a_plain_search(spark, part_words):
    items = [(i, prose(100 + i, n, 60)) for i, n in enumerate((25, 12, 10, 4, 1, 30))] + [(7, None), (8, "!?")]
    items.append((9, items[0][1]))
    rows = [(i, prose(i, 200, 60)) for i in range(20)] + [(100 + i, t) for i, t in ODD if i is not None]
    rows += [(50 + i, f"{prose(i, 9)} {text.upper()}, {prose(i, 5)}; {text[40:]}")
             for i, (_, text) in enumerate(items) if text]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = defaultdict(set)
    for i, text in items:
        w = word.findall(_lower(text))
        for k in range(max(1, len(w) - 9) if w else 0):
            phrases[tuple(w[k:k + 10])].add(str(i))
    expected = Counter()
    for i, text in rows:
        w, hit, own = word.findall(_lower(text)), set(), set()
        for n in {len(p) for p in phrases}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in phrases:
                    hit |= set(range(k, k + n))
                    own |= phrases[tuple(w[k:k + n])]
        expected[i, len(w), len(hit), tuple(sorted(own))] += 1
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, rows).withColumn("items", F.lit("an input column"))
    found = decontamination.find_phrases(docs, bench, part_words=part_words).select("doc_id", "found.*").collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in found) == expected


def test_removing_phrases_leaves_the_rest(spark):
    item = prose(5, 15)
    rows = [(0, f"Ä before. {item} after ö"), (1, item), (2, "clean text"), (3, None)]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = {r["doc_id"]: r for r in decontamination.remove_phrases(documents(spark, rows), bench).collect()}
    assert {i: r["text"] for i, r in left.items()} == {0: "Ä before. \n after ö", 2: "clean text", 3: None}
    assert left[0]["n_chars"] == len("Ä before. \n after ö") and left[2]["n_chars"] == 10


def test_quality_counts_match_plain_python(spark):
    rng = random.Random(4)
    texts = [t for _, t in ODD] + ["a b c d " * 30, "x\ny\nx\n\n \nx", "### a|b <c> $$\n### a|b <c> $$"]
    texts += ["\n".join(" ".join(rng.choice("the of a b c".split()) for _ in range(rng.randrange(9)))
                        for _ in range(12)) for _ in range(30)]
    found = quality_rules.text_figures(documents(spark, list(enumerate(texts)))).collect()
    for r in found:
        text = texts[r["doc_id"]] or ""
        w, covered = SPACED.findall(text), set()
        seen = Counter(zip(w, w[1:], w[2:]))
        for k in range(len(w) - 2):
            if seen[tuple(w[k:k + 3])] > 1:
                covered |= {k, k + 1, k + 2}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered)), text[:80]


def test_quality_rules_keep_prose_and_drop_junk(spark):
    rng = random.Random(6)
    prose_of = lambda: " ".join(rng.choice("the of and to in a house river walked light".split()) + rng.choice(
        ["", "", "", ",", "."]) + rng.choice(["", "", str(rng.randrange(99))]) for _ in range(120))
    rows = [(i, prose_of()) for i in range(40)]
    rows += [(100, "BUY!! NOW!! " * 60), (101, " ".join(f"x{i}%%% y{i}$$$" for i in range(60))), (102, "short"),
             (103, None)]
    kept = {r["doc_id"] for r in quality_rules.apply_quality_rules(documents(spark, rows)).where("kept").collect()}
    assert kept == set(range(40))


def test_prose_in_a_language_without_reference_is_kept(spark):
    rng = random.Random(7)
    text = lambda words: " ".join(rng.choice(words.split()) + rng.choice(["", "", str(rng.randrange(99))])
                                  for _ in range(120))
    russian, polish = "дом река он шёл свет и в не на я что тот быть с а", "dom rzeka a to on szedł i w nie na się z do"
    english = "the of and to in a house river walked light"
    rows = [(i, text(english), "en") for i in range(40)] + [(50, text(russian), "ru"), (51, text(russian), None)]
    rows += [(52, text(polish), "pl"), (53, text("house river walked light window table"), "en")]
    found = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(documents(spark, rows)).collect()}
    assert [found[i]["word_distance"] for i in (50, 51, 52, 53)] == [None, None, None, 1.0]
    assert {i for i, r in found.items() if r["kept"]} == {*range(40), 50, 51, 52}


def test_prose_in_scripts_without_case_is_kept_and_junk_is_not(spark):
    """Invented words of 2 to 7 letters, with a mark after every tenth; the junk is of symbols between such letters."""
    letters = str.maketrans("0123456789", "aeiounrtls")
    rng, rows = random.Random(7), [(i, prose(i, 150).translate(letters).capitalize() + ".") for i in range(60)]
    scripts = {"漢字語文学校生人日本": "。", "ابتثجحخدذرزسشص": "،", "कखगघचछजझटठािीुू": "।", "кгдежзилмнопрст": "."}
    for n, (letters, mark) in enumerate(scripts.items()):
        words = ["".join(rng.choices(letters, k=rng.randrange(2, 8))) + mark * (i % 10 == 9) for i in range(120)]
        rows += [(100 + n, " ".join(words)), (200 + n, " ".join(w[0] + "".join(rng.choices("■◆☎█≡∴§¤", k=5)) for w in words))]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.apply_quality_rules(documents(spark, rows)).collect()}
    assert [kept[100 + n] for n in range(4)] == [True] * 4 and [kept[200 + n] for n in range(4)] == [False] * 4


def test_only_groups_larger_than_the_longest_document_are_split(spark):
    rows = [(i, prose(i, 60)) for i in range(900)] + [(2000, prose(1, 900))]
    rows += [(3000 + i, prose(5000 + i // 12, 60)) for i in range(120)] + [(4000 + i, prose(7, 70)) for i in range(400)]
    shards = defaultdict(set)
    for r in sharding.shard_documents(documents(spark, rows), shards=40).collect():
        shards[r["text"]].add(r["shard"])
    assert [text for text, own in shards.items() if len(own) > 1] == [prose(7, 70)]


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    rng = random.Random(8)
    rows = [(i, prose(i if i % 5 else i // 50, rng.randrange(5, 60))) for i in range(3000)]
    rows += [(3000 + i, "the same text in a third of all rows " * 4) for i in range(1500)] + ODD
    docs = documents(spark, rows).withColumn("slot", F.lit("an input column"))
    found = sharding.shard_documents(docs, shards=7, rows_per_cell=100).collect()
    assert sorted((r["doc_id"] or -1) for r in found) == sorted((r[0] or -1) for r in rows)
    size, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        size[r["shard"]] += len((r["text"] or "").encode()) + 16
        slots[r["shard"]].append(r["slot"])
        places[r["text"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    longest = max(len((t or "").encode()) for _, t in ODD)
    assert set(size) == set(range(7)) and max(size.values()) - min(size.values()) <= 1.1 * longest
    assert [t for t, s in places.items() if len(s) > 1] == ["the same text in a third of all rows " * 4]
    assert sharding.shard_documents(documents(spark, [])).count() == 0


def _water_filling(sizes: list[int], weights: tuple[float, ...], most: float) -> list[float]:
    """Targets by giving the excess to the other sources until none is above its cap."""
    w = [weights[i % len(weights)] for i in range(len(sizes))]
    capped: set[int] = set()
    while True:
        left = sum(sizes) - sum(most * sizes[i] for i in capped)
        rest = sum(w[i] for i in range(len(w)) if i not in capped)
        target = [most * s if i in capped else left * w[i] / rest for i, s in enumerate(sizes)]
        over = {i for i, s in enumerate(sizes) if target[i] > most * s + 1e-9} - capped
        if not over:
            return target
        capped |= over


def test_mixture_meets_its_targets(spark):
    rng = random.Random(2)
    names = ["a", "b", "Z", "ä", None]
    rows = [(i, prose(i, rng.randrange(1, 60)), "en", names[min(int(rng.expovariate(1)), 4)]) for i in range(4000)]
    docs = documents(spark, rows + [(None, None, None, "a"), (5000, "", "en", "empty")]).withColumn("shard", F.lit("x"))
    order = ["Z", "a", "b", "empty", "ä", None]
    own = [sum(len(r[1].split()) for r in rows if r[3] == s) for s in order]
    expected = dict(zip(order, _water_filling(own, (5, 2, 1), 3.0)))
    mixed = mixing.mixed_documents(docs, shards=6)
    assert "shard" in mixed.columns and len(mixed.columns) == len(set(mixed.columns))
    found = mixed.collect()
    taken, times, shards = Counter(), Counter(), Counter()
    for r in found:
        taken[r["source"]] += len((r["text"] or "").split())
        times[r["doc_id"]] += 1
        shards[r["shard"]] += len((r["text"] or "").split())
    assert all(abs(taken[s] - expected[s]) <= 60 for s in order)
    assert max(n for i, n in times.items() if i is not None) <= 3
    assert set(shards) == set(range(6)) and max(shards.values()) < 1.3 * min(shards.values())
    assert sorted(map(str, found)) == sorted(map(str, mixing.mixed_documents(docs, shards=6).collect()))
    assert mixing.mixed_documents(documents(spark, [])).count() == 0
