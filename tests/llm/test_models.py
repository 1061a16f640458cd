"""The learnt operators on held-out rows, URL rules and chat logs; all rows are invented."""

from __future__ import annotations

import random

from lofkit.llm import chat, compression_quality, language_id, toxicity, url_filter
from lofkit.llm.queries import URL_RULES
from tests.llm.rows import ODD, documents, prose


def _labels(spark, rows, name):
    return spark.createDataFrame(rows, f"doc_id long, {name} int")


def _accuracy(scores, labels, threshold=0.5):
    found = {r["doc_id"]: r["score"] for r in scores.collect()}
    return sum((found[i] >= threshold) == bool(y) for i, y in labels) / len(labels)


def test_quality_scores_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(i, rng.randrange(20, 200)) if i % 4 else " ".join(
        f"{w.upper()}!!" for w in prose(i, rng.randrange(20, 200)).split())) for i in range(800)]
    labels = [(i, int(i % 4 > 0)) for i in range(800)]
    model = compression_quality.train_quality(documents(spark, rows), _labels(
        spark, labels[:600] + [(3, None), (None, 1), (9999, 0)], "quality"))
    assert _accuracy(compression_quality.score_quality(documents(spark, rows), model), labels[600:]) > 0.97
    odd = compression_quality.score_quality(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd)
    kept = compression_quality.keep_good_documents(documents(spark, rows), model)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"] and 580 < kept.count() < 620


def test_quality_without_labels_still_scores(spark):
    model = compression_quality.train_quality(documents(spark, ODD), _labels(spark, [], "quality"))
    assert compression_quality.score_quality(documents(spark, ODD), model).count() == len(ODD)


def test_toxicity_scores_of_held_out_texts(spark):
    rng = random.Random(2)
    mild, rows, labels = ["grumpf", "blargh"], [], []  # stand-ins for insults
    for i in range(1200):
        words, toxic = prose(i, 60).split(), i % 6 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(mild) + rng.choice(["", "!", "%%%"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    model = toxicity.train_toxicity(documents(spark, rows), _labels(spark, labels[:900] + [(None, 1)], "toxic"))
    assert _accuracy(toxicity.score_toxicity(documents(spark, rows), model), labels[900:], 0.3) > 0.98
    odd = toxicity.score_toxicity(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(r["score"] < 0.3 for r in odd)


def test_toxicity_learns_pairs_of_terms():
    import numpy as np

    rng = np.random.default_rng(0)
    terms, labels = [], []
    for _ in range(4000):  # only both terms together are toxic
        a, b = rng.random(2) < 0.4
        terms.append(np.array([1] * int(a) + [2] * int(b) + [3 + int(rng.integers(50))]))
        labels.append(float(a and b))
    model = toxicity.fit(terms, np.array(labels))
    scores = model.scores([np.array(t) for t in ([1, 2], [1], [2], [9])])
    assert scores[0] > 0.8 and max(scores[1:]) < 0.3


def test_toxicity_learns_a_pair_with_an_evenly_common_term():
    """Term 1 stands for an insult that is toxic only next to term 2, which is as common in clean texts."""
    import numpy as np

    rng = np.random.default_rng(1)
    terms, labels = [], []
    for _ in range(6000):
        insult, other = rng.random() < 0.2, rng.random() < 0.175
        near = rng.random() < (0.3 if insult else 0 if other else 0.364)
        terms.append(np.unique([*[1] * insult, *[2] * near, *[3] * (other and not insult), *rng.integers(10, 400, 12)]))
        labels.append(float(insult and near or other and not insult))
    labels = np.array(labels)
    assert not toxicity.telling_terms(terms, labels, 3, 10.8, strongest=0)[2]
    model = toxicity.fit(terms, labels)
    scores = model.scores([np.array(t) for t in ([1, 2], [1], [2], [900])])
    assert scores[0] > 0.8 and max(scores[1:]) < 0.3


def test_scores_do_not_depend_on_the_sample_size(spark):
    rng, rows, labels = random.Random(5), [], []
    for i in range(3000):  # one text in ten is of the rare kind; the two kinds overlap
        rare = i % 10 == 0
        words = [w.upper() if rng.random() < (0.4 if rare else 0.25) else w for w in prose(i, 40).split()]
        words += ["grumpf"] * (rng.random() < (0.6 if rare else 0.1))  # a stand-in for an insult
        rows.append((i, " ".join(words)))
        labels.append((i, int(rare)))
    docs = documents(spark, rows)
    for train, score, name in (
            (compression_quality.train_quality, compression_quality.score_quality, "quality"),
            (toxicity.train_toxicity, toxicity.score_toxicity, "toxic")):
        every, few = (score(docs, train(docs, _labels(spark, labels, name), per_label=n)).agg(
            {"score": "avg"}).first()[0] for n in (3000, 300))
        assert abs(every - few) < 0.05, (name, every, few)


def test_language_sample_holds_the_smallest_hashed_ids(spark):
    rows = [(i, "common") for i in range(5_000)] + [(i, "rare") for i in range(5_000, 5_007)] + [(3, "common")] * 900
    known = spark.createDataFrame(rows, "doc_id long, lang string")
    found = {tuple(r) for r in language_id.sample_languages(known, 20).select("lang", "doc_id").collect()}
    hashed = known.distinct().selectExpr("lang", "xxhash64(doc_id) AS h", "doc_id").collect()
    common = sorted((r["h"], r["doc_id"]) for r in hashed if r["lang"] == "common")[:20]
    assert found == {("common", i) for _, i in common} | {("rare", i) for i in range(5_000, 5_007)}


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcdefgh", "bb": "aeioubcd", "cc": "éàçabcde"}  # three invented languages
    rng, rows = random.Random(3), []
    for i in range(600):
        lang = list(letters)[i % 3]
        text = " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(30))
        rows.append((i, text, lang))
    train = documents(spark, [(i, t, lang if i < 450 else None) for i, t, lang in rows])
    prototypes = language_id.train_languages(train)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(train, prototypes).collect()}
    assert sum(found[i] == lang for i, _, lang in rows[450:]) >= 147
    odd = language_id.identify_languages(documents(spark, ODD + [(9, "12 34 !?")]), prototypes).collect()
    assert {r["doc_id"] for r in odd if r["lang_pred"] == "und"} == {0, 1, 2, 9}
    none = language_id.train_languages(documents(spark, []))
    assert {r["lang_pred"] for r in language_id.identify_languages(train, none).collect()} == {"und"}


def test_url_rules_and_model(spark):
    cases = {
        "http://A.example.COM/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "https://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "https://a.net/es": ("a.net", "/es", None, None),
        "https://a.org?u=http://b.com/": ("a.org", "", None, None),
        "no scheme": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None)}
    rows = [(i, url) for i, url in enumerate(cases)]
    rows += [(100 + i, f"http://h{i}.net/{'es' if i % 2 else 'x'}/{'9' * 12 if i % 2 else 'page'}") for i in range(200)]
    rows += [(400 + i, f"http://k{i}.com/page") for i in range(100)]
    rows += [(600, "http://new.org/a/999999999999"), (601, "http://new.org/a/page")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, URL_RULES).collect()}
    assert len(found) == len(rows)
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        own = found[i]
        assert (own["host"], own["path"], own["rule"]) == (host, path, rule)
        assert own["verdict"] == verdict if verdict else own["verdict"] in ("allow", "block")
    assert (found[600]["verdict"], found[601]["verdict"]) == ("block", "allow")
    assert url_filter.judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_only_maximal_conversations_are_rendered(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", None)]  # invented chat
    logs = {1: talk[:1], 2: talk[:2], 3: talk, 4: talk, 5: [*talk[:2], ("user", "more")], 6: [(None, "hi")],
            7: [("user", "")], 8: talk[1:2]}
    rows = [(conv, turn, role, text) for conv, turns in logs.items() for turn, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost")]
    schema = "conv_id long, turn long, role string, text string"
    found = {r["conv_id"]: r for r in chat.render_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert {i: (r["n_turns"], r["copies"]) for i, r in found.items()} == {
        3: (4, 2), 5: (3, 1), 6: (1, 1), 7: (1, 1), 8: (1, 1)}
    assert found[3]["text"] == "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\nbye\n<|assistant|>\n\n"
    assert found[6]["text"] == "<|unknown|>\nhi\n"
    assert chat.render_conversations(spark.createDataFrame([], schema)).count() == 0
