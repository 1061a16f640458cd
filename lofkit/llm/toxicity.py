"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term the model gives each term a short vector; the product of two terms' vectors
is the weight of their pair [Rendle, 2010]. So an insult next to the mention of a group can count for more
than the two words do alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lofkit.llm.columns import sample_labels
from lofkit.llm.text_arrays import NON_ALPHANUMERIC, text_slices, words

TERM_BITS = 20


def text_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct hashed terms of each text."""
    for _, data, starts in text_slices(texts):
        hashes, _, _, bounds = words(data, starts, NON_ALPHANUMERIC)
        terms = (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(terms[a:b])


@dataclass
class FactorizationMachine:
    """``number`` maps a hashed term to its row in ``weights`` and ``factors``; unknown terms to row 0."""

    number: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, terms: list[np.ndarray]) -> np.ndarray:
        """Probability of the positive label for each list of distinct terms."""
        rows = [self.number[t] for t in terms]
        rows = [r[r > 0] for r in rows]
        text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        z, _ = _margin(self, np.concatenate([np.zeros(0, np.int64), *rows]), text, len(rows))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _margin(model: FactorizationMachine, rows: np.ndarray, text: np.ndarray, n: int
            ) -> tuple[np.ndarray, np.ndarray]:
    """Each text's log-odds, and the sum of its terms' vectors. ``rows`` are the terms of all texts."""
    factors = model.factors[rows]
    sums = np.stack([np.bincount(text, f, n) for f in factors.T], 1)
    squares = np.bincount(text, (factors ** 2).sum(1), n)
    return (model.bias + np.bincount(text, model.weights[rows], n)
            + ((sums ** 2).sum(1) - squares) / 2), sums


def _unevenness(count: np.ndarray, positive: np.ndarray, share: float) -> np.ndarray:
    """G-test of each term: how far the labels of the texts that hold it are from the overall ``share``."""
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return 2 * sum(n * np.log(np.maximum(n, 1e-9) / np.maximum(count * part, 1e-9))
                   for n, part in ((positive, share), (count - positive, 1 - share)))


def telling_terms(terms: list[np.ndarray], labels: np.ndarray, least_texts: int, least_gain: float,
                  strongest: int = 64, least_pair_gain: float = 30.0) -> np.ndarray:
    """Which hashed terms occur in enough texts and unevenly under the two labels, alone or next to another.

    A term that is even by itself still counts if it is uneven among the texts that hold one of the ``strongest``
    telling terms: such pairs are what the model is for. As there are many pairs, they need ``least_pair_gain``.
    """
    every = np.concatenate([np.zeros(0, np.int64), *terms])
    text = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    common = np.bincount(every, minlength=1 << TERM_BITS) >= least_texts
    names = np.flatnonzero(common)
    term, text = np.searchsorted(names, every[common[every]]), text[common[every]]
    gain = _unevenness(np.bincount(term, minlength=len(names)), np.bincount(term, labels[text], len(names)),
                       labels.mean() if len(labels) else 0.5)
    telling = gain >= least_gain
    by_term = np.argsort(term, kind="stable")
    ends = np.searchsorted(term[by_term], np.arange(len(names) + 1))
    starts = np.searchsorted(text, np.arange(len(terms) + 1))
    for other in np.argsort(-gain, kind="stable")[:strongest]:
        own = text[by_term[ends[other]:ends[other + 1]]]
        if gain[other] < least_gain or not 0 < labels[own].mean() < 1:
            continue
        near = np.concatenate([term[starts[i]:starts[i + 1]] for i in own])
        label = np.repeat(labels[own], starts[own + 1] - starts[own])
        count = np.bincount(near, minlength=len(names))
        telling |= (count >= least_texts) & (_unevenness(
            count, np.bincount(near, label, len(names)), labels[own].mean()) >= least_pair_gain)
    out = np.zeros(1 << TERM_BITS, bool)
    out[names[telling]] = True
    return out


def fit(terms: list[np.ndarray], labels: np.ndarray, counts: np.ndarray | None = None, factors: int = 4, least_texts: int = 3,
        least_gain: float = 10.8, rounds: int = 40, batch: int = 512, rate: float = 0.4, ridge: float = 1e-4, seed: int = 9
        ) -> FactorizationMachine:
    """Trains on lists of distinct terms by adaptive gradient steps. Each text counts in proportion to
    ``counts``, all alike if there are none.

    Terms in fewer than ``least_texts`` texts, and those that occur about equally often under both labels, alone and
    next to telling terms, are left out: nothing can be learnt from them but noise.
    """
    rng = np.random.default_rng(seed)
    telling = telling_terms(terms, labels, least_texts, least_gain)
    number = np.where(telling, np.cumsum(telling), 0)
    size = int(number.max()) + 1
    weight = np.ones(len(labels)) if counts is None else counts * (len(counts) / max(counts.sum(), 1))
    share = ((weight * labels).sum() + 1) / (len(labels) + 2)
    model = FactorizationMachine(number, float(np.log(share / (1 - share))), np.zeros(size),
                                 rng.normal(0, 0.01, (size, factors)))
    rows = [r[r > 0] for r in (number[t] for t in terms)]
    seen_w, seen_f = np.full(size, 1e-3), np.full((size, factors), 1e-3)
    for _ in range(rounds if size > 1 else 0):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            part = order[start:start + batch]
            own = np.concatenate([rows[i] for i in part])
            text = np.repeat(np.arange(len(part)), [len(rows[i]) for i in part])
            z, sums = _margin(model, own, text, len(part))
            error = weight[part] * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[part])
            used, at = np.unique(own, return_inverse=True)
            g = np.bincount(at, error[text]) / len(part) + ridge * model.weights[used]
            pair = error[text][:, None] * (sums[text] - model.factors[own])
            gf = np.stack([np.bincount(at, p) for p in pair.T], 1) / len(part) + ridge * model.factors[used]
            seen_w[used] += g ** 2
            seen_f[used] += gf ** 2
            model.weights[used] -= rate * g / np.sqrt(seen_w[used])
            model.factors[used] -= rate / 10 * gf / np.sqrt(seen_f[used])
            model.bias -= rate / 10 * error.mean()
    return model


def _terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = pa.array(list(text_terms(batch["text"])), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["label"], batch["weight"], terms], ["label", "weight", "terms"])


def train_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 6000, **options
                   ) -> FactorizationMachine:
    """Learns from ``labels`` (``doc_id``, ``toxic``) of ``docs``.

    At most ``per_label`` documents of each label are used, those with the smallest hashed ids, and only their
    distinct terms reach the driver. Each counts for as many labels as it stands for. Labels that are null or
    belong to no document are ignored. Options are those of ``fit``.
    """
    sample = F.broadcast(sample_labels(labels, "toxic", per_label))  # at most 2 * per_label rows
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select(
        F.col("label").cast("int").alias("label"), "weight", "text").mapInArrow(
            _terms_of, "label int, weight double, terms array<long>").toArrow()
    terms = rows["terms"].combine_chunks()
    lists = np.split(terms.flatten().to_numpy(), np.cumsum(terms.value_lengths().to_numpy())[:-1]
                     ) if len(terms) else []
    return fit(lists, rows["label"].to_numpy().astype(float), rows["weight"].to_numpy(), **options)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score``, the probability of toxic content, of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(list(text_terms(batch["text"])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
