"""Quality scores from compression.

Two zstandard dictionaries are built, one from good and one from bad labelled text. Text compresses better
with the dictionary of its own kind, so the difference of the two sizes, as a share of the smaller, tells which
kind it is. A logistic curve, fitted on labelled texts that the dictionaries haven't seen, turns the
difference into a probability. Each text is compressed whole, in blocks, so that the dictionary counts at its
end as much as at its start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lofkit.llm.columns import sample_labels
from lofkit.llm.text_arrays import row_slices
from lofkit.session import materialize

BLOCK = 1024
LEVEL = 1
_SCORED = T.StructType([T.StructField("sizes", T.ArrayType(T.DoubleType())), T.StructField("score", T.DoubleType())])


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]


@dataclass
class CompressionModel:
    """Dictionaries of bad (0) and good (1) text, and the weights of the logistic curve."""

    dictionaries: dict[int, bytes]
    weights: np.ndarray

    def sizes(self, texts: list[str | None]) -> np.ndarray:
        """Each text's size by the bad and by the good dictionary, and in itself."""
        packers = []
        for label in (0, 1):
            words = zstandard.ZstdCompressionDict(self.dictionaries[label])
            words.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=words, write_content_size=False, write_checksum=False,
                write_dict_id=False).compress)
        out = np.zeros((len(texts), 3))
        for i, text in enumerate(texts):
            blocks = _blocks(text)
            out[i] = [*(sum(len(pack(b)) for b in blocks) for pack in packers), sum(map(len, blocks))]
        return out

    def scores(self, sizes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_features(sizes) @ self.weights, -30, 30)))


def _features(sizes: np.ndarray) -> np.ndarray:
    """One, and the difference of the compressed sizes: as a share of them, and of the text."""
    bad, good, plain = sizes.T
    either = np.maximum(np.maximum(bad, good), 1)
    difference = (bad - good) / either
    return np.stack([np.ones(len(sizes)), difference, np.tanh(8 * difference),
                     (bad - good) / np.maximum(plain, 1), np.minimum(bad, good) / np.maximum(plain, 1)], 1)


def fit_logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray, ridge: float = 0.1, rounds: int = 30
                 ) -> np.ndarray:
    """Newton's method for a logistic curve with a small ridge. Each row counts in proportion to ``counts``."""
    weights, share = np.zeros(x.shape[1]), counts / counts.mean()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, x.T @ (share * (y - p)) - ridge * weights)
    return weights


def _sample_blocks(per_text: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A few blocks of each text, spread over the whole of it."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            rows: list[tuple[int, bytes]] = []
            for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
                blocks = _blocks(text)
                at = np.unique(np.linspace(0, len(blocks) - 1, per_text).round().astype(int)) if blocks else []
                rows += [(label, blocks[i]) for i in at]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array(
                [r[1] for r in rows], pa.binary())], ["label", "block"])
    return sample


def _measure(model: CompressionModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Puts the three ``sizes`` and the ``score`` in the place of ``text``, or beside a ``row`` that holds it."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            texts = batch["text"] if "text" in batch.schema.names else batch["row"].field("text")
            sizes = model.sizes(texts.to_pylist())
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in kept), pa.array(list(sizes), pa.list_(pa.float64())),
                 pa.array(model.scores(sizes))], [*kept, "sizes", "score"])
    return measure


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = 4000, per_text: int = 4,
                  dictionary_bytes: int = 32768) -> CompressionModel:
    """Learns from ``labels`` (``doc_id``, ``quality``: 1 for good) of ``docs``.

    At most ``per_label`` documents of each label are used, the dictionaries' half with ``per_text`` blocks of
    1 KB each, so the driver gets a few megabytes at most. The curve weighs them by the number of labels they
    stand for, so scores don't depend on ``per_label``. Labels that are null or belong to no document are
    ignored. Without enough text of either kind the dictionaries are plain text or empty.
    """
    sample = F.broadcast(sample_labels(labels, "quality", per_label))  # at most 2 * per_label rows
    own = materialize(docs.select("doc_id", "text").join(sample, "doc_id").select(
        "text", F.col("label").cast("int").alias("label"), "weight",
        (F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(2)) == 0).alias("builds")))
    blocks = own.where("builds").select("label", "text").mapInArrow(
        _sample_blocks(per_text), "label int, block binary").toArrow()
    dictionaries = {}
    for label in (0, 1):
        found = sorted(b for l, b in zip(blocks["label"].to_pylist(), blocks["block"].to_pylist())
                       if l == label)
        found = [found[i] for i in np.random.default_rng(label).permutation(len(found))]
        try:
            dictionaries[label] = zstandard.train_dictionary(dictionary_bytes, found).as_bytes()
        except zstandard.ZstdError:  # too little text to find repeated parts in
            dictionaries[label] = b"".join(found)[-dictionary_bytes:]
    model = CompressionModel(dictionaries, np.zeros(5))
    rest = own.where("NOT builds").select("label", "weight", "text").mapInArrow(
        _measure(model), "label int, weight double, sizes array<double>, score double").drop("score").toArrow()
    if rest.num_rows:
        sizes = np.array(rest["sizes"].to_pylist())
        model.weights = fit_logistic(_features(sizes), rest["label"].to_numpy().astype(float),
                                     rest["weight"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, of every whole text; null counts as empty."""
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        _measure(model), f"doc_id {kind}, sizes array<double>, score double").select("doc_id", "score")


def keep_good_documents(docs: DataFrame, model: CompressionModel, least_score: float = 0.5) -> DataFrame:
    """The documents whose ``score`` is at least ``least_score``, with all their columns."""
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    rows = docs.select(row)
    fields = T.StructType([*rows.schema.fields, *_SCORED.fields])
    scored = rows.mapInArrow(_measure(model), fields)
    return scored.where(F.col("score") >= least_score).select("row.*")
