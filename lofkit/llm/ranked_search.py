"""The documents that match query texts best, by term frequency and rarity.

Every batch of documents becomes a grid of terms and documents, stored as a quadtree that knows the largest
impact inside each cell. A query follows the rows of its terms down to the best documents and leaves
out all ranges that can't reach its best hits so far. The queries are broadcast in parts of bounded size; the
texts are read where they lie and never shuffled.

A term's weight is ``w = floor(1000 ln((2N + 2) / (2 df + 1)))`` with N documents that have terms and ``df`` that
hold this one. A document of n terms, with an average of L / N, gets for a term that it holds ``tf`` times
``w * ((10**9 tf) div (1000 tf + 20 m))``, where ``m = 50 + (50 n N) div L``: whole numbers throughout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lofkit.llm.k2_treap import K2Treap
from lofkit.llm.text_arrays import NON_ALPHANUMERIC, text_slices, words
from lofkit.session import ship_package

#: Stands for a null ``doc_id``, which comes after all others.
NO_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """Query texts as numbers of their distinct terms. ``weights`` has one entry per term."""

    names: list
    terms: list[np.ndarray]
    vocabulary: np.ndarray
    weights: np.ndarray | None = None
    texts: int = 0
    length: int = 0


def read_queries(items: pa.Table) -> Queries:
    """One query per distinct ``item_id``; texts of the same id are taken together."""
    ids, own = items["item_id"].to_pylist(), {}
    for row, data, starts in text_slices(items["text"]):
        hashes, _, _, bounds = words(data, starts, NON_ALPHANUMERIC)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            own.setdefault(ids[row + i], []).append(hashes[a:b])
    terms = [np.unique(np.concatenate(parts)) for parts in own.values()]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]))
    return Queries(list(own), [np.searchsorted(vocabulary, t) for t in terms], vocabulary)


def term_counts(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """How many terms each text has, and text, term number and count for all terms of ``vocabulary`` found."""
    lengths, parts = np.zeros(len(texts), np.int64), [np.zeros((3, 0), np.int64)]
    seen = np.zeros(1 << 20, bool)
    seen[vocabulary >> np.uint64(44)] = True
    for row, data, starts in text_slices(texts):
        hashes, _, _, bounds = words(data, starts, NON_ALPHANUMERIC)
        own = np.diff(bounds)
        lengths[row:row + len(own)] = own
        likely = np.flatnonzero(seen[hashes >> np.uint64(44)])
        if len(likely):
            term = np.minimum(np.searchsorted(vocabulary, hashes[likely]), len(vocabulary) - 1)
            known = vocabulary[term] == hashes[likely]
            text = np.searchsorted(bounds, likely[known], "right") - 1 + row
            pairs, counts = np.unique(text * len(vocabulary) + term[known], return_counts=True)
            parts.append(np.stack([*np.divmod(pairs, len(vocabulary)), counts]))
    return lengths, *np.concatenate(parts, axis=1)


def _count_texts(queries) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents per term; under the next two numbers, all documents with terms and all their terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = queries.value.vocabulary
        total = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            lengths, _, term, _ = term_counts(batch.column("text"), vocabulary)
            total[:-2] += np.bincount(term, minlength=len(vocabulary))
            total[-2:] += (lengths > 0).sum(), lengths.sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])
    return count


def impacts(count: np.ndarray, length: np.ndarray, weight: np.ndarray, queries: Queries) -> np.ndarray:
    """What a term adds to the score of a document that holds it ``count`` times among ``length`` terms."""
    share = 50 + 50 * length * queries.texts // max(1, queries.length)
    return weight * (10**9 * count // (1000 * count + 20 * share))


def _search(queries, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best ``k`` documents of one task for every query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = queries.value
        by_weight = np.argsort(np.argsort(q.weights, kind="stable"))  # like terms share cells, so bounds are tight
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in q.names]
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")
            place = np.argsort(order)
            lengths, text, term, count = term_counts(batch.column("text"), q.vocabulary)
            grid = K2Treap(by_weight[term], place[text], impacts(count, lengths[text], q.weights[term], q))
            for i, terms in enumerate(q.terms):
                docs, scores = best[i]
                least = (int(scores[-1]), int(docs[-1])) if len(docs) == k else (0, NO_ID)
                found, sums = grid.best_columns(by_weight[terms], k, least, ids[order])
                docs, scores = np.concatenate([docs, ids[order][found]]), np.concatenate([scores, sums])
                first = np.lexsort((docs, -scores))[:k]
                best[i] = docs[first], scores[first]
        for i, (docs, scores) in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(docs), i)), pa.array(docs, mask=docs == NO_ID), pa.array(scores)],
                ["item", "doc_id", "score"])
    return search


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50, part_words: int = 200_000) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each text of ``items`` (``item_id, text``).

    Terms are runs of letters and digits, of which only A-Z are lower-cased; each counts once per item. Only scores
    above 0 are listed; equal ones go to the lower ``doc_id``, null last. Null and empty texts have no terms, on
    either side. Rows that repeat a ``doc_id`` are documents of their own; rows of the same ``item_id`` are one
    item, and so are those without one. Other columns are ignored, and empty tables give no rows.

    Items are taken in parts of about ``part_words`` words; each part reads the texts twice.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "text")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts, found = 1 + characters // (6 * part_words), None
    item_type = items.schema["item_id"].dataType.simpleString()
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        queries = read_queries(own.select("item_id", "text").toArrow())
        sent = spark.sparkContext.broadcast(queries)
        counted = texts.select("text").mapInArrow(_count_texts(sent), "term long, n long").groupBy("term").agg(
            F.sum("n").alias("n")).toArrow()  # a row per term of this part
        n = np.zeros(len(queries.vocabulary) + 2, np.int64)
        n[counted["term"].to_numpy()] = counted["n"].to_numpy()
        queries.texts, queries.length = map(int, n[-2:])
        queries.weights = np.array([math.floor(1000 * math.log((2 * queries.texts + 2) / (2 * int(df) + 1)))
                                    for df in n[:-2]], np.int64)
        hits = texts.mapInArrow(_search(spark.sparkContext.broadcast(queries), k),
                                "item long, doc_id long, score long")
        names = spark.createDataFrame(list(enumerate(queries.names)), f"item long, item_id {item_type}")
        order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
        for groups in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item"]):  # no task gets all of an item's hits
            rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
            hits = hits.withColumn("rank", rank).where(F.col("rank") <= k)
        named = hits.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        found = named if found is None else found.unionByName(named)
    return found
