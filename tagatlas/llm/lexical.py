"""Ranked search for the documents that share the most telling terms with a query.

Each task turns its documents into impact lists: for every query term, the
documents that hold it, those with the highest score first.  A query is
answered from its lists by best positions.  All lists are read downwards in
step, and every document met is looked up in the other lists, which also marks
its places there as seen.  A list's best position is the last place down to
which all places are seen.  A document not met yet can score no more than the
sum at the best positions, so reading stops once that sum lies strictly below
the k-th score found.  The best of all tasks are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.llm import words as W
from tagatlas.llm.storage import stored
from tagatlas.sources.tables import read_table

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
IS_TERM = np.zeros(256, dtype=bool)
IS_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# Queries are answered in blocks of about this many bytes of text, each with one reading of the documents.
QUERY_BYTES = 4 << 20

# Impact lists of one task are searched and begun anew after this many entries.
LIST_ENTRIES = 2_000_000

# Places read from the top of every list at first; later steps double.
FIRST_STEP = 16


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term with A-Z lower-cased, and the n + 1 term offsets of the texts."""
    starts, ends, first = W.spans(IS_TERM[data], offsets)
    return W.hash_spans(W.LOWER[data], starts, ends), first


def _occurrences(data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``text, term, times`` for each text and each term of the vocabulary in it, and the number of all terms of each text."""
    hashes, first = term_hashes(data, offsets)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[at] == hashes
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pairs, times = np.unique(text[known] * len(vocabulary) + at[known], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), times, np.diff(first)


class ImpactLists:
    """For each term, the documents holding it by falling impact, with direct access by document."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int) -> None:
        self.n_docs = n_docs
        keys = term * n_docs + doc
        by_key = np.argsort(keys)
        self.keys, self.impact_of = keys[by_key], impact[by_key]
        term, doc = term[by_key], doc[by_key]
        down = np.lexsort((doc, -self.impact_of, term))
        self.docs, self.impacts = doc[down], self.impact_of[down]
        self.place_of = np.empty(len(down), np.int64)
        self.place_of[down] = np.arange(len(down))
        self.first = np.searchsorted(term, np.arange(n_terms + 1))

    def best(self, terms: np.ndarray, k: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest sum of impacts over ``terms``, and their sums; ties go to the smaller of ``ids``."""
        terms = terms[self.first[terms] < self.first[terms + 1]]
        top, ends = self.first[terms], self.first[terms + 1]
        best = top.copy()  # the first place of each list that is not seen yet
        seen, met = np.zeros(len(self.docs), bool), np.zeros(self.n_docs, bool)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        read, step = 0, FIRST_STEP
        while (top + read < ends).any():
            places = np.concatenate([np.arange(a, b) for a, b in zip(top + read, np.minimum(top + read + step, ends), strict=True)])
            read, step = read + step, 2 * step
            fresh = np.unique(self.docs[places])
            fresh = fresh[~met[fresh]]
            met[fresh] = True
            wanted = terms[:, None] * self.n_docs + fresh
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            held = self.keys[at] == wanted
            seen[self.place_of[at[held]]] = True
            docs = np.concatenate((docs, fresh))
            scores = np.concatenate((scores, np.where(held, self.impact_of[at], 0).sum(axis=0)))
            order = np.lexsort((ids[docs], -scores))[:k]
            docs, scores = docs[order], scores[order]
            bound = 0
            for i, end in enumerate(ends):
                rest = seen[best[i] : end]
                best[i] = end if rest.all() else best[i] + int(np.argmin(rest))
                bound += int(self.impacts[best[i] - 1]) if best[i] < end else 0  # who is not met is in no list seen to its end
            if len(scores) == k and bound < scores[-1]:
                break
        return docs, scores


def _blocks(queries: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Item ids with the hashes of their distinct terms, in blocks of bounded size."""
    block, size = [], 0
    items = queries.where("item_id is not null").groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    for row in items.toLocalIterator():
        data, offsets = W.utf8(pa.array([row["text"]], pa.string()))
        block.append((row["item_id"], np.unique(term_hashes(data, offsets)[0])))
        size += len(data)
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _term_weights(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int, int]:
    """The weight of each term, the number of documents with terms and the number of all their terms."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value) + 2, np.int64)
        for _, data, offsets in W.pieces(batches, "text"):
            _, term, _, lengths = _occurrences(data, offsets, known.value)
            total[:-2] += np.bincount(term, minlength=len(known.value))
            total[-2:] += np.count_nonzero(lengths), lengths.sum()
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": pa.array(found, pa.int64()), "n": pa.array(total[found])})

    # One number for each term of the block's queries reaches this process, however large the corpus.
    rows = docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary) + 2, np.int64)
    counts[np.asarray(rows["at"])] = np.asarray(rows["n"])
    n_docs, n_terms = int(counts[-2]), int(counts[-1])
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in counts[:-2].tolist()]
    return np.array(weights, np.int64), n_docs, n_terms


def _search(docs: DataFrame, block: list[tuple[int, np.ndarray]], k: int) -> DataFrame:
    """``item_id, doc_id, score``: each task's best documents for every item of the block."""
    vocabulary = np.unique(np.concatenate([terms for _, terms in block]))
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    weights, n_docs, n_terms = _term_weights(docs, vocabulary)
    queries = [(item, np.searchsorted(vocabulary, terms)) for item, terms in block]
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, queries = shared.value
        held: list[tuple[np.ndarray, ...]] = []
        ids: list[np.ndarray] = []

        def answers() -> pa.RecordBatch:
            doc_ids = np.concatenate(ids)
            lists = ImpactLists(*(np.concatenate(x) for x in zip(*held, strict=True)), len(vocabulary), len(doc_ids))
            found = [(item, *lists.best(terms, k, doc_ids)) for item, terms in queries]
            return pa.RecordBatch.from_pydict({
                "item_id": np.repeat(np.array([item for item, _, _ in found], np.int64), [len(d) for _, d, _ in found]),
                "doc_id": doc_ids[np.concatenate([d for _, d, _ in found])],
                "score": np.concatenate([s for _, _, s in found]),
            })

        for rows, data, offsets in W.pieces(batches, "text"):
            text, term, times, lengths = _occurrences(data, offsets, vocabulary)
            share = 10 + 90 * lengths[text] * n_docs // max(1, n_terms)
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * share))
            telling = impact > 0
            held.append((term[telling], text[telling] + sum(map(len, ids)), impact[telling]))
            ids.append(np.asarray(rows.column("doc_id")).astype(np.int64))
            if sum(len(x[0]) for x in held) >= LIST_ENTRIES:
                yield answers()
                held, ids = [], []
        if held:
            yield answers()

    return docs.select("doc_id", "text").mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item of ``queries (item_id, text)``, the ``k`` best of ``docs (doc_id, text)``.

    A document scores for each distinct term of the item that it holds: more
    for rare terms, for repeated ones and in short texts.  Equal scores rank
    by doc_id.  Documents without a common term of positive weight are left
    out, so an item can have fewer than ``k`` rows or none.  Null texts have
    no terms; rows without an id take no part.  Rows that repeat an item_id
    are one item with the terms of all; rows that repeat a doc_id are ranked
    apart.  Empty tables give an empty result.
    """
    docs = docs.where("doc_id is not null")
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _blocks(queries):
        found = found.unionByName(stored(spark, _search(docs, block, k), "ranked-documents"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return rank_documents(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
