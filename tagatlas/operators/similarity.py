"""The most similar pairs of documents by cosine similarity of their tf-idf vectors.

Comparing all pairs grows with the square of the collection, in time but not in
what is stored.  Documents are dealt to groups and each task compares two
groups, with common words as matrices.  Only a task's best pairs leave it; the
best of all tasks are then computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.operators.ranking import check_k
from tagatlas.operators.text import tfidf_scores
from tagatlas.session import checkpoint_root

# Words in at least this share of the documents, but no more than so many, are multiplied as matrices; for others, sorted lists are faster.
COMMON = 0.03
MAX_COMMON = 4096

# Documents of a group and of a slice of one, and meetings at less common words that are added up at once.
GROUP = 16_384
SLICE = 1024
MEETINGS = 1 << 22

# More than single precision can lose in a similarity.
ROUNDING = 1e-3

# Similarities are compared to this many decimals, so that sums in another order rank alike.
DECIMALS = 9


def unit_vectors(lines: DataFrame) -> DataFrame:
    """``path, word, w, docs``: each document's tf-idf vector scaled to length one, without zeros."""
    scores = tfidf_scores(lines).where("score > 0")
    lengths = scores.groupBy("path").agg(F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("length"))
    return scores.join(lengths, "path").select("path", "word", (F.col("score") / F.col("length")).alias("w"), "docs", "n")


def without_surplus_copies(vectors: DataFrame, k: int) -> DataFrame:
    """Vectors of all documents but those that follow more than ``k`` others with the very same words.

    Such copies are equally similar to everything, and ties go by path, so at
    least ``k`` pairs of earlier copies come before any of theirs.
    """
    prints = vectors.groupBy("path").agg(
        F.bit_xor(F.xxhash64("word", "n")).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), "n", "word")).alias("b"), F.count(F.lit(1)).alias("c")
    )
    place = F.row_number().over(Window.partitionBy("a", "b", "c").orderBy("path"))
    kept = prints.withColumn("place", place).where(F.col("place") <= k + 1).select("path")
    return vectors.join(kept, "path", "left_semi")


def cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``path_a, path_b, similarity`` of distinct ``pairs`` that share a word."""
    one = vectors.select(F.col("path").alias("path_a"), "word", F.col("w").alias("w_a"))
    two = vectors.select(F.col("path").alias("path_b"), "word", F.col("w").alias("w_b"))
    return pairs.join(one, "path_a").join(two, ["path_b", "word"]).groupBy("path_a", "path_b").agg(F.sum(F.col("w_a") * F.col("w_b")).alias("similarity"))


def _seed(vectors: DataFrame) -> int:
    """A seed with which no two words have the same number."""
    words = vectors.select("word").distinct()
    seed = 0
    while not words.groupBy(_number(seed)).count().where("count > 1").isEmpty():
        seed += 1
    return seed


def _number(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "word").bitwiseOR(F.lit(-(1 << 63)))


def _numbers(vectors: DataFrame, n_docs: int) -> DataFrame:
    """``path, words, weights`` of each document, with numbers for words: from 0 for the most common ones, below 0 for others."""
    common = vectors.where(F.col("docs") >= COMMON * n_docs).groupBy("word").agg(F.first("docs").alias("docs")).orderBy(F.desc("docs"), "word").limit(MAX_COMMON)
    columns = common.agg(F.sort_array(F.collect_list("word")).alias("words")).select(F.posexplode("words").alias("column", "word"))
    number = F.coalesce(F.col("column").cast("long"), _number(_seed(vectors)))
    return vectors.join(F.broadcast(columns), "word", "left").groupBy("path").agg(
        F.collect_list(F.struct(number.alias("word"), F.col("w").cast("float").alias("w"))).alias("vector")
    ).select("path", F.col("vector.word").alias("words"), F.col("vector.w").alias("weights"))


class _Documents:
    """Vectors of some documents as flat arrays, cut into slices that are compared at once."""

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(batches)
        self.paths = table.column("path").combine_chunks()
        self.ends = np.cumsum(np.concatenate([[0], pc.list_value_length(table.column("words")).to_numpy()]))
        self.words, self.weights = (pc.list_flatten(table.column(c)).to_numpy() for c in ("words", "weights"))

    def slices(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """The first document's place, a dense matrix of common words, and the others as sorted numbers, documents and weights."""
        for start in range(0, len(self.paths), SLICE):
            ends = self.ends[start : start + SLICE + 1]
            words, weights = self.words[ends[0] : ends[-1]], self.weights[ends[0] : ends[-1]]
            docs = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            common = words >= 0
            dense = np.zeros((len(ends) - 1, MAX_COMMON), np.float32)
            dense[docs[common], words[common]] = weights[common]
            order = np.flatnonzero(~common)
            order = order[np.argsort(words[order], kind="stable")]
            yield start, dense[:, : words.max(initial=0) + 1], words[order], docs[order], weights[order]


def _products(one: tuple, two: tuple) -> np.ndarray:
    """Similarities of all documents of one slice with all of another."""
    _, dense_a, words_a, docs_a, w_a = one
    _, dense_b, words_b, docs_b, w_b = two
    width = min(dense_a.shape[1], dense_b.shape[1])
    found = dense_a[:, :width] @ dense_b[:, :width].T
    first = np.searchsorted(words_b, words_a)
    times = np.searchsorted(words_b, words_a, "right") - first
    for part in np.split(np.arange(len(words_a)), np.flatnonzero(np.diff(np.cumsum(times) // MEETINGS)) + 1):
        n = times[part]
        a = np.repeat(part, n)
        b = np.arange(len(a)) + np.repeat(first[part] - np.cumsum(n) + n, n)
        np.add.at(found.reshape(-1), docs_a[a] * found.shape[1] + docs_b[b], w_a[a] * w_b[b])
    return found


def _least(best: np.ndarray, k: int) -> float:
    """What a rounded similarity must exceed to be among the ``k`` best, of which these are known."""
    return float(best.min()) - 2 * ROUNDING if len(best) >= k else 0.0


def closest_pairs(vectors: DataFrame, k: int) -> DataFrame:
    """``path_a, path_b, about``: a set of pairs that holds the ``k`` most similar ones and their ties, with rounded similarities."""
    n_docs = vectors.select("path").distinct().count()
    groups = max(-(-n_docs // GROUP), min(6, -(-n_docs // SLICE)), 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides: dict[bool, list[pa.RecordBatch]] = {False: [], True: []}
        for batch in batches:
            second = np.asarray(batch.column("second").to_numpy(zero_copy_only=False), bool)
            for side in sides:
                sides[side].append(batch.filter(pa.array(second == side)))
        one = _Documents(sides[False])
        two = _Documents(sides[True]) if any(len(b) for b in sides[True]) else None
        best = np.zeros(0, np.float32)
        for y in (two or one).slices():
            for x in one.slices():
                if two is None and x[0] > y[0]:
                    break
                found = _products(x, y)
                if two is None and x[0] == y[0]:
                    found = np.triu(found, 1)
                a, b = np.nonzero(found > max(0, _least(best, k)))
                best = np.concatenate((best, found[a, b]))
                if len(best) > k:
                    best = np.partition(best, len(best) - k)[-k:]
                kept = found[a, b] > max(0, _least(best, k))
                a, b = a[kept], b[kept]
                yield pa.RecordBatch.from_arrays(
                    [one.paths.take(pa.array(a + x[0])), (two or one).paths.take(pa.array(b + y[0])), pa.array(found[a, b])], names=["a", "b", "about"]
                )

    group = F.pmod(F.xxhash64("path"), F.lit(groups)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("other")
    dealt = _numbers(vectors, n_docs).select("*", group.alias("group"), other).select(
        F.least("group", "other").alias("low"), F.greatest("group", "other").alias("high"), (F.col("group") > F.col("other")).alias("second"), "path", "words", "weights"
    )

    def compare_groups(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return compare(b.select(["second", "path", "words", "weights"]) for b in batches)

    found = dealt.repartition(groups * (groups + 1) // 2, "low", "high").groupBy("low", "high").applyInArrow(compare_groups, "a string, b string, about float")
    return found.select(F.least("a", "b").alias("path_a"), F.greatest("a", "b").alias("path_b"), "about")


def similar_pairs(lines: DataFrame, k: int = 100) -> DataFrame:
    """``path_a, path_b, similarity``: the ``k`` most similar pairs of the documents in ``lines (path, line)``.

    Ties (to 9 decimals) go by path_a, then path_b.  Pairs without a common
    word of positive weight are left out; a word found in all documents weighs
    nothing.
    """
    check_k(k)
    checkpoint_root(lines.sparkSession)
    vectors = without_surplus_copies(unit_vectors(lines).checkpoint(), k).checkpoint()
    order = [F.desc(F.round("similarity", DECIMALS)), F.asc("path_a"), F.asc("path_b")]
    found = closest_pairs(vectors, k).checkpoint()
    best = found.orderBy(F.desc("about")).limit(k).agg(F.min("about").alias("least"), F.count(F.lit(1)).alias("n")).first()
    if best["n"] == k:
        found = found.where(F.col("about") > best["least"] - 2 * ROUNDING)
    return cosines(found.drop("about"), vectors).orderBy(*order).limit(k)
