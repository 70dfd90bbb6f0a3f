"""Quality rules: simple counts of each text, and a likelihood ratio against trusted text.

The ratio compares two multinomials over hashed words and word pairs: one
counted over trusted documents, one over the whole corpus.  A text's score
is the mean logarithm of their quotient, so long and short texts compare.
The threshold is the one that best separates labelled documents that the
counts did not use; every document is then judged by it alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagatlas.llm import words as W
from tagatlas.llm.storage import stored
from tagatlas.sources.tables import read_table

BUCKETS = 1 << 16

# Labelled documents used at most: this many trusted and this many rejected ones.
LABELLED = 10_000

# Log ratios are whole multiples of this, so sums do not depend on their order.
STEP = 2.0**-16

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

IS_SYMBOL = np.zeros(256, dtype=bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])


def _grams(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and of all pairs of neighbours, and which pairs lie within one text."""
    inner = np.ones(max(0, len(hashes) - 1), dtype=bool)
    ends = first[1:-1]
    inner[ends[(ends > 0) & (ends < len(hashes))] - 1] = False
    mask = np.uint64(BUCKETS - 1)
    return (hashes & mask).astype(np.int64), (W.ngram_hashes(hashes, 2) & mask).astype(np.int64), inner


def repeated_words(hashes: np.ndarray) -> int:
    """Words covered by windows of ``WINDOW`` words that occur at least twice in the text."""
    windows = W.ngram_hashes(hashes, WINDOW)
    if len(windows) < 2:
        return 0
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    steps = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(steps)))


def measures(data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """The columns of ``MEASURES`` for each text."""
    in_word = W.IS_WORD[data]
    line_starts, line_ends, line_first = W.spans(data != 10, offsets)
    word_bytes = np.concatenate(([0], np.cumsum(in_word, dtype=np.int64)))
    lines = W.hash_spans(data, line_starts, line_ends)
    has_word = word_bytes[line_ends] > word_bytes[line_starts]
    dup_lines = []
    for a, b in zip(line_first[:-1], line_first[1:], strict=True):
        own = lines[a:b][has_word[a:b]]
        dup_lines.append(len(own) - len(set(own.tolist())))
    return {
        "n_words": np.diff(first),
        "word_chars": _per_text(in_word & (data & 0xC0 != 0x80), offsets),
        "n_symbols": _per_text(IS_SYMBOL[data], offsets),
        "n_dup_lines": np.array(dup_lines, np.int64),
        "n_repeat_words": np.array([repeated_words(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)], np.int64),
    }


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket's words and pairs occur in the texts of all rows of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, data, offsets in W.pieces(batches, "text"):
            single, pairs, inner = _grams(*W.word_hashes(data, offsets, lower=False))
            total += np.bincount(single, minlength=BUCKETS) + np.bincount(pairs[inner], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(found, pa.int32()), "n": pa.array(total[found])})

    # One number for each bucket reaches this process, however large the corpus.
    rows = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[np.asarray(rows["bucket"])] = np.asarray(rows["n"])
    return counts


def text_scores(hashes: np.ndarray, first: np.ndarray, log_ratios: np.ndarray) -> np.ndarray:
    """The mean log ratio of each text's words and pairs; 0 without words."""
    single, pairs, inner = _grams(hashes, first)
    sums = np.concatenate(([0], np.cumsum(log_ratios[single])))
    pair_sums = np.concatenate(([0], np.cumsum(np.where(inner, log_ratios[pairs], 0)), [0]))
    a, b = first[:-1], first[1:]
    last = np.maximum(b - 1, a)
    total = sums[b] - sums[a] + pair_sums[last] - pair_sums[a]
    return total * STEP / np.maximum(1, 2 * (b - a) - 1)


def best_threshold(scores: np.ndarray, trusted: np.ndarray) -> float:
    """The score that best separates trusted from other texts (highest sum of both shares put right)."""
    if not trusted.any() or trusted.all():
        return -np.inf
    order = np.argsort(scores, kind="stable")
    scores, trusted = scores[order], trusted[order]
    right = np.cumsum(~trusted) / (~trusted).sum() - np.cumsum(trusted) / trusted.sum()
    right[:-1][scores[:-1] == scores[1:]] = -np.inf  # equal scores fall on one side
    at = int(np.argmax(right))
    return float((scores[at] + scores[min(at + 1, len(scores) - 1)]) / 2)


def fit_rules(spark: SparkSession, docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> tuple[np.ndarray, float]:
    """The log ratio of each bucket, and the threshold.

    Corpus counts cover every document.  Trusted text comes from documents
    labelled good and not toxic; at most ``labelled`` of those and as many
    bad ones are used, half for the counts and half for the threshold.
    """
    usable = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("trusted"), F.min("quality").alias("quality")
    ).where("trusted or quality = 0")
    mixed = F.xxhash64(F.lit(5), "doc_id")
    chosen = None
    for flag in (True, False):
        some = usable.where(F.col("trusted") == flag).orderBy(mixed, "doc_id").limit(labelled)
        chosen = some if chosen is None else chosen.unionByName(some)
    sample = stored(
        spark,
        docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "trusted")), "doc_id")
        .select("text", "trusted", (F.pmod(mixed, F.lit(2)) == 0).alias("counted")),
        "quality-sample",
    )
    target = gram_counts(sample.where("trusted and counted"))
    corpus = gram_counts(docs)
    if target.sum() == 0:
        return np.zeros(BUCKETS, np.int64), -np.inf
    # Trusted counts are smoothed towards the corpus.
    share = (corpus + 1) / (corpus + 1).sum()
    ratio = (target + share * BUCKETS) / (target.sum() + BUCKETS) / share
    log_ratios = np.rint(np.log(ratio) / STEP).astype(np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in W.pieces(batches, "text"):
            found = text_scores(*W.word_hashes(data, offsets, lower=False), log_ratios)
            yield pa.RecordBatch.from_pydict({"score": pa.array(found), "trusted": rows.column("trusted")})

    judged = sample.where("not counted").mapInArrow(score, "score double, trusted boolean").toArrow()
    return log_ratios, best_threshold(np.asarray(judged["score"]), np.asarray(judged["trusted"]))


def judge_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every row of ``docs (doc_id, text, ...)`` with its measures, ``base_failed``, ``score`` and ``kept``.

    ``columns`` are the columns of ``docs`` to carry along (all if not
    given); one named like a result column gives way to it.  A text fails
    the base rules with fewer than 20 words or with more than 30% of its
    words in repeated 8-word windows.  A null text has no words.  Without
    usable labels nothing else is rejected.  An empty table gives an empty result.
    """
    log_ratios, threshold = fit_rules(spark, docs, labels)
    added = T.StructType([T.StructField(c, T.LongType()) for c in MEASURES])
    added.add("base_failed", T.BooleanType()).add("score", T.DoubleType()).add("kept", T.BooleanType())
    carried = [c for c in (docs.columns if columns is None else columns) if c not in added.names]
    table = spark.sparkContext.broadcast(log_ratios)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in W.pieces(batches, "text"):
            hashes, first = W.word_hashes(data, offsets, lower=False)
            found = measures(data, offsets, hashes, first)
            failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
            score = text_scores(hashes, first, table.value)
            new = [*found.values(), failed, score, ~failed & (score >= threshold)]
            yield pa.RecordBatch.from_arrays([rows.column(c) for c in carried] + [pa.array(x) for x in new], names=carried + added.names)

    schema = T.StructType([docs.schema[c] for c in carried] + added.fields)
    return docs.select(*dict.fromkeys([*carried, "text"])).mapInArrow(judge, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and verdict of every document."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return judge_documents(spark, docs, labels, columns=["doc_id"])
