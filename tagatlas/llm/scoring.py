"""Score documents with a recurrent language model, next to a plain word-count model.

Word counts cover all training documents.  The recurrent model knows the
most frequent words; any other word has its share of the class of other
words, by its count, so the chances of all words add up to one.  It learns
from all training documents too, in parallel: they are dealt out to trainers,
as many as the text needs, whose parameters are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.llm import gru
from tagatlas.llm import words as W
from tagatlas.llm.storage import stored
from tagatlas.sources.tables import read_table

# The most frequent words, whose counts every task has at hand; the others' are joined.
AT_HAND = 1 << 16

# Words of the training text for each trainer of the recurrent model, about.
TRAINING_WORDS = 1_000_000

# A trainer with less text than that reads it again, up to so many times in all.
MOST_PASSES = 3

# Parameters that are averaged together; trainers give theirs in pieces of that length, so no task reads them all.
PIECE = 1 << 12

# Texts are scored side by side until they hold this many words; long ones among themselves.
SIDE_BY_SIDE = 1_500_000
LONG_TEXT = 2_000


def for_training(doc_id: Column) -> Column:
    """Nine tenths of the documents, by a checksum of the id as text; a row without an id is held out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 10 != 0


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word (by hash) occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in W.pieces(batches, "text"):
            word, n = np.unique(W.word_hashes(data, offsets)[0].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": word, "n": n})

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """The frequent words by hash, with counts and numbers in the recurrent model."""

    def __init__(self, word: np.ndarray, n: np.ndarray) -> None:
        order = np.argsort(word)
        self.word, self.n = word[order], n[order]
        self.number = np.minimum(order + 1, gru.WORDS)  # words come by falling count; 0 is the end of a text

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the vocabulary, and which of them are right."""
        if not len(self.word):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.word, words), len(self.word) - 1)
        return at, self.word[at] == words

    def numbers(self, words: np.ndarray) -> np.ndarray:
        if not len(self.word):
            return np.full(len(words), gru.WORDS)
        at, right = self.find(words)
        return np.where(right, self.number[at], gru.WORDS)


def train_model(docs: DataFrame, start: gru.Parameters, vocabulary: Vocabulary, n_words: int) -> gru.Parameters:
    """The recurrent model, trained on all of ``docs``; each trainer reads about ``TRAINING_WORDS`` of the ``n_words`` words."""
    trainers = max(1, round(n_words / TRAINING_WORDS))
    known = docs.sparkSession.sparkContext.broadcast((start, vocabulary))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters, vocabulary = known.value
        texts = []
        for _, data, offsets in W.pieces(batches, "text"):
            hashes, first = W.word_hashes(data, offsets)
            texts.append(np.insert(vocabulary.numbers(hashes.view(np.int64)), first[1:], 0))
        if texts:
            text = np.concatenate(texts)
            learnt = gru.joined(gru.train(parameters, np.tile(text, min(MOST_PASSES, max(1, TRAINING_WORDS // len(text))))))
            pieces = [learnt[at : at + PIECE].tobytes() for at in range(0, len(learnt), PIECE)]
            yield pa.RecordBatch.from_pydict({"piece": range(len(pieces)), "values": pieces})

    def average(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, trainers = 0.0, 0
        for batch in batches:
            for values in batch.column("values"):
                total, trainers = total + np.frombuffer(values.as_py(), np.float32).astype(np.float64), trainers + 1
        yield pa.RecordBatch.from_pydict({"piece": [key[0].as_py()], "values": [(total / trainers).astype(np.float32).tobytes()]})

    schema = "piece long, values binary"
    learnt = docs.select("text").repartition(trainers).mapInArrow(learn, schema)
    rows = sorted(learnt.groupBy("piece").applyInArrow(average, schema).collect())
    return gru.parted(np.frombuffer(b"".join(r["values"] for r in rows), np.float32), start)


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of every row of ``docs (doc_id, text, ...)``.

    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``:
    the scores are log10 chances of the whole text and its end, by the word
    counts and by the recurrent model.  A null text counts as an empty one,
    which is only an end.  Repeated rows are scored, and counted, each.  An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (~for_training(F.col("doc_id"))).alias("held_out"))
    training = rows.where("not held_out")
    counts = stored(spark, word_counts(training), "word-counts")
    n_texts = training.count()
    n_words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(AT_HAND).toArrow()
    top_word, top_n = np.asarray(top["word"]), np.asarray(top["n"])
    vocabulary = Vocabulary(top_word, top_n)

    all_tokens, all_distinct = n_words + n_texts, distinct + (n_texts > 0)
    modelled = np.zeros(gru.WORDS, np.int64)
    modelled[0] = n_texts
    modelled[1 : 1 + len(top_n)] = top_n[: gru.WORDS - 1]
    others = int(n_words - modelled[1:].sum())
    n_others = distinct - min(len(top_n), gru.WORDS - 1)
    base_log = math.log10(all_tokens + 0.1 * (all_distinct + 1))
    others_log = math.log10(others + 0.1 * (n_others + 1))
    model = gru.initial(modelled, others)
    if n_words:
        model = train_model(training, model, vocabulary, n_words)
    known = spark.sparkContext.broadcast((model, vocabulary))
    end_score = math.log10(n_texts + 0.1) - base_log

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, vocabulary = known.value
        logs = np.log10(vocabulary.n + 0.1)
        waiting: dict[bool, list[tuple]] = {False: [], True: []}

        def scored(texts: list[tuple]) -> pa.RecordBatch:
            chances = gru.log_chances(model, [t[-1] for t in texts]) / math.log(10)
            row, doc_id, held_out, n_tokens, n_known, base, other, rare, rare_n, _ = zip(*texts, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(row, pa.int64()), pa.array(doc_id, pa.int64()), pa.array(held_out, pa.bool_()), pa.array(n_tokens, pa.int64()),
                 pa.array(n_known, pa.int64()), pa.array(base, pa.float64()), pa.array(chances + np.array(other)),
                 pa.array(rare, pa.list_(pa.int64())), pa.array(rare_n, pa.list_(pa.int64()))],
                names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare", "rare_n"],
            )

        for batch, data, offsets in W.pieces(batches, "text"):
            hashes, first = W.word_hashes(data, offsets)
            words = hashes.view(np.int64)
            at, right = vocabulary.find(words)
            number = vocabulary.numbers(words).astype(np.int32)
            value = np.where(right, logs[at], 0.0) if len(logs) else np.zeros(len(words))
            for i, (row, doc_id, held_out) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "held_out")), strict=True)):
                a, b = int(first[i]), int(first[i + 1])
                here, own, place = right[a:b], value[a:b], number[a:b]
                rare, rare_n = np.unique(words[a:b][~here], return_counts=True)
                other = place == gru.WORDS
                text = (
                    row, doc_id, held_out, b - a + 1, int(np.count_nonzero(here)) + (n_texts > 0), float(own.sum()) - (b - a) * base_log + end_score,
                    float(own[other].sum()) - int(np.count_nonzero(other)) * others_log, rare, rare_n, np.append(place, np.int32(0)),
                )
                group = waiting[b - a > LONG_TEXT]
                group.append(text)
                if len(group) % 64 == 0 and sum(len(t[-1]) for t in group) > SIDE_BY_SIDE:
                    yield scored(group)
                    group.clear()
        for group in waiting.values():
            if group:
                yield scored(group)

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>, rare_n array<long>"
    scores = stored(spark, rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(score, schema), "text-scores")
    # What the words outside the vocabulary at hand add: the same for both scores.
    rare = scores.select("row", F.explode(F.arrays_zip("rare", "rare_n")).alias("w")).select("row", F.col("w.rare").alias("word"), F.col("w.rare_n").alias("times"))
    added = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("more"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
    )
    more = F.coalesce("more", F.lit(0.0))
    return scores.drop("rare", "rare_n").join(added, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The language-model scores of every document."""
    return score_documents(read_table(spark, folder, "documents"))
