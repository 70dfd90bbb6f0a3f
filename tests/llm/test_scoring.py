"""Language-model scores: the count model against a plain computation, the recurrent one on held-out text."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagatlas.llm import gru, scoring
from tagatlas.sources.tables import read_table


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def check(rows, got):
    held_out = {i: zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0 for i, _ in rows}
    counts = Counter(w for i, text in rows if not held_out[i] for w in tokens(text))
    n, v = sum(counts.values()), len(counts)
    expected = []
    for i, text in rows:
        own = tokens(text)
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        expected.append((i, held_out[i], len(own), sum(counts[w] > 0 for w in own), n, pytest.approx(base, rel=1e-9)))

    def order(r):
        return str(r[0]), r[2], r[3]

    assert sorted((tuple(r)[:6] for r in got), key=order) == sorted(expected, key=order)
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in got)


def test_small_tables(make_docs, monkeypatch):
    monkeypatch.setattr(scoring, "AT_HAND", 5)
    rows = [(i, f"The word {i % 7} and a word {i % 3}") for i in range(60)] + [(100, None), (101, ""), (None, "new words"), (7, "again"), (102, "x " * 5000)]
    docs = make_docs(rows)
    check(rows, scoring.score_documents(docs).collect())
    assert scoring.score_documents(docs.where("doc_id > 900")).count() == 0
    only = scoring.score_documents(docs.where("doc_id is null")).collect()  # nothing to learn from
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in only] == [(3, 0, 0)]


def test_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    got = scoring.score_documents(docs).cache()
    check([tuple(r) for r in docs.select("doc_id", "text").collect()], got.collect())
    sums = got.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.95 * sums[1]  # less than 95% of the plain model's surprise


def test_recurrent_model_learns_from_every_text(make_docs, monkeypatch):
    def note_words(_, words):
        return {"seen": (np.bincount(words, minlength=500) > 0).astype(np.float32)}

    monkeypatch.setattr(scoring, "TRAINING_WORDS", 1_000)
    monkeypatch.setattr(scoring, "gru", SimpleNamespace(WORDS=gru.WORDS, train=note_words, joined=gru.joined, parted=gru.parted))
    docs = make_docs([(i, f"word{i} " * 50) for i in range(400)])
    counts = scoring.word_counts(docs).toArrow()
    vocabulary = scoring.Vocabulary(np.asarray(counts["word"]), np.asarray(counts["n"]))
    seen = scoring.train_model(docs, {"seen": np.zeros(500, np.float32)}, vocabulary, 20_000)["seen"]
    assert np.count_nonzero(seen) == 401  # the words and the end of a text


def test_chances_add_up_and_gradients():
    rng = np.random.default_rng(1)
    model = gru.initial(rng.integers(0, 50, gru.WORDS), 300)
    model = {k: v + rng.normal(0, 0.1, v.shape).astype(np.float32) for k, v in model.items()}
    state = rng.normal(size=(1, gru.HIDDEN)).astype(np.float32)
    every = np.arange(gru.WORDS + 1)
    logs, _ = gru._outputs(model, np.repeat(state, len(every), axis=0), every)
    assert np.exp(logs.astype(np.float64)).sum() == pytest.approx(1, abs=1e-4)
    texts = [rng.integers(1, 30, n) for n in (5, 1, 40)]
    together = gru.log_chances(model, texts)
    assert together == pytest.approx([gru.log_chances(model, [t])[0] for t in texts], rel=1e-4)


def test_gradients_against_finite_differences():
    """Every kind of parameter, over a window with ends of texts and words beyond the classes."""
    rng = np.random.default_rng(1)
    p = {name: value.astype(np.float64) for name, value in gru.initial(rng.integers(1, 50, gru.WORDS), 40).items()}
    for name in ("to_class", "to_word"):
        p[name] = rng.normal(0, 0.3, p[name].shape)
    window = np.where(rng.random((5, 3)) < 0.2, 0, rng.integers(0, 200, (5, 3)))
    window[1, 0], window[2, 1] = gru.WORDS, 0
    state = rng.normal(0, 0.5, (3, gru.HIDDEN))
    gradient = {name: np.zeros_like(value) for name, value in p.items()}
    gru.window_gradient(p, window, state, gradient)

    def loss():
        return -gru.window_gradient(p, window, state, {name: np.zeros_like(value) for name, value in p.items()})[0].sum()

    for name, value in p.items():
        slopes = np.abs(gradient[name]).ravel()
        for at in [*np.argsort(-slopes)[:4], *rng.choice(np.flatnonzero(slopes), 3), *rng.integers(0, value.size, 2)]:
            old = value.flat[at]
            value.flat[at] = old + 1e-5
            above = loss()
            value.flat[at] = old - 1e-5
            below = loss()
            value.flat[at] = old
            assert abs((above - below) / 2e-5 - gradient[name].flat[at]) < 1e-6 + 1e-5 * abs(gradient[name].flat[at]), (name, at)
