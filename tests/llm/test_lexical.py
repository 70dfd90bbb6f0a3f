"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tagatlas.llm import lexical
from tagatlas.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def plain(docs, items, k=10):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None]
    n_docs = sum(1 for _, c in counted if c)
    n_terms = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    joined = {}
    for item, text in items:
        if item is not None:
            joined.setdefault(item, set()).update(terms(text))
    rows = []
    for item, wanted in joined.items():
        scored = []
        for doc_id, c in counted:
            share = 10 + 90 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * share)) for t in wanted if t in c
            )
            if score > 0:
                scored.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def ranked(spark, docs, items, k=10):
    return sorted(tuple(r) for r in lexical.rank_documents(spark, docs, items, k).collect())


@pytest.mark.parametrize("entries", [50, 2_000_000])
def test_same_as_scoring_everything(spark, make_docs, monkeypatch, entries):
    monkeypatch.setattr(lexical, "LIST_ENTRIES", entries)
    monkeypatch.setattr(lexical, "FIRST_STEP", 2)
    rng = random.Random(3)
    words = ["Éa", "été", "B-c", "x1", "İ", "the", "THE", "q_r", "日本", *(f"w{i}" for i in range(40))]
    texts = [" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randrange(60))) for _ in range(300)]
    docs = [*enumerate(texts), (300, None), (301, ""), (302, "-- \n"), (303, texts[5]), (304, texts[5]), (5, texts[5]), (None, "w1 w2"), (305, "w3 " * 3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(20)]
    items += [(20, None), (21, "unknown"), (22, ""), (None, "w1"), (3, "w39 w38"), (23, "the")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert ranked(spark, make_docs(docs), queries) == plain(docs, items)
    assert ranked(spark, make_docs(docs), queries, k=1) == plain(docs, items, k=1)
    assert ranked(spark, make_docs(docs).where("doc_id < 0"), queries) == []
    assert ranked(spark, make_docs(docs), queries.where("item_id < 0")) == []


def test_odd_tables(spark, odd):
    docs, items = read_table(spark, odd, "documents"), read_table(spark, odd, "benchmark")
    pairs = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert ranked(spark, docs, items) == plain(pairs, [(r["item_id"], r["text"]) for r in items.collect()])


def test_reading_stops_early():
    """One document far above all others ends the search long before the lists do."""
    n = 100_000
    doc = np.tile(np.arange(n), 2)
    impact = np.concatenate((np.arange(n), np.arange(n)[::-1] // 2))
    impact[[7, n + 7]] = 10 * n
    lists = lexical.ImpactLists(np.repeat([0, 1], n), doc, impact, 2, n)
    looked_up = []
    keys = lists.keys

    class Counting(np.ndarray):
        def __getitem__(self, at):
            looked_up.append(np.size(at))
            return np.asarray(self)[at]

    lists.keys = keys.view(Counting)
    docs, scores = lists.best(np.array([0, 1]), 1, np.arange(n))
    assert (docs.tolist(), scores.tolist()) == ([7], [20 * n])
    assert sum(looked_up) < 1000
