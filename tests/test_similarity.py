"""The most similar pairs of documents against comparing every pair."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tagatlas.operators import similarity
from tagatlas.operators.similarity import similar_pairs


def plain(docs, k):
    words = {path: Counter(w for w in text.split(" ") if w) for path, text in docs.items()}
    df = Counter(w for c in words.values() for w in c)
    vectors = {p: {w: n / sum(c.values()) * math.log(len(docs) / df[w]) for w, n in c.items()} for p, c in words.items()}
    lengths = {p: math.sqrt(sum(x * x for x in v.values())) for p, v in vectors.items()}
    found = []
    for a in docs:
        for b in docs:
            dot = sum(x * vectors[b].get(w, 0) for w, x in vectors[a].items())
            if a < b and dot > 0:
                found.append((-round(dot / lengths[a] / lengths[b], 9), a, b))
    return sorted(found)[:k]


def made_up_docs(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    docs = {f"d{i:03}": " ".join(["all", *rng.choices(vocabulary, range(60, 0, -1), k=rng.randrange(1, 25))]) for i in range(60)}
    # Many copies of one document, with other words in between by name, and edited ones.
    docs |= {f"d{i:03}x": "all c1 c2 c3 w5" for i in range(0, 30, 2)}
    docs |= {f"d{i:03}y": f"c1 all c2 c3 w5 e{i}" for i in range(0, 20, 2)}
    return docs | {"empty": "", "common": "all"}


@pytest.mark.parametrize("k", [1, 5, 40, 10_000])
def test_same_as_comparing_all_pairs(spark, k):
    docs = made_up_docs(k)
    lines = spark.createDataFrame(list(docs.items()), "path string, line string").repartition(4)
    got = [(-round(r["similarity"], 9), r["path_a"], r["path_b"]) for r in similar_pairs(lines, k).collect()]
    assert sorted(got) == plain(docs, k)


def test_few_pairs_leave_the_comparison(spark, monkeypatch):
    # Documents that are all somewhat alike: every pair shares words.
    rng = random.Random(1)
    docs = {f"d{i:03}": " ".join(rng.choices([f"w{j}" for j in range(300)], k=60)) for i in range(200)}
    monkeypatch.setattr(similarity, "SLICE", 64)
    monkeypatch.setattr(similarity, "COMMON", 0.18)
    lines = spark.createDataFrame(list(docs.items()), "path string, line string")
    vectors = similarity.unit_vectors(lines).checkpoint()
    assert similarity.closest_pairs(vectors, 5).count() < 500
    assert sorted((-round(r["similarity"], 9), r["path_a"], r["path_b"]) for r in similar_pairs(lines, 5).collect()) == plain(docs, 5)


def test_no_documents(spark):
    assert similar_pairs(spark.createDataFrame([], "path string, line string")).count() == 0
