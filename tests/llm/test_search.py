"""Exact top-k search against a full scan."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagatlas.llm import search
from tagatlas.sources.tables import read_table


def scan(rows, k, every):
    usable = [
        (i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for i, v in usable:
        if i % every == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in usable if j != i)[:k]
            found += [(i, r + 1, j, -s) for r, (s, j) in enumerate(best)]
    return sorted(found)


def result(vectors, k, every):
    return sorted(map(tuple, search.top_matches(vectors, F.col("vec_id") % every == 0, k).collect()))


def test_small_and_odd_tables(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATES_PER_BLOCK", 30)
    monkeypatch.setattr(search, "QUERIES_PER_BLOCK", 7)
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 20) / 8]) for i in range(150)]  # many ties
    rows += [(150, None), (155, [1.0, None]), (160, [float("nan")]), (165, [float("inf")]), (None, [1.0]), (170, []), (175, [0.5] * 7)]
    rows += [rows[5], rows[9]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert result(vectors, 4, 5) == scan(rows, 4, 5)
    assert result(vectors.where("vec_id < 3"), 4, 1) == scan(rows[:3], 4, 1)
    assert result(vectors.where("vec_id < 0"), 4, 1) == []


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_pruning_keeps_the_best(scale):
    rng = np.random.default_rng(6)
    block = np.floor(256 * scale * rng.normal(size=(70, 900)) / 8).astype(np.int64)
    ids = rng.permutation(900)
    for q, (places, scores) in enumerate(search.best_in_block(block[:, :40], ids[:40], block, ids, 5)):
        full = block[:, q] @ block
        full[q] = -(2**62)
        expected = np.lexsort((ids, -full))[:5]
        assert places.tolist() == expected.tolist() and scores.tolist() == full[expected].tolist()


def test_embeddings(spark, odd):
    vectors = read_table(spark, odd, "embeddings").select("vec_id", "embedding")
    assert result(vectors, 5, 50) == scan([tuple(r) for r in vectors.collect()], 5, 50)


def test_queries_are_not_copied_to_every_machine(spark):
    vectors = spark.createDataFrame([(i, [i / 8, 1.0]) for i in range(20)], "vec_id long, embedding array<float>")
    plan = search.top_matches(vectors, F.col("vec_id") % 5 == 0, 2)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
