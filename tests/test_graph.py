"""PageRank and connected components against brute-force versions on small invented graphs."""

from __future__ import annotations

import numpy as np
import pytest

from tagatlas.operators import graph

# Invented tag sets of records; repeats count again, '' is ignored.
SETS = [
    ["a", "b", "c"], ["a", "b"], ["a", "b"], ["c", "d"], ["e", "f"], ["e", "f", "e"],
    ["g"], ["h", ""], ["i", "j", "k", "l"], ["l", "m"], ["m", "a"],
]


def _sets(spark):
    return spark.createDataFrame([(graph_set,) for graph_set in SETS], "tags array<string>").select(
        graph.tag_set("tags").alias("tags")
    )


def _brute_force_pagerank(sets, d=0.85):
    nodes = sorted({t for s in sets for t in s if t})
    idx = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s in sets:
        u = sorted({t for t in s if t})
        for a in u:
            for b in u:
                if a != b:
                    w[idx[a], idx[b]] += 1
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - d) / n + d * (r @ p + r[out == 0].sum() / n)
    return dict(zip(nodes, r))


def test_pagerank(spark):
    sets = _sets(spark)
    got = {r["tag"]: r["rank"] for r in graph.pagerank(spark, graph.nodes_of(sets), graph.cooccurrence_edges(sets)).collect()}
    want = _brute_force_pagerank(SETS)
    assert set(got) == set(want)
    for tag, value in want.items():
        assert abs(got[tag] / value - 1) <= 1e-3
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components(spark):
    sets = _sets(spark)
    got = {r["tag"]: (r["component"], r["size"]) for r in graph.connected_components(
        spark, graph.nodes_of(sets), graph.cooccurrence_edges(sets)).collect()}
    assert got == {
        "a": ("a", 9), "b": ("a", 9), "c": ("a", 9), "d": ("a", 9), "i": ("a", 9), "j": ("a", 9), "k": ("a", 9),
        "l": ("a", 9), "m": ("a", 9), "e": ("e", 2), "f": ("e", 2), "g": ("g", 1), "h": ("h", 1),
    }


def test_unfinished_results_are_errors(spark):
    sets = _sets(spark)
    nodes, edges = graph.nodes_of(sets), graph.cooccurrence_edges(sets)
    with pytest.raises(RuntimeError, match="after 1 rounds"):
        graph.connected_components(spark, nodes, edges, max_rounds=1)
    with pytest.raises(RuntimeError, match="after 2 iterations"):
        graph.pagerank(spark, nodes, edges, max_iter=2)


def test_pairs_are_within_records(spark):
    sets = _sets(spark)
    edges = {(r["tag_a"], r["tag_b"]): r["w"] for r in graph.cooccurrence_edges(sets).collect()}
    assert edges[("a", "b")] == 3 and edges[("e", "f")] == 2 and ("a", "d") not in edges


def test_components_of_a_long_chain(spark):
    # Invented tags t000 - t299 linked in a chain in shuffled order, plus a separate pair.
    import random

    names = [f"t{i:03d}" for i in range(300)]
    order = names[:]
    random.Random(5).shuffle(order)
    sets = [[order[i], order[i + 1]] for i in range(len(order) - 1)] + [["x1", "x2"]]
    df = spark.createDataFrame([(s,) for s in sets], "tags array<string>").select(graph.tag_set("tags").alias("tags"))
    got = {r["tag"]: (r["component"], r["size"]) for r in graph.connected_components(
        spark, graph.nodes_of(df), graph.cooccurrence_edges(df)).collect()}
    assert got["x2"] == ("x1", 2)
    assert all(got[n] == ("t000", 300) for n in names)
