"""Runs of repeated words against trying every period at every word."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tagatlas.llm import periodic
from tagatlas.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    n, runs = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period) and (start, length) not in runs:
                # A stretch that has a shorter period too has it over its whole length.
                runs[start, length] = period
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(1, 12)), max_size=8))
def test_runs_of_any_words(parts):
    words = [w for part, times in parts for w in part * times]
    assert [tuple(r) for r in periodic.word_runs(np.array(words, np.int64), len(words)).tolist()] == plain_runs(words)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 1), max_size=120))
def test_runs_of_two_words(words):
    assert [tuple(r) for r in periodic.word_runs(np.array(words, np.int64), len(words)).tolist()] == plain_runs(words)


def test_collapsed_texts(spark, make_docs, monkeypatch):
    monkeypatch.setattr(periodic, "PIECE_BYTES", 2000)
    rng = random.Random(4)
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "é\x0bé é\té é  é日", "x y " * 5000, "a b c " * 4 + "c c c c c c", "a" * 5000, "w " * 6, "w " * 6]
    for _ in range(60):
        part = rng.choices("abcdefgh", k=rng.randrange(1, 30))
        texts.append(" ".join(rng.choices("abcd", k=9) + (part * 9)[: rng.randrange(200)] + rng.choices("ab", k=rng.randrange(30))))
    docs = make_docs([*enumerate(texts), (None, "b " * 7)]).selectExpr("*", "'own' as runs", "'own' as start")
    rows = periodic.collapse_runs(docs).collect()
    assert len(rows) == len(texts) + 1 and {(r["start"], r["extra"]) for r in rows} == {("own", "x")}
    for r in rows:
        words = WORD.findall(r["text"] or "")
        expected = plain_runs(words)
        assert [tuple(x) for x in r["runs"]] == expected
        assert r["collapsed"] == plain_collapse(words, expected)
    assert periodic.collapse_runs(docs.where("doc_id < 0")).count() == 0


def test_digests(spark, odd):
    docs = read_table(spark, odd, "documents")
    digests = sorted(map(tuple, periodic.run_digests(docs).collect()), key=str)
    expected = []
    for r in docs.collect():
        words = WORD.findall(r["text"] or "")
        runs = [tuple(x) for x in periodic.word_runs(np.unique(words, return_inverse=True)[1], len(words)).tolist()] if words else []
        longest = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=None)
        best = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
        texts = "".join(f"{a},{b},{c}\n" for a, b, c in runs), plain_collapse(words, runs)
        expected.append((r["doc_id"], len(runs), *best, *(hashlib.sha256(x.encode()).hexdigest() for x in texts)))
    assert digests == sorted(expected, key=str)
