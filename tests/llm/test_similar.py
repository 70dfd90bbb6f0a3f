"""Near-duplicate components against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tagatlas.llm import similar
from tagatlas.llm.similar import similar_groups
from tagatlas.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_pairs(rows):
    """(doc_id, n_shingles, component_id) of every row, comparing each text with each other."""
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = {i: i for i, _ in rows if i is not None}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for x, (i, _) in enumerate(rows):
        for y in range(x):
            j = rows[y][0]
            both = len(sets[x] & sets[y])
            if i is not None and j is not None and both and 100 * both >= 80 * len(sets[x] | sets[y]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return sorted(((i, len(s), None if i is None else root(i)) for (i, _), s in zip(rows, sets, strict=True)), key=str)


def result(spark, docs):
    return sorted((tuple(r) for r in similar_groups(spark, docs).collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_made_up_copies(spark, make_docs, seed):
    rng = random.Random(seed)

    def word():
        return f"w{int(rng.paretovariate(0.5))}"

    shared = [word() for _ in range(40)]
    texts = []
    for _ in range(60):
        base = [word() for _ in range(rng.choice([3, 5, 8, 30, 80, 200]))]
        if rng.random() < 0.5:
            base += shared
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(copy) // 60)):  # near the limit of similarity
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy[: len(copy) - rng.randint(0, len(copy) // 12)]))
    base = [word() for _ in range(120)]
    for i in range(80):  # a chain in which only neighbours are similar
        texts.append(" ".join(base[i : i + 60]))
    rows = [*enumerate(texts), (None, texts[0]), (900, None), (901, " \n"), (902, "One TWO"), (903, "one  two"), (5, texts[30]), (904, texts[3])]
    assert result(spark, make_docs(rows)) == all_pairs(rows)


def test_tables(spark, odd, make_docs):
    docs = read_table(spark, odd, "documents")
    assert result(spark, docs) == all_pairs([tuple(r) for r in docs.select("doc_id", "text").collect()])
    assert result(spark, make_docs([(1, "x")]).where("doc_id > 1")) == []


def test_texts_that_share_a_phrase_are_not_all_compared(spark, make_docs, monkeypatch):
    """In a large corpus the buckets fill up and no longer tell common shingles from rare ones."""
    monkeypatch.setattr(similar, "shingle_levels", lambda docs: np.zeros(similar.BUCKETS, np.uint8))
    compared = {}
    linked = similar.linked

    def counted(docs, pairs, name):
        compared[name] = pairs.count()
        return linked(docs, pairs, name)

    monkeypatch.setattr(similar, "linked", counted)
    phrase = " ".join(f"shared{i}" for i in range(15))
    rows = [(i, phrase + "".join(f" own{i}x{k}" for k in range(110))) for i in range(40)]
    rows.append((40, rows[7][1] + " end"))
    assert result(spark, make_docs(rows)) == all_pairs(rows)
    assert sum(compared.values()) <= 3 * len(rows)  # of 820 pairs


def test_edited_copies_of_one_text_are_not_all_compared(spark, make_docs, monkeypatch):
    """Copies with too many edits to be like the text they come from, some of them like another copy with the same edit."""
    possible = []
    linked = similar.linked

    def counted(docs, pairs, name):
        possible.append(pairs.count())
        return linked(docs, pairs, name)

    monkeypatch.setattr(similar, "linked", counted)
    rng = random.Random(3)
    base = [f"base{i}" for i in range(150)]
    rows = []
    for i in range(400):
        copy = list(base)
        for _ in range(rng.randint(1, 5)):
            copy[rng.randrange(150)] = f"edit{rng.randrange(3)}"
        rows.append((i, " ".join(copy)))
    assert result(spark, make_docs(rows)) == all_pairs(rows)
    assert sum(possible) <= 20 * len(rows)  # of 79,800 pairs
