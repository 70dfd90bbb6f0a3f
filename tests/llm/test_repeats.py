"""Removal of repeated passages against looking up every 100-byte string."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tagatlas.llm.repeats import remove_repeats
from tagatlas.sources.tables import read_table


def plain(rows):
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of rows with different doc_ids."""
    seen, found = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            part = data[i : i + 100]
            if part in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(part)
        spans = len([run for run in bytes(gone).split(b"\0") if run])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        found.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


def result(docs):
    return sorted((tuple(r) for r in remove_repeats(docs, columns=["doc_id"]).collect()), key=str)


def test_made_up_passages(make_docs):
    rng = random.Random(8)

    def prose(n):
        return "".join(rng.choice("abcdé ") for _ in range(n))

    passages = [prose(n) for n in (60, 95, 100, 101, 150, 400, 3000)] + ["x" * 500, "ab" * 200, "q"]
    texts = [None, "", passages[5], passages[5], passages[6] + "!"]
    for _ in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.6 else prose(rng.randint(0, 300)) for _ in range(rng.randint(1, 5))]
        cut = rng.randint(0, 80)
        texts.append("".join(parts)[cut:])
    rows = [*enumerate(texts), (None, passages[4] + "no id")]
    assert result(make_docs(rows)) == plain(rows)


def test_text_and_repeated_rows(make_docs):
    passage = "One passage of over a hundred bytes, with an accent é, that stands in more than one of these made-up documents. "
    rows = [(1, passage + "first"), (2, "second " + passage), (2, "second " + passage), (3, None), (4, "short")]
    docs = make_docs(rows).withColumn("n_bytes", F.lit("own"))
    got = sorted((r["doc_id"], r["text"] or "", r["extra"]) for r in remove_repeats(docs).collect())
    assert got == [(1, passage + "first", "x"), (2, "second ", "x"), (2, "second ", "x"), (3, "", "x"), (4, "short", "x")]
    assert remove_repeats(docs.where("doc_id > 9")).count() == 0


def test_tables(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    assert result(docs) == plain([tuple(r) for r in docs.select("doc_id", "text").collect()])
