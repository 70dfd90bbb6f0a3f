"""The corpus pipeline from documents to tokens."""

from __future__ import annotations

import corpus_pipeline as pipeline
from tagatlas.sources.tables import read_table


def test_stages(spark, odd):
    docs = read_table(spark, odd, "documents")
    seen = [docs.count()]
    for _, stage in pipeline.STAGES[:-1]:
        left = stage(spark, docs, odd).cache()
        assert left.columns == docs.columns
        seen.append(left.count())
        docs = left
    assert seen[0] > seen[1] > seen[2] == seen[3] > 0
    texts = [r["text"] for r in docs.collect()]
    assert len(texts) == seen[4] and all(t is not None for t in texts)
    tokens = pipeline.STAGES[-1][1](spark, docs, odd)
    assert tokens.count() == seen[4]


def test_one_id_on_different_texts(spark, make_docs):
    # Invented texts without a common word.
    one, two = (" ".join(f"{name}{i}" for i in range(40)) for name in ("oak", "elm"))
    docs = make_docs([(7, one), (7, two), (9, two), (8, one + " more"), (7, one), (5, "?"), (5, "!"), (5, "!"), (None, one)])
    left = pipeline.keep_one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    got = sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str)
    assert got == sorted([(7, one), (7, two), (5, "?"), (5, "!"), (None, one)], key=str)


def test_no_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").where("doc_id < 0")
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
        assert docs.count() == 0
        if "text" not in docs.columns:
            break


def test_columns_of_any_name(spark, sf0001):
    """Columns named like those that stages use or add come through unchanged."""
    names = ["text_key", "n_bytes", "rate", "copy", "_spans", "_count", "_row", "_drawn", "kept", "score", "row", "component_id"]
    docs = read_table(spark, sf0001, "documents").selectExpr("*", *(f"concat('{n}', doc_id) as `{n}`" for n in names))
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        rows = docs.collect()
        assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)
