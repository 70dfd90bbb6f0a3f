from __future__ import annotations

import os

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents built from (doc_id, text) or (doc_id, text, source) rows, with a column no operator knows."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or ""), "x") for r in rows]
        return spark.createDataFrame(full, DOC_SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
