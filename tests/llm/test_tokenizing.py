"""Token files and byte-level BPE against the public tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagatlas.llm import bytebpe, tokens

# Made-up texts with odd white space, scripts and lengths.
TEXTS = [
    "", None, " ", "Hello,  WORLD's end\n\n  x\t\x1c y\x85z w", "naïve été İstanbul ΣΑΣ ß", "a" * 3000,
    "数据 данные 🙂🙂 <|endoftext|> 12345 don't", "\r\n\r\n  tail  ", "word " * 500, "\x00\x1f​ x",
]


@pytest.fixture(scope="module")
def libraries(tokenizer_dir):
    import tiktoken
    from tokenizers import Tokenizer

    words = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    words.encode_special_tokens = True
    pieces = bytebpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    whole = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})
    return words, whole, bytebpe.ByteCodec(pieces), tokens.text_encoder(words.to_str(), 2)


def test_token_files(spark, make_docs, tokenizer_dir, libraries, tmp_path):
    docs = make_docs([*((i * 3, t) for i, t in enumerate(TEXTS)), (3, "repeated id"), (None, "no id")])
    path = str(tmp_path / "tokens")
    tokens.write_tokens(docs, path, os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    rows = tokens.read_tokens(spark, path).orderBy("start").collect()
    assert len(rows) == len(TEXTS) + 2
    assert [r["doc_id"] or -1 for r in rows[1:]] == sorted(r["doc_id"] or 0 for r in rows[1:]) or rows[1]["doc_id"] == 0
    start = 0
    texts = {i * 3: t for i, t in enumerate(TEXTS)}
    for r in rows:
        assert r["start"] == start and r["n_tokens"] == len(r["ids"]) and r["ids"][-1] == 2
        start += r["n_tokens"]
        if r["doc_id"] not in (3, None):
            assert r["ids"][:-1] == libraries[0].encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
    crc = {r["start"]: r["ids_crc32"] for r in tokens.ids_checksum(tokens.read_tokens(spark, path)).collect()}
    assert crc == {r["start"]: zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in rows}


def test_no_documents(spark, make_docs, tokenizer_dir, tmp_path):
    none = make_docs([(1, "x")]).where("doc_id > 1")
    tokens.write_tokens(none, str(tmp_path / "t"), os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    assert tokens.read_tokens(spark, str(tmp_path / "t")).count() == 0
    assert bytebpe.encode_documents(none, os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")).count() == 0


def test_byte_bpe_documents(make_docs, tokenizer_dir, libraries):
    rank_file = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    rows = bytebpe.encode_documents(make_docs(list(enumerate(TEXTS))), rank_file).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        ids = libraries[1].encode_ordinary(text)
        assert r["ids"] == ids and r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None)
# The libraries' Unicode tables differ for code points that have no character yet.
@given(st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=60))
def test_same_ids_as_the_libraries(libraries, text):
    words, whole, codec, encode = libraries
    assert np.frombuffer(codec.encode(text), "<u4").tolist() == whole.encode_ordinary(text)
    assert codec.decode(codec.encode(text)) == text.encode()
    assert encode(text).tolist() == [*words.encode(text, add_special_tokens=False).ids, 2]
