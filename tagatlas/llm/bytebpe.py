"""Byte-level BPE with a sentencepiece model written directly from a rank file.

Each byte stands for one printable character, and a piece's score is its
negative rank, so sentencepiece merges in rank order.  The texts are split
into pre-tokens first and each pre-token is encoded on its own.  Decoding
joins the pieces' bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tagatlas.sources.tables import read_table

# The split pattern of the vocabulary, matched with the newest Unicode tables: characters assigned after Unicode 16
# may be split otherwise than by libraries with older ones.  \s is written out as the Unicode property, which leaves out 0x1C-0x1F.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# Pre-tokens whose ids a task remembers.
REMEMBERED = 500_000

NORMAL, UNKNOWN, BPE = 1, 2, 2


def read_ranks(rank_file: str) -> list[bytes]:
    """The pieces of a rank file (base64 piece and rank on each line), by rank."""
    with open(rank_file, "rb") as f:
        found = {int(rank): base64.b64decode(piece) for piece, rank in (line.split() for line in f if line.strip())}
    return [found[rank] for rank in range(len(found))]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: a length-delimited, 32-bit float or variable-length integer value."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def byte_characters() -> dict[int, str]:
    """Every byte as one character that no normaliser touches."""
    return {b: chr(0x4E00 + b) for b in range(256)}


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the ranks; the unknown piece comes last."""
    characters = byte_characters()
    model = b"".join(
        _field(1, _field(1, "".join(map(characters.__getitem__, piece)).encode()) + _field(2, float(-rank)) + _field(3, NORMAL))
        for rank, piece in enumerate(pieces)
    )
    model += _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, UNKNOWN))
    trainer = _field(3, BPE) + _field(4, len(pieces) + 1) + _field(40, len(pieces))
    # Identity normalisation: no map, no added or removed white space, no escapes.
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return model + _field(2, trainer) + _field(3, normaliser)


class ByteCodec(dict):
    """Encodes and decodes texts; as a dictionary it maps each pre-token met so far to its packed ids."""

    def __init__(self, pieces: list[bytes]) -> None:
        import regex
        import sentencepiece

        super().__init__()
        self.pieces = pieces
        self.ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self.characters = byte_characters()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(pieces))
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, pre_token: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        data = pre_token.encode()
        if data in self.ranks:  # a whole piece is one token, whether or not merges lead to it
            ids = [self.ranks[data]]
        else:
            ids = self.processor.encode("".join(map(self.characters.__getitem__, data)), num_threads=1)
        packed = self[pre_token] = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def encode_documents(docs: DataFrame, rank_file: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, if asked, ``ids`` for each row of ``docs (doc_id, text, ...)``.

    The digests are of the ids as little-endian 32-bit numbers and of the
    bytes that decoding them gives.  A null text counts as an empty one, with
    no tokens; every row gives one row, repeated or without a doc_id, and an
    empty table gives none.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteCodec(pieces.value)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                rows = batch.slice(first, 1000)
                packed = [codec.encode(text.as_py() or "") for text in rows.column("text")]
                columns = {
                    "doc_id": rows.column("doc_id").cast(pa.int64()),
                    "n_tokens": pa.array([len(x) // 4 for x in packed], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in packed], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in packed], pa.string()),
                }
                if with_ids:
                    columns["ids"] = pa.array([np.frombuffer(x, "<i4") for x in packed], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(encoded, schema)


def document_bpe_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded: token count and digests of the ids and of the decoded bytes."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(read_table(spark, folder, "documents"), rank_file, with_ids=False)
