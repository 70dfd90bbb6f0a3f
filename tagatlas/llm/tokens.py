"""Token ids of documents as Parquet files for training readers.

One row per document, in ascending doc_id order across and within files.
The ids are a list column with dictionary encoding (17-bit codes for a
50,000-entry vocabulary); the number columns are delta-encoded.  Row groups
are small and pages carry min/max indexes, so a reader that wants some
documents, or only the counts, reads only those pages.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.session import work_folder
from tagatlas.sources.tables import read_table

ROW_GROUP_BYTES = 16 << 20

WRITE_OPTIONS = {
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(1 << 20),
    "parquet.page.row.count.limit": "2000",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_part": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "compression": "zstd",
}

SCHEMA = "part int, doc_id long, start_in_part long, n_tokens long, ids array<int>"

# Words, and parts of words, whose ids a worker process remembers: the first it meets, so all common ones.
REMEMBERED = 400_000


class _Remembered(dict):
    """What a function gives for the first keys looked up; for later ones it is called each time."""

    def __init__(self, function) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> bytes:
        value = self.function(key)
        if len(self) < REMEMBERED:
            self[key] = value
        return value


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str, end_id: int):
    """A function from a text to its ids and ``end_id``; tasks of one worker process share it and what it remembers.

    The tokenizer must drop white space and take the matches of one pattern,
    as bytes, for the parts that it merges.  A text is then encoded word by
    word with the tokenizer's own steps, with the same ids as in one call;
    each distinct word is split once and each distinct part merged once.
    """
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    pattern = json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
    normalise, merge = tokenizer.normalizer.normalize_str, tokenizer.model.tokenize
    split_any = tokenizer.pre_tokenizer.pre_tokenize_str
    characters = byte_characters()
    # Characters below the combining marks are normalised one by one: to lower case, if this holds.
    lower_first = all(normalise(chr(c)) == chr(c).lower() for c in range(0x21, 0x300) if not chr(c).isspace())

    def merged(part: str) -> bytes:
        ids = [token.id for token in merge(part)]
        return struct.pack(f"<{len(ids)}i", *ids)

    merged_parts = _Remembered(merged)
    parts = _Remembered(lambda part: merged(part.encode().decode("latin-1").translate(characters)))

    def word_ids(word: str) -> bytes:
        if lower_first and (word.isascii() or max(word) < "\u0300"):
            return b"".join(map(parts.__getitem__, split(word.lower())))
        return b"".join(merged_parts[part] for part, _ in split_any(normalise(word)))

    known = _Remembered(word_ids)
    end = struct.pack("<i", end_id)

    def encode(text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(known.__getitem__, words)) + end, "<i4")

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode the texts of ``docs (doc_id, text, ...)`` and write them under ``path``.

    A null text counts as an empty one and gives only ``end_id``.  Rows that
    repeat a doc_id are all written, next to each other; rows without a
    doc_id come first.  An empty table gives no rows.  Text that looks like a
    special token, such as ``<|endoftext|>``, is encoded as ordinary text.
    ``tokenizer_file`` is read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, start = text_encoder(tokenizer.value, end_id), 0
        for batch in batches:
            for first in range(0, len(batch), 1000):
                rows = batch.slice(first, 1000)
                ids = [encode(text.as_py() or "") for text in rows.column("text")]
                counts = np.array([len(x) for x in ids], dtype=np.int64)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("part"), rows.column("doc_id").cast(pa.int64()), pa.array(start + ends - counts), pa.array(counts),
                        pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(np.concatenate(ids))),
                    ],
                    names=["part", "doc_id", "start_in_part", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    rows.mapInArrow(encoded, SCHEMA).write.options(**WRITE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: start counts the ids of all rows before this one."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    # One row per written part; only the two number columns are read for it.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(offsets, "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def ids_checksum(rows: DataFrame) -> DataFrame:
    """Replace the column ``ids`` by ``ids_crc32``, the CRC of the ids as little-endian 32-bit numbers."""
    others = [f for f in rows.schema.fields if f.name != "ids"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others) + ", ids_crc32 long"

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = np.asarray(ids.values).astype("<u4", copy=False)
            ends = np.asarray(ids.offsets)
            crc = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in others] + [pa.array(crc, pa.int64())], names=[f.name for f in others] + ["ids_crc32"]
            )

    return rows.mapInArrow(sums, schema)


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into token files, read those back and give each document's place and checksum."""
    path = work_folder(spark, "token-files")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file)
    return ids_checksum(read_tokens(spark, path))
