"""Prepare a corpus of documents for training: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, folder), works on all documents that the one
before it left, and gives documents with the same columns; the last one gives
their tokens.  Columns that a stage does not know pass through unchanged, a null
text counts as empty, and no documents give none.  ``run`` stores each stage's result in the shared checkpoint
folder and reads it again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.llm import bytebpe, mixing, quality, repeats, similar
from tagatlas.llm.storage import stored
from tagatlas.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    own = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text")  # columns named like a result stay untouched
    return quality.judge_documents(spark, own, read_table(spark, folder, "labels"), ["_row"]).where("kept").select("_row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates; documents without an id stay.

    Groups are of texts, so different texts with one doc_id all stay.  Of
    similar texts with the smallest doc_id, a checksum of the text decides.
    A text without words is only like the same text with the same doc_id.
    """
    # Each row has a number of its own, stored so that every reader sees the same one.
    numbered = docs.where("doc_id is not null").select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document"))
    numbered = stored(spark, numbered, "numbered-documents")
    groups = similar.similar_groups(spark, numbered.select(F.col("row").alias("doc_id"), "document.text")).withColumnRenamed("doc_id", "row")
    order = numbered.select("row", F.struct("document.doc_id", F.xxhash64("document.text").alias("checksum"), "row").alias("order"))
    wordless = F.col("n_shingles") == 0
    first = groups.join(order, "row").groupBy(
        F.when(~wordless, F.col("component_id")).alias("group"),
        F.when(wordless, F.struct("order.doc_id", "order.checksum")).alias("alone"),
    ).agg(F.min("order")["row"].alias("row"))
    kept = numbered.join(stored(spark, first.select("row"), "kept-documents"), "row", "left_semi")
    return kept.select("document.*").unionByName(docs.where("doc_id is null"))


def _apart(docs: DataFrame) -> DataFrame:
    """The text beside a struct of all other columns, whose names then cannot clash with those of a stage."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"), "doc_id", "text", "source")


def _together(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur earlier in the corpus; every row stays, even if its text becomes empty."""
    left = _together(repeats.remove_repeats(_apart(docs), ["_row", "text"]), docs)
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain weight, in random order."""
    return _together(mixing.mix_sources(_apart(docs)), docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the decoded text."""
    return bytebpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name)
    return docs
