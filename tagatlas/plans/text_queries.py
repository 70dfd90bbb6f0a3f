"""Word statistics over the ``text_lines`` table (``path, line_no, line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagatlas.operators import similarity, text
from tagatlas.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned token with its document, line and 1-based position."""
    return text.tokenize(_lines(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word in the whole collection."""
    return text.word_count(_lines(spark, folder).select("line"))


def blank_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of zero-length lines."""
    return text.blank_line_count(_lines(spark, folder).select("line"))


def word_count_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word within each document."""
    return text.word_count_per_document(_lines(spark, folder).select("path", "line"))


def blank_lines_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, blank lines and tokens of each document."""
    return text.lines_per_document(_lines(spark, folder).select("path", "line"))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Documents holding each word, and its occurrences."""
    return text.document_frequency(_lines(spark, folder).select("path", "line"))


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with rank."""
    return text.top_words(word_count(spark, folder), k)


def bigram_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each pair of adjacent tokens within a line."""
    return text.bigram_count(_lines(spark, folder).select("line"))


def distinct_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary size, tokens and lines of the collection."""
    return text.vocabulary_size(_lines(spark, folder).select("line"))


def tfidf_top_terms(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per document, the ``k`` words with the highest tf-idf."""
    return text.tfidf_top_terms(_lines(spark, folder).select("path", "line"), k).select(
        "path", "word", "score", "term_rank"
    )


def document_similar_pairs(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` pairs of documents whose wording is most alike, by cosine of their tf-idf vectors."""
    return similarity.similar_pairs(_lines(spark, folder).select("path", "line"), k)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size from an HLL sketch (under 1% relative error)."""
    from tagatlas.operators.sketches import distinct_estimate

    toks = text.words(_lines(spark, folder).select("line"))
    return toks.agg(distinct_estimate("word").alias("words_estimate"))
