"""Tokenizing and counting words of text lines.

A line is split on the space character only, trailing empty pieces dropped;
each piece loses one final comma with its surrounding white space and is then
trimmed of characters <= U+0020.  Case, punctuation, inner tabs and Unicode
form are kept, and the empty string is a word: it comes from blank lines,
leading or doubled spaces and lone commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tagatlas.functions.strings import clean_token, split_dropping_trailing
from tagatlas.operators.ranking import check_k
from tagatlas.session import checkpoint_root


def token_array(line: Column) -> Column:
    """The cleaned tokens of a line, in order."""
    return F.transform(split_dropping_trailing(line, " "), clean_token)


def tokenize(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token: ``keep`` columns, 1-based ``pos`` and ``word``.

    The line is exploded into raw pieces first and each piece is cleaned as a
    plain column expression, which runs as generated code (a lambda over the
    array would be interpreted).
    """
    keep = keep if keep is not None else [c for c in ("path", "line_no") if c in lines.columns]
    pieces = lines.select(*keep, F.posexplode(split_dropping_trailing(F.col(line), " ")).alias("pos", "_piece"))
    return pieces.select(*keep, (F.col("pos") + 1).cast("int").alias("pos"), clean_token(F.col("_piece")).alias("word"))


def words(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Tokens without positions: ``keep`` columns and ``word``."""
    keep = keep or []
    pieces = lines.select(*keep, F.explode(split_dropping_trailing(F.col(line), " ")).alias("_piece"))
    return pieces.select(*keep, clean_token(F.col("_piece")).alias("word"))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """``word, n`` over all lines.  Counted map-side first, so hot words cost one row per task."""
    return words(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def is_blank(line: Column) -> Column:
    """A blank line has length zero; spaces, tabs, a BOM or a lone CR are content."""
    return F.length(line) == 0


def blank_line_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: ``missing_lines``, the number of zero-length lines."""
    return lines.agg(F.count_if(is_blank(F.col(line))).cast("bigint").alias("missing_lines"))


def word_count_observed(lines: DataFrame, line: str = "line") -> tuple[DataFrame, Observation]:
    """Word counts plus the blank-line count as a metric of the same scan.

    The metric is read from ``observation.get["missing_lines"]`` after the
    first action on the returned DataFrame.
    """
    observation = Observation("blank_lines")
    observed = lines.observe(observation, F.count_if(is_blank(F.col(line))).cast("bigint").alias("missing_lines"))
    return word_count(observed, line), observation


def word_count_per_document(lines: DataFrame) -> DataFrame:
    """``path, word, n``."""
    return words(lines, keep=["path"]).groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))


def lines_per_document(lines: DataFrame) -> DataFrame:
    """``path, lines, missing_lines, tokens`` in one scan, without exploding tokens."""
    ntok = F.size(split_dropping_trailing(F.col("line"), " "))
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank(F.col("line"))).cast("bigint").alias("missing_lines"),
        F.sum(ntok).cast("bigint").alias("tokens"),
    )


def document_frequency(lines: DataFrame) -> DataFrame:
    """``word, docs, n``: distinct documents holding the word, and occurrences.

    Counted per (path, word) first, so the distinct count needs no second
    pass over the tokens.
    """
    per_doc = word_count_per_document(lines)
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").cast("bigint").alias("n"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word; ``word_rank``.

    A distributed ordered take keeps ``k`` rows per task, so only ``k`` rows
    per task reach the final ranking.
    """
    check_k(k)
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.withColumn("word_rank", F.row_number().over(w))


def bigram_count(lines: DataFrame) -> DataFrame:
    """``first, second, n`` over adjacent tokens of the same line.

    Each raw piece is exploded with its position, its successor is looked up
    in the same piece array, and both are cleaned as plain expressions.
    """
    pieces = lines.select(split_dropping_trailing(F.col("line"), " ").alias("_p"))
    firsts = pieces.select("_p", F.posexplode("_p").alias("_i", "_first")).where(F.col("_i") + 1 < F.size("_p"))
    return (
        firsts.select(
            clean_token(F.col("_first")).alias("first"),
            clean_token(F.element_at(F.col("_p"), F.col("_i") + 2)).alias("second"),
        )
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def vocabulary_size(lines: DataFrame) -> DataFrame:
    """One row: ``words`` (distinct), ``tokens`` and ``lines``.

    The word-level and the line-level totals are two one-row aggregates;
    they are stacked and summed rather than joined.
    """
    zero = F.lit(0).cast("bigint")
    vocab = word_count(lines).agg(
        F.count(F.lit(1)).alias("words"), F.coalesce(F.sum("n"), zero).cast("bigint").alias("tokens"), zero.alias("lines")
    )
    nlines = lines.agg(zero.alias("words"), zero.alias("tokens"), F.count(F.lit(1)).alias("lines"))
    return vocab.unionByName(nlines).agg(
        F.sum("words").cast("bigint").alias("words"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def tfidf_scores(lines: DataFrame) -> DataFrame:
    """``path, word, n, docs, score``: the tf-idf of every word of every document.

    tf = n / (non-empty tokens of the document), idf = ln(D / docs), D the
    number of documents.  The empty word is ignored.
    """
    # The per-document counts feed three branches; a reliable checkpoint in
    # the session's checkpoint folder computes them once.
    checkpoint_root(lines.sparkSession)
    per_doc = word_count_per_document(lines).where(F.col("word") != "").checkpoint(eager=True)
    # The number of documents is one number; it enters the plan as a literal.
    n_docs = lines.agg(F.count_distinct("path")).first()[0]
    # Document totals and document frequencies are aggregated and joined back
    # (not windowed), so a word found in every document is not one group.
    doc_tokens = per_doc.groupBy("path").agg(F.sum("n").alias("doc_tokens"))
    dfreq = per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    score = (F.col("n") / F.col("doc_tokens")) * F.log(F.lit(float(n_docs)) / F.col("docs"))
    return per_doc.join(doc_tokens, "path").join(dfreq, "word").select("path", "word", "n", "docs", score.alias("score"))


def tfidf_top_terms(lines: DataFrame, k: int = 5) -> DataFrame:
    """Per document, the ``k`` words with the highest tf-idf, ties by word; ``term_rank``."""
    check_k(k)
    w = Window.partitionBy("path").orderBy(F.col("score").desc(), F.col("word").asc())
    scored = tfidf_scores(lines).select("path", "word", "score")
    return scored.withColumn("term_rank", F.row_number().over(w)).where(F.col("term_rank") <= k)
