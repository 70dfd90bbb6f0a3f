"""Quality rules against a plain count, and the verdict on held-out labels."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tagatlas.llm import quality
from tagatlas.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts: repeats, symbols, odd white space.
TEXTS = [
    None, "", " \n\t ", "one two", "a b c d e f g h " * 3, "x " * 30, "é#ü*  $\x0b%\n\n&|<>\n é#ü*\n&|<>\n", "the cat sat on the mat\n" * 4,
    " ".join(str(i) for i in range(50)), " ".join(str(i % 23) for i in range(60)), "l\r\nl\nl\r\n", "a\x1cb c\x85d", "long" * 5000,
]


def plain(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
        "base_failed": len(words) < 20 or 100 * len(covered) > 30 * len(words),
    }


def test_measures(spark, make_docs):
    labels = spark.createDataFrame([(1, None, 1), (None, 1, 0)], "doc_id long, quality int, toxic int")
    docs = make_docs([*enumerate(TEXTS), (None, "no id"), (3, "one two")]).withColumn("kept", F.lit("own column"))
    rows = quality.judge_documents(spark, docs, labels).collect()
    assert len(rows) == len(TEXTS) + 2 and "extra" in rows[0]
    for r in rows:
        expected = plain(r["text"])
        assert {k: r[k] for k in expected} == expected
        assert r["kept"] == (not expected["base_failed"])  # without usable labels only the base rules reject
    assert quality.judge_documents(spark, docs.where("doc_id < 0"), labels).count() == 0


def test_measures_of_the_tables(spark, odd):
    got = quality.judge_documents(spark, read_table(spark, odd, "documents"), read_table(spark, odd, "labels")).collect()
    for r in got:
        expected = plain(r["text"])
        assert {k: r[k] for k in expected} == expected


def test_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    seen = labels.where("doc_id % 5 != 0")
    # Fitted with the labels of the other documents, judged on these.
    judged = quality.judge_documents(spark, docs, seen, ["doc_id"]).join(labels.where("doc_id % 5 = 0"), "doc_id").where("not base_failed")
    share = {r["quality"]: r["kept"] for r in judged.where("toxic = 0").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.97 and share[0] < 0.1
