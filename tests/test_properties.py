"""Properties: tokens against a plain model of the split rules, partition invariance and merge laws."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagatlas.operators import ranking, tags, text
from tagatlas.plans import tag_queries
from tagatlas.sources.tables import read_table

_FINAL_COMMA = re.compile(r"[ \t\n\x0b\f\r]*,[ \t\n\x0b\f\r]*\Z")
_LOW = "".join(chr(c) for c in range(0x21))


def model_split(s: str, sep: str) -> list[str]:
    """Split on ``sep`` dropping trailing empty items; the empty input gives one empty item."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_tokens(line: str) -> list[str]:
    return [_FINAL_COMMA.sub("", piece, count=1).strip(_LOW) for piece in model_split(line, " ")]


LINES = st.text(alphabet=[" ", ",", "\t", "\r", "a", "b", "é", "\x0b", "﻿", "."], max_size=14)


@settings(max_examples=1, deadline=None)
@given(st.lists(LINES, min_size=200, max_size=200))
def test_tokens_follow_the_model(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["t"] for r in df.select("i", text.token_array(F.col("line")).alias("t")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == model_tokens(s), repr(s)
    rows = text.tokenize(df.withColumnRenamed("i", "line_no").withColumn("path", F.lit("p"))).collect()
    assert len(rows) == sum(len(model_tokens(s)) for s in lines)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=[",", "a", "b", " "], max_size=8), min_size=200, max_size=200))
def test_split_follows_the_model(spark, values):
    from tagatlas.functions.strings import split_dropping_trailing

    df = spark.createDataFrame([(i, s) for i, s in enumerate(values)], "i int, s string")
    got = {r["i"]: r["t"] for r in df.select("i", split_dropping_trailing(F.col("s"), ",").alias("t")).collect()}
    for i, s in enumerate(values):
        assert got[i] == model_split(s, ","), repr(s)


def test_ranking_does_not_depend_on_partitioning(spark, sf001):
    photos = read_table(spark, sf001, "photos")
    boxes = read_table(spark, sf001, "country_boxes")
    results = []
    for parts in (1, 7):
        located = tags.located_tags(photos.repartition(parts), boxes)
        ranked = ranking.top_tags(tags.count_tags(located), 5)
        results.append(sorted(tuple(r) for r in ranked.select("country", "tag", "n", "tag_rank").collect()))
    assert results[0] == results[1]


def test_merging_split_counts_equals_counting_the_whole(spark, sf001):
    located = tag_queries.located_tags(spark, sf001).withColumn("_part", F.abs(F.hash("photo_id")) % 3)
    partials = [tags.count_tags(located.where(F.col("_part") == p)) for p in range(3)]
    merged = tags.merge_counts(partials[0].unionByName(partials[1]).unionByName(partials[2]))
    whole = tags.count_tags(located)
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in whole.collect())
    assert whole.agg(F.sum("n")).first()[0] == located.count()


def test_record_quality_covers_every_record(spark, sf001):
    from tagatlas.plans import record_queries

    total = record_queries.photo_record_quality(spark, sf001).agg(F.sum("records")).first()[0]
    assert total == read_table(spark, sf001, "photos").count()


def test_quarantine_and_ingest_cover_every_line(spark, odd):
    from tagatlas.plans import record_queries

    kept = record_queries.photo_lines_ingest(spark, odd).select("path", "line_no")
    bad = record_queries.quarantine_photo_lines(spark, odd).select("path", "line_no")
    lines = read_table(spark, odd, "photo_lines").select("path", "line_no")
    assert kept.unionByName(bad).count() == lines.count()
    assert kept.join(bad, ["path", "line_no"]).count() == 0


def test_latest_versions_of_split_input_merge_to_the_same_rows(spark, odd):
    from tagatlas.operators import records
    from tagatlas.sources.tables import PHOTO_COLUMNS

    photos = read_table(spark, odd, "photos").select(*PHOTO_COLUMNS)
    whole = records.upsert_latest(None, photos)
    parts = [photos.where(F.abs(F.hash("photo_id", "fetched_at")) % 3 == p) for p in range(3)]
    partial = [records.upsert_latest(None, part) for part in parts]
    merged = records.upsert_latest(partial[0], partial[1].unionByName(partial[2]))

    def rows(df):
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    assert rows(merged) == rows(whole)
    assert whole.count() == photos.select("photo_id").distinct().count()
