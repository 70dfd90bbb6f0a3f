"""Physical plan checks: pruning and pushdown, no Python evaluation, bounded shuffles."""

from __future__ import annotations

from tagatlas.plans import geo_queries, record_queries, tag_queries, text_queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_core_queries(spark, sf001):
    for df in (
        tag_queries.country_top_tags(spark, sf001),
        text_queries.word_count(spark, sf001),
        geo_queries.locate_photos(spark, sf001),
        record_queries.photo_lines_ingest(spark, sf001),
        record_queries.latest_photo_versions(spark, sf001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_tags_limits_before_the_shuffle(spark, sf001):
    plan = _plan(tag_queries.country_top_tags(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_located_tags_reads_only_the_needed_columns(spark, sf001):
    df = tag_queries.located_tags(spark, sf001)
    plan = _plan(df)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "photos" in line]
    assert schemas, plan
    for line in schemas:
        read = line[line.index("ReadSchema"):]
        assert "description" not in read and "title" not in read
        assert "user_tags" in read and "latitude" in read


def test_geotag_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(geo_queries.geotagged_photos(spark, sf001))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line and "photos" in line]
    assert scan and "IsNotNull(latitude)" in scan[0]


def test_word_count_is_combined_map_side(spark, sf001):
    plan = _plan(text_queries.word_count(spark, sf001))
    assert plan.count("HashAggregate") >= 2


def test_latest_versions_is_one_aggregation(spark, sf001):
    plan = _plan(record_queries.latest_photo_versions(spark, sf001))
    assert "Window" not in plan
    assert plan.count("Exchange") == 1
