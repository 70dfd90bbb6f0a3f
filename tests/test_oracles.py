"""Every query with a SQL statement beside its code gives the statement's rows, at sf0.01 and on odd data."""

from __future__ import annotations

import pytest

from tagatlas.plans import geo_queries, photo_jobs, record_queries, stream_queries, tag_queries, text_queries
from tests.oracle import PLANS, assert_same, sql_for

MODULES = [tag_queries, text_queries, geo_queries, record_queries, photo_jobs, stream_queries]


def _query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


NAMES = sorted(p.stem for p in PLANS.glob("*.sql") if not p.stem.startswith("streaming_"))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_sf001(spark, sf001, name):
    assert_same(_query(name)(spark, sf001), sf001, sql_for(name))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_odd(spark, odd, name):
    assert_same(_query(name)(spark, odd), odd, sql_for(name))


# The final result of each streaming query equals the statement of its batch counterpart.
STREAMING_SQL = {
    "streaming_country_tag_counts": "tag_counts",
    "streaming_top_tags": "country_top_tags",
    "streaming_word_count": "word_count",
    "streaming_monthly_tag_counts": "streaming_monthly_tag_counts",
    "streaming_photo_dedup": "distinct_photo_records",
    "streaming_latest_photo_state": "latest_photo_versions",
    "streaming_tag_count_totals": "merge_tag_count_batches",
}
