"""Sketch estimates against exact answers computed from the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagatlas.operators import sketches
from tagatlas.plans import estimate_queries, tag_queries, text_queries
from tagatlas.sources.tables import read_table


def _max_relative_error(estimate, exact, key, est_col, exact_col):
    joined = estimate.join(exact, key, "full")
    row = joined.agg(
        F.max(F.abs(F.col(est_col) / F.col(exact_col) - 1)).alias("err"),
        F.count_if(F.col(est_col).isNull() | F.col(exact_col).isNull()).alias("missing"),
    ).first()
    return row["err"], row["missing"]


def test_distinct_users_and_tags(spark, sf001):
    located = tag_queries.located_tags(spark, sf001)
    users = read_table(spark, sf001, "photos").select("photo_id", "user_nsid").distinct()
    exact_users = located.join(users, "photo_id").groupBy("country").agg(F.count_distinct("user_nsid").alias("e"))
    err, missing = _max_relative_error(
        estimate_queries.approx_distinct_users_per_country(spark, sf001), exact_users, "country", "users_estimate", "e"
    )
    assert missing == 0 and err <= 0.05
    exact_tags = located.groupBy("country").agg(F.count_distinct("tag").alias("e"))
    err, missing = _max_relative_error(
        estimate_queries.approx_distinct_tags_per_country(spark, sf001), exact_tags, "country", "tags_estimate", "e"
    )
    assert missing == 0 and err <= 0.05


def test_empty_string_counts_as_a_value(spark):
    df = spark.createDataFrame([("", ), ("a",), ("a",), (None,)], "v string")
    assert df.agg(sketches.distinct_estimate("v")).first()[0] == 2.0


def test_distinct_words(spark, sf001):
    exact = text_queries.distinct_word_count(spark, sf001).first()["words"]
    est = text_queries.approx_distinct_words(spark, sf001).first()["words_estimate"]
    assert abs(est / exact - 1) <= 0.03


def test_frequent_tags_bounds(spark, sf001):
    counts = tag_queries.tag_counts(spark, sf001)
    totals = counts.groupBy("country").agg(F.sum("n").alias("T"))
    exact = counts.join(totals, "country")
    got = estimate_queries.approx_frequent_tags(spark, sf001)
    j = exact.join(got, ["country", "tag"], "full")
    assert j.where(F.col("n").isNull()).count() == 0
    assert j.where((F.col("n") >= 0.01 * F.col("T")) & F.col("n_estimate").isNull()).count() == 0
    assert j.where((F.col("n") < 0.005 * F.col("T")) & F.col("n_estimate").isNotNull()).count() == 0
    assert j.where(F.col("n_estimate").isNotNull() & (F.abs(F.col("n_estimate") - F.col("n")) > 0.005 * F.col("T"))).count() == 0


def test_frequent_items_on_a_hot_group(spark):
    # One group holds a third of all rows and a single item a fifth of them.
    rows = [("hot", "x")] * 2000 + [("hot", f"t{i % 700}") for i in range(8000)] + [("cold", f"c{i % 50}") for i in range(20000)]
    df = spark.createDataFrame(rows, "g string, item string").repartition(8)
    got = {(r["g"], r["item"]): r["n_estimate"] for r in sketches.frequent_items(df, ["g"], "item").collect()}
    assert abs(got[("hot", "x")] - 2000) <= 0.005 * 10000
    assert all(k[0] == "cold" or k == ("hot", "x") for k in got)
    assert sum(1 for k in got if k[0] == "cold") == 50


def test_frequent_items_at_low_support(spark):
    df = spark.range(12_000).selectExpr("'g' AS g", "concat('t', id % 3000) AS item")
    got = sketches.frequent_items(df, ["g"], "item", support=0.0003, floor=0.0001).collect()
    assert len({r["item"] for r in got}) == 3000


def test_user_activity_quantiles_rank_condition(spark, sf001):
    per_user = read_table(spark, sf001, "photos").groupBy("user_nsid").agg(F.count_distinct("photo_id").alias("x"))
    xs = sorted(r["x"] for r in per_user.collect())
    users = len(xs)
    for row in estimate_queries.approx_user_activity_quantiles(spark, sf001).collect():
        q, value = row["q"], row["value"]
        below = sum(1 for x in xs if x < value)
        at_most = sum(1 for x in xs if x <= value)
        assert value in xs
        assert below <= (q + 0.01) * users and at_most >= (q - 0.01) * users
