"""Sketch-based estimates over the photos, boxes and text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.operators import sketches, tags
from tagatlas.sources.tables import read_table

QUANTILES = [0.5, 0.9, 0.99, 0.999]


def _located(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    return tags.located_tags(read_table(spark, folder, "photos"), read_table(spark, folder, "country_boxes"), keep=keep)


def approx_distinct_users_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users behind each country's located tags (fixed memory per country)."""
    return sketches.approx_distinct(_located(spark, folder, ["user_nsid"]), ["country"], "user_nsid", "users_estimate")


def approx_distinct_tags_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tags per country."""
    return sketches.approx_distinct(_located(spark, folder), ["country"], "tag", "tags_estimate")


def approx_frequent_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's tags holding at least 1% of its tag occurrences, with estimated counts."""
    return sketches.frequent_items(_located(spark, folder), ["country"], "tag").select("country", "tag", "n_estimate")


def approx_user_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the number of distinct photos per user."""
    per_user = read_table(spark, folder, "photos").groupBy("user_nsid").agg(F.count_distinct("photo_id").alias("x"))
    return sketches.approx_quantiles(per_user, "x", QUANTILES)
