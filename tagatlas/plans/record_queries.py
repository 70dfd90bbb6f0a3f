"""Record hygiene, ingest and per-user statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from tagatlas.operators import ingest, ranking, records, tags, timelines
from tagatlas.sources.tables import PHOTO_COLUMNS, read_table


def _photos(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "photos")


def _boxes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_boxes")


def distinct_photo_records(spark: SparkSession, folder: str) -> DataFrame:
    """Harvested records with exact repeats removed."""
    return records.distinct_records(_photos(spark, folder).select(*PHOTO_COLUMNS))


def latest_photo_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per photo: the latest harvest wins (upsert into an empty table)."""
    return records.upsert_latest(None, _photos(spark, folder).select(*PHOTO_COLUMNS))


def photo_record_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Records per usability class of the tag jobs."""
    return records.record_quality(_photos(spark, folder), _boxes(spark, folder))


def photos_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Located records, distinct photos and videos per country."""
    return records.photos_per_country(_photos(spark, folder), _boxes(spark, folder))


def distinct_users_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users and photos behind the located tags of each country."""
    rows = tags.located_tagged_records(_photos(spark, folder), _boxes(spark, folder), ["user_nsid"])
    return records.distinct_users_per_country(rows)


def top_uploaders(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most distinct photos."""
    return records.top_uploaders(_photos(spark, folder), k)


def user_home_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's country with the most distinct located photos."""
    return records.user_home_country(_photos(spark, folder), _boxes(spark, folder))


def capture_devices_per_country(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` most used capture devices per country."""
    return records.capture_devices_per_country(_photos(spark, folder), _boxes(spark, folder), k).select(
        "country", "device", "n", "device_rank"
    )


def photo_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines parsed into 23-field records; unusable lines left out."""
    return ingest.parse_photo_lines(read_table(spark, folder, "photo_lines"))


def quarantine_photo_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines the ingest cannot use, with the reason."""
    return ingest.quarantine_lines(read_table(spark, folder, "photo_lines"))


def merge_tag_count_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per (country, tag) over stored batches, re-delivered batches counted once."""
    return tags.merge_count_batches(read_table(spark, folder, "tag_count_batches"))


def top_tags_from_stored_counts(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ranking stage restarted from stored batch counts."""
    merged = merge_tag_count_batches(spark, folder).select("country", "tag", "n")
    return ranking.top_tags(merged, k).select("country", "tag", "n", "tag_rank")


def uploader_share_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, the largest uploader of located records and the share of records they hold.

    Columns: country, records, top_user, top_records, share.  Ties go to the
    smallest user id.
    """
    located = records.located_records(_photos(spark, folder), _boxes(spark, folder), ["user_nsid"])
    per_user = located.groupBy("country", "user_nsid").agg(F.count(F.lit(1)).alias("top_records"))
    top = ranking.top_k(per_user, ["country"], [F.col("top_records").desc(), F.col("user_nsid").asc()], 1, "_r")
    totals = per_user.groupBy("country").agg(F.sum("top_records").cast("bigint").alias("records"))
    return top.join(totals, "country").select(
        "country",
        "records",
        F.col("user_nsid").alias("top_user"),
        "top_records",
        (F.col("top_records") / F.col("records")).alias("share"),
    )


def country_travel_flows(spark: SparkSession, folder: str) -> DataFrame:
    """How often users move from one country to another, by the places and times of their photos."""
    columns = ["photo_id", "fetched_at", "user_nsid", "date_taken", "latitude", "longitude"]
    return timelines.country_moves(records.upsert_latest(None, _photos(spark, folder).select(*columns)), _boxes(spark, folder))
