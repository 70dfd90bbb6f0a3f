"""Streaming queries over a folder of tables.

Each query streams a table's Parquet files (``<folder>/<table>.parquet``)
through its streaming job until all available input is processed, then
returns the published result as a batch DataFrame.  State, checkpoints and
result tables live in a new folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagatlas.session import work_folder
from tagatlas.sources.reports import is_folder
from tagatlas.sources.tables import PHOTO_SCHEMA, read_table
from tagatlas.streaming import jobs as sj
from tagatlas.streaming import photo_counts

# Files that a micro-batch takes at most: enough work for a cluster, and a bound on what is repeated after a stop.
MAX_FILES_PER_TRIGGER = 1000


def _stream(spark: SparkSession, folder: str, table: str, schema) -> DataFrame:
    """A stream of the table's files: those of its folder, or the one file that it is."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if is_folder(spark, path):
        return sj.parquet_stream(spark, path, schema, MAX_FILES_PER_TRIGGER)
    return sj.parquet_stream(spark, folder, schema, MAX_FILES_PER_TRIGGER, glob=f"{table}.parquet")


def _photos(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(spark, folder, "photos", PHOTO_SCHEMA)


def streaming_country_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-country tag counts kept current over a stream of photo records."""
    work = work_folder(spark, "streaming_country_tag_counts")
    boxes = read_table(spark, folder, "country_boxes")
    sj.run(sj.start_country_tag_counts(_photos(spark, folder), boxes, f"{work}/counts", f"{work}/checkpoint"))
    return sj.current_counts(spark, f"{work}/counts", ["country", "tag"], ["n"])


def streaming_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The five most used tags per country, re-ranked after every micro-batch."""
    work = work_folder(spark, "streaming_top_tags")
    boxes = read_table(spark, folder, "country_boxes")
    sj.run(
        sj.start_top_tags(_photos(spark, folder), boxes, f"{work}/counts", f"{work}/ranking", f"{work}/checkpoint")
    )
    return sj.current_ranking(spark, f"{work}/ranking")


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts kept current over a stream of text lines."""
    work = work_folder(spark, "streaming_word_count")
    lines = _stream(spark, folder, "text_lines", sj.TEXT_LINE_SCHEMA)
    sj.run(sj.start_word_count(lines, f"{work}/counts", f"{work}/checkpoint"))
    return sj.current_word_counts(spark, f"{work}/counts")


def streaming_monthly_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tag counts per country and upload month; late records update old months."""
    work = work_folder(spark, "streaming_monthly_tag_counts")
    boxes = read_table(spark, folder, "country_boxes")
    sj.run(sj.start_monthly_tag_counts(_photos(spark, folder), boxes, f"{work}/counts", f"{work}/checkpoint"))
    return sj.current_counts(spark, f"{work}/counts", ["country", "month", "tag"], ["n"])


def streaming_photo_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Photo records with repeated deliveries of the same harvest dropped."""
    work = work_folder(spark, "streaming_photo_dedup")
    sj.run(sj.start_photo_dedup(_photos(spark, folder), f"{work}/records", f"{work}/checkpoint"))
    return spark.read.schema(PHOTO_SCHEMA).parquet(f"{work}/records")


def streaming_latest_photo_state(spark: SparkSession, folder: str) -> DataFrame:
    """A current-records table upserted by photo_id from a stream of harvests."""
    work = work_folder(spark, "streaming_latest_photo_state")
    sj.run(sj.start_latest_photo_state(_photos(spark, folder), f"{work}/records", f"{work}/checkpoint"))
    return sj.current_records(spark, f"{work}/records")


def streaming_tag_count_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals of stored batch counts, idempotent under re-delivery."""
    work = work_folder(spark, "streaming_tag_count_totals")
    batches = _stream(spark, folder, "tag_count_batches", sj.BATCH_SCHEMA)
    sj.run(sj.start_tag_count_totals(batches, f"{work}/totals", f"{work}/checkpoint"))
    return sj.current_counts(spark, f"{work}/totals", ["country", "tag"], ["n", "batches"])


def current_tag_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tag counts per country in which every photo counts once, with its latest tags and place."""
    work = work_folder(spark, "current_tag_counts")
    photos = _photos(spark, folder)
    boxes = read_table(spark, folder, "country_boxes")
    sj.run(photo_counts.start_current_tag_counts(photos, boxes, f"{work}/versions", f"{work}/counts", f"{work}/checkpoint"))
    return photo_counts.current_tag_counts(spark, f"{work}/counts")
