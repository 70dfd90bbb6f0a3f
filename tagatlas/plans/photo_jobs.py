"""Whole jobs on photo records: a typed catalogue, a history of versions, and credits.

Every job refuses to overwrite an existing output folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagatlas.functions.geo import parse_degrees
from tagatlas.functions.strings import form_decode, split_dropping_trailing
from tagatlas.functions.time import dump_time, epoch_seconds_to_timestamp, epoch_seconds_to_utc_date
from tagatlas.operators import geo, records, timelines
from tagatlas.plans.jobs import split_dump_files
from tagatlas.session import checkpoint_root, delete_work_folder, work_folder
from tagatlas.sources.reports import escaped, read_fields, refuse_existing, unescaped, write_fields
from tagatlas.sources.tables import PHOTO_FIELDS, read_table

DECODED_FIELDS = ["user_nickname", "capture_device", "title", "description", "license_name"]


@dataclass
class CatalogueResult:
    """The tables that ``photo_catalogue_job`` wrote."""

    catalogue: DataFrame
    quarantine: DataFrame


def readable(text: Column) -> Column:
    """Form-decoded text; null if empty or malformed."""
    return F.nullif(form_decode(text), F.lit(""))


def catalogue_records(photos: DataFrame, boxes: DataFrame) -> DataFrame:
    """Records with text, times, lists and numbers in their own types, and the ``country`` of their place.

    A value that is absent, empty or cannot be read is null; the record stays.
    Records equal in all 23 fields count once.
    """
    tag_list = {c: F.when(F.col(c) != "", split_dropping_trailing(form_decode(F.col(c)), ",")) for c in ("user_tags", "machine_tags")}
    typed = {
        **{c: readable(F.col(c)) for c in DECODED_FIELDS},
        **tag_list,
        "date_taken": dump_time(F.col("date_taken")),
        "date_uploaded": epoch_seconds_to_timestamp(F.col("date_uploaded")),
        "longitude": parse_degrees(F.col("longitude")),
        "latitude": parse_degrees(F.col("latitude")),
        "accuracy": F.when(F.col("accuracy").rlike(r"^[+-]?[0-9]+$"), F.col("accuracy").try_cast("int")),
    }
    once = photos.select(*PHOTO_FIELDS).distinct()
    values = once.select(*[typed.get(c, F.nullif(F.col(c), F.lit(""))).alias(c) for c in PHOTO_FIELDS])
    return geo.locate_country(values, boxes).select(*PHOTO_FIELDS, "country")


def photo_catalogue_job(spark: SparkSession, src: str, dst: str, quarantine_path: str, boxes: DataFrame) -> CatalogueResult:
    """Dump files under ``src`` to a photo catalogue at ``dst``, with one folder for each country.

    Lines that cannot be used go to ``quarantine_path`` with ``path, line_no,
    reason, line``.  The text is read and split once; both tables are then
    made from the stored fields.
    """
    refuse_existing(spark, dst, quarantine_path)
    staged = work_folder(spark, "photo_catalogue_job")
    usable, unusable = split_dump_files(spark, src, staged)
    unusable.write.parquet(quarantine_path)
    photos = usable.select(*[F.get("fields", i).alias(c) for i, c in enumerate(PHOTO_FIELDS)])
    catalogue = catalogue_records(photos, boxes)
    # Countries with many photos are dealt over several tasks, small ones share a task.
    catalogue.hint("rebalance", "country").write.partitionBy("country").parquet(dst)
    delete_work_folder(spark, staged)
    return CatalogueResult(spark.read.schema(catalogue.schema).parquet(dst), spark.read.parquet(quarantine_path))


def photo_history_job(spark: SparkSession, harvests: DataFrame, dst: str, current_path: str | None = None) -> DataFrame:
    """Harvested records to a history table at ``dst``: each version's time of validity and its changes.

    With ``current_path`` the new harvests are added to the versions stored
    there, whatever the order in which they arrive: a late one takes its place
    between its neighbours, whose times and changes are corrected.  The table
    at ``current_path`` stays as it is.
    """
    refuse_existing(spark, dst)
    versions = timelines.photo_versions(harvests)
    if current_path:
        versions = versions.unionByName(spark.read.parquet(current_path).select(*versions.columns)).dropDuplicates(["photo_id", "valid_from"])
    timelines.photo_history(versions).write.parquet(dst)
    return spark.read.parquet(dst)


@dataclass
class CreditsResult:
    """Photos credited by ``credits_job`` and those that cannot be."""

    credits: DataFrame
    quarantine: DataFrame


CREDIT_FIELDS = ["photo_id", "author", "title", "license_url", "page_url"]
CREDIT_SCHEMA = T.StructType([T.StructField("value", T.StringType()), T.StructField("license_name", T.StringType())])

def read_credits(spark: SparkSession, path: str) -> DataFrame:
    """The credits written by ``credits_job``, in columns."""
    lines = spark.read.schema(CREDIT_SCHEMA).option("lineSep", "\n").text(path)
    fields = F.split("value", "\t")
    columns = {c: unescaped(F.get(fields, i)).alias(c) for i, c in enumerate(CREDIT_FIELDS)}
    return lines.select(columns["photo_id"], columns["author"], columns["title"], "license_name", columns["license_url"], columns["page_url"])


def credits_job(spark: SparkSession, photos: DataFrame, dst: str, quarantine_path: str) -> CreditsResult:
    """The author, title, licence and page of each photo as text lines at ``dst``, in one folder for each licence.

    ``photos`` has one row for each photo.  Lines hold ``CREDIT_FIELDS``
    divided by tabs.  Without a nickname the user's id stands for the author.
    Photos whose licence name, licence address or page is absent go to
    ``quarantine_path`` as ``photo_id, missing``.
    """
    refuse_existing(spark, dst, quarantine_path)
    checkpoint_root(spark)
    stated = photos.select(
        "photo_id", F.coalesce(readable(F.col("user_nickname")), "user_nsid").alias("author"), readable(F.col("title")).alias("title"),
        readable(F.col("license_name")).alias("license_name"), F.nullif("license_url", F.lit("")).alias("license_url"),
        F.nullif("page_url", F.lit("")).alias("page_url"),
    ).checkpoint()
    needed = ["license_name", "license_url", "page_url"]
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in needed]), lambda c: c.isNotNull())
    stated.where(F.size(missing) > 0).select("photo_id", missing.alias("missing")).write.parquet(quarantine_path)
    lines = stated.where(F.size(missing) == 0).select("license_name", F.concat_ws("\t", *[escaped(F.col(c)) for c in CREDIT_FIELDS]).alias("value"))
    lines.hint("rebalance", "license_name").write.partitionBy("license_name").option("lineSep", "\n").text(dst)
    return CreditsResult(read_credits(spark, dst), spark.read.parquet(quarantine_path))


def photo_credits_job(spark: SparkSession, folder: str) -> DataFrame:
    """The written credits of every photo's latest version."""
    photos = records.upsert_latest(None, read_table(spark, folder, "photos"))
    work = work_folder(spark, "photo-credits")
    return credits_job(spark, photos, f"{work}/credits", f"{work}/quarantine").credits


def trips_job(photos: DataFrame, boxes: DataFrame, dst: str) -> DataFrame:
    """The trips of all users, written to the table ``dst``; ``photos`` has one row for each photo."""
    refuse_existing(photos.sparkSession, dst)
    timelines.user_trips(photos, boxes).write.parquet(dst)
    return photos.sparkSession.read.parquet(dst)


def photo_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """The written trips of all users, from every photo's latest version."""
    columns = ["photo_id", "fetched_at", "user_nsid", "date_taken", "latitude", "longitude"]
    photos = records.upsert_latest(None, read_table(spark, folder, "photos").select(*columns))
    return trips_job(photos, read_table(spark, folder, "country_boxes"), work_folder(spark, "photo-trips"))


TOTAL_KEYS = ["country", "year", "license_url"]
TOTALS_SCHEMA = T.StructType(
    [T.StructField("grouped_by", T.StringType()), T.StructField("country", T.StringType()), T.StructField("year", T.IntegerType())]
    + [T.StructField("license_url", T.StringType())] + [T.StructField(c, T.LongType()) for c in ("photos", "videos", "users")]
)


def photo_totals(photos: DataFrame, boxes: DataFrame) -> DataFrame:
    """Photos, videos and users by country, upload year and licence, with the totals over each subset of the three.

    ``grouped_by`` names the properties that a row is about; the others are
    null.  Unknown values are null too and counted like any other.  Records
    are counted for each user first, so only those counts are repeated for
    the subsets.
    """
    placed = geo.locate_country(
        photos.select(
            "user_nsid", "media_marker", F.year(epoch_seconds_to_utc_date(F.col("date_uploaded"))).alias("year"),
            F.nullif("license_url", F.lit("")).alias("license_url"), parse_degrees(F.col("latitude")).alias("latitude"),
            parse_degrees(F.col("longitude")).alias("longitude"),
        ),
        boxes,
    )
    per_user = placed.groupBy(*TOTAL_KEYS, "user_nsid").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("media_marker") == "1").alias("videos"))
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in TOTAL_KEYS])
    return per_user.cube(*TOTAL_KEYS).agg(
        named.alias("grouped_by"), F.sum("n").alias("photos"), F.sum("videos").alias("videos"), F.count_distinct("user_nsid").alias("users")
    ).select(*TOTALS_SCHEMA.names)


def totals_job(photos: DataFrame, boxes: DataFrame, dst: str) -> DataFrame:
    """``photo_totals`` written as tab-separated lines at ``dst``, sorted by their keys, and read back."""
    refuse_existing(photos.sparkSession, dst)
    write_fields(photo_totals(photos, boxes).orderBy("grouped_by", *TOTAL_KEYS), dst)
    return read_fields(photos.sparkSession, dst, TOTALS_SCHEMA)


def photo_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """The written totals of every photo's latest version."""
    columns = ["photo_id", "fetched_at", "user_nsid", "date_uploaded", "license_url", "latitude", "longitude", "media_marker"]
    photos = records.upsert_latest(None, read_table(spark, folder, "photos").select(*columns))
    return totals_job(photos, read_table(spark, folder, "country_boxes"), work_folder(spark, "photo-totals"))
