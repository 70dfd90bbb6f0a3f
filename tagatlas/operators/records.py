"""Photo record hygiene and per-user / per-country record statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.strings import form_decode, split_dropping_trailing
from tagatlas.functions.geo import parse_degrees
from tagatlas.operators.geo import filter_located, geotagged, locate_country
from tagatlas.operators.ranking import top_k


def distinct_records(photos: DataFrame) -> DataFrame:
    """Exact repeats removed, comparing every column (nulls equal)."""
    return photos.distinct()


def latest_versions(records: DataFrame, key: str = "photo_id", version: str = "fetched_at",
                    columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the record with the greatest ``version``.

    A single aggregation of ``max(struct(version, ...))`` per key: it is
    combined map-side, so a key repeated across a third of the rows is folded
    in every task before the shuffle and never collected as a group.
    """
    columns = columns or [c for c in records.columns if c not in (key,)]
    rest = [c for c in columns if c != version]
    packed = F.struct(F.col(version).alias("_v"), *[F.col(c) for c in rest])
    return (
        records.groupBy(key)
        .agg(F.max(packed).alias("_best"))
        .select(key, F.col("_best._v").alias(version), *[F.col(f"_best.{c}").alias(c) for c in rest])
    )


def upsert_latest(current: DataFrame | None, incoming: DataFrame, key: str = "photo_id",
                  version: str = "fetched_at") -> DataFrame:
    """Merge ``incoming`` records into the ``current`` table, one row per key.

    An incoming record replaces the stored one only when its ``version`` is
    greater; on equal versions the stored row stays.  Columns come out in
    the order of ``incoming``.
    """
    cols = incoming.columns
    fresh = incoming.select(*cols).withColumn("_src", F.lit(0))
    if current is not None:
        fresh = fresh.unionByName(current.select(*cols).withColumn("_src", F.lit(1)))
    rest = [c for c in cols if c not in (key, version)]
    packed = F.struct(F.col(version).alias("_v"), F.col("_src"), *[F.col(c) for c in rest])
    merged = fresh.groupBy(key).agg(F.max(packed).alias("_best"))
    out = merged.select(key, F.col("_best._v").alias(version), *[F.col(f"_best.{c}").alias(c) for c in rest])
    return out.select(*cols)


def record_status(photos: DataFrame, boxes: DataFrame) -> DataFrame:
    """Each record with the first usability ``status`` that applies for the tag jobs.

    ``no_geotag``, ``bad_coordinate``, ``no_country``, ``bad_escape``,
    ``no_tag`` or ``ok``.  Every input row is kept.
    """
    def empty(c):
        return F.col(c).isNull() | (F.col(c) == "")

    base = photos.select("latitude", "longitude", "user_tags").withColumn(
        "_no_geo", empty("latitude") | empty("longitude") | empty("user_tags")
    )
    parsed = base.withColumn("_lat", F.when(~F.col("_no_geo"), parse_degrees(F.col("latitude")))).withColumn(
        "_lon", F.when(~F.col("_no_geo"), parse_degrees(F.col("longitude")))
    )
    located = locate_country(parsed, boxes, lat="_lat", lon="_lon")
    decoded = form_decode(F.col("user_tags"))
    ntags = F.size(split_dropping_trailing(decoded, ","))
    status = (
        F.when(F.col("_no_geo"), "no_geotag")
        .when(F.col("_lat").isNull() | F.col("_lon").isNull(), "bad_coordinate")
        .when(F.col("country").isNull(), "no_country")
        .when(decoded.isNull(), "bad_escape")
        .when(ntags == 0, "no_tag")
        .otherwise("ok")
    )
    return located.withColumn("status", status)


def record_quality(photos: DataFrame, boxes: DataFrame) -> DataFrame:
    """``status, records``: how many records fall in each usability class."""
    return record_status(photos, boxes).groupBy("status").agg(F.count(F.lit(1)).alias("records"))


def located_records(photos: DataFrame, boxes: DataFrame, keep: list[str]) -> DataFrame:
    """Geotagged records placed in a country, with ``keep`` columns of the record."""
    cols = list(dict.fromkeys(["photo_id", "latitude", "longitude", "user_tags", *keep]))
    return filter_located(locate_country(geotagged(photos.select(*cols)), boxes))


def photos_per_country(photos: DataFrame, boxes: DataFrame) -> DataFrame:
    """``country, records, photos, videos`` over located records."""
    located = located_records(photos, boxes, ["media_marker"])
    return located.groupBy("country").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("photo_id").alias("photos"),
        F.count_if(F.col("media_marker") == "1").cast("bigint").alias("videos"),
    )


def distinct_users_per_country(located: DataFrame) -> DataFrame:
    """``country, users, photos`` over located records."""
    return located.groupBy("country").agg(
        F.count_distinct("user_nsid").alias("users"), F.count_distinct("photo_id").alias("photos")
    )


def top_uploaders(photos: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most distinct photos, ties by user id; ``user_rank``."""
    per_user = photos.groupBy("user_nsid").agg(
        F.count_distinct("photo_id").alias("photos"), F.count(F.lit(1)).alias("records")
    )
    top = per_user.orderBy(F.col("photos").desc(), F.col("user_nsid").asc()).limit(k)
    return top_k(top, [], [F.col("photos").desc(), F.col("user_nsid").asc()], k, "user_rank")


def user_home_country(photos: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per user, the country holding most of their distinct located photos.

    Ties go to the smallest code.  ``located`` is the user's number of
    distinct located photos.
    """
    located = located_records(photos, boxes, ["user_nsid"]).select("user_nsid", "photo_id", "country").distinct()
    per_country = located.groupBy("user_nsid", "country").agg(F.count(F.lit(1)).alias("photos"))
    users = located.groupBy("user_nsid").agg(F.count_distinct("photo_id").alias("located"))
    ranked = top_k(per_country, ["user_nsid"], [F.col("photos").desc(), F.col("country").asc()], 1, "_r")
    return ranked.join(users, "user_nsid").select("user_nsid", "country", "photos", "located")


def capture_devices_per_country(photos: DataFrame, boxes: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` capture devices with the most distinct photos per country; ``device_rank``."""
    located = located_records(photos, boxes, ["capture_device"])
    devices = (
        located.where(F.col("capture_device").isNotNull() & (F.col("capture_device") != ""))
        .withColumn("device", form_decode(F.col("capture_device")))
        .where(F.col("device").isNotNull())
        .groupBy("country", "device")
        .agg(F.count_distinct("photo_id").alias("n"))
    )
    return top_k(devices, ["country"], [F.col("n").desc(), F.col("device").asc()], k, "device_rank")


__all__ = [
    "distinct_records",
    "latest_versions",
    "upsert_latest",
    "record_status",
    "record_quality",
    "photos_per_country",
    "distinct_users_per_country",
    "top_uploaders",
    "user_home_country",
    "capture_devices_per_country",
]
