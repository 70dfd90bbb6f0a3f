"""Geotag and reverse-geocoding queries over ``photos`` and ``country_boxes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.operators import geo
from tagatlas.sources.tables import read_table


def _photos(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "photos")


def _boxes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_boxes")


def geotagged_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Records with coordinates and tags, coordinates as doubles."""
    photos = _photos(spark, folder).select("photo_id", "latitude", "longitude", "user_tags")
    return geo.geotagged(photos)


def locate_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Each geotagged record with the country of its nearest containing box (null if none)."""
    located = geo.locate_country(geotagged_photos(spark, folder), _boxes(spark, folder))
    return located.select("photo_id", "latitude", "longitude", "country_id", "country")


def candidate_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Every containing box of each geotagged record, with the centre distance."""
    cands = geo.candidate_countries(geotagged_photos(spark, folder), _boxes(spark, folder))
    return cands.select("photo_id", "latitude", "longitude", "country_id", "country", "distance")


def unlocated_geotags(spark: SparkSession, folder: str) -> DataFrame:
    """Geotagged records that no box contains."""
    return locate_photos(spark, folder).where(F.col("country").isNull()).select("photo_id", "latitude", "longitude")


def country_box_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per box: records it contains and records it wins."""
    return geo.box_coverage(geotagged_photos(spark, folder), _boxes(spark, folder))


def geo_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Geotagged records and distinct photos per one-degree cell."""
    return geo.grid_density(geotagged_photos(spark, folder))


def lookup_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each country code of the stored counts resolved to its id and box."""
    codes = read_table(spark, folder, "tag_count_batches").select("country").distinct()
    return geo.lookup_country(codes, _boxes(spark, folder)).select(
        "country", "country_id", "min_lon", "min_lat", "max_lon", "max_lat", "centre_lon", "centre_lat"
    )
