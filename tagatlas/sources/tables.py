"""Table names, schemas and the Parquet reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 23 fields of a photo metadata dump line, in dump order.
PHOTO_FIELDS = [
    "photo_id",
    "user_nsid",
    "user_nickname",
    "date_taken",
    "date_uploaded",
    "capture_device",
    "title",
    "description",
    "user_tags",
    "machine_tags",
    "longitude",
    "latitude",
    "accuracy",
    "page_url",
    "download_url",
    "license_name",
    "license_url",
    "server_id",
    "farm_id",
    "secret",
    "secret_original",
    "extension_original",
    "media_marker",
]

# The harvested photos table: the 23 dump fields plus the harvest instant.
PHOTO_COLUMNS = PHOTO_FIELDS + ["fetched_at"]

PHOTO_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in PHOTO_FIELDS]
    + [T.StructField("fetched_at", T.TimestampType())]
)

# Stored (country, tag, n) counts between the counting and the ranking stage.
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)

BOX_COLUMNS = [
    "country_id",
    "country",
    "min_lon",
    "min_lat",
    "max_lon",
    "max_lat",
    "centre_lon",
    "centre_lat",
]


LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

BOX_SCHEMA = T.StructType(
    [T.StructField("country_id", T.IntegerType()), T.StructField("country", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in BOX_COLUMNS[2:]]
)

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

# Known tables are read with their schema, so no file footer has to be read to plan a query.
SCHEMAS = {
    "photos": PHOTO_SCHEMA,
    "photo_lines": LINE_SCHEMA,
    "text_lines": LINE_SCHEMA,
    "tag_count_batches": BATCH_SCHEMA,
    "country_boxes": BOX_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
