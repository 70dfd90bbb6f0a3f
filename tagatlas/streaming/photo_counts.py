"""Tag counts per country over a stream of harvests, in which every photo counts once with its latest version.

Each micro-batch keeps the photos of which it brings a newer version.  What
these add, and what their earlier versions had added, is written as one set of
changes; the changes of all micro-batches sum to the current counts.  Both the
versions and the changes have one partition for each micro-batch, so a
repeated one changes nothing, and a stopped stream goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagatlas.functions.geo import parse_degrees
from tagatlas.functions.strings import form_decode, split_dropping_trailing
from tagatlas.operators.geo import locate_country
from tagatlas.operators.records import latest_versions
from tagatlas.streaming.epoch_table import EPOCH, committed_epochs, compact_with, read_compacted, write_epoch
from tagatlas.streaming.jobs import start_batches

COUNT_SCHEMA = "country string, tag string, n bigint, photos bigint"


def tagged_versions(photos: DataFrame, boxes: DataFrame) -> DataFrame:
    """``photo_id, fetched_at, country, tags``: the latest version of each photo in the rows.

    A photo without usable tags or outside all countries has no tags.
    """
    latest = latest_versions(photos, columns=["fetched_at", "latitude", "longitude", "user_tags"])
    placed = locate_country(
        latest.select(
            "photo_id", "fetched_at", "user_tags", parse_degrees(F.col("latitude")).alias("latitude"), parse_degrees(F.col("longitude")).alias("longitude")
        ),
        boxes,
    )
    listed = F.when(F.col("country").isNotNull() & (F.col("user_tags") != ""), split_dropping_trailing(form_decode(F.col("user_tags")), ","))
    return placed.select("photo_id", "fetched_at", "country", F.coalesce(listed, F.array().cast("array<string>")).alias("tags"))


def _newest(versions: DataFrame) -> DataFrame:
    return latest_versions(versions.select("photo_id", "fetched_at", "country", "tags", EPOCH))


def _changes(versions: DataFrame) -> DataFrame:
    """``country, tag, n, photos`` added by ``versions`` with ``sign`` 1 and taken back with -1."""
    once = versions.select("photo_id", "sign", "country", F.explode("tags").alias("tag")).groupBy("photo_id", "sign", "country", "tag").agg(
        F.sum("sign").alias("n")
    )
    changes = once.groupBy("country", "tag").agg(F.sum("n").alias("n"), F.sum("sign").cast("bigint").alias("photos"))
    return changes.where("n != 0 or photos != 0")


def start_current_tag_counts(photos: DataFrame, boxes: DataFrame, versions_table: str, counts_table: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keep ``counts_table`` current over the stream ``photos``; ``versions_table`` holds what each photo adds."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if epoch_id in committed_epochs(spark, counts_table):
            return
        fresh = tagged_versions(batch, boxes)
        stored = read_compacted(spark, versions_table)
        before = None
        if stored is not None:
            before = _newest(stored.where(F.col(EPOCH) < epoch_id))
            older = before.select("photo_id", F.col("fetched_at").alias("_before"))
            fresh = fresh.join(older, "photo_id", "left").where("_before is null or fetched_at > _before").drop("_before")
        write_epoch(fresh, versions_table, epoch_id)
        if epoch_id not in committed_epochs(spark, versions_table):
            return  # nothing newer than before
        fresh = spark.read.parquet(f"{versions_table}/{EPOCH}={epoch_id}")
        signed = fresh.withColumn("sign", F.lit(1))
        if before is not None:
            replaced = before.join(fresh.select("photo_id"), "photo_id", "left_semi")
            signed = signed.unionByName(replaced.drop(EPOCH).withColumn("sign", F.lit(-1)))
        write_epoch(_changes(signed), counts_table, epoch_id)

    return start_batches(photos, "append", checkpoint, sink, available_now, "current_tag_counts")


def current_tag_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    """``country, tag, n, photos`` after the latest micro-batch; empty before the first."""
    changes = read_compacted(spark, counts_table)
    if changes is None:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return changes.groupBy("country", "tag").agg(F.sum("n").alias("n"), F.sum("photos").alias("photos")).where("n > 0")


def compact_current_tag_counts(spark: SparkSession, versions_table: str, counts_table: str) -> None:
    """Write the current state of both tables beside them, so that reading does not slow down with the stream's age.

    Does nothing while the latest versions are not counted yet, as after a stop between the two writes.
    """
    if committed_epochs(spark, versions_table)[-1:] != committed_epochs(spark, counts_table)[-1:]:
        return
    totals = [F.sum("n").alias("n"), F.sum("photos").alias("photos"), F.max(EPOCH).alias(EPOCH)]
    compact_with(spark, counts_table, lambda rows: rows.groupBy("country", "tag").agg(*totals))
    compact_with(spark, versions_table, _newest)
