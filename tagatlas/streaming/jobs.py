"""Streaming jobs.

Every ``start_*`` function returns a running ``StreamingQuery``; ``run``
drives one to the end of the available input.  The ``current_*`` functions
read the published tables as batch DataFrames.

Late and out-of-order rows: the tag counts use no watermark, so late rows
always update old keys (state is kept for every key).  The same holds for
the de-duplication state: a repeat is dropped however late it arrives.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagatlas.functions.time import epoch_seconds_to_utc_date
from tagatlas.operators import ingest, ranking, records, tags, text
from tagatlas.sources.files import qualified_root, read_numbered_lines_of_files
from tagatlas.sources.tables import BATCH_SCHEMA, PHOTO_COLUMNS, PHOTO_FIELDS, PHOTO_SCHEMA
from tagatlas.streaming.epoch_table import (
    EPOCH,
    committed_epochs,
    compact_with,
    latest_per_key,
    read_compacted,
    read_epochs,
    read_last_epoch,
    write_epoch,
)

TEXT_LINE_SCHEMA = "path string, line_no bigint, line string"

# Columns of the binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def parquet_stream(spark: SparkSession, path: str, schema, max_files: int | None = None, glob: str | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path``, ``max_files`` new files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


# Types of the columns in the published count tables.
COUNT_TYPES = {"country": "string", "tag": "string", "word": "string", "blank": "boolean", "month": "date", "n": "bigint", "batches": "bigint", "tag_rank": "int"}


def _no_rows(spark: SparkSession, columns: list[str]) -> DataFrame:
    """An empty table with columns of the published counts."""
    return spark.createDataFrame([], ", ".join(f"{c} {COUNT_TYPES[c]}" for c in columns))


def _query_name(name: str) -> str:
    """A query name unique among the session's active queries."""
    return f"{name}-{uuid.uuid4().hex[:8]}"


def start_batches(df: DataFrame, mode: str, checkpoint: str, sink: Callable, available_now: bool, name: str) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.queryName(_query_name(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --- per-country tag counts ---------------------------------------------------------------


def _count_sink(table: str):
    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, table, epoch_id)

    return sink


def start_country_tag_counts(photos: DataFrame, boxes: DataFrame, table: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Running ``(country, tag, n)`` totals; each micro-batch publishes the keys it changed."""
    counts = tags.count_tags(tags.located_tags(photos, boxes))
    return start_batches(counts, "update", checkpoint, _count_sink(table), available_now, "country_tag_counts")


def current_counts(spark: SparkSession, table: str, keys: list[str], values: list[str]) -> DataFrame:
    """The current totals: for each key, its value in the latest micro-batch that changed it; empty before the first."""
    rows = read_compacted(spark, table)
    if rows is None:
        return _no_rows(spark, [*keys, *values])
    return latest_per_key(rows, keys, values)


# --- continuously ranked top tags ---------------------------------------------------------


def start_top_tags(photos: DataFrame, boxes: DataFrame, counts_table: str, ranking_table: str, checkpoint: str,
                   k: int = 5, available_now: bool = True) -> StreamingQuery:
    """Running counts plus the current top ``k`` per country, published after every micro-batch.

    Counts only grow, so a tag outside the previous top ``k`` whose count did
    not change cannot enter it: the new ranking is the top ``k`` of the
    previous ranking and the keys changed in this micro-batch.  Each
    micro-batch therefore touches its own changes and k rows per country.
    """
    ranking.check_k(k)
    counts = tags.count_tags(tags.located_tags(photos, boxes))

    def sink(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        write_epoch(batch, counts_table, epoch_id)
        if epoch_id in committed_epochs(spark, ranking_table):
            batch.unpersist()
            return
        candidates = batch.select("country", "tag", "n")
        previous = read_last_epoch(spark, ranking_table, before=epoch_id)
        if previous is not None:
            previous = previous.select("country", "tag", "n")
            candidates = candidates.unionByName(previous).groupBy("country", "tag").agg(F.max("n").alias("n"))
        ranked = ranking.top_tags(candidates, k).select("country", "tag", "n", "tag_rank")
        write_epoch(ranked, ranking_table, epoch_id)
        batch.unpersist()

    return start_batches(counts, "update", checkpoint, sink, available_now, "top_tags")


def current_ranking(spark: SparkSession, ranking_table: str) -> DataFrame:
    """The ranking published by the latest micro-batch; empty before the first."""
    rows = read_last_epoch(spark, ranking_table)
    if rows is None:
        return _no_rows(spark, ["country", "tag", "n", "tag_rank"])
    return rows.select("country", "tag", "n", "tag_rank")


# --- word counts with the blank-line counter ----------------------------------------------


def start_word_count(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running word counts and ``missing_lines`` in one stateful aggregation.

    Every line contributes its tokens; a zero-length line also contributes
    one marker row, so the blank-line count is a key of the same state.
    """
    tokens = F.transform(text.token_array(F.col("line")), lambda w: F.struct(F.lit(False).alias("blank"), w.alias("word")))
    marker = F.array(F.struct(F.lit(True).alias("blank"), F.lit("").alias("word")))
    entries = F.when(text.is_blank(F.col("line")), F.concat(tokens, marker)).otherwise(tokens)
    counted = (
        lines.select(F.explode(entries).alias("e"))
        .select("e.blank", "e.word")
        .groupBy("blank", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return start_batches(counted, "update", checkpoint, _count_sink(table), available_now, "word_count")


def current_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """``word, n`` as of the latest micro-batch."""
    rows = current_counts(spark, table, ["blank", "word"], ["n"])
    return rows.where(~F.col("blank")).select("word", "n")


def current_missing_lines(spark: SparkSession, table: str) -> int:
    """The running number of zero-length lines."""
    rows = current_counts(spark, table, ["blank", "word"], ["n"]).where(F.col("blank")).collect()
    return int(rows[0]["n"]) if rows else 0


# --- tag counts per upload month ----------------------------------------------------------


def start_monthly_tag_counts(photos: DataFrame, boxes: DataFrame, table: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Running ``(country, month, tag, n)``; late rows update old months and are never dropped."""
    rows = tags.located_tags(photos, boxes, keep=["date_uploaded"])
    dated = rows.withColumn("upload_day", epoch_seconds_to_utc_date(F.col("date_uploaded"))).where(
        F.col("upload_day").isNotNull()
    )
    counts = dated.groupBy("country", F.trunc(F.col("upload_day"), "month").alias("month"), "tag").agg(
        F.count(F.lit(1)).alias("n")
    )
    return start_batches(counts, "update", checkpoint, _count_sink(table), available_now, "monthly_tag_counts")


# --- record de-duplication and current records --------------------------------------------


def start_photo_dedup(photos: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass the first arrival of each ``(photo_id, fetched_at)``; append to Parquet at ``output``.

    The seen keys live in the state store (no watermark, so a repeat is
    dropped however late); the file sink commits each micro-batch once.
    """
    passed = photos.dropDuplicates(["photo_id", "fetched_at"])
    writer = passed.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName(_query_name("photo_dedup")).start()


def start_latest_photo_state(photos: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch into a current-records table keyed by ``photo_id``.

    A micro-batch publishes the latest record of each photo it holds; the
    table's current view takes, per photo, the greatest ``fetched_at`` with
    ties kept by the earlier micro-batch (an equal record does not replace
    the stored one).
    """

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(records.latest_versions(batch.select(*PHOTO_COLUMNS)), table, epoch_id)

    return start_batches(photos, "append", checkpoint, sink, available_now, "latest_photo_state")


def _current_record_rows(rows: DataFrame) -> DataFrame:
    """Per photo, the row with the greatest fetched_at, the earliest epoch on ties; epoch kept."""
    rest = [c for c in PHOTO_COLUMNS if c not in ("photo_id", "fetched_at")]
    packed = F.struct(F.col("fetched_at").alias("_v"), (-F.col(EPOCH)).alias("_e"), *[F.col(c) for c in rest])
    best = rows.groupBy("photo_id").agg(F.max(packed).alias("_b"))
    return best.select(
        "photo_id", *[F.col(f"_b.{c}").alias(c) for c in rest], F.col("_b._v").alias("fetched_at"),
        (-F.col("_b._e")).alias(EPOCH),
    )


def current_records(spark: SparkSession, table: str) -> DataFrame:
    """One row per photo: the current record of the upserted table; empty before the first micro-batch."""
    rows = read_compacted(spark, table)
    if rows is None:
        return spark.createDataFrame([], PHOTO_SCHEMA)
    return _current_record_rows(rows).select(*PHOTO_COLUMNS)


def compact_records(spark: SparkSession, table: str) -> int | None:
    """Snapshot the current records so that later reads skip the older micro-batches."""
    return compact_with(spark, table, _current_record_rows)


# --- dump files landing in a folder -------------------------------------------------------


def start_photo_lines_ingest(spark: SparkSession, folder: str, records_table: str, quarantine_table: str,
                             checkpoint: str, max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Parse dump files as they land in ``folder`` into records and a quarantine.

    The stream tracks file names only (each new file once, recorded in the
    checkpoint); a micro-batch then reads its files with the batch reader,
    which splits them across tasks and numbers their lines exactly.  Lines are
    parsed as the batch ingest does, and both tables are written per
    micro-batch.
    """
    root = qualified_root(spark, folder)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(folder).select("path", "length")

    def sink(batch: DataFrame, epoch_id: int) -> None:
        # The names of this micro-batch's files: at most max_files of them.
        paths = [r["path"] for r in batch.select("path").collect()]
        if not paths:
            return
        lines = read_numbered_lines_of_files(batch.sparkSession, paths, root).persist()
        write_epoch(ingest.parse_photo_lines(lines), records_table, epoch_id)
        write_epoch(ingest.quarantine_lines(lines), quarantine_table, epoch_id)
        lines.unpersist()

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.queryName(_query_name("photo_lines_ingest"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_ingested(spark: SparkSession, table: str) -> DataFrame:
    """Every committed row of an ingest table, without the epoch column; an empty table of records before the first micro-batch."""
    rows = read_epochs(spark, table)
    if rows is None:
        return spark.createDataFrame([], ", ".join(["path string", "line_no bigint", *(f"{c} string" for c in PHOTO_FIELDS)]))
    return rows.drop(EPOCH)


# --- folding stored batch counts ----------------------------------------------------------


def start_tag_count_totals(batches: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running totals of stored batch counts; each ``(batch_id, country, tag)`` is applied once.

    The applied batch keys are kept in the state store, so a re-delivered
    batch, however late, changes nothing.
    """
    once = batches.dropDuplicates(["batch_id", "country", "tag"])
    totals = once.groupBy("country", "tag").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("batches")
    )
    return start_batches(totals, "update", checkpoint, _count_sink(table), available_now, "tag_count_totals")


__all__ = [
    "BATCH_SCHEMA",
    "PHOTO_SCHEMA",
    "TEXT_LINE_SCHEMA",
    "parquet_stream",
    "run",
    "start_country_tag_counts",
    "current_counts",
    "start_top_tags",
    "current_ranking",
    "start_word_count",
    "current_word_counts",
    "current_missing_lines",
    "start_monthly_tag_counts",
    "start_photo_dedup",
    "start_latest_photo_state",
    "current_records",
    "compact_records",
    "start_photo_lines_ingest",
    "current_ingested",
    "start_tag_count_totals",
]
