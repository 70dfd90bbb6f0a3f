"""Whole jobs: input files to written reports.

``country_tags_job`` reads tab-separated photo dump files, quarantines lines
and records it cannot use, counts tags per country, stores the counts, ranks
them and writes a tab-separated report.  ``word_count_job`` reads text files
and writes every word with its count, and reports the number of blank lines
as a metric of the same scan.

Every writer uses Spark's default save mode, so a job refuses to overwrite an
existing output folder.  Results are planned as one DAG per stage; the only
materialisation is the stored counts, which also let the ranking stage be
restarted without recounting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.geo import parse_degrees
from tagatlas.functions.strings import form_decode, split_dropping_trailing
from tagatlas.operators.common import with_computed_once
from tagatlas.session import checkpoint_root, delete_work_folder, work_folder
from tagatlas.operators import geo, ingest, ranking, records, tags, text
from tagatlas.sources.files import had_mark, raw_lines, read_joined_documents, read_numbered_lines
from tagatlas.sources.reports import load_counts, refuse_existing, save_counts, write_tsv
from tagatlas.sources.tables import BATCH_SCHEMA, PHOTO_FIELDS

SELECTIONS = ("top", "first", "first_counted")


def dump_records(spark: SparkSession, src: str, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Records and quarantined lines of the dump files under ``src``."""
    lines = read_numbered_lines(spark, src)
    return ingest.parse_photo_lines(lines, on_error=on_error), ingest.quarantine_lines(lines)


def split_dump_files(spark: SparkSession, src: str, staged: str) -> tuple[DataFrame, DataFrame]:
    """Usable and unusable lines of the dump files under ``src``, read and split once and stored at ``staged``.

    The first have ``path, line_no, fields``, the others ``path, line_no,
    reason, line``.
    """
    bad = F.col("reason").isNotNull()
    lines = ingest.classify_lines(read_numbered_lines(spark, src)).select(
        (~bad).alias("usable"), "path", "line_no", "reason", F.when(bad, F.col("line")).alias("line"), F.when(~bad, F.col("_fields")).alias("fields")
    )
    lines.write.partitionBy("usable").parquet(staged)
    lines = spark.read.schema(lines.schema).parquet(staged)
    return lines.where("usable").select("path", "line_no", "fields"), lines.where("not usable").select("path", "line_no", "reason", "line")


@dataclass
class IngestResult:
    """Tables written by ``ingest_job``."""

    records: DataFrame
    quarantine: DataFrame | None


def ingest_job(spark: SparkSession, src: str, records_path: str, quarantine_path: str | None = None,
               on_error: str = "quarantine") -> IngestResult:
    """Dump files under ``src`` to a Parquet table of 23-field records (with path and line number).

    Unusable lines go to a quarantine table ``path, line_no, reason, line``
    at ``quarantine_path``; with ``on_error='fail'`` the job stops at the
    first one instead.  The input is read once.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    refuse_existing(spark, records_path, quarantine_path)
    if not quarantine_path or on_error == "fail":
        ingest.parse_photo_lines(read_numbered_lines(spark, src), on_error=on_error).write.parquet(records_path)
        return IngestResult(spark.read.parquet(records_path), None)
    staged = work_folder(spark, "ingest_job")
    usable, unusable = split_dump_files(spark, src, staged)
    usable.select("path", "line_no", *[F.get("fields", i).alias(c) for i, c in enumerate(PHOTO_FIELDS)]).write.parquet(records_path)
    unusable.write.parquet(quarantine_path)
    delete_work_folder(spark, staged)
    return IngestResult(spark.read.parquet(records_path), spark.read.parquet(quarantine_path))


def located_record_tags(records: DataFrame, boxes: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Tag occurrences of usable records, and the located records whose tags cannot be decoded.

    The second frame has ``path, line_no, reason, line`` like the line
    quarantine, with reason ``bad_escape`` and the raw tag field as ``line``.
    With ``on_error='fail'`` the job raises at the first such record.
    """
    base = records.select("path", "line_no", "photo_id", "latitude", "longitude", "user_tags")
    placed = geo.filter_located(geo.locate_country(geo.geotagged(base, on_error=geo_policy(on_error)), boxes))
    bad = placed.where(form_decode(F.col("user_tags")).isNull()).select(
        "path", "line_no", F.lit("bad_escape").alias("reason"), F.col("user_tags").alias("line")
    )
    occurrences = tags.explode_tags(placed, on_error=geo_policy(on_error)).select("photo_id", "country", "tag")
    return occurrences, bad


def counts_and_quarantine(lines: DataFrame, boxes: DataFrame) -> DataFrame:
    """Tag counts and the quarantine of dump lines, from a single pass over the lines.

    Each line yields either its located tag occurrences or one quarantine
    row (``short``, ``bad_coordinate`` or, for a located record whose tag
    field cannot be decoded, ``bad_escape``).  One aggregation keyed by the
    row ``kind`` then gives ``kind='count'`` rows ``(country, tag, n)`` and
    ``kind='quarantine'`` rows ``(path, line_no, reason, line)``.
    """
    classified = ingest.classify_lines(lines)

    def field(i: int):
        return F.get(F.col("_fields"), i)

    def filled(c):
        return c.isNotNull() & (c != "")

    usable = F.col("reason").isNull() & filled(field(8)) & filled(field(10)) & filled(field(11))
    points = classified.select(
        "path",
        "line_no",
        "line",
        "reason",
        field(8).alias("_tags"),
        F.when(usable, parse_degrees(field(11))).alias("_lat"),
        F.when(usable, parse_degrees(field(10))).alias("_lon"),
    )
    placed = geo.locate_country(points, boxes, lat="_lat", lon="_lon")
    decoded = with_computed_once(placed, "_decoded", F.when(F.col("country").isNotNull(), form_decode(F.col("_tags"))))
    q_reason = F.coalesce(
        F.col("reason"), F.when(F.col("country").isNotNull() & F.col("_decoded").isNull(), F.lit("bad_escape"))
    )
    q_line = F.when(F.col("reason").isNotNull(), F.col("line")).otherwise(F.col("_tags"))
    tag_list = F.when(q_reason.isNull() & F.col("country").isNotNull(), split_dropping_trailing(F.col("_decoded"), ","))
    rows = decoded.select(
        q_reason.alias("_reason"),
        q_line.alias("_line"),
        "path",
        "line_no",
        "country",
        F.explode_outer(F.coalesce(tag_list, F.array().cast("array<string>"))).alias("tag"),
    ).where(F.col("_reason").isNotNull() | F.col("tag").isNotNull())
    counted = F.col("_reason").isNull()
    keyed = rows.select(
        F.when(counted, F.lit("count")).otherwise(F.lit("quarantine")).alias("kind"),
        F.when(counted, F.col("country")).alias("country"),
        F.when(counted, F.col("tag")).alias("tag"),
        F.when(~counted, F.col("path")).alias("path"),
        F.when(~counted, F.col("line_no")).alias("line_no"),
        F.col("_reason").alias("reason"),
        F.when(~counted, F.col("_line")).alias("line"),
    )
    return keyed.groupBy("kind", "country", "tag", "path", "line_no", "reason", "line").agg(F.count(F.lit(1)).alias("n"))


def geo_policy(on_error: str) -> str:
    """The record-level policy that matches a job's ``on_error``."""
    return "fail" if on_error == "fail" else "drop"


@dataclass
class TagJobResult:
    """What ``country_tags_job`` produced: the selected rows and the quarantine."""

    selected: DataFrame
    quarantine: DataFrame


def country_tags_job(
    spark: SparkSession,
    src: str,
    dst: str,
    boxes: DataFrame,
    k: int = 5,
    selection: str = "top",
    counts_path: str | None = None,
    quarantine_path: str | None = None,
    on_error: str = "quarantine",
) -> TagJobResult:
    """Dump files under ``src`` to a per-country tag report at ``dst``.

    ``selection``:

    * ``top``: the ``k`` most used tags per country, lines
      ``country<TAB>tag<TAB>n`` in the order country, n descending, tag;
    * ``first``: the ``k`` byte-wise smallest distinct tags, lines
      ``country<TAB>tag``, country ascending, tag descending;
    * ``first_counted``: the same tags with their full counts, lines
      ``country<TAB>tag<TAB>n``.

    With ``counts_path``, the ``(country, tag, n)`` counts are stored there
    and the ranking reads them back; without it, the selected rows may read a
    table in the checkpoint folder.  With ``quarantine_path``, unusable
    lines and undecodable located records are written there as Parquet.
    ``on_error='fail'`` stops the job at the first unusable line or
    undecodable located record instead.
    """
    ranking.check_k(k)
    if selection not in SELECTIONS:
        raise ValueError(f"selection must be one of {SELECTIONS}")
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    refuse_existing(spark, dst, counts_path, quarantine_path)
    staged = None
    if quarantine_path and on_error != "fail":
        # One scan of the input gives both outputs; the small combined result
        # is staged once and split.
        staged = work_folder(spark, "country_tags_job")
        both = counts_and_quarantine(read_numbered_lines(spark, src), boxes)
        both.write.partitionBy("kind").parquet(staged)
        # Either kind may be missing from the input, so the schema is given and the folder's root is read.
        both = spark.read.schema(both.schema).parquet(staged)
        quarantine = both.where("kind = 'quarantine'").select("path", "line_no", "reason", "line")
        quarantine.write.parquet(quarantine_path)
        quarantine = spark.read.parquet(quarantine_path)
        counts = both.where("kind = 'count'").select("country", "tag", "n")
    else:
        records, bad_lines = dump_records(spark, src, on_error)
        occurrences, bad_records = located_record_tags(records, boxes, on_error)
        quarantine = bad_lines.unionByName(bad_records)
        if quarantine_path:
            quarantine.write.parquet(quarantine_path)
        counts = tags.count_tags(occurrences)
    if counts_path:
        save_counts(counts, counts_path)
        counts = load_counts(spark, counts_path)
        if staged:
            delete_work_folder(spark, staged)
    if selection == "top":
        selected = ranking.top_tags(counts, k).select("country", "tag", "n", "tag_rank")
        write_tsv(selected, dst, ["country", "tag", "n"], ranking.frequency_order())
    elif selection == "first":
        selected = ranking.first_tags(counts.select("country", "tag"), k)
        write_tsv(selected, dst, ["country", "tag"], [F.col("country").asc(), F.col("tag").desc()])
    else:
        selected = ranking.first_tags_counted(counts, k)
        write_tsv(selected, dst, ["country", "tag", "n"], [F.col("country").asc(), F.col("tag").desc()])
    return TagJobResult(selected, quarantine)


def read_count_batches(spark: SparkSession, path: str) -> DataFrame:
    """Stored per-batch counts read with their fixed schema."""
    return spark.read.schema(BATCH_SCHEMA).parquet(path)


def rank_stored_counts_job(spark: SparkSession, src: str, dst: str, k: int = 5) -> DataFrame:
    """Restart the ranking stage from stored per-batch counts under ``src``.

    Re-delivered batches count once.  Writes the report like
    ``country_tags_job`` and returns the ranked rows.
    """
    ranking.check_k(k)
    refuse_existing(spark, dst)
    merged = tags.merge_count_batches(read_count_batches(spark, src)).select("country", "tag", "n")
    ranked = ranking.top_tags(merged, k).select("country", "tag", "n", "tag_rank")
    write_tsv(ranked, dst, ["country", "tag", "n"], ranking.frequency_order())
    return ranked


def merge_batches_job(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Merge stored per-batch counts under ``src`` into a totals table at ``dst`` (Parquet)."""
    refuse_existing(spark, dst)
    merged = tags.merge_count_batches(read_count_batches(spark, src))
    merged.write.parquet(dst)
    return spark.read.parquet(dst)


def merge_latest_job(spark: SparkSession, incoming: DataFrame, current_path: str | None, dst: str,
                     key: str = "photo_id", version: str = "fetched_at") -> DataFrame:
    """Upsert ``incoming`` records into the current-records table at ``current_path``; write it to ``dst``.

    One row per ``key``; an incoming record replaces the stored one only
    when its ``version`` is greater.  The new table is written to the new
    folder ``dst`` (the current one is left as it is) and returned.
    """
    refuse_existing(spark, dst)
    current = spark.read.parquet(current_path) if current_path else None
    records.upsert_latest(current, incoming, key, version).write.parquet(dst)
    return spark.read.parquet(dst)


def word_index_job(spark: SparkSession, src: str, dst: str, joined: bool = False) -> DataFrame:
    """Text files under ``src`` to an index at ``dst``: ``word, path, n, lines``, sorted by word and path.

    ``lines`` has the numbers of the lines that hold the word, ascending.  A
    word's rows are dealt by document, and repeats within a line are counted
    before that, so a common word is not gathered in one task.  With
    ``joined``, files hold many documents, as ``read_joined_documents`` tells.
    """
    refuse_existing(spark, dst)
    lines = read_joined_documents(spark, src) if joined else read_numbered_lines(spark, src)
    words = text.words(lines, keep=["path", "line_no"]).where("word != ''")
    by_line = words.groupBy("word", "path", "line_no").agg(F.count(F.lit(1)).alias("n"))
    index = by_line.groupBy("word", "path").agg(F.sum("n").alias("n"), F.array_sort(F.collect_list("line_no")).alias("lines"))
    index.orderBy("word", "path").write.parquet(dst)
    return spark.read.parquet(dst)


@dataclass
class WordCountResult:
    """The word counts and the blank-line metric of one ``word_count_job`` run."""

    counts: DataFrame
    missing_lines: int


def _counted_text(lines: DataFrame) -> DataFrame:
    """Words and files of ``raw_lines`` in one aggregation.

    Rows with a ``word`` have its count ``n``.  The others tell about a
    ``file``: its lines that begin with ``piece`` (only of its first split),
    their bytes and the id of the first one.
    """
    line = F.make_valid_utf8("line")
    pieces = split_dropping_trailing(line, " ")
    opening = F.when(F.col("block") == 0, F.substring_index(line, " ", 1)).otherwise(F.lit(""))
    # What is said of a line is worked out before it is taken apart, or each of its words would repeat that.
    whole = lines.select(
        "file", "size", "id", (F.octet_length("line") + 1).alias("bytes"), text.is_blank(line).alias("blank"), (F.size(pieces) == 0).alias("spaces"),
        (F.col("block") == 0).alias("begins"), F.size(pieces).alias("words"), F.concat(pieces, F.array(opening)).alias("pieces"),
    )
    # Each line's own row follows those of its words.
    rows = whole.select(*[c for c in whole.columns if c != "pieces"], F.posexplode("pieces").alias("pos", "piece"))
    own = F.col("pos") == F.col("words")
    keys = [F.when(~own, text.clean_token(F.col("piece"))).alias("word")] + [F.when(own, F.col(c)).alias(c) for c in ("file", "piece", "spaces", "blank", "begins")]
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(own, F.col("bytes"))).alias("bytes"),
        F.min(F.when(own & F.col("begins"), F.col("id"))).alias("first"), F.max("size").alias("size"),
    )


def word_count_job(spark: SparkSession, src: str, dst: str) -> WordCountResult:
    """Text files under ``src`` to ``word<TAB>n`` lines at ``dst``, sorted by word.

    The number of zero-length lines comes from the same, only scan of the
    text.  A leading byte-order mark is part of a file's first word.  The
    reader drops it, so the first word of each file that had one is counted
    anew with it.
    """
    refuse_existing(spark, dst)
    checkpoint_root(spark)
    counted = _counted_text(raw_lines(spark, [src])).checkpoint()
    files = counted.where("file is not null").groupBy("file").agg(
        F.max("size").alias("size"), F.sum("bytes").alias("bytes"), F.min(F.when(F.col("begins"), F.struct("first", "piece", "spaces", "blank"))).alias("line")
    )
    marked = files.where(had_mark(F.col("file"), F.col("size"), F.col("bytes"))).select("line.*")
    with_mark = text.clean_token(F.concat(F.lit("\ufeff"), F.col("piece")))
    # A line of spaces has no words, but a mark before them is one.
    taken = F.when(~F.col("spaces"), F.struct(text.clean_token(F.col("piece")).alias("word"), F.lit(-1).cast("long").alias("n")))
    changes = marked.select(F.explode(F.array(F.struct(with_mark.alias("word"), F.lit(1).cast("long").alias("n")), taken)).alias("c")).where("c is not null").select("c.*")
    counts = counted.where("word is not null").select("word", "n").unionByName(changes).groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")
    write_tsv(counts, dst, ["word", "n"], [F.col("word").asc()])
    blank = counted.where("blank").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return WordCountResult(counts, int(blank) - marked.where("blank").count())


# A report line split at its last tab into the text before and a decimal count.
LAST_COUNT_PATTERN = r"(?s)^(.*)\t([0-9]+)\z"


def number_across_files(lines: DataFrame) -> DataFrame:
    """Add ``line_pos``: the 1-based position of each line when the files are read in name order.

    Per-file line counts (one row per file) are summed into offsets, which
    are broadcast back to the lines; no task sees more than its own files.
    """
    from pyspark.sql import Window

    per_file = lines.groupBy("path").agg(F.max("line_no").alias("_n"))
    offsets = per_file.select(
        "path",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per report file: a report has at most one file per partition.
    return lines.join(F.broadcast(offsets), "path").withColumn(
        "line_pos", (F.col("_offset") + F.col("line_no")).cast("bigint")
    ).drop("_offset")


def read_report(spark: SparkSession, path: str, columns: list[str], numeric_last: bool) -> DataFrame:
    """Parse a written tab-separated report back into ``line_pos`` and ``columns``.

    With ``numeric_last`` the final field is a count and is split off at the
    last tab; the first field ends at the first tab, so a middle field may
    hold tabs itself.
    """
    lines = number_across_files(read_numbered_lines(spark, path, glob="part-*"))
    line = F.col("line")
    first = F.substring_index(line, "\t", 1)
    after_first = F.expr("substring(line, instr(line, '\\t') + 1)")
    if not numeric_last:
        if len(columns) == 1:
            return lines.select("line_pos", line.alias(columns[0]))
        return lines.select("line_pos", first.alias(columns[0]), after_first.alias(columns[1]))
    # DOTALL and \z: a field may hold carriage returns or other line breaks.
    head = F.regexp_extract(line, LAST_COUNT_PATTERN, 1)
    n = F.regexp_extract(line, LAST_COUNT_PATTERN, 2).cast("bigint")
    if len(columns) == 2:
        return lines.select("line_pos", head.alias(columns[0]), n.alias(columns[1]))
    middle = F.substring(head, F.instr(line, "\t") + 1, 1 << 30)
    return lines.select("line_pos", first.alias(columns[0]), middle.alias(columns[1]), n.alias(columns[2]))
