"""Streaming jobs: split input, restarts from the checkpoint and replayed micro-batches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tagatlas.operators import ranking, records, tags, text
from tagatlas.sources.tables import PHOTO_COLUMNS, PHOTO_SCHEMA, read_table
from tagatlas.streaming import jobs as sj
from tagatlas.streaming import photo_counts
from tagatlas.streaming.epoch_table import read_epochs, write_epoch
from tests.oracle import spark_rows


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in ``folder`` (rows in their stored order, a share per file)."""
    numbered = df.withColumn("_i", F.monotonically_increasing_id())
    numbered.repartitionByRange(parts, "_i").drop("_i").write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _same(a, b):
    assert spark_rows(a, a.columns) == spark_rows(b.select(*a.columns), a.columns)


def _stage(tmp_path, name, src, files, upto):
    """Move the first ``upto`` files of ``src`` into the landing folder (a new file appears atomically)."""
    landing = tmp_path / name
    landing.mkdir(exist_ok=True)
    for f in files[:upto]:
        target = landing / f
        if not target.exists():
            os.link(os.path.join(src, f), target)
    return str(landing)


def test_counts_survive_a_restart(spark, sf001, tmp_path):
    photos = read_table(spark, sf001, "photos")
    boxes = read_table(spark, sf001, "country_boxes")
    src = str(tmp_path / "src")
    files = _split(photos, src, 4)
    table, ck = str(tmp_path / "counts"), str(tmp_path / "ck")
    landing = _stage(tmp_path, "landing", src, files, 2)
    sj.run(sj.start_country_tag_counts(sj.parquet_stream(spark, landing, PHOTO_SCHEMA, 1), boxes, table, ck))
    _stage(tmp_path, "landing", src, files, 4)
    sj.run(sj.start_country_tag_counts(sj.parquet_stream(spark, landing, PHOTO_SCHEMA, 1), boxes, table, ck))
    got = sj.current_counts(spark, table, ["country", "tag"], ["n"])
    want = tags.count_tags(tags.located_tags(photos, boxes))
    _same(got, want)
    assert read_epochs(spark, table).select("epoch").distinct().count() == 4


def test_compaction_keeps_the_view(spark, tmp_path):
    from tagatlas.streaming.epoch_table import compact

    table = str(tmp_path / "t")
    schema = "country string, tag string, n bigint"
    write_epoch(spark.createDataFrame([("FR", "zoo", 1), ("FR", "art", 2)], schema), table, 0)
    write_epoch(spark.createDataFrame([("FR", "zoo", 5)], schema), table, 1)
    assert compact(spark, table, ["country", "tag"], ["n"]) == 1
    assert compact(spark, table, ["country", "tag"], ["n"]) is None
    write_epoch(spark.createDataFrame([("FR", "art", 7), ("BE", "frites", 1)], schema), table, 2)
    got = sorted(tuple(r) for r in sj.current_counts(spark, table, ["country", "tag"], ["n"]).collect())
    assert got == [("BE", "frites", 1), ("FR", "art", 7), ("FR", "zoo", 5)]


def test_top_tags_after_every_micro_batch(spark, sf001, tmp_path):
    photos = read_table(spark, sf001, "photos")
    boxes = read_table(spark, sf001, "country_boxes")
    src = str(tmp_path / "src")
    _split(photos, src, 3)
    q = sj.start_top_tags(
        sj.parquet_stream(spark, src, PHOTO_SCHEMA, 1), boxes, str(tmp_path / "c"), str(tmp_path / "r"), str(tmp_path / "ck")
    )
    sj.run(q)
    want = ranking.top_tags(tags.count_tags(tags.located_tags(photos, boxes)), 5).select("country", "tag", "n", "tag_rank")
    _same(sj.current_ranking(spark, str(tmp_path / "r")), want)


def test_word_count_and_blank_lines(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "text_lines")
    src = str(tmp_path / "src")
    _split(lines, src, 3)
    table = str(tmp_path / "wc")
    sj.run(sj.start_word_count(sj.parquet_stream(spark, src, sj.TEXT_LINE_SCHEMA, 1), table, str(tmp_path / "ck")))
    _same(sj.current_word_counts(spark, table), text.word_count(lines))
    assert sj.current_missing_lines(spark, table) == text.blank_line_count(lines).first()[0]


def test_dedup_and_latest_state_do_not_depend_on_order(spark, sf001, tmp_path):
    photos = read_table(spark, sf001, "photos").select(*PHOTO_COLUMNS)
    shuffled = photos.orderBy(F.rand(7))
    src = str(tmp_path / "src")
    _split(shuffled, src, 4)
    sj.run(sj.start_photo_dedup(sj.parquet_stream(spark, src, PHOTO_SCHEMA, 1), str(tmp_path / "d"), str(tmp_path / "ck1")))
    _same(spark.read.parquet(str(tmp_path / "d")), photos.distinct())
    sj.run(sj.start_latest_photo_state(sj.parquet_stream(spark, src, PHOTO_SCHEMA, 1), str(tmp_path / "s"), str(tmp_path / "ck2")))
    _same(sj.current_records(spark, str(tmp_path / "s")), records.upsert_latest(None, photos))
    assert sj.compact_records(spark, str(tmp_path / "s")) == 3
    _same(sj.current_records(spark, str(tmp_path / "s")), records.upsert_latest(None, photos))


def test_replayed_micro_batch_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    first = spark.createDataFrame([("FR", "zoo", 3)], "country string, tag string, n bigint")
    assert write_epoch(first, table, 0)
    replay = spark.createDataFrame([("FR", "zoo", 99)], "country string, tag string, n bigint")
    assert not write_epoch(replay, table, 0)
    assert [r["n"] for r in read_epochs(spark, table).collect()] == [3]


def test_totals_ignore_redelivered_batches(spark, sf001, tmp_path):
    batches = read_table(spark, sf001, "tag_count_batches")
    src = str(tmp_path / "src")
    _split(batches.unionByName(batches.where(F.col("batch_id") % 2 == 0)), src, 3)
    table = str(tmp_path / "totals")
    sj.run(sj.start_tag_count_totals(sj.parquet_stream(spark, src, sj.BATCH_SCHEMA, 1), table, str(tmp_path / "ck")))
    _same(sj.current_counts(spark, table, ["country", "tag"], ["n", "batches"]), tags.merge_count_batches(batches))


def test_late_rows_update_old_months(spark, tmp_path):
    boxes = spark.createDataFrame(
        [(0, "AA", 0.0, 0.0, 10.0, 10.0, 5.0, 5.0)],
        "country_id int, country string, min_lon double, min_lat double, max_lon double, max_lat double, "
        "centre_lon double, centre_lat double",
    )
    cols = PHOTO_COLUMNS

    def rec(pid, uploaded, tag):
        # An invented record: only the fields the monthly counts read are set.
        values = {c: "" for c in cols}
        values.update(photo_id=pid, user_nsid="u", latitude="1.0", longitude="1.0", user_tags=tag, date_uploaded=uploaded)
        values["fetched_at"] = None
        return tuple(values[c] for c in cols)

    src = tmp_path / "src"
    early = spark.createDataFrame([rec("1", "1104589460", "a"), rec("2", "1107267860", "a")], PHOTO_SCHEMA)
    late = spark.createDataFrame([rec("3", "1104589461", "a"), rec("4", "x", "a")], PHOTO_SCHEMA)
    early.coalesce(1).write.parquet(str(src / "b1"))
    table, ck = str(tmp_path / "m"), str(tmp_path / "ck")
    reader = spark.readStream.schema(PHOTO_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1)
    sj.run(sj.start_monthly_tag_counts(reader.parquet(str(src)), boxes, table, ck))
    late.coalesce(1).write.parquet(str(src / "b2"))
    sj.run(sj.start_monthly_tag_counts(reader.parquet(str(src)), boxes, table, ck))
    got = sorted((str(r["month"]), r["n"]) for r in sj.current_counts(spark, table, ["country", "month", "tag"], ["n"]).collect())
    assert got == [("2005-01-01", 2), ("2005-02-01", 1)]


def test_ingest_picks_up_each_landed_file_once(spark, tmp_path):
    from tagatlas.operators import ingest
    from tagatlas.sources.files import read_numbered_lines
    from tests.test_jobs import _line, _write

    # Invented dump files landing in two steps; one line is too short.
    staging = tmp_path / "staging"
    _write(str(staging / "a.tsv"), [_line("1", "paris", "zoo"), _line("2", "lille", "frites")])
    _write(str(staging / "b.tsv"), ["1\t2", _line("3", "brussels", "gaufre")])
    _write(str(staging / "c.tsv"), [_line("4", "paris", "art")] * 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    tables = {name: str(tmp_path / name) for name in ("records", "quarantine", "ck")}

    def run_once():
        sj.run(sj.start_photo_lines_ingest(
            spark, str(landing), tables["records"], tables["quarantine"], tables["ck"], max_files=1))

    for name in ("a.tsv", "b.tsv"):
        os.link(staging / name, landing / name)
    run_once()
    os.link(staging / "c.tsv", landing / "c.tsv")
    run_once()
    want = ingest.parse_photo_lines(read_numbered_lines(spark, str(staging)))
    _same(sj.current_ingested(spark, tables["records"]), want)
    bad = sj.current_ingested(spark, tables["quarantine"]).collect()
    assert [(r["path"], r["line_no"], r["reason"]) for r in bad] == [("b.tsv", 1, "short")]


def test_tables_stored_as_part_files(spark, sf0001, tmp_path):
    from tagatlas.plans import record_queries, stream_queries, tag_queries

    for table in ("photos", "country_boxes"):
        read_table(spark, sf0001, table).repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    folder = str(tmp_path)
    _same(stream_queries.streaming_photo_dedup(spark, folder), record_queries.distinct_photo_records(spark, folder))
    _same(stream_queries.streaming_country_tag_counts(spark, folder), tag_queries.tag_counts(spark, folder))


def test_photos_count_once_with_their_latest_version(spark, sf001, tmp_path):
    """Harvests in random order and several deliveries, with a stop, a compaction and a repeated micro-batch in between."""
    photos, boxes = read_table(spark, sf001, "photos"), read_table(spark, sf001, "country_boxes")
    src, versions, counts, ck = (str(tmp_path / n) for n in ("src", "versions", "counts", "ck"))
    files = _split(photos.unionByName(photos.limit(300)).orderBy(F.xxhash64("photo_id", "fetched_at")), src, 4)
    _same(photo_counts.current_tag_counts(spark, counts), spark.createDataFrame([], photo_counts.COUNT_SCHEMA))
    for upto in (2, 3, 4):
        landing = _stage(tmp_path, "landing", src, files, upto)
        sj.run(photo_counts.start_current_tag_counts(sj.parquet_stream(spark, landing, PHOTO_SCHEMA, 1), boxes, versions, counts, ck))
        seen = spark.read.schema(PHOTO_SCHEMA).parquet(landing)
        current = tags.located_tags(records.latest_versions(seen), boxes).groupBy("country", "tag")
        _same(photo_counts.current_tag_counts(spark, counts), current.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("photo_id").alias("photos")))
        if upto == 3:
            photo_counts.compact_current_tag_counts(spark, versions, counts)
    # The last commit is lost, as when a stream dies before it: its micro-batch comes again.
    before = spark_rows(photo_counts.current_tag_counts(spark, counts), ["country", "tag", "n", "photos"])
    for name in ("3", ".3.crc"):
        (tmp_path / "ck" / "commits" / name).unlink(missing_ok=True)
    sj.run(photo_counts.start_current_tag_counts(sj.parquet_stream(spark, landing, PHOTO_SCHEMA, 1), boxes, versions, counts, ck))
    assert spark_rows(photo_counts.current_tag_counts(spark, counts), ["country", "tag", "n", "photos"]) == before


def test_nothing_published_yet(spark, tmp_path):
    table = str(tmp_path / "none")
    assert sj.current_counts(spark, table, ["country", "month", "tag"], ["n"]).schema.simpleString() == "struct<country:string,month:date,tag:string,n:bigint>"
    assert sj.current_records(spark, table).columns == PHOTO_COLUMNS
    for found in (sj.current_ranking(spark, table), sj.current_word_counts(spark, table), sj.current_ingested(spark, table), sj.current_records(spark, table)):
        assert found.count() == 0
    assert sj.current_missing_lines(spark, table) == 0
