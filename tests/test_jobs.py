"""File-to-file jobs on small invented dump and text files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tagatlas.operators.text import word_count
from tagatlas.plans import jobs
from tagatlas.sources.files import raw_lines, read_numbered_lines
from tagatlas.sources.tables import PHOTO_FIELDS
from tests.test_geo import BOX_SCHEMA
from tests.test_tags import BOXES, PLACES


def _line(pid, place, tag_field, marker="0"):
    fields = {f: "" for f in PHOTO_FIELDS}
    lat, lon = PLACES[place]
    fields.update(photo_id=pid, user_nsid=f"{pid}@N01", latitude=str(lat), longitude=str(lon), user_tags=tag_field,
                  media_marker=marker)
    return "\t".join(fields[f] for f in PHOTO_FIELDS)


def _write(path, lines, end="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(end.join(lines) + end)


def _read_lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8", newline="") as f:
                out.extend(f.read().split("\n")[:-1])
    return out


@pytest.fixture()
def dump(tmp_path):
    # Invented dump files: good records plus a blank line, a short line and a bad coordinate.
    src = tmp_path / "in"
    good = [
        _line("1", "paris", "paris,tour+eiffel,zoo"),
        _line("2", "paris", "paris,zoo,caf%C3%A9"),
        _line("3", "compiegne", "zoo,zoo,art"),
        _line("4", "brussels", "bi%C3%A8re,frites") + " , ",
        _line("5", "lille", "frites%2Cmoules"),
        _line("6", "brussels", "frites,,gaufre,,"),
        _line("7", "new_york", "nyc"),
        _line("12", "paris", "100%"),
    ]
    bad_coordinate = _line("9", "paris", "x").replace("48.86", "abc")
    _write(str(src / "a" / "one.tsv"), good[:4] + [""])
    _write(str(src / "b" / "two.tsv"), good[4:] + ["1\t2\t3", bad_coordinate], end="\n")
    return str(src)


def test_country_tags_job_writes_ordered_report(spark, tmp_path, dump):
    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    dst, counts, quarantine = str(tmp_path / "out"), str(tmp_path / "counts"), str(tmp_path / "q")
    result = jobs.country_tags_job(spark, dump, dst, boxes, k=2, counts_path=counts, quarantine_path=quarantine)
    assert _read_lines(dst) == ["BE\tfrites\t3", "BE\t\t1", "CA\tnyc\t1", "FR\tzoo\t4", "FR\tparis\t2"]
    reasons = sorted((r["path"], r["line_no"], r["reason"]) for r in spark.read.parquet(quarantine).collect())
    assert reasons == [
        ("a/one.tsv", 5, "short"), ("b/two.tsv", 4, "bad_escape"), ("b/two.tsv", 5, "short"), ("b/two.tsv", 6, "bad_coordinate"),
    ]
    stored = spark.read.parquet(counts)
    assert stored.schema.simpleString() == "struct<country:string,tag:string,n:bigint>"
    assert stored.agg(F.sum("n")).first()[0] == 17
    assert result.selected.count() == 5
    with pytest.raises(FileExistsError):
        jobs.country_tags_job(spark, dump, dst, boxes, k=2)


def test_alphabetical_selections(spark, tmp_path, dump):
    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    jobs.country_tags_job(spark, dump, str(tmp_path / "first"), boxes, k=2, selection="first")
    assert _read_lines(str(tmp_path / "first")) == ["BE\tbière", "BE\t", "CA\tnyc", "FR\tcafé", "FR\tart"]
    jobs.country_tags_job(spark, dump, str(tmp_path / "counted"), boxes, k=2, selection="first_counted")
    assert _read_lines(str(tmp_path / "counted")) == ["BE\tbière\t1", "BE\t\t1", "CA\tnyc\t1", "FR\tcafé\t1", "FR\tart\t1"]


def test_fail_mode_stops_the_job(spark, tmp_path, dump):
    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    with pytest.raises(Exception):
        jobs.country_tags_job(spark, dump, str(tmp_path / "y"), boxes, k=2, on_error="fail")
    clean = tmp_path / "clean"
    _write(str(clean / "c.tsv"), [_line("1", "paris", "paris"), _line("2", "paris", "100%")])
    with pytest.raises(Exception, match="malformed tag escape"):
        jobs.country_tags_job(spark, str(clean), str(tmp_path / "z"), boxes, k=2, on_error="fail")


def test_k_must_be_positive(spark, tmp_path, dump):
    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    with pytest.raises(ValueError):
        jobs.country_tags_job(spark, dump, str(tmp_path / "x"), boxes, k=0)


def test_ingest_can_fail_instead_of_quarantining(spark, dump):
    from tagatlas.operators import ingest

    lines = read_numbered_lines(spark, dump)
    with pytest.raises(Exception):
        ingest.parse_photo_lines(lines, on_error="fail").collect()
    assert ingest.parse_photo_lines(lines).count() == 8


def test_numbered_lines_keep_bom_and_carriage_returns(spark, tmp_path):
    path = tmp_path / "t" / "doc.txt"
    os.makedirs(path.parent)
    path.write_bytes("﻿first\r\n\nthird".encode("utf-8"))
    rows = [(r["path"], r["line_no"], r["line"]) for r in read_numbered_lines(spark, str(tmp_path / "t")).orderBy("line_no").collect()]
    assert rows == [("doc.txt", 1, "﻿first\r"), ("doc.txt", 2, ""), ("doc.txt", 3, "third")]


def test_word_count_of_marked_files(spark, tmp_path):
    """A mark belongs to the first word of its file, whatever the first line is like."""
    mark = "\ufeff"
    texts = [
        mark + "sea sun\nsea", "sea sun\n\n", mark + "\nsun", mark + "   \n   \n", mark + " sea\n\n", mark + ", sun", "\n", mark + "sea", "", mark + "\n",
        "".join(f"w{i % 50} line\n" for i in range(3000)), mark + "".join(f"w{i % 50}  line\n" for i in range(3000)), mark + "caf\xe9, b",
    ]
    src = tmp_path / "in"
    src.mkdir()
    for i, text in enumerate(texts):
        (src / f"{i}.txt").write_bytes(text.encode())
    lines = [line for text in texts for line in text.removesuffix("\n").split("\n") if text]
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    expected = {r["word"]: r["n"] for r in word_count(frame).collect()}
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        result = jobs.word_count_job(spark, str(src), str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert {r["word"]: r["n"] for r in result.counts.collect()} == expected
    assert result.missing_lines == lines.count("")


def test_word_count_job(spark, tmp_path):
    src = tmp_path / "text"
    _write(str(src / "a.txt"), ["Über den", "Dächern", "", ""])
    _write(str(src / "b.txt"), ["sie singt", "heute über den Dächern", "", "aber nicht so laut Dächern", "a\tb , x"])
    dst = str(tmp_path / "wc")
    result = jobs.word_count_job(spark, str(src), dst)
    lines = _read_lines(dst)
    words = [line.rsplit("\t", 1)[0] for line in lines]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert lines[0] == "\t4"  # three blank lines and one lone comma
    assert "a\tb\t1" in lines and "Dächern\t3" in lines
    assert result.missing_lines == 3
    with pytest.raises(FileExistsError):
        jobs.word_count_job(spark, str(src), dst)


def test_rank_stored_counts_job(spark, tmp_path):
    rows = [(1, "FR", "zoo", 3), (1, "FR", "zoo", 3), (2, "FR", "paris", 2), (2, "BE", "frites", 9)]
    batches = spark.createDataFrame(rows, "batch_id bigint, country string, tag string, n bigint").withColumn(
        "written_at", F.current_timestamp()
    )
    src = str(tmp_path / "batches")
    batches.write.parquet(src)
    ranked = jobs.rank_stored_counts_job(spark, src, str(tmp_path / "report"), k=5)
    assert _read_lines(str(tmp_path / "report")) == ["BE\tfrites\t9", "FR\tzoo\t3", "FR\tparis\t2"]
    assert ranked.count() == 3
    merged = jobs.merge_batches_job(spark, src, str(tmp_path / "totals"))
    assert sorted((r["country"], r["tag"], r["n"], r["batches"]) for r in merged.collect()) == [
        ("BE", "frites", 9, 1), ("FR", "paris", 2, 1), ("FR", "zoo", 3, 1),
    ]


def test_lines_are_the_same_however_files_are_split(spark, tmp_path):
    # Invented text files: long, marked, not UTF-8, with odd names, without a last line feed, and empty.
    src = tmp_path / "big"
    long_lines = [f"line {i} " + "x" * (i % 37) + ("\r" if i % 11 == 0 else "") for i in range(5000)]
    files = {
        "a/one.txt": "\n".join(long_lines).encode() + b"\n", "two.txt": b"\nb\n\nc , \n" * 300,
        "marked.txt": "\ufeff".encode() + "\n".join(long_lines).encode(), "only mark.txt": "\ufeff".encode(),
        "my file+100%.txt": b"caf\xe9 au lait\nend", "[b] {c}.txt": "\ufeffé\n".encode(), "none.txt": b"",
    }
    want = []
    for name, data in files.items():
        (src / name).parent.mkdir(parents=True, exist_ok=True)
        (src / name).write_bytes(data)
        lines = data.decode("utf-8", "replace").split("\n") if data != "\ufeff".encode() else [""]
        want += [(name, i, line) for i, line in enumerate(lines[: -1 if lines[-1] == "" else None], start=1)]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (previous, "4096"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = sorted((r["path"], r["line_no"], r["line"]) for r in read_numbered_lines(spark, str(src)).collect())
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
        assert got == sorted(want)


def test_tag_job_leaves_no_staging_folder(spark, tmp_path):
    from tagatlas.session import checkpoint_root

    _write(str(tmp_path / "dump" / "a.tsv"), [_line("1", "paris", "zoo%0Apark,zoo"), "too short"])
    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    result = jobs.country_tags_job(
        spark, str(tmp_path / "dump"), str(tmp_path / "out"), boxes, counts_path=str(tmp_path / "counts"), quarantine_path=str(tmp_path / "bad")
    )
    assert sorted((r["country"], r["tag"], r["n"]) for r in result.selected.collect()) == [("FR", "zoo", 1), ("FR", "zoo\npark", 1)]
    root = checkpoint_root(spark).removeprefix("file:")
    assert not [name for name in os.listdir(root) if name.startswith("country_tags_job-")]



def test_merge_latest_keeps_rows_that_are_not_older(spark, tmp_path):
    import datetime

    t0 = datetime.datetime(2020, 1, 1)
    t1 = datetime.datetime(2021, 1, 1)
    schema = "photo_id string, title string, fetched_at timestamp"
    first = spark.createDataFrame([("1", "a", t1), ("2", "b", t0), ("3", "c", t0)], schema)
    table1 = jobs.merge_latest_job(spark, first, None, str(tmp_path / "v1"))
    incoming = spark.createDataFrame([("1", "older", t0), ("2", "same time", t0), ("3", "newer", t1), ("4", "new", t0)], schema)
    table2 = jobs.merge_latest_job(spark, incoming, str(tmp_path / "v1"), str(tmp_path / "v2"))
    got = sorted((r["photo_id"], r["title"]) for r in table2.collect())
    assert got == [("1", "a"), ("2", "b"), ("3", "newer"), ("4", "new")]
    again = jobs.merge_latest_job(spark, incoming, str(tmp_path / "v2"), str(tmp_path / "v3"))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in table2.collect())
    assert table1.count() == 3


def test_single_pass_equals_separate_quarantine_and_counts(spark, odd):
    from tagatlas.operators import ingest, tags
    from tagatlas.sources.tables import read_table

    lines = read_table(spark, odd, "photo_lines")
    boxes = read_table(spark, odd, "country_boxes")
    combined = jobs.counts_and_quarantine(lines, boxes)
    records = ingest.parse_photo_lines(lines)
    occurrences, bad_records = jobs.located_record_tags(records, boxes)
    want_q = ingest.quarantine_lines(lines).unionByName(bad_records)
    got_q = combined.where(F.col("kind") == "quarantine").select("path", "line_no", "reason", "line")
    assert sorted(tuple(r) for r in got_q.collect()) == sorted(tuple(r) for r in want_q.collect())
    got_c = combined.where(F.col("kind") == "count").select("country", "tag", "n")
    assert sorted(tuple(r) for r in got_c.collect()) == sorted(tuple(r) for r in tags.count_tags(occurrences).collect())


def test_report_round_trip_keeps_text_and_order(spark, tmp_path):
    from tagatlas.sources.reports import write_tsv

    # Invented words, some holding tabs, carriage returns or non-ASCII letters.
    words = [f"w{i:04d}" for i in range(1500)] + ["a\tb", "x\r", "", "émile", "Zed", "zed"]
    counts = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n bigint").repartition(7)
    dst = str(tmp_path / "report")
    # Keep the sorted output in several part files, as on a cluster.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_tsv(counts, dst, ["word", "n"], [F.col("word").asc()])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len([f for f in os.listdir(dst) if f.startswith("part-")]) > 1
    back = jobs.read_report(spark, dst, ["word", "n"], numeric_last=True).orderBy("line_pos").collect()
    assert [r["word"] for r in back] == sorted(words, key=lambda w: w.encode("utf-8"))
    assert {r["word"]: r["n"] for r in back} == {w: i + 1 for i, w in enumerate(words)}
    assert [r["line_pos"] for r in back] == list(range(1, len(words) + 1))


def test_ingest_job_writes_records_and_quarantine(spark, tmp_path, dump):
    result = jobs.ingest_job(spark, dump, str(tmp_path / "records"), str(tmp_path / "quarantine"))
    assert result.records.count() == 8
    assert sorted((r["path"], r["line_no"], r["reason"]) for r in result.quarantine.collect()) == [
        ("a/one.tsv", 5, "short"), ("b/two.tsv", 5, "short"), ("b/two.tsv", 6, "bad_coordinate"),
    ]
    assert result.records.columns[:3] == ["path", "line_no", "photo_id"]
    with pytest.raises(FileExistsError):
        jobs.ingest_job(spark, dump, str(tmp_path / "records"))
    with pytest.raises(Exception):
        jobs.ingest_job(spark, dump, str(tmp_path / "strict"), on_error="fail")


def test_command_line(spark, tmp_path, dump, capsys):
    from tagatlas import cli

    boxes = tmp_path / "boxes"
    spark.createDataFrame(BOXES, BOX_SCHEMA).write.parquet(str(boxes))
    assert cli.main(["country-tags", dump, str(tmp_path / "out"), "2", "--boxes", str(boxes)], spark=spark) == 0
    assert _read_lines(str(tmp_path / "out"))[0] == "BE\tfrites\t3"
    src = tmp_path / "text"
    _write(str(src / "a.txt"), ["a b", "", "a"])
    assert cli.main(["word-count", str(src), str(tmp_path / "wc")], spark=spark) == 0
    assert "missing_lines\t1" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["country-tags", dump, str(tmp_path / "x"), "two", "--boxes", str(boxes)], spark=spark)


@pytest.mark.parametrize(("lines", "report", "bad"), [
    (["good"], ["FR\tzoo\t1"], 0),
    (["1\t2\t3"], [], 1),
    ([], [], 0),
])
def test_country_tags_job_without_one_kind_of_line(spark, tmp_path, lines, report, bad):
    """A dump with no unusable lines, one with no usable lines, and an empty one."""
    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    path = tmp_path / "in" / "one.tsv"
    os.makedirs(path.parent)
    path.write_text("".join((_line("1", "paris", "zoo") if line == "good" else line) + "\n" for line in lines))
    result = jobs.country_tags_job(spark, str(path.parent), str(tmp_path / "out"), boxes, quarantine_path=str(tmp_path / "bad"))
    assert _read_lines(str(tmp_path / "out")) == report
    assert result.quarantine.count() == bad and result.selected.count() == len(report)


def test_file_names_with_pattern_characters(spark, tmp_path):
    from tagatlas.sources.files import read_numbered_lines_of_files

    names = ["a1.tsv", "a[1].tsv", "b{x,y}.tsv"]
    for name in names:
        _write(str(tmp_path / name), [f"line of {name}"])
    root = f"file:{tmp_path}/"
    rows = read_numbered_lines_of_files(spark, [root + name for name in names], root).collect()
    assert sorted(r["line"] for r in rows) == sorted(f"line of {name}" for name in names)


def test_word_count_splits_a_line_once_not_for_each_word(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("a b c\n")
    plan = jobs._counted_text(raw_lines(spark, [str(tmp_path / "in")]))._jdf.queryExecution().optimizedPlan().toString()
    above = plan[: plan.index("Generate ")]
    assert "split(" not in above and "makeValid" not in above
