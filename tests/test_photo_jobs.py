"""Histories, moves, catalogue, credits and word index on small made-up records."""

from __future__ import annotations

import datetime
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagatlas.operators.timelines import HISTORY_COLUMNS, country_moves, user_trips
from tagatlas.plans import jobs, photo_jobs
from tagatlas.sources.tables import BOX_SCHEMA, PHOTO_FIELDS


@pytest.fixture(scope="module")
def boxes(spark):
    rows = [(i, c, 10.0 * i, 0.0, 10.0 * i + 9, 9.0, 10.0 * i + 4, 4.0) for i, c in enumerate("ABC")]
    return spark.createDataFrame([(*r,) for r in rows], BOX_SCHEMA)


def test_moves_between_countries(spark, boxes):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        # One user has most photos; times often tie, and some months are empty.
        taken = f"20{rng.choice((10, 11, 15))}-{rng.choice((1, 2, 12)):02}-{rng.randrange(1, 4):02} 10:00:00.0"
        rows.append((f"p{i}", rng.choice("uuuuuvw"), taken, str(10 * rng.randrange(4) + 2), "5"))
    odd = ["", None, "1970-01-01 00:00:00.0", "2010-02-30 10:00:00.0", "2010-01-01", "2010-01-01 10:00:00"]
    rows += [(f"q{i}", "u", t, "2", "5") for i, t in enumerate(odd)]
    rows += [("r1", "u", rows[0][2], None, "5"), ("r2", "u", rows[0][2], "inf", "5"), ("r3", "u", rows[0][2], "NaN", "5")]
    photos = spark.createDataFrame(rows, "photo_id string, user_nsid string, date_taken string, longitude string, latitude string")
    moves, users = Counter(), {}
    for user in "uvw":
        stops = [("ABC"[int(lon) // 10]) for _, _, lon in sorted((t, p, lon) for p, u, t, lon, _ in rows[:600] if u == user and int(lon) < 30)]
        for a, b in zip(stops, stops[1:], strict=False):
            if a != b:
                moves[a, b] += 1
                users.setdefault((a, b), set()).add(user)
    assert {tuple(r) for r in country_moves(photos, boxes).collect()} == {(*k, n, len(users[k])) for k, n in moves.items()}


def test_trips(spark, boxes):
    rng = random.Random(7)
    start, rows = datetime.datetime(2012, 1, 28), []
    for user, n in (("u", 300), ("v", 20), ("w", 1)):
        at = start
        for i in range(n):
            # Gaps of exactly 72 hours belong to a trip; some trips span several months.
            at += datetime.timedelta(hours=rng.choice((0, 0, 5, 30, 71, 72, 72, 73, 800)))
            rows.append((f"{user}{i:03}", user, at, rng.randrange(3)))
    expected = []
    for user in "uvw":
        trips, last = [], None
        for photo, _, at, country in sorted((r for r in rows if r[1] == user), key=lambda r: (r[2], r[0])):
            if last is None or at - last > datetime.timedelta(hours=72):
                trips.append([at, at, 0, []])
            last, trip, code = at, trips[-1], "ABC"[country]
            trip[1], trip[2] = at, trip[2] + 1
            trip[3] += [code] if trip[3][-1:] != [code] else []
        expected += [(user, i, str(a), str(b), n, route) for i, (a, b, n, route) in enumerate(trips, 1)]
    rng.shuffle(rows)
    photos = spark.createDataFrame(
        [(p, u, f"{at}.0", str(10.0 * c + 1), "1") for p, u, at, c in rows], "photo_id string, user_nsid string, date_taken string, longitude string, latitude string"
    )
    got = user_trips(photos, boxes).withColumns({c: F.col(c).cast("string") for c in ("started", "ended")})
    assert sorted(map(tuple, got.collect())) == expected


def test_totals(spark, boxes, tmp_path):
    rows = [
        ("1", "u", "0", "l\\\tx", "1", "1", "0"), ("2", "u", "31536000", "", "11", "1", "1"), ("3", "v", "x", None, "", None, "1"), ("4", "v", "5", "l\\\tx", "2", "2", "0")
    ]
    photos = spark.createDataFrame(
        rows, "photo_id string, user_nsid string, date_uploaded string, license_url string, longitude string, latitude string, media_marker string"
    )
    got = [tuple(r) for r in photo_jobs.totals_job(photos, boxes, str(tmp_path / "out")).collect()]
    known = [("A", 1970, "l\\\tx", "u", 0), ("B", 1971, None, "u", 1), (None, None, None, "v", 1), ("A", 1970, "l\\\tx", "v", 0)]
    expected = set()
    for kept in range(8):
        names = [n for i, n in enumerate(photo_jobs.TOTAL_KEYS) if kept >> i & 1]
        groups = {}
        for *keys, user, video in known:
            groups.setdefault(tuple(k if kept >> i & 1 else None for i, k in enumerate(keys)), []).append((user, video))
        expected |= {(",".join(names), *k, len(g), sum(v for _, v in g), len({u for u, _ in g})) for k, g in groups.items()}
    assert len(got) == len(expected) and set(got) == expected
    with pytest.raises(FileExistsError):
        photo_jobs.totals_job(photos, boxes, str(tmp_path / "out"))


def harvest(photo, day, title, tags):
    return (photo, datetime.datetime(2020, 1, day), title, tags)


def test_late_harvest_corrects_its_neighbours(spark, tmp_path):
    schema = "photo_id string, fetched_at timestamp, title string, user_tags string"
    first = [harvest("a", 1, "x", "sea,sun"), harvest("a", 9, "y", "sea,sky,sky"), harvest("a", 9, "y", "sea,sky,sky"), harvest("b", 1, None, "%zz")]
    late = [harvest("a", 5, None, "sea,,sun,moon"), harvest("c", 2, "", None), harvest("a", 1, "x", "sea,sun")]
    before, after, at_once = (str(tmp_path / n) for n in ("before", "after", "at_once"))
    photo_jobs.photo_history_job(spark, spark.createDataFrame(first, schema), before)
    got = photo_jobs.photo_history_job(spark, spark.createDataFrame(late, schema), after, before)
    rows = {(r["photo_id"], r["version"]): (r["valid_from"].day, r["valid_to"] and r["valid_to"].day, *r[4:7]) for r in got.select(*HISTORY_COLUMNS).collect()}
    assert rows == {
        ("a", 1): (1, 5, ["sea", "sun"], [], False), ("a", 2): (5, 9, ["moon"], [], True), ("a", 3): (9, None, ["sky"], ["moon", "sun"], True),
        ("b", 1): (1, None, [], [], False), ("c", 1): (2, None, [], [], False),
    }
    whole = photo_jobs.photo_history_job(spark, spark.createDataFrame(late + first, schema), at_once)
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(map(tuple, got.collect()), key=str)
    with pytest.raises(FileExistsError):
        photo_jobs.photo_history_job(spark, spark.createDataFrame(first, schema), before)


def test_catalogue(spark, boxes, tmp_path):
    def line(**values):
        return "\t".join(values.get(c, "") for c in PHOTO_FIELDS)

    good = line(photo_id="1", title="Am+Meer%21", user_tags="a,,b%2Cc,", longitude="12.5", latitude="5", accuracy="16", date_taken="2011-02-03 04:05:06.0",
                date_uploaded="86400", license_name="%zz", media_marker="0")
    plain = line(photo_id="2", user_tags=",", accuracy="1.5", date_taken="2011-02-30 04:05:06.0", longitude="inf", media_marker="1")
    src = tmp_path / "in"
    src.mkdir()
    (src / "dump.tsv").write_text("\n".join([good, "short\tline", good, plain, "", line(photo_id="3", user_tags="x", longitude="inf", latitude="1", media_marker="0")]))
    found = photo_jobs.photo_catalogue_job(spark, str(src), str(tmp_path / "out"), str(tmp_path / "bad"), boxes)
    rows = {r["photo_id"]: r.asDict() for r in found.catalogue.collect()}
    utc = datetime.timezone.utc
    expected = {
        "title": "Am Meer!", "user_tags": ["a", "", "b", "c"], "longitude": 12.5, "accuracy": 16, "license_name": None, "country": "B",
        "date_taken": datetime.datetime(2011, 2, 3, 4, 5, 6, tzinfo=utc).astimezone().replace(tzinfo=None),
        "date_uploaded": datetime.datetime(1970, 1, 2, tzinfo=utc).astimezone().replace(tzinfo=None),
    }
    assert found.catalogue.count() == 2 and {k: rows["1"][k] for k in expected} == expected
    assert [rows["2"][k] for k in ("user_tags", "accuracy", "date_taken", "longitude", "country", "title")] == [[], None, None, None, None, None]
    assert {(r["line_no"], r["reason"], r["line"][:5]) for r in found.quarantine.collect()} == {(2, "short", "short"), (5, "short", ""), (6, "bad_coordinate", "3\t\t\t\t")}
    assert {p for p in os.listdir(tmp_path / "out") if p.startswith("country=")} == {"country=B", "country=__HIVE_DEFAULT_PARTITION__"}


def test_credits_round_trip(spark, tmp_path):
    schema = "photo_id string, user_nsid string, user_nickname string, title string, license_name string, license_url string, page_url string"
    rows = [
        ("1", "u1", "Zo%C3%AB", "a%5Ct%09b%0Ac%0D%5C%5C", "CC+BY", "http://l", "http://p"), ("2", "u2", "", "%5CN", "CC BY/SA: 2.0", "http://l", "http://p"),
        ("3", "u3", "%", None, "2010", "http://l", "http://p"), ("4", "u4", "n", "t", None, "", "http://p"), ("5", "u5", "n", "t", "100%", "http://l", None),
    ]
    found = photo_jobs.credits_job(spark, spark.createDataFrame(rows, schema), str(tmp_path / "credits"), str(tmp_path / "bad"))
    assert sorted(map(tuple, found.credits.collect())) == [
        ("1", "Zoë", "a\\t\tb\nc\r\\\\", "CC BY", "http://l", "http://p"), ("2", "u2", "\\N", "CC BY/SA: 2.0", "http://l", "http://p"),
        ("3", "u3", None, "2010", "http://l", "http://p"),
    ]
    assert sorted(map(tuple, found.quarantine.collect())) == [("4", ["license_name", "license_url"]), ("5", ["license_name", "page_url"])]


def test_word_index(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "b.txt").write_text("sea sun sea\n\nSea, sun\n")
    (src / "a.txt").write_text("sun")
    index = jobs.word_index_job(spark, str(src), str(tmp_path / "index"))
    assert [tuple(r) for r in index.orderBy("word", "path").collect()] == [
        ("Sea", "b.txt", 1, [3]), ("sea", "b.txt", 2, [1]), ("sun", "a.txt", 1, [1]), ("sun", "b.txt", 2, [1, 3])
    ]
    files = sorted((tmp_path / "index").glob("part-*.parquet"))
    written = [tuple(r) for f in files for r in spark.read.parquet(str(f)).select("word", "path").collect()]
    assert written == sorted(written)
    with pytest.raises(FileExistsError):
        jobs.word_index_job(spark, str(src), str(tmp_path / "index"))


def test_word_index_of_documents_that_share_files(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "one").write_text("b\tsea sun sea\nb\t\nb\tSea, sun\tx\nc\\td\t\ufeffsun\n")
    (src / "two").write_text("".join(f"long\tw{i} all\n" for i in range(3000)))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")  # the long document is read in several tasks
    try:
        rows = {(r["word"], r["path"]): (r["n"], r["lines"]) for r in jobs.word_index_job(spark, str(src), str(tmp_path / "index"), joined=True).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert rows == {
        ("Sea", "b"): (1, [3]), ("sea", "b"): (2, [1]), ("sun", "b"): (1, [1]), ("sun\tx", "b"): (1, [3]), ("\ufeffsun", "c\td"): (1, [1]),
        ("all", "long"): (3000, list(range(1, 3001))), **{(f"w{i}", "long"): (1, [i + 1]) for i in range(3000)},
    }
