"""Tag decoding, counting and per-country selections on invented records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagatlas.operators import ranking, tags
from tagatlas.sources.tables import PHOTO_FIELDS

from tests.test_geo import BOX_SCHEMA

# Invented regions and places: FR overlaps BE, and BE overlaps NL.
BOXES = [
    (0, "BE", 2.5, 49.5, 6.4, 51.5, 4.5, 50.6),
    (1, "CA", -141.0, 41.7, -52.6, 83.1, -96.8, 62.4),
    (2, "FR", -5.1, 41.3, 9.6, 51.1, 2.2, 46.2),
    (3, "NL", 3.3, 50.7, 7.2, 53.6, 5.3, 52.1),
]
PLACES = {
    "paris": (48.86, 2.35),
    "brussels": (50.85, 4.35),
    "lille": (50.64, 3.06),
    "compiegne": (49.41, 2.82),
    "new_york": (45.0, -74.0),
    "pacific": (37.77, -150.0),
}
# Invented records: (photo id, place, encoded tag field).
RECORDS = [
    ("1", "paris", "paris,tour+eiffel,zoo"),
    ("2", "paris", "paris,zoo,caf%C3%A9"),
    ("3", "compiegne", "zoo,zoo,art"),
    ("4", "brussels", "bi%C3%A8re,frites"),
    ("5", "lille", "frites%2Cmoules"),
    ("6", "brussels", "frites,,gaufre,,"),
    ("7", "new_york", "nyc"),
    ("8", "pacific", "fog"),
    ("9", "paris", ""),
    ("10", None, "lost"),
    ("11", "paris", ","),
    ("12", "paris", "100%"),
    ("13", "pacific", "100%"),
]


def _photos(spark):
    rows = []
    for pid, place, tag_field in RECORDS:
        lat, lon = PLACES[place] if place else ("", "")
        rec = {f: "" for f in PHOTO_FIELDS}
        rec.update(photo_id=pid, latitude=str(lat), longitude=str(lon), user_tags=tag_field, user_nsid="u" + pid)
        rows.append(tuple(rec[f] for f in PHOTO_FIELDS))
    schema = ", ".join(f"{f} string" for f in PHOTO_FIELDS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def located(spark):
    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    return tags.located_tags(_photos(spark), boxes)


def test_tag_counts(located):
    got = {(r["country"], r["tag"]): r["n"] for r in tags.count_tags(located).collect()}
    assert got == {
        ("BE", ""): 1, ("BE", "bière"): 1, ("BE", "frites"): 3, ("BE", "gaufre"): 1, ("BE", "moules"): 1,
        ("CA", "nyc"): 1,
        ("FR", "art"): 1, ("FR", "café"): 1, ("FR", "paris"): 2, ("FR", "tour eiffel"): 1, ("FR", "zoo"): 4,
    }


def test_top_tags_k2(located):
    top = ranking.top_tags(tags.count_tags(located), 2).collect()
    got = sorted((r["country"], r["tag_rank"], r["tag"], r["n"]) for r in top)
    assert got == [
        ("BE", 1, "frites", 3, ), ("BE", 2, "", 1),
        ("CA", 1, "nyc", 1),
        ("FR", 1, "zoo", 4), ("FR", 2, "paris", 2),
    ]


def test_first_tags_k2(located):
    got = sorted((r["country"], r["tag"]) for r in ranking.first_tags(located, 2).collect())
    assert got == [("BE", ""), ("BE", "bière"), ("CA", "nyc"), ("FR", "art"), ("FR", "café")]
    counted = sorted((r["country"], r["tag"], r["n"]) for r in ranking.first_tags_counted(tags.count_tags(located), 2).collect())
    assert counted == [("BE", "", 1), ("BE", "bière", 1), ("CA", "nyc", 1), ("FR", "art", 1), ("FR", "café", 1)]


def test_k_below_one_is_an_error(located):
    with pytest.raises(ValueError):
        ranking.top_tags(tags.count_tags(located), 0)


def test_top_k_is_a_prefix_of_top_k_plus_one(located):
    counts = tags.count_tags(located)
    for k in (1, 2, 3):
        small = {(r["country"], r["tag_rank"], r["tag"]) for r in ranking.top_tags(counts, k).collect()}
        big = {(r["country"], r["tag_rank"], r["tag"]) for r in ranking.top_tags(counts, k + 1).collect()}
        assert small == {x for x in big if x[1] <= k}


def test_photo_tags_positions(spark):
    got = [(r["photo_id"], r["tag_pos"], r["tag"]) for r in tags.photo_tags(_photos(spark)).where(F.col("photo_id") == "6").orderBy("tag_pos").collect()]
    assert got == [("6", 1, "frites"), ("6", 2, ""), ("6", 3, "gaufre")]


def test_merge_count_batches_counts_a_redelivered_batch_once(spark):
    rows = [
        (1, "FR", "zoo", 3), (1, "FR", "zoo", 3), (2, "FR", "zoo", 2), (2, "FR", "Zoo", 1), (3, "XX", "", 5), (3, "XX", "", 5),
    ]
    batches = spark.createDataFrame(rows, "batch_id bigint, country string, tag string, n bigint")
    got = {(r["country"], r["tag"]): (r["n"], r["batches"]) for r in tags.merge_count_batches(batches).collect()}
    assert got == {("FR", "zoo"): (5, 2), ("FR", "Zoo"): (1, 1), ("XX", ""): (5, 1)}
    halves = [batches.where(F.col("batch_id") <= 1), batches.where(F.col("batch_id") > 1)]
    parts = halves[0].unionByName(halves[1])
    again = {(r["country"], r["tag"]): (r["n"], r["batches"]) for r in tags.merge_count_batches(parts).collect()}
    assert again == got


def test_fail_policies(spark):
    from tagatlas.operators import geo

    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    photos = _photos(spark)
    with pytest.raises(Exception, match="malformed tag escape"):
        tags.explode_tags(geo.filter_located(geo.locate_country(geo.geotagged(photos), boxes)), on_error="fail").collect()
    bad = photos.limit(1).withColumn("latitude", F.lit("abc"))
    with pytest.raises(Exception, match="not a number"):
        geo.geotagged(bad, on_error="fail").collect()
    assert geo.geotagged(bad).count() == 0


def test_sort_helpers(located):
    counts = tags.count_tags(located)
    ordered = [(r["country"], r["n"], r["tag"]) for r in ranking.sort_by_frequency(counts).collect()]
    assert ordered == sorted(ordered, key=lambda t: (t[0], -t[1], t[2].encode()))
    keyed = [r["tag"] for r in ranking.sort_by_key(counts, ["tag", "country"]).collect()]
    assert keyed == sorted(keyed, key=lambda t: t.encode())


def test_one_large_group_is_ranked_over_many_tasks(spark):
    from tagatlas.operators.ranking import rank_all

    # Invented counts: one country holds most rows.
    rows = [("FR", f"tag{i}", i % 50) for i in range(3000)] + [("BE", f"tag{i}", i % 3) for i in range(40)]
    counts = spark.createDataFrame(rows, "country string, tag string, n long")
    got = rank_all(counts, ["country"], [F.col("n").desc(), F.col("tag").asc()]).collect()
    want = []
    for country in ("FR", "BE"):
        ordered = sorted((r for r in rows if r[0] == country), key=lambda r: (-r[2], r[1]))
        want += [(*r, i) for i, r in enumerate(ordered, start=1)]
    assert sorted(map(tuple, got)) == sorted(want)
