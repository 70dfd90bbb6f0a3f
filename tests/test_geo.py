"""Reverse geocoding against invented boxes, checked against a brute-force scan."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tagatlas.operators import geo

BOX_SCHEMA = (
    "country_id int, country string, min_lon double, min_lat double, max_lon double, max_lat double, "
    "centre_lon double, centre_lat double"
)

# Invented boxes: two overlapping regions, a point box, two identical boxes,
# one crossing the antimeridian and one spanning a grid-cell border.
BOXES = [
    (0, "AA", 0.0, 40.0, 10.0, 50.0, 5.0, 45.0),
    (1, "BB", 5.0, 45.0, 15.0, 55.0, 10.0, 50.0),
    (2, "CC", 20.0, 20.0, 20.0, 20.0, 20.0, 20.0),
    (3, "DD", -30.0, -10.0, -20.0, 0.0, -25.0, -5.0),
    (4, "EE", -30.0, -10.0, -20.0, 0.0, -25.0, -5.0),
    (5, "FF", 170.0, -50.0, -170.0, -30.0, 180.0, -40.0),
    (6, "GG", 4.9, 9.9, 5.1, 10.1, 5.0, 10.0),
]


def brute_force(lat, lon, boxes=BOXES):
    best = None
    if lat is None or lon is None:
        return None
    for cid, code, mnlo, mnla, mxlo, mxla, clo, cla in boxes:
        if mnla <= lat <= mxla and mnlo <= lon <= mxlo:
            d = math.sqrt((cla - lat) * (cla - lat) + (clo - lon) * (clo - lon))
            if best is None or d < best[0]:
                best = (d, cid, code)
    return None if best is None else best[2]


def _points(spark, pts):
    return spark.createDataFrame([(str(i), la, lo) for i, (la, lo) in enumerate(pts)], "photo_id string, latitude double, longitude double")


def test_edge_cases(spark):
    pts = [
        (45.0, 5.0),      # on edges of both AA and BB: equal distance to neither centre
        (50.0, 10.0),     # corner of AA, centre of BB
        (20.0, 20.0),     # the point box
        (-5.0, -25.0),    # identical boxes: lower id wins
        (-40.0, 175.0),   # only in the antimeridian box: no country
        (10.0, 5.0),      # on a 5-degree cell border inside GG
        (float("nan"), 5.0),
        (None, 5.0),
        (95.0, 5.0),
        (45.0, 5.0),      # repeated row
    ]
    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    got = [r["country"] for r in geo.locate_country(_points(spark, pts), boxes).orderBy(F.col("photo_id").cast("int")).collect()]
    want = [brute_force(la, lo) for la, lo in pts]
    assert got == want
    assert got[3] == "DD" and got[4] is None and got[2] == "CC" and got[5] == "GG"


def test_random_points_match_brute_force(spark):
    rng = random.Random(11)
    pts = [(rng.uniform(-60, 60), rng.uniform(-40, 40)) for _ in range(3000)]
    pts += [(float(rng.randint(-10, 55)), float(rng.choice([0, 5, 10, 15, 20, -20, -30]))) for _ in range(500)]
    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    got = {r["photo_id"]: r["country"] for r in geo.locate_country(_points(spark, pts), boxes).collect()}
    for i, (la, lo) in enumerate(pts):
        assert got[str(i)] == brute_force(la, lo), (la, lo)


def test_candidates_agree_with_locate(spark):
    rng = random.Random(3)
    pts = [(rng.uniform(-20, 60), rng.uniform(-35, 20)) for _ in range(1000)]
    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    cands = geo.candidate_countries(_points(spark, pts), boxes)
    nearest = {}
    for r in cands.collect():
        key = (r["distance"], r["country_id"])
        if r["photo_id"] not in nearest or key < nearest[r["photo_id"]][0]:
            nearest[r["photo_id"]] = (key, r["country"])
    located = {r["photo_id"]: r["country"] for r in geo.locate_country(_points(spark, pts), boxes).collect()}
    for pid, country in located.items():
        assert nearest.get(pid, (None, None))[1] == country


def test_locate_keeps_row_count_and_uses_broadcast(spark, sf001):
    from tagatlas.plans import geo_queries

    tagged = geo_queries.geotagged_photos(spark, sf001)
    located = geo_queries.locate_photos(spark, sf001)
    assert located.count() == tagged.count()
    plan = located._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_lookup_unknown_code_is_null(spark):
    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    codes = spark.createDataFrame([("AA",), ("ZZ",), ("aa",)], "country string")
    got = {r["country"]: r["country_id"] for r in geo.lookup_country(codes, boxes).collect()}
    assert got == {"AA": 0, "ZZ": None, "aa": None}
