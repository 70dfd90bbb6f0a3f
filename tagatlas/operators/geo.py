"""Geotag filtering and reverse geocoding against country bounding boxes.

Country lookup is a point-in-box range join.  Catalyst has no range index,
so the boxes are cut into a coarse grid: every box is listed under each grid
cell it touches, one array of candidate boxes per cell.  Points are joined to
their cell by equality and the exact containment test and nearest-centre
choice run on the small candidate array with higher-order functions.  The
point side is never shuffled when the cell table is broadcast, and its size
is bounded by (number of boxes) x (number of grid cells), which is checked
before broadcasting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.geo import centre_distance, parse_degrees
from tagatlas.operators.common import fail_rows, with_computed_once

# Edge of a grid cell, in degrees.
GRID_DEGREES = 5.0

# Most (cell, box) entries that are broadcast to every task (about 80 bytes
# each, so at most about 40 MB); beyond this the cell table is joined by a
# shuffle instead.
MAX_BROADCAST_CELL_ENTRIES = 500_000

_BOX_FIELDS = ["country_id", "country", "min_lon", "min_lat", "max_lon", "max_lat", "centre_lon", "centre_lat"]


def geotagged(photos: DataFrame, lat: str = "latitude", lon: str = "longitude", tags: str = "user_tags",
              on_error: str = "drop") -> DataFrame:
    """Records whose latitude, longitude and tags are all present, coordinates as doubles.

    Empty strings count as absent.  A record whose coordinate does not parse is
    dropped, or stops the job with ``on_error='fail'``; 'NaN' parses and
    values out of range stay.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    present = (
        F.col(lat).isNotNull() & (F.col(lat) != "")
        & F.col(lon).isNotNull() & (F.col(lon) != "")
        & F.col(tags).isNotNull() & (F.col(tags) != "")
    )
    # One projection: the coordinates parsed in place, column order kept.
    parsed_cols = [parse_degrees(F.col(c)).alias(c) if c in (lat, lon) else F.col(c) for c in photos.columns]
    bad = F.col(lat).isNull() | F.col(lon).isNull()
    if on_error == "fail":
        raw = [F.col(lat).alias("_raw_lat"), F.col(lon).alias("_raw_lon")]
        parsed = photos.where(present).select(*parsed_cols, *raw)
        message = F.concat(F.lit("coordinate is not a number: "), F.col("_raw_lat"), F.lit(", "), F.col("_raw_lon"))
        return fail_rows(parsed, lat, bad, message).where(~bad).drop("_raw_lat", "_raw_lon")
    return photos.where(present).select(*parsed_cols).where(~bad)


def _cell_index(value: Column, limit: int) -> Column:
    """Grid index of a coordinate, clamped to [-limit, limit] so that it stays bounded."""
    idx = F.floor(value / F.lit(GRID_DEGREES))
    return F.least(F.greatest(idx, F.lit(-limit)), F.lit(limit))


_LON_LIMIT = int(math.ceil(180.0 / GRID_DEGREES))
_LAT_LIMIT = int(math.ceil(90.0 / GRID_DEGREES))


def box_cells(boxes: DataFrame) -> DataFrame:
    """``(cell_lon, cell_lat, boxes)``: the candidate boxes of every grid cell.

    Boxes with ``min_lon > max_lon`` (crossing the antimeridian) or
    ``min_lat > max_lat`` contain no point and are left out.
    """
    valid = boxes.where((F.col("min_lon") <= F.col("max_lon")) & (F.col("min_lat") <= F.col("max_lat")))
    return (
        valid.select(
            F.explode(F.sequence(_cell_index(F.col("min_lon"), _LON_LIMIT), _cell_index(F.col("max_lon"), _LON_LIMIT))).alias(
                "cell_lon"
            ),
            "*",
        )
        .select(
            "cell_lon",
            F.explode(F.sequence(_cell_index(F.col("min_lat"), _LAT_LIMIT), _cell_index(F.col("max_lat"), _LAT_LIMIT))).alias(
                "cell_lat"
            ),
            *_BOX_FIELDS,
        )
        .groupBy("cell_lon", "cell_lat")
        .agg(F.collect_list(F.struct(*_BOX_FIELDS)).alias("boxes"))
    )


# Entry counts of box tables already checked in this process, by plan and input files.
_CHECKED_ENTRIES: dict[tuple, int] = {}


def _cell_table(boxes: DataFrame) -> tuple[DataFrame, bool]:
    """The cell table and whether it is small enough to broadcast.

    The entry count is computed on the box table alone, which is a small
    dimension table, so the check costs one tiny job; it is remembered for
    the same box table (same plan and input files) within the process.
    """
    cells = box_cells(boxes)
    key = (boxes.semanticHash(), tuple(sorted(boxes.inputFiles())))
    if key in _CHECKED_ENTRIES:
        return cells, _CHECKED_ENTRIES[key] <= MAX_BROADCAST_CELL_ENTRIES
    entries = (
        boxes.where((F.col("min_lon") <= F.col("max_lon")) & (F.col("min_lat") <= F.col("max_lat")))
        .select(
            (
                (_cell_index(F.col("max_lon"), _LON_LIMIT) - _cell_index(F.col("min_lon"), _LON_LIMIT) + 1)
                * (_cell_index(F.col("max_lat"), _LAT_LIMIT) - _cell_index(F.col("min_lat"), _LAT_LIMIT) + 1)
            ).alias("k")
        )
        .agg(F.coalesce(F.sum("k"), F.lit(0)).alias("k"))
        .first()["k"]
    )
    if key[1]:
        _CHECKED_ENTRIES[key] = entries
    return cells, entries <= MAX_BROADCAST_CELL_ENTRIES


def _contains(box: Column, lat: Column, lon: Column) -> Column:
    return (box["min_lat"] <= lat) & (lat <= box["max_lat"]) & (box["min_lon"] <= lon) & (lon <= box["max_lon"])


def _join_cells(points: DataFrame, boxes: DataFrame, lat: str, lon: str) -> tuple[DataFrame, Column]:
    """Points joined to the candidate boxes of their cell, and the expression of their scored candidates.

    The expression gives ``array<struct<distance, country_id, country>>`` of
    the boxes that really contain the point.
    """
    cells, small = _cell_table(boxes)
    if small:
        cells = F.broadcast(cells)
    keyed = points.withColumn("_cell_lon", _cell_index(F.col(lon), _LON_LIMIT)).withColumn(
        "_cell_lat", _cell_index(F.col(lat), _LAT_LIMIT)
    )
    joined = keyed.join(
        cells,
        (keyed["_cell_lon"] == cells["cell_lon"]) & (keyed["_cell_lat"] == cells["cell_lat"]),
        "left",
    )
    latc, lonc = F.col(lat), F.col(lon)
    candidates = F.filter(F.col("boxes"), lambda b: _contains(b, latc, lonc))
    scored = F.transform(
        candidates,
        lambda b: F.struct(
            centre_distance(latc, lonc, b["centre_lat"], b["centre_lon"]).alias("distance"),
            b["country_id"].alias("country_id"),
            b["country"].alias("country"),
        ),
    )
    return joined.drop("_cell_lon", "_cell_lat", "cell_lon", "cell_lat"), scored


def locate_country(points: DataFrame, boxes: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``country_id`` and ``country``: the containing box with the nearest centre.

    All edges are inclusive and there is no wrap-around; NaN is in no box.
    Ties go to the lowest ``country_id``.  Both columns are null when no box
    contains the point.  Every input row is kept, repeats included.
    """
    joined, scored = _join_cells(points, boxes, lat, lon)
    best = with_computed_once(joined, "_best", F.array_min(scored)).drop("boxes")
    return best.withColumn("country_id", F.col("_best.country_id")).withColumn("country", F.col("_best.country")).drop("_best")


def candidate_countries(points: DataFrame, boxes: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """One row per (point, containing box) with ``country_id``, ``country`` and ``distance``.

    Points in no box give no row.
    """
    joined, scored = _join_cells(points, boxes, lat, lon)
    return (
        joined.select("*", F.explode(scored).alias("_c"))
        .drop("boxes")
        .withColumn("country_id", F.col("_c")["country_id"])
        .withColumn("country", F.col("_c")["country"])
        .withColumn("distance", F.col("_c")["distance"])
        .drop("_c")
    )


def box_coverage(points: DataFrame, boxes: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Per box: ``contained`` (points inside it) and ``assigned`` (points it wins), zeros included.

    One pass: each point's candidates are exploded once, flagged when they
    are the point's choice, and counted per box with map-side combining.
    """
    joined, scored = _join_cells(points.select(lat, lon), boxes, lat, lon)
    with_best = with_computed_once(joined, "_best", F.array_min(scored)).select(scored.alias("_cands"), "_best")
    flagged = with_best.select(F.explode("_cands").alias("_c"), "_best").select(
        F.col("_c.country_id").alias("country_id"), (F.col("_c") == F.col("_best")).alias("_won")
    )
    counts = flagged.groupBy("country_id").agg(
        F.count(F.lit(1)).alias("contained"), F.count_if(F.col("_won")).alias("assigned")
    )
    # At most one row per box.
    counts = F.broadcast(counts) if boxes_are_small(boxes) else counts
    return (
        boxes.select("country_id", "country")
        .join(counts, "country_id", "left")
        .select(
            "country_id",
            "country",
            F.coalesce("contained", F.lit(0)).cast("bigint").alias("contained"),
            F.coalesce("assigned", F.lit(0)).cast("bigint").alias("assigned"),
        )
    )


# Most box rows that are broadcast as a dimension table.
MAX_BROADCAST_BOXES = 200_000

_CHECKED_ROWS: dict[tuple, int] = {}


def boxes_are_small(boxes: DataFrame) -> bool:
    """True when the box table has at most ``MAX_BROADCAST_BOXES`` rows (checked once per table)."""
    key = (boxes.semanticHash(), tuple(sorted(boxes.inputFiles())))
    rows = _CHECKED_ROWS.get(key)
    if rows is None:
        rows = boxes.count()
        if key[1]:
            _CHECKED_ROWS[key] = rows
    return rows <= MAX_BROADCAST_BOXES


def lookup_country(df: DataFrame, boxes: DataFrame, code: str = "country") -> DataFrame:
    """Add the id and box of each two-letter code; all null for an unknown code.

    The box table is broadcast when its row count is within the bound, and
    joined by a shuffle otherwise.
    """
    dim = boxes.withColumnRenamed("country", code)
    return df.join(F.broadcast(dim) if boxes_are_small(boxes) else dim, on=code, how="left")


def filter_located(df: DataFrame) -> DataFrame:
    """Rows that were placed in a country."""
    return df.where(F.col("country").isNotNull())


def grid_density(geo: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Records and distinct photos per grid cell, over in-range, non-NaN coordinates."""
    in_range = geo.where(
        (F.col("latitude") >= -90.0) & (F.col("latitude") <= 90.0)
        & (F.col("longitude") >= -180.0) & (F.col("longitude") <= 180.0)
    )
    return (
        in_range.select(
            F.floor(F.col("latitude") / F.lit(cell_degrees)).cast("int").alias("cell_lat"),
            F.floor(F.col("longitude") / F.lit(cell_degrees)).cast("int").alias("cell_lon"),
            "photo_id",
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("photo_id").alias("photos"))
    )
