"""Photo records in the order of time: the versions of a photo, and the moves of a user between countries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.functions.geo import parse_degrees
from tagatlas.functions.time import UNKNOWN_TIME, dump_time
from tagatlas.operators.geo import filter_located, locate_country
from tagatlas.operators.tag_sets import tag_set

HISTORY_COLUMNS = ["photo_id", "version", "valid_from", "valid_to", "tags_added", "tags_removed", "title_changed"]


def photo_versions(harvests: DataFrame) -> DataFrame:
    """``photo_id, valid_from, title, tags``: one row for each harvest of a photo, repeated deliveries once."""
    return harvests.dropDuplicates(["photo_id", "fetched_at"]).select(
        "photo_id", F.col("fetched_at").alias("valid_from"), "title", F.array_sort(tag_set()).alias("tags")
    )


def photo_history(versions: DataFrame) -> DataFrame:
    """Versions of ``photo_versions`` with ``HISTORY_COLUMNS``: how long each was valid and what it changed.

    Versions are numbered by the time of harvest.  The first adds all its tags
    and changes no title; the last has no ``valid_to``.
    """
    order = Window.partitionBy("photo_id").orderBy("valid_from")
    before = F.lag(F.struct("title", "tags")).over(order)
    compared = versions.select(
        "*", F.row_number().over(order).alias("version"), F.lead("valid_from").over(order).alias("valid_to"), before.alias("_before")
    )
    earlier = F.coalesce("_before.tags", F.array().cast("array<string>"))
    return compared.select(
        "photo_id", "version", "valid_from", "valid_to", F.array_except("tags", earlier).alias("tags_added"), F.array_except(earlier, "tags").alias("tags_removed"),
        (F.col("_before").isNotNull() & ~F.col("title").eqNullSafe(F.col("_before.title"))).alias("title_changed"), "title", "tags",
    )


def user_stops(photos: DataFrame, boxes: DataFrame) -> DataFrame:
    """``user_nsid, month, at``: when and in which country each user's photos were taken.

    ``at`` has ``taken, photo_id, country`` and sorts in the order of time,
    equal times by photo_id.  Photos without a country or a usable
    ``date_taken`` are left out.  Months number the calendar, so that a user's
    photos can be compared month by month, in many tasks.
    """
    taken = F.when(F.col("date_taken") != UNKNOWN_TIME, dump_time(F.col("date_taken")))
    placed = photos.select(
        "photo_id", "user_nsid", taken.alias("taken"), parse_degrees(F.col("latitude")).alias("latitude"), parse_degrees(F.col("longitude")).alias("longitude")
    ).where("taken is not null and latitude is not null and longitude is not null and user_nsid is not null")
    return filter_located(locate_country(placed, boxes)).select(
        "user_nsid", (F.year("taken") * 12 + F.month("taken")).alias("month"), F.struct("taken", "photo_id", "country").alias("at")
    )


def country_moves(photos: DataFrame, boxes: DataFrame) -> DataFrame:
    """``from_country, to_country, moves, users``: how often users' successive photos lie in different countries.

    ``photos`` has one row for each photo; ``user_stops`` tells which count.
    A user's photos are compared within each month, and then the last of each
    month with the first of the next one that has any.  So even the largest
    user is dealt over many tasks.
    """
    stops = user_stops(photos, boxes)
    by_month = Window.partitionBy("user_nsid", "month").orderBy("at")
    inside = stops.select("user_nsid", F.lag("at.country").over(by_month).alias("from_country"), F.col("at.country").alias("to_country"))
    months = stops.groupBy("user_nsid", "month").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    by_user = Window.partitionBy("user_nsid").orderBy("month")
    between = months.select("user_nsid", F.lag("last.country").over(by_user).alias("from_country"), F.col("first.country").alias("to_country"))
    per_user = inside.unionByName(between).where("from_country != to_country").groupBy("from_country", "to_country", "user_nsid").agg(
        F.count(F.lit(1)).alias("moves")
    )
    return per_user.groupBy("from_country", "to_country").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("users"))


def _from_earlier(rows: DataFrame, column: str, value: Column, within: Column) -> DataFrame:
    """Add ``column``: the greatest ``value`` of the user's earlier rows, taken from ``within`` for rows of the same month.

    ``within`` may be null for rows before the month's first value; those look
    at the months before, of which each has one row.
    """
    months = rows.groupBy("user_nsid", "month").agg(F.max(value).alias("_last"))
    earlier = Window.partitionBy("user_nsid").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("user_nsid", "month", F.max("_last").over(earlier).alias("_carried"))
    return rows.withColumn(column, within).join(carried, ["user_nsid", "month"]).withColumn(column, F.coalesce(column, "_carried")).drop("_carried")


def user_trips(photos: DataFrame, boxes: DataFrame, most_hours: int = 72) -> DataFrame:
    """``user_nsid, trip_no, started, ended, photos, route``: runs of a user's photos without a longer gap.

    Photos count as in ``country_moves``.  ``route`` has the countries in the
    order of the photos, immediate repeats once.
    """
    by_month = Window.partitionBy("user_nsid", "month").orderBy("at")
    stops = _from_earlier(user_stops(photos, boxes), "before", F.col("at"), F.lag("at").over(by_month))
    gap = F.unix_seconds("at.taken") - F.unix_seconds("before.taken")
    begins = F.when(F.col("before").isNull() | (gap > most_hours * 3600), F.col("at"))
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    stops = _from_earlier(stops.withColumn("begins", begins), "trip", F.col("begins"), F.last("begins", ignorenulls=True).over(so_far))
    arrives = F.col("begins").isNotNull() | (F.col("before.country") != F.col("at.country"))
    trips = stops.groupBy("user_nsid", "trip").agg(
        F.max("at.taken").alias("ended"), F.count(F.lit(1)).alias("photos"), F.array_sort(F.collect_list(F.when(arrives, F.col("at")))).alias("stops")
    )
    return trips.select(
        "user_nsid", F.row_number().over(Window.partitionBy("user_nsid").orderBy("trip")).alias("trip_no"), F.col("trip.taken").alias("started"), "ended",
        "photos", F.col("stops.country").alias("route"),
    )
