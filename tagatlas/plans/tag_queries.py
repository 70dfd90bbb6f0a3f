"""Per-country tag queries over the ``photos`` and ``country_boxes`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.operators import geo, graph, ranking, records, tag_sets, tags
from tagatlas.sources.tables import read_table
from tagatlas.functions.time import epoch_seconds_to_timestamp, epoch_seconds_to_utc_date


def _photos(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "photos")


def _boxes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_boxes")


def located_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tag occurrences of geotagged records, each in the country of its nearest containing box."""
    return tags.located_tags(_photos(spark, folder), _boxes(spark, folder))


def tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per (country, tag)."""
    return tags.count_tags(located_tags(spark, folder))


def country_top_tags(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most used tags per country with counts and rank."""
    return ranking.top_tags(tag_counts(spark, folder), k).select("country", "tag", "n", "tag_rank")


def rank_all_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Every (country, tag) with its position in the order n descending, tag ascending."""
    return ranking.rank_all(
        tag_counts(spark, folder), ["country"], [F.col("n").desc(), F.col("tag").asc()], "tag_rank"
    ).select("country", "tag", "n", "tag_rank")


def first_tags(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` byte-wise smallest distinct tags per country."""
    return ranking.first_tags(located_tags(spark, folder), k)


def first_tags_counted(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` byte-wise smallest tags per country with full counts."""
    return ranking.first_tags_counted(tag_counts(spark, folder), k)


def top_tags_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the top-tags report in written order."""
    return ranking.report_lines(country_top_tags(spark, folder))


def photo_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's decoded tags with 1-based positions, located or not."""
    return tags.photo_tags(_photos(spark, folder))


def global_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and distinct photos of each tag over all records."""
    return tags.global_tag_counts(photo_tags(spark, folder))


def machine_tag_namespaces(spark: SparkSession, folder: str) -> DataFrame:
    """Use of each machine-tag namespace and key."""
    return tags.machine_tag_namespaces(_photos(spark, folder))


def cross_country_tags(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Tags used in the most countries."""
    per_tag = tag_counts(spark, folder).groupBy("tag").agg(
        F.count(F.lit(1)).alias("countries"), F.sum("n").cast("bigint").alias("n")
    )
    order = [F.col("countries").desc(), F.col("n").desc(), F.col("tag").asc()]
    top = per_tag.orderBy(*order).limit(k)
    return ranking.top_k(top, [], order, k, "tag_rank")


def _located_with_upload(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    rows = tags.located_tags(_photos(spark, folder), _boxes(spark, folder), keep=["date_uploaded", *(extra or [])])
    return (
        rows.withColumn("uploaded", epoch_seconds_to_timestamp(F.col("date_uploaded")))
        .withColumn("upload_day", epoch_seconds_to_utc_date(F.col("date_uploaded")))
        .where(F.col("uploaded").isNotNull())
    )


def tag_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per (country, UTC upload year, tag)."""
    rows = _located_with_upload(spark, folder)
    return rows.groupBy("country", F.year("upload_day").alias("year"), "tag").agg(F.count(F.lit(1)).alias("n"))


def top_tags_per_country_year(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most used tags of each country in each upload year."""
    return ranking.top_k(
        tag_counts_by_year(spark, folder), ["country", "year"], [F.col("n").desc(), F.col("tag").asc()], k, "tag_rank"
    ).select("country", "year", "tag", "n", "tag_rank")


def tag_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag: first upload instant, the country of that occurrence (smallest code on ties), total n."""
    rows = _located_with_upload(spark, folder)
    return rows.groupBy("tag").agg(
        F.min(F.struct("uploaded", "country")).alias("_first"), F.count(F.lit(1)).alias("n")
    ).select("tag", F.col("_first.uploaded").alias("first_uploaded"), F.col("_first.country").alias("country"), "n")


def country_top_tags_by_users(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top tags per country by distinct users, then occurrences, then tag."""
    rows = tags.located_tags(_photos(spark, folder), _boxes(spark, folder), keep=["user_nsid"])
    per_user = rows.groupBy("country", "tag", "user_nsid").agg(F.count(F.lit(1)).alias("m"))
    counted = per_user.groupBy("country", "tag").agg(
        F.count(F.lit(1)).alias("users"), F.sum("m").cast("bigint").alias("n")
    )
    order = [F.col("users").desc(), F.col("n").desc(), F.col("tag").asc()]
    return ranking.top_k(counted, ["country"], order, k, "tag_rank").select("country", "tag", "users", "n", "tag_rank")


def top_tags_per_user(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each user's ``k`` most used non-empty tags over all their records."""
    rows = tags.photo_tags(_photos(spark, folder), keep=["user_nsid"]).where(F.col("tag") != "")
    counted = rows.groupBy("user_nsid", "tag").agg(F.count(F.lit(1)).alias("n"))
    return ranking.top_k(counted, ["user_nsid"], [F.col("n").desc(), F.col("tag").asc()], k, "tag_rank").select(
        "user_nsid", "tag", "n", "tag_rank"
    )


def tag_cooccurrence_pairs(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per country, the ``k`` pairs of different tags found together on the most records."""
    pairs = graph.tag_pairs(_located_records_tag_sets(spark, folder), keep=["country"])
    counted = pairs.groupBy("country", "tag_a", "tag_b").agg(F.count(F.lit(1)).alias("records"))
    order = [F.col("records").desc(), F.col("tag_a").asc(), F.col("tag_b").asc()]
    return ranking.top_k(counted, ["country"], order, k, "pair_rank").select(
        "country", "tag_a", "tag_b", "records", "pair_rank"
    )


def _located_records_tag_sets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per located record: ``country`` and its set of non-empty tags."""
    photos = _photos(spark, folder).select("photo_id", "latitude", "longitude", "user_tags")
    placed = geo.filter_located(geo.locate_country(geo.geotagged(photos), _boxes(spark, folder)))
    listed = tags.decoded_tag_list(placed)
    return listed.select("country", F.array_distinct(F.array_remove("tag_list", "")).alias("tags"))


def country_tag_lift(spark: SparkSession, folder: str, k: int = 5, min_count: int = 5) -> DataFrame:
    """Per country, the ``k`` tags most over-represented there compared with all countries.

    lift = (n / country's occurrences) / (tag's occurrences / all occurrences),
    over pairs seen at least ``min_count`` times; ties by n descending, then
    tag.  Columns: country, tag, n, lift, tag_rank.
    """
    # With the filters that every branch needs, all of them share one scan and one shuffle.
    counts = tag_counts(spark, folder).where("country is not null and tag is not null")
    # One row per country (codes come from the checked box table); the grand
    # total is summed over those few rows.
    per_country = counts.groupBy("country").agg(F.sum("n").alias("country_n")).withColumn(
        "total_n", F.sum("country_n").over(Window.partitionBy())
    )
    per_tag = counts.groupBy("tag").agg(F.sum("n").alias("tag_n"))
    lifted = (
        counts.where(F.col("n") >= min_count)
        .join(per_country, "country")
        .join(per_tag, "tag")
        .select(
            "country",
            "tag",
            "n",
            ((F.col("n") / F.col("country_n")) / (F.col("tag_n") / F.col("total_n"))).alias("lift"),
        )
    )
    order = [F.col("lift").desc(), F.col("n").desc(), F.col("tag").asc()]
    return ranking.top_k(lifted, ["country"], order, k, "tag_rank").select("country", "tag", "n", "lift", "tag_rank")


def tag_trend_changes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per country, the ``k`` largest changes of a tag's yearly count from one upload year to the next.

    A tag absent in a year counts 0 there, so a tag that disappears is a
    drop; years after the country's last upload year are left out.  Order:
    |change| descending, then change descending, year, tag.  Columns:
    country, tag, year, n, prev_n, change, change_rank.
    """
    yearly = tag_counts_by_year(spark, folder).where("country is not null and tag is not null and year is not null")
    shifted = yearly.select("country", "tag", (F.col("year") + 1).alias("year"), F.col("n").alias("prev_n"))
    # The count goes along so that this reads the same shuffled rows as the join.
    last_year = yearly.groupBy("country").agg(F.max(F.struct("year", "n"))["year"].alias("_last"))
    changes = (
        yearly.join(shifted, ["country", "tag", "year"], "full")
        .join(last_year, "country")
        .where(F.col("year") <= F.col("_last"))
        .select(
            "country",
            "tag",
            "year",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            F.coalesce("prev_n", F.lit(0)).cast("bigint").alias("prev_n"),
        )
        .withColumn("change", F.col("n") - F.col("prev_n"))
    )
    order = [F.abs(F.col("change")).desc(), F.col("change").desc(), F.col("year").asc(), F.col("tag").asc()]
    return ranking.top_k(changes, ["country"], order, k, "change_rank").select(
        "country", "tag", "year", "n", "prev_n", "change", "change_rank"
    )


def frequent_tag_sets(spark: SparkSession, folder: str) -> DataFrame:
    """All sets of two or more tags that are together on at least one in a hundred tagged photos."""
    columns = ["photo_id", "fetched_at", "user_tags"]
    return tag_sets.frequent_tag_sets(records.upsert_latest(None, _photos(spark, folder).select(*columns)))


def tag_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each tag with the most used spelling among those that differ only in case or spaces."""
    return tag_sets.spelling_groups(tags.count_tags(photo_tags(spark, folder), ["tag"]))
