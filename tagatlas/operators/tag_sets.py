"""Tags that belong together: sets found on many photos, and spellings of one tag."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.strings import form_decode, split_dropping_trailing
from tagatlas.session import checkpoint_root


def tag_set(tags: str = "user_tags"):
    """The distinct non-empty tags of a record; none if the field is null, empty or has a malformed escape."""
    listed = split_dropping_trailing(form_decode(F.col(tags)), ",")
    return F.coalesce(F.array_distinct(F.filter(listed, lambda t: t != "")), F.array().cast("array<string>"))


def frequent_tag_sets(photos: DataFrame, percent: int = 1) -> DataFrame:
    """``tag_set, size, photos, share``: all sets of two or more tags on at least ``percent`` of the tagged photos.

    ``photos`` has one row for each photo.  A set of any size counts if at
    least two photos hold all its tags.  ``tag_set`` has the tags in byte
    order, joined by commas.  Frequent sets are mined from prefix trees of the
    photos' frequent tags, each tag's tree in a task of its own.
    """
    spark = photos.sparkSession
    checkpoint_root(spark)
    baskets = photos.select(tag_set().alias("items")).where(F.size("items") > 0).checkpoint()
    total = baskets.count()
    least = max(2, -(-percent * total // 100))
    if least > total:
        return spark.createDataFrame([], "tag_set string, size int, photos long, share double")
    # Half a photo less, so that rounding the share cannot ask for one photo more.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(baskets).freqItemsets
    return found.where(F.size("items") > 1).select(
        F.array_join(F.array_sort("items"), ",").alias("tag_set"), F.size("items").alias("size"), F.col("freq").alias("photos"),
        (F.col("freq") / F.lit(total)).alias("share"),
    )


def spelling_groups(counts: DataFrame) -> DataFrame:
    """``tag, main_tag, n, group_n`` for every non-empty tag of ``counts (tag, n)``.

    Tags that are equal without regard to case and spaces are one group, named
    by its most used tag (ties: the smallest in byte order).  Each spelling
    has one row in ``counts``, so groups are as small as the ways to write a tag.
    """
    keyed = counts.where("tag != ''").select("tag", "n", F.replace(F.lower("tag"), F.lit(" "), F.lit("")).alias("key"))
    groups = keyed.groupBy("key").agg(F.min(F.struct(-F.col("n"), F.col("tag").alias("main_tag")))["main_tag"].alias("main_tag"), F.sum("n").alias("group_n"))
    return keyed.join(groups, "key").select("tag", "main_tag", "n", "group_n")
