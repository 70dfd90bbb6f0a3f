"""Tag decoding, explosion and counting.

The tag field is form-decoded first and split on ',' afterwards, so an
encoded comma (``%2C``) separates tags.  Tags are not trimmed, case-folded or
de-duplicated; leading and inner empty tags count, trailing ones do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.strings import form_decode, split_dropping_trailing
from tagatlas.operators.common import fail_rows, with_computed_once
from tagatlas.operators.geo import filter_located, geotagged, locate_country


def decoded_tag_list(df: DataFrame, tags: str = "user_tags", out: str = "tag_list", on_error: str = "drop") -> DataFrame:
    """Add ``out``: the decoded tag list.

    A record with a malformed escape is dropped, or stops the job with
    ``on_error='fail'``.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    decoded = with_computed_once(df, "_decoded", form_decode(F.col(tags)))
    if on_error == "fail":
        bad = F.col("_decoded").isNull() & F.col(tags).isNotNull()
        decoded = fail_rows(decoded, "_decoded", bad, F.concat(F.lit("malformed tag escape: "), F.col(tags)))
    return decoded.where(F.col("_decoded").isNotNull()).withColumn(
        out, split_dropping_trailing(F.col("_decoded"), ",")
    ).drop("_decoded")


def explode_tags(df: DataFrame, tags: str = "user_tags", with_position: bool = False,
                 on_error: str = "drop") -> DataFrame:
    """One row per tag occurrence, column ``tag`` (and 1-based ``tag_pos``)."""
    listed = decoded_tag_list(df, tags, on_error=on_error)
    if with_position:
        return listed.select("*", F.posexplode("tag_list").alias("tag_pos", "tag")).withColumn(
            "tag_pos", (F.col("tag_pos") + 1).cast("int")
        ).drop("tag_list")
    return listed.select("*", F.explode("tag_list").alias("tag")).drop("tag_list")


def photo_tags(photos: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every record's tags, located or not: ``photo_id, tag_pos, tag`` plus ``keep`` columns."""
    keep = keep or []
    present = photos.where(F.col("user_tags").isNotNull() & (F.col("user_tags") != ""))
    cols = ["photo_id", *keep, "user_tags"]
    return explode_tags(present.select(*dict.fromkeys(cols)), with_position=True).select(
        "photo_id", "tag_pos", "tag", *[c for c in keep if c != "photo_id"]
    )


def located_tags(photos: DataFrame, boxes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Tag occurrences of geotagged, located records: ``photo_id, country, tag`` plus ``keep``.

    Order of work: drop records without coordinates or tags, parse the
    coordinates, place each record in a country (broadcast grid join, no
    shuffle), drop unplaced records, decode and explode the tags.
    """
    keep = [c for c in (keep or []) if c not in ("photo_id", "latitude", "longitude", "user_tags")]
    base = photos.select("photo_id", "latitude", "longitude", "user_tags", *keep)
    placed = filter_located(locate_country(geotagged(base), boxes))
    return explode_tags(placed).select("photo_id", "country", "tag", *keep)


def located_tagged_records(photos: DataFrame, boxes: DataFrame, keep: list[str]) -> DataFrame:
    """The records behind ``located_tags``, each once: ``photo_id, country`` plus ``keep``."""
    placed = filter_located(locate_country(geotagged(photos.select("photo_id", "latitude", "longitude", "user_tags", *keep)), boxes))
    return decoded_tag_list(placed).where(F.size("tag_list") > 0).select("photo_id", "country", *keep)


def count_tags(tags: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Occurrences per key, ``n``; by default per ``(country, tag)``.

    Partial counts are combined map-side before the shuffle, so a hot key
    costs one row per task, not one per occurrence.
    """
    keys = keys or ["country", "tag"]
    return tags.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def merge_counts(partials: DataFrame, keys: list[str] | None = None, value: str = "n") -> DataFrame:
    """Add up already-counted rows per key."""
    keys = keys or ["country", "tag"]
    return partials.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def merge_count_batches(batches: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Totals over stored batches, a batch delivered twice counting once.

    Each distinct ``(batch_id, *keys)`` contributes its ``n`` once; ``batches``
    is the number of distinct batches holding the key.  Repeats are removed
    with a distinct on the batch key (map-side first), then summed.
    """
    keys = keys or ["country", "tag"]
    once = batches.select("batch_id", *keys, "n").dropDuplicates(["batch_id", *keys])
    return once.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("batches")
    )


def global_tag_counts(photo_tag_rows: DataFrame) -> DataFrame:
    """Per tag: occurrences ``n`` and distinct photos ``photos``."""
    return photo_tag_rows.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("photo_id").alias("photos")
    )


def machine_tag_namespaces(photos: DataFrame) -> DataFrame:
    """Per machine-tag ``(namespace, key)``: items ``n`` and distinct photos.

    Items are ``ns:key=value``; ``namespace`` is the text before the first ':'
    and ``key`` the text between it and the first '=' after it.
    """
    present = photos.where(F.col("machine_tags").isNotNull() & (F.col("machine_tags") != "")).select(
        "photo_id", "machine_tags"
    )
    items = explode_tags(present, tags="machine_tags")
    colon = F.instr(F.col("tag"), ":")
    rest = F.substring(F.col("tag"), colon + 1, 1 << 30)
    eq = F.instr(rest, "=")
    parsed = items.where(colon > 0).select(
        "photo_id",
        F.substring(F.col("tag"), F.lit(1), colon - 1).alias("namespace"),
        rest.alias("_rest"),
    ).withColumn("_eq", F.instr(F.col("_rest"), "="))
    return (
        parsed.where(F.col("_eq") > 0)
        .select("photo_id", "namespace", F.expr("substring(_rest, 1, _eq - 1)").alias("key"))
        .groupBy("namespace", "key")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("photo_id").alias("photos"))
    )
