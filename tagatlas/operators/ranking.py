"""Per-group top-K selection and report ordering.

A ``row_number`` window under a ``<= k`` filter is planned by Spark as a
partial ``WindowGroupLimit`` before the shuffle and a final one after it, so
each task ships at most ``k`` rows per group: a group holding a third of all
rows does not reach the window stage whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.session import checkpoint_root


def check_k(k: int) -> int:
    if not isinstance(k, int) or isinstance(k, bool) or k < 1:
        raise ValueError(f"k must be an integer >= 1, got {k!r}")
    return k


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order within a group (end it with a unique
    column) so that the result does not depend on partitioning.
    """
    check_k(k)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_all(df: DataFrame, group: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row of each group 1..n in ``order``.

    A global sort deals even one large group over many tasks.  A row's number
    is the size of its group in earlier partitions plus its place in its own.
    The sorted rows are checkpointed, so both parts see the same partitions.
    """
    checkpoint_root(df.sparkSession)
    rows = df.orderBy(*group, *order).withColumns({"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}).checkpoint()
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row for each group and each partition.
    parts = rows.groupBy(*group, "_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = parts.select(*group, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return rows.join(offsets, [*group, "_part"]).select(*df.columns, (F.col("_id") + F.col("_offset")).cast("int").alias(rank_col))


def top_tags(counts: DataFrame, k: int = 5, group: list[str] | None = None) -> DataFrame:
    """The ``k`` most frequent tags per country, ties by tag ascending; ``tag_rank``."""
    group = group or ["country"]
    return top_k(counts, group, [F.col("n").desc(), F.col("tag").asc()], k, "tag_rank")


def first_tags(tags: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` byte-wise smallest distinct tags per country, frequency ignored."""
    distinct = tags.select("country", "tag").distinct()
    return top_k(distinct, ["country"], [F.col("tag").asc()], k, "_r").drop("_r")


def first_tags_counted(counts: DataFrame, k: int = 5) -> DataFrame:
    """``first_tags`` over counted rows, keeping each tag's full count ``n``."""
    return top_k(counts, ["country"], [F.col("tag").asc()], k, "_r").select("country", "tag", "n")


def frequency_order() -> list[Column]:
    """Report order of counted tags: country ascending, count descending, tag ascending."""
    return [F.col("country").asc(), F.col("n").desc(), F.col("tag").asc()]


def sort_by_frequency(counts: DataFrame) -> DataFrame:
    """Counted rows in report order: country ascending, count descending, tag ascending."""
    return counts.orderBy(*frequency_order())


def sort_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows ordered by ``keys`` (byte order for strings)."""
    return df.orderBy(*keys)


def report_lines(ranked: DataFrame) -> DataFrame:
    """``line_pos, line`` of the tab-separated top-tags report, in written order.

    The position comes from a global sort; the ranked input is small (at most
    k rows per country).
    """
    line = F.concat_ws("\t", F.col("country"), F.col("tag"), F.col("n").cast("string"))
    w = Window.orderBy(*frequency_order())
    return ranked.select(F.row_number().over(w).cast("bigint").alias("line_pos"), line.alias("line"))
