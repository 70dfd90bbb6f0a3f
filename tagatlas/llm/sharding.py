"""Deal documents out to shards of equal capacity by best-fit decreasing.

Copies of one text stay together: a group of equal texts is indivisible
unless it alone exceeds the capacity of a shard.  Groups are packed from the
largest down, each into the shard with the least room that still holds it.
The packing itself sees a bounded number of items: groups with at least
1/``PARTS`` of a shard (at most ``PARTS`` for each shard) come one by one,
smaller ones are gathered into ``PARTS`` baskets for each shard.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.llm.storage import stored
from tagatlas.sources.tables import read_table

# Share of a shard from which a group of equal texts is packed on its own.
PARTS = 256

# Rows of a shard that one task numbers.
ROWS_PER_CELL = 100_000

# Bytes that each row takes besides its text.
ROW_OVERHEAD = 8


class _Room:
    """A shard in the tree, ordered by remaining capacity, then number."""

    __slots__ = ("key", "left", "priority", "right")

    def __init__(self, key: tuple[int, int]) -> None:
        self.key, self.left, self.right = key, None, None
        self.priority = hash((key[1], 0x5BD1E995))


def _split(node: _Room | None, key: tuple[int, int]) -> tuple[_Room | None, _Room | None]:
    if node is None:
        return None, None
    if node.key < key:
        node.right, rest = _split(node.right, key)
        return node, rest
    rest, node.left = _split(node.left, key)
    return rest, node


def _merge(low: _Room | None, high: _Room | None) -> _Room | None:
    if low is None or high is None:
        return low or high
    if low.priority > high.priority:
        low.right = _merge(low.right, high)
        return low
    high.left = _merge(low, high.left)
    return high


def best_fit_decreasing(sizes: list[int], capacity: int, n_shards: int | None = None) -> list[int]:
    """The shard of each item; items are placed from the largest down.

    An item goes to the shard with the least remaining capacity that holds
    it, found in a balanced tree.  If none does, it opens a new shard; with
    ``n_shards`` given, that many are open from the start and it goes to the
    one with the most room instead, so shards end near equal.
    """
    placed = [0] * len(sizes)
    root, opened = None, 0
    for opened in range(1, (n_shards or 0) + 1):
        root = _merge(root, _Room((capacity, opened - 1)))
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        low, high = _split(root, (sizes[item], -1))
        if high is not None:
            chosen = high
            while chosen.left is not None:
                chosen = chosen.left
            _, high = _split(high, (chosen.key[0], chosen.key[1] + 1))
            remaining, shard = chosen.key
        elif n_shards:
            chosen = low
            while chosen.right is not None:
                chosen = chosen.right
            low, _ = _split(low, chosen.key)
            remaining, shard = chosen.key
        else:
            remaining, shard, opened = capacity, opened, opened + 1
        placed[item] = shard
        low, high = _split(_merge(low, high), (remaining - sizes[item], shard))
        root = _merge(_merge(low, _Room((remaining - sizes[item], shard))), high)
    return placed


def shard_documents(spark: SparkSession, docs: DataFrame, n_shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs (doc_id, text, ...)``.

    Give either the number of shards, which then end near equal in size, or
    a capacity in bytes, for as few shards as best-fit decreasing finds.  A
    row's size is its UTF-8 length plus 8.  ``slot`` numbers the rows of a
    shard from 0 without gaps.  A null text counts as an empty one; repeated
    rows and rows without a doc_id each get a slot of their own; an empty
    table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        spark,
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.md5(text).alias("group"),
        ),
        "shard-rows",
    )
    total, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    if capacity is None:
        capacity = max(1, math.ceil(total / n_shards))
    # At most PARTS groups for each shard are this large.
    least = max(1, capacity // PARTS)
    large = rows.groupBy("group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") >= least)
    # A group beyond the capacity of a shard is divided into pieces of about a sixteenth of a shard.
    pieces = F.when(F.col("bytes") > capacity, F.ceil(F.col("bytes") * 16 / capacity)).otherwise(F.lit(1))
    large = stored(spark, large.select("group", pieces.cast("long").alias("pieces")), "shard-groups")
    baskets = max(1, math.ceil(total / capacity)) * PARTS
    item = F.when(
        F.col("pieces").isNotNull(),
        F.concat_ws("/", "group", F.pmod(F.xxhash64("doc_id"), F.col("pieces")).cast("string")),
    ).otherwise(F.pmod(F.xxhash64("group"), F.lit(baskets)).cast("string"))
    items = rows.join(F.broadcast(large), "group", "left").withColumn("item", item)
    sizes = items.groupBy("item").agg(F.sum("size").alias("bytes")).orderBy("item").collect()
    shards = best_fit_decreasing([r["bytes"] for r in sizes], capacity, n_shards)
    placed = spark.createDataFrame([(r["item"], s) for r, s in zip(sizes, shards, strict=True)], "item string, shard int")

    cells = max(8, math.ceil(n_rows / (max(shards, default=0) + 1) / ROWS_PER_CELL))
    dealt = items.join(F.broadcast(placed), "item").select(
        "doc_id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)).alias("cell")
    )
    in_order = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        dealt.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "cell", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("before"))
    )
    numbered = dealt.withColumn(
        "in_cell", F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    )
    return numbered.join(before, ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("in_cell") - 1).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal size, with each row's shard and slot."""
    found = shard_documents(spark, read_table(spark, folder, "documents"), n_shards=24)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
