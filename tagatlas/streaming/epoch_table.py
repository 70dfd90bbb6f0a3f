"""Tables written one partition per micro-batch, and their current view."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.sources.reports import path_exists

EPOCH = "epoch"


def write_epoch(batch: DataFrame, table: str, epoch_id: int) -> bool:
    """Write ``batch`` as partition ``epoch=epoch_id`` of ``table``; False when already committed.

    Dynamic partition overwrite publishes the partition at job commit, so a
    partition folder that exists belongs to a committed micro-batch.
    """
    spark = batch.sparkSession
    if path_exists(spark, f"{table}/{EPOCH}={epoch_id}"):
        return False
    (
        batch.withColumn(EPOCH, F.lit(epoch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(table)
    )
    return True


def read_epochs(spark: SparkSession, table: str) -> DataFrame | None:
    """All committed partitions of ``table`` with their ``epoch``, or None before the first."""
    if not path_exists(spark, table):
        return None
    try:
        return spark.read.parquet(table)
    except Exception as err:  # an empty folder has no schema to infer yet
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def latest_per_key(rows: DataFrame, keys: list[str], values: list[str], keep_epoch: bool = False) -> DataFrame:
    """For each key, the ``values`` of its row in the greatest epoch (and that epoch if asked)."""
    packed = F.struct(*[F.col(v) for v in values], F.col(EPOCH).alias("_e"))
    out = rows.groupBy(*keys).agg(F.max_by(packed, F.col(EPOCH)).alias("_v")).select(
        *keys, *[F.col(f"_v.{v}").alias(v) for v in values], F.col("_v._e").alias(EPOCH)
    )
    return out if keep_epoch else out.drop(EPOCH)


# Snapshots of a table's current view live in the sibling folder ``<table>__snapshots``.
SNAPSHOTS = "__snapshots"


def _snapshot_epochs(spark: SparkSession, table: str) -> list[int]:
    root = f"{table}{SNAPSHOTS}"
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith("upto=") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            found.append(int(name[len("upto="):]))
    return sorted(found)


def read_compacted(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows that decide the current view: the newest snapshot plus the epochs after it.

    Epoch partitions up to the snapshot are pruned by the partition filter,
    so reads do not grow with the age of the stream.
    """
    rows = read_epochs(spark, table)
    snaps = _snapshot_epochs(spark, table)
    if not snaps:
        return rows
    upto = snaps[-1]
    base = spark.read.parquet(f"{table}{SNAPSHOTS}/upto={upto}")
    if rows is None:
        return base
    newer = rows.where(F.col(EPOCH) > upto)
    return base.unionByName(newer.select(*base.columns))


def compact(spark: SparkSession, table: str, keys: list[str], values: list[str]) -> int | None:
    """Write the current view (latest row per key, with its epoch) as a new snapshot.

    Returns the epoch the snapshot covers, or None when there is nothing new.
    Existing partitions and snapshots are left as they are.
    """
    return compact_with(spark, table, lambda rows: latest_per_key(rows, keys, values, keep_epoch=True))


def compact_with(spark: SparkSession, table: str, reduce: Callable[[DataFrame], DataFrame]) -> int | None:
    """Write ``reduce`` of the deciding rows as a new snapshot; ``reduce`` keeps the epoch column."""
    rows = read_compacted(spark, table)
    if rows is None:
        return None
    upto = rows.agg(F.max(EPOCH)).first()[0]
    snaps = _snapshot_epochs(spark, table)
    if upto is None or (snaps and snaps[-1] >= upto):
        return None
    reduce(rows).withColumn(EPOCH, F.col(EPOCH).cast("bigint")).write.parquet(
        f"{table}{SNAPSHOTS}/upto={upto}"
    )
    return int(upto)


def committed_epochs(spark: SparkSession, table: str) -> list[int]:
    """The epochs with a committed partition, from the folder names alone."""
    if not path_exists(spark, table):
        return []
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(table)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{EPOCH}="
    return sorted(int(s.getPath().getName()[len(prefix):]) for s in fs.listStatus(base)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def read_last_epoch(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The rows of the greatest committed epoch (below ``before`` when given), reading that partition only."""
    epochs = [e for e in committed_epochs(spark, table) if before is None or e < before]
    if not epochs:
        return None
    return spark.read.parquet(f"{table}/{EPOCH}={epochs[-1]}").withColumn(EPOCH, F.lit(epochs[-1]).cast("bigint"))


__all__ = ["EPOCH", "write_epoch", "read_epochs", "read_compacted", "compact", "compact_with", "latest_per_key", "committed_epochs", "read_last_epoch"]
