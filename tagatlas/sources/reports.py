"""Report and count writers.

Reports are unquoted tab-separated text: ``concat_ws`` of the columns written
with the text source, so nothing is quoted, escaped or trimmed.  Writers use
Spark's default save mode and therefore refuse to overwrite an existing
folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagatlas.sources.tables import COUNT_SCHEMA


def tsv_line(*cols: str | Column) -> Column:
    """Columns joined by tabs, numbers in decimal, with no quoting or escaping."""
    return F.concat_ws("\t", *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols])


def write_tsv(df: DataFrame, path: str, columns: list[str], order_by: list[Column] | None = None) -> None:
    """Write ``columns`` of ``df`` as tab-separated lines under the new folder ``path``.

    With ``order_by`` the rows are sorted globally (range partitioning), so the
    part files read in name order give the lines in that order.
    """
    if order_by:
        df = df.orderBy(*order_by)
    lines = df.select(tsv_line(*columns).alias("value"))
    lines.write.option("lineSep", "\n").text(path)


# Where fields can hold any text or none, these characters are written as a backslash and a letter, and null as \\N.
_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def escaped(text: Column) -> Column:
    """Any text or null as text without tabs and line breaks."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for raw, written in _ESCAPES.items():
        text = F.replace(text, F.lit(raw), F.lit(written))
    return F.coalesce(text, F.lit("\\N"))


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""

    def plain(piece: Column) -> Column:
        for raw, written in _ESCAPES.items():
            piece = F.replace(piece, F.lit(written), F.lit(raw))
        return piece

    return F.when(text != "\\N", F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\"))


def write_fields(df: DataFrame, path: str) -> None:
    """Write all columns of ``df`` as lines of escaped, tab-separated fields under the new folder ``path``."""
    df.select(F.concat_ws("\t", *[escaped(F.col(c).cast("string")) for c in df.columns]).alias("value")).write.option("lineSep", "\n").text(path)


def read_fields(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what ``write_fields`` wrote, in the types of ``schema``."""
    fields = F.split("value", "\t")
    return spark.read.option("lineSep", "\n").text(path).select(*[unescaped(F.get(fields, i)).cast(f.dataType).alias(f.name) for i, f in enumerate(schema)])


def save_counts(counts: DataFrame, path: str) -> None:
    """Store typed ``(country, tag, n)`` rows as Parquet at the new folder ``path``."""
    counts.select(
        F.col("country").cast("string"), F.col("tag").cast("string"), F.col("n").cast("bigint")
    ).write.parquet(path)


def load_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read counts stored by ``save_counts`` with the fixed count schema."""
    return spark.read.schema(COUNT_SCHEMA).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def refuse_existing(spark: SparkSession, *paths: str | None) -> None:
    """Raise an error if one of the output folders exists already."""
    for path in paths:
        if path and path_exists(spark, path):
            raise FileExistsError(f"output path already exists: {path}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
