"""Line readers for raw text and dump files.

``read_numbered_lines`` gives ``(path, line_no, line)`` rows with exact 1-based
line numbers; lines end at LF only, so carriage returns stay in the text.

Files of every size are split across tasks.  Within a task the rows of one
split arrive in file order, so a line's number is the number of lines in the
file's earlier splits plus its position in its own split.  Spark's text reader
drops a byte-order mark at the start of a file; a file that is two or three
bytes longer than its lines had one, and its first line gets it back.  The size
of a compressed file says nothing about its text, so there the mark stays off.
Bytes that are not UTF-8 become U+FFFD.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.sources.reports import unescaped

# Most splits whose line offsets are broadcast (a file name and four numbers,
# some 150 bytes each); more are joined by a shuffle.
MAX_BROADCAST_SPLITS = 200_000

# Names of files that the text reader decompresses.
COMPRESSED_NAME = r"(?i)\.(?:gz|bz2|deflate|snappy|lz4|zst|xz)$"


def read_numbered_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per line of every file under ``path``: ``path, line_no, line``.

    ``path`` in the result is the file name relative to ``path``.  A final line
    feed ends the last line; it does not start an empty one.  Empty files, and
    those of a byte-order mark alone, give no rows.
    """
    return _numbered_lines(spark, [path], qualified_root(spark, path), glob)


def read_numbered_lines_of_files(spark: SparkSession, files: list[str], root: str) -> DataFrame:
    """``read_numbered_lines`` over an explicit list of files; ``root`` (with a final '/') is cut off the paths."""
    # Characters of file patterns stand for themselves here.
    return _numbered_lines(spark, [re.sub(r"([\\{}\[\]*?])", r"\\\1", f) for f in files], root, None)


def read_joined_documents(spark: SparkSession, path: str) -> DataFrame:
    """``path, line_no, line`` of documents that share text files: each line follows its document's name and a tab.

    For collections of more documents than a file system takes as files.  The
    lines of a document stand together in one file and are numbered from 1, as
    they come.  Names are escaped as by ``reports.escaped``.
    """
    value = F.make_valid_utf8("line")
    text = raw_lines(spark, [path]).select(
        "file", "block", "id", F.substring_index(value, "\t", 1).alias("name"), F.substring(value, F.instr(value, "\t") + 1, F.lit(1 << 30)).alias("line")
    )
    per_split = text.groupBy("file", "name", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file", "name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1
    return text.join(per_split.select("file", "name", "block", start.alias("start")), ["file", "name", "block"]).select(
        unescaped(F.col("name")).alias("path"), (F.col("id") + F.col("start")).alias("line_no"), "line"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``line`` per line of every file under ``path``, blank lines kept."""
    return read_numbered_lines(spark, path).select("line")


def raw_lines(spark: SparkSession, paths: list[str], glob: str | None = None) -> DataFrame:
    """``file, block, size, id, line`` as the text reader gives them: without byte-order marks, bytes not checked.

    ``block`` is where the split of the file begins and ``size`` the file's
    length; ids of a split's lines rise in the order of the file.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.option("lineSep", "\n").format("text").load(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("_metadata.file_size").alias("size"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"),
    )


def had_mark(file: Column, size: Column, text_bytes: Column) -> Column:
    """Whether a file began with a byte-order mark, by its size and the bytes of its lines with a line feed each."""
    return (size - text_bytes).isin(2, 3) & ~file.rlike(COMPRESSED_NAME)


def _numbered_lines(spark: SparkSession, paths: list[str], root: str, glob: str | None) -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # Only names and lengths are listed here, not contents.
    files = reader.format("binaryFile").load(paths).agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")).first()
    text = raw_lines(spark, paths, glob).withColumnsRenamed({"size": "_size", "id": "_id"})
    per_split = text.groupBy("file", "block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"), F.sum(F.octet_length("line") + 1).alias("_bytes"), F.first("_size").alias("_size")
    )
    whole = Window.partitionBy("file")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select(
        "file", "block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        had_mark(F.col("file"), F.col("_size"), F.sum("_bytes").over(whole)).alias("_marked"),
    )
    split_bytes = _as_bytes(spark.conf.get("spark.sql.files.maxPartitionBytes", "128m"))
    # Spark makes smaller splits than this setting only to give every core one.
    if files["bytes"] // max(split_bytes, 1) + files["n"] + spark.sparkContext.defaultParallelism <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    number = (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint")
    valid = F.make_valid_utf8("line")
    # File names come URL-encoded, where a plus sign is itself.
    name = _one_slash(F.url_decode(F.replace(F.col("file"), F.lit("+"), F.lit("%2B"))))
    start = re.sub("^([a-z0-9]+:)/+", r"\1/", root)
    return text.drop("_size").join(offsets, ["file", "block"]).select(
        F.when(F.startswith(name, F.lit(start)), F.substring(name, len(start) + 1, 1 << 30)).otherwise(name).alias("path"),
        number.alias("line_no"),
        F.when(F.col("_marked") & (number == 1), F.concat(F.lit("\ufeff"), valid)).otherwise(valid).alias("line"),
    )


def _one_slash(name):
    """A file address with one slash after its scheme; ``file:/a`` and ``file:///a`` are the same."""
    return F.regexp_replace(name, "^([a-z0-9]+:)/+", "$1/")


def _as_bytes(value: str) -> int:
    """A Spark size setting such as ``134217728``, ``128m`` or ``1g`` in bytes."""
    text = value.strip().lower().rstrip("b")
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text)


def qualified_root(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` as the file sources report it, with a final '/'."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    qualified = fs.makeQualified(hpath).toString()
    return qualified.rstrip("/") + "/"
