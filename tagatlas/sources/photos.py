"""Photo dump files read as 23-field records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagatlas.operators.ingest import parse_photo_lines, quarantine_lines
from tagatlas.sources.files import read_numbered_lines


def read_photos(spark: SparkSession, path: str, on_error: str = "quarantine") -> DataFrame:
    """Records of the tab-separated dump files under ``path``: ``path, line_no`` and the 23 fields.

    Unusable lines are left out (see ``read_photo_quarantine``), or stop the
    job with ``on_error='fail'``.
    """
    return parse_photo_lines(read_numbered_lines(spark, path), on_error=on_error)


def read_photo_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The dump lines under ``path`` that cannot be used: ``path, line_no, reason, line``."""
    return quarantine_lines(read_numbered_lines(spark, path))
