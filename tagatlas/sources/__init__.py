"""Readers and writers: Parquet tables, raw dump files, reports and stored counts."""

from tagatlas.sources.tables import read_table, PHOTO_FIELDS, PHOTO_COLUMNS, COUNT_SCHEMA
from tagatlas.sources.files import read_numbered_lines, read_lines
from tagatlas.sources.reports import write_tsv, save_counts, load_counts, path_exists

__all__ = [
    "read_table",
    "PHOTO_FIELDS",
    "PHOTO_COLUMNS",
    "COUNT_SCHEMA",
    "read_numbered_lines",
    "read_lines",
    "write_tsv",
    "save_counts",
    "load_counts",
    "path_exists",
]
