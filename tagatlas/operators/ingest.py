"""Parsing raw tab-separated dump lines into 23-field photo records.

Clean-up of a line: one final comma and the white space around it is
removed, then every character <= U+0020 at both ends, then the line is split
on tabs.  A missing first field therefore shifts every field left; fields are
taken by position regardless, as the dump readers always did.

Lines that cannot be used go to a quarantine with a reason instead of
failing the whole job:

* ``short``: fewer than 12 fields (blank and white-space-only lines too);
* ``bad_coordinate``: fields 8, 10 and 11 all non-empty but field 10 or 11
  is not a decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.geo import parse_degrees
from tagatlas.functions.strings import strip_final_comma, trim_control
from tagatlas.operators.common import fail_rows, with_computed_once
from tagatlas.sources.tables import PHOTO_FIELDS

MIN_FIELDS = 12
_TAGS, _LON, _LAT = 8, 10, 11


def _fields(line: Column) -> Column:
    return F.split(trim_control(strip_final_comma(line)), "\t")


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_fields`` (the split line) and ``reason`` (null for a usable line)."""
    fields = F.col("_fields")

    def field(i: int) -> Column:
        return F.get(fields, i)

    def filled(i: int) -> Column:
        return field(i).isNotNull() & (field(i) != "")

    bad_number = parse_degrees(field(_LON)).isNull() | parse_degrees(field(_LAT)).isNull()
    reason = (
        F.when(F.size(fields) < MIN_FIELDS, F.lit("short"))
        .when(filled(_TAGS) & filled(_LON) & filled(_LAT) & bad_number, F.lit("bad_coordinate"))
    )
    return with_computed_once(lines, "_fields", _fields(F.col(line))).withColumn("reason", reason)


def parse_photo_lines(lines: DataFrame, on_error: str = "quarantine", keep: list[str] | None = None) -> DataFrame:
    """Usable lines as records: ``keep`` columns (default path, line_no) then the 23 fields.

    Absent trailing fields are null; fields past the 23rd are ignored.  With
    ``on_error='fail'`` the job raises at the first unusable line instead.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    keep = keep if keep is not None else [c for c in ("path", "line_no") if c in lines.columns]
    classified = classify_lines(lines)
    if on_error == "fail":
        message = F.concat(F.lit("unusable dump line ("), F.col("reason"), F.lit("): "), F.col("line"))
        usable = fail_rows(classified, "_fields", F.col("reason").isNotNull(), message)
    else:
        usable = classified.where(F.col("reason").isNull())
    return usable.select(*keep, *[F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(PHOTO_FIELDS)])


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Unusable lines: ``path, line_no, reason, line`` with the original line text."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select("path", "line_no", "reason", "line")
