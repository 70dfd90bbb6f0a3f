"""Column expressions shared by the operators.  All are Spark built-ins."""

from tagatlas.functions.strings import (
    CONTROL_CHARS,
    split_dropping_trailing,
    strip_final_comma,
    trim_control,
    clean_token,
    form_decode,
)
from tagatlas.functions.geo import parse_degrees, centre_distance
from tagatlas.functions.time import epoch_seconds_to_timestamp

__all__ = [
    "CONTROL_CHARS",
    "split_dropping_trailing",
    "strip_final_comma",
    "trim_control",
    "clean_token",
    "form_decode",
    "parse_degrees",
    "centre_distance",
    "epoch_seconds_to_timestamp",
]
