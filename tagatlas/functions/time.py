"""Time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Seconds from the epoch to the start of year 1 and the end of year 9999; times outside are taken for errors.
MIN_SECONDS, MAX_SECONDS = -62_135_596_800, 253_402_300_799


def epoch_seconds(text: Column) -> Column:
    """Epoch seconds stored as text to a number; null unless the text is an integer in range."""
    seconds = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    return F.when(seconds.between(MIN_SECONDS, MAX_SECONDS), seconds)


def epoch_seconds_to_timestamp(text: Column) -> Column:
    """Epoch seconds stored as text to a timestamp; null unless the text is an integer in range."""
    return F.timestamp_seconds(epoch_seconds(text))


def epoch_seconds_to_utc_date(text: Column) -> Column:
    """The UTC calendar date of epoch seconds stored as text, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds(text) / F.lit(86400)).cast("int"))


# How the dumps write a time; this one stands for an unknown time.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.0$"
UNKNOWN_TIME = "1970-01-01 00:00:00.0"


def dump_time(text: Column) -> Column:
    """Text like ``2012-03-04 05:06:07.0`` as a UTC timestamp; null for other text and times that do not exist."""
    return F.when(text.rlike(TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))
