"""Coordinate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number spellings of programming languages that a cast accepts but decimal text does not have.
NOT_DECIMAL_PATTERN = r"(?i)0x|inf|[0-9.][df]\s*$"


def parse_degrees(text: Column) -> Column:
    """Decimal text to a double; white space around is allowed and 'NaN' is NaN.

    Text that does not parse gives null, as do numbers with a type suffix
    (``12.5d``), in hexadecimal, and the names of infinity.  There is no range check.
    """
    return F.when(~text.rlike(NOT_DECIMAL_PATTERN), text.try_cast("double"))


def centre_distance(lat: Column, lon: Column, centre_lat: Column, centre_lon: Column) -> Column:
    """Planar distance in degrees from a point to a box centre.

    Written as ``sqrt(dlat * dlat + dlon * dlon)`` in double arithmetic, with
    the differences taken centre minus point, so that near-ties between boxes
    break the same way every time.
    """
    dlat = centre_lat - lat
    dlon = centre_lon - lon
    return F.sqrt(dlat * dlat + dlon * dlon)
