"""Row filters for trip records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COORDINATE_COLUMNS = ("lon_start", "lat_start", "lon_end", "lat_end")


def nonzero_coordinates(columns: Sequence[str] = COORDINATE_COLUMNS) -> Column:
    """True when every listed coordinate is non-null and not 0.0.

    Zero marks a missing position.  Implausible values (swapped axes,
    longitudes between 0 and 1) pass; they are data, not missing.
    """
    tests = [F.col(c).isNotNull() & (F.col(c) != 0.0) for c in columns]
    return reduce(lambda left, right: left & right, tests)


def usable_trips(
    trips: DataFrame, columns: Sequence[str] = COORDINATE_COLUMNS
) -> DataFrame:
    """Trips whose listed coordinates are all present and non-zero.

    The predicate is a plain comparison on typed columns, so it is pushed
    into the Parquet scan.
    """
    return trips.where(nonzero_coordinates(columns))
