"""Column expressions used by the jobs; all run inside whole-stage codegen."""

from hackney.functions.geo import grid_cell, haversine_km
from hackney.functions.text import label_of, tokenize
from hackney.functions.time import (
    duration_seconds,
    hour_of_day,
    month_start,
    parse_timestamp,
    trip_date,
)
from hackney.functions.udf import typed_udf, vectorized_udf

__all__ = [
    "duration_seconds",
    "grid_cell",
    "haversine_km",
    "hour_of_day",
    "label_of",
    "month_start",
    "parse_timestamp",
    "tokenize",
    "trip_date",
    "typed_udf",
    "vectorized_udf",
]
