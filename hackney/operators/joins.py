"""Trip-vendor joins.

The vendor map is keyed by *trip* id, so it grows with the trips: it is never
force-broadcast.  Spark plans a sort-merge join on ``id`` at scale; adaptive
execution may still switch to a broadcast when the runtime size is small, and
splits skewed ``id`` partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_vendors(
    trips: DataFrame, vendors: DataFrame, drop_null_vendor: bool = False
) -> DataFrame:
    """Inner join of trips to their vendor map rows on ``id``.

    A trip with k rows and m map rows yields k*m rows; unmatched rows on
    either side vanish.  ``drop_null_vendor`` ignores map rows without a
    vendor, before the join.
    """
    mapped = vendors.select("id", "vendor")
    if drop_null_vendor:
        mapped = mapped.where(F.col("vendor").isNotNull())
    return trips.join(mapped, "id", "inner").select(*trips.columns, "vendor")


def vendor_row_counts(vendors: DataFrame) -> DataFrame:
    """The map's distinct ``(id, vendor)`` pairs with their number of rows, ``map_rows``.

    Joined to trips, they give one row per trip and vendor however often a pair is
    repeated; aggregates weigh that row with ``map_rows``.  Null vendors are dropped.
    """
    mapped = vendors.where(F.col("vendor").isNotNull())
    return mapped.groupBy("id", "vendor").agg(F.count("*").alias("map_rows"))


def weighted_mean(column: str, weight: str = "map_rows") -> Column:
    """Mean of the non-null values of ``column``, each counted ``weight`` times."""
    value, times = F.col(column), F.col(weight)
    return F.sum(value * times) / F.sum(F.when(value.isNotNull(), times))


def first_map_rows(vendors: DataFrame, n: int) -> DataFrame:
    """The first ``n`` map rows in ascending (id, vendor) order, null vendor first.

    Planned as a global top-k (``TakeOrderedAndProject``): each task keeps
    only its best ``n`` rows, so the result is bounded by ``n``.
    """
    ordered = vendors.select("id", "vendor").orderBy(
        F.col("id").asc(), F.col("vendor").asc_nulls_first()
    )
    return ordered.limit(n)


def join_limited(
    trips: DataFrame, selected: DataFrame, strategy: str | None = None
) -> DataFrame:
    """Join all trips to a small, size-bounded selection of map rows.

    ``strategy`` is ``None`` (the planner decides), ``"broadcast"`` or
    ``"merge"`` (sort-merge).  Only a side whose size is bounded, such as the
    output of :func:`first_map_rows`, may be broadcast.
    """
    right = selected if strategy is None else selected.hint(strategy)
    return trips.join(right, "id", "inner").select(*trips.columns, "vendor")
