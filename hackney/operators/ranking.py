"""Arg-max and top-k, overall and per group.

Per-group forms use ``row_number() <= n``.  Spark plans these with a partial
``WindowGroupLimit`` before the shuffle, so each map task sends at most ``n``
rows per group: a group holding a third of all rows still ships only ``n``
rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, ranked 1..n."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.where(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """One row per group: the first in ``order`` (a total order breaks ties)."""
    return top_n_per_group(df, group_cols, order, 1, "_rank").drop("_rank")


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows overall, ranked 1..n.

    ``orderBy().limit(n)`` is a distributed top-k; the ranking window then
    runs over at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    window = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(window))


def longest_first(distance_col: str = "distance_km") -> list[Column]:
    """Order for 'longest trip': distance descending, lowest id, then shortest
    duration with unknown durations last."""
    return [
        F.col(distance_col).desc(),
        F.col("id").asc(),
        F.col("duration_s").asc_nulls_last(),
    ]
