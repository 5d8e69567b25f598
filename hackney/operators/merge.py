"""Latest-wins merges of a feed into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from hackney.operators.ranking import first_per_group


def latest_per_key(
    feed: DataFrame, key_cols: Sequence[str], recency: Sequence[Column]
) -> DataFrame:
    """One row per key: the first in ``recency`` (give it descending columns).

    The per-group limit runs before the shuffle, so a key repeated a billion
    times still moves one row per map task.
    """
    return first_per_group(feed, key_cols, recency)


def replace_by_key(
    table: DataFrame, winners: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Rows of ``table`` whose key has no winner, plus every winner.

    Keys absent from the table are inserted once; a known key's rows, however
    many, are replaced by its one winner.  Applying the same winners again
    gives the same table.
    """
    keys = winners.select(*key_cols).distinct()
    kept = table.join(keys, list(key_cols), "left_anti")
    return kept.unionByName(winners.select(*table.columns))
