"""Exact running sums and positions in a total order, without one-task windows.

An unpartitioned window (or one partitioned by a hot key) sends a whole group
to one task.  Here every row also carries a *bucket*: a value that never
decreases along the order (a range of line numbers, a hash prefix, a quantile
of an id).  Rows are windowed per (group, bucket), which spreads a hot group
over many tasks, and each bucket's offset is the sum of the buckets before it,
computed on the small table of per-bucket totals.  Dense row ids work alike, on
sorted ranges of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hackney.session import run_dir
from hackney.sources.tables import stage_parquet


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    value: Column,
    out_col: str,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over the rows before each row.

    Rows before means earlier in ``order`` within the same group (and the row
    itself when ``inclusive``).  ``bucket`` must be non-decreasing in
    ``order`` within a group, and ``order`` must be total.
    """
    return _running(df, group_cols, bucket, order, value, out_col, inclusive, "sum")


def running_max(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    value: Column,
    out_col: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out_col``: the largest non-null ``value`` up to each row, by default including it."""
    return _running(df, group_cols, bucket, order, value, out_col, inclusive, "max")


def _running(df, group_cols, bucket, order, value, out_col, inclusive, how):
    combine = F.sum if how == "sum" else F.max
    keyed = df.withColumn("_bucket", bucket).withColumn("_value", value)
    keys = [*group_cols, "_bucket"]
    totals = keyed.groupBy(*keys).agg(combine("_value").alias("_bucket_total"))
    earlier_buckets = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *keys, combine("_bucket_total").over(earlier_buckets).alias("_bucket_offset")
    )
    last = 0 if inclusive else -1
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, last
    )
    local = keyed.withColumn("_local", combine("_value").over(within))
    joined = local.join(offsets, keys, "inner")
    if how == "sum":
        result = F.coalesce(F.col("_bucket_offset"), F.lit(0)) + F.coalesce(
            F.col("_local"), F.lit(0)
        )
    else:
        result = F.greatest(F.col("_bucket_offset"), F.col("_local"))
    return joined.withColumn(out_col, result).drop(
        "_bucket", "_value", "_local", "_bucket_offset"
    )


def bucketize(df: DataFrame, column: str, splits: list[float], out_col: str) -> DataFrame:
    """Attach a bucket index found by binary search among sorted split points.

    Uses MLlib's JVM ``Bucketizer``; the index never decreases as the value
    grows, which is all :func:`running_sum` needs.
    """
    if not splits:
        return df.withColumn(out_col, F.lit(0.0))
    cast = df.withColumn("_bucket_input", F.col(column).cast("double"))
    bucketizer = Bucketizer(
        splits=[float("-inf"), *splits, float("inf")],
        inputCol="_bucket_input",
        outputCol=out_col,
        handleInvalid="keep",
    )
    return bucketizer.transform(cast).drop("_bucket_input")


def ordered_ranges(df: DataFrame, order_cols: Sequence[str], rows_per_range: int) -> DataFrame:
    """Sort ``df`` (ascending, nulls first) into ranges of about ``rows_per_range`` rows.

    Each range is one partition.  A number per row comes last in the order, so the
    copies of a value that very many rows share are split over several ranges.
    """
    n_ranges = max(1, -(-df.count() // rows_per_range))
    order = [*order_cols, "_copy"]
    numbered = df.withColumn("_copy", F.monotonically_increasing_id())
    return numbered.repartitionByRange(n_ranges, *order).sortWithinPartitions(*order).drop("_copy")


def dense_row_ids(
    df: DataFrame, order_cols: Sequence[str], out_col: str = "row_id", rows_per_range: int = 1_000_000
) -> DataFrame:
    """Number rows densely 0..n-1 in the ascending order of ``order_cols``.

    Equal rows get consecutive ids in an arbitrary order among themselves.  The
    sorted ranges are written once, with each row's number inside its range; the
    sizes of the ranges before it, one small row per range, give the rest.
    """
    # The upper bits of this id name the partition, the lower 33 count its rows.
    ranges = ordered_ranges(df, order_cols, rows_per_range).withColumn("_at", F.monotonically_increasing_id())
    rows = stage_parquet(ranges, run_dir(df.sparkSession, "row-ids"))
    rows = rows.withColumn("_range", F.shiftright("_at", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_range").agg(F.count("*").alias("_rows"))
    starts = sizes.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    placed = rows.join(F.broadcast(starts), "_range").withColumn(out_col, F.col("_start") + within)
    return placed.drop("_range", "_start", "_at")
