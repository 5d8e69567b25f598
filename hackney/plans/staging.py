"""The Parquet route and the join-planning experiments.

Staged jobs write an intermediate table once and answer later queries from
the columnar copy.  The limited-join experiments stage both inputs, then join
every trip to the first n map rows, once with the planner free to broadcast
and once with automatic broadcasting switched off for that job alone.
"""

from __future__ import annotations

import contextlib
import io
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.operators.filters import usable_trips
from hackney.operators.joins import first_map_rows, join_limited, join_vendors
from hackney.plans.trips import enrich_trips, longest_per_vendor, mean_pickup_by_hour
from hackney.session import output_dir, run_dir, sql_conf
from hackney.sources.tables import read_trips, read_vendor_map, save_bucketed, stage_parquet


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """The physical plan Spark chose for ``df``, as text."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


def materialize_joined_trips(trips: DataFrame, vendors: DataFrame, path: str) -> DataFrame:
    """Join trips to vendors (null vendors kept), keep usable rows, write them
    as Parquet at ``path`` (replacing earlier output) and read them back."""
    return stage_parquet(usable_trips(join_vendors(trips, vendors)), path)


def materialize_enriched_trips(trips: DataFrame, vendors: DataFrame, path: str) -> DataFrame:
    """As :func:`materialize_joined_trips`, plus distance and duration."""
    return stage_parquet(enrich_trips(usable_trips(join_vendors(trips, vendors))), path)


def staged_hourly_pickup_centroid(trips: DataFrame, vendors: DataFrame, path: str) -> DataFrame:
    return mean_pickup_by_hour(materialize_joined_trips(trips, vendors, path))


def staged_longest_trip_per_vendor(trips: DataFrame, vendors: DataFrame, path: str) -> DataFrame:
    staged = materialize_enriched_trips(trips, vendors, path)
    return longest_per_vendor(staged.where(F.col("vendor").isNotNull()))


def limited_vendor_join(
    trips: DataFrame, vendors: DataFrame, work_dir: str, n: int = 100
) -> tuple[DataFrame, str]:
    """Stage both inputs, then join all trips to the first ``n`` map rows.

    The planner is free to choose; the selected side is bounded by ``n``
    rows, so a broadcast is safe.  Returns the rows and the chosen plan.
    """
    staged_trips = stage_parquet(trips, f"{work_dir}/trips")
    staged_map = stage_parquet(vendors, f"{work_dir}/vendors")
    joined = join_limited(staged_trips, first_map_rows(staged_map, n))
    return joined, plan_text(joined)


def limited_vendor_join_without_broadcast(
    trips: DataFrame, vendors: DataFrame, work_dir: str, n: int = 100
) -> tuple[DataFrame, str]:
    """The same join, run with automatic broadcast joins disabled.

    The setting applies to this job only: the join is executed (its rows are
    written) while the setting holds, and the session is restored after.
    """
    staged_trips = stage_parquet(trips, f"{work_dir}/trips")
    staged_map = stage_parquet(vendors, f"{work_dir}/vendors")
    with sql_conf(spark_of(trips), {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = join_limited(staged_trips, first_map_rows(staged_map, n))
        plan = plan_text(joined)
        result = stage_parquet(joined, f"{work_dir}/joined")
    return result, plan


def bucket_trips_and_vendors(
    trips: DataFrame, vendors: DataFrame, work_dir: str, n_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Write trips and the vendor map bucketed by ``id`` into ``n_buckets``.

    Done once, it lets every later trip-vendor join skip the shuffle of both
    sides; the table names are unique to this call.
    """
    suffix = uuid.uuid4().hex[:12]
    bucketed_trips = save_bucketed(trips, f"trips_{suffix}", f"{work_dir}/trips", "id", n_buckets)
    bucketed_vendors = save_bucketed(vendors, f"vendors_{suffix}", f"{work_dir}/vendors", "id", n_buckets)
    return bucketed_trips, bucketed_vendors


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


# ---------------------------------------------------------------------------
# Jobs over a tables folder.  Staged tables replace those of the job's last run.


def materialize_joined_trips_job(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Trips joined to vendors with usable coordinates, written as Parquet and read back."""
    path = path or output_dir(spark, "joined-trips", tables_dir)
    trips, vendors = read_trips(spark, tables_dir), read_vendor_map(spark, tables_dir)
    return materialize_joined_trips(trips, vendors, path)


def materialize_enriched_trips_job(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Joined, usable trips with distance and duration, written as Parquet and read back."""
    path = path or output_dir(spark, "enriched-trips", tables_dir)
    trips, vendors = read_trips(spark, tables_dir), read_vendor_map(spark, tables_dir)
    return materialize_enriched_trips(trips, vendors, path)


def staged_hourly_pickup_centroid_job(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """The hourly pickup centroid computed from a staged Parquet copy of the joined trips."""
    path = path or output_dir(spark, "hourly-centroid-trips", tables_dir)
    trips, vendors = read_trips(spark, tables_dir), read_vendor_map(spark, tables_dir)
    return staged_hourly_pickup_centroid(trips, vendors, path)


def staged_longest_trip_per_vendor_job(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Each vendor's longest trip computed from a staged Parquet copy of the enriched trips."""
    path = path or output_dir(spark, "longest-trip-trips", tables_dir)
    trips, vendors = read_trips(spark, tables_dir), read_vendor_map(spark, tables_dir)
    return staged_longest_trip_per_vendor(trips, vendors, path)


def limited_vendor_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trips joined to the first 100 map rows, the planner free to
    broadcast; both inputs staged as Parquet first."""
    rows, plan = limited_vendor_join(
        read_trips(spark, tables_dir), read_vendor_map(spark, tables_dir), run_dir(spark, "limited-join")
    )
    print(f"Limited vendor join plan:\n{plan}")
    return rows


def limited_vendor_join_without_broadcast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same limited join, executed with automatic broadcast joins off for this job."""
    rows, plan = limited_vendor_join_without_broadcast(
        read_trips(spark, tables_dir), read_vendor_map(spark, tables_dir), run_dir(spark, "limited-join")
    )
    print(f"Limited vendor join plan, broadcast disabled:\n{plan}")
    return rows
