"""Landed trips joined to their landed vendor lines while both still arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.operators.filters import usable_trips
from hackney.plans.trips import enrich_trips
from hackney.session import run_dir, sql_conf
from hackney.sources import landing
from hackney.streaming.landing import landed_line_stream
from hackney.streaming.runner import append_writer, read_result, run_available

# Waiting lines are kept on the executors' disks, since any of them may wait for ever.
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def enriched_pairs(trip_lines: DataFrame, vendor_lines: DataFrame) -> DataFrame:
    """One row per landed trip line and landed vendor line of the same id.

    Both inputs may be streams.  Distance and duration are computed before the join, so a
    trip line waits with its result only.  There is no watermark: no line is ever too late.
    """
    trips = enrich_trips(usable_trips(landing.accepted_trips(landing.classify_trip_lines(trip_lines)))).select(
        F.col("file_name").alias("trip_file"), F.col("line_no").alias("trip_line"),
        "id", "start_ts", "distance_km", "duration_s",
    )
    vendors = landing.accepted_vendors(landing.classify_vendor_lines(vendor_lines)).select(
        F.col("file_name").alias("vendor_file"), F.col("line_no").alias("vendor_line"), "id", "vendor"
    )
    return trips.join(vendors, "id").select(
        "trip_file", "trip_line", "vendor_file", "vendor_line", "id", "vendor", "start_ts", "distance_km", "duration_s"
    )


def stream_enrichment(spark: SparkSession, source_dir: str, state_dir: str, glob: str | None = None) -> DataFrame:
    """Match everything that has landed so far; return all pairs found up to now.

    ``state_dir`` holds the table of matched trips, the progress and the lines that still
    wait.  The next call with it reads only new files.
    """
    pairs = enriched_pairs(
        landed_line_stream(spark, source_dir, glob), landed_line_stream(spark, source_dir, glob)
    )
    with sql_conf(spark, {"spark.sql.streaming.stateStore.providerClass": ROCKS_DB}):
        run_available(append_writer(pairs, f"{state_dir}/matched"), f"{state_dir}/checkpoint")
    return read_result(spark, f"{state_dir}/matched", pairs.schema)


def streaming_landed_trip_enrichment_job(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Landed trips with vendor, distance and duration, matched as their lines arrive."""
    return stream_enrichment(spark, tables_dir, state_dir or run_dir(spark, "stream-enrichment"))
