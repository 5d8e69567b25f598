"""Running trip aggregates over a stream of trip records."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.time import event_time, hour_of_day, hour_start, wall_clock_from_event_time
from hackney.operators.filters import usable_trips
from hackney.operators.joins import join_vendors, vendor_row_counts
from hackney.plans.trips import enrich_trips
from hackney.session import run_dir
from hackney.sources.tables import TRIP_COLUMNS, TRIP_SCHEMA, read_vendor_map
from hackney.streaming.runner import (
    FILES_PER_BATCH,
    append_writer,
    delta_writer,
    file_stream,
    read_latest,
    read_result,
    run_available,
    snapshot_writer,
    table_stream,
)


def trip_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The trip table below ``source_dir`` as a stream, or the files that ``glob`` matches."""
    if glob is None:
        return table_stream(spark, source_dir, "trip_records", max_files_per_trigger)
    return file_stream(spark, source_dir, TRIP_SCHEMA, glob, max_files_per_trigger)


def partitioned_vendor_map(vendors: DataFrame) -> DataFrame:
    """The static side of the stream-static joins, prepared once per run.

    The distinct pairs of id and vendor, with their number of rows, are
    hash-partitioned by ``id`` into the session's shuffle partitions and persisted
    on disk.  Each micro-batch then shuffles
    only its own trips to meet the map; the map, which grows with the trips,
    is neither rescanned nor reshuffled per batch.  Release it with
    ``unpersist()`` when the stream stops.
    """
    n = int(vendors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return vendor_row_counts(vendors).repartition(n, "id").persist(StorageLevel.DISK_ONLY)


def running_hourly_centroid(trips: DataFrame) -> DataFrame:
    """Mean pickup position per hour of day; late rows count like any other."""
    return usable_trips(trips).groupBy(hour_of_day("start_ts").alias("hour_of_day")).agg(
        F.avg("lon_start").alias("avg_lon"), F.avg("lat_start").alias("avg_lat")
    )


def running_longest_per_vendor(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Each vendor's longest trip so far, against the static vendor map.

    The state per vendor is one struct ordered by distance, then lowest id,
    then shortest known duration, so the aggregate is a plain ``max``.
    """
    joined = enrich_trips(usable_trips(join_vendors(trips, vendors, drop_null_vendor=True)))
    key = F.struct(
        F.col("distance_km").alias("distance_km"),
        (-F.col("id")).alias("neg_id"),
        F.col("duration_s").isNotNull().alias("known"),
        (-F.col("duration_s")).alias("neg_duration"),
    )
    best = joined.groupBy("vendor").agg(F.max(key).alias("best"))
    return best.select(
        "vendor",
        (-F.col("best.neg_id")).alias("id"),
        F.col("best.distance_km").alias("distance_km"),
        (-F.col("best.neg_duration")).alias("duration_s"),
    )


def running_vendor_counts(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Usable joined rows per vendor; ``vendors`` comes from :func:`partitioned_vendor_map`."""
    joined = usable_trips(trips).join(vendors, "id")
    return joined.groupBy("vendor").agg(F.sum("map_rows").alias("n_trips"))


def hourly_windows(trips: DataFrame) -> DataFrame:
    """Rows and mean fare per one-hour window of pickup time, nothing dropped."""
    return trips.groupBy(hour_start("start_ts").alias("window_start")).agg(
        F.count("*").alias("n_rows"), F.avg("cost").alias("mean_cost")
    )


def watermarked_hour_windows(trips: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly window counts emitted once the watermark passes the window's end.

    Rows later than ``delay`` behind the newest pickup seen are dropped, so
    the state holds only the windows still open.
    """
    timed = trips.withColumn("_event_time", event_time("start_ts")).withWatermark("_event_time", delay)
    counts = timed.groupBy(F.window("_event_time", "1 hour").alias("w")).agg(F.count("*").alias("n_rows"))
    return counts.select(
        wall_clock_from_event_time("w.start").alias("window_start"),
        wall_clock_from_event_time("w.end").alias("window_end"),
        "n_rows",
    )


def distinct_trip_stream(trips: DataFrame, repeat_delay: str | None = None) -> DataFrame:
    """Pass each distinct row once.

    By default a repeat is dropped however late it arrives, so the state
    keeps every distinct row seen.  With ``repeat_delay`` (e.g. ``"2 days"``)
    the state is bounded instead: a repeat is dropped only while its pickup
    time is within the delay of the newest pickup seen.
    """
    rows = trips.select(*TRIP_COLUMNS)
    if repeat_delay is None:
        return rows.dropDuplicates()
    timed = rows.withColumn("_event_time", event_time("start_ts")).withWatermark(
        "_event_time", repeat_delay
    )
    return timed.dropDuplicatesWithinWatermark(list(TRIP_COLUMNS)).drop("_event_time")


# ---------------------------------------------------------------------------
# Jobs: stream the trip table of a tables folder to completion.  Called again with
# the same ``state_dir``, a job reads only files that are new and continues its result.


def _run_snapshot(spark: SparkSession, name: str, result: DataFrame, state_dir: str | None) -> DataFrame:
    work = state_dir or run_dir(spark, name)
    run_available(snapshot_writer(result, f"{work}/result"), f"{work}/checkpoint")
    return read_result(spark, f"{work}/result", result.schema)


def streaming_hourly_pickup_centroid_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running mean pickup position per hour of day over a stream of trips."""
    result = _run_snapshot(spark, "stream-centroid", running_hourly_centroid(trip_stream(spark, tables_dir)), state_dir)
    return result.orderBy("hour_of_day")


def streaming_longest_trip_per_vendor_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running longest trip per vendor over a stream of trips and the static vendor map."""
    vendors = partitioned_vendor_map(read_vendor_map(spark, tables_dir))
    try:
        stream = trip_stream(spark, tables_dir)
        return _run_snapshot(spark, "stream-longest", running_longest_per_vendor(stream, vendors), state_dir)
    finally:
        vendors.unpersist()


def streaming_vendor_trip_counts_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running usable-trip counts per vendor over a stream of trips."""
    vendors = partitioned_vendor_map(read_vendor_map(spark, tables_dir))
    try:
        stream = trip_stream(spark, tables_dir)
        return _run_snapshot(spark, "stream-vendor-counts", running_vendor_counts(stream, vendors), state_dir)
    finally:
        vendors.unpersist()


def streaming_trips_per_hour_window_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Hour windows grow with the time span, so batches write only the
    windows they changed."""
    work = state_dir or run_dir(spark, "stream-hour-windows")
    windows = hourly_windows(trip_stream(spark, tables_dir))
    run_available(delta_writer(windows, f"{work}/result"), f"{work}/checkpoint")
    latest = read_latest(spark, f"{work}/result", ["window_start"], windows.schema)
    return latest.select("window_start", "n_rows", "mean_cost")


def streaming_hour_windows_with_watermark_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Hourly pickup windows finalised by a watermark; rows later than it are dropped."""
    work = state_dir or run_dir(spark, "stream-watermark")
    result = watermarked_hour_windows(trip_stream(spark, tables_dir))
    run_available(append_writer(result, f"{work}/result"), f"{work}/checkpoint")
    return read_result(spark, f"{work}/result", result.schema)


def streaming_trip_distinct_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """A stream of trip rows with exact repeats dropped."""
    work = state_dir or run_dir(spark, "stream-distinct")
    result = distinct_trip_stream(trip_stream(spark, tables_dir))
    run_available(append_writer(result, f"{work}/result"), f"{work}/checkpoint")
    return read_result(spark, f"{work}/result", result.schema)
