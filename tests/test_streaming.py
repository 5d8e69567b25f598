"""Streaming jobs end equal to their batch counterparts, across restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hackney.plans import feed, trips
from hackney.session import run_dir
from hackney.sources.tables import TRIP_SCHEMA, read_landed_lines, read_trips, read_vendor_map
from hackney.streaming import complaints as cstream
from hackney.streaming import enrichment
from hackney.streaming import landing as lstream
from hackney.streaming import trips as tstream
from hackney.streaming.runner import append_writer, run_available, snapshot_writer
from tests.oracle import assert_same_rows

JOBS = [
    (tstream, "streaming_hourly_pickup_centroid", "hourly_pickup_centroid"),
    (tstream, "streaming_longest_trip_per_vendor", "longest_trip_per_vendor"),
    (tstream, "streaming_vendor_trip_counts", "streaming_vendor_trip_counts"),
    (tstream, "streaming_trips_per_hour_window", "streaming_trips_per_hour_window"),
    (tstream, "streaming_trip_distinct", "trip_records_distinct"),
    (lstream, "streaming_trip_landing_ingest", "trip_csv_ingest"),
    (lstream, "streaming_trip_upsert", "trip_feed_upsert"),
    (enrichment, "streaming_landed_trip_enrichment", "streaming_landed_trip_enrichment"),
    (cstream, "streaming_complaint_word_counts", "complaint_word_counts"),
    (cstream, "streaming_complaint_label_counts", "streaming_complaint_label_counts"),
]


def _land(df, folder, n_files, prefix):
    """Write ``df`` as ``n_files`` Parquet files named ``prefix*`` in ``folder``."""
    df.repartition(n_files).write.mode("append").parquet(folder)
    return folder


def _split(df, fraction_seed=7):
    first, second = df.randomSplit([0.6, 0.4], seed=fraction_seed)
    return first, second


def test_running_aggregates_survive_restart(spark, sf001):
    source = run_dir(spark, "landing-trips")
    work = run_dir(spark, "restart")
    first, second = _split(read_trips(spark, sf001))
    vendors = read_vendor_map(spark, sf001)
    _land(first, source, 3, "trip_records")

    def run_once():
        stream = tstream.trip_stream(spark, source, glob="*.parquet")
        run_available(snapshot_writer(tstream.running_hourly_centroid(stream), f"{work}/centroid"), f"{work}/c1")
        stream = tstream.trip_stream(spark, source, glob="*.parquet")
        longest = tstream.running_longest_per_vendor(stream, vendors)
        run_available(snapshot_writer(longest, f"{work}/longest"), f"{work}/c2")
        stream = tstream.trip_stream(spark, source, glob="*.parquet")
        run_available(append_writer(tstream.distinct_trip_stream(stream), f"{work}/distinct"), f"{work}/c3")

    run_once()
    _land(second, source, 2, "trip_records")
    run_once()
    run_once()
    whole = read_trips(spark, sf001)
    assert_same_rows(spark.read.parquet(f"{work}/centroid").orderBy("hour_of_day").collect(),
                     trips.hourly_pickup_centroid(whole).collect(), ordered=True)
    assert_same_rows(spark.read.parquet(f"{work}/longest").collect(),
                     trips.longest_trip_per_vendor(whole, vendors).collect())
    assert_same_rows(spark.read.parquet(f"{work}/distinct").collect(),
                     trips.distinct_trips(whole).collect())


def test_landing_ingest_and_upsert_survive_restart(spark, sf001):
    source = run_dir(spark, "landing-lines")
    work = run_dir(spark, "restart-landing")
    lines = read_landed_lines(spark, sf001)
    files = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    half = files[: len(files) // 2]
    accepted_source = f"{work}/ingest/accepted"
    upsert = lstream.TripUpsertStream(spark, read_trips(spark, sf001), f"{work}/upsert")

    def ingest_once():
        stream = lstream.LandingIngestStream(spark, f"{work}/ingest")
        stream.run(lstream.landed_line_stream(spark, source, glob="*.parquet"))
        return stream

    def upsert_once(schema):
        upsert.run(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(accepted_source))

    lines.where(F.col("file_name").isin(half)).write.mode("append").parquet(source)
    ingest = ingest_once()
    schema = ingest.accepted().schema
    upsert_once(schema)
    lines.where(~F.col("file_name").isin(half)).write.mode("append").parquet(source)
    ingest_once()
    ingest_once()
    upsert_once(schema)
    upsert_once(schema)

    expected = feed.trip_csv_ingest_job(spark, sf001)
    assert_same_rows(ingest.accepted().collect(), expected.collect())
    assert_same_rows(ingest.quarantine().collect(), feed.trip_line_quarantine_job(spark, sf001).collect())
    merged = feed.trip_feed_upsert_job(spark, sf001).collect()
    assert_same_rows(upsert.table().collect(), merged)


def test_watermark_drops_only_late_rows(spark):
    """A row far behind the newest pickup of an earlier batch is dropped; windows still open are not emitted."""
    source, work = run_dir(spark, "late-trips"), run_dir(spark, "late-windows")

    def land(*starts):
        rows = [(i, dt.datetime.fromisoformat(start), *[None] * 6) for i, start in enumerate(starts)]
        spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        windows = tstream.watermarked_hour_windows(tstream.trip_stream(spark, source, glob="*.parquet"))
        run_available(append_writer(windows, f"{work}/out"), f"{work}/c")
        return {r.window_start.isoformat(): r.n_rows for r in spark.read.schema(windows.schema).parquet(f"{work}/out").collect()}

    land("2015-03-08T01:10:00", "2015-03-08T02:30:00", "2015-03-08T09:00:00")
    got = land("2015-03-08T02:40:00", "2015-03-08T08:10:00", "2015-03-08T15:00:00")
    assert got == {"2015-03-08T01:00:00": 1, "2015-03-08T02:00:00": 1, "2015-03-08T08:00:00": 1, "2015-03-08T09:00:00": 1}


def test_delta_results_survive_restart(spark, sf001):
    from hackney.streaming.runner import delta_writer, read_latest

    source = run_dir(spark, "landing-trips-delta")
    work = run_dir(spark, "restart-delta")
    first, second = _split(read_trips(spark, sf001), fraction_seed=11)
    _land(first, source, 3, "trip_records")

    def run_once():
        stream = tstream.trip_stream(spark, source, glob="*.parquet")
        run_available(delta_writer(tstream.hourly_windows(stream), f"{work}/windows"), f"{work}/c")

    run_once()
    _land(second, source, 2, "trip_records")
    run_once()
    got = read_latest(spark, f"{work}/windows", ["window_start"]).select("window_start", "n_rows", "mean_cost")
    assert_same_rows(got.collect(), tstream.hourly_windows(read_trips(spark, sf001)).collect())


def test_bounded_distinct_equals_exact_when_repeats_are_recent(spark, sf001):
    work = run_dir(spark, "bounded-distinct")
    stream = tstream.trip_stream(spark, sf001)
    bounded = tstream.distinct_trip_stream(stream, repeat_delay="400 days")
    run_available(append_writer(bounded, f"{work}/out"), f"{work}/c")
    got = spark.read.schema(bounded.schema).parquet(f"{work}/out")
    assert_same_rows(got.collect(), trips.distinct_trips(read_trips(spark, sf001)).collect())


def test_streams_over_an_empty_folder_return_empty_results(spark, sf001):
    from hackney.streaming.runner import delta_writer, read_latest

    source = run_dir(spark, "empty-landing")
    read_trips(spark, sf001).limit(0).write.parquet(source)
    work = run_dir(spark, "empty-results")
    windows = tstream.hourly_windows(tstream.trip_stream(spark, source, glob="*.parquet"))
    run_available(delta_writer(windows, f"{work}/w"), f"{work}/c")
    assert read_latest(spark, f"{work}/w", ["window_start"], windows.schema).count() == 0
    # Nothing has been ingested yet: both outputs read as empty tables.
    ingest = lstream.LandingIngestStream(spark, f"{work}/ingest")
    assert ingest.accepted().count() == 0 and ingest.quarantine().count() == 0


def test_stream_over_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(AnalysisException):
        tstream.streaming_trip_distinct_job(spark, str(tmp_path))


def test_landed_trips_meet_vendors_that_come_before_and_after(spark, sf0001):
    """Every second file lands first, whichever kind it is; two restarts follow."""
    source, state = run_dir(spark, "landing-pairs"), run_dir(spark, "pairs")
    lines = read_landed_lines(spark, sf0001)
    late = F.crc32("file_name") % 2 == 0
    for part in (lines.where(late), lines.where(~late), lines.limit(0)):
        part.coalesce(1).write.mode("append").parquet(source)
        matched = enrichment.stream_enrichment(spark, source, state, glob="*.parquet")
    assert_same_rows(matched.collect(), enrichment.enriched_pairs(lines, lines).collect())
