"""Landing-feed, staging and limited-join jobs against reference SQL and laws."""

from __future__ import annotations

import csv
import io
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from hackney.plans import feed, staging
from hackney.session import run_dir
from hackney.sources.tables import read_landed_lines, read_trips, table_path
from tests.oracle import assert_same_rows

FEED = [
    "trip_csv_ingest",
    "trip_line_quarantine",
    "vendor_csv_ingest",
    "landing_file_audit",
    "trip_feed_late_lines",
    "trip_feed_corrections",
    "complaint_raw_field_split",
    "trip_feed_upsert",
    "vendor_map_upsert",
]
STAGED = [
    "materialize_joined_trips",
    "materialize_enriched_trips",
    "staged_hourly_pickup_centroid",
    "staged_longest_trip_per_vendor",
    "limited_vendor_join",
    "limited_vendor_join_without_broadcast",
]


def test_rejected_and_accepted_cover_every_judged_line(spark, sf001):
    audit = feed.landing_file_audit_job(spark, sf001).collect()
    for row in audit:
        assert row.n_lines == row.n_blank + row.n_header + row.n_accepted + row.n_rejected


def _python_csv_records(tables_dir: str):
    """Brute force: rebuild each landed complaint file and parse it with the csv module."""
    con = duckdb.connect()
    path = os.path.join(tables_dir, "landed_lines.parquet")
    rows = con.execute(
        f"SELECT file_name, line_no, raw_line FROM read_parquet('{path}') "
        "WHERE starts_with(file_name, 'complaints_') ORDER BY file_name, line_no"
    ).fetchall()
    files: dict[str, list[tuple[int, str]]] = {}
    for name, line_no, raw in rows:
        files.setdefault(name, []).append((line_no, raw[:-1] if raw.endswith("\r") else raw))
    out = []
    for name, lines in files.items():
        # Track each record's first line while the csv reader consumes the text.
        text = "\n".join(raw for _, raw in lines)
        reader = csv.reader(io.StringIO(text, newline=""))
        starts = [no for no, _ in lines]
        consumed = 0
        first = True
        for record in reader:
            line_no = starts[consumed]
            consumed = reader.line_num
            if first:
                first = False
                continue
            if not record:
                continue
            fields = (record + [None, None, None])[:3]
            out.append((name, line_no, *[f if f else None for f in fields]))
    return out


def test_complaint_csv_ingest_matches_python_csv(spark, tables):
    got = feed.complaint_csv_ingest_job(spark, tables).collect()
    assert_same_rows(got, _python_csv_records(tables))


def test_incremental_ingest_survives_restarts(spark, sf001):
    lines = read_landed_lines(spark, sf001)
    state = run_dir(spark, "restart-test")
    initial = table_path(sf001, "trip_records")
    ingest = feed.IncrementalTripIngest(spark, initial, state)
    assert_same_rows(ingest.current_table().collect(), read_trips(spark, sf001).collect())
    names = lambda files: {r.file_name for r in files.collect()}
    files = names(ingest.pending_files(lines))
    first = lines.where(F.col("file_name").isin(list(files))).agg(F.min("arrived_at")).first()[0]
    ingest.run(lines, until=first)
    done = names(ingest.finished_files())
    assert done and done < files
    before = ingest.current_table().collect()
    # A stop inside the next run: its lines are written, but its files are not recorded.
    ingest.write_lines(lines, ingest.pending_files(lines), "run-stopped")
    assert_same_rows(ingest.current_table().collect(), before)
    resumed = feed.IncrementalTripIngest(spark, initial, state)
    assert names(resumed.pending_files(lines)) == files - done
    for _ in range(2):
        resumed.run(lines)
        assert names(resumed.pending_files(lines)) == set()
        assert resumed.finished_files().count() == len(files)
        expected = feed.trip_feed_upsert_job(spark, sf001)
        assert_same_rows(resumed.current_table().collect(), expected.collect())
        quarantine = feed.trip_line_quarantine_job(spark, sf001)
        assert_same_rows(resumed.quarantine().collect(), quarantine.collect())


def test_incremental_ingest_job_resumes_from_its_state(spark, sf0001):
    state = run_dir(spark, "resumed-job")
    runs = [feed.incremental_landing_ingest_restart_job(spark, sf0001, state).collect() for _ in range(2)]
    assert_same_rows(runs[0], feed.trip_feed_upsert_job(spark, sf0001).collect())
    assert_same_rows(runs[1], runs[0])


def test_broadcast_setting_is_scoped_to_the_job(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    trips = spark.read.parquet(table_path(sf001, "trip_records"))
    vendors = spark.read.parquet(table_path(sf001, "trip_vendor_map"))
    _, plan_off = staging.limited_vendor_join_without_broadcast(
        trips, vendors, run_dir(spark, "plan-test")
    )
    _, plan_on = staging.limited_vendor_join(trips, vendors, run_dir(spark, "plan-test"))
    assert "SortMergeJoin" in plan_off and "BroadcastHashJoin" not in plan_off
    assert "BroadcastHashJoin" in plan_on
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before


@pytest.mark.parametrize("job", [
    staging.materialize_joined_trips_job, staging.materialize_enriched_trips_job,
    feed.trip_feed_upsert_job, feed.vendor_map_upsert_job,
])
def test_a_second_run_replaces_the_stored_output(spark, sf0001, tmp_path, job):
    path = str(tmp_path / "stored")
    first = job(spark, sf0001, path).collect()
    assert_same_rows(job(spark, sf0001, path).collect(), first)
    assert_same_rows(spark.read.parquet(path).collect(), first)
    folders = {job(spark, sf0001).inputFiles()[0].rpartition("/")[0] for _ in range(2)}
    assert len(folders) == 1
