"""Physical plans: filters reach the scan, per-group limits run before the
shuffle, and no Python runs except in the caller-supplied UDF."""

from __future__ import annotations

import pytest

from hackney.plans import staging, text, trips
from hackney.plans.staging import plan_text
from hackney.streaming import trips as trip_streams

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")

NATIVE_JOBS = [
    (trips, "hourly_pickup_centroid"),
    (trips, "longest_trip_per_vendor"),
    (trips, "vendor_trip_summary"),
    (trips, "top3_longest_trips_per_vendor"),
    (trips, "duplicate_trip_ids"),
    (trips, "approx_distinct_pickup_cells"),
    (text, "approx_vocabulary_heavy_hitters"),
    (text, "complaint_word_counts"),
    (text, "complaint_tfidf_weights"),
    (text, "complaint_tokens"),
]


@pytest.mark.parametrize("module,name", NATIVE_JOBS, ids=[n for _, n in NATIVE_JOBS])
def test_no_python_in_native_jobs(spark, sf001, module, name):
    plan = plan_text(getattr(module, f"{name}_job")(spark, sf001))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


@pytest.mark.parametrize("module,name", [
    (trips, "hot_pickup_cells_top_20"), (text, "complaint_label_counts"), (text, "approx_distinct_terms_per_label"),
])
def test_source_table_is_read_once(spark, sf001, module, name):
    plan = plan_text(getattr(module, f"{name}_job")(spark, sf001), "simple")
    sources = [l for l in plan.splitlines() if "FileScan" in l and ("/trip_records" in l or "/complaint_records" in l)]
    assert len(sources) <= 1


def test_coordinate_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_text(trips.hourly_pickup_centroid_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(lon_start), Not(EqualTo(lon_start,0.0))" in plan
    assert "ReadSchema: struct<start_ts:timestamp_ntz,lon_start:double,lat_start:double,lon_end:double,lat_end:double>" in plan
    assert plan.count("HashAggregate") >= 2


def test_arg_max_limits_rows_before_the_shuffle(spark, sf001):
    plan = plan_text(trips.longest_trip_per_vendor_job(spark, sf001), "simple")
    lines = plan.splitlines()
    final = next(i for i, l in enumerate(lines) if "WindowGroupLimit" in l and l.rstrip().endswith("Final"))
    exchange = next(i for i, l in enumerate(lines) if "Exchange hashpartitioning(vendor" in l)
    partial = next(i for i, l in enumerate(lines) if "WindowGroupLimit" in l and l.rstrip().endswith("Partial"))
    # Printed top-down: the partial limit sits below the shuffle, in the map tasks.
    assert final < exchange < partial


def test_udf_job_evaluates_python_in_arrow_batches(spark, sf001):
    plan = plan_text(trips.trip_pace_job(spark, sf001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_vendor_map_is_not_force_broadcast(spark, sf001):
    with_vendors = trips.longest_trip_per_vendor_job(spark, sf001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(with_vendors)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_stream_join_side_is_partitioned_once(spark, sf001):
    from hackney.sources.tables import read_trips, read_vendor_map

    vendors = trip_streams.partitioned_vendor_map(read_vendor_map(spark, sf001))
    try:
        vendors.count()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = plan_text(trip_streams.running_vendor_counts(read_trips(spark, sf001), vendors), "simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        vendors.unpersist()
    cached_side = plan[plan.index("InMemoryTableScan"):]
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning(id") == 1 + cached_side.count("Exchange hashpartitioning(id")


def test_bucketed_tables_join_without_a_shuffle(spark, sf001):
    from hackney.operators.joins import join_vendors
    from hackney.session import run_dir
    from hackney.sources.tables import read_trips, read_vendor_map
    from tests.oracle import check_against_sql

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bucketed_trips, bucketed_vendors = staging.bucket_trips_and_vendors(
            read_trips(spark, sf001), read_vendor_map(spark, sf001), run_dir(spark, "bucketed"), 8
        )
        joined = join_vendors(bucketed_trips, bucketed_vendors)
        plan = plan_text(joined, "simple")
        assert "SortMergeJoin" in plan
        assert "Exchange" not in plan
        check_against_sql(joined, sf001, "trip_vendor_join")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
