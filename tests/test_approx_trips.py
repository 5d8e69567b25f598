"""Approximate trip aggregates against exact brute-force answers."""

from __future__ import annotations

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from hackney.plans import trips
from hackney.sources.tables import read_trips, read_vendor_map


def _rank_ok(sorted_values, value, q):
    """``value`` occurs among the values, at a rank within 0.01 n of q n."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    assert lo < hi, "reported value is not one of the inputs"
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distance_quantiles_have_bounded_rank_error(spark, tables):
    got = trips.approx_distance_quantiles_per_vendor_job(spark, tables).collect()
    joined = trips.enrich_trips(trips.usable_trips(trips.join_vendors(
        read_trips(spark, tables), read_vendor_map(spark, tables), drop_null_vendor=True)))
    exact = defaultdict(list)
    for r in joined.select("vendor", "distance_km").collect():
        exact[r.vendor].append(r.distance_km)
    assert {r.vendor for r in got} == set(exact)
    for row in got:
        values = sorted(exact[row.vendor])
        assert row.n_trips == len(values)
        for q, v in ((0.5, row.p50_km), (0.9, row.p90_km), (0.99, row.p99_km)):
            assert _rank_ok(values, v, q), (row.vendor, q, v)


def test_median_duration_has_bounded_rank_error(spark, tables):
    got = trips.approx_median_duration_per_hour_job(spark, tables).collect()
    durations = defaultdict(list)
    rows = trips.enrich_trips(trips.usable_trips(read_trips(spark, tables))).where("end_ts IS NOT NULL")
    for r in rows.select(F.hour("start_ts").alias("h"), "duration_s").collect():
        durations[r.h].append(r.duration_s)
    assert {r.hour_of_day for r in got} == set(durations)
    for row in got:
        values = sorted(durations[row.hour_of_day])
        assert row.n_trips == len(values)
        assert _rank_ok(values, row.median_duration_s, 0.5)


def test_distinct_cells_within_five_percent(spark, tables):
    row = trips.approx_distinct_pickup_cells_job(spark, tables).first()
    cells = trips.pickup_grid_counts_job(spark, tables)
    exact = cells.count()
    assert row.n_usable == cells.agg(F.sum("n_trips")).first()[0]
    assert abs(row.approx_cells - exact) <= 0.05 * exact


def test_distinct_ids_per_day_within_five_percent(spark, tables):
    got = {r.trip_date: r for r in trips.approx_distinct_trip_ids_per_day_job(spark, tables).collect()}
    exact = read_trips(spark, tables).groupBy(F.to_date("start_ts").alias("d")).agg(
        F.count("*").alias("n"), F.count_distinct("id").alias("ids")
    ).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r.d]
        assert g.n_rows == r.n
        assert g.approx_ids <= g.n_rows
        assert abs(g.approx_ids - r.ids) <= 0.05 * r.ids
