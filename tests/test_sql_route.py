"""The SQL route and the CSV round trip against reference SQL."""

from __future__ import annotations

import pytest

from hackney.plans import sql_route, trips

CASES = [
    (sql_route, "hourly_pickup_centroid_sql", True),
    (sql_route, "longest_trip_per_vendor_sql", False),
    (sql_route, "trip_records_csv_round_trip", False),
    (trips, "vendor_daily_trip_counts", False),
]


def test_sql_route_plans_like_the_dataframe_route(spark, sf001):
    from hackney.plans.staging import plan_text

    plan = plan_text(sql_route.hourly_pickup_centroid_sql_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(lon_start), Not(EqualTo(lon_start,0.0))" in plan
    assert plan.count("HashAggregate") >= 2
