"""Hand-built trips, vendors and complaint lines with known answers.

The rows cover the edge cases the jobs must get right: a distance that would
win a string comparison, a tie on distance, a trip across midnight, a zero and
a negative duration, a trip across the New York clock change, a longitude
between 0 and 1, a zero in only one coordinate, and a trip with no vendor.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hackney.functions.geo import haversine_km
from hackney.functions.time import duration_seconds, parse_timestamp
from hackney.operators.positions import dense_row_ids, ordered_ranges
from hackney.plans import text, trips
from hackney.sources import landing
from hackney.sources.tables import LANDED_LINES_SCHEMA, TRIP_SCHEMA, VENDOR_MAP_SCHEMA

T = dt.datetime.fromisoformat

TRIP_ROWS = [
    (1, T("2015-03-01 07:05:00"), T("2015-03-01 07:25:00"), -74.0, 40.0, -74.0, 40.085, 12.5),
    (2, T("2015-03-01 07:40:00"), T("2015-03-01 09:10:00"), -73.0, 41.0, -73.0, 42.0, 180.0),
    (3, T("2015-03-01 23:50:00"), T("2015-03-02 00:10:00"), -74.0, 40.0, -74.0, 40.5, 60.0),
    (4, T("2015-03-01 23:55:00"), T("2015-03-01 23:55:00"), -74.0, 40.0, -74.0, 40.5, 0.0),
    (5, T("2015-03-01 08:00:00"), T("2015-03-01 08:10:00"), 0.0, 0.0, 0.0, 0.0, 5.0),
    (6, T("2015-03-01 08:30:00"), T("2015-03-01 08:45:00"), -74.0, 40.0, -74.0, 0.0, 9.0),
    (7, T("2015-03-08 01:50:00"), T("2015-03-08 03:10:00"), 0.5, 51.0, 0.5, 51.25, 30.0),
    (8, T("2015-03-01 07:59:59"), T("2015-03-01 07:50:00"), -75.0, 42.0, -75.0, 42.0, 3.0),
]
# Id 9 has no trip.
VENDOR_ROWS = [(1, 1), (2, 1), (3, 2), (4, 2), (5, 1), (6, 2), (7, 3), (9, 1)]


@pytest.fixture
def hand_trips(spark):
    return spark.createDataFrame(TRIP_ROWS, TRIP_SCHEMA)


@pytest.fixture
def hand_vendors(spark):
    return spark.createDataFrame(VENDOR_ROWS, VENDOR_MAP_SCHEMA)


def _approx(rows, expected):
    assert len(rows) == len(expected)
    for got, want in zip(rows, expected):
        for g, w in zip(got, want):
            if isinstance(w, float):
                assert math.isclose(g, w, abs_tol=1e-6), (got, want)
            else:
                assert g == w, (got, want)


def test_distances_and_durations(hand_trips):
    rows = trips.trip_distance_duration(hand_trips).orderBy("id").collect()
    expected = {1: (9.451569, 1200), 2: (111.194927, 5400), 3: (55.597463, 1200),
                4: (55.597463, 0), 7: (27.798732, 4800), 8: (0.0, -599)}
    for row in rows:
        if row.id in expected:
            km, seconds = expected[row.id]
            assert math.isclose(row.distance_km, km, abs_tol=1e-6)
            assert row.duration_s == seconds


def test_hourly_centroid_without_and_with_vendors(hand_trips, hand_vendors):
    _approx(trips.hourly_pickup_centroid(hand_trips).collect(),
            [(1, 0.5, 51.0), (7, -74.0, 41.0), (23, -74.0, 40.0)])
    _approx(trips.hourly_pickup_centroid(hand_trips, hand_vendors).collect(),
            [(1, 0.5, 51.0), (7, -73.5, 40.5), (23, -74.0, 40.0)])


def test_longest_trip_is_numeric_argmax_with_lowest_id_on_ties(hand_trips, hand_vendors):
    rows = trips.longest_trip_per_vendor(hand_trips, hand_vendors).orderBy("vendor").collect()
    _approx(rows, [(1, 2, 111.194927, 5400), (2, 3, 55.597463, 1200), (3, 7, 27.798732, 4800)])


def test_filter_tests_all_four_coordinates_and_allows_a_column_list(hand_trips):
    kept = {r.id for r in trips.usable_trips(hand_trips).collect()}
    assert kept == {1, 2, 3, 4, 7, 8}
    three = {r.id for r in trips.usable_trips(hand_trips, ["lon_start", "lat_start", "lon_end"]).collect()}
    assert three == {1, 2, 3, 4, 6, 7, 8}


def test_zero_duration_sentinel_is_optional(spark):
    df = spark.createDataFrame([(T("2015-03-01 23:55:00"), T("2015-03-01 23:55:00"))], "s timestamp_ntz, e timestamp_ntz")
    row = df.select(duration_seconds("s", "e").alias("plain"), duration_seconds("s", "e", 100000).alias("sentinel")).first()
    assert (row.plain, row.sentinel) == (0, 100000)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_hours_and_durations_ignore_the_session_zone(spark, hand_trips, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = trips.trip_distance_duration(hand_trips.where("id = 7")).first()
        hours = [r.hour_of_day for r in trips.hourly_pickup_centroid(hand_trips).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.duration_s == 4800
    assert hours == [1, 7, 23]


def test_timestamp_parsing_is_exact(spark):
    samples = ["2015-03-01 07:05:00", "2015/03/01 07:05:00", "2015-03-01T07:05:00", "2015-03-01 07:05",
               "03/01/2015 07:05:00", "2015-02-31 10:00:00", "2015-02-28 24:00:00", " 2015-03-01 07:05:00"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    parsed = [r.t for r in df.select(parse_timestamp("s").alias("t")).collect()]
    assert parsed[0] == T("2015-03-01 07:05:00")
    assert parsed[1:] == [None] * (len(samples) - 1)


def test_trip_line_rules_in_order(spark):
    lines = [
        "id,start,end,lon_start,lat_start,lon_end,lat_end,cost",
        "10,2015-03-01 07:05:00,2015-03-01 07:25:00,-74.0,40.0,-74.0,40.085,12.5\r",
        "",
        "11,2015-03-01 07:05:00,2015-03-01 07:25:00,-74.0,40.0,-74.0,40.085",
        "T12,2015-03-01 07:05:00,2015-03-01 07:25:00,-74.0,40.0,-74.0,40.085,1",
        "13,2015/03/01 07:05:00,2015-03-01 07:25:00,-74.0,40.0,-74.0,40.085,1",
        "14,2015-03-01 07:05:00,2015-03-01 07:25:00,NA,40.0,-74.0,40.085,1",
        "15,2015-03-01 07:05:00,2015-03-01 07:25:00, -74.5 ,40.0,-74.0,nan,1",
        "16,2015-03-01 07:05:00,2015-03-01 07:25:00, -74.5 ,40.0,-74.0,40.1, 7 ",
        "99999999999999999999,2015-03-01 07:05:00,2015-03-01 07:25:00,-74.0,40.0,-74.0,40.0,1",
        "\r",
    ]
    arrived = T("2015-03-02 00:00:00")
    df = spark.createDataFrame(
        [("trips_20150302_000000.csv", i + 1, arrived, line) for i, line in enumerate(lines)], LANDED_LINES_SCHEMA
    )
    judged = {r.line_no: (r.outcome, r.reason) for r in landing.classify_trip_lines(df).collect()}
    assert judged == {
        1: ("header", None), 2: ("accepted", None), 3: ("blank", None), 4: ("rejected", "field_count"),
        5: ("rejected", "bad_id"), 6: ("rejected", "bad_timestamp"), 7: ("rejected", "bad_number"),
        8: ("rejected", "bad_number"), 9: ("accepted", None), 10: ("rejected", "bad_id"), 11: ("blank", None),
    }
    row = landing.accepted_trips(landing.classify_trip_lines(df)).where("line_no = 9").first()
    assert (row.lon_start, row.cost) == (-74.5, 7.0)


COMPLAINT_LINES = [
    "Date received,Product,Narrative",
    "2019-01-02,Mortgage,The loan was late. LOAN fee 35!",
    "2018-05-06,Credit card,Card fee, and more card trouble",
    "2017-07-08,Mortgage,loan",
    "2016-03-04,,late card",
    "2015-09-10,Credit card,12345 the",
    "2020-01-01,Mortgage,loan loan",
    "2019-02-03,Mortgage,",
    "2019-04-05,Mortgage",
]


def test_raw_line_tfidf_on_hand_corpus(spark):
    lines = spark.createDataFrame(
        [("complaints_201901_000000.csv", i + 1, T("2019-02-01 00:00:00"), l) for i, l in enumerate(COMPLAINT_LINES)],
        LANDED_LINES_SCHEMA,
    )
    fields = landing.raw_complaint_fields(lines)
    assert fields.count() == 5
    tokens = text.with_tokens(fields, ["the", "was", "and"], text_col="text")
    model = text.fit_tfidf(tokens, k=3)
    assert model.vocabulary == ("loan", "card", "fee")
    assert model.n_docs == 5
    assert model.doc_freq == (2, 1, 2)
    weights = text.term_rows(model, tokens).select("line_no", "term_index", "tf", "weight").orderBy("line_no", "term_index")
    _approx(weights.collect(), [
        (2, 0, 2 / 3, 0.610860), (2, 2, 1 / 3, 0.305430),
        (3, 1, 1 / 2, 0.804719), (3, 2, 1 / 2, 0.458145),
        (4, 0, 1.0, 0.916291),
    ])
    labels = text.label_index(text.tfidf_vectors(model, tokens)).orderBy("label_index")
    assert [row.label for row in labels.collect()] == ["mortgage", "credit card"]


def test_dense_row_ids_over_many_buckets(spark):
    ids = [7, 3, 3, 100, -5, 42, 42, 42, 8, 1_000_000_000_000]
    df = spark.createDataFrame([(i,) for i in ids], "complaint_id long")
    got = sorted((r.row_id, r.complaint_id) for r in dense_row_ids(df, ["complaint_id"], rows_per_range=2).collect())
    assert got == list(enumerate(sorted(ids)))


def test_exact_split_counts_per_label(spark):
    rows = [(i, "a" if i % 3 else "b") for i in range(1, 200)] + [(5, "a"), (5, "a")]
    df = spark.createDataFrame(rows, "complaint_id long, label string")
    split = text.exact_split(df).groupBy("label").agg(F.count("*").alias("n"), F.sum(F.col("is_train").cast("int")).alias("t")).collect()
    for row in split:
        assert row.t == math.ceil(0.75 * row.n)


@settings(max_examples=25, deadline=None)
@given(st.floats(-180, 180), st.floats(-90, 90), st.floats(-180, 180), st.floats(-90, 90))
def test_haversine_laws(spark_session_for_properties, lon1, lat1, lon2, lat2):
    spark = spark_session_for_properties
    row = spark.range(1).select(
        haversine_km(F.lit(lon1), F.lit(lat1), F.lit(lon2), F.lit(lat2)).alias("ab"),
        haversine_km(F.lit(lon2), F.lit(lat2), F.lit(lon1), F.lit(lat1)).alias("ba"),
        haversine_km(F.lit(lon1), F.lit(lat1), F.lit(lon1), F.lit(lat1)).alias("aa"),
    ).first()
    assert math.isclose(row.ab, row.ba, rel_tol=1e-9, abs_tol=1e-9)
    assert row.aa == 0.0
    assert 0.0 <= row.ab <= math.pi * 6371.0 + 1e-9


def test_udf_forms_agree_and_keep_nulls(spark, hand_trips):
    from hackney.plans.trips import enrich_trips, minutes_per_km, with_udf_column, with_vectorized_column

    def scalar_pace(distance_km, duration_s):
        return None if distance_km <= 0 else (duration_s / 60.0) / distance_km

    enriched = enrich_trips(hand_trips)
    a = with_udf_column(enriched, scalar_pace, ["distance_km", "duration_s"], "double", "p")
    b = with_vectorized_column(enriched, minutes_per_km, ["distance_km", "duration_s"], "double", "p")
    left = {r.id: r.p for r in a.collect()}
    right = {r.id: r.p for r in b.collect()}
    assert left.keys() == right.keys()
    for key in left:
        if left[key] is None:
            assert right[key] is None
        else:
            assert math.isclose(left[key], right[key])
    assert left[8] is None and left[1] == pytest.approx(20 / 9.451569, rel=1e-6)


def test_positions_stay_dense_when_one_key_holds_a_third_of_rows(spark):
    # Made-up ids for the test: id 42 is copied 600 times among 1200 rows.
    ids = [42] * 600 + list(range(1000, 1600))
    df = spark.createDataFrame([(i,) for i in ids], "complaint_id long").repartition(6)
    sizes = ordered_ranges(df, ["complaint_id"], 100).groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) <= 200
    got = sorted((r.row_id, r.complaint_id) for r in dense_row_ids(df, ["complaint_id"], rows_per_range=100).collect())
    assert got == list(enumerate(sorted(ids)))


def test_exact_split_with_a_hot_copied_complaint(spark):
    rows = [(7, "a")] * 400 + [(i, "a" if i % 2 else "b") for i in range(1, 400)]
    df = spark.createDataFrame(rows, "complaint_id long, label string").repartition(5)
    split = text.exact_split(df)
    counts = split.groupBy("label").agg(F.count("*").alias("n"), F.sum(F.col("is_train").cast("int")).alias("t")).collect()
    for row in counts:
        assert row.t == math.ceil(0.75 * row.n)
    assert split.count() == len(rows)


def test_distance_is_null_not_nan_for_garbage_coordinates(spark):
    df = spark.createDataFrame([(float("nan"), 40.0, -74.0, 40.5), (None, 40.0, -74.0, 40.5)], "a double, b double, c double, d double")
    rows = df.select(haversine_km("a", "b", "c", "d").alias("km")).collect()
    assert [r.km for r in rows] == [None, None]


def test_an_id_repeated_in_trips_and_map_is_weighed_not_expanded(spark, hand_trips):
    from hackney.operators.joins import vendor_row_counts
    from hackney.plans import trips

    one = hand_trips.where("id = 1")
    repeated = one.crossJoin(spark.range(2000).select()).select(one.columns)
    vendors = spark.createDataFrame([(1, 5)] * 3000 + [(1, 6), (1, None)], "id long, vendor int")
    assert repeated.join(vendor_row_counts(vendors), "id").count() == 2 * 2000
    summary = {r.vendor: r for r in trips.vendor_trip_summary(repeated, vendors).collect()}
    single = trips.enrich_trips(one).first()
    assert {vendor: r.n_trips for vendor, r in summary.items()} == {5: 6_000_000, 6: 2000}
    assert summary[5].mean_km == pytest.approx(single.distance_km)
    assert summary[5].total_km == pytest.approx(6_000_000 * single.distance_km)
    assert summary[5].mean_duration_s == pytest.approx(single.duration_s)
