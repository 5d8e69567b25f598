"""Rules for landed text, folder tables and typed functions, on hand-built rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from hackney.functions.time import parse_timestamp
from hackney.functions.udf import typed_udf
from hackney.plans import feed, text
from hackney.session import run_dir
from hackney.sources import landing
from hackney.sources.tables import read_trips, table_path
from hackney.streaming import trips as trip_streams

ARRIVAL = datetime.datetime(2015, 7, 1)


def landed(spark, file_name, lines, arrived_at=ARRIVAL):
    rows = [(file_name, i, arrived_at, line) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(
        rows, "file_name string, line_no long, arrived_at timestamp_ntz, raw_line string"
    )


def trip_line(trip_id, cost, start="2015-06-30 07:05:00"):
    return f"{trip_id},{start},2015-06-30 07:15:00,-73.9,40.7,-73.8,40.6,{cost}"


def test_only_one_carriage_return_is_removed(spark):
    lines = landed(spark, "trips_20150701_a.csv", [
        trip_line(1, 5) + "\r", trip_line(2, 5) + "\r\r", trip_line("3\r", 5), trip_line(4, 5, "2015-06-30 07:05:00\r"),
    ])
    judged = landing.classify_trip_lines(lines)
    assert [r.id for r in landing.accepted_trips(judged).collect()] == [1]
    reasons = {r.line_no: r.reason for r in landing.rejected_lines(judged).collect()}
    assert reasons == {2: "bad_number", 3: "bad_id", 4: "bad_timestamp"}
    times = spark.createDataFrame([("2015-06-30 07:05:00\r",), ("2015-06-30 07:05:00\n",)], "t string")
    assert times.where(parse_timestamp("t").isNotNull()).count() == 0


def test_only_fields_that_open_with_a_quote_span_lines(spark):
    lines = landed(spark, "complaints_201801_a.csv", [
        "Date received,Product,Consumer complaint narrative",
        '2018-01-01,Mortgage,a 5" pipe leaked',
        '2018-01-02,Mortgage,"two',
        'lines, ""and"" more"',
        "2018-01-03,Loan,plain",
        '2018-01-04,"a, b","open',
        "",
        'still open"\r',
        "2018-01-05,Loan,last",
    ])
    records = landing.complaint_records_from_lines(lines).orderBy("line_no").collect()
    assert [(r.line_no, r.product, r.narrative) for r in records] == [
        (2, "Mortgage", 'a 5" pipe leaked'),
        (3, "Mortgage", 'two\nlines, "and" more'),
        (5, "Loan", "plain"),
        (6, "a, b", "open\n\nstill open"),
        (9, "Loan", "last"),
    ]


def test_a_late_file_that_arrived_earlier_loses(spark, sf0001):
    newer = landed(spark, "trips_20150702_a.csv", [trip_line(-1, 20)], ARRIVAL + datetime.timedelta(days=1))
    older = landed(spark, "trips_20150701_a.csv", [trip_line(-1, 10), trip_line(-2, 11)])
    ingest = feed.IncrementalTripIngest(spark, table_path(sf0001, "trip_records"), run_dir(spark, "late-file"))
    ingest.run(newer)
    ingest.run(newer.unionByName(older))
    costs = {r.id: r.cost for r in ingest.current_table().where("id < 0").collect()}
    assert costs == {-1: 20.0, -2: 11.0}


def test_streams_read_tables_written_as_folders(spark, sf0001):
    folder = run_dir(spark, "folder-tables")
    trips = read_trips(spark, sf0001)
    trips.repartition(4).write.parquet(f"{folder}/trip_records.parquet")
    found = trip_streams.streaming_hourly_pickup_centroid_job(spark, folder).collect()
    expected = trip_streams.streaming_hourly_pickup_centroid_job(spark, sf0001).collect()
    assert len(found) == 24
    for a, b in zip(found, expected):
        assert (a.hour_of_day, a.avg_lon, a.avg_lat) == (b.hour_of_day, pytest.approx(b.avg_lon), pytest.approx(b.avg_lat))


def test_features_have_a_fixed_length(spark):
    tokens = spark.createDataFrame([(1, "a", ["loan", "fee"]), (2, "b", ["loan"])], "complaint_id long, label string, tokens array<string>")
    model = text.fit_tfidf(tokens)
    assert {r.features.size for r in text.tfidf_vectors(model, tokens).collect()} == {text.VOCABULARY_SIZE}
    none = tokens.where("false")
    empty = text.fit_tfidf(none)
    assert text.tfidf_vectors(empty, none).count() == 0
    assert text.term_rows(empty, none).count() == 0


def test_typed_functions_get_exact_values(spark):
    describe = typed_udf(lambda n, s: f"{type(n).__name__} {n} {s}", "string")
    rows = spark.createDataFrame([(5, "a"), (9007199254740993, "b"), (None, "c"), (1, None)], "n long, s string").coalesce(1)
    found = [r[0] for r in rows.select(describe(F.col("n"), F.col("s"))).collect()]
    assert found == ["int 5 a", "int 9007199254740993 b", None, None]
