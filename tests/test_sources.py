"""Plain text and CSV scans, the raw comma split, SQL over views and Parquet staging."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hackney.session import run_dir, shared_dir
from hackney.sources.tables import (
    TRIP_SCHEMA,
    read_headerless_csv,
    read_text_lines,
    run_sql,
    split_fields,
    stage_parquet,
)


def test_text_scan_and_raw_split(spark, tmp_path):
    path = tmp_path / "complaints.csv"
    # Made-up complaint lines for the test, including a quoted comma.
    path.write_text('2019-01-02,Mortgage,"late, again"\n2018-05-06,,\nonly-one-field\n')
    lines = read_text_lines(spark, str(path))
    fields = lines.select(split_fields("line").alias("f")).collect()
    assert [len(r.f) for r in fields] == [4, 3, 1]
    assert fields[0].f[2] == '"late'
    assert fields[1].f[1] == ""
    third = lines.select(F.get(split_fields("line"), 2).alias("x")).collect()
    assert third[2].x is None


def test_headerless_csv_with_dirty_values_reads_nulls(spark, tmp_path):
    path = tmp_path / "trips.csv"
    path.write_text(
        "1,2015-03-01 07:05:00,2015-03-01 07:25:00,-74.0,40.0,-74.0,40.085,12.5\n"
        "2,2015-03-01 07:40:00,,abc,41.0,-73.0,42.0,\n"
    )
    df = read_headerless_csv(spark, str(path), TRIP_SCHEMA, timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
    rows = df.orderBy("id").collect()
    assert rows[0].cost == 12.5 and rows[0].lat_end == 40.085
    assert rows[1].end_ts is None and rows[1].lon_start is None and rows[1].cost is None
    assert df.schema == TRIP_SCHEMA


def test_sql_over_views(spark):
    trips = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, 5.0)], "id long, cost double")
    out = run_sql(spark, {"fares": trips}, "SELECT id, avg(cost) AS mean FROM fares GROUP BY id ORDER BY id")
    assert [(r.id, r.mean) for r in out.collect()] == [(1, 3.0), (2, 5.0)]


def test_staging_replaces_earlier_output(spark):
    path = f"{run_dir(spark, 'stage-test')}/t"
    stage_parquet(spark.range(5), path)
    again = stage_parquet(spark.range(3), path)
    assert again.count() == 3


def test_shared_dir_comes_from_the_session(spark):
    base = shared_dir(spark)
    assert base
    assert run_dir(spark, "x") != run_dir(spark, "x")
    assert os.path.isdir(base.removeprefix("file:"))
