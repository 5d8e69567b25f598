"""The trip warehouse: repeated, split and interrupted refreshes lead to the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hackney.plans import feed, warehouse
from hackney.session import run_dir
from hackney.sources.tables import read_landed_lines, read_trips, read_vendor_map
from tests.oracle import assert_same_rows, check_against_sql


def stored(spark, folder):
    return {name: warehouse.stored_table(spark, folder, name).collect() for name in warehouse.TABLES}


def assert_same_tables(one, other):
    for name in warehouse.TABLES:
        assert_same_rows(one[name], other[name])


def test_report_matches_reference_sql(spark, tables):
    check_against_sql(warehouse.trip_warehouse_refresh_job(spark, tables), tables, "trip_warehouse_refresh")


def test_repeated_and_split_refreshes_change_nothing(spark, odd):
    whole, split = run_dir(spark, "whole"), run_dir(spark, "split")
    report = warehouse.trip_warehouse_refresh_job(spark, odd, whole).collect()
    first = stored(spark, whole)
    assert_same_rows(first["trip_records"], feed.trip_feed_upsert_job(spark, odd).collect())
    assert_same_rows(first["trip_vendor_map"], feed.vendor_map_upsert_job(spark, odd).collect())
    assert_same_rows(warehouse.trip_warehouse_refresh_job(spark, odd, whole).collect(), report)
    assert_same_tables(stored(spark, whole), first)

    lines = read_landed_lines(spark, odd)
    arrivals = [row[0] for row in lines.select("arrived_at").distinct().orderBy("arrived_at").collect()]
    middle = arrivals[len(arrivals) // 2]
    for part in (lines.where(F.col("arrived_at") < middle), lines.where(F.col("arrived_at") >= middle)):
        warehouse.refresh_warehouse(read_trips(spark, odd), read_vendor_map(spark, odd), part, split)
    assert_same_tables(stored(spark, split), first)


def test_refresh_stopped_while_replacing_is_finished(spark, sf0001, monkeypatch):
    folder = run_dir(spark, "stopped")
    warehouse.refresh_warehouse(
        read_trips(spark, sf0001), read_vendor_map(spark, sf0001), read_landed_lines(spark, sf0001).limit(0), folder
    )
    write = warehouse.write_parquet

    def stop_at_second_table(df, path):
        if path == f"{folder}/trip_vendor_map":
            raise OSError("stopped by this test")
        write(df, path)

    monkeypatch.setattr(warehouse, "write_parquet", stop_at_second_table)
    with pytest.raises(OSError):
        warehouse.trip_warehouse_refresh_job(spark, sf0001, folder)
    monkeypatch.undo()
    warehouse.finish_replacement(spark, folder)
    fresh = run_dir(spark, "fresh")
    warehouse.trip_warehouse_refresh_job(spark, sf0001, fresh)
    assert_same_tables(stored(spark, folder), stored(spark, fresh))
