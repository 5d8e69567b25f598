"""Laws of the latest-wins merges: idempotent and independent of order."""

from __future__ import annotations

from hackney.plans import feed
from hackney.sources import landing
from hackney.sources.tables import read_landed_lines, read_trips, read_vendor_map
from tests.oracle import assert_same_rows


def _accepted(spark, tables):
    return landing.accepted_trips(landing.classify_trip_lines(read_landed_lines(spark, tables)))


def test_trip_merge_is_idempotent(spark, tables):
    accepted = _accepted(spark, tables)
    once = feed.merge_trip_feed(read_trips(spark, tables), accepted)
    twice = feed.merge_trip_feed(once, accepted)
    assert_same_rows(twice.collect(), once.collect())


def test_trip_merge_ignores_processing_order(spark, tables):
    accepted = _accepted(spark, tables)
    trips = read_trips(spark, tables)
    straight = feed.merge_trip_feed(trips, accepted)
    shuffled = feed.merge_trip_feed(trips.repartition(5), accepted.repartition(7).sortWithinPartitions("line_no"))
    assert_same_rows(shuffled.collect(), straight.collect())


def test_each_landed_id_has_one_row_after_the_merge(spark, tables):
    accepted = _accepted(spark, tables)
    merged = feed.merge_trip_feed(read_trips(spark, tables), accepted)
    landed_ids = accepted.select("id").distinct()
    counts = merged.join(landed_ids, "id").groupBy("id").count()
    assert counts.where("count <> 1").count() == 0
    assert counts.count() == landed_ids.count()


def test_vendor_merge_is_idempotent(spark, tables):
    judged = landing.classify_vendor_lines(read_landed_lines(spark, tables))
    accepted = landing.accepted_vendors(judged)
    once = feed.merge_vendor_feed(read_vendor_map(spark, tables), accepted)
    twice = feed.merge_vendor_feed(once, accepted)
    assert_same_rows(twice.collect(), once.collect())
