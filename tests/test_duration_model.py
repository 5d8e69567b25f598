"""The duration model against the mean duration, and its laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from hackney.plans import duration_model
from hackney.plans.text import hash_split
from hackney.sources.tables import read_trips


def test_held_out_trips_are_predicted_twice_as_well_as_by_the_mean(spark, tables):
    tested = duration_model.trip_duration_model_job(spark, tables).collect()
    timed = hash_split(duration_model.timed_trips(read_trips(spark, tables)), "id")
    train, test = timed.where("is_train"), timed.where("not is_train")
    assert sorted((r.id, r.duration_s) for r in tested) == sorted(map(tuple, test.select("id", "duration_s").collect()))
    assert all(math.isfinite(r.predicted_s) and r.predicted_s >= 0 for r in tested)
    mean = train.agg(F.avg("duration_s")).first()[0]
    error = sum(abs(r.predicted_s - r.duration_s) for r in tested)
    if len(tested) >= 1000:
        assert error <= 0.5 * sum(abs(mean - r.duration_s) for r in tested)


def test_equal_trips_get_equal_predictions(spark, sf0001):
    timed = duration_model.timed_trips(read_trips(spark, sf0001))
    model = duration_model.fit_duration_model(timed, trees=2)
    changed = timed.withColumns({"id": F.col("id") + 1, "duration_s": F.lit(7), "cost": F.lit(1.0)})
    both = duration_model.predict_durations(model, timed.unionByName(changed)).groupBy(
        "start_ts", "lon_start", "lat_start", "lon_end", "lat_end"
    )
    assert both.agg(F.count_distinct("predicted_s").alias("n")).where("n > 1").count() == 0
