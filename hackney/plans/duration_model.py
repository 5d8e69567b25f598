"""A model of how long a trip takes, from its pickup time and its two positions.

Boosted regression trees learn the logarithm of the duration, so that a long trip does
not outweigh many short ones.  They see nothing but the pickup time, the coordinates and
what follows from them, so equal trips get equal predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.time import hour_of_day
from hackney.operators.filters import COORDINATE_COLUMNS, usable_trips
from hackney.plans.text import SPLIT_SEED, TRAIN_FRACTION, hash_split
from hackney.plans.trips import enrich_trips
from hackney.session import run_dir
from hackney.sources.tables import read_trips, stage_parquet

TREES = 10
DEPTH = 5
FEATURES = [*COORDINATE_COLUMNS, "distance_km", "step_lon", "step_lat", "hour", "weekday", "week"]


def timed_trips(trips: DataFrame) -> DataFrame:
    """Trips with usable coordinates and a positive duration, and their features."""
    known = enrich_trips(usable_trips(trips)).where("duration_s > 0")
    return known.withColumns({
        "step_lon": F.abs(F.col("lon_end") - F.col("lon_start")),
        "step_lat": F.abs(F.col("lat_end") - F.col("lat_start")),
        "hour": hour_of_day("start_ts") + F.minute("start_ts") / 60,
        "weekday": F.dayofweek("start_ts"),
        "week": F.weekofyear("start_ts"),
    })


def fit_duration_model(timed: DataFrame, trees: int = TREES, depth: int = DEPTH, seed: int = SPLIT_SEED) -> PipelineModel:
    """Fit the trees on :func:`timed_trips`."""
    trainer = GBTRegressor(
        featuresCol="features", labelCol="log_duration", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed
    )
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trainer])
    return pipeline.fit(timed.withColumn("log_duration", F.log("duration_s")))


def predict_durations(model: PipelineModel, timed: DataFrame) -> DataFrame:
    """Add ``predicted_s``, the predicted duration in seconds."""
    return model.transform(timed).withColumn("predicted_s", F.exp("prediction")).drop("features", "prediction")


def trip_duration_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted duration of every fourth trip, learned from the others; an id is on one side only."""
    timed = hash_split(timed_trips(read_trips(spark, tables_dir)), "id", TRAIN_FRACTION)
    staged = stage_parquet(timed, f"{run_dir(spark, 'duration-model')}/trips")
    model = fit_duration_model(staged.where("is_train"))
    tested = predict_durations(model, staged.where("not is_train"))
    return tested.select("id", "start_ts", "duration_s", "predicted_s")
