"""Trip analytics: hourly centroids, longest trips, data-quality reports.

Every job reads typed trip columns, so the coordinate filter and the column
selection reach the Parquet scan (``PushedFilters`` / ``ReadSchema``), and
every aggregate is a partial (map-side) plus final hash aggregate.  Functions
named ``*_job`` take a session and the folder holding the tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.functions.geo import grid_cell, trip_distance_km
from hackney.functions.time import duration_seconds, hour_of_day, month_start, trip_date
from hackney.functions.udf import typed_udf, vectorized_udf
from hackney.operators.filters import COORDINATE_COLUMNS, usable_trips
from hackney.operators.joins import join_vendors, vendor_row_counts, weighted_mean
from hackney.operators.ranking import first_per_group, longest_first, top_n, top_n_per_group
from hackney.session import run_dir
from hackney.sources.tables import TRIP_COLUMNS, read_trips, read_vendor_map, stage_parquet

# Approximate aggregates: quantile rank error is at most n / PERCENTILE_ACCURACY,
# and distinct counts have relative standard deviation DISTINCT_RSD.
PERCENTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.015


def enrich_trips(trips: DataFrame) -> DataFrame:
    """Append ``distance_km`` (haversine) and ``duration_s`` (wall-clock seconds)."""
    return trips.withColumns(
        {
            "distance_km": trip_distance_km(),
            "duration_s": duration_seconds("start_ts", "end_ts"),
        }
    )


def mean_pickup_by_hour(trips: DataFrame, mean: Callable[[str], Column] = F.avg) -> DataFrame:
    """Mean pickup position per hour of day, ordered by hour."""
    return (
        trips.groupBy(hour_of_day("start_ts").alias("hour_of_day"))
        .agg(mean("lon_start").alias("avg_lon"), mean("lat_start").alias("avg_lat"))
        .orderBy("hour_of_day")
    )


def hourly_pickup_centroid(
    trips: DataFrame,
    vendors: DataFrame | None = None,
    columns: Sequence[str] = COORDINATE_COLUMNS,
) -> DataFrame:
    """Mean pickup longitude and latitude per hour over usable trips.

    With ``vendors`` the trips are first inner-joined to the map (repeated
    map rows multiply a trip, trips without a row vanish, null vendors count).
    """
    usable = usable_trips(trips, columns)
    if vendors is None:
        return mean_pickup_by_hour(usable)
    per_id = vendors.groupBy("id").agg(F.count("*").alias("map_rows"))
    return mean_pickup_by_hour(usable.join(per_id, "id"), weighted_mean)


def longest_trip_per_vendor(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Each vendor's longest usable trip by great-circle distance.

    Ties go to the lowest id, then the shortest duration (unknown last).
    """
    mapped = vendors.select("id", "vendor").distinct()
    joined = enrich_trips(usable_trips(join_vendors(trips, mapped, drop_null_vendor=True)))
    return longest_per_vendor(joined)


def longest_per_vendor(enriched: DataFrame) -> DataFrame:
    """Arg-max of distance per vendor over already enriched, filtered rows."""
    best = first_per_group(enriched, ["vendor"], longest_first())
    return best.select("vendor", "id", "distance_km", "duration_s")


def trip_distance_duration(trips: DataFrame) -> DataFrame:
    """Distance and duration of every trip row, with no filter."""
    return enrich_trips(trips).select("id", "start_ts", "distance_km", "duration_s")


def trip_vendor_join(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Trip columns plus vendor for every (trip row, map row) pair of equal id."""
    return join_vendors(trips, vendors)


def vendor_hourly_centroid(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    joined = usable_trips(trips).join(vendor_row_counts(vendors), "id")
    return joined.groupBy("vendor", hour_of_day("start_ts").alias("hour_of_day")).agg(
        F.sum("map_rows").alias("n_trips"),
        weighted_mean("lon_start").alias("avg_lon"),
        weighted_mean("lat_start").alias("avg_lat"),
    )


def vendor_trip_summary(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    joined = enrich_trips(usable_trips(trips)).join(vendor_row_counts(vendors), "id")
    return joined.groupBy("vendor").agg(
        F.sum("map_rows").alias("n_trips"),
        F.sum(F.col("distance_km") * F.col("map_rows")).alias("total_km"),
        weighted_mean("distance_km").alias("mean_km"),
        F.max("distance_km").alias("max_km"),
        weighted_mean("duration_s").alias("mean_duration_s"),
    )


def vendor_trip_counts(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Number of usable joined rows per vendor."""
    joined = usable_trips(trips).join(vendor_row_counts(vendors), "id")
    return joined.groupBy("vendor").agg(F.sum("map_rows").alias("n_trips"))


def vendor_daily_trip_counts(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Usable joined trips, total distance and mean duration per vendor and date."""
    joined = enrich_trips(usable_trips(trips)).join(vendor_row_counts(vendors), "id")
    return joined.groupBy("vendor", trip_date("start_ts").alias("trip_date")).agg(
        F.sum("map_rows").alias("n_trips"),
        F.sum(F.col("distance_km") * F.col("map_rows")).alias("total_km"),
        weighted_mean("duration_s").alias("mean_duration_s"),
    )


def hourly_distance_duration(trips: DataFrame) -> DataFrame:
    usable = enrich_trips(usable_trips(trips))
    return usable.groupBy(hour_of_day("start_ts").alias("hour_of_day")).agg(
        F.count("*").alias("n_trips"),
        F.avg("distance_km").alias("mean_km"),
        F.avg("duration_s").alias("mean_duration_s"),
    )


def daily_trip_totals(trips: DataFrame) -> DataFrame:
    return trips.groupBy(trip_date("start_ts").alias("trip_date")).agg(
        F.count("*").alias("n_rows"),
        F.sum("cost").alias("total_cost"),
        F.avg("cost").alias("mean_cost"),
    )


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Collapse rows equal in all eight columns (nulls equal nulls).

    A hash aggregate on all columns: repeats collapse map-side first, so even
    a row copied a billion times moves once per task.
    """
    return trips.select(*TRIP_COLUMNS).dropDuplicates()


def longest_trips_top_n(trips: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` longest distinct usable trip rows, ranked 1..n."""
    enriched = enrich_trips(usable_trips(distinct_trips(trips)))
    ranked = top_n(enriched, longest_first(), n)
    return ranked.select(
        F.col("rank").cast("int"), "id", "distance_km", "duration_s"
    )


def top_longest_trips_per_vendor(trips: DataFrame, vendors: DataFrame, n: int = 3) -> DataFrame:
    """Each vendor's ``n`` longest distinct usable joined rows, ranked."""
    mapped = vendors.select("id", "vendor").distinct()
    joined = join_vendors(distinct_trips(trips), mapped, drop_null_vendor=True)
    enriched = enrich_trips(usable_trips(joined))
    ranked = top_n_per_group(enriched, ["vendor"], longest_first(), n)
    return ranked.select(
        "vendor", F.col("rank").cast("int"), "id", "distance_km", "duration_s"
    )


def longest_trip_per_vendor_per_month(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    mapped = vendors.select("id", "vendor").distinct()
    joined = usable_trips(join_vendors(trips, mapped, drop_null_vendor=True))
    enriched = enrich_trips(joined).withColumn("month", month_start("start_ts"))
    best = first_per_group(enriched, ["vendor", "month"], longest_first())
    return best.select("vendor", "month", "id", "distance_km", "duration_s")


def trips_without_vendor(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Trip ids with no map row at all (a null-vendor row still counts)."""
    counts = trips.groupBy("id").agg(F.count("*").alias("n_rows"))
    return counts.join(vendors.select("id").distinct(), "id", "left_anti")


def vendor_rows_without_trip(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Map ids that match no trip, with their row count and smallest vendor."""
    per_id = vendors.groupBy("id").agg(
        F.count("*").alias("n_rows"), F.min("vendor").alias("vendor")
    )
    return per_id.join(trips.select("id").distinct(), "id", "left_anti")


def conflicting_vendor_ids(vendors: DataFrame) -> DataFrame:
    """Ids mapped to two or more distinct non-null vendors.

    One aggregate, one shuffle: each map task keeps per id the set of its
    vendors (bounded by the number of vendors) and a row count, so even an id
    repeated a billion times sends one small row per task.
    """
    per_id = vendors.groupBy("id").agg(
        F.sort_array(F.collect_set("vendor")).alias("vendors"),
        F.count("*").alias("n_rows"),
    )
    return per_id.where(F.size("vendors") >= 2)


def duplicate_trip_ids(trips: DataFrame) -> DataFrame:
    """Ids with two or more rows, with row and distinct-version counts."""
    versions = trips.groupBy(*TRIP_COLUMNS).agg(F.count("*").alias("_n"))
    per_id = versions.groupBy("id").agg(
        F.sum("_n").alias("n_rows"), F.count("*").alias("n_versions")
    )
    return per_id.where(F.col("n_rows") >= 2)


def coordinate_quality_by_hour(trips: DataFrame) -> DataFrame:
    any_null = F.greatest(*[F.col(c).isNull() for c in COORDINATE_COLUMNS])
    any_zero = F.greatest(*[F.col(c) == 0.0 for c in COORDINATE_COLUMNS])
    counted = trips.groupBy(hour_of_day("start_ts").alias("hour_of_day")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(any_null).alias("n_null"),
        F.count_if(~any_null & any_zero).alias("n_zero"),
    )
    return counted.withColumn(
        "n_usable", F.col("n_rows") - F.col("n_null") - F.col("n_zero")
    )


def nonpositive_duration_trips(trips: DataFrame) -> DataFrame:
    rows = distinct_trips(trips).where(
        F.col("end_ts").isNotNull() & (F.col("end_ts") <= F.col("start_ts"))
    )
    return rows.select(
        "id", "start_ts", "end_ts", duration_seconds("start_ts", "end_ts").alias("duration_s")
    )


def implausible_speed_trips(trips: DataFrame, max_kmh: float = 150.0) -> DataFrame:
    enriched = enrich_trips(usable_trips(distinct_trips(trips))).where(
        F.col("duration_s") > 0
    )
    speed = enriched.withColumn(
        "speed_kmh", F.col("distance_km") / (F.col("duration_s") / F.lit(3600.0))
    )
    return speed.where(F.col("speed_kmh") > max_kmh).select(
        "id", "distance_km", "duration_s", "speed_kmh"
    )


def _pickup_cells(trips: DataFrame) -> DataFrame:
    return usable_trips(trips).select(
        grid_cell("lon_start").alias("cell_x"), grid_cell("lat_start").alias("cell_y")
    )


def pickup_grid_counts(trips: DataFrame) -> DataFrame:
    return _pickup_cells(trips).groupBy("cell_x", "cell_y").agg(F.count("*").alias("n_trips"))


def hot_pickup_cells(trips: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest pickup cells with their share of usable trips.

    The counts are written once, so that the total comes from them and not from a
    second scan of the trips.
    """
    counts = stage_parquet(pickup_grid_counts(trips), run_dir(trips.sparkSession, "pickup-cells"))
    n_usable = counts.agg(F.sum("n_trips")).scalar()
    order = [F.col("n_trips").desc(), F.col("cell_x").asc(), F.col("cell_y").asc()]
    ranked = top_n(counts, order, n)
    return ranked.select(
        F.col("rank").cast("int"),
        "cell_x",
        "cell_y",
        "n_trips",
        (F.col("n_trips") / n_usable).alias("share"),
    )


def distance_histogram(trips: DataFrame) -> DataFrame:
    banded = usable_trips(trips).select(F.floor(trip_distance_km()).cast("bigint").alias("km_band"))
    return banded.groupBy("km_band").agg(F.count("*").alias("n_trips"))


def cost_per_km_by_vendor(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    enriched = enrich_trips(usable_trips(trips))
    priced = enriched.where(F.col("cost").isNotNull() & (F.col("distance_km") > 0))
    joined = priced.join(vendor_row_counts(vendors), "id")
    totals = joined.groupBy("vendor").agg(
        F.sum("map_rows").alias("n_trips"),
        F.sum(F.col("cost") * F.col("map_rows")).alias("total_cost"),
        F.sum(F.col("distance_km") * F.col("map_rows")).alias("total_km"),
    )
    return totals.withColumn("cost_per_km", F.col("total_cost") / F.col("total_km"))


def hourly_vendor_share(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    joined = usable_trips(trips).join(vendor_row_counts(vendors), "id")
    counts = joined.groupBy(hour_of_day("start_ts").alias("hour_of_day"), "vendor").agg(
        F.sum("map_rows").alias("n_trips")
    )
    # The window runs over the aggregated (hour, vendor) rows only.
    per_hour = Window.partitionBy("hour_of_day")
    return counts.withColumn("share", F.col("n_trips") / F.sum("n_trips").over(per_hour))


def approx_distance_quantiles_per_vendor(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    joined = enrich_trips(usable_trips(join_vendors(trips, vendors, drop_null_vendor=True)))
    quantiles = F.percentile_approx(
        "distance_km", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), PERCENTILE_ACCURACY
    )
    summary = joined.groupBy("vendor").agg(
        F.count("*").alias("n_trips"), quantiles.alias("_q")
    )
    return summary.select(
        "vendor",
        "n_trips",
        F.col("_q")[0].alias("p50_km"),
        F.col("_q")[1].alias("p90_km"),
        F.col("_q")[2].alias("p99_km"),
    )


def approx_median_duration_per_hour(trips: DataFrame) -> DataFrame:
    rows = usable_trips(trips).where(F.col("end_ts").isNotNull())
    timed = rows.select(
        hour_of_day("start_ts").alias("hour_of_day"),
        duration_seconds("start_ts", "end_ts").alias("duration_s"),
    )
    return timed.groupBy("hour_of_day").agg(
        F.count("*").alias("n_trips"),
        F.percentile_approx("duration_s", 0.5, PERCENTILE_ACCURACY)
        .cast("bigint")
        .alias("median_duration_s"),
    )


def approx_distinct_pickup_cells(trips: DataFrame) -> DataFrame:
    cells = _pickup_cells(trips)
    return cells.agg(
        F.count("*").alias("n_usable"),
        F.approx_count_distinct(F.struct("cell_x", "cell_y"), DISTINCT_RSD).alias(
            "approx_cells"
        ),
    )


def approx_distinct_trip_ids_per_day(trips: DataFrame) -> DataFrame:
    daily = trips.groupBy(trip_date("start_ts").alias("trip_date")).agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct("id", DISTINCT_RSD).alias("_approx"),
    )
    return daily.select(
        "trip_date", "n_rows", F.least("_approx", "n_rows").alias("approx_ids")
    )


def with_udf_column(
    trips: DataFrame,
    fn: Callable[..., object],
    input_cols: Sequence[str],
    return_type: T.DataType | str,
    out_col: str,
) -> DataFrame:
    """Apply a caller-supplied scalar Python function as a typed, batched UDF."""
    udf = typed_udf(fn, return_type)
    return trips.withColumn(out_col, udf(*[F.col(c) for c in input_cols]))


def with_vectorized_column(
    trips: DataFrame,
    fn: Callable[..., pd.Series],
    input_cols: Sequence[str],
    return_type: T.DataType | str,
    out_col: str,
) -> DataFrame:
    """Apply a caller-supplied function of whole pandas Series as a batched UDF."""
    udf = vectorized_udf(fn, return_type)
    return trips.withColumn(out_col, udf(*[F.col(c) for c in input_cols]))


def minutes_per_km(distance_km: pd.Series, duration_s: pd.Series) -> pd.Series:
    """Pace in minutes per kilometre; null where the distance is not positive
    or the duration is unknown."""
    pace = (duration_s.astype("float64") / 60.0) / distance_km.where(distance_km > 0)
    return pace.where(pace.notna(), None)


def trip_pace(trips: DataFrame) -> DataFrame:
    """Example use of a caller-supplied function: pace of every usable trip."""
    enriched = enrich_trips(usable_trips(trips))
    paced = with_vectorized_column(
        enriched, minutes_per_km, ["distance_km", "duration_s"], T.DoubleType(), "minutes_per_km"
    )
    return paced.select("id", "start_ts", "distance_km", "duration_s", "minutes_per_km")


# ---------------------------------------------------------------------------
# Jobs over a tables folder.


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, tables_dir)


def _both(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_trips(spark, tables_dir), read_vendor_map(spark, tables_dir)


def trip_records_usable_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows whose four coordinates are present and non-zero."""
    return usable_trips(_trips(spark, tables_dir))


def hourly_pickup_centroid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pickup longitude and latitude per hour of day over usable trips."""
    return hourly_pickup_centroid(_trips(spark, tables_dir))


def hourly_pickup_centroid_with_vendor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pickup position per hour of day over trips joined to their map rows."""
    return hourly_pickup_centroid(*_both(spark, tables_dir))


def longest_trip_per_vendor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's longest usable trip by great-circle distance, with its duration."""
    return longest_trip_per_vendor(*_both(spark, tables_dir))


def trip_distance_duration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance and wall-clock duration of every trip row."""
    return trip_distance_duration(_trips(spark, tables_dir))


def trip_vendor_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (trip row, map row) pair with equal id."""
    return trip_vendor_join(*_both(spark, tables_dir))


def vendor_hourly_centroid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean pickup position per vendor and hour of day."""
    return vendor_hourly_centroid(*_both(spark, tables_dir))


def vendor_trip_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip count, distance totals and mean duration per vendor."""
    return vendor_trip_summary(*_both(spark, tables_dir))


def vendor_daily_trip_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable joined trips, distance and mean duration per vendor and pickup date."""
    return vendor_daily_trip_counts(*_both(spark, tables_dir))


def hourly_distance_duration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable trips, mean distance and mean duration per hour of day."""
    return hourly_distance_duration(_trips(spark, tables_dir))


def daily_trip_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows, total fare and mean fare per pickup date."""
    return daily_trip_totals(_trips(spark, tables_dir))


def trip_records_distinct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows with exact repeats collapsed."""
    return distinct_trips(_trips(spark, tables_dir))


def longest_trips_top_100_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 longest distinct usable trips, ranked."""
    return longest_trips_top_n(_trips(spark, tables_dir), 100)


def top3_longest_trips_per_vendor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's three longest distinct usable trips, ranked."""
    return top_longest_trips_per_vendor(*_both(spark, tables_dir), n=3)


def longest_trip_per_vendor_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's longest usable trip per pickup month."""
    return longest_trip_per_vendor_per_month(*_both(spark, tables_dir))


def trips_without_vendor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids with no row in the vendor map."""
    return trips_without_vendor(*_both(spark, tables_dir))


def vendor_rows_without_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor-map ids that match no trip."""
    return vendor_rows_without_trip(*_both(spark, tables_dir))


def conflicting_vendor_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids mapped to two or more distinct vendors."""
    return conflicting_vendor_ids(read_vendor_map(spark, tables_dir))


def duplicate_trip_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids with several rows, and how many distinct versions they have."""
    return duplicate_trip_ids(_trips(spark, tables_dir))


def coordinate_quality_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows per hour of day with a null or a zero coordinate."""
    return coordinate_quality_by_hour(_trips(spark, tables_dir))


def nonpositive_duration_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trips whose drop-off is not after their pickup."""
    return nonpositive_duration_trips(_trips(spark, tables_dir))


def implausible_speed_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct usable trips faster than 150 km/h on average."""
    return implausible_speed_trips(_trips(spark, tables_dir))


def pickup_grid_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable trips per 0.01-degree pickup cell."""
    return pickup_grid_counts(_trips(spark, tables_dir))


def hot_pickup_cells_top_20_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 busiest pickup cells and their share of usable trips."""
    return hot_pickup_cells(_trips(spark, tables_dir), 20)


def distance_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable trips per whole-kilometre distance band."""
    return distance_histogram(_trips(spark, tables_dir))


def cost_per_km_by_vendor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total fare over total great-circle distance per vendor."""
    return cost_per_km_by_vendor(*_both(spark, tables_dir))


def hourly_vendor_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's usable trips and share of each hour's trips."""
    return hourly_vendor_share(*_both(spark, tables_dir))


def approx_distance_quantiles_per_vendor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile trip distance per vendor (rank error at most n/10000)."""
    return approx_distance_quantiles_per_vendor(*_both(spark, tables_dir))


def approx_median_duration_per_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable timed trips per hour of day and their approximate median duration."""
    return approx_median_duration_per_hour(_trips(spark, tables_dir))


def approx_distinct_pickup_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable trips and an HLL++ estimate of the distinct 0.01-degree pickup cells they use."""
    return approx_distinct_pickup_cells(_trips(spark, tables_dir))


def approx_distinct_trip_ids_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows per pickup date and an HLL++ estimate of their distinct ids, never above the row count."""
    return approx_distinct_trip_ids_per_day(_trips(spark, tables_dir))


def trip_pace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pace in minutes per kilometre of every usable trip, from a vectorised Python function."""
    return trip_pace(_trips(spark, tables_dir))
