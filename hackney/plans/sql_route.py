"""The SQL route: flagship queries written in Spark SQL.

The queries reference their inputs as DataFrame parameters
(``spark.sql(query, trips=df)``), so no session-wide view names are taken,
and Catalyst plans them exactly as it plans the DataFrame versions: the
coordinate filter reaches the scan and the aggregate is partial plus final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.session import run_dir
from hackney.sources.tables import (
    TRIP_SCHEMA,
    read_headerless_csv,
    read_trips,
    read_vendor_map,
)

HOURLY_CENTROID_AFTER_JOIN = """
SELECT CAST(hour(t.start_ts) AS INT) AS hour_of_day,
       sum(t.lon_start * v.map_rows) / sum(v.map_rows) AS avg_lon,
       sum(t.lat_start * v.map_rows) / sum(v.map_rows) AS avg_lat
FROM {trips} t JOIN (SELECT id, count(*) AS map_rows FROM {vendors} GROUP BY id) v ON t.id = v.id
WHERE t.lon_start IS NOT NULL AND t.lon_start <> 0
  AND t.lat_start IS NOT NULL AND t.lat_start <> 0
  AND t.lon_end IS NOT NULL AND t.lon_end <> 0
  AND t.lat_end IS NOT NULL AND t.lat_end <> 0
GROUP BY hour(t.start_ts)
ORDER BY hour_of_day
"""

LONGEST_TRIP_PER_VENDOR = """
WITH joined AS (
  SELECT t.*, v.vendor
  FROM {trips} t JOIN (SELECT DISTINCT id, vendor FROM {vendors}) v ON t.id = v.id
  WHERE v.vendor IS NOT NULL
    AND t.lon_start IS NOT NULL AND t.lon_start <> 0
    AND t.lat_start IS NOT NULL AND t.lat_start <> 0
    AND t.lon_end IS NOT NULL AND t.lon_end <> 0
    AND t.lat_end IS NOT NULL AND t.lat_end <> 0
), haversine AS (
  SELECT *,
         pow(sin((radians(lat_end) - radians(lat_start)) / 2), 2)
           + cos(radians(lat_start)) * cos(radians(lat_end))
             * pow(sin((radians(lon_end) - radians(lon_start)) / 2), 2) AS a
  FROM joined
), capped AS (
  SELECT *, CASE WHEN isnan(a) THEN NULL WHEN a > 1 THEN 1.0 ELSE a END AS a_capped
  FROM haversine
), enriched AS (
  SELECT *,
         12742.0 * atan2(sqrt(a_capped), sqrt(1 - a_capped)) AS distance_km,
         (datediff(to_date(end_ts), to_date(start_ts)) * 86400
           + (hour(end_ts) * 3600 + minute(end_ts) * 60 + second(end_ts))
           - (hour(start_ts) * 3600 + minute(start_ts) * 60 + second(start_ts))) AS duration_s
  FROM capped
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vendor
            ORDER BY distance_km DESC, id ASC, duration_s ASC NULLS LAST) AS rn
  FROM enriched
)
SELECT vendor, id, distance_km, CAST(duration_s AS BIGINT) AS duration_s FROM ranked WHERE rn = 1
"""


def hourly_pickup_centroid_sql(spark: SparkSession, trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Mean pickup position per hour after the trip-vendor join, in Spark SQL."""
    return spark.sql(HOURLY_CENTROID_AFTER_JOIN, trips=trips, vendors=vendors)


def longest_trip_per_vendor_sql(spark: SparkSession, trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Each vendor's longest usable trip, in Spark SQL."""
    return spark.sql(LONGEST_TRIP_PER_VENDOR, trips=trips, vendors=vendors)


def csv_round_trip(trips: DataFrame, path: str) -> DataFrame:
    """Write trips as headerless CSV with second-precision times and read them
    back with the declared schema; the rows come back unchanged."""
    (
        trips.write.mode("overwrite")
        .option("header", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    return read_headerless_csv(
        trips.sparkSession, path, TRIP_SCHEMA, timestampNTZFormat="yyyy-MM-dd HH:mm:ss"
    )


def hourly_pickup_centroid_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly pickup centroid after the vendor join, in Spark SQL."""
    return hourly_pickup_centroid_sql(spark, read_trips(spark, tables_dir), read_vendor_map(spark, tables_dir))


def longest_trip_per_vendor_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's longest usable trip, in Spark SQL."""
    return longest_trip_per_vendor_sql(spark, read_trips(spark, tables_dir), read_vendor_map(spark, tables_dir))


def trip_records_csv_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table written as headerless CSV and read back with its declared schema."""
    return csv_round_trip(read_trips(spark, tables_dir), f"{run_dir(spark, 'csv-round-trip')}/trips")
