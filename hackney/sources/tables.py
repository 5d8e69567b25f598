"""Typed scans and sinks for the project's tables.

Schemas are declared once, at the scan, so that no job depends on inference.
Timestamps are zone-less (``TIMESTAMP_NTZ``): hours, dates and durations are
wall-clock values that do not move with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("lon_start", T.DoubleType()),
        T.StructField("lat_start", T.DoubleType()),
        T.StructField("lon_end", T.DoubleType()),
        T.StructField("lat_end", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
    ]
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.fieldNames())

VENDOR_MAP_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("vendor", T.IntegerType())]
)

LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("raw_line", T.StringType()),
    ]
)

COMPLAINT_SCHEMA = T.StructType(
    [
        T.StructField("complaint_id", T.LongType()),
        T.StructField("received", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("narrative", T.StringType()),
    ]
)

STOP_TERMS_SCHEMA = T.StructType([T.StructField("term", T.StringType())])

SCHEMAS = {
    "trip_records": TRIP_SCHEMA,
    "trip_vendor_map": VENDOR_MAP_SCHEMA,
    "landed_lines": LANDED_LINES_SCHEMA,
    "complaint_records": COMPLAINT_SCHEMA,
    "stop_terms": STOP_TERMS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the project's Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_records")


def read_vendor_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_vendor_map")


def read_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def read_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "complaint_records")


def read_stop_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_terms")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files at ``path``, in a column named ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def split_fields(line: Column | str, separator: str = ",") -> Column:
    """Split a line at every separator, ignoring quotes.

    Empty fields stay ``''``.  Fetch fields with ``F.get(fields, i)``, which
    gives null past the end instead of failing under ANSI mode.
    """
    column = F.col(line) if isinstance(line, str) else line
    return F.split(column, separator, -1)


def read_headerless_csv(
    spark: SparkSession, path: str, schema: T.StructType, **options: str
) -> DataFrame:
    """Read headerless CSV with a declared schema and no inference.

    Values that do not fit their type become null (permissive mode), so dirty
    input cannot fail the scan.
    """
    reader = spark.read.schema(schema).option("header", "false")
    reader = reader.option("mode", "PERMISSIVE")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output there."""
    df.write.mode("overwrite").parquet(path)


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing earlier output, and read it back.

    The read-back table has the written rows and types; later queries scan the
    columnar copy instead of recomputing ``df``.
    """
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def save_bucketed(df: DataFrame, table_name: str, path: str, key: str, n_buckets: int) -> DataFrame:
    """Write ``df`` as a table bucketed and sorted by ``key`` at ``path``.

    Two tables bucketed on the join key with the same number of buckets join
    without a shuffle: matching buckets are read side by side.  The table is
    registered under ``table_name`` in the session catalog, with its files at
    ``path``.
    """
    (
        df.write.mode("overwrite")
        .bucketBy(n_buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table_name)
    )
    return df.sparkSession.table(table_name)


def run_sql(spark: SparkSession, views: dict[str, DataFrame], query: str) -> DataFrame:
    """Register DataFrames as temporary views and run a SQL query over them."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)
