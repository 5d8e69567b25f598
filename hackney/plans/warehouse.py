"""The trip warehouse: stored tables into which landed files are merged.

A warehouse is a folder with the trips, the trip-vendor map, the enriched trips made
from both, and the rejected lines.  A refresh computes all new tables beside the stored
ones, notes that they are complete, and then replaces the stored ones.  If it stops while
replacing, the next refresh first finishes that step from the noted copies, so the tables
always belong together and no row is lost.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.operators.filters import usable_trips
from hackney.operators.joins import join_vendors
from hackney.plans.feed import ingest_trip_lines, ingest_vendor_lines, merge_trip_feed, merge_vendor_feed
from hackney.plans.trips import enrich_trips
from hackney.session import run_dir
from hackney.sources.landing import QUARANTINE_COLUMNS
from hackney.sources.tables import read_landed_lines, read_trips, read_vendor_map, stage_parquet, write_parquet

TABLES = ("trip_records", "trip_vendor_map", "enriched_trips", "rejected_lines")
NOTE_SCHEMA = "folder string"


def stored_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame | None:
    """A table of the warehouse, or None before the first refresh."""
    try:
        return spark.read.parquet(f"{warehouse}/{name}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def note_replacement(spark: SparkSession, warehouse: str, folder: str | None) -> None:
    """Note the folder with complete new tables, or that all of them are in place."""
    rows = [(folder,)] if folder else []
    write_parquet(spark.createDataFrame(rows, NOTE_SCHEMA).coalesce(1), f"{warehouse}/replacement")


def finish_replacement(spark: SparkSession, warehouse: str) -> None:
    """Put noted new tables in the place of the stored ones; without a note, do nothing."""
    try:
        note = spark.read.schema(NOTE_SCHEMA).parquet(f"{warehouse}/replacement").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return
    if note is None:
        return
    for name in TABLES:
        write_parquet(spark.read.parquet(f"{note.folder}/{name}"), f"{warehouse}/{name}")
    note_replacement(spark, warehouse, None)


def refresh_warehouse(trips: DataFrame, vendors: DataFrame, lines: DataFrame, warehouse: str) -> DataFrame:
    """Merge landed ``lines`` into the warehouse and return its vendor report.

    The first refresh starts from ``trips`` and ``vendors``, every later one from the stored
    tables.  The latest landed line of an id replaces all its rows.  Merging the same
    files again changes nothing, and files taken in order of arrival, in any number of
    refreshes, lead to the same tables.  The lines rejected in a file are those of its
    last refresh.
    """
    spark = lines.sparkSession
    finish_replacement(spark, warehouse)
    folder = run_dir(spark, "warehouse-refresh")
    trip_lines = ingest_trip_lines(lines, f"{folder}/trip_lines")
    vendor_lines = ingest_vendor_lines(lines, f"{folder}/vendor_lines")

    stored_trips = stored_table(spark, warehouse, "trip_records")
    stored_map = stored_table(spark, warehouse, "trip_vendor_map")
    new_trips = stage_parquet(
        merge_trip_feed(trips if stored_trips is None else stored_trips, trip_lines.accepted), f"{folder}/trip_records"
    )
    new_map = stage_parquet(
        merge_vendor_feed(vendors if stored_map is None else stored_map, vendor_lines.accepted),
        f"{folder}/trip_vendor_map",
    )
    write_parquet(enrich_trips(usable_trips(join_vendors(new_trips, new_map))), f"{folder}/enriched_trips")
    rejected = trip_lines.rejected.unionByName(vendor_lines.rejected)
    earlier = stored_table(spark, warehouse, "rejected_lines")
    if earlier is not None:
        files = lines.select("file_name").distinct()
        rejected = rejected.unionByName(earlier.join(files, "file_name", "left_anti"))
    write_parquet(rejected.select(*QUARANTINE_COLUMNS), f"{folder}/rejected_lines")

    note_replacement(spark, warehouse, folder)
    finish_replacement(spark, warehouse)
    return vendor_report(spark.read.parquet(f"{warehouse}/enriched_trips"))


def vendor_report(enriched: DataFrame) -> DataFrame:
    """Trips, kilometres and longest trip of each vendor, in one pass.

    Ties for the longest go to the lowest id, then to the shortest duration, unknown last.
    """
    longest = F.max(F.struct(
        F.col("distance_km").alias("km"), (-F.col("id")).alias("minus_id"),
        F.col("duration_s").isNotNull().alias("known"), (-F.col("duration_s")).alias("minus_duration"),
    ))
    totals = enriched.where(F.col("vendor").isNotNull()).groupBy("vendor").agg(
        F.count("*").alias("n_trips"), F.sum("distance_km").alias("total_km"), longest.alias("longest")
    )
    return totals.select(
        "vendor", "n_trips", "total_km", (-F.col("longest.minus_id")).alias("longest_id"),
        F.col("longest.km").alias("longest_km"), (-F.col("longest.minus_duration")).alias("longest_duration_s"),
    )


def trip_warehouse_refresh_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the landed files into the trip warehouse and report each vendor's trips.

    Without a ``warehouse`` folder a new one is made from the given tables, which are
    never changed.
    """
    return refresh_warehouse(
        read_trips(spark, tables_dir), read_vendor_map(spark, tables_dir), read_landed_lines(spark, tables_dir),
        warehouse or run_dir(spark, "trip-warehouse"),
    )
