"""Landing-feed jobs: ingest landed CSV lines, quarantine bad ones, and merge
accepted rows into the trip table and the trip-vendor map.

Ingestion writes one Parquet table per run, partitioned by ``outcome``, so a
single scan of the landed lines produces both the typed rows and the
quarantine; readers prune to the partition they need.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.operators.merge import latest_per_key, replace_by_key
from hackney.session import output_dir, run_dir
from hackney.sources import landing
from hackney.sources.tables import (
    TRIP_COLUMNS,
    read_landed_lines,
    read_trips,
    read_vendor_map,
    stage_parquet,
    table_path,
)


def latest_landed() -> list:
    """Recency order of landed lines: latest arrival, then file name, then line."""
    return [F.col("arrived_at").desc(), F.col("file_name").desc(), F.col("line_no").desc()]


@dataclass
class IngestResult:
    accepted: DataFrame
    rejected: DataFrame


def ingest_trip_lines(lines: DataFrame, out_dir: str) -> IngestResult:
    """Parse landed trip lines and write typed rows and the quarantine.

    One scan of the lines and one write: ``out_dir/lines`` is partitioned by
    outcome, so ``outcome=accepted`` is the typed trip table and
    ``outcome=rejected`` the quarantine with its reasons.
    """
    judged = landing.classify_trip_lines(lines)
    return write_outcomes(
        judged, f"{out_dir}/lines", landing.TRIP_INGEST_COLUMNS, landing.TRIP_INGEST_SCHEMA
    )


def ingest_vendor_lines(lines: DataFrame, out_dir: str) -> IngestResult:
    """Parse landed vendor lines; see :func:`ingest_trip_lines`."""
    judged = landing.classify_vendor_lines(lines)
    return write_outcomes(
        judged, f"{out_dir}/lines", landing.VENDOR_INGEST_COLUMNS, landing.VENDOR_INGEST_SCHEMA
    )


def write_outcomes(judged: DataFrame, path: str, accepted_cols, accepted_schema) -> IngestResult:
    """Write accepted and rejected lines in one pass, partitioned by outcome.

    Accepted rows keep their typed fields and drop the raw line; rejected rows
    keep the raw line and reason and drop the typed fields.  Blank and header
    lines are not written.
    """
    accepted = F.col("outcome") == "accepted"
    origin = {"file_name", "line_no", "arrived_at"}
    kept = judged.where(F.col("outcome").isin("accepted", "rejected")).select(
        *[c if c in origin else F.when(accepted, F.col(c)).alias(c) for c in accepted_cols],
        F.when(~accepted, F.col("raw_line")).alias("raw_line"),
        "reason",
        "outcome",
    )
    kept.write.mode("overwrite").partitionBy("outcome").parquet(path)
    spark = judged.sparkSession
    return IngestResult(
        read_partition(spark, f"{path}/outcome=accepted", accepted_schema).select(*accepted_cols),
        read_partition(spark, f"{path}/outcome=rejected", landing.QUARANTINE_SCHEMA).select(
            *landing.QUARANTINE_COLUMNS
        ),
    )


def read_partition(spark: SparkSession, path: str, schema) -> DataFrame:
    """One outcome's rows; empty with ``schema`` when no line had it."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def merge_trip_feed(trips: DataFrame, accepted: DataFrame) -> DataFrame:
    """New trip table: rows of ids without a landed version, unchanged, plus the
    latest landed version of every landed id (latest arrival, then greatest
    file name, then greatest line number)."""
    winners = latest_per_key(accepted, ["id"], latest_landed())
    return replace_by_key(trips.select(*TRIP_COLUMNS), winners.select(*TRIP_COLUMNS), ["id"])


def merge_vendor_feed(vendors: DataFrame, accepted: DataFrame) -> DataFrame:
    """New trip-vendor map, latest landed line winning per id."""
    winners = latest_per_key(accepted, ["id"], latest_landed())
    return replace_by_key(vendors.select("id", "vendor"), winners.select("id", "vendor"), ["id"])


def feed_corrections(trips: DataFrame, accepted: DataFrame) -> DataFrame:
    """Accepted landed lines whose id is already a trip, beside what they replace.

    The trip table is first narrowed to the landed ids with a semi-join, so
    only those ids are aggregated: row count, fare range and latest end time.
    """
    landed_ids = accepted.select("id").distinct()
    existing = (
        trips.join(landed_ids, "id", "left_semi")
        .groupBy("id")
        .agg(
            F.count("*").alias("n_existing"),
            F.min("cost").alias("old_cost_min"),
            F.max("cost").alias("old_cost_max"),
            F.max("end_ts").alias("old_end_ts_max"),
        )
    )
    return accepted.join(existing, "id").select(
        "file_name", "line_no", "id", "n_existing", "old_cost_min", "old_cost_max",
        "old_end_ts_max", F.col("cost").alias("new_cost"), F.col("end_ts").alias("new_end_ts"),
    )


# ---------------------------------------------------------------------------
# Incremental ingestion.

FINISHED_SCHEMA = "file_name string, run string"
STORED_LINES_SCHEMA = T.StructType(
    [
        *landing.TRIP_INGEST_SCHEMA.fields,
        T.StructField("raw_line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("run", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)


class IncrementalTripIngest:
    """Ingest landed trip files, each exactly once, however often a run is stopped.

    ``state_dir``, in shared storage, holds two Parquet tables:

    * ``lines``    - accepted and rejected lines, in a folder per run;
    * ``finished`` - the files that are done, each with the run that read it.

    A run takes every file that is not finished, writes their lines, and then
    records the files.  Lines count only if their file is recorded with their run,
    so whatever a stopped run left behind is ignored and its files are read again.
    The current table is the initial one with each landed id replaced by its latest
    accepted line.
    """

    def __init__(self, spark: SparkSession, initial_trips_path: str, state_dir: str):
        self.spark = spark
        self.initial_trips_path = initial_trips_path
        self.state_dir = state_dir.rstrip("/")

    def _stored(self, name: str, schema) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.state_dir}/{name}")
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return self.spark.createDataFrame([], schema)

    def finished_files(self) -> DataFrame:
        """``file_name`` and ``run`` of every file that is done."""
        return self._stored("finished", FINISHED_SCHEMA)

    def pending_files(self, lines: DataFrame, until: datetime | None = None) -> DataFrame:
        """``file_name`` of trip files to do, or only of those that arrived by ``until``."""
        files = (
            lines.where(F.col("file_name").startswith(landing.TRIP_FILE_PREFIX))
            .groupBy("file_name")
            .agg(F.min("arrived_at").alias("arrived_at"))
        )
        if until is not None:
            files = files.where(F.col("arrived_at") <= F.lit(until.isoformat()).cast("timestamp_ntz"))
        return files.join(self.finished_files(), "file_name", "left_anti").select("file_name")

    def run(self, lines: DataFrame, until: datetime | None = None) -> None:
        """Ingest all pending files in one batch; ``until`` keeps later arrivals for another run."""
        run = f"run-{uuid.uuid4().hex}"
        # Written first, so that files landing meanwhile cannot be recorded unread.
        files = stage_parquet(self.pending_files(lines, until), f"{self.state_dir}/taken/{run}")
        self.write_lines(lines, files, run)
        files.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{self.state_dir}/finished")

    def write_lines(self, lines: DataFrame, files: DataFrame, run: str) -> None:
        """Judge the lines of ``files`` and write them under ``run``."""
        taken = lines.join(files, "file_name", "left_semi")
        write_outcomes(
            landing.classify_trip_lines(taken.select(*lines.columns)), f"{self.state_dir}/lines/run={run}",
            landing.TRIP_INGEST_COLUMNS, landing.TRIP_INGEST_SCHEMA,
        )

    def _finished_lines(self, outcome: str) -> DataFrame:
        stored = self._stored("lines", STORED_LINES_SCHEMA).where(F.col("outcome") == outcome)
        return stored.join(self.finished_files(), ["run", "file_name"], "left_semi")

    def current_table(self) -> DataFrame:
        """The trip table after all finished files."""
        initial = self.spark.read.parquet(self.initial_trips_path)
        return merge_trip_feed(initial, self._finished_lines("accepted"))

    def quarantine(self) -> DataFrame:
        """The rejected lines of all finished files."""
        return self._finished_lines("rejected").select(*landing.QUARANTINE_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs over a tables folder.


def trip_csv_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted landed trip lines as typed rows with their origin, written as Parquet."""
    out = run_dir(spark, "trip-ingest")
    return ingest_trip_lines(read_landed_lines(spark, tables_dir), out).accepted


def trip_line_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected landed trip lines with the first rule each breaks."""
    out = run_dir(spark, "trip-ingest")
    return ingest_trip_lines(read_landed_lines(spark, tables_dir), out).rejected


def vendor_csv_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted landed vendor lines as typed rows with their origin, written as Parquet."""
    out = run_dir(spark, "vendor-ingest")
    return ingest_vendor_lines(read_landed_lines(spark, tables_dir), out).accepted


def landing_file_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank, header, accepted and rejected lines per landed trip or vendor file."""
    return landing.file_audit(read_landed_lines(spark, tables_dir))


def trip_feed_late_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted landed trip lines that arrived more than a day after pickup."""
    judged = landing.classify_trip_lines(read_landed_lines(spark, tables_dir))
    return landing.late_lines(landing.accepted_trips(judged))


def complaint_csv_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reassemble and parse the quoted, multi-line landed complaint CSV
    files into records, written as Parquet."""
    records = landing.complaint_records_from_lines(read_landed_lines(spark, tables_dir))
    return stage_parquet(records, f"{run_dir(spark, 'complaint-ingest')}/complaints")


def complaint_raw_field_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed complaint lines split at every comma, as the original text job read them."""
    return landing.raw_complaint_fields(read_landed_lines(spark, tables_dir))


def trip_feed_upsert_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The trip table after merging the latest landed version of each landed id.

    The merged table replaces that of the last run; the given one stays as it is."""
    out = run_dir(spark, "trip-upsert")
    ingested = ingest_trip_lines(read_landed_lines(spark, tables_dir), out)
    merged = merge_trip_feed(read_trips(spark, tables_dir), ingested.accepted)
    return stage_parquet(merged, path or output_dir(spark, "merged-trip-records", tables_dir))


def trip_feed_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted landed trip lines that resend an existing trip, beside the rows they replace."""
    judged = landing.classify_trip_lines(read_landed_lines(spark, tables_dir))
    return feed_corrections(read_trips(spark, tables_dir), landing.accepted_trips(judged))


def vendor_map_upsert_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The vendor map after merging the latest landed line of each landed id.

    The merged table replaces that of the last run; the given one stays as it is."""
    out = run_dir(spark, "vendor-upsert")
    ingested = ingest_vendor_lines(read_landed_lines(spark, tables_dir), out)
    merged = merge_vendor_feed(read_vendor_map(spark, tables_dir), ingested.accepted)
    return stage_parquet(merged, path or output_dir(spark, "merged-trip-vendor-map", tables_dir))


def incremental_landing_ingest_restart_job(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    """The trip table after ingesting the landed files in two runs, split at the median arrival.

    With a ``state_dir`` of an earlier call, only files that are new since then are read."""
    state = state_dir or run_dir(spark, "incremental-ingest")
    lines = read_landed_lines(spark, tables_dir)
    initial = table_path(tables_dir, "trip_records")
    middle = lines.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    IncrementalTripIngest(spark, initial, state).run(lines, until=middle)
    resumed = IncrementalTripIngest(spark, initial, state)
    resumed.run(lines)
    return resumed.current_table()
