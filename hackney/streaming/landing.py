"""Continuous ingestion of landed trip lines and a streaming latest-wins merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.operators.merge import latest_per_key
from hackney.plans.feed import latest_landed, merge_trip_feed
from hackney.session import run_dir
from hackney.sources import landing
from hackney.sources.tables import LANDED_LINES_SCHEMA, read_trips
from hackney.streaming.runner import (
    FILES_PER_BATCH,
    file_stream,
    per_batch_writer,
    read_result,
    run_available,
    table_stream,
)


def landed_line_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The landed lines below ``source_dir`` as a stream, or the files that ``glob`` matches."""
    if glob is None:
        return table_stream(spark, source_dir, "landed_lines", max_files_per_trigger)
    return file_stream(spark, source_dir, LANDED_LINES_SCHEMA, glob, max_files_per_trigger)


class LandingIngestStream:
    """Judge landed trip lines as they arrive.

    Every micro-batch writes its accepted rows to ``accepted/batch=N`` and its
    rejected lines to ``quarantine/batch=N``, replacing that batch's earlier
    output.  A batch replayed after a failure therefore rewrites the same
    folders, and a restart resumes after the last batch in the checkpoint:
    no line is lost or emitted twice.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")

    def run(self, lines: DataFrame) -> None:
        judged = landing.classify_trip_lines(lines)
        accepted_dir = f"{self.work_dir}/accepted"
        quarantine_dir = f"{self.work_dir}/quarantine"

        def write(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            try:
                landing.accepted_trips(batch).write.mode("overwrite").parquet(
                    f"{accepted_dir}/batch={batch_id}"
                )
                landing.rejected_lines(batch).write.mode("overwrite").parquet(
                    f"{quarantine_dir}/batch={batch_id}"
                )
            finally:
                batch.unpersist()

        run_available(per_batch_writer(judged, write), f"{self.work_dir}/checkpoint")

    def accepted(self) -> DataFrame:
        path = f"{self.work_dir}/accepted"
        rows = read_result(self.spark, path, landing.TRIP_INGEST_SCHEMA)
        return rows.select(*landing.TRIP_INGEST_COLUMNS)

    def quarantine(self) -> DataFrame:
        path = f"{self.work_dir}/quarantine"
        rows = read_result(self.spark, path, landing.QUARANTINE_SCHEMA)
        return rows.select(*landing.QUARANTINE_COLUMNS)


class TripUpsertStream:
    """Merge a stream of accepted landed trip rows into the trip table.

    Each micro-batch writes its own latest version of every id it carries to
    ``winners/batch=N``, replacing that batch's earlier output, so a replayed
    batch changes nothing.  The merged table takes, per id, the latest version
    over all batches (latest arrival, file name, line number, whatever order
    the batches came in) and replaces that id's rows in the base table.  A
    batch costs the size of the batch; no state grows with the feed, and the
    trip table is assembled when read.
    """

    def __init__(self, spark: SparkSession, base: DataFrame, work_dir: str):
        self.spark = spark
        self.base = base
        self.work_dir = work_dir.rstrip("/")

    def run(self, accepted: DataFrame) -> None:
        winners_dir = f"{self.work_dir}/winners"

        def write(batch: DataFrame, batch_id: int) -> None:
            winners = latest_per_key(batch, ["id"], latest_landed())
            winners.write.mode("overwrite").parquet(f"{winners_dir}/batch={batch_id}")

        run_available(per_batch_writer(accepted, write), f"{self.work_dir}/checkpoint")

    def table(self) -> DataFrame:
        """The trip table after all batches written so far."""
        landed = read_result(self.spark, f"{self.work_dir}/winners", landing.TRIP_INGEST_SCHEMA)
        return merge_trip_feed(self.base, landed)


# ---------------------------------------------------------------------------
# Jobs over a tables folder.


def streaming_trip_landing_ingest_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Landed trip lines judged as they arrive, into typed rows and a quarantine."""
    stream = LandingIngestStream(spark, state_dir or run_dir(spark, "stream-landing"))
    stream.run(landed_line_stream(spark, tables_dir))
    return stream.accepted()


def streaming_trip_upsert_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Landed trip lines merged continuously into the trip table, latest landed version winning."""
    work = state_dir or run_dir(spark, "stream-upsert")
    ingest = LandingIngestStream(spark, f"{work}/ingest")
    ingest.run(landed_line_stream(spark, tables_dir))
    accepted_stream = spark.readStream.schema(ingest.accepted().schema).parquet(f"{work}/ingest/accepted")
    upsert = TripUpsertStream(spark, read_trips(spark, tables_dir), f"{work}/upsert")
    upsert.run(accepted_stream.select(*landing.TRIP_INGEST_COLUMNS))
    return upsert.table()
