"""Running complaint counts over a stream of complaint records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.plans.text import explode_terms, stop_list, valid_complaints, with_tokens
from hackney.session import run_dir
from hackney.sources.tables import COMPLAINT_SCHEMA, read_stop_terms
from hackney.streaming.runner import (
    FILES_PER_BATCH,
    delta_writer,
    file_stream,
    read_latest,
    read_result,
    run_available,
    snapshot_writer,
    table_stream,
)


def complaint_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                     max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The complaint table below ``source_dir`` as a stream, or the files that ``glob`` matches."""
    if glob is None:
        return table_stream(spark, source_dir, "complaint_records", max_files_per_trigger)
    return file_stream(spark, source_dir, COMPLAINT_SCHEMA, glob, max_files_per_trigger)


def running_word_counts(complaints: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    tokens = with_tokens(valid_complaints(complaints), stop_words)
    return explode_terms(tokens).groupBy("term").agg(
        F.count("*").alias("count")
    )


def running_label_counts(complaints: DataFrame) -> DataFrame:
    return valid_complaints(complaints).groupBy("label").agg(F.count("*").alias("n_rows"))


def _run(spark: SparkSession, name: str, result: DataFrame, state_dir: str | None) -> DataFrame:
    work = state_dir or run_dir(spark, name)
    run_available(snapshot_writer(result, f"{work}/result"), f"{work}/checkpoint")
    return read_result(spark, f"{work}/result", result.schema)


def streaming_complaint_word_counts_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running word counts; the vocabulary grows with the text, so batches
    write only the terms they changed."""
    stops = stop_list(read_stop_terms(spark, tables_dir))
    work = state_dir or run_dir(spark, "stream-words")
    counts = running_word_counts(complaint_stream(spark, tables_dir), stops)
    run_available(delta_writer(counts, f"{work}/result"), f"{work}/checkpoint")
    return read_latest(spark, f"{work}/result", ["term"], counts.schema).select("term", "count")


def streaming_complaint_label_counts_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running valid-complaint counts per label over a stream of complaint records."""
    return _run(spark, "stream-labels", running_label_counts(complaint_stream(spark, tables_dir)), state_dir)
