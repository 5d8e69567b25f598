"""Sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from hackney.operators.ranking import first_per_group
from hackney.sources.tables import SCHEMAS, read_table

# Files per micro-batch: enough to keep a cluster busy between two commits.
FILES_PER_BATCH = 1000


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    glob: str = "*.parquet",
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files landing in ``source_dir`` that match ``glob``.

    A match may also be a folder, as Spark writes its tables; then all part
    files in it are streamed, whatever their names are.
    Files are taken in order of arrival, at most ``max_files_per_trigger``
    per micro-batch; which files are done is recorded in the checkpoint.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{source_dir.rstrip('/')}/{glob}")
    )


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream one table of a tables folder, stored as a file or as a folder of files.

    A missing table is an error, as it is for a batch read.
    """
    read_table(spark, tables_dir, name)
    # A source path must be a folder or a pattern; this pattern matches one name only.
    only = f"[{name[0]}]{name[1:]}.parquet"
    return file_stream(spark, tables_dir, SCHEMAS[name], only, max_files_per_trigger)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def snapshot_writer(result: DataFrame, path: str) -> DataStreamWriter:
    """Complete-mode aggregate whose every batch replaces a Parquet snapshot.

    Replaying a batch rewrites the same snapshot, so the sink is idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return result.writeStream.outputMode("complete").foreachBatch(write)


def append_writer(result: DataFrame, path: str) -> DataStreamWriter:
    """Append-mode rows into a Parquet file sink (exactly-once via its log)."""
    return result.writeStream.outputMode("append").format("parquet").option("path", path)


def per_batch_writer(
    result: DataFrame, write: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    return result.writeStream.outputMode("append").foreachBatch(write)


def delta_writer(result: DataFrame, path: str) -> DataStreamWriter:
    """Update-mode aggregate whose batches write only the keys they changed.

    Batch N writes ``path/batch=N`` (replacing that batch's earlier output, so
    a replay changes nothing).  A batch costs the number of keys it touched,
    not the size of the whole result; read with :func:`read_latest`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return result.writeStream.outputMode("update").foreachBatch(write)


def read_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stream's written result; empty with ``schema`` if no batch wrote one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error) and "UNABLE_TO_INFER_SCHEMA" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def read_latest(
    spark: SparkSession, path: str, key_cols: list[str], schema: T.StructType | None = None
) -> DataFrame:
    """Each key's row from the latest batch written by :func:`delta_writer`."""
    if schema is not None:
        try:
            deltas = spark.read.parquet(path)
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error) and "UNABLE_TO_INFER_SCHEMA" not in str(error):
                raise
            return spark.createDataFrame([], schema)
    else:
        deltas = spark.read.parquet(path)
    latest = first_per_group(deltas, key_cols, [F.col("batch").desc()])
    return latest.drop("batch")
