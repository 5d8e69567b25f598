"""Session-level helpers: the shared work folder and job-scoped settings."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
import zlib
from collections.abc import Iterator

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for staged tables and checkpoints.

    The folder comes from ``spark.checkpoint.dir`` (or a checkpoint directory
    already set on the context).  Only a local-mode session without one gets a
    fresh temporary folder of its own; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir must name a folder shared by the cluster"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hackney-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder for a job's stored output over the tables in ``tables_dir``.

    It is the same in every run with the same shared folder, so a run replaces the
    output of the one before.  Rows read lazily from it belong to the latest run.
    """
    return f"{shared_dir(spark)}/{name}-{zlib.crc32(tables_dir.encode()):08x}"


@contextlib.contextmanager
def sql_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set SQL options for the duration of one job, then restore them.

    ``with sql_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}): ...``
    """
    previous = {}
    for name, value in settings.items():
        previous[name] = spark.conf.get(name, None)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
