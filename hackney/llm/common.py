"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.session import run_dir
from hackney.sources.tables import table_path

BROADCAST_ROWS = 1_000_000


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    The copy is computed once, survives lost executors, and gives later joins
    real sizes to plan with.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when a count shows at most ``max_rows`` narrow rows.

    A larger table is returned as it is, and Spark joins it by shuffling.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
