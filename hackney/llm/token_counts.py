"""Exact token counts for every context length, from one histogram.

Documents are encoded once and only their lengths are kept, counted per task
before the shuffle.  Sums over the longer and shorter lengths then give the
total, the share of documents that fit, and the tokens left after truncation
for any limit, without a second look at the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.common import read_documents
from hackney.llm.encoding import TextEncoder
from hackney.llm.token_output import default_tokenizer


def length_histogram(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``n_tokens`` and ``documents``: how many documents encode to each length.

    A null or empty text has length 0.  Repeated rows count each time.  Columns
    other than ``text`` are ignored, and an empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        width = encoder.dtype.itemsize
        lengths: Counter[int] = Counter()
        for batch in batches:
            lengths.update(len(encoder.encode(text.as_py())) // width for text in batch.column(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(lengths.keys(), pa.int64()), pa.array(lengths.values(), pa.int64())],
            names=["n_tokens", "documents"],
        )

    counted = docs.select(F.col("text").cast("string")).mapInArrow(
        count, "n_tokens long, documents long"
    )
    return counted.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def context_table(histogram: DataFrame) -> DataFrame:
    """Totals and truncated totals at every length that occurs.

    One row per length ``n_tokens``:

    * ``documents``: documents of exactly this length; ``tokens``: their tokens
    * ``documents_longer``: documents that a limit of ``n_tokens`` truncates
    * ``share_fitting``: share of documents that fit, so the q-quantile is the
      first length whose share reaches q
    * ``tokens_fitting``: tokens of the documents that fit whole
    * ``tokens_truncated_total``: tokens left when all are cut to ``n_tokens``

    The window is over distinct lengths, at most the longest document's length,
    not over documents.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.orderBy(F.desc("n_tokens")).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.desc("n_tokens")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tokens = F.col("n_tokens") * F.col("documents")
    summed = histogram.select(
        "n_tokens",
        "documents",
        tokens.alias("tokens"),
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("documents_longer"),
        F.sum(tokens).over(up_to).alias("tokens_fitting"),
        F.sum("documents").over(everything).alias("_all"),
    )
    return summed.select(
        "n_tokens",
        "documents",
        "tokens",
        "documents_longer",
        (1 - F.col("documents_longer") / F.col("_all")).alias("share_fitting"),
        "tokens_fitting",
        (F.col("tokens_fitting") + F.col("n_tokens") * F.col("documents_longer")).alias(
            "tokens_truncated_total"
        ),
    )


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """One row: the corpus's tokens when every document is cut to ``limit`` ids."""
    kept = F.least(F.col("n_tokens"), F.lit(limit)) * F.col("documents")
    return histogram.agg(F.coalesce(F.sum(kept), F.lit(0)).alias("tokens"))


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of all documents at every context length."""
    return context_table(length_histogram(read_documents(spark, tables_dir), default_tokenizer()))
