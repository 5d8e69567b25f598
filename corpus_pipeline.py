"""Prepare a training corpus from the ``documents`` table.

Each stage takes the documents that the stage before it kept, and its decisions
take effect on the rows.  ``run`` writes every stage's result to shared storage and
reads it back, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm import decontaminate, language_id, mixture, simhash_dedup, token_output
from hackney.llm.common import read_documents, staged
from hackney.session import run_dir
from hackney.sources.tables import table_path

LEAST_LANGUAGE_SCORE = 0.3


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those between whose languages the model cannot decide.

    A text in a language without labelled documents is mostly kept, as the nearest known one.
    """
    model = language_id.train(docs.where(~language_id.is_held_out(F.col("doc_id"))))
    predicted = language_id.language_column(model, F.col("text"))
    return docs.where(predicted["score"] >= LEAST_LANGUAGE_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that repeat both the id and the text of a kept document are dropped too.
    Only the ids that do not simply stay are joined to the documents.
    """
    groups = simhash_dedup.near_duplicates(docs)
    decided = staged(
        groups.groupBy("doc_id").agg(F.count_if(F.expr("doc_id <=> component_id")).alias("kept")).where("kept != 1"),
        "near-duplicate-ids",
    )
    chosen = docs.alias("d").join(decided.alias("k"), F.expr("d.doc_id <=> k.doc_id"), "left")
    once = chosen.where("k.kept is null").select("d.*")
    return once.unionByName(chosen.where("k.kept > 1").select("d.*").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    leaks = staged(
        decontaminate.find_contamination(docs, benchmark).select("doc_id").distinct(), "benchmark-leaks"
    )
    return docs.alias("d").join(leaks.alias("l"), F.expr("d.doc_id <=> l.doc_id"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights.

    Within a source, texts that repeat themselves are taken less often.
    """
    copies = mixture.mix(docs, document_weight=mixture.variety(F.col("text"))).select("doc_id", "copies")
    return mixture.apply_mixture(docs, copies)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and return what they hold per document."""
    folder = run_dir(spark, "corpus-tokens")
    index = token_output.write_token_files(docs, folder, token_output.default_tokenizer())
    return token_output.token_digests(index)


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
