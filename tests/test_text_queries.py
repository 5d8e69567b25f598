"""Complaint text jobs against reference SQL, exact equivalents and laws."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from hackney.plans import text
from tests.oracle import assert_same_rows

COMPARED = [
    "complaint_valid_records",
    "complaint_label_counts",
    "complaint_row_ids",
    "complaint_tokens",
    "complaint_word_counts",
    "complaint_vocabulary",
    "complaint_term_frequency",
    "complaint_document_frequency",
    "complaint_tfidf_weights",
    "complaint_label_index",
    "complaint_label_keywords",
    "complaint_distinct_labels",
    "complaint_stratified_split",
    "complaint_split_exact",
]


def test_feature_vectors_hold_exactly_the_weights(spark, tables):
    features = text.complaint_tfidf_features_job(spark, tables)
    weights = text.complaint_tfidf_weights_job(spark, tables)
    counts = text.complaint_term_frequency_job(spark, tables)
    # Every vector's stored indices are the terms the document contains.
    arr = features.select("complaint_id", "label", F.posexplode(vector_to_array("features")).alias("term_index", "weight"))
    present = counts.select("complaint_id", "term_index").distinct()
    got = arr.join(present, ["complaint_id", "term_index"]).select("complaint_id", "label", F.col("term_index").cast("int"), "weight")
    assert_same_rows(got.distinct().collect(), weights.distinct().collect())


def test_vectors_are_sparse_of_vocabulary_size(spark, sf001):
    features = text.complaint_tfidf_features_job(spark, sf001)
    row = features.first()
    assert row.features.size == 128
    assert len(row.features.indices) >= 1
    assert list(row.features.indices) == sorted(row.features.indices)


def test_term_frequency_sums_to_one_per_document(spark, sf001):
    tf = text.complaint_term_frequency_job(spark, sf001)
    features = text.complaint_tfidf_features_job(spark, sf001)
    assert tf.select("complaint_id").distinct().count() == features.select("complaint_id").distinct().count()
    sums = features.select("complaint_id").distinct().join(
        tf.groupBy("complaint_id").agg(F.sum("tf").alias("s")), "complaint_id"
    )
    # Copies are separate documents, so a repeated id sums to its copy count.
    copies = features.groupBy("complaint_id").count()
    for row in sums.join(copies, "complaint_id").collect():
        assert math.isclose(row.s, row["count"], rel_tol=1e-9)


def test_heavy_hitters_within_error_bound(spark, tables):
    got = {r.term: r.est_count for r in text.approx_vocabulary_heavy_hitters_job(spark, tables).collect()}
    exact = {r.term: r["count"] for r in text.complaint_word_counts_job(spark, tables).collect()}
    total = sum(exact.values())
    assert len(got) <= 128
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.001 * total
    ranked = sorted(exact.values(), reverse=True)
    c128 = ranked[127] if len(ranked) >= 128 else 0
    for term, count in exact.items():
        if count > c128 + 0.002 * total:
            assert term in got


def test_distinct_terms_per_label_within_five_percent(spark, tables):
    got = {r.label: r for r in text.approx_distinct_terms_per_label_job(spark, tables).collect()}
    tokens = text.complaint_tokens_job(spark, tables)
    exact = tokens.groupBy("label").agg(
        F.count("*").alias("n_rows"), F.size(F.array_distinct(F.flatten(F.collect_list("tokens")))).alias("n_terms")
    ).collect()
    assert len(got) == len(exact)
    for row in exact:
        assert got[row.label].n_rows == row.n_rows
        assert abs(got[row.label].approx_terms - row.n_terms) <= 0.05 * row.n_terms


def test_split_is_independent_of_partitioning(spark, sf001):
    split = text.complaint_stratified_split_job(spark, sf001)
    features = text.complaint_tfidf_features_job(spark, sf001).repartition(7)
    again = text.hash_split(features).select("complaint_id", "label", "is_train")
    assert_same_rows(split.collect(), again.collect())
