"""Complaint files as text and CSV, and classifiers that are compared, stored and loaded."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from hackney.functions.text import normalize_text, tokenize
from hackney.plans import  text
from hackney.session import run_dir, sql_conf
from hackney.sources.quoted_csv import read_quoted_csv
from hackney.sources.tables import read_complaints, read_stop_terms
from tests.oracle import assert_same_rows

# Invented values that CSV readers tend to change.
AWKWARD = [
    ("2015-01-01", "Card, prepaid", 'He said ""no"" and left\\'),
    (" 2016 ", 'a"b', "first\nsecond,third\r\nfourth\rfifth"),
    ("", "-", '"'),
    ("x", "\\\"", " padded \t"),
    ("ünï", "日本語 🙂", "\n\n"),
    ("2017", '"",""\n""', "#no comment"),
]


def test_quoted_csv_returns_every_value(spark, tmp_path):
    """Read in splits of 4 kB, of which a long record spans several."""
    rows = AWKWARD * 200 + [("long", "field", 'a,"\n' * 5000)]
    with open(tmp_path / "complaints.csv", "w", newline="") as out:
        csv.writer(out, lineterminator="\n").writerows(rows)
    with sql_conf(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 1
        read = read_quoted_csv(spark, str(tmp_path), text.COMPLAINT_CSV_SCHEMA).collect()
    assert_same_rows([[value or "" for value in row] for row in read], rows)


def test_features_from_csv_equal_those_of_the_table(spark, odd):
    path = f"{run_dir(spark, 'complaints')}/csv"
    read_complaints(spark, odd).drop("complaint_id").write.options(quoteAll=True, escape='"').csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    got = text.complaint_features_from_csv(spark, path, read_stop_terms(spark, odd))
    expected = text.complaint_tfidf_features_job(spark, odd).drop("complaint_id")
    assert got.columns == ["label", "features"]

    def values(rows):
        return [(r.label, r.features.indices.tolist(), r.features.values.tolist()) for r in rows.collect()]

    assert_same_rows(values(got), values(expected))


def test_vocabulary_words_are_counted_without_filling_the_vector_up(spark):
    tokens = spark.createDataFrame([(["a", "b", "a", "z"],), (["z"],), ([],)], "tokens array<string>")
    counted = text.vocabulary_counts(tokens, ["a", "b"], 500)
    assert [r.n_vocab_tokens for r in counted.collect()] == [3, 0, 0]
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert "aggregate(" in plan and "aggregate(UDF(" not in plan


def test_twenty_thousand_labels_are_indexed(spark):
    docs = spark.range(60_000).select((F.col("id") % 20_001).cast("string").alias("label"))
    indexed = text.index_labels(docs, text.label_index(docs))
    row = indexed.agg(F.count("*"), F.count_distinct("label_index"), F.max("label_index")).first()
    assert tuple(row) == (60_000, 20_001, 20_000.0)
    assert indexed.where("label = '19999'").first().label_index > indexed.where("label = '7'").first().label_index


def test_stop_list_limit(spark):
    terms = spark.range(10).select(F.concat(F.lit("t"), F.col("id") % 5).alias("term"))
    assert sorted(text.stop_list(terms, most=5)) == ["t0", "t1", "t2", "t3", "t4"]
    with pytest.raises(ValueError):
        text.stop_list(terms, most=4)


def test_sampled_split_takes_about_the_fraction_of_every_label(spark):
    docs = spark.range(20_000).select((F.col("id") % 4).alias("label"))
    shares = text.sampled_split(docs).groupBy("label").agg(F.avg(F.col("is_train").cast("int")).alias("share"))
    assert all(abs(row.share - 0.75) < 0.03 for row in shares.collect())


def test_normalised_text_and_its_words(spark):
    given = spark.createDataFrame([("Don't PAY $5.00, naïve",), ("",), ("!!",), (None,)], "t string")
    assert [tuple(r) for r in given.select(normalize_text("t"), tokenize("t")).collect()] == [
        ("don t pay na ve", ["don", "t", "pay", "na", "ve"]), ("", []), (" ", []), (None, None),
    ]


def test_collapsing_copies_is_not_run_to_plan_the_next_step(spark):
    rows = [(1, "2015-01-02", "Loan", "late fee"), (1, "2015-01-02", "Loan", "late fee"),
            (1, "2015-01-02", "loan", "late fee"), (2, "2015-01-02", "Loan", "late fee")]
    complaints = spark.createDataFrame(rows, "complaint_id long, received string, product string, narrative string")
    stops = spark.createDataFrame([("the",)], "term string")
    texts_read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(narrative):
        texts_read.add(1)
        return narrative

    tokens = text.complaint_tokens(complaints.withColumn("narrative", counted("narrative")), stops, dedup=True)
    assert texts_read.value == 0
    assert sorted(r.complaint_id for r in tokens.collect()) == [1, 1, 2]
    assert texts_read.value > 0
