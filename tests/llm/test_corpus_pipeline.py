"""Every stage of the corpus pipeline on odd documents, with extra columns kept."""

from __future__ import annotations

import corpus_pipeline
from hackney.llm.common import staged
from hackney.session import run_dir
from tests.llm.conftest import prose


def test_stages_on_odd_documents(spark, documents):
    tables = run_dir(spark, "tables")
    leaked = prose(12, 40)  # the start of document 12
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, tables), "stage")
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        if name != "token output":
            assert docs.columns == documents.columns
    languages, groups, clean, mixed, written = kept.values()
    assert not {42, 43, 44, 45} & set(languages) and 12 in languages and None in languages
    assert {1, 40, 41} & set(groups) == {1} and groups.count(5) == 1
    assert 12 in groups and sorted(map(str, clean)) == sorted(str(d) for d in groups if d != 12)
    assert set(mixed) <= set(clean)
    assert sorted(map(str, written)) == sorted(map(str, mixed))


def test_empty_corpus(spark, no_documents):
    tables = run_dir(spark, "tables")
    spark.createDataFrame([(1, prose(1))], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    docs = no_documents
    for _, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, tables), "stage")
        assert docs.count() == 0
