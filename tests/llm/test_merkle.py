"""The Merkle manifest against a plain recursive build over all records."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from hackney.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    values = [row[name] for name in merkle.RECORD_FIELDS]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def proofs(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root and sibling digests per leaf, level by level."""
    found = [[] for _ in leaves]
    level = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for at in range(0, len(level), 2):
            run = level[at: at + 2]
            for own, (_, below) in enumerate(run):
                for leaf in below:
                    found[leaf] += [digest for i, (digest, _) in enumerate(run) if i != own]
            above.append((sha("".join(d for d, _ in run)), [leaf for _, below in run for leaf in below]))
        level = above
    return level[0][0], found


def expected(rows) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append((row["doc_id"], leaf_of(row)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = []
    for lang in order:
        members = sorted(groups[lang], key=lambda m: (m[0] is not None, m[0] or 0, m[1]))
        built.append((members, *proofs([leaf for _, leaf in members])))
    root, tops = proofs([subroot for _, subroot, _ in built])
    return sorted(
        ((doc_id, leaf, subroot, root, "".join(low + high))
         for (members, subroot, lows), high in zip(built, tops)
         for (doc_id, leaf), low in zip(members, lows)),
        key=str,
    )


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_equals_a_plain_tree(documents, monkeypatch, levels):
    """Small blocks make the trees of these rows span several passes."""
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 1 << levels)
    docs = documents.withColumn("n_chars", F.length("text").cast("long"))
    docs = docs.unionByName(docs.where("doc_id = 3"))
    rows = docs.collect()
    proved = merkle.manifest(docs).withColumn("siblings", merkle.siblings(F.col("witness")))
    found = proved.withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("witness"))).collect()
    assert all(row["folded"] == row["root"] for row in found)
    values = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found]
    assert sorted(values, key=str) == expected(rows)


def test_changed_record_does_not_fold_to_the_root(documents):
    docs = documents.withColumn("n_chars", F.length("text").cast("long"))
    fields = [F.col("n_chars") + 1 if name == "n_chars" else F.col(name) for name in merkle.RECORD_FIELDS]
    changed = merkle.leaf_digest(*fields)
    proved = merkle.manifest(docs.withColumn("changed", changed), keep=["changed"])
    folded = merkle.folded_root(F.col("changed"), F.col("witness")) == F.col("root")
    same = proved.select(folded.alias("same"), (F.col("changed") == F.col("leaf")).alias("unchanged")).collect()
    assert all(row["same"] == row["unchanged"] for row in same)
    assert not all(row["same"] for row in same)


def test_one_record_is_its_own_root(spark):
    one = spark.createDataFrame([(7, "s", "en", 1, "x")], "doc_id long, source string, lang string, n_chars long, text string")
    row = merkle.manifest(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf_of(one.first())
    assert row["witness"] == []


def test_empty_table(no_documents):
    assert merkle.manifest(no_documents.withColumn("n_chars", F.lit(1))).count() == 0
