"""Benchmark items and licence notices inside documents."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from hackney.llm import decontaminate, license_scan
from hackney.llm.license_templates import LICENSE_TEMPLATES
from tests.llm.conftest import prose


def shingles(text):
    words = [w for w in re.split(r"[^\w]+|_", (text or "").lower()) if w]
    return [tuple(words[i: i + 5]) for i in range(len(words) - 4)]


def best_similarity(text, item):
    """Weighted Jaccard similarity of the item and the best window of its length."""
    wanted, found = Counter(shingles(item)), shingles(text)
    width = sum(wanted.values())
    best = 0.0
    for at in range(max(1, len(found) - width + 1)):
        window = Counter(found[at: at + width])
        shared = sum((wanted & window).values())
        best = max(best, shared / (width + sum(window.values()) - shared))
    return best


def test_contamination_matches_brute_force(spark, documents):
    items = {i: prose(500 + i, 12 + 6 * i) for i in range(6)} | {6: "two words", 7: None, 8: prose(500, 12)}
    changed = lambda text, at: " ".join(
        "other" if i in at else w for i, w in enumerate(text.split())
    )
    texts = {
        1: f"{prose(1)} {items[3].upper()} {prose(2)}",
        2: f"{prose(3)}, {changed(items[5], {0})}. {prose(4)}",
        3: changed(items[5], {10, 25}),
        4: changed(items[4], {35}),
        5: items[0].replace(" ", ", "),
        6: f"{items[1]} {prose(5)} {items[2]}",
        7: " ".join(items[5].split()[:20]),
        8: None, 9: "", 10: items[6],
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs = docs.unionByName(documents.select("doc_id", "text").where("doc_id > 10")).selectExpr("*", "1 AS similarity")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string").selectExpr("*", "1 AS doc_id")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.find_contamination(docs, benchmark).collect()}
    expected = {
        (d, i): s for d, text in texts.items() for i, item in items.items()
        if len(shingles(item)) and (s := best_similarity(text, item)) >= 0.8
    }
    assert len(expected) >= 7
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - expected[k]) < 1e-9 for k in found)


def test_license_notices_are_found_in_long_texts(spark, documents):
    rows = []
    for i, (name, wording) in enumerate(LICENSE_TEMPLATES):
        rows.append((1000 + i, f"{prose(i, 300)}\n# {wording.upper()}\n{prose(i + 1, 200)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(documents.select("doc_id", "text"))
    found = license_scan.scan_licenses(docs.selectExpr("*", "1 AS size")).collect()
    pairs = {(r.doc_id, r.license_id) for r in found}
    assert {(1000 + i, name) for i, (name, _) in enumerate(LICENSE_TEMPLATES)} == pairs
    assert all(doc_id is not None and doc_id >= 1000 for doc_id, _ in pairs)
    assert all(0.8 <= r.containment <= 1 for r in found)


def test_lightly_edited_notices_are_found_as_their_own_licence(spark):
    """One word of each notice differs; four fifths of its shingles are left by brute force."""
    rows, expected = [], {}
    for name, wording in LICENSE_TEMPLATES:
        words = wording.split()
        for at in range(0, len(words), 3):
            edited = " ".join([*words[:at], "changed", *words[at + 1:]])
            left = set(shingles(edited))
            if len(left & set(shingles(wording))) >= 0.8 * len(set(shingles(wording))):
                expected[len(rows)] = name
                rows.append((len(rows), f"{prose(at, 40)} {edited} {prose(at + 1, 30)}"))
    found = {}
    for row in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found.setdefault(row["doc_id"], set()).add(row["license_id"])
    caught = [doc for doc, name in expected.items() if name in found.get(doc, ())]
    exact = [doc for doc, name in expected.items() if found.get(doc) == {name}]
    assert len(caught) >= 0.98 * len(expected) and len(exact) >= 0.95 * len(expected), [
        (expected[doc], found.get(doc), rows[doc][1][250:600]) for doc in expected if doc not in exact
    ]


def test_short_wording_is_an_error(spark):
    templates = spark.createDataFrame([("X", "only four words here")], "license_id string, wording string")
    docs = spark.createDataFrame([(1, prose(1))], "doc_id long, text string")
    with pytest.raises(ValueError):
        license_scan.scan_licenses(docs, templates)


def test_no_documents(spark, no_documents):
    benchmark = spark.createDataFrame([(1, prose(1))], "item_id long, text string")
    assert decontaminate.find_contamination(no_documents, benchmark).count() == 0
    docs = spark.createDataFrame([(1, prose(1))], "doc_id long, text string")
    assert decontaminate.find_contamination(docs, benchmark.where("false")).count() == 0
    assert license_scan.scan_licenses(no_documents).count() == 0
