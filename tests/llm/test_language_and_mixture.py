"""Language identification on held-out documents, and source mixing."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hackney.llm import language_id, mixture

# A few common words of each language; the texts drawn from them are made up.
WORDS = {
    "en": "the and of that with which have from this they would there their what about when make like time just",
    "de": "der und die nicht mit sich auf für ist auch werden aus nach über wird sein einer noch können schön",
    "fr": "les des est dans que pour une pas sur avec tout fait être nous même où après leur très français",
}


def test_held_out_accuracy(spark, documents):
    source = random.Random(2)
    rows = []
    for i in range(900):
        lang = source.choice(list(WORDS))
        rows.append((i, " ".join(source.choices(WORDS[lang].split(), k=source.randint(4, 60))), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where(~language_id.is_held_out(F.col("doc_id"))))
    predicted = docs.select("lang", language_id.is_held_out(F.col("doc_id")).alias("held_out"),
                            language_id.language_column(model, F.col("text")).alias("p")).where("held_out").collect()
    assert len(predicted) > 200
    assert sum(r.lang == r.p.lang_pred for r in predicted) / len(predicted) > 0.98
    assert all(0 <= r.p.score <= 1 for r in predicted)
    odd = documents.select("doc_id", "text", language_id.language_column(model, F.col("text")).alias("p")).collect()
    for r in odd:
        has_letter = any(c.isalpha() for c in r.text or "")
        assert (r.p.lang_pred in WORDS) if has_letter else (r.p.lang_pred == "und" and r.p.score == 0)


def test_without_labels_everything_is_undetermined(documents, no_documents):
    model = language_id.train(no_documents)
    rows = documents.select(language_id.language_column(model, F.col("text")).alias("p")).collect()
    assert {r.p.lang_pred for r in rows} == {"und"}


def test_training_holds_a_few_bytes_per_feature(spark):
    """Long made-up texts of random letters, which hold most of the possible features."""
    source = random.Random(3)
    rows = [(i, "".join(source.choices("abcdefghijklmnopqrstuvwxyz ", k=15_000)), "ab"[i % 2]) for i in range(150)]
    features = sum(len(language_id.ngram_counts(text)[0]) for _, text, _ in rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(8).localCheckpoint()
    tracemalloc.start()
    try:
        assert language_id.train(docs).languages == ["a", "b"]
        assert tracemalloc.get_traced_memory()[1] < 20 * features
    finally:
        tracemalloc.stop()


def shared_targets(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight, again and again, until no target is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in order}
        above = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("shares", [(50, 30, 20), (2, 90, 8), (1, 2, 97), (10, 10, 10)])
def test_mixture_meets_its_targets(spark, shares):
    source = random.Random(sum(shares))
    rows = [
        (i, "w " * source.randint(1, 40), name)
        for i, name in enumerate(n for n, share in zip(["a", "b", None], shares) for _ in range(20 * share))
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixture.mix(docs).collect()
    assert sorted(r.doc_id for r in mixed) == [r[0] for r in rows]
    sizes, taken, longest = defaultdict(int), defaultdict(int), 40
    by_id = {r[0]: r for r in rows}
    for r in mixed:
        name = by_id[r.doc_id][2]
        assert r["size"] == len(by_id[r.doc_id][1].split()) and 0 <= r.copies <= 3
        sizes[name] += r["size"]
        taken[name] += r["size"] * r.copies
    targets = shared_targets(sizes)
    for r in mixed:
        name = by_id[r.doc_id][2]
        assert r.source_size == sizes[name]
        assert r.target == pytest.approx(targets[name])
    assert all(abs(taken[name] - targets[name]) <= longest for name in sizes)
    again = mixture.mix(docs.repartition(5)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in mixed}


def test_odd_documents_are_mixed_and_repeated(documents, document_rows, no_documents):
    mixed = mixture.mix(documents)
    rows = mixed.collect()
    assert len(rows) == len(document_rows)
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted(r["size"] for r in rows) == sorted(words(t) for _, t, *_ in document_rows)
    copies = defaultdict(int)
    for r in rows:
        copies[r.doc_id] = max(copies[r.doc_id], r.copies)
    applied = mixture.apply_mixture(documents, mixed)
    assert applied.columns == documents.columns
    assert applied.count() == sum(copies[d] for d, *_ in document_rows)
    assert mixture.mix(no_documents).count() == 0


def expected_by_weight(words: dict[float, int], target: float, most: int = 3) -> dict[float, float]:
    """Copies per document for each weight, by sharing again until none is above the most."""
    full = set()
    while True:
        left = target - sum(most * words[w] for w in full)
        level = left / (sum(w * words[w] for w in words if w not in full) or 1)
        above = {w for w in words if w not in full and w * level > most}
        if not above:
            return {w: most if w in full else w * level for w in words}
        full |= above


def test_heavier_documents_are_taken_more_often(spark):
    per_class = {0.5: 3000, 1.0: 1500, 2.0: 900, 40.0: 100}
    rows = [
        (i, "w " * (5 + i % 7), name, weight)
        for i, (name, weight) in enumerate(
            (name, weight) for name in ("a", "b", "c") for weight, count in per_class.items() for _ in range(count)
        )
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, worth double")
    mixed = mixture.mix(docs, document_weight=F.col("worth")).collect()
    assert len(mixed) == len(rows)
    words, taken, copies, counts = (defaultdict(int) for _ in range(4))
    target = {}
    for r in mixed:
        _, _, name, weight = rows[r.doc_id]
        words[name, weight] += r["size"]
        taken[name] += r["size"] * r.copies
        copies[name, weight] += r.copies
        counts[name, weight] += 1
        target[name] = r.target
        assert 0 <= r.copies <= 3
    for name in target:
        assert abs(taken[name] - target[name]) <= 11
        expected = expected_by_weight({w: words[name, w] for w in per_class}, target[name])
        for weight, share in expected.items():
            spread = 0.5 / counts[name, weight] ** 0.5
            assert copies[name, weight] / counts[name, weight] == pytest.approx(share, abs=4 * spread + 1e-6)


def test_unusable_weights_count_as_one(spark):
    rows = [(i, "some words here", "ab"[i % 2], w) for i, w in enumerate(
        [None, 0.0, -1.0, float("nan"), float("inf"), 1.0] * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, worth double")
    found = {(r.doc_id, r.copies) for r in mixture.mix(docs, document_weight=F.col("worth")).collect()}
    assert found == {(r.doc_id, r.copies) for r in mixture.mix(docs).collect()}


def test_repetitive_text_has_less_variety(spark):
    texts = [None, "", "one", "one two three four", "one one one one", "again and " * 500]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", mixture.variety(F.col("text")).alias("v"))
    v = {r.n: r.v for r in rows.collect()}
    assert v[0] == v[1] == v[2] == v[3] == 1.0 and 0 < v[5] < v[4] < 1
