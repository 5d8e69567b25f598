"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from hackney.llm import spelling_variants as variants


def one_edit(one: str, other: str) -> bool:
    if len(one) > len(other):
        one, other = other, one
    if one == other or len(other) - len(one) > 1:
        return False
    at = next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), len(one))
    return one[at + 1:] == other[at + 1:] if len(one) == len(other) else one[at:] == other[at + 1:]


def expected(counts: dict[str, int]) -> list[tuple]:
    near = {word: [o for o in counts if one_edit(word, o)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = []
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, form, root, counts[word], len(near[word]), counts.get(form)))
    return sorted(rows)


def invented_words(letters: str, longest: int, number: int) -> dict[str, int]:
    source = random.Random(longest)
    words = {"".join(source.choice(letters) for _ in range(source.randint(5, longest))) for _ in range(number)}
    return {word: source.choice([3, 4, 5, 9, 20, 100]) for word in words}


def rows_of(result) -> list[tuple]:
    return sorted(tuple(row) for row in result.select("word", "form", "root", "n", "n_near", "form_n").collect())


@pytest.mark.parametrize("tile", [40, 4096])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, tile):
    """A tile of 40 words cuts the larger groups."""
    monkeypatch.setattr(variants, "TILE_WORDS", tile)
    counts = invented_words("ab", 9, 500) | invented_words("aé中🙂", 7, 300)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert rows_of(variants.variant_forms(words)) == expected(counts)


def test_words_of_odd_documents(documents):
    """Words are counted in whole texts, also very long ones, and repeated rows count again."""
    docs = documents.unionByName(documents)
    extra = "Straße STRASSE straSse Ängste ängste ÄNGSTE color colour colours x÷yyyy"
    docs = docs.select("text").unionAll(docs.sparkSession.createDataFrame([(extra,)] * 3, "text string"))
    counts: Counter = Counter()
    for row in docs.collect():
        lowered = "".join(c.lower() if c.isascii() else c for c in row["text"] or "")
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", lowered) if len(w) >= 5)
    kept = {word: n for word, n in counts.items() if n >= 3}
    assert {r["word"]: r["n"] for r in variants.word_counts(docs).collect()} == kept
    assert kept["straße"] == 3 and kept["ängste"] == 3 and kept["Ängste"] == 6 and kept["x÷yyyy"] == 3


def test_forms_lead_to_the_last_one(spark):
    words = [("colou", 3), ("colour", 7), ("colours", 20), ("color", 7), ("other", 9), ("others", 17)]
    found = rows_of(variants.variant_forms(spark.createDataFrame(words, "word string, n long")))
    assert found == expected(dict(words))
    assert found[1][:3] == ("colou", "color", "color")


def test_empty_table(no_documents):
    assert variants.spelling_variants(no_documents).count() == 0
