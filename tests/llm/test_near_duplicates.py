"""SimHash groups and order-sensitive fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hackney.llm import order_minhash, simhash_dedup
from tests.llm.conftest import prose


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """The smallest index that links lead to, for each fingerprint."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


def test_groups_match_brute_force(documents, document_rows):
    rows = simhash_dedup.near_duplicates(documents).collect()
    assert len(rows) == len(document_rows)
    by_id = {}
    for doc_id, text, *_ in document_rows:
        by_id.setdefault(doc_id, set()).add(plain_simhash(text))
    known = sorted((d for d in by_id if d is not None))
    prints = [(p, d) for d in [*known, None] for p in sorted(by_id[d])]
    group = plain_groups([p for p, _ in prints], simhash_dedup.RADIUS)
    expected = {(d, p): prints[group[i]][1] for i, (p, d) in enumerate(prints)}
    for r in rows:
        assert expected[r.doc_id, r.fingerprint % (1 << 64)] == r.component_id


@pytest.mark.parametrize("tile_rows", [3, 4096])
def test_chains_of_links_meet_across_tiles(spark, tile_rows):
    source = random.Random(8)
    values = [source.getrandbits(64) for _ in range(60)]
    for value in values[:15]:
        for _ in range(5):
            for bit in source.sample(range(64), source.randint(1, 5)):
                value ^= 1 << bit
            values.append(value)
    values = sorted(set(values))
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash_dedup.near_links(prints, radius=4, tile_rows=tile_rows).collect()
    group = {v: v for v in signed}
    changed = True
    while changed:
        changed = False
        for r in links:
            low = min(group[r.u], group[r.v])
            if group[r.u] != low or group[r.v] != low:
                group[r.u] = group[r.v] = low
                changed = True
    expected = plain_groups(values, 4)
    pairs = {(expected[i], group[v]) for i, v in enumerate(signed)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_edited_copies(documents, document_rows):
    rows = order_minhash.edit_fingerprints(documents).collect()
    assert len(rows) == len(document_rows)
    single = {d: (text or "") for d, text, *_ in document_rows if d is not None and d != 5}
    for r in rows:
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        # Ids whose next lower document is not a repeated or null one.
        if r.doc_id in single and r.doc_id - 1 in single:
            text, following = single[r.doc_id], single[r.doc_id - 1]
            third = len(text) // 3
            edited = text[: len(text) - third] + following[:third]
            assert r.n_chars == len(text)
            assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    by_text = {}
    for r in rows:
        if r.doc_id in single:
            by_text.setdefault(single[r.doc_id], set()).add(r.fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())


def test_order_of_words_counts(spark):
    words = prose(9, 400).split()
    texts = {"same": words, "one word": [*words[:200], "other", *words[201:]], "halves": words[200:] + words[:200],
             "shuffled": random.Random(1).sample(words, len(words))}
    frame = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], "name string, text string")
    prints = {r.name: r.print for r in order_minhash.with_fingerprint(frame, "text", "print").collect()}
    like = lambda name: sum(a == b for a, b in zip(prints["same"], prints[name])) / len(prints["same"])
    assert like("one word") > 0.8
    assert like("one word") > like("halves") > like("shuffled")


def test_no_documents(no_documents):
    assert simhash_dedup.near_duplicates(no_documents).count() == 0
    assert order_minhash.edit_fingerprints(no_documents).count() == 0


def order_likeness(left: list[str], right: list[str], draws: np.random.Generator, functions: int = 2000) -> float:
    """Share of equal tuples over many independent random orders of the k-mers."""
    def kmers(words):
        seen = Counter()
        for pair in zip(words, words[1:]):
            seen[pair] += 1
            yield (*pair, seen[pair])

    texts = [list(kmers(left)), list(kmers(right))]
    place = {kmer: n for n, kmer in enumerate(dict.fromkeys(texts[0] + texts[1]))}
    values = draws.random((functions, len(place)))
    chosen = []
    for text in texts:
        at = np.array([place[kmer] for kmer in text])
        least = np.sort(np.argsort(values[:, at], axis=1)[:, :2], axis=1)
        chosen.append(at[least])
    return float((chosen[0] == chosen[1]).all(axis=1).mean())


def test_likeness_of_short_texts_matches_independent_functions(spark):
    draws = np.random.default_rng(5)
    rows, expected = [], []
    for n in range(200):
        words = [f"w{draws.integers(40)}" for _ in range(12)]
        other = list(words)
        if n % 2:
            other[draws.integers(12)] = "new"
        else:
            other = words[4:] + words[:4]
        rows.append((n, " ".join(words), " ".join(other)))
        expected.append(order_likeness(words, other, draws))
    frame = spark.createDataFrame(rows, "n int, a string, b string")
    printed = order_minhash.with_fingerprint(order_minhash.with_fingerprint(frame, "a", "pa"), "b", "pb")
    likeness = order_minhash.likeness(F.col("pa"), F.col("pb"))
    found = [r[0] for r in printed.orderBy("n").select(likeness).collect()]
    error = np.array(found) - np.array(expected)
    assert abs(error.mean()) < 0.03 and error.std() < 0.12
