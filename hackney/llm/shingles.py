"""Hashed word shingles as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; no words for null."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.coalesce(F.array_remove(words, ""), F.array().cast("array<string>"))


def shingle_hashes(words: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """One 64-bit hash per shingle, in text order; none for fewer words.

    ``words`` should be a column of its own, not the expression that splits the
    text, because it is looked up once per word.
    """
    last = F.size(words) - shingle_words
    return F.when(
        last >= 0,
        F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.xxhash64(*[F.get(words, i + step) for step in range(shingle_words)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
