"""Small documents, invented for these tests, with odd rows and clashing columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

# Names that the operators use for columns of their own.
CLASHING = [
    "size", "copies", "rank", "bin", "fingerprint", "component_id", "hashes", "words", "frame",
    "row", "digest", "n_tokens", "start", "bucket", "repeated", "uniform", "similarity", "_language",
]


def prose(seed: int, n_words: int = 60) -> str:
    source = random.Random(seed)
    return " ".join(
        "".join(source.choice("abcdefghiklmnoprstuw") for _ in range(source.randint(2, 9))) for _ in range(n_words)
    )


@pytest.fixture(scope="session")
def document_rows() -> list[tuple]:
    copied = prose(1)
    rows = [(i, prose(i), ["en", "de"][i % 2], f"s{i % 3}") for i in range(1, 30)]
    rows += [
        (40, copied, "en", "s0"),
        (41, copied + " end", "en", "s0"),
        (42, "", "en", "s1"),
        (43, None, "en", "s1"),
        (44, "...!?", None, None),
        (45, " \t\n", "de", "s2"),
        (46, prose(46, 30_000), "de", "s2"),
        (47, "x" * 50_000, "de", "s2"),
        (48, "one two", "en", "s0"),
        (49, "naïve 中文字符 🙂 <|endoftext|>　wide", "en", "s0"),
        (5, prose(5), "de", "s2"),
        (None, prose(77), "en", "s1"),
        (None, None, None, None),
    ]
    return rows


@pytest.fixture(scope="session")
def documents(spark, document_rows):
    frame = spark.createDataFrame(document_rows, "doc_id long, text string, lang string, source string")
    return frame.withColumns({name: F.lit("clash") for name in CLASHING}).repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
