"""Neighbours found by the forest against a search through all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hackney.llm import projection_forest as forest

SCHEMA = "vec_id long, embedding array<double>, score string"


def brute_force(rows, queries, k=10):
    best = {}
    for query, vector in queries:
        distances = {}
        for other, candidate in rows:
            if other != query:
                distance = float(np.sqrt(((np.array(vector) - np.array(candidate)) ** 2).sum()))
                distances[other] = min(distance, distances.get(other, distance))
        ranked = sorted((distance, other) for other, distance in distances.items())[:k]
        best[query] = [(other, distance) for distance, other in ranked]
    return best


def found(result):
    ranked = {}
    for row in result.orderBy("query_id", "rank").collect():
        ranked.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    return ranked


def test_odd_vectors_and_ties(spark):
    """One leaf holds them all, so the result is exact."""
    source = np.random.default_rng(1)
    good = [(i, source.integers(-2, 3, 4).astype(float).tolist()) for i in range(100, 180)]
    good = [(i, v) for i, v in good if any(v)]
    copies = [(i, [1.0, 2.0, 0.0, 1.0]) for i in range(30)]
    odd = [
        (900, None), (910, []), (920, [0.0] * 4), (930, [1.0, None, 1.0, 1.0]), (940, [float("nan"), 1.0, 1.0, 1.0]),
        (950, [float("inf"), 1.0, 1.0, 1.0]), (960, [1.0, 2.0]), (None, [1.0, 1.0, 1.0, 1.0]),
    ]
    rows = [(i, v, "clash") for i, v in good + copies + copies[:5] + odd]
    vectors = spark.createDataFrame(rows, SCHEMA)
    result = found(forest.nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0")))
    expected = brute_force(good + copies, [(i, v) for i, v in good + copies if i % 10 == 0])
    assert result == expected


def test_recall_on_many_small_leaves(spark, monkeypatch):
    monkeypatch.setattr(forest, "TILE_ROWS", 16)
    fit = forest.fit_forest
    monkeypatch.setattr(forest, "fit_forest", lambda sample, rows: fit(sample, rows, leaf_rows=32))
    source = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(source.normal(size=(3000, 16)))]
    vectors = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(4)
    result = found(forest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")))
    expected = brute_force(rows, rows[::50])
    hits = [len({i for i, _ in result[q]} & {i for i, _ in expected[q]}) / 10 for q in expected]
    assert np.mean(hits) >= 0.9
    distances = {(q, i): d for q, near in result.items() for i, d in near}
    for (query, other), distance in list(distances.items())[:100]:
        assert distance == pytest.approx(np.linalg.norm(np.array(rows[query][1]) - np.array(rows[other][1])), rel=1e-12)


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0], "x"), (1, [2.0], "x")], SCHEMA)
    assert found(forest.nearest_neighbours(vectors, vectors.where("vec_id = 0"))) == {0: [(1, 1.0)]}
    one = vectors.where("vec_id = 0")
    assert forest.nearest_neighbours(one, one).count() == 0
    assert forest.nearest_neighbours(vectors, vectors.where(F.lit(False))).count() == 0
    assert forest.nearest_neighbours(vectors.where(F.lit(False)), vectors).count() == 0
