"""Language identification with a sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character 1- to 3-grams of the whole text.
Document frequencies are counted over all training documents.  The weights are
fitted with follow-the-regularised-leader and elastic-net penalties, which set
most of them to exactly zero, on a bounded sample; one temperature, fitted on
part of that sample, then makes the scores usable as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import read_documents

FEATURE_BITS = 15
SAMPLE_ROWS = 6000
EPOCHS = 3
UNDETERMINED = "und"
SEED = 29


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 1-, 2- and 3-gram features of a whole text and their counts."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    grams = [codes * np.uint32(2654435761)]
    if len(codes) > 1:
        grams.append((codes[:-1] * np.uint32(31) + codes[1:] + np.uint32(1 << 22)) * np.uint32(2246822519))
    if len(codes) > 2:
        triple = (codes[:-2] * np.uint32(961) + codes[1:-1] * np.uint32(8191) + codes[2:]) ^ np.uint32(1 << 25)
        grams.append(triple * np.uint32(3266489917))
    hashed = np.concatenate(grams) >> np.uint32(32 - FEATURE_BITS)
    counts = np.bincount(hashed, minlength=1 << FEATURE_BITS)
    features = np.flatnonzero(counts)
    return features, counts[features]


@dataclass
class LanguageModel:
    """Fitted weights; ``languages`` are in the order of the weight columns."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def logits(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return weigh(features, counts, self.idf) @ self.weights[features] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; ``und`` and 0 without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        scores = softmax(self.logits(*ngram_counts(text)) / self.temperature)
        best = int(scores.argmax())
        return self.languages[best], float(scores[best])


def weigh(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of unit length, with logarithmic term frequencies."""
    weights = np.log1p(counts) * idf[features]
    return weights / max(float(np.sqrt(weights @ weights)), 1e-12)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_classes: int,
    rate: float = 1.0,
    smoothing: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
    epochs: int = EPOCHS,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by per-coordinate follow-the-regularised-leader.

    ``rows`` are (features, values).  Each coordinate keeps its summed gradients
    and their squares; its weight is zero until the sum exceeds ``l1``.
    """
    size = (1 << FEATURE_BITS) + 1  # the last row is the bias
    summed, squares = np.zeros((size, n_classes)), np.zeros((size, n_classes))

    def weights_of(at: np.ndarray | slice) -> np.ndarray:
        z, step = summed[at], (smoothing + np.sqrt(squares[at])) / rate + l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / step)

    order = np.random.default_rng(SEED)
    for _ in range(epochs):
        for row in order.permutation(len(rows)):
            features, values = rows[row]
            at = np.append(features, size - 1)
            x = np.append(values, 1.0)
            current = weights_of(at)
            error = softmax(x @ current)
            error[labels[row]] -= 1.0
            gradient = x[:, None] * error
            grown = squares[at] + gradient**2
            summed[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * current
            squares[at] = grown
    weights = weights_of(slice(None))
    return weights[:-1], weights[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that makes held-back labels most likely.

    Labels are smoothed by one unseen error, so that a sample without errors does
    not make every score 1.
    """
    targets = np.full(logits.shape, 1 / (len(labels) + 2) / max(1, logits.shape[1] - 1))
    targets[np.arange(len(labels)), labels] = 1 - 1 / (len(labels) + 2)
    candidates = np.geomspace(0.05, 20, 200)
    losses = [-(targets * np.log(softmax(logits / t) + 1e-12)).sum() for t in candidates]
    return float(candidates[int(np.argmin(losses))])


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each feature occurs, and the number of documents.

    Every task sums its own documents; the result has a fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(1 << FEATURE_BITS, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen[ngram_counts(text.as_py())[0]] += 1
            total += batch.num_rows
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found, -1)), pa.array(np.append(seen[found], total))],
            names=["feature", "documents"],
        )

    counted = docs.select("text").mapInArrow(count, "feature long, documents long")
    rows = counted.groupBy("feature").agg(F.sum("documents").alias("documents")).toPandas()
    totals = rows.set_index("feature")["documents"]
    frequencies = np.zeros(1 << FEATURE_BITS)
    features = totals.drop(-1, errors="ignore")
    frequencies[features.index] = features
    return frequencies, int(totals.get(-1, 0))


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit a model on labelled ``docs`` (``doc_id``, ``text``, ``lang``).

    Rows with a null text or language, or a text without letters, teach nothing.
    At most about ``sample_rows`` documents, spread evenly over the languages, fit
    the weights; a hash of ``doc_id`` and the text chooses them.  Without usable
    rows the model knows no language and predicts ``und``.
    """
    usable = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    per_language = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    languages = sorted(per_language)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, 0)), np.zeros(0), 1.0)
    frequencies, total = document_frequencies(usable)
    idf = np.log((1 + total) / (1 + frequencies)) + 1

    share = sample_rows / len(languages)
    chance = F.element_at(
        F.create_map(*[F.lit(x) for lang, n in per_language.items() for x in (lang, min(1.0, share / n))]),
        F.col("lang"),
    )
    draw = F.pmod(F.xxhash64(F.lit(SEED), "doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    counts = F.pandas_udf(_sparse_rows, "features array<int>, counts array<int>")
    sample = usable.where(draw < chance).select("doc_id", "lang", counts("text").alias("row"))
    # Arrow keeps the numbers as arrays; as Python integers they take several times the memory.
    sample = sample.select("doc_id", "lang", "row.*").toArrow().sort_by("doc_id")
    labels = np.searchsorted(languages, np.array(sample["lang"].to_pylist(), dtype=str))
    pairs = ((f.values.to_numpy(), c.values.to_numpy()) for f, c in zip(sample["features"], sample["counts"]))
    rows = [(f, weigh(f, c, idf)) for f, c in pairs]

    # Every fifth document is kept back to fit the temperature.
    kept_back = np.arange(len(rows)) % 5 == 4
    fitted = np.flatnonzero(~kept_back)
    weights, bias = fit_ftrl([rows[i] for i in fitted], labels[fitted], len(languages))
    temperature = 1.0
    if kept_back.any():
        held = np.flatnonzero(kept_back)
        logits = np.array([rows[i][1] @ weights[rows[i][0]] + bias for i in held])
        temperature = fit_temperature(logits, labels[held])
    return LanguageModel(languages, idf.astype(np.float32), weights.astype(np.float32), bias, temperature)


def _sparse_rows(texts: pd.Series) -> pd.DataFrame:
    rows = [ngram_counts(text) for text in texts]
    return pd.DataFrame(
        {"features": [r[0].astype(np.int32) for r in rows], "counts": [r[1].astype(np.int32) for r in rows]}
    )


def language_column(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) predicted from ``text`` alone."""

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    return F.pandas_udf(predict, "lang_pred string, score double")(text)


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, by the CRC-32 of their id, never seen in training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Train on the documents that are not held out and predict all of them.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.  A null text or one
    without a letter gets ``und`` with score 0.  Repeated rows are each predicted;
    a null id is never held out; extra columns are ignored.
    """
    model = train(docs.where(~is_held_out(F.col("doc_id"))))
    predicted = docs.select(
        F.col("doc_id").cast("long"),
        is_held_out(F.col("doc_id")).alias("held_out"),
        language_column(model, F.col("text").cast("string")).alias("prediction"),
    )
    return predicted.select("doc_id", "held_out", "prediction.*")


def language_identification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_documents(spark, tables_dir))
