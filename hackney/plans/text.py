"""Complaint text to TF-IDF features.

The corpus is every *valid* complaint: a received date starting ``201`` and a
non-empty narrative.  ``N`` counts valid rows (unlabelled rows and copies
included) and the vocabulary is the ``k`` most frequent tokens over them,
ties by term.  *Documents* are the valid rows with a non-empty label that
keep at least one vocabulary token; each row is its own document, so copies
count separately.  For a document, entry ``i`` is
``count_i / (vocabulary tokens in it) * ln(N / df_i)`` with ``df_i`` the
number of documents holding term ``i`` (unsmoothed, unlike MLlib's IDF).

Everything per row stays in the JVM: tokens are a regex extraction, stop
words go through MLlib's ``StopWordsRemover``, and count, TF and TF-IDF
vectors are built by ``CountVectorizerModel``, ``Normalizer`` and
``ElementwiseProduct`` and stay sparse.  Only the stop list (size-checked),
the ``k`` vocabulary terms and ``k`` document frequencies reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    StopWordsRemover,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.functions.hashing import split_hash, split_hash_fraction
from hackney.functions.text import label_of, tokenize
from hackney.operators.positions import dense_row_ids
from hackney.session import run_dir
from hackney.sources.landing import raw_complaint_fields
from hackney.sources.quoted_csv import read_quoted_csv
from hackney.sources.tables import (
    COMPLAINT_SCHEMA,
    read_complaints,
    read_landed_lines,
    read_stop_terms,
    stage_parquet,
)

# The columns of complaint files as they are delivered.
COMPLAINT_CSV_SCHEMA = T.StructType([f for f in COMPLAINT_SCHEMA.fields if f.name != "complaint_id"])
VOCABULARY_SIZE = 128
MAX_STOP_TERMS = 100_000
# Relative standard deviation of distinct-count sketches (HLL++ with 2^13
# registers): about 1.15%, so a 5% error is more than four deviations.
DISTINCT_RSD = 0.015
SPLIT_SEED = 1234
TRAIN_FRACTION = 0.75
# Counters of the frequent-term sketch; its error is below 0.03% of all tokens.
SKETCH_COUNTERS = 12_288


# ---------------------------------------------------------------------------
# Corpus preparation.


def valid_complaints(complaints: DataFrame) -> DataFrame:
    """Complaints with a date starting ``201`` and a non-empty narrative.

    ``label`` is the product lower-cased (no trimming), ``''`` when null.
    """
    kept = complaints.where(
        F.col("received").startswith("201")
        & F.col("narrative").isNotNull()
        & (F.col("narrative") != "")
    )
    return kept.select("complaint_id", "received", label_of("product").alias("label"), "narrative")


def stop_list(stop_terms: DataFrame, column: str = "term", most: int = MAX_STOP_TERMS) -> list[str]:
    """The stop words as a driver-side list, which every task gets a copy of.

    More than ``most`` different words are an error; raise it if driver and executors
    can hold a longer list.
    """
    terms = [r[0] for r in stop_terms.select(column).distinct().limit(most + 1).collect()]
    if len(terms) > most:
        raise ValueError(f"the stop list has more than {most} different words")
    return terms


def with_tokens(
    docs: DataFrame, stop_words: Sequence[str], text_col: str = "narrative", out_col: str = "tokens"
) -> DataFrame:
    """Add the token array: ``[a-z]+`` runs of the lower-cased text, stop words
    removed, order and repeats kept."""
    raw = docs.withColumn("_raw_tokens", tokenize(text_col))
    remover = StopWordsRemover(
        inputCol="_raw_tokens", outputCol=out_col, stopWords=list(stop_words), caseSensitive=True
    )
    return remover.transform(raw).drop("_raw_tokens")


def explode_terms(tokens: DataFrame, keep: Sequence[str] = (), tokens_col: str = "tokens") -> DataFrame:
    """One row per token occurrence, with the ``keep`` columns.

    ``explode_outer`` plus a null filter after it, rather than ``explode``:
    with ``explode`` the optimizer infers a ``size(tokens) > 0`` filter and
    pushes it, with the whole tokeniser, below any repartition.
    """
    exploded = tokens.select(*keep, F.explode_outer(tokens_col).alias("term"))
    return exploded.where(F.col("term").isNotNull())


def word_counts(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Total occurrences of each term; a partial aggregate runs before the shuffle."""
    terms = explode_terms(tokens, (), tokens_col)
    return terms.groupBy("term").agg(F.count("*").alias("count"))


def vocabulary(counts: DataFrame, k: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``k`` most frequent terms, ties by term, indexed 0..k-1 by rank."""
    order = [F.col("count").desc(), F.col("term").asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("term_index", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    return ranked.select("term_index", "term", "count")


# ---------------------------------------------------------------------------
# TF-IDF model.


@dataclass(frozen=True)
class TfidfModel:
    """A fitted vocabulary with its document frequencies and corpus size."""

    vocabulary: tuple[str, ...]
    doc_freq: tuple[int, ...]
    n_docs: int
    size: int = VOCABULARY_SIZE
    """Length of the feature vectors, also when fewer terms were found."""

    @property
    def idf(self) -> tuple[float, ...]:
        """``ln(N / df)``; a term in no document gets 0."""
        return tuple(math.log(self.n_docs / d) if d > 0 else 0.0 for d in self.doc_freq)


def _counter(vocab: Sequence[str], size: int) -> CountVectorizerModel:
    # Tokens hold no spaces, so none equals a term that fills the vector up.
    unused = [f"unused {i}" for i in range(len(vocab), size)]
    return CountVectorizerModel.from_vocabulary([*vocab, *unused], inputCol="tokens", outputCol="counts")


def vocabulary_counts(tokens: DataFrame, vocab: Sequence[str], size: int) -> DataFrame:
    """Add the sparse vector of vocabulary counts, of length ``size``, and their total."""
    return with_totals(_counter(vocab, size).transform(tokens))


def with_totals(counted: DataFrame) -> DataFrame:
    """Add ``n_vocab_tokens``, the sum of each row's ``counts``."""
    # The counts of a sparse vector are those of the terms that it holds.
    total = F.aggregate(F.unwrap_udt("counts")["values"], F.lit(0.0), lambda acc, x: acc + x)
    return counted.withColumn("n_vocab_tokens", total.cast("bigint"))


def labelled(tokens: DataFrame, label_col: str = "label") -> DataFrame:
    return tokens.where(F.col(label_col).isNotNull() & (F.col(label_col) != ""))


def count_vectors(
    tokens: DataFrame, vocab: Sequence[str], size: int, label_col: str = "label"
) -> DataFrame:
    """Documents: labelled rows with at least one vocabulary token, plus a
    sparse vector of vocabulary counts of length ``size`` and their total."""
    return vocabulary_counts(labelled(tokens, label_col), vocab, size).where(F.col("n_vocab_tokens") > 0)


def frequent_terms(tokens: DataFrame, k: int = VOCABULARY_SIZE) -> tuple[str, ...]:
    """The terms of ``vocabulary``, by rank."""
    rows = vocabulary(word_counts(tokens), k).collect()
    return tuple(r["term"] for r in sorted(rows, key=lambda r: r["term_index"]))


def document_frequencies(docs: DataFrame, n_terms: int) -> tuple[int, ...]:
    """In how many rows each of the first ``n_terms`` entries of ``counts`` is not zero."""
    summary = docs.select(Summarizer.numNonZeros(F.col("counts")).alias("nnz")).first()
    nnz = summary["nnz"] if summary and summary["nnz"] is not None else Vectors.zeros(n_terms)
    return tuple(int(round(v)) for v in nnz.toArray()[:n_terms])


def fit_tfidf(tokens: DataFrame, k: int = VOCABULARY_SIZE, label_col: str = "label") -> TfidfModel:
    """Fit vocabulary, document frequencies and N on a tokenised corpus."""
    n_docs = tokens.count()
    vocab = frequent_terms(tokens, k)
    if not vocab:
        return TfidfModel((), (), n_docs, k)
    docs = count_vectors(tokens, vocab, len(vocab), label_col)
    return TfidfModel(vocab, document_frequencies(docs, len(vocab)), n_docs, k)


def fit_documents(tokens: DataFrame, path: str, learn_from: Column | None = None,
                  k: int = VOCABULARY_SIZE) -> tuple[TfidfModel, DataFrame]:
    """The model that ``fit_tfidf`` gives, and the documents of ``tokens`` with their ``features``.

    Vectors are as long as the vocabulary.  Only rows that meet ``learn_from`` (all by
    default) shape the model.  Counting the terms of every text costs far more than reading
    the counts, so they are written to ``path`` once, for the document frequencies and for
    every later use of the features.
    """
    known = tokens if learn_from is None else tokens.where(learn_from)
    vocab = frequent_terms(known, k)
    size = max(1, len(vocab))
    # Rows without a term are dropped after the copy: a filter on the counts before it
    # would count every text twice.
    counted = stage_parquet(_counter(vocab, size).transform(labelled(tokens)).drop("tokens"), path)
    docs = with_totals(counted).where(F.col("n_vocab_tokens") > 0)
    learned = docs if learn_from is None else docs.where(learn_from)
    model = TfidfModel(vocab, document_frequencies(learned, len(vocab)), known.count(), size)
    return model, weighted(model, docs).drop("counts", "n_vocab_tokens")


def tfidf_vectors(model: TfidfModel, tokens: DataFrame, label_col: str = "label") -> DataFrame:
    """Documents of ``tokens`` with their sparse TF-IDF ``features``."""
    return weighted(model, count_vectors(tokens, model.vocabulary, model.size, label_col))


def weighted(model: TfidfModel, docs: DataFrame) -> DataFrame:
    """Add the TF-IDF ``features`` of counted rows; a row without terms gets zeros."""
    tf = Normalizer(p=1.0, inputCol="counts", outputCol="tf").transform(docs)
    idf = [*model.idf, *[0.0] * (model.size - len(model.vocabulary))]
    scale = ElementwiseProduct(
        scalingVec=Vectors.dense(idf), inputCol="tf", outputCol="features"
    )
    return scale.transform(tf).drop("tf")


def term_rows(model: TfidfModel, tokens: DataFrame, label_col: str = "label") -> DataFrame:
    """One row per document and vocabulary term present, with count, tf, idf
    and weight = tf * idf."""
    docs = count_vectors(tokens, model.vocabulary, model.size, label_col)
    numbered = F.transform(
        vector_to_array("counts"),
        lambda count, i: F.struct(i.alias("term_index"), count.cast("bigint").alias("count")),
    )
    exploded = docs.select("*", F.inline(F.filter(numbered, lambda entry: entry["count"] > 0)))
    idf = F.array(*[F.lit(v) for v in model.idf]).cast("array<double>")
    tf = F.col("count") / F.col("n_vocab_tokens")
    return exploded.withColumns(
        {"tf": tf, "idf": F.element_at(idf, F.col("term_index") + 1)}
    ).withColumn("weight", F.col("tf") * F.col("idf")).drop("counts", "tokens")


# ---------------------------------------------------------------------------
# Labels and splits.


def label_counts(docs: DataFrame, label_col: str = "label") -> DataFrame:
    return docs.groupBy(label_col).agg(F.count("*").alias("n_rows"))


def label_index(docs: DataFrame, label_col: str = "label") -> DataFrame:
    """Labels by falling frequency (ties by label) with indices 0.0, 1.0, ..."""
    counts = label_counts(docs, label_col).withColumn("_falling", -F.col("n_rows"))
    ranked = dense_row_ids(counts, ["_falling", label_col], "_rank")
    return ranked.select(label_col, "n_rows", F.col("_rank").cast("double").alias("label_index"))


def index_labels(docs: DataFrame, index: DataFrame, label_col: str = "label") -> DataFrame:
    """Attach ``label_index``; rows whose label is not in ``index`` are dropped."""
    return docs.join(index.select(label_col, "label_index"), label_col)


def hash_split(docs: DataFrame, key_col: str = "complaint_id", fraction: float = TRAIN_FRACTION,
               seed: int = SPLIT_SEED) -> DataFrame:
    """``is_train`` when the seeded MD5 hash of the key falls below ``fraction``.

    Depends only on the key, so it ignores partitioning and row order, and
    rows with the same key land on the same side.
    """
    return docs.withColumn("is_train", split_hash_fraction(key_col, seed) < fraction)


def sampled_split(docs: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """``is_train`` by an independent draw per row, so about ``fraction`` of every label.

    The draws depend on partitioning and row order; kept for comparison with the hash
    splits, which are repeatable.
    """
    return docs.withColumn("is_train", F.rand(seed) < fraction)


def exact_split(docs: DataFrame, label_col: str = "label", key_col: str = "complaint_id",
                fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` train rows per label, chosen in hash order.

    All rows are numbered in (label, hash, key) order, so neither a label holding a
    third of them nor a complaint repeated very often lands in one task.  A row's
    place in its label is its distance from the label's first row.
    """
    hashed = docs.withColumn("_h", split_hash(key_col, seed))
    placed = dense_row_ids(hashed, [label_col, "_h", key_col], "_pos")
    labels = placed.groupBy(label_col).agg(F.min("_pos").alias("_first"), F.count("*").alias("_n"))
    train = F.col("_pos") - F.col("_first") < F.ceil(F.col("_n") * F.lit(fraction))
    return placed.join(labels, label_col).withColumn("is_train", train).drop("_h", "_pos", "_first", "_n")


# ---------------------------------------------------------------------------
# Assembled corpus for the complaint jobs.


@dataclass
class Corpus:
    tokens: DataFrame
    model: TfidfModel


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan is narrower.

    A large input already arrives in many splits and is left alone; a few
    big files (or one row group) would otherwise tokenise in a few tasks.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def stage_tokens(tokens: DataFrame, path: str) -> DataFrame:
    """Write the token table once and read it back.

    Every later pass (N, word counts, vocabulary, document frequencies and
    the vectors) then scans the staged arrays instead of re-running the
    regex and stop-word removal, and their lineage starts at the copy.
    """
    return stage_parquet(tokens, path)


def complaint_tokens(complaints: DataFrame, stop_terms: DataFrame, dedup: bool = False) -> DataFrame:
    """Tokens of the valid complaints; with ``dedup``, rows equal in every column count once."""
    if dedup:
        # Collapsing copies shuffles the rows, which spreads them.  ``spread`` would run
        # that shuffle only to ask for its number of partitions.
        valid = valid_complaints(complaints.dropDuplicates())
    else:
        valid = spread(valid_complaints(complaints))
    return with_tokens(valid, stop_list(stop_terms))


def complaint_corpus(complaints: DataFrame, stop_terms: DataFrame, k: int = VOCABULARY_SIZE,
                     stage_dir: str | None = None) -> Corpus:
    """Tokens and fitted model of ``complaints``; ``stage_dir`` takes the token table."""
    tokens = complaint_tokens(complaints, stop_terms)
    if stage_dir is not None:
        tokens = stage_tokens(tokens, f"{stage_dir}/tokens")
    return Corpus(tokens, fit_tfidf(tokens, k))


def staged_corpus(spark: SparkSession, tables_dir: str) -> Corpus:
    """The complaint corpus with its token table staged in a fresh run folder."""
    return complaint_corpus(
        read_complaints(spark, tables_dir),
        read_stop_terms(spark, tables_dir),
        stage_dir=run_dir(spark, "complaint-corpus"),
    )


def complaint_features_from_csv(
    spark: SparkSession, path: str, stop_terms: DataFrame, schema: T.StructType = COMPLAINT_CSV_SCHEMA
) -> DataFrame:
    """Label and TF-IDF vector of the complaints in headerless, quoted CSV files at ``path``.

    A ``complaint_id`` in ``schema`` is returned too.  A large file is parsed by many tasks.
    """
    complaints = read_quoted_csv(spark, path, schema)
    named = "complaint_id" in schema.names
    if not named:
        complaints = complaints.withColumn("complaint_id", F.lit(None).cast("long"))
    corpus = complaint_corpus(complaints, stop_terms, stage_dir=run_dir(spark, "complaint-csv-corpus"))
    features = complaint_features(corpus)
    return features if named else features.drop("complaint_id")


def complaint_features(corpus: Corpus) -> DataFrame:
    vectors = tfidf_vectors(corpus.model, corpus.tokens)
    return vectors.select("complaint_id", "label", "features")


# ---------------------------------------------------------------------------
# Jobs over a tables folder.


def complaint_valid_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints with a received date starting 201 and a non-empty narrative."""
    return valid_complaints(read_complaints(spark, tables_dir))


def complaint_label_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid complaints per lower-cased label and their share."""
    valid = valid_complaints(read_complaints(spark, tables_dir))
    counts = stage_parquet(label_counts(valid), run_dir(spark, "label-counts"))
    n_valid = counts.agg(F.sum("n_rows")).scalar()
    return counts.withColumn("share", F.col("n_rows") / n_valid)


def complaint_row_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid complaints numbered densely 0..N-1 in complaint-id order."""
    valid = valid_complaints(read_complaints(spark, tables_dir)).select("complaint_id")
    return dense_row_ids(valid, ["complaint_id"]).select("row_id", "complaint_id")


def complaint_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token arrays of the valid complaints, stop words removed, order and repeats kept."""
    stops = stop_list(read_stop_terms(spark, tables_dir))
    tokens = with_tokens(valid_complaints(read_complaints(spark, tables_dir)), stops)
    return tokens.select("complaint_id", "label", "tokens")


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complaint_tokens(read_complaints(spark, tables_dir), read_stop_terms(spark, tables_dir))


def complaint_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total occurrences of every token over the valid complaints."""
    return word_counts(_tokens(spark, tables_dir))


def complaint_vocabulary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 128 most frequent tokens, ties by term, indexed by rank."""
    return vocabulary(word_counts(_tokens(spark, tables_dir)), VOCABULARY_SIZE)


def complaint_term_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document and vocabulary term: occurrences and share of the document's vocabulary tokens."""
    corpus = staged_corpus(spark, tables_dir)
    return term_rows(corpus.model, corpus.tokens).select("complaint_id", "term_index", "count", "tf")


def complaint_document_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents containing each vocabulary term and its unsmoothed ln(N/df)."""
    model = staged_corpus(spark, tables_dir).model
    rows = [
        (i, term, df, idf)
        for i, (term, df, idf) in enumerate(zip(model.vocabulary, model.doc_freq, model.idf))
        if df >= 1
    ]
    return spark.createDataFrame(rows, "term_index int, term string, df bigint, idf double")


def complaint_tfidf_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The TF-IDF weight of every vocabulary term in every labelled complaint."""
    corpus = staged_corpus(spark, tables_dir)
    return term_rows(corpus.model, corpus.tokens).select("complaint_id", "label", "term_index", "weight")


def label_keywords(model: TfidfModel, tokens: DataFrame, n_terms: int = 10) -> DataFrame:
    """The terms of each label with the greatest mean weight over its documents.

    A document without a term counts as weight 0.  Means are ranked as rounded to
    9 decimals, ties by term.
    """
    sums = term_rows(model, tokens).groupBy("label", "term_index").agg(
        F.sum("weight").alias("weight"), F.sum("tf").alias("tf")
    )
    # A document's term frequencies add up to 1, so their sum counts documents.  The
    # windows are over at most one row per vocabulary term.
    by_label = Window.partitionBy("label")
    terms = F.array(*[F.lit(term) for term in model.vocabulary]).cast("array<string>")
    means = (
        sums.withColumn("n_docs", F.round(F.sum("tf").over(by_label)).cast("bigint"))
        .withColumn("mean_weight", F.col("weight") / F.col("n_docs"))
        .withColumn("term", F.element_at(terms, F.col("term_index") + 1))
    )
    order = by_label.orderBy(F.round("mean_weight", 9).desc(), F.asc("term"))
    ranked = means.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_terms)
    return ranked.select("label", "rank", "term", "mean_weight", "n_docs")


def complaint_label_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten terms that weigh most in each complaint label."""
    corpus = staged_corpus(spark, tables_dir)
    return label_keywords(corpus.model, corpus.tokens)


def complaint_tfidf_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sparse 128-term TF-IDF vector per labelled complaint."""
    return complaint_features(staged_corpus(spark, tables_dir))


def complaint_label_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature-row labels by falling frequency, with their class indices."""
    docs = complaint_features(staged_corpus(spark, tables_dir))
    return label_index(docs).select("label", "n_rows", "label_index")


def complaint_distinct_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct labels of the complaint feature rows (the classifier's classes)."""
    docs = complaint_features(staged_corpus(spark, tables_dir))
    return docs.select("label").distinct()


def complaint_stratified_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature row on the train or test side by a seeded MD5 hash of its id."""
    docs = complaint_features(staged_corpus(spark, tables_dir))
    return hash_split(docs).select("complaint_id", "label", "is_train")


def complaint_split_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature row on the train or test side, exactly ceil(0.75 n) train rows per label."""
    docs = complaint_features(staged_corpus(spark, tables_dir))
    return exact_split(docs.select("complaint_id", "label")).select("complaint_id", "label", "is_train")


def complaint_raw_line_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF vectors of the comma-split landed complaint lines."""
    stops = stop_list(read_stop_terms(spark, tables_dir))
    fields = raw_complaint_fields(read_landed_lines(spark, tables_dir))
    tokens = stage_tokens(
        with_tokens(spread(fields), stops, text_col="text"),
        f"{run_dir(spark, 'raw-line-corpus')}/tokens",
    )
    model = fit_tfidf(tokens, VOCABULARY_SIZE)
    return tfidf_vectors(model, tokens).select("file_name", "line_no", "label", "features")


def approx_vocabulary_heavy_hitters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 128 most frequent tokens and their estimated counts, from a sketch of bounded size."""
    terms = explode_terms(_tokens(spark, tables_dir))
    top = terms.select(F.expr(f"approx_top_k(term, {VOCABULARY_SIZE}, {SKETCH_COUNTERS})").alias("top"))
    return top.select(F.inline("top").alias("term", "est_count"))


def approx_distinct_terms_per_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid complaints per label and an HLL++ estimate of their distinct tokens."""
    # A complaint without tokens keeps one row, with neither position nor term.
    terms = _tokens(spark, tables_dir).select("label", F.posexplode_outer("tokens").alias("position", "term"))
    return terms.groupBy("label").agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("n_rows"),
        F.approx_count_distinct("term", DISTINCT_RSD).alias("approx_terms"),
    )
