"""Find benchmark items inside documents with SimHash windows.

Windows have the length of a benchmark item, in words.  A window that shares no
shingle with the benchmark has similarity 0 to every item, so windows are only
placed where a shared shingle puts an item's start.  Each window's SimHash is
looked up among those of the items in a multi-index: fingerprints within
``radius`` bits agree in at least one of ``radius + 1`` blocks, so joining on
block values misses none of them.  The weighted shingle similarity then decides.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import broadcast_if_small, read_documents, staged
from hackney.llm.shingles import SHINGLE_WORDS, normal_words, shingle_hashes
from hackney.sources.tables import table_path

SIMILARITY = 0.8
# Texts at similarity 0.8 differ in about 10 of 64 bits, with a deviation of 3.
RADIUS = 20


def window_simhash(hashes: Column) -> Column:
    """64-bit SimHash of an array of shingle hashes, repeats included."""
    ones = lambda bit: F.size(F.filter(hashes, lambda h: F.call_function("getbit", h, bit) == 1))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)),
        F.lit(0).cast("bigint"),
        lambda bits, bit: bits.bitwiseOR(
            F.call_function(
                "shiftleft", (ones(bit) * 2 > F.size(hashes)).cast("int").cast("bigint"), bit
            )
        ),
    )


def blocks(fingerprint: Column, radius: int) -> Column:
    """The fingerprint cut into ``radius + 1`` blocks, as (block, value) structs."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"),
        )
        for i, (low, high) in enumerate(zip(cuts, cuts[1:]))
    ])


def weighted_similarity(left: Column, right: Column) -> Column:
    """Shared over total weight of two shingle arrays; a shingle weighs its occurrences."""
    times = lambda array, value: F.size(F.filter(array, lambda x: x == value))
    shared = F.aggregate(
        F.array_intersect(left, right),
        F.lit(0),
        lambda total, value: total + F.least(times(left, value), times(right, value)),
    )
    return shared / (F.size(left) + F.size(right) - shared)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``item_id``, word count and shingle hashes of the items of five words or more."""
    words = benchmark.select("item_id", normal_words(F.col("text").cast("string")).alias("words"))
    items = words.select("item_id", F.size("words").alias("n_words"), shingle_hashes(F.col("words")).alias("hashes"))
    return staged(items.where(F.col("n_words") >= SHINGLE_WORDS), "benchmark-items")


def hashed_documents(docs: DataFrame) -> DataFrame:
    words = docs.select(F.col("doc_id").cast("long"), normal_words(F.col("text").cast("string")).alias("words"))
    return words.select("doc_id", shingle_hashes(F.col("words")).alias("hashes"))


def candidate_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document, the starts and lengths of windows aligned with a shared shingle."""
    places = (
        items.select("n_words", F.posexplode("hashes").alias("offset", "hash"))
        .groupBy("hash")
        .agg(F.collect_set(F.struct("n_words", "offset")).alias("places"))
    )
    places = broadcast_if_small(staged(places, "benchmark-shingles"))
    # The outer form keeps Spark from repeating the hashing in a filter on the scan.
    shared = (
        hashed_documents(docs)
        .select("doc_id", F.size("hashes").alias("n_hashes"), F.posexplode_outer("hashes").alias("at", "hash"))
        .join(places, "hash")
        .select("doc_id", "n_hashes", "at", F.explode("places").alias("place"))
    )
    # A window that would pass the end of the text starts earlier instead.
    latest = F.col("n_hashes") - F.col("place.n_words") + SHINGLE_WORDS - 1
    start = F.greatest(F.least(F.col("at") - F.col("place.offset"), latest), F.lit(0))
    return (
        shared.select("doc_id", start.alias("start"), F.col("place.n_words").alias("n_words"))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "n_words")).alias("windows"))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS
) -> DataFrame:
    """Documents that contain a benchmark item, with the best window of each item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Returns ``doc_id``, ``item_id``, ``similarity``, ``start`` and ``n_words`` (of the window,
    in words).  Case and punctuation are ignored.  Null texts and texts of fewer
    than five words contain nothing and are found nowhere.  Documents with a null
    id are reported under the null id; rows that share an id are reported together.
    Extra columns are ignored, and empty tables give no rows.
    """
    items = benchmark_items(benchmark)
    wanted = staged(candidate_windows(docs, items), "benchmark-windows")
    documents = docs.alias("d").join(
        wanted.alias("w"), F.col("d.doc_id").cast("long").eqNullSafe(F.col("w.doc_id"))
    )
    words = documents.select("w.doc_id", "windows", normal_words(F.col("text").cast("string")).alias("words"))
    hashed = words.select("doc_id", "windows", shingle_hashes(F.col("words")).alias("hashes"))
    windows = hashed.select("doc_id", "hashes", F.explode("windows").alias("window")).select(
        "doc_id",
        "window.*",
        F.slice("hashes", F.col("window.start") + 1, F.col("window.n_words") - SHINGLE_WORDS + 1).alias("shingles"),
    )
    windows = staged(windows.withColumn("fingerprint", window_simhash(F.col("shingles"))), "window-fingerprints")

    indexed = items.withColumn("item_print", window_simhash(F.col("hashes")))
    item_blocks = broadcast_if_small(staged(
        indexed.select("item_id", "n_words", "item_print", F.explode(blocks(F.col("item_print"), radius)).alias("b"))
        .select("item_id", "n_words", "item_print", "b.*"),
        "benchmark-blocks",
    ))
    window_blocks = windows.select(
        "doc_id", "start", "n_words", "fingerprint", F.explode(blocks(F.col("fingerprint"), radius)).alias("b")
    ).select("doc_id", "start", "n_words", "fingerprint", "b.*")
    near = (
        window_blocks.join(item_blocks, ["n_words", "block", "value"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= radius)
        .select("doc_id", "start", "n_words", "item_id")
        .distinct()
    )
    compared = (
        near.alias("n")
        .join(
            windows.alias("w"),
            F.col("n.doc_id").eqNullSafe(F.col("w.doc_id"))
            & (F.col("n.start") == F.col("w.start"))
            & (F.col("n.n_words") == F.col("w.n_words")),
        )
        .join(items.alias("i"), F.col("n.item_id").eqNullSafe(F.col("i.item_id")))
        .where(F.col("i.n_words") == F.col("n.n_words"))
        .select("n.doc_id", "n.item_id", "n.start", "n.n_words",
                weighted_similarity(F.col("w.shingles"), F.col("i.hashes")).alias("similarity"))
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("early"), "n_words")).alias("best")
    return (
        compared.groupBy("doc_id", "item_id").agg(best)
        .where(F.col("best.similarity") >= similarity)
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.early")).alias("start"), "best.n_words")
    )


def benchmark_contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return find_contamination(read_documents(spark, tables_dir), benchmark)
