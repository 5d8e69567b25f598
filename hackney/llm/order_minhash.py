"""Order MinHash fingerprints, sensitive to the edit distance of documents.

A text becomes k-mers of short tokens, each numbered by its occurrence so that
repeats count.  Each hash function selects the ``SELECTED`` k-mers with the least
values, keeps them in text order and hashes that tuple.  Two texts agree in a
tuple when they share these k-mers in the same order, so moved text lowers the
likeness as changed text does.

The hash functions are ``HASHES`` independent hashes with ``ROTATIONS`` rotations each:
rotation j orders k-mers by their hash minus j steps of 1/``ROTATIONS`` of its range.
One sort therefore serves all rotations of a hash, and everything is a native
expression on the document's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.common import read_documents, staged
from hackney.operators.positions import bucketize

HASHES = 2
ROTATION_BITS = 5
ROTATIONS = 1 << ROTATION_BITS
FUNCTIONS = HASHES * ROTATIONS
SELECTED = 2
TOKEN = r"\S{1,8}"
# The longest array of 8-byte values that a row can hold has 2^28 of them.
PLACE_BITS = 28
PLACE = (1 << PLACE_BITS) - 1
BUCKETS_PER_PARTITION = 3


def with_fingerprint(df: DataFrame, text: str, out_col: str) -> DataFrame:
    """Add ``out_col``, the array of tuple hashes of the column ``text``.

    Tokens are runs of at most 8 characters other than white space, which also
    cuts text written without spaces.  A text of one token has that token as its
    only k-mer, and texts without tokens, null included, share one fingerprint.
    """
    kept = df.columns
    step = lambda name, value: [*kept, value.alias(name)]

    tokens = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(TOKEN), F.lit(0))
    df = df.select(*step("_tokens", tokens))
    # The high bits hold the k-mer's hash and the low bits its place in the text.
    df = df.select(*step("_kmers", F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("_tokens") - 2, F.lit(0))),
        lambda i: _packed(F.xxhash64(F.get("_tokens", i), F.get("_tokens", i + 1)), i),
    ))))
    same = lambda array, x, i: F.coalesce(_kmer(x) == _kmer(F.get(array, i - 1)), F.lit(False))
    df = df.select(
        *kept,
        F.filter("_kmers", lambda x, i: ~same("_kmers", x, i)).alias("_first"),
        F.filter("_kmers", lambda x, i: same("_kmers", x, i)).alias("_repeats"),
    )
    df = df.select(*kept, "_first", "_repeats", F.filter(
        F.transform("_repeats", lambda x, i: F.when(~same("_repeats", x, i), i)), lambda i: i.isNotNull()
    ).alias("_runs"))
    numbered = F.flatten(F.transform("_runs", lambda start, run: F.transform(
        F.sequence(start, F.coalesce(F.get("_runs", run + 1), F.size("_repeats")) - 1),
        lambda i: _packed(F.xxhash64(_kmer(F.get("_repeats", i)), i - start + 1), F.get("_repeats", i)),
    )))
    df = df.select(*step(
        "_numbered", F.when(F.size("_repeats") > 0, F.concat("_first", numbered)).otherwise(F.col("_first"))
    ))
    parts = [f"_tuples{n}" for n in range(HASHES)]
    for n, part in enumerate(parts):
        df = _with_tuples(df, n, part)
    return df.select(*kept, F.concat(*parts).alias(out_col))


def _with_tuples(df: DataFrame, seed: int, out_col: str) -> DataFrame:
    """Add the tuple hashes of all rotations of one hash over the k-mers in ``_numbered``."""
    kept = df.columns
    df = df.select(*kept, F.sort_array(F.transform(
        "_numbered", lambda x: _packed(F.xxhash64(_kmer(x), F.lit(seed)), x)
    )).alias("_ordered"))
    # Where each step of the hash range begins among the sorted k-mers.
    share = lambda x: F.shiftright(x, 64 - ROTATION_BITS).cast("int") + ROTATIONS // 2
    df = df.select(*kept, "_ordered", F.filter(
        F.transform("_ordered", lambda x, i: F.when(
            (i == 0) | (share(x) != share(F.get("_ordered", i - 1))), F.struct(share(x).alias("share"), i.alias("at"))
        )),
        lambda x: x.isNotNull(),
    ).alias("_shares"))
    # A rotation starts at the first k-mer in or after its share of the range, and
    # past the last one at the beginning again.
    last_share = lambda run: F.coalesce(F.get("_shares", run - 1)["share"], F.lit(-1))
    begins = F.flatten(F.transform(
        "_shares", lambda x, run: F.array_repeat(x["at"], x["share"] - last_share(run))
    ))
    wrapped = F.array_repeat(F.lit(0), ROTATIONS - 1 - last_share(F.size("_shares")))
    df = df.select(*kept, "_ordered", F.concat(begins, wrapped).alias("_begins"))
    chosen = lambda at: F.array_sort(
        F.transform(
            F.sequence(F.lit(0), F.lit(SELECTED - 1)),
            lambda n: F.get("_ordered", (at + n) % F.size("_ordered")),
        ),
        lambda a, b: (a.bitwiseAND(F.lit(PLACE)) - b.bitwiseAND(F.lit(PLACE))).cast("int"),
    )
    return df.select(*kept, F.transform(
        "_begins", lambda at: F.xxhash64(F.transform(chosen(at), _kmer)).bitwiseAND(F.lit(0xFFFF)).cast("int")
    ).alias(out_col))


def _packed(kmer_hash: Column, place: Column) -> Column:
    return kmer_hash.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("bigint").bitwiseAND(F.lit(PLACE)))


def _kmer(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(~PLACE))


def likeness(left: Column, right: Column) -> Column:
    """Share of equal tuple hashes, 0 to 1."""
    equal = F.zip_with(left, right, lambda a, b: (a == b).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda total, x: total + x) / FUNCTIONS


def as_text(fingerprint: Column) -> Column:
    """Four hexadecimal digits per tuple hash."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 4, "0"))), "")


def with_next_document(docs: DataFrame) -> DataFrame:
    """Bucket documents by id so that each one finds the next lower id in its bucket.

    Returns ``doc_id``, ``text``, ``bucket`` and ``guest``.  Each bucket also gets, as a
    guest, the document that follows its last one; after the lowest id comes the
    highest.  The texts are not yet shuffled.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = BUCKETS_PER_PARTITION * partitions
    splits = rows.approxQuantile("doc_id", [i / buckets for i in range(1, buckets)], 0.25 / buckets)
    bucketed = bucketize(rows, "doc_id", sorted(set(splits)), "bucket")
    # One row per bucket.
    highest = bucketed.groupBy("bucket").agg(F.max("doc_id").alias("highest"))
    order = Window.orderBy("bucket")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = staged(
        highest.select(
            F.col("bucket").alias("host"),
            F.coalesce(F.lag("highest").over(order), F.max("highest").over(everything)).alias("doc_id"),
        ),
        "bucket-neighbours",
    )
    guests = rows.join(F.broadcast(following), "doc_id").select(
        "doc_id", "text", F.col("host").alias("bucket"), F.lit(True).alias("guest")
    )
    return bucketed.select("doc_id", "text", "bucket", F.lit(False).alias("guest")).unionByName(guests)


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each.

    The edited copy has its last third replaced by as many characters, or all, from
    the start of the next document in descending ``doc_id``; after the last comes
    the first.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the edited copy
    and to the next document).

    A null text counts as empty.  Rows that repeat an id follow each other in an
    order fixed by their text.  A single document is its own next.  Extra columns
    are ignored; an empty table gives no rows.
    """
    order = [F.desc("guest"), F.asc("doc_id"), F.xxhash64("text")]
    by_id = Window.partitionBy("bucket").orderBy(*order)
    paired = with_next_document(docs).withColumn("next_text", F.lag("text").over(by_id))
    size = F.char_length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), size - third), F.substring("next_text", F.lit(1), third)
    )
    texts = paired.select(
        "doc_id", "bucket", "guest", F.xxhash64("text").alias("text_hash"), "text",
        size.cast("long").alias("n_chars"), F.coalesce(edited, F.lit("")).alias("edited"),
    )
    printed = with_fingerprint(texts, "text", "print").drop("text")
    printed = printed.withColumn("edited_sha256", F.sha2("edited", 256))
    printed = with_fingerprint(printed, "edited", "edited_print").drop("edited")
    again = Window.partitionBy("bucket").orderBy(F.desc("guest"), F.asc("doc_id"), "text_hash")
    return (
        printed.withColumn("next_print", F.lag("print").over(again))
        .where(~F.col("guest"))
        .select(
            "doc_id", "n_chars", "edited_sha256",
            as_text(F.col("print")).alias("fingerprint"),
            as_text(F.col("edited_print")).alias("edited_fingerprint"),
            likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
            likeness(F.col("print"), F.col("next_print")).alias("near_next"),
        )
    )


def edit_fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited copies."""
    return edit_fingerprints(read_documents(spark, tables_dir))
