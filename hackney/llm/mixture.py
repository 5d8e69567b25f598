"""Mix sources to target weights with Pareto order sampling.

Each source gets a target number of words.  Within a source, a document's expected
number of copies is in proportion to its weight, up to the most copies allowed: the
whole part is given to the document for certain, and the fraction is its inclusion
probability for one more copy.  Documents are then ranked by random odds over
inclusion odds, and the lowest ranks fill the source's remaining words, which makes
the sample's size fixed where independent draws would let it vary.

The cut in the ranking is found from word totals of narrow rank bins, so no task
sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.common import read_documents, staged

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
RANK_BINS = 1 << 16
BLOCK_BINS = 1 << 8
WORD = r"[^\x20\x09-\x0D]+"
SEED = 17


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES
) -> DataFrame:
    """Target words per source from ``source`` and ``source_size``.

    Sources take the ``weights`` in turn, in code point order with null last, and
    share the words of all sources by weight.  No target exceeds ``most_copies``
    times its source; what such a source cannot take is shared by weight among
    the others.  Sources are therefore filled in order of how soon they reach
    their limit, with running sums in place of repeated sharing.

    The windows are over one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")
    )
    limited = sizes.withColumn("weight", weight).withColumn(
        "limit", F.col("source_size") * F.lit(float(most_copies))
    )
    order = [F.asc(F.col("limit") / F.col("weight")), F.asc_nulls_last("source")]
    rest = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Words per unit of weight if this source and all later ones stay unlimited.
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(rest)
    levelled = limited.withColumn("level", level)
    full = F.col("limit") <= F.col("weight") * F.col("level")
    shared = F.max(F.when(~full, F.col("level"))).over(everything)
    return levelled.select(
        "source",
        "source_size",
        F.when(full, F.col("limit")).otherwise(F.col("weight") * shared).alias("target"),
    )


def variety(text: Column) -> Column:
    """Weight of a text by the variety of its words, above 0 and at most 1.

    The logarithm of the number of different words over that of all words, which,
    unlike their plain ratio, hardly depends on the length.  Text that repeats
    itself weighs less; text of at most one word, or null, weighs 1.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    different = F.size(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))
    return F.when(F.size(words) > 1, F.log1p(different) / F.log1p(F.size(words))).otherwise(1.0)


def expected_copies(classes: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``expected``, the expected copies of each document, to classes of equal weight.

    ``classes`` has ``source``, ``weight``, ``words`` (of the class), ``source_size`` and
    ``target``.  Copies are in proportion to the weight and no more than
    ``most_copies``; what the heaviest classes cannot take goes to the others, so the
    expected words of a source add up to its target.  Also adds ``remaining``, the
    words that whole copies leave open.
    """
    source = Window.partitionBy("source")
    heaviest = source.orderBy(F.desc("weight"))
    before = heaviest.rowsBetween(Window.unboundedPreceding, -1)
    rest = heaviest.rowsBetween(0, Window.unboundedFollowing)
    # Copies per unit of weight if this class and all lighter ones stay below the limit.
    level = F.try_divide(
        F.col("target") - most_copies * F.coalesce(F.sum("words").over(before), F.lit(0)),
        F.sum(F.col("weight") * F.col("words")).over(rest),
    )
    levelled = classes.withColumn("level", level)
    # A share within rounding of the limit has reached it.
    full = F.col("weight") * F.col("level") >= most_copies - 1e-9
    shared = F.max(F.when(~full, F.col("level"))).over(source)
    copies = F.when(full, F.lit(float(most_copies))).otherwise(
        F.coalesce(F.least(F.col("weight") * shared, F.lit(float(most_copies))), F.lit(float(most_copies)))
    )
    expected = levelled.withColumn("expected", F.when(F.col("source_size") > 0, copies).otherwise(1.0))
    whole = F.floor(F.col("expected") + 1e-9).cast("long")
    return expected.withColumn("whole", whole).withColumn(
        "remaining", F.col("target") - F.sum(F.col("whole") * F.col("words")).over(source)
    ).drop("level")


def mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    most_copies: int = MOST_COPIES,
    seed: int = SEED,
    document_weight: Column | None = None,
) -> DataFrame:
    """How often the mix takes each document.

    ``document_weight`` is an expression over the columns of ``docs``: within a source,
    a document of twice the weight is taken twice as often.  It counts to two
    significant digits, and null, NaN or a number that is not above 0 counts as 1.
    Without it all documents of a source weigh the same.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (its source's
    words) and ``copies``.  Random numbers come from ``seed`` and ``doc_id``, so
    reruns agree.  Null texts have size 0, and a null source is a source of its
    own.  Repeated ids are separate documents that draw the same number.  Extra
    columns are ignored; an empty table gives no rows.
    """
    weight = F.lit(1.0) if document_weight is None else document_weight.cast("double")
    sized = staged(
        docs.select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            word_count(F.col("text").cast("string")).alias("size"),
            weight.alias("weight"),
        ).withColumn("weight", _two_digits(F.col("weight"))),
        "document-sizes",
    )
    classes = staged(
        sized.groupBy("source", "weight").agg(F.sum("size").alias("words")), "weight-classes"
    )
    sizes = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = staged(source_targets(sizes, weights, most_copies), "source-targets")
    shares = staged(
        expected_copies(
            classes.alias("c")
            .join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
            .select("c.source", "weight", "words", "source_size", "target"),
            most_copies,
        ),
        "expected-copies",
    )
    inclusion = F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0))
    uniform = (F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    odds = uniform / (1 - uniform)
    inclusion_odds = F.col("inclusion") / (1 - F.col("inclusion"))
    same_class = F.col("d.source").eqNullSafe(F.col("t.source")) & (F.col("d.weight") == F.col("t.weight"))
    ranked = (
        sized.alias("d")
        .join(shares.alias("t"), same_class)
        .select("doc_id", "d.source", "size", "source_size", "target", "remaining", "whole",
                inclusion.alias("inclusion"))
        .withColumn("rank", F.when(F.col("inclusion") > 0, odds / inclusion_odds))
        # The cut lies near rank 1, the middle of the bins, where they are filled no
        # more densely than by even spreading.
        .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BINS).cast("int"))
    )
    cut = _rank_cuts(ranked)
    below = F.col("rank") <= F.col("last_rank")
    filler = (F.col("doc_id") == F.col("filler.doc_id")) & (F.col("rank") == F.col("filler.rank"))
    extra = F.when(F.coalesce(below, F.lit(False)) | F.coalesce(filler, F.lit(False)), 1).otherwise(0)
    return (
        ranked.alias("r")
        .join(cut.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")), "left")
        .select("doc_id", "size", "source_size", "target", (F.col("whole") + extra).alias("copies"))
    )


def _two_digits(weight: Column) -> Column:
    """``weight`` to two significant digits, so that a source has few classes of weight."""
    usable = (weight > 0) & ~F.isnan(weight) & (weight < float("inf"))
    return F.when(usable, F.format_string("%.1e", weight).cast("double")).otherwise(1.0)


def _rank_cuts(ranked: DataFrame) -> DataFrame:
    """Per source, the last rank whose running words fit its remaining target,
    and the one later document that best fills what is then left."""
    open_rows = ranked.where("inclusion > 0")
    bins = staged(
        open_rows.groupBy("source", "bin").agg(
            F.sum("size").alias("words"), F.first("remaining").alias("remaining")
        ),
        "rank-bins",
    )
    # Totals of whole blocks of bins first, so that no window has more than
    # BLOCK_BINS or RANK_BINS / BLOCK_BINS rows, however large the source is.
    block = F.floor(F.col("bin") / BLOCK_BINS).cast("int")
    blocks = bins.groupBy("source", block.alias("block")).agg(
        F.sum("words").alias("words"), F.first("remaining").alias("remaining")
    )
    full_block = staged(_crossing(blocks.withColumn("before", F.lit(0)), "block"), "full-block")
    in_block = bins.alias("r").join(
        full_block.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source")) & (block == F.col("b.block"))
    )
    crossing = staged(
        _crossing(in_block.select("r.source", "bin", "words", "r.remaining", "before"), "bin"), "full-bin"
    )
    inside = (
        open_rows.alias("r")
        .join(crossing.alias("b"),
              F.col("r.source").eqNullSafe(F.col("b.source")) & (F.col("r.bin") == F.col("b.bin")))
        .select("r.source", "rank", "size", "b.bin", "before", "b.remaining")
    )
    running = Window.partitionBy("source").orderBy("rank").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fitted = (
        inside.withColumn("words", F.col("before") + F.sum("size").over(running))
        .groupBy("source", "bin", "before", "remaining")
        .agg(F.max(F.when(F.col("words") <= F.col("remaining"), F.struct("rank", "words"))).alias("last"))
    )
    # With no fitting row in the crossing bin, everything in lower bins is taken.
    cuts = staged(
        fitted.select(
            "source", "bin", F.col("last.rank").alias("last_in_bin"),
            (F.col("remaining") - F.coalesce(F.col("last.words"), F.col("before"))).alias("gap"),
        ),
        "rank-cuts",
    )
    against = open_rows.alias("r").join(
        cuts.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source"))
    )
    taken = (F.col("r.bin") < F.col("c.bin")) | F.coalesce(
        (F.col("r.bin") == F.col("c.bin")) & (F.col("rank") <= F.col("last_in_bin")), F.lit(False)
    )
    missing = F.abs(F.col("gap") - F.col("size"))
    return staged(
        against.groupBy("r.source").agg(
            F.max(F.when(taken, F.col("rank"))).alias("last_rank"),
            F.min(
                F.when(~taken & (missing < F.col("gap")), F.struct(missing.alias("miss"), "rank", "doc_id"))
            ).alias("filler"),
        ),
        "rank-fillers",
    )


def _crossing(totals: DataFrame, place: str) -> DataFrame:
    """Per source, the ``place`` in which the running ``words`` pass the ``remaining`` ones."""
    earlier = Window.partitionBy("source").orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    return (
        totals.withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .where((F.col("before") <= F.col("remaining"))
               & (F.col("before") + F.col("words") > F.col("remaining")))
        .groupBy("source").agg(F.min(F.struct(place, "before", "remaining")).alias("at"))
        .select("source", "at.*")
    )


def source_mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents, varied texts first, and return the words taken from each."""
    mixed = mix(read_documents(spark, tables_dir), document_weight=variety(F.col("text")))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def apply_mixture(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` as often as ``copies`` (``doc_id``, ``copies``) says.

    All columns of ``docs`` are kept.  Null ids match each other, and of several
    numbers for one id the largest holds.
    """
    counts = copies.groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    return (
        docs.select(F.struct("*").alias("row"))
        .join(counts, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )
