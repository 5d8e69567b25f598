"""Find licence notices in documents with MinHash bands over overlapping windows.

For a template of m shingles, windows hold 2m shingles and start every m, so each
notice lies whole inside one window.  Such a window and its template have a
Jaccard similarity of at least 0.36 when four fifths of the notice are there, and
with ``BANDS`` bands of one row they then share a band with probability
1 - (1 - 0.36)^32, or all but one in a million.  The share of the template's
shingles inside the window, counted exactly, decides.  Notices of related licences
share most of their wording; of two that match the same window, one whose own shingles
are mostly missing gives way to one with more of its own.

Windows without any template shingle cannot pass and are not hashed.  Every step
is a native expression on the document's own row, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import broadcast_if_small, read_documents, staged
from hackney.llm.license_templates import LICENSE_TEMPLATES
from hackney.llm.shingles import SHINGLE_WORDS, normal_words, shingle_hashes

CONTAINMENT = 0.8
BANDS = 32


def minhash_bands(hashes: Column, bands: int = BANDS) -> Column:
    """(band, value) structs; each band is the least hash under its own mask."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda band: F.struct(
            band.alias("band"),
            F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(F.xxhash64(band)))).alias("value"),
        ),
    )


def default_templates(spark: SparkSession) -> DataFrame:
    """``license_id`` and ``wording`` of the notices that come with this module."""
    rows = F.array(*[F.struct(F.lit(name).alias("license_id"), F.lit(text).alias("wording")) for name, text in LICENSE_TEMPLATES])
    return spark.range(1).select(F.inline(rows))


def template_table(templates: DataFrame) -> DataFrame:
    """``template``, ``license_id``, its distinct shingle ``hashes``, their number ``size`` and ``rivals``.

    A rival is another licence's template with at least half of the shingles; ``own`` holds
    those that the rival lacks, ``other`` those that only the rival has.
    """
    words = templates.select("license_id", normal_words(F.col("wording")).alias("words"))
    table = staged(
        words.select("license_id", F.array_distinct(shingle_hashes(F.col("words"))).alias("hashes"))
        .select(F.xxhash64("license_id", "hashes").alias("template"), "license_id", "hashes", F.size("hashes").alias("size"))
        .distinct(),
        "license-templates",
    )
    if not table.where("size = 0").isEmpty():
        raise ValueError(f"a licence wording needs at least {SHINGLE_WORDS} words")
    one, two = table.alias("one"), table.alias("two")
    shingles = table.select("template", "license_id", F.explode("hashes").alias("hash"))
    related = (
        shingles.alias("a").join(shingles.alias("b"), "hash").where("a.license_id != b.license_id")
        .groupBy(F.col("a.template").alias("template"), F.col("b.template").alias("rival")).count()
    )
    rivals = (
        related.join(one, "template").join(two, F.col("rival") == F.col("two.template"))
        .where(F.col("count") >= F.col("one.size") / 2)
        .groupBy(related["template"])
        .agg(F.collect_list(F.struct(
            F.array_except("one.hashes", "two.hashes").alias("own"), F.array_except("two.hashes", "one.hashes").alias("other")
        )).alias("rivals"))
    )
    return staged(table.join(rivals, "template", "left"), "license-rivals")


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Licences whose notice occurs in a document (``doc_id``, ``text``).

    ``templates`` has ``license_id`` and ``wording``, each of five words or more (a shorter
    one is an error); its shingles become constants of the query.  Returns ``doc_id``,
    ``license_id``, ``containment`` (0.8 to 1) and ``at``, the word at which the best window
    starts.  Case and punctuation are ignored.  Null, empty and short texts have no
    licence.  Rows that share an id, null included, are reported together.  Extra
    columns are ignored; an empty table gives no rows.
    """
    table = template_table(default_templates(docs.sparkSession) if templates is None else templates)
    known = table.select("size", "hashes").collect()
    shingles = sorted({h for row in known for h in row["hashes"]})
    words = docs.select(F.col("doc_id").cast("long"), normal_words(F.col("text").cast("string")).alias("words"))
    hashed = words.select("doc_id", shingle_hashes(F.col("words")).alias("hashes"))
    places = F.filter(
        F.transform("hashes", lambda h, i: F.when(h.isin(shingles), i)), lambda i: i.isNotNull()
    )
    hit = hashed.select("doc_id", "hashes", places.alias("places"))
    sizes = sorted({row["size"] for row in known})

    def windows_of(size: int) -> Column:
        """Numbers of the two windows that cover each shared shingle."""
        return F.flatten(F.transform("places", lambda place: F.array(*[
            F.struct(F.lit(size).alias("size"),
                     F.greatest(F.floor(place / size) - back, F.lit(0)).cast("int").alias("number"))
            for back in (0, 1)
        ])))

    windows = F.array_distinct(F.concat(*[windows_of(size) for size in sizes]))
    # The outer form keeps Spark from repeating the hashing in a filter on the scan.
    windowed = (
        hit.select("doc_id", "hashes", F.explode_outer(windows).alias("window"))
        .where(F.col("window").isNotNull())
        .select("doc_id", "window.size", (F.col("window.number") * F.col("window.size")).alias("at"),
                F.slice("hashes", F.col("window.number") * F.col("window.size") + 1, F.col("window.size") * 2)
                .alias("inside"))
    )
    banded = windowed.select("doc_id", "size", "at", "inside", F.explode_outer(minhash_bands(F.col("inside"))).alias("b"))
    template_bands = broadcast_if_small(staged(
        table.select("template", "license_id", "size", "rivals", F.col("hashes").alias("wanted"),
                     F.explode_outer(minhash_bands(F.col("hashes"))).alias("b"))
        .select("template", "license_id", "size", "rivals", "wanted", "b.*"),
        "license-bands",
    ))
    share = F.size(F.array_intersect("wanted", "inside")) / F.size("wanted")

    def present(hashes: Column) -> Column:
        return F.size(F.array_intersect(hashes, F.col("inside"))) / F.greatest(F.size(hashes), F.lit(1))

    outdone = F.exists("rivals", lambda r: (present(r["own"]) < 0.5) & (present(r["own"]) < present(r["other"])))
    found = (
        banded.select("doc_id", "size", "at", "inside", "b.*")
        .join(template_bands, ["size", "band", "value"])
        .where(~F.coalesce(outdone, F.lit(False)))
        .select("doc_id", "license_id", share.alias("containment"), (-F.col("at")).alias("early"))
    )
    return (
        found.groupBy("doc_id", "license_id")
        .agg(F.max(F.struct("containment", "early")).alias("best"))
        .where(F.col("best.containment") >= containment)
        .select("doc_id", "license_id", "best.containment", (-F.col("best.early")).alias("at"))
    )


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(read_documents(spark, tables_dir))
