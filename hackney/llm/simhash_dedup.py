"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it.  Fingerprints that differ in at most ``radius`` bits are linked,
and the links' connected components are the groups of near-duplicates.

Equal fingerprints are merged first.  The distinct ones are grouped by the bit
counts of their two halves and cut into tiles of bounded size.  Each bit that
differs changes one of these counts by one, so only tiles whose counts are
within the radius can hold a link, and all others are skipped.  A pair of tiles
is compared whole with NumPy's exclusive-or and bit counts, and returns a
spanning forest of its links, at most one per fingerprint, so that a group of
thousands of near-copies does not become millions of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import read_documents, staged
from hackney.llm.components import component_roots

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
TILE_ROWS = 4096
ROWS_AT_ONCE = 128
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A text of fewer words is one shingle; without words the result is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), HASHES_AT_ONCE):
        spans = zip(starts[at: at + HASHES_AT_ONCE].tolist(), ends[at: at + HASHES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def simhash_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`simhash` of a column, as a signed 64-bit integer."""

    def fingerprints(texts: pd.Series) -> pd.Series:
        values = [simhash(text, shingle_words) for text in texts]
        return pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    return F.pandas_udf(fingerprints, "long")(text)


def near_links(fingerprints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(u, v)`` that join all distinct ``fingerprint`` values within ``radius`` bits.

    The links keep every connection but not every pair.
    """
    halves = fingerprints.select(
        "fingerprint",
        F.bit_count(F.shiftrightunsigned("fingerprint", 32)).alias("high"),
        F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
    )
    # At most 33 x 33 rows, whatever the corpus.
    cells = staged(
        halves.groupBy("high", "low").agg(F.ceil(F.count("*") / tile_rows).alias("tiles")), "cells"
    )
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).alias("tile")
    tiles = staged(
        halves.join(F.broadcast(cells), ["high", "low"])
        .select("high", "low", tile, "fingerprint")
        .groupBy("high", "low", "tile")
        .agg(F.collect_list("fingerprint").alias("members")),
        "tiles",
    )
    # Half of the neighbouring cells: the other half meets from the other side.
    steps = F.array(*[
        F.struct(F.lit(high).alias("high"), F.lit(low).alias("low"))
        for high in range(radius + 1)
        for low in range(high - radius, radius - high + 1)
        if high or low >= 0
    ])
    to_compare = (
        tiles.select("high", "low", "tile", "members", F.explode(steps).alias("step"))
        .select(
            (F.col("high") + F.col("step.high")).alias("high"),
            (F.col("low") + F.col("step.low")).alias("low"),
            F.when((F.col("step.high") == 0) & (F.col("step.low") == 0), F.col("tile")).alias("own"),
            F.col("members").alias("others"),
        )
        .join(F.broadcast(cells), ["high", "low"])
        .select("high", "low", "own", "others",
                F.explode(F.sequence(F.coalesce("own", F.lit(0)), F.col("tiles") - 1)).alias("tile"))
    )
    pairs = to_compare.join(tiles, ["high", "low", "tile"]).select(
        "others", "members", F.coalesce(F.col("own") == F.col("tile"), F.lit(False)).alias("same")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for others, members, same in zip(*batch.columns):
                left = others.values.to_numpy().view(np.uint64)
                right = members.values.to_numpy().view(np.uint64)
                u, v = tile_links(left, right, radius, same.as_py())
                if len(u):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], names=["u", "v"]
                    )

    return pairs.mapInArrow(compare, "u long, v long")


def tile_links(
    left: np.ndarray, right: np.ndarray, radius: int, same: bool
) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles (or within one)."""
    values = left if same else np.concatenate((left, right))
    shift = 0 if same else len(left)
    roots = np.arange(len(values))
    for at in range(0, len(left), ROWS_AT_ONCE):
        rows = left[at: at + ROWS_AT_ONCE, None]
        row, column = np.nonzero(np.bitwise_count(rows ^ right[None, :]) <= radius)
        if len(row):
            _unite(roots, row + at, column + shift)
    joined = np.flatnonzero(roots != np.arange(len(values)))
    return values[joined], values[roots[joined]]


def _unite(roots: np.ndarray, u: np.ndarray, v: np.ndarray) -> None:
    """Merge the sets of each pair in place; ``roots`` maps every node to its set's least."""
    while True:
        a, b = roots[u], roots[v]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(roots, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(shorter := roots[roots], roots):
            roots[:] = shorter


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Fingerprint and group of every document (``doc_id``, ``text``).

    Returns ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``, the
    smallest ``doc_id`` that links lead to, a document's own included.  Null and
    empty texts have fingerprint 0 and are linked like any other.  Repeated rows
    are returned as often as they occur.  A group whose ids are all null has a
    null id.  Other columns are ignored; an empty table gives no rows.
    """
    prints = staged(
        docs.select(
            F.col("doc_id").cast("long"),
            simhash_column(F.col("text").cast("string"), shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    distinct = staged(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints"
    )
    roots = component_roots(near_links(distinct, radius))
    rooted = staged(
        distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")),
        "rooted-fingerprints",
    )
    groups = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    # Written first: with plain scans on both sides, Spark can split the shuffle
    # partition of a fingerprint that very many documents share.
    grouped = staged(rooted.join(groups, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(grouped, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return near_duplicates(read_documents(spark, tables_dir)).select("doc_id", digits, "component_id")
