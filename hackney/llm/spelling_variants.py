"""Grouping of spelling variants: words one edit apart, each led to its usual form.

Words that differ by one edit share their first or their last half.  The vocabulary
is therefore grouped by either half (read backwards for the last), and each group is
a sorted list in which every word is looked up by dynamic programming.  The edit
matrix of a lookup has three cells a row, since longer shifts cost more than one edit.
Neighbours in the list share a prefix, so the rows of that prefix are kept for the next
word, and once a row exceeds one edit all words with that prefix are skipped.

A group larger than ``TILE_WORDS`` is cut into tiles that are compared in pairs, in
separate tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.llm.common import broadcast_if_small, staged

LETTERS = "a-zÀ-ÿ"
LEAST_LETTERS = 5
LEAST_COUNT = 3
LEAD = 2
TILE_WORDS = 4096
MOST_COUNTED = 500_000


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts.

    Words are the longest runs of A-Z, a-z and U+00C0 to U+00FF, with only A-Z in lower
    case.  Each task adds up its own texts, so a frequent word is shuffled once per task.
    """
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(run.findall(text.as_py().lower().decode(errors="replace")))
                if len(counts) > MOST_COUNTED:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    texts = docs.where(F.col("text").isNotNull()).select(F.col("text").cast("string").cast("binary"))
    parts = texts.mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class SortedWords:
    """A sorted list of words that share their first ``start`` characters."""

    def __init__(self, words: Sequence[str], start: int):
        self.words = sorted(words)
        self.start = start
        pairs = zip(self.words, self.words[1:])
        self.shared = [start, *(len(commonprefix(pair)) for pair in pairs), 0]
        self._rows = [(1, 0, 1)] * (max(map(len, self.words), default=0) + 1)

    def one_edit_from(self, query: str, at: int = 0) -> Iterator[str]:
        """Words from place ``at`` on that one inserted, deleted or replaced character makes of ``query``.

        ``query`` must share the first ``start`` characters as well.
        """
        words, shared, rows = self.words, self.shared, self._rows
        padded, length, count = query.ljust(len(rows) + 1, "\0"), len(query), len(words)
        # Row d: edits from the first d characters of a word to the first d-1, d, d+1 of the query.
        depth = self.start
        rows[depth] = (1, 0, 1)
        while at < count:
            word = words[at]
            fewer, same, more = rows[depth]
            for place in range(depth, len(word)):
                character = word[place]
                fewer = min(same + 1, fewer + (padded[place - 1] != character))
                same = min(same + (padded[place] != character), fewer + 1, more + 1)
                more = min(more + (padded[place + 1] != character), same + 1)
                if fewer > 1 and same > 1 and more > 1:
                    at += 1
                    while shared[at] > place:
                        at += 1
                    break
                rows[place + 1] = (fewer, same, more)
            else:
                surplus = len(word) - length
                if -1 <= surplus <= 1 and (more, same, fewer)[surplus + 1] == 1:
                    yield word
                at += 1
            depth = max(shared[at], self.start)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, each in both directions.

    ``words`` has distinct ``word`` values and ``n``.  Returns ``word``, ``n``, ``near`` and ``near_n``.
    """
    # Of two words one edit apart, the shorter has half its length in common with the
    # other at the start or at the end, so a word meets others by the half of its own
    # length and by that of a word one shorter.
    length = F.char_length("word")
    sides = words.select(
        F.explode(F.array(
            F.struct(F.lit(False).alias("backward"), F.col("word").alias("spelled")),
            F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("spelled")),
        )).alias("side"),
        F.array_distinct(F.array(F.floor(length / 2), F.floor((length - 1) / 2))).cast("array<int>").alias("halves"),
        "n",
    )
    keyed = sides.select("side.*", "n", F.explode("halves").alias("half"))
    keyed = staged(
        keyed.withColumn("part", F.substring("spelled", F.lit(1), F.col("half"))), "word-halves"
    )
    group = ["backward", "half", "part"]
    large = keyed.groupBy(*group).agg(F.ceil(F.count("*") / TILE_WORDS).alias("tiles")).where("tiles > 1")
    tiled = keyed.join(broadcast_if_small(staged(large, "large-halves")), group, "left")
    tile = F.pmod(F.xxhash64("spelled"), F.coalesce("tiles", F.lit(1)))
    lists = staged(
        tiled.groupBy(*group, tile.alias("tile"), F.coalesce("tiles", F.lit(1)).alias("tiles"))
        .agg(F.collect_list(F.struct("spelled", "n")).alias("members")),
        "word-lists",
    )
    whole = lists.select("backward", "half", "members", F.lit(None).cast(lists.schema["members"].dataType).alias("others"))
    crossing = (
        lists.where("tile < tiles - 1")
        .select(*group, F.col("members").alias("others"), F.explode(F.expr("sequence(tile + 1, tiles - 1)")).alias("tile"))
        .join(lists.where("tiles > 1").drop("tiles"), [*group, "tile"])
        .select("backward", "half", "members", "others")
    )
    return whole.unionByName(crossing).mapInArrow(_pairs_in_lists, "word string, n long, near string, near_n long")


def _pairs_in_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for place in range(batch.num_rows):
            backward, half = batch.column(0)[place].as_py(), batch.column(1)[place].as_py()
            counts = _members(batch.column(2), place)
            listed = SortedWords(list(counts), half)
            if batch.column(3)[place].is_valid:
                queries = _members(batch.column(3), place)
                found = ((query, near) for query in queries for near in listed.one_edit_from(query))
                counts |= queries
            else:
                found = ((query, near) for at, query in enumerate(listed.words)
                         for near in listed.one_edit_from(query, at + 1))
            for one, other in found:
                # A pair counts in the group of its shorter word's half, forwards if it can.
                if min(len(one), len(other)) // 2 != half or (backward and one[-half:] == other[-half:]):
                    continue
                first, second = (one[::-1], other[::-1]) if backward else (one, other)
                rows += [(first, counts[one], second, counts[other]), (second, counts[other], first, counts[one])]
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["word", "n", "near", "near_n"]
        )


def _members(column: pa.ListArray, place: int) -> dict[str, int]:
    spelled, n = column.slice(place, 1).flatten().flatten()
    return dict(zip(spelled.to_pylist(), n.to_pylist()))


def variant_forms(words: DataFrame, lead: float = LEAD) -> DataFrame:
    """Each word's usual form among the words one edit away.

    ``words`` has distinct ``word`` values and ``n``.  Returns ``word``, ``form``, ``root``, ``n``,
    ``n_near`` and ``form_n``.  The form is the most frequent near word (of equals the first
    in code-point order) if it occurs at least ``lead`` times as often, else null.  The root
    is where the forms lead in the end, or the word itself.
    """
    words = staged(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct(-F.col("near_n"), F.col("near").alias("near"), F.col("near_n").alias("near_n")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.col("best.near_n") >= lead * F.col("n")
    forms = staged(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"), F.when(usual, F.col("best.near_n")).alias("form_n"),
        ),
        "variant-forms",
    )
    roots = _last_forms(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _last_forms(steps: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` until no root leads further; each round doubles the way."""
    while True:
        steps = staged(steps, "variant-roots")
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """:func:`variant_forms` of all words of the texts with 5 letters and 3 occurrences or more.

    Null texts have no words.  Repeated rows count as often as they occur.  Columns other
    than ``text`` are ignored; an empty table gives no rows.
    """
    return variant_forms(word_counts(docs))
