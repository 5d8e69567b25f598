"""Text normalisation for the complaint jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(text: Column | str) -> Column:
    """Lower-case, then turn every run of other characters into one space."""
    return F.regexp_replace(F.lower(_col(text)), "[^a-z]+", " ")


def tokenize(text: Column | str) -> Column:
    """Words of the normalised text, in order.

    Apostrophes, digits, punctuation and accented letters all separate words.
    """
    return F.array_remove(F.split(normalize_text(text), " "), "")


def label_of(product: Column | str) -> Column:
    """Class label: the product lower-cased, untrimmed, ``''`` when null."""
    return F.coalesce(F.lower(_col(product)), F.lit(""))
