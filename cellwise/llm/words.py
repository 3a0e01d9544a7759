"""Words of a text as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of the six ASCII white-space characters; every other character belongs to a word.
SPACE = r"[\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null, empty or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def count_words(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.size(split_words(text)).cast("long")
