"""Column expressions on words: runs of characters other than space and tab to carriage return."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null text or one without words."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")
