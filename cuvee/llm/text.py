"""Column helpers for text, built from SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white space that separates words: space and code points 9 to 13.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def filled(text: Column) -> Column:
    """The text, or the empty string for null."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    return let(F.btrim(filled(text), F.lit(SPACES)),
               lambda t: F.when(t == "", F.array().cast("array<string>"))
               .otherwise(F.split(t, SPACE_RUN)))


def word_count(text: Column) -> Column:
    """How many words a text has (null: none)."""
    return F.regexp_count(filled(text), F.lit(WORD)).cast("long")
