"""Validity tests for measurement columns, as Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_reading(col: str | Column) -> Column:
    """True when the value is a number: neither null nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def all_readings(cols: Sequence[str]) -> Column:
    """True when every one of ``cols`` holds a number (the row is usable)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_reading(c)
    return cond


def bad_columns(cols: Sequence[str]) -> Column:
    """Array of the names among ``cols`` whose value is null or NaN, in order."""
    flagged = F.array(*[F.when(~is_reading(c), F.lit(c)) for c in cols])
    return F.filter(flagged, lambda x: x.isNotNull())
