"""Cutting a table into even ranges of a sort key.

The split points are values that occur in the table, found with one approximate
percentile pass over the key column. Their number is set by the caller, so the list that
reaches the driver is bounded however large the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_starts(df: DataFrame, key: str, ranges: int) -> list[int]:
    """The first key of each range, ascending; at most ``ranges`` of them, none if empty."""
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    row = df.agg(F.min(key).alias("low"),
                 F.percentile_approx(key, shares, max(10_000, 20 * ranges)).alias("cuts")).first()
    if row["low"] is None:
        return []
    return sorted({row["low"], *(row["cuts"] if ranges > 1 else [])})


def range_of(key: Column, starts: list[int]) -> Column:
    """0-based number of the range that a key falls in."""
    return F.size(F.filter(F.lit(starts), lambda s: s <= key)) - 1


def default_ranges(df: DataFrame) -> int:
    """Twice the session's shuffle partitions, so that hashing ranges to tasks stays even."""
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
