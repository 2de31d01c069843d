"""Curating loaded sample records: latest version per sample, audits, quarantine.

Picking the latest row per key is a hash aggregate with ``max_by`` rather than a
window: partial aggregation collapses each key inside every task before the
shuffle, so a key holding a large share of the rows costs no more than any other,
and no partition has to be sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions.predicates import all_readings, bad_columns


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Rows equal in ``key`` and ``order`` must be identical for the result to be
    well defined. The output keeps the input's columns and types.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(key).agg(F.max_by(row, F.col(order)).alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in cols]))


def version_audit(df: DataFrame, key: str, order: str, values: Sequence[str]) -> DataFrame:
    """Keys loaded more than once: loads, distinct versions, first/last, changed.

    ``changed`` is true when the rows of a key differ in any of the numeric
    ``values``; null equals null and NaN equals NaN. A column is unchanged when it
    is null in every row, NaN in every row, or a number in every row with equal
    minimum and maximum. All aggregates have fixed-width buffers, so the audit
    plans as hash aggregation with map-side partial results.
    """
    aggs = [F.count(F.lit(1)).alias("loads"), F.count_distinct(order).alias("versions"),
            F.min(order).alias(f"first_{order}"), F.max(order).alias(f"last_{order}")]
    for i, c in enumerate(values):
        x = F.col(c)
        number = F.when(x.isNotNull() & ~F.isnan(x), x)
        aggs += [F.count_if(x.isNull()).alias(f"_nu{i}"), F.count_if(F.isnan(x)).alias(f"_na{i}"),
                 F.min(number).alias(f"_lo{i}"), F.max(number).alias(f"_hi{i}")]
    grouped = df.groupBy(key).agg(*aggs).where(F.col("loads") > 1)
    same = F.lit(True)
    for i in range(len(values)):
        loads = F.col("loads")
        uniform = ((F.col(f"_nu{i}") == loads) | (F.col(f"_na{i}") == loads)
                   | ((F.col(f"_nu{i}") == 0) & (F.col(f"_na{i}") == 0)
                      & (F.col(f"_lo{i}") == F.col(f"_hi{i}"))))
        same = same & uniform
    return grouped.select(key, "loads", "versions", f"first_{order}", f"last_{order}",
                          (~same).alias("changed"))


def split_valid(df: DataFrame, features: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, invalid rows with ``bad_columns`` appended)."""
    ok = all_readings(features)
    return df.where(ok), df.where(~ok).withColumn("bad_columns", bad_columns(features))
