"""Quantile summaries of days that answer for any period.

A summary (a KLL sketch) has a few thousand observed values of one feature, or all of them
while there are few. Summaries can be merged: those of a period's days give the period's
quantiles without reading its rows again. With ``K`` = 8192 a rank is off by less than
0.0004 of the rows in 99 of 100 cases.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions.predicates import all_readings
from cuvee.functions.text import utc_day
from cuvee.functions.vectors import widened
from cuvee.sources import store

K = 8192
SUMMARY_SCHEMA = "day date, feature string, rows bigint, summary binary"


def add_days(rows: DataFrame, time: str, features: Sequence[str], kept: str) -> DataFrame:
    """Add the days after the last kept one to the summaries in folder ``kept``; returns all.

    Only rows with all features count. Call it once a day's rows are complete: earlier
    days are neither read nor changed.
    """
    spark = rows.sparkSession
    rows = rows.where(all_readings(features) & F.col(time).isNotNull())
    if store.glob_matches(spark, f"{kept}/*.parquet"):
        last: date = spark.read.schema(SUMMARY_SCHEMA).parquet(kept).agg(F.max("day")).first()[0]
        following = datetime(last.year, last.month, last.day, tzinfo=timezone.utc) + timedelta(days=1)
        rows = rows.where(F.col(time) >= F.timestamp_seconds(F.lit(int(following.timestamp()))))
    daily = rows.groupBy(utc_day(time).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.kll_sketch_agg_double(x, K).alias(f"s{i}") for i, x in enumerate(widened(features))])
    each = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"s{i}").alias("summary"))
                              for i, f in enumerate(features)]))
    (daily.select("day", "rows", each).select("day", "feature", "rows", "summary")
     .write.mode("append").parquet(kept))
    return spark.read.schema(SUMMARY_SCHEMA).parquet(kept)


def merged(summaries: DataFrame, *by: str | Column) -> DataFrame:
    """One summary for each feature and value of ``by``."""
    return summaries.groupBy(*by, "feature").agg(
        F.sum("rows").alias("rows"), F.kll_merge_agg_double("summary", K).alias("summary"))


def ranges(summaries: DataFrame) -> DataFrame:
    """The summaries with ``q1``, ``median``, ``q3`` and ``iqr`` in their place."""
    def at(p: float) -> Column:
        return F.kll_sketch_get_quantile_double("summary", F.lit(p))

    return (summaries.withColumns({"q1": at(0.25), "median": at(0.5), "q3": at(0.75)})
            .withColumn("iqr", F.col("q3") - F.col("q1")).drop("summary"))


def period_ranges(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """Scaler ranges of each feature over the days from ``first`` to ``last``."""
    return ranges(merged(summaries.where(F.col("day").between(F.lit(first), F.lit(last)))))


def rolling_ranges(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Scaler ranges as of every month that has rows, over it and the ``months`` - 1 before."""
    monthly = merged(summaries, F.trunc("day", "month").alias("month"))
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)),
                                  lambda n: F.add_months("month", n).cast("date")))
    spread = monthly.select(ahead.alias("month"), "feature", "rows", "summary")
    return ranges(merged(spread.join(monthly.select("month").distinct(), "month", "left_semi"), "month"))
