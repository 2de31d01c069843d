"""Profiling the samples: grades, measurements and per-grade summaries.

These are single-pass aggregations over ``wine_samples``; Catalyst prunes the
scan to the columns each one reads. Grades are compared as stored (float), so
5.5 and 5 are different values, null is a value of its own and all NaN rows form
one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee import schema as S
from cuvee.functions.banding import grade_band
from cuvee.functions.predicates import is_reading
from cuvee.plans import sql_blocks as Q
from cuvee.plans.common import usable
from cuvee.sources import tables


def _rows():
    return F.count(F.lit(1)).alias("rows")


def grade_values(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct grade values present in the samples."""
    return tables.wine_samples(spark, folder).select(S.GRADE).distinct()


def grade_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sample rows per grade value."""
    return tables.wine_samples(spark, folder).groupBy(S.GRADE).agg(_rows())


def grade_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct grade values occur, the missing grade included."""
    return (tables.wine_samples(spark, folder).select(S.GRADE).distinct()
            .agg(F.count(F.lit(1)).alias("grades")))


def grade_slice(spark: SparkSession, folder: str, grade: float = 6.0) -> DataFrame:
    """All sample rows whose grade equals ``grade`` exactly."""
    return tables.wine_samples(spark, folder).where(F.col(S.GRADE) == F.lit(grade))


def grade_threshold_split(spark: SparkSession, folder: str, threshold: float = 6.0) -> DataFrame:
    """Graded rows labelled 'low' (below the threshold) or 'high'."""
    g = F.col(S.GRADE)
    return (tables.wine_samples(spark, folder).where(is_reading(g))
            .select("sample_id", "loaded_at", S.GRADE,
                    F.when(g < threshold, "low").otherwise("high").alias("side")))


def grade_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample's grade under the banding schemes for two to seven bands."""
    return tables.wine_samples(spark, folder).select(
        "sample_id", "loaded_at", S.GRADE,
        *[grade_band(S.GRADE, b).alias(f"band{b}") for b in range(2, 8)])


def preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """The first rows by (sample_id, loaded_at): a repeatable preview.

    Ordering then limiting plans as a per-partition top-k, so no full sort runs.
    """
    return tables.wine_samples(spark, folder).orderBy("sample_id", "loaded_at").limit(rows)


def measurement_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, NaN, negative and zero counts, range, mean and spread per column."""
    cols = list(S.MEASUREMENTS) + [S.GRADE]
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        v = F.when(is_reading(x), x.cast("double"))
        aggs += [F.count_if(x.isNull()).alias(f"nu{i}"), F.count_if(F.isnan(x)).alias(f"na{i}"),
                 F.count_if(v < 0).alias(f"ng{i}"), F.count_if(v == 0).alias(f"z{i}"),
                 F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"), F.avg(v).alias(f"av{i}"),
                 F.stddev_samp(v).alias(f"sd{i}")]
    wide = tables.wine_samples(spark, folder).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    per_col = F.array(*[F.struct(
        F.lit(c).alias("column"), F.col("rows"), F.col(f"nu{i}").alias("nulls"),
        F.col(f"na{i}").alias("nans"), F.col(f"ng{i}").alias("negatives"),
        F.col(f"z{i}").alias("zeros"), F.col(f"mn{i}").alias("min"),
        F.col(f"mx{i}").alias("max"), F.col(f"av{i}").alias("mean"),
        F.col(f"sd{i}").alias("stddev")) for i, c in enumerate(cols)])
    return wide.select(F.inline(per_col))


def cluster_split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per grade value among clusterable rows; null and NaN grades count 0.

    A grade subset is taken by equality, which null and NaN never satisfy.
    """
    return (usable(tables.wine_samples(spark, folder)).groupBy(S.GRADE)
            .agg(F.count_if(is_reading(S.GRADE)).alias("rows")))


def grade_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean selected measurements per grade value (graded, usable rows)."""
    rows = usable(tables.wine_samples(spark, folder)).where(is_reading(S.GRADE))
    return rows.groupBy(S.GRADE).agg(
        _rows(), F.array(*[F.avg(F.col(c).cast("double")) for c in S.SELECTED]).alias("means"))


# ---------------------------------------------------------------------------
# Reference SQL

_GRADED = Q.is_reading_sql("quality")

GRADE_VALUES_SQL = "SELECT DISTINCT quality FROM wine_samples"

GRADE_COUNTS_SQL = ("SELECT quality, CAST(count(*) AS BIGINT) AS rows "
                    "FROM wine_samples GROUP BY quality")

GRADE_CARDINALITY_SQL = ("SELECT CAST(count(*) AS BIGINT) AS grades "
                         "FROM (SELECT DISTINCT quality FROM wine_samples)")

GRADE_SLICE_SQL = "SELECT * FROM wine_samples WHERE quality = 6"

GRADE_THRESHOLD_SPLIT_SQL = f"""
SELECT sample_id, loaded_at, quality, CASE WHEN quality < 6 THEN 'low' ELSE 'high' END AS side
FROM wine_samples WHERE {_GRADED}
"""

_T = ("CASE WHEN trunc(CAST(quality AS DOUBLE) - 3) BETWEEN 0 AND 10 "
      "THEN CAST(trunc(CAST(quality AS DOUBLE) - 3) AS INTEGER) END")

GRADE_BANDS_SQL = f"""
SELECT sample_id, loaded_at, quality,
  CASE WHEN {_GRADED} THEN CASE WHEN quality <= 5 THEN 0 ELSE 1 END END AS band2,
  CASE WHEN {_GRADED} THEN CASE WHEN quality <= 4 THEN 0 WHEN quality <= 5 THEN 1 ELSE 2 END END AS band3,
  CASE WHEN {_GRADED} THEN CASE WHEN quality < 5 THEN 0 WHEN quality = 5 THEN 1
                               WHEN quality <= 6 THEN 2 ELSE 3 END END AS band4,
  CASE WHEN {_GRADED} THEN CASE WHEN quality < 4 THEN 0 WHEN quality = 4 THEN 1
                               WHEN quality <= 5 THEN 2 WHEN quality <= 6 THEN 3 ELSE 4 END END AS band5,
  CASE WHEN {_GRADED} THEN CASE WHEN quality > 7 THEN 5 ELSE {_T} END END AS band6,
  CASE WHEN {_GRADED} THEN {_T} END AS band7
FROM wine_samples
"""

PREVIEW_SQL = "SELECT * FROM wine_samples ORDER BY sample_id, loaded_at LIMIT 20"


def _profile_sql() -> str:
    parts = []
    for c in list(S.MEASUREMENTS) + ["quality"]:
        v = f"CASE WHEN {Q.is_reading_sql(c)} THEN CAST({c} AS DOUBLE) END"
        parts.append(f"""SELECT '{c}' AS "column", CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if({c} IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan({c})) AS BIGINT) AS nans,
  CAST(count_if({v} < 0) AS BIGINT) AS negatives, CAST(count_if({v} = 0) AS BIGINT) AS zeros,
  min({v}) AS min, max({v}) AS max, avg({v}) AS mean, stddev_samp({v}) AS stddev
FROM wine_samples""")
    return "\nUNION ALL\n".join(parts)


MEASUREMENT_PROFILE_SQL = _profile_sql()

CLUSTER_SPLIT_SIZES_SQL = f"""
SELECT quality, CAST(count_if({_GRADED}) AS BIGINT) AS rows
FROM wine_samples WHERE {Q.usable_sql(S.SELECTED)} GROUP BY quality
"""

GRADE_FEATURE_PROFILE_SQL = f"""
SELECT quality, CAST(count(*) AS BIGINT) AS rows,
       [{", ".join(f"avg(CAST({c} AS DOUBLE))" for c in S.SELECTED)}] AS means
FROM wine_samples WHERE {Q.usable_sql(S.SELECTED)} AND {_GRADED} GROUP BY quality
"""
