"""Feature preparation: assembly, robust statistics, scaling, centring, covariance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee import schema as S
from cuvee.functions.predicates import all_readings
from cuvee.functions.vectors import feature_array
from cuvee.operators import summaries
from cuvee.operators.pca import covariance
from cuvee.operators.quantiles import approx_quantiles
from cuvee.operators.scaling import RobustStats, fit_mean, fit_robust
from cuvee.plans import sql_blocks as Q
from cuvee.plans.common import usable
from cuvee.session import new_run_dir
from cuvee.sources import tables

DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def assemble_selected(spark: SparkSession, folder: str) -> DataFrame:
    """The seven selected measurements of each usable row as one double array."""
    rows = usable(tables.wine_samples(spark, folder))
    return rows.select("sample_id", "loaded_at", S.GRADE,
                       feature_array(S.SELECTED).alias("features"))


def assemble_all(spark: SparkSession, folder: str) -> DataFrame:
    """All eleven measurements of each row that has them all, as one double array."""
    rows = usable(tables.wine_samples(spark, folder), S.MEASUREMENTS)
    return rows.select("sample_id", "loaded_at", S.GRADE,
                       feature_array(S.MEASUREMENTS).alias("features"))


def selected_robust_stats(spark: SparkSession, folder: str, exact: bool = True) -> RobustStats:
    rows = usable(tables.wine_samples(spark, folder)).select(*S.SELECTED)
    return fit_robust(rows, S.SELECTED, exact=exact)


def robust_stats_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles, median and IQR of each selected measurement."""
    return selected_robust_stats(spark, folder, exact=True).to_table(spark)


def robust_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and IQR within 0.0001 n ranks, from one streaming-summary pass."""
    return selected_robust_stats(spark, folder, exact=False).to_table(spark)


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Selected measurements divided by their exact IQR (0 for a zero IQR)."""
    samples = tables.wine_samples(spark, folder)
    stats = fit_robust(usable(samples).select(*S.SELECTED), S.SELECTED, exact=True)
    return usable(samples).select("sample_id", "loaded_at",
                                  F.array(*stats.scaled()).alias("scaled"))


def mean_center(spark: SparkSession, folder: str) -> DataFrame:
    """Selected measurements minus their means over usable rows; no division."""
    rows = usable(tables.wine_samples(spark, folder))
    model = fit_mean(rows, S.SELECTED)
    return rows.select("sample_id", "loaded_at", F.array(*model.scaled()).alias("centred"))


def feature_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Sample covariance matrix (n - 1) of the selected measurements, long form."""
    rows = usable(tables.wine_samples(spark, folder)).select(*S.SELECTED)
    return covariance(rows, S.SELECTED).to_table(spark)


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Deciles of each selected measurement within 0.0001 n ranks."""
    rows = tables.wine_samples(spark, folder).select(*S.SELECTED)
    q = approx_quantiles(rows, S.SELECTED, DECILES)
    data = [(f, p, q[f][i]) for f in S.SELECTED for i, p in enumerate(DECILES)]
    return spark.createDataFrame(data, "feature string, p double, value double")


def scaler_apply_incoming(spark: SparkSession, folder: str) -> DataFrame:
    """New samples scaled by IQRs fitted on the graded samples.

    The fitted ranges are kept as a table; each incoming sample (repeated
    deliveries are identical) gets its scaled vector, or null when a measurement
    is missing or NaN.
    """
    stats = selected_robust_stats(spark, folder, exact=True)
    stats.to_table(spark).write.parquet(new_run_dir(spark, "scaler_ranges"))
    incoming = tables.distinct_incoming(spark, folder, S.SELECTED)
    return incoming.select(
        "sample_id",
        F.when(all_readings(S.SELECTED), F.array(*stats.scaled())).alias("scaled"))


def rolling_scaler_ranges(spark: SparkSession, folder: str, kept: str | None = None) -> DataFrame:
    """Scaler ranges over the last twelve months, as of every month with loads.

    They come from one small summary for each day, kept in folder ``kept``; a later call adds new
    days without reading earlier rows.
    """
    daily = summaries.add_days(tables.wine_samples(spark, folder), "loaded_at", S.SELECTED,
                               kept or new_run_dir(spark, "daily_summaries"))
    return summaries.rolling_ranges(daily)


# ---------------------------------------------------------------------------
# Reference SQL

_USABLE = Q.usable_sql(S.SELECTED)


def _exact_quartiles_sql() -> str:
    """Per feature: the values at ranks max(1, ceil(p n)) for p = .25, .5, .75."""
    parts = []
    for f in S.SELECTED:
        parts.append(f"""SELECT '{f}' AS feature,
  max(CASE WHEN rn = greatest(1, ceil(0.25 * n)) THEN v END) AS q1,
  max(CASE WHEN rn = greatest(1, ceil(0.5 * n)) THEN v END) AS median,
  max(CASE WHEN rn = greatest(1, ceil(0.75 * n)) THEN v END) AS q3
FROM (SELECT CAST({f} AS DOUBLE) AS v, row_number() OVER (ORDER BY {f}) AS rn,
             count(*) OVER () AS n FROM wine_samples WHERE {_USABLE})""")
    return "\nUNION ALL\n".join(parts)


_QUARTILES = _exact_quartiles_sql()

ROBUST_STATS_EXACT_SQL = f"SELECT feature, q1, median, q3, q3 - q1 AS iqr FROM ({_QUARTILES})"

_RANGES = f"rng AS (SELECT feature, q3 - q1 AS r FROM ({_QUARTILES}))"


def _scaled_list(prefix: str = "") -> str:
    items = []
    for f in S.SELECTED:
        r = f"(SELECT r FROM rng WHERE feature = '{f}')"
        items.append(f"CASE WHEN {r} = 0 THEN 0.0 ELSE CAST({prefix}{f} AS DOUBLE) / {r} END")
    return "[" + ", ".join(items) + "]"


ROBUST_SCALE_SQL = f"""WITH {_RANGES}
SELECT sample_id, loaded_at, {_scaled_list()} AS scaled FROM wine_samples WHERE {_USABLE}
"""

ASSEMBLE_SELECTED_SQL = f"""
SELECT sample_id, loaded_at, quality,
       [{", ".join(f"CAST({c} AS DOUBLE)" for c in S.SELECTED)}] AS features
FROM wine_samples WHERE {_USABLE}
"""

ASSEMBLE_ALL_SQL = f"""
SELECT sample_id, loaded_at, quality,
       [{", ".join(f"CAST({c} AS DOUBLE)" for c in S.MEASUREMENTS)}] AS features
FROM wine_samples WHERE {Q.usable_sql(S.MEASUREMENTS)}
"""

MEAN_CENTER_SQL = f"""
SELECT sample_id, loaded_at,
       [{", ".join(f"CAST({c} AS DOUBLE) - avg(CAST({c} AS DOUBLE)) OVER ()" for c in S.SELECTED)}]
       AS centred
FROM wine_samples WHERE {_USABLE}
"""

FEATURE_COVARIANCE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    f"covar_samp(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS covariance "
    f"FROM wine_samples WHERE {_USABLE}"
    for a in S.SELECTED for b in S.SELECTED)

SCALER_APPLY_INCOMING_SQL = f"""WITH {_RANGES}
SELECT sample_id,
       CASE WHEN {_USABLE} THEN {_scaled_list()} END AS scaled
FROM (SELECT DISTINCT ON (sample_id) * FROM incoming_samples)
"""
