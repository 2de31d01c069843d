"""Separate repeatable k-means fits per wine type and per winery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee import schema as S
from cuvee.functions.text import strip_space
from cuvee.operators.grouped_kmeans import fit_fixed_start_by_group
from cuvee.operators.kmeans import start_model
from cuvee.plans import sql_blocks as Q
from cuvee.plans.common import RAW7_K2, usable
from cuvee.sources import tables


def _by_group(spark: SparkSession, folder: str, group, name: str) -> DataFrame:
    start = start_model(tables.start_centres(spark, folder), RAW7_K2, S.SELECTED)
    rows = usable(tables.wine_samples(spark, folder))
    return fit_fixed_start_by_group(rows, group, start, 5, group_name=name)


def kmeans_per_wine_type(spark: SparkSession, folder: str) -> DataFrame:
    """Two-cluster fixed-start k-means within each declared wine type.

    Types compare without case or surrounding spaces; rows without a type are
    left out.
    """
    return _by_group(spark, folder, F.lower(strip_space(F.col("wine_type"))), "wine_type")


def kmeans_per_winery(spark: SparkSession, folder: str) -> DataFrame:
    """Two-cluster fixed-start k-means within every winery, whatever its size."""
    fit = _by_group(spark, folder, F.upper(strip_space(F.col("winery_code"))), "winery_code")
    return fit.select("winery_code", "cluster", "centre", "rows")


# ---------------------------------------------------------------------------
# Reference SQL


def _per_group_sql(group: str, name: str, with_cost: bool) -> str:
    d = len(S.SELECTED)
    ctes = Q.fixed_start_ctes(S.SELECTED, RAW7_K2, 2, keep=(), group=group,
                              where=f"{group} IS NOT NULL")
    cost = ", coalesce(sum(f.d2), 0.0) AS cost" if with_cost else ""
    return ctes + f""",
cl AS ({Q.clusters_values_sql(2, d, "cw5")})
SELECT cl.grp AS {name}, cl.cluster, cl.centre, CAST(count(f.rid) AS BIGINT) AS rows{cost}
FROM cl LEFT JOIN fin f ON f.grp = cl.grp AND f.cluster = cl.cluster
GROUP BY cl.grp, cl.cluster, cl.centre
"""


KMEANS_PER_WINE_TYPE_SQL = _per_group_sql(
    "lower(regexp_replace(wine_type, '^\\s+|\\s+$', '', 'g'))", "wine_type", True)

KMEANS_PER_WINERY_SQL = _per_group_sql(
    "upper(regexp_replace(winery_code, '^\\s+|\\s+$', '', 'g'))", "winery_code", False)
