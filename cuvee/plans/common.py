"""Building blocks shared by the named analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cuvee import schema as S
from cuvee.functions.predicates import all_readings
from cuvee.operators.kmeans import FitResult, fit_fixed_start, persisted, start_model
from cuvee.session import new_run_dir
from cuvee.sources import tables

# Name of the starting-centre set for two clusters over the seven raw measurements.
RAW7_K2 = "raw7_k2"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, for several readers."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def usable(df: DataFrame, features: Sequence[str] = S.SELECTED) -> DataFrame:
    """Rows whose ``features`` are all numbers (neither null nor NaN)."""
    return df.where(all_readings(features))


def fixed_start_fit(spark: SparkSession, folder: str, samples: DataFrame | None = None,
                    centre_set: str = RAW7_K2, features: Sequence[str] = S.SELECTED,
                    updates: int = 5, final_stats: bool = False) -> FitResult:
    """Repeatable k-means over the usable rows, from a named starting set.

    Only the feature columns of usable rows are cached while the updates run.
    With ``final_stats`` the sizes and costs of the final assignment are computed
    too (one more pass).
    """
    if samples is None:
        samples = tables.wine_samples(spark, folder)
    start = start_model(tables.start_centres(spark, folder), centre_set, features)
    with persisted(usable(samples, features).select(*features)) as points:
        return fit_fixed_start(points, start, updates, final_stats)
