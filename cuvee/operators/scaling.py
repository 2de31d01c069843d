"""Feature scaling: robust (interquartile-range) scaling and mean centring.

Fitting returns a small model (one number or a few per feature); applying it is a
projection with the model's numbers as literals, so a model fitted on one table
scores any other table with the same columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.vectors import widened
from cuvee.operators.quantiles import approx_quantiles, exact_quantiles


@dataclass(frozen=True)
class RobustStats:
    """Per-feature quartiles; the scaling range is q3 - q1."""

    features: tuple[str, ...]
    q1: tuple[float, ...]
    median: tuple[float, ...]
    q3: tuple[float, ...]

    @property
    def ranges(self) -> tuple[float, ...]:
        return tuple(b - a for a, b in zip(self.q1, self.q3))

    def scaled(self, xs: Sequence[Column] | None = None) -> list[Column]:
        """Each feature divided by its range (0 where the range is 0); no centring."""
        xs = xs if xs is not None else widened(self.features)
        return [F.lit(0.0) if r == 0 else x / F.lit(float(r))
                for x, r in zip(xs, self.ranges)]

    def scaled_point(self, point: Sequence[float]) -> tuple[float, ...]:
        return tuple(0.0 if r == 0 else v / r for v, r in zip(point, self.ranges, strict=True))

    def apply(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """``keep`` columns plus the scaled features under their own names."""
        return df.select(*keep, *[c.alias(f) for c, f in zip(self.scaled(), self.features)])

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(f, a, m, b, b - a) for f, a, m, b in
                zip(self.features, self.q1, self.median, self.q3)]
        return spark.createDataFrame(
            rows, "feature string, q1 double, median double, q3 double, iqr double")

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str]) -> RobustStats:
        """The quartiles of ``features`` as ``to_table`` wrote them."""
        by_name = {r["feature"]: r for r in _feature_rows(table, features)}
        return cls(tuple(features), *(tuple(by_name[f][c] for f in features)
                                      for c in ("q1", "median", "q3")))


def _feature_rows(table: DataFrame, features: Sequence[str]) -> list[Row]:
    """The one row of each feature; any other number of rows is an error."""
    rows = table.where(F.col("feature").isin(*features)).limit(len(features) + 1).collect()
    if sorted(r["feature"] for r in rows) != sorted(features):
        raise ValueError(f"the table must have one row for each of {list(features)}")
    return rows


def fit_robust(df: DataFrame, features: Sequence[str], exact: bool = True,
               accuracy: int = 10_000) -> RobustStats:
    """Quartiles of each feature, exact or within n / accuracy ranks."""
    probs = [0.25, 0.5, 0.75]
    q = (exact_quantiles(df, features, probs, accuracy=accuracy) if exact
         else approx_quantiles(df, features, probs, accuracy=accuracy))
    return RobustStats(tuple(features), tuple(q[f][0] for f in features),
                       tuple(q[f][1] for f in features), tuple(q[f][2] for f in features))


@dataclass(frozen=True)
class MeanCentre:
    features: tuple[str, ...]
    means: tuple[float, ...]

    def scaled(self) -> list[Column]:
        """Each feature minus its mean; no division."""
        return [x - F.lit(m) for x, m in zip(widened(self.features), self.means)]

    def scaled_point(self, point: Sequence[float]) -> tuple[float, ...]:
        return tuple(v - m for v, m in zip(point, self.means, strict=True))

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(zip(self.features, self.means)),
                                     "feature string, mean double")

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str]) -> MeanCentre:
        """The means of ``features`` as ``to_table`` wrote them."""
        by_name = {r["feature"]: r["mean"] for r in _feature_rows(table, features)}
        return cls(tuple(features), tuple(by_name[f] for f in features))


def fit_mean(df: DataFrame, features: Sequence[str]) -> MeanCentre:
    row = df.agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(widened(features))]).collect()[0]
    return MeanCentre(tuple(features), tuple(float(row[f"m{i}"]) for i in range(len(features))))
