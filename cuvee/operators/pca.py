"""Principal components of feature columns.

The covariance matrix comes from one aggregate pass of ``covar_samp`` (a
numerically stable, mergeable co-moment), so only d x d numbers reach the
driver, where the small symmetric eigenproblem is solved. Projection is a
projection expression with the loadings as literals.

Component signs are made repeatable: each component's loading of largest
magnitude is positive (the first such feature on a tie).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.vectors import dot, widened


@dataclass(frozen=True)
class Covariance:
    features: tuple[str, ...]
    rows: int
    means: tuple[float, ...]
    matrix: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(a, b, float(self.matrix[i, j])) for i, a in enumerate(self.features)
                for j, b in enumerate(self.features)]
        return spark.createDataFrame(rows, "feature_a string, feature_b string, covariance double")


def covariance(df: DataFrame, features: Sequence[str]) -> Covariance:
    """Sample covariance (n - 1) of rows whose features are all numbers."""
    xs = widened(features)
    d = len(xs)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_samp(xs[i], xs[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).collect()[0]
    m = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"c{i}_{j}"]
            m[i, j] = m[j, i] = float("nan") if v is None else float(v)
    means = tuple(float(row[f"m{i}"]) if row[f"m{i}"] is not None else float("nan")
                  for i in range(d))
    return Covariance(tuple(features), int(row["n"]), means, m)


@dataclass(frozen=True)
class Components:
    """Top principal components: loadings[f][j] is feature f's loading on j+1."""

    features: tuple[str, ...]
    eigenvalues: tuple[float, ...]      # all d, descending
    loadings: np.ndarray                # d x p
    means: tuple[float, ...]

    @property
    def p(self) -> int:
        return self.loadings.shape[1]

    def shares(self) -> list[float]:
        trace = float(sum(self.eigenvalues))
        return [float(v) / trace for v in self.eigenvalues[: self.p]]

    def first(self, p: int) -> Components:
        return Components(self.features, self.eigenvalues, self.loadings[:, :p], self.means)

    def scores(self, centred: bool = False, xs: Sequence[Column] | None = None) -> list[Column]:
        """pc1..pcp for each row; uncentred unless ``centred``."""
        xs = list(xs) if xs is not None else widened(self.features)
        if centred:
            xs = [x - F.lit(m) for x, m in zip(xs, self.means)]
        return [dot(xs, self.loadings[:, j]).alias(f"pc{j + 1}") for j in range(self.p)]

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(j + 1, f, float(self.loadings[i, j])) for j in range(self.p)
                for i, f in enumerate(self.features)]
        return spark.createDataFrame(rows, "component int, feature string, loading double")

    def to_model_table(self, spark: SparkSession) -> DataFrame:
        """Everything needed to score other rows: one row per feature, in order."""
        rows = [(i, f, self.means[i], self.eigenvalues[i], [float(v) for v in self.loadings[i]])
                for i, f in enumerate(self.features)]
        return spark.createDataFrame(rows, "position int, feature string, mean double, "
                                           "eigenvalue double, loadings array<double>")

    @classmethod
    def from_model_table(cls, table: DataFrame) -> Components:
        """The components that ``to_model_table`` wrote."""
        rows = sorted(table.collect(), key=lambda r: r["position"])
        return cls(tuple(r["feature"] for r in rows), tuple(r["eigenvalue"] for r in rows),
                   np.array([r["loadings"] for r in rows]), tuple(r["mean"] for r in rows))


def components_of(cov: Covariance, p: int) -> Components:
    values, vectors = np.linalg.eigh(cov.matrix)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    top = vectors[:, :p].copy()
    for j in range(p):
        lead = int(np.argmax(np.abs(top[:, j])))
        if top[lead, j] < 0:
            top[:, j] = -top[:, j]
    return Components(cov.features, tuple(float(v) for v in values), top, cov.means)


def fit_pca(df: DataFrame, features: Sequence[str], p: int = 3) -> Components:
    return components_of(covariance(df, features), p)
