"""Filling in missing readings from the readings that a row does have.

The model is one normal distribution over all features: the mean vector and covariance
matrix under which the readings present are likeliest. It is found by expectation
maximisation over groups of rows that lack the same readings. What a group contributes to
every step depends only on its size, means and covariances, so one pass over the rows
suffices: it returns one small record for each pattern of gaps (at most 2^features), and the
steps themselves work on these.

A missing reading becomes its expected value given the readings present. For each pattern
that is a fixed linear formula, so filling is one join with a small table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.predicates import is_reading
from cuvee.functions.vectors import widened

SETTLED = 1e-12         # largest change of a step, in standard deviations
MOST_STEPS = 100_000
MOST_FEATURES = 16      # 65,536 patterns of gaps at most


def gap_pattern(features: Sequence[str]) -> Column:
    """A number whose bits tell which features are missing (null or NaN)."""
    return sum((F.when(is_reading(f), 0).otherwise(1 << i) for i, f in enumerate(features)), F.lit(0))


@dataclass(frozen=True)
class NormalModel:
    """Mean vector and covariance matrix of a normal distribution over named features."""

    features: tuple[str, ...]
    means: np.ndarray
    covariance: np.ndarray

    def formula(self, pattern: int) -> np.ndarray:
        """Expected features given those present: one row each of a constant and weights."""
        gap = np.array([bool(pattern >> i & 1) for i in range(len(self.features))])
        out = np.zeros((len(gap), len(gap) + 1))
        out[np.flatnonzero(~gap), np.flatnonzero(~gap) + 1] = 1
        weights = regression(self.covariance, gap)
        out[np.ix_(gap, np.flatnonzero(~gap) + 1)] = weights
        out[gap, 0] = self.means[gap] - weights @ self.means[~gap]
        return out

    def fill(self, df: DataFrame) -> DataFrame:
        """The rows with every feature a double and no gap, and ``filled``, the gaps they had.

        Readings that are present stay as they are.
        """
        d, xs = len(self.features), widened(self.features)
        others = [c for c in df.columns if c not in self.features]
        rows = df.withColumn("_gaps", gap_pattern(self.features))
        patterns = [r[0] for r in rows.select("_gaps").distinct().limit(2 ** d).collect()]
        table = df.sparkSession.createDataFrame(
            [(p, self.formula(p).tolist()) for p in patterns if p],
            "_gaps int, _formula array<array<double>>")
        known = F.array(F.lit(1.0), *[F.when(is_reading(f), x).otherwise(0.0)
                                      for f, x in zip(self.features, xs)])

        def expected(i: int) -> Column:
            terms = F.zip_with(F.get("_formula", F.lit(i)), F.col("_known"), lambda w, x: w * x)
            return F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)

        joined = rows.join(F.broadcast(table), "_gaps", "left").withColumn("_known", known)
        return joined.select(
            *others, F.bit_count("_gaps").alias("filled"),
            *[F.when(is_reading(f), x).otherwise(expected(i)).alias(f)
              for i, (f, x) in enumerate(zip(self.features, xs))])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """One row for each feature, in order: its mean and its covariances."""
        rows = [(i, f, float(self.means[i]), self.covariance[i].tolist())
                for i, f in enumerate(self.features)]
        return spark.createDataFrame(
            rows, "position int, feature string, mean double, covariances array<double>")

    @classmethod
    def from_table(cls, table: DataFrame) -> NormalModel:
        rows = sorted(table.collect(), key=lambda r: r["position"])
        return cls(tuple(r["feature"] for r in rows), np.array([r["mean"] for r in rows]),
                   np.array([r["covariances"] for r in rows]))


def regression(covariance: np.ndarray, gap: np.ndarray) -> np.ndarray:
    """Weights of the features present in the expected values of the missing ones."""
    if gap.all() or not gap.any():
        return np.zeros((gap.sum(), (~gap).sum()))
    present = covariance[np.ix_(~gap, ~gap)]
    return np.linalg.lstsq(present, covariance[np.ix_(~gap, gap)], rcond=None)[0].T


def _patterns(df: DataFrame, features: Sequence[str]) -> list[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """For each pattern of gaps: which are missing, rows, means and covariances (divisor n)."""
    d = len(features)
    xs = [F.when(is_reading(f), x) for f, x in zip(features, widened(features))]
    found = df.groupBy(gap_pattern(features).alias("gaps")).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)],
        *[F.covar_pop(xs[i], xs[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]).collect()
    out = []
    for r in found:
        gap = np.array([r[f"m{i}"] is None for i in range(d)])
        if gap.all():
            continue
        cov = np.array([[r[f"c{min(i, j)}_{max(i, j)}"] or 0.0 for j in range(d)] for i in range(d)])
        out.append((gap, int(r["n"]), np.array([r[f"m{i}"] or 0.0 for i in range(d)]), cov))
    return out


def fit_normal(df: DataFrame, features: Sequence[str]) -> NormalModel:
    """The likeliest normal distribution for all readings present, of whole and partial rows."""
    d = len(features)
    if d > MOST_FEATURES:
        raise ValueError(f"at most {MOST_FEATURES} features, not {d}")
    groups = _patterns(df, features)
    seen = sum((g[1] * ~g[0] for g in groups), np.zeros(d))
    if not seen.all():
        raise ValueError(f"no readings at all: {[f for f, n in zip(features, seen) if not n]}")
    # Work in units of each feature's own spread, whatever the features are measured in.
    centre = sum(n * m for _, n, m, _ in groups) / seen
    spread = np.sqrt(sum(n * np.where(gap, 0, c.diagonal() + (m - centre) ** 2)
                         for gap, n, m, c in groups) / seen)
    spread[spread == 0] = 1.0
    groups = [(gap, n, np.where(gap, 0, (m - centre) / spread), c / np.outer(spread, spread))
              for gap, n, m, c in groups]
    total = sum(n for _, n, _, _ in groups)
    means, cov = np.zeros(d), np.eye(d)
    for _ in range(MOST_STEPS):
        sums, squares = np.zeros(d), np.zeros((d, d))
        for gap, n, m, c in groups:
            weights = regression(cov, gap)
            whole = np.array(m)
            whole[gap] = means[gap] + weights @ (m - means)[~gap]
            spread_out = np.zeros((d, d))           # covariance of the completed rows
            own = c[np.ix_(~gap, ~gap)]
            spread_out[np.ix_(~gap, ~gap)] = own
            spread_out[np.ix_(gap, ~gap)] = weights @ own
            spread_out[np.ix_(~gap, gap)] = (weights @ own).T
            spread_out[np.ix_(gap, gap)] = (weights @ own @ weights.T + cov[np.ix_(gap, gap)]
                                            - weights @ cov[np.ix_(~gap, gap)])
            sums += n * whole
            squares += n * (spread_out + np.outer(whole, whole))
        new_means = sums / total
        new_cov = squares / total - np.outer(new_means, new_means)
        moved = max(np.abs(new_means - means).max(), np.abs(new_cov - cov).max())
        means, cov = new_means, new_cov
        if moved < SETTLED:
            break
    else:
        raise ValueError("the readings don't settle on one distribution")
    return NormalModel(tuple(features), centre + spread * means, cov * np.outer(spread, spread))
