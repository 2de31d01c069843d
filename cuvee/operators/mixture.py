"""Soft clusters: a mixture of normal distributions, each with its own shape and share.

k-means splits rows halfway between centres, however long or narrow the groups are. Here each
cluster has a full covariance, and a row between two clusters belongs to both in part.

The fit starts from given centres and is repeatable. Every step of expectation maximisation
reads the cached rows once; tasks return weighted sums, (d + 1)^2 numbers for each cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.vectors import dot, widened
from cuvee.operators.kmeans import KMeansModel

NARROWEST = 1e-6        # least variance of a cluster in any direction, in overall variances
SETTLED = 1e-8          # gain in log likelihood per row at which the fit ends
BLOCK = 8192            # rows worked on at once


@dataclass(frozen=True)
class MixtureModel:
    """Share, mean and covariance of each cluster over named features."""

    features: tuple[str, ...]
    shares: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @property
    def k(self) -> int:
        return len(self.shares)

    def log_densities(self) -> list[Column]:
        """For each cluster, the logarithm of its share times its density at the row."""
        out, xs = [], widened(self.features)
        for rule, mean, level in zip(*_rules(self.shares, self.means, self.covariances)):
            centred = [x - F.lit(float(m)) for x, m in zip(xs, mean)]
            away = [dot(centred[:i + 1], row[:i + 1]) for i, row in enumerate(rule)]
            out.append(F.lit(float(level)) - sum((a * a for a in away), F.lit(0.0)) / 2)
        return out

    def assign(self, df: DataFrame) -> DataFrame:
        """Append ``cluster``, the likeliest, and ``memberships``, the row's part in each.

        Memberships add up to 1. Rows that lack a feature get nulls in both.
        """
        logs = [f"_log{c}" for c in range(self.k)]
        best = F.greatest(*logs) if self.k > 1 else F.col(logs[0])
        known = ~F.isnan("_best") & F.col("_best").isNotNull()
        parts = [F.exp(F.col(c) - F.col("_best")) for c in logs]
        cluster = F.coalesce(*[F.when(F.col(c) == F.col("_best"), i) for i, c in enumerate(logs)])
        return (df.select("*", *[x.alias(c) for x, c in zip(self.log_densities(), logs)])
                .withColumn("_best", best).withColumn("_sum", sum(parts, F.lit(0.0)))
                .select(*df.columns, F.when(known, cluster).alias("cluster"),
                        F.when(known, F.array(*[p / F.col("_sum") for p in parts])).alias("memberships")))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """One row for each cluster and feature: share, mean and covariances."""
        rows = [(c, i, f, float(self.shares[c]), float(self.means[c, i]), self.covariances[c, i].tolist())
                for c in range(self.k) for i, f in enumerate(self.features)]
        return spark.createDataFrame(rows, "cluster int, position int, feature string, share double, "
                                           "mean double, covariances array<double>")

    @classmethod
    def from_table(cls, table: DataFrame) -> MixtureModel:
        """The model that ``to_table`` wrote."""
        rows = sorted(table.collect(), key=lambda r: (r["cluster"], r["position"]))
        names = tuple(r["feature"] for r in rows if r["cluster"] == 0)
        d = len(names)
        return cls(names, np.array([r["share"] for r in rows[::d]]),
                   np.array([r["mean"] for r in rows]).reshape(-1, d),
                   np.array([r["covariances"] for r in rows]).reshape(-1, d, d))


def _rules(shares: np.ndarray, means: np.ndarray, covariances: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each cluster: the triangular matrix that evens out its spread, its mean, its log height."""
    lower = np.linalg.cholesky(covariances)
    d = means.shape[1]
    with np.errstate(divide="ignore"):
        level = np.log(shares) - np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(axis=1)
    return np.linalg.inv(lower), means, level - d / 2 * np.log(2 * np.pi)


def _soft(x: np.ndarray, rules: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, float]:
    """Memberships of each row, and the log likelihood of all."""
    logs = np.column_stack([level - (((x - mean) @ rule.T) ** 2).sum(axis=1) / 2
                            for rule, mean, level in zip(*rules)])
    best = logs.max(axis=1, keepdims=True)
    parts = np.exp(logs - best)
    total = parts.sum(axis=1, keepdims=True)
    return parts / total, float((best + np.log(total)).sum())


def nearest_centre(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, float]:
    """Whole membership of the nearest centre; ties go to the lower id."""
    away = np.column_stack([((x - c) ** 2).sum(axis=1) for c in centres])
    return np.eye(len(centres))[away.argmin(axis=1)], -np.inf


def cluster_sums(points: DataFrame, k: int, share_out, rule) -> tuple[np.ndarray, float]:
    """Weighted sums of (1, x) times (1, x) for each cluster, and the log likelihood.

    ``share_out(rows, rule)`` returns the rows' memberships in ``k`` clusters and a number to add up.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                x = np.column_stack([c.to_numpy() for c in batch.slice(at, BLOCK).columns])
                member, likelihood = share_out(x, rule)
                one = np.column_stack([np.ones(len(x)), x])
                found = [((one * member[:, [c]]).T @ one).ravel() for c in range(k)]
                found = np.concatenate([[likelihood], *found])
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["item", "total"])

    rows = (points.mapInArrow(run, "item int, total double").groupBy("item")
            .agg(F.sum("total").alias("total")).orderBy("item").collect())
    if not rows:
        raise ValueError("there are no rows to fit clusters to")
    numbers = np.array([r["total"] for r in rows])
    side = len(points.columns) + 1
    return numbers[1:].reshape(k, side, side), float(numbers[0])


def _likeliest(sums: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shares, means and covariances under which the weighted rows are likeliest.

    No direction gets a variance below ``NARROWEST``, so repeated rows can't draw a cluster to a
    point. A cluster without rows keeps its mean.
    """
    rows = sums[:, 0, 0]
    some = rows > 0
    means, d = np.array(before), before.shape[1]
    means[some] = sums[some, 0, 1:] / rows[some, None]
    covariances = np.repeat(np.eye(d)[None], len(rows), axis=0)
    covariances[some] = (sums[some, 1:, 1:] / rows[some, None, None]
                         - means[some, :, None] * means[some, None, :])
    values, vectors = np.linalg.eigh(covariances)
    wide = np.maximum(values, NARROWEST)
    return rows / rows.sum(), means, (vectors * wide[:, None, :]) @ vectors.transpose(0, 2, 1)


def fit_mixture(rows: DataFrame, start: KMeansModel) -> MixtureModel:
    """The mixture that expectation maximisation reaches from ``start``.

    ``rows`` must have all features and should be cached. They are put in units of their own
    spread, where the nearest starting centre gives each row its first cluster.
    """
    names: Sequence[str] = start.features
    xs, d = widened(names), len(names)
    stats = rows.agg(*[F.avg(x) for x in xs], *[F.stddev_pop(x) for x in xs]).first()
    if stats[0] is None:
        raise ValueError("there are no rows to fit clusters to")
    centre, spread = np.array(stats[:d]), np.array(stats[d:])
    spread[spread == 0] = 1.0
    points = rows.select(*[((x - F.lit(float(m))) / F.lit(float(s))).alias(f"x{i}")
                           for i, (x, m, s) in enumerate(zip(xs, centre, spread))])
    means = (np.array(start.centres, dtype=float) - centre) / spread
    sums, reached = cluster_sums(points, start.k, nearest_centre, means)
    total = sums[:, 0, 0].sum()
    while True:
        shares, means, covariances = _likeliest(sums, means)
        sums, now = cluster_sums(points, start.k, _soft, _rules(shares, means, covariances))
        if now - reached <= SETTLED * total:
            return MixtureModel(tuple(names), shares, centre + spread * means,
                                covariances * np.outer(spread, spread))
        reached = now
