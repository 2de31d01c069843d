"""Grades as ordered classes: proportional-odds regression.

P(grade <= g) = 1 / (1 + exp(b.x - a_g)): one weight for each feature and one threshold for
each grade but the highest. The likeliest weights and thresholds come from Newton steps.
Each step is one pass in which tasks add up the likelihood's value, slope and curvature, so
that only these sums, a few hundred numbers, reach the driver. The likelihood has a single
peak; a step that overshoots is halved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.vectors import dot, widened

MOST_GRADES = 200
MOST_STEPS = 100
SETTLED = 1e-9          # expected gain in log likelihood for each row
ROWS = 4096


@dataclass(frozen=True)
class OrderedModel:
    """Weights of the features, the grades in order, and the thresholds between them."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    grades: tuple[float, ...]
    thresholds: tuple[float, ...]

    def chances(self) -> Column:
        """The probability of each grade, in order, as an array."""
        score = dot(widened(self.features), self.weights)
        up_to = [F.lit(0.0), *[1 / (1 + F.exp(score - F.lit(a))) for a in self.thresholds], F.lit(1.0)]
        return F.array(*[b - a for a, b in zip(up_to, up_to[1:])])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """One row for each weight and threshold; the highest grade has no threshold."""
        rows = [("weight", f, None, w) for f, w in zip(self.features, self.weights)]
        rows += [("threshold", None, g, a) for g, a in zip(self.grades, (*self.thresholds, None))]
        return spark.createDataFrame(rows, "kind string, feature string, grade double, value double")


def _logistic(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -z))


def likelihood_sums(x: np.ndarray, grade: np.ndarray, thresholds: np.ndarray, weights: np.ndarray
                    ) -> np.ndarray:
    """Log likelihood of the rows, then its slope and curvature over (thresholds, weights)."""
    ends = np.concatenate([[-np.inf], thresholds, [np.inf]])
    score = x @ weights
    high, low = ends[grade + 1] - score, ends[grade] - score
    above, below = _logistic(high), _logistic(low)
    share = -np.expm1(low - high)               # P = above * (1 - below) * share
    rest = _logistic(-low)
    chance = np.log(above) + np.log(rest) + np.log(share)
    by_high = _logistic(-high) / (rest * share)
    by_low = below / (above * share)
    g, n = len(thresholds), np.arange(len(x))
    at = np.zeros((len(x), g + 2))              # slope of each row by its two thresholds
    at[n, grade + 1], at[n, grade] = by_high, -by_low
    bend = np.zeros((len(x), g + 2))
    bend[n, grade + 1], bend[n, grade] = by_high * (1 - 2 * above), -by_low * (1 - 2 * below)
    steep = np.zeros((len(x), g + 2))
    steep[n, grade + 1], steep[n, grade] = above * (1 - above), below * (1 - below)
    at, bend, steep = at[:, 1:-1], bend[:, 1:-1], steep[:, 1:-1]
    slope = np.concatenate([at.sum(axis=0), x.T @ (above + below - 1)])
    curve = np.zeros((len(slope), len(slope)))
    curve[:g, :g] = np.diag(bend.sum(axis=0)) - at.T @ at
    curve[:g, g:] = steep.T @ x
    curve[g:, :g] = curve[:g, g:].T
    curve[g:, g:] = -(x * (above * (1 - above) + below * (1 - below))[:, None]).T @ x
    return np.concatenate([[chance.sum()], slope, curve.ravel()])


def _totals(points: DataFrame, grades: np.ndarray, thresholds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``likelihood_sums`` over all rows (grade, features ...), which are already in even units."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = [c.to_numpy() for c in batch.slice(at, ROWS).columns]
                total = total + likelihood_sums(np.column_stack(part[1:]), np.searchsorted(grades, part[0]),
                                                thresholds, weights)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                                             ["item", "total"])

    rows = (points.mapInArrow(run, "item int, total double").groupBy("item")
            .agg(F.sum("total").alias("total")).orderBy("item").collect())
    return np.array([r["total"] for r in rows])


def fit_ordered(rows: DataFrame, features: Sequence[str], grade: str) -> OrderedModel:
    """The likeliest model of ``rows``, which need a grade and all features.

    ``rows`` should be cached: each step reads them once. Features are put in units of their
    own spread first, so their units of measurement make no difference.
    """
    xs, d = widened(features), len(features)
    counts = sorted(rows.groupBy(F.col(grade).cast("double")).count().limit(MOST_GRADES + 1).collect())
    if not counts:
        raise ValueError("there are no graded rows to learn from")
    if len(counts) > MOST_GRADES:
        raise ValueError(f"more than {MOST_GRADES} grades")
    grades, sizes = np.array([c[0] for c in counts]), np.array([c[1] for c in counts], float)
    if len(grades) == 1:
        return OrderedModel(tuple(features), (0.0,) * d, tuple(grades.tolist()), ())
    stats = rows.agg(*[F.avg(x) for x in xs], *[F.stddev_pop(x) for x in xs]).first()
    means, spread = np.array(stats[:d]), np.array(stats[d:])
    spread[spread == 0] = 1.0
    points = rows.select(F.col(grade).cast("double").alias("grade"),
                         *[((x - F.lit(float(m))) / F.lit(float(s))).alias(f"x{i}")
                           for i, (x, m, s) in enumerate(zip(xs, means, spread))])
    total, g = sizes.sum(), len(grades) - 1
    odds = np.cumsum(sizes)[:-1] / total
    at = np.concatenate([np.log(odds / (1 - odds)), np.zeros(d)])
    sums = _totals(points, grades, at[:g], at[g:])
    for _ in range(MOST_STEPS):
        slope, curve = sums[1:g + d + 1], sums[g + d + 1:].reshape(g + d, g + d)
        step = np.linalg.lstsq(-curve, slope, rcond=None)[0]
        if slope @ step < SETTLED ** 2 * total:
            break
        while True:
            new = at + step
            if (np.diff(new[:g]) > 0).all():
                found = _totals(points, grades, new[:g], new[g:])
                if found[0] >= sums[0] - 1e-12 * abs(sums[0]):
                    break
            step = step / 2
        at, sums = new, found
    weights = at[g:] / spread
    return OrderedModel(tuple(features), tuple(weights.tolist()), tuple(grades.tolist()),
                        tuple((at[:g] + weights @ means).tolist()))
