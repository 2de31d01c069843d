"""Means, covariances and components of the bulk of the rows, which outliers can't tilt.

A few extreme rows can turn a principal component towards themselves. Here covariances come
from a core: the rows nearest to its middle, measured in its own spread. Starting from all
rows, the core is drawn again from its new mean and covariance until it stays the same.

Rows are kept as blocks of numbers. A round counts them by distance, which brackets the core's
limit, then adds up all rows but those around the limit, which are returned. While the spread
has moved so little that only these can enter or leave the core, rounds need no further scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions.vectors import dot, widened
from cuvee.operators.kmeans import persisted
from cuvee.operators.pca import Components, Covariance, components_of, covariance
from cuvee.operators.quantiles import exact_quantiles, target_rank

FLAT = 1e-12            # least variance of a direction, as a share of the largest
EDGE_ROWS = 100_000     # rows around the limit that a scan may return
BINS = 8192             # bins that distances are counted in
STILL = 1e-11           # a change of the spread by rounding alone


def _rules(matrix: np.ndarray) -> np.ndarray:
    """Weights, one column for each direction, that turn the spread into unit variances.

    Features are in their own units' spread first; directions without any are left out.
    """
    own = np.sqrt(matrix.diagonal())
    own[own == 0] = 1.0
    values, vectors = np.linalg.eigh(matrix / np.outer(own, own))
    real = values > FLAT * values.max()
    return vectors[:, real] / np.sqrt(values[real]) / own[:, None]


@dataclass(frozen=True)
class Core:
    """The rows within ``limit`` of the middle, whose own covariance is ``spread``."""

    spread: Covariance
    limit: float

    def distance(self) -> Column:
        """Distance from the middle, in units of the core's spread (Mahalanobis)."""
        centred = [x - F.lit(m) for x, m in zip(widened(self.spread.features), self.spread.means)]
        return F.sqrt(sum((F.pow(dot(centred, rule), F.lit(2.0))
                           for rule in _rules(self.spread.matrix).T), F.lit(0.0)))

    def holds(self) -> Column:
        return self.distance() <= F.lit(self.limit)

    def components(self, p: int = 3) -> Components:
        return components_of(self.spread, p)


@dataclass(frozen=True)
class Moments:
    """Number, mean and summed products of deviations of some rows; adds up without loss."""

    n: float
    mean: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> Moments:
        """Of the columns of ``x``. Equal columns have no deviation at all."""
        if not x.shape[1]:
            return cls(0.0, np.zeros(len(x)), np.zeros((len(x), len(x))))
        away = x - x[:, :1]
        shift = away.mean(axis=1)
        away -= shift[:, None]
        return cls(float(x.shape[1]), x[:, 0] + shift, away @ away.T)

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        if not self.n or not other.n:
            return self if self.n else other
        gap = other.mean - self.mean
        return Moments(n, self.mean + gap * (other.n / n),
                       self.products + other.products + np.outer(gap, gap) * (self.n * other.n / n))


@dataclass(frozen=True)
class Measure:
    """Distances from a middle in units of a spread."""

    mean: np.ndarray
    rules: np.ndarray

    @classmethod
    def of(cls, core: Moments) -> Measure:
        return cls(core.mean, _rules(core.products / (core.n - 1)))

    def distance(self, x: np.ndarray) -> np.ndarray:
        """Of each column, number by number, so that equal columns have equal distances."""
        total = np.zeros(x.shape[1])
        centred = x - self.mean[:, None]
        for rule in self.rules.T:
            along = np.zeros(x.shape[1])
            for line, weight in zip(centred, rule):
                along += line * weight
            total += along * along
        return np.sqrt(total)

    def change(self, new: Measure) -> tuple[float, float, float]:
        """(a, b, c): a row at distance d is at a * d - c to b * d + c by the ``new`` measure."""
        if not self.rules.size and not new.rules.size:
            return 1.0, 1.0, 0.0
        units = np.abs(self.rules).max(axis=1, initial=0.0)[:, None]
        units[units == 0] = 1.0
        old, rules = self.rules / units, new.rules / units
        turn = np.linalg.pinv(old) @ rules
        if not turn.size or np.abs(old @ turn - rules).max() > 1e-9 * np.abs(rules).max():
            return 0.0, math.inf, math.inf        # they leave out different directions
        sizes = np.linalg.svd(turn, compute_uv=False)
        least = sizes.min() if turn.shape[0] <= turn.shape[1] else 0.0
        return float(least), float(sizes.max()), float(np.linalg.norm((self.mean - new.mean) @ new.rules))


def _blocks(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """The features of each batch of rows as one block of numbers."""
    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], ["rows"])

    return rows.select(*widened(features)).mapInArrow(packed, "rows binary")


def _pieces(batches: Iterable[pa.RecordBatch], d: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in batch.column(0):
            yield np.frombuffer(block.as_buffer(), np.float64).reshape(d, -1)


def _scan(blocks: DataFrame, task, count: int) -> list[list[np.ndarray]]:
    """What ``task`` makes of each partition's blocks: ``count`` lists of numbers."""
    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays(
            [pa.array([part.ravel()]) for part in task(batches)], [f"p{i}" for i in range(count)])

    found = blocks.mapInArrow(scanned, ", ".join(f"p{i} array<double>" for i in range(count)))
    return [[v.values.to_numpy(zero_copy_only=False) for v in column]
            for column in found.toArrow().columns]


def _bracket(blocks: DataFrame, measure: Measure, rank: int, guess: float) -> tuple[float, float]:
    """Distances (low, high) with the ``rank``-th in [low, high) and few rows in between.

    With more than ``EDGE_ROWS`` rows at the very same distance, only these are in between.
    """
    d = len(measure.mean)
    low, high = 0.0, guess
    while True:
        edges = np.unique([*np.linspace(low, high, BINS + 1), np.nextafter(low, math.inf)])

        def counted(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
            total = np.zeros(len(edges) + 1)
            for x in _pieces(batches, d):
                place = np.searchsorted(edges, measure.distance(x), side="right")
                total += np.bincount(place, minlength=len(total))
            return [total]

        upto = np.cumsum(np.sum(_scan(blocks, counted, 1)[0], axis=0))
        at = int(np.searchsorted(upto, rank))              # the rank is in [edges[at - 1], edges[at])
        if at == len(edges):
            low, high = high, high * 2 if math.isfinite(high * 2) else math.inf
            if high == math.inf:
                raise ValueError("a core needs finite readings")
            continue
        a = b = at
        while upto[b] - upto[a - 1] <= EDGE_ROWS:          # as wide as allowed, on both sides
            best = float(edges[a - 1]), float(edges[b])
            if a == 1 or b == len(edges) - 1:
                return best
            a, b = a - 1, b + 1
        if a < at:
            return best
        low, high = float(edges[at - 1]), float(edges[at])
        if high <= np.nextafter(low, math.inf):
            return low, high


def _settled(blocks: DataFrame, core: Moments, share: float) -> Moments:
    """The moments of the core that stays the same."""
    d, total = len(core.mean), int(core.n)
    rank = target_rank(share, total)
    guess = 2 * math.sqrt(d / (1 - share)) if share < 1 else 2 * math.sqrt(d * core.n)
    while True:
        measure = Measure.of(core)
        low, high = (0.0, math.inf) if total <= EDGE_ROWS else _bracket(blocks, measure, rank, guess)
        single = high <= np.nextafter(low, math.inf)       # then rows at the limit are all in the core
        inner = high if single else low

        def added(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
            sums, edge = Moments.of(np.zeros((d, 0))), [np.zeros((0, d))]
            for x in _pieces(batches, d):
                away = measure.distance(x)
                sums += Moments.of(x[:, away < inner])
                edge.append(x[:, (away >= inner) & (away < high)].T)
            return [np.array([sums.n]), sums.mean, sums.products, np.concatenate(edge)]

        parts = _scan(blocks, added, 4)
        inside = Moments.of(np.zeros((d, 0)))
        for n, mean, products in zip(*parts[:3]):
            inside += Moments(float(n[0]), mean, products.reshape(d, d))
        edge = np.concatenate(parts[3]).reshape(-1, d).T
        outside = total - inside.n - edge.shape[1]
        held, new = None, measure
        while True:
            least, most, off = measure.change(new)
            away = new.distance(edge)
            left = rank - int(inside.n)
            limit = np.partition(away, left - 1)[left - 1] if left > 0 else inner
            if new is not measure and (inside.n and most * inner + off >= limit
                                       or outside and least * high - off <= limit):
                break                                      # other rows could enter or leave too
            now = away <= limit
            if held is not None and (now == held).all():
                return core
            held, core = now, inside + Moments.of(edge[:, now])
            new = Measure.of(core)
        if max(most - 1, 1 - least, off) < STILL:
            return core
        guess = 2 * limit or guess


def fit_core(rows: DataFrame, features: Sequence[str], share: float = 0.75) -> Core:
    """The core that holds ``share`` of the rows, which must have all features."""
    with persisted(_blocks(rows, features), spread=False) as blocks:
        spread = covariance(rows, features)
        if spread.rows < 2:
            raise ValueError("a core needs at least two rows")
        core = _settled(blocks, Moments(spread.rows, np.array(spread.means),
                                        spread.matrix * (spread.rows - 1)), share)
    spread = Covariance(tuple(features), int(core.n), tuple(core.mean.tolist()),
                        core.products / (core.n - 1))
    distance = Core(spread, 0.0).distance().alias("distance")
    return Core(spread, exact_quantiles(rows.select(distance), ["distance"], [share])["distance"][0])
