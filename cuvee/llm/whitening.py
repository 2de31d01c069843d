"""Whitening of embeddings: uncorrelated components of equal variance.

Entries become whole numbers, ``floor(scale * entry) + offset``, so that sums are exact.
Covariances come from variances alone, by polarisation: for every dimension and for the sum
of every pair of dimensions, tasks add up exact squares of the centred values, and
2 cov(a, b) = var(a + b) - var(a) - var(b). The driver gets one number for each pair of
dimensions and solves the eigenproblem.

Values are centred before they are squared. The mean is rarely whole, so tasks take off its
whole part, and the rest is accounted for exactly in whole numbers afterwards.

Defined cases: vectors that are null, empty or hold a null, non-finite or huge entry (2^40
and more after scaling) are left out, as are vectors of another length than the commonest
(the longer on a tie). Repeated rows count each. Components without variance can't be
scaled and are left out, so equal vectors, a single one or none give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
HUGE = 2.0 ** 40
SMALL = 2 ** 20         # centred entries up to this size are squared and added in 64 bits
ROWS = 4096             # vectors worked on at a time
LEAST_SHARE = 1e-13     # of the variance; below it a component is rounding error


def _whole(vectors: pa.Array, length: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole-number vectors of one length at a time, and the rows that they come from."""
    lists = vectors.cast(pa.list_(pa.float64()))
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    for size in [length] if length else np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        flat = lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        scaled = np.floor(SCALE * flat.reshape(len(rows), size))
        good = (np.abs(scaled) < HUGE).all(axis=1)          # false for NaN too
        yield rows[good], scaled[good].astype(np.int64) + OFFSET


def _exact(values: np.ndarray) -> np.ndarray:
    """The same numbers, as Python's unbounded ones if their squares might not fit."""
    return values if np.abs(values).max(initial=0) <= SMALL else values.astype(object)


def _sums(vectors: DataFrame, column: str, add: Callable[[dict, np.ndarray], None],
          length: int | None = None) -> DataFrame:
    """Totals of ``add`` over all vectors: rows (length, item, total), added up by Spark."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, dict] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                for _, whole in _whole(batch.column(0).slice(at, ROWS), length):
                    if len(whole):
                        add(totals.setdefault(whole.shape[1], {}), whole)
        for size, found in totals.items():
            flat = np.concatenate([np.atleast_1d(v) for v in found.values()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(flat), size, np.int32)), pa.array(np.arange(len(flat), dtype=np.int32)),
                 pa.array([Decimal(int(v)) for v in flat], pa.decimal128(38, 0))],
                ["length", "item", "total"])

    return (vectors.select(column).mapInArrow(run, "length int, item int, total decimal(38,0)")
            .groupBy("length", "item").agg(F.sum("total").alias("total")))


def _plus(found: dict, name: str, value: np.ndarray | int) -> None:
    found[name] = found[name] + value if name in found else value


def _count(found: dict, whole: np.ndarray) -> None:
    _plus(found, "n", np.array([len(whole)], dtype=object))
    _plus(found, "sums", whole.sum(axis=0).astype(object))


@dataclass(frozen=True)
class Whitening:
    """Exact sums of ``n`` vectors, and the components of their covariance."""

    n: int
    sums: tuple[int, ...]
    eigenvalues: np.ndarray         # falling
    components: np.ndarray          # one in each column
    trace: float

    @property
    def whole(self) -> np.ndarray:
        """The whole part of each mean."""
        return np.array([s // self.n for s in self.sums], np.int64)

    @property
    def rest(self) -> np.ndarray:
        """What the whole part leaves of each sum."""
        return np.array([s % self.n for s in self.sums], np.int64)

    def project(self, whole: np.ndarray, components: int) -> np.ndarray:
        """Centred vectors on each component, divided by its standard deviation."""
        centred = (whole - self.whole).astype(float) - self.rest / self.n
        return centred @ (self.components[:, :components] / np.sqrt(self.eigenvalues[:components]))

    def deviation(self, whole: np.ndarray) -> np.ndarray:
        """Exact sum over dimensions of (n * entry - sum of entries)^2 for each vector."""
        scaled = (whole - self.whole).astype(object) * self.n - self.rest.astype(object)
        return (scaled * scaled).sum(axis=1)


def covariance(vectors: DataFrame, column: str) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, exact sums, and the covariance matrix (divisor n), by polarisation."""
    totals = _sums(vectors, column, _count).where("item = 0 and total > 0")
    top = totals.orderBy(F.desc("total"), F.desc("length")).limit(1).collect()
    if not top:
        return 0, [], np.zeros((0, 0))
    n, d = int(top[0]["total"]), top[0]["length"]
    found = _sums(vectors, column, _count, d).where("item > 0").orderBy("item").collect()
    sums = [int(r["total"]) for r in found]
    centre = np.array([s // n for s in sums], np.int64)

    def squares(found: dict, whole: np.ndarray) -> None:
        centred = _exact(whole - centre)
        for a in range(d):
            others = centred[:, a:] + centred[:, a:a + 1]
            others[:, 0] = centred[:, a]
            _plus(found, a, (others * others).sum(axis=0).astype(object))

    items = _sums(vectors, column, squares, d).orderBy("item").collect()
    a, b = np.triu_indices(d)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    # n^2 times the variance of each dimension (a = b) or sum of two, exactly
    variance = np.zeros((d, d), object)
    for i, j, item in zip(a, b, items):
        mean = rest[i] if i == j else rest[i] + rest[j]
        variance[i, j] = variance[j, i] = n * int(item["total"]) - mean * mean
    own = variance.diagonal()
    exact = variance - own[:, None] - own[None, :]
    np.fill_diagonal(exact, 2 * own)
    return n, sums, np.array([[int(v) / (2 * n * n) for v in row] for row in exact])


def fit_whitening(vectors: DataFrame, column: str = "embedding") -> Whitening | None:
    """Components of all vectors; None if there are none or they are all equal."""
    n, sums, matrix = covariance(vectors, column)
    trace = float(np.trace(matrix))
    if not trace:
        return None
    values, components = np.linalg.eigh(matrix)
    real = values[::-1] > LEAST_SHARE * trace
    return Whitening(n, tuple(sums), values[::-1][real], components[:, ::-1][:, real], trace)


def identity_error(vectors: DataFrame, model: Whitening, column: str = "embedding",
                   components: int = COMPONENTS) -> float:
    """Largest difference between the whitened vectors' measured covariance and the identity."""
    d = len(model.sums)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                for _, whole in _whole(batch.column(0).slice(at, ROWS), d):
                    white = model.project(whole, components)
                    white = np.column_stack([np.ones(len(white)), white])
                    total = total + white.T @ white
        if not np.isscalar(total):
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)],
                                             ["item", "total"])

    rows = (vectors.select(column).mapInArrow(run, "item int, total double")
            .groupBy("item").agg(F.sum("total").alias("total")).orderBy("item").collect())
    side = min(components, len(model.eigenvalues)) + 1
    moments = np.array([r["total"] for r in rows]).reshape(side, side) / model.n
    found = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(found - np.eye(side - 1)).max())


def whiten(vectors: DataFrame, model: Whitening, name: str = "vec_id", column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row for each vector: its name, ``whitened`` (an array) and ``deviation``.

    ``deviation`` is the exact squared distance from the mean, times n^2; null from 39 digits.
    """
    d = len(model.sums)
    named = vectors.select(name, column)

    def decimal(v: int) -> Decimal | None:
        return Decimal(v) if v < 10 ** 38 else None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                for rows, whole in _whole(part.column(1), d):
                    white = model.project(whole, components)
                    ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(rows)),
                         pa.ListArray.from_arrays(ends, white.ravel()),
                         pa.array([decimal(v) for v in model.deviation(whole)], pa.decimal128(38, 0))],
                        [name, "whitened", "deviation"])

    schema = named.select(name, F.array(F.lit(0.0)).alias("whitened"),
                          F.lit(None).cast("decimal(38,0)").alias("deviation")).schema
    return named.mapInArrow(run, schema)
