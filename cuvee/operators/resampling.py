"""How far chance could move the threshold counts of a clustering.

The whole run, clustering included, is repeated on many samples drawn with replacement. No
sample is written: in each replicate a row counts as often as a Poisson variable with mean 1
says, drawn from a hash of the row's key, so that every pass sees the same draws wherever
the row lies. All replicates share each pass over the rows. With two clusters, which centre is
nearer is a linear rule, so a block of rows meets all replicates in one matrix product. Tasks
return sums only, and a few numbers for each replicate reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions.vectors import widened
from cuvee.operators.kmeans import KMeansModel

REPLICATES = 1000
ROWS = 2048             # rows that meet all replicates at a time
CELLS = ("low_in", "low_out", "high_in", "high_out")


def _poisson_table() -> np.ndarray:
    """Counts by 16 random bits, distributed as a Poisson variable with mean 1."""
    chance = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])
    return np.searchsorted(chance, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)


def draws(keys: np.ndarray, replicates: int, table: np.ndarray) -> np.ndarray:
    """How often each row counts in each replicate, from a well mixed hash of both."""
    at = np.arange(-(-replicates // 4), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    z = keys.view(np.uint64)[:, None] + at[None]
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return table[z.view(np.uint16)[:, :replicates]]


def _pass(rows: DataFrame, features: int, centres: np.ndarray, cells: bool = False,
          whole: bool = False) -> np.ndarray:
    """Weighted sums of all replicates under their own centres, in one pass.

    For each replicate: rows and coordinate sums of cluster 0 and, with ``whole``, of all rows;
    or, with ``cells``, the rows of each threshold cell.
    """
    replicates = len(centres)
    rule = 2 * (centres[:, 1] - centres[:, 0])
    limit = (centres[:, 1] ** 2 - centres[:, 0] ** 2).sum(axis=1)
    if (centres == centres[0]).all():
        rule, limit = rule[:1], limit[:1]       # one rule for all replicates
    table = _poisson_table()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                x = np.column_stack([part.column(i + 2).to_numpy() for i in range(features)])
                weights = draws(part.column(0).to_numpy(), replicates, table)
                first = weights * (x @ rule.T <= limit)
                if cells:
                    high = part.column(1).to_numpy(zero_copy_only=False)
                    side = np.column_stack([high == 0, high == 1]).astype(float)
                    inside, every = first.T @ side, weights.T @ side
                    sums = np.column_stack([inside[:, 0], every[:, 0] - inside[:, 0],
                                            inside[:, 1], every[:, 1] - inside[:, 1]])
                else:
                    x = np.column_stack([np.ones(len(x)), x])
                    sums = np.column_stack([first.T @ x, weights.T @ x]) if whole else first.T @ x
                total = total + sums
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(replicates, dtype=np.int32)), *map(pa.array, total.T.copy())],
                ["replicate", *[f"s{i}" for i in range(total.shape[1])]])

    width = len(CELLS) if cells else (1 + whole) * (features + 1)
    names = [f"s{i}" for i in range(width)]
    found = (rows.mapInArrow(run, "replicate int, " + ", ".join(f"{n} double" for n in names))
             .groupBy("replicate").agg(*[F.sum(n).alias(n) for n in names]).collect())
    out = np.zeros((replicates, width))
    for r in found:
        out[r["replicate"]] = r[1:]
    return out


def resampled_cells(rows: DataFrame, start: KMeansModel, key: str, grade: str, threshold: float = 6.0,
                    updates: int = 5, replicates: int = REPLICATES) -> np.ndarray:
    """Rows of each threshold cell (see ``CELLS``) in every replicate of the whole run.

    Each replicate has its own two clusters, fitted from ``start``. ``rows`` should be cached:
    they are read once for each update.
    """
    if start.k != 2:
        raise ValueError("resampling works on two clusters")
    features = start.features
    middle = np.mean(start.centres, axis=0)         # keeps products small
    side = F.when(F.isnan(grade) | F.col(grade).isNull(), F.lit(2)).otherwise(
        F.when(F.col(grade) < threshold, 0).otherwise(1))
    points = rows.select(F.xxhash64(key).alias("key"), side.alias("side"),
                         *[(x - F.lit(float(m))).alias(f"x{i}")
                           for i, (x, m) in enumerate(zip(widened(features), middle))])
    d = len(features)
    centres = np.repeat((np.array(start.centres) - middle)[None], replicates, axis=0)
    every = np.zeros((replicates, d + 1))       # the same in each update, so added up once
    for update in range(updates):
        sums = _pass(points, d, centres, whole=update == 0)
        first = sums[:, :d + 1]
        if update == 0:
            every = sums[:, d + 1:]
        for c, part in enumerate((first, every - first)):
            some = part[:, 0] > 0.5
            centres[some, c] = part[some, 1:] / part[some, :1]
    return _pass(points, d, centres, cells=True)


def share_ranges(counts: np.ndarray, tail: float = 0.025) -> list[Sequence[float]]:
    """Lower and upper bound of each cell's share over all replicates that have rows."""
    sizes = counts.sum(axis=1, keepdims=True)
    shares = counts[sizes[:, 0] > 0] / sizes[sizes[:, 0] > 0]
    if not len(shares):
        return [(None, None)] * counts.shape[1]
    return np.quantile(shares, [tail, 1 - tail], axis=0).T.tolist()
