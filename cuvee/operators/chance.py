"""What k-means would cost on structureless data of the same spread.

Chance tables have as many rows as the real one, drawn from the normal distribution with its
mean and covariance. They are never stored: each pass draws the same rows again from a seed
for every block, clusters them, and returns sums only. All tables and all numbers of clusters
share a pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cuvee.operators.kmeans import KMeansModel
from cuvee.operators.pca import Covariance

TABLES = 20
ALIKE = 0.002
BLOCK = 8192
SEED = 20


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each row (ties to the lower), and the squared distance."""
    away = (centres ** 2).sum(axis=1) - 2 * x @ centres.T
    near = away.argmin(axis=1)
    return near, away[np.arange(len(x)), near] + (x ** 2).sum(axis=1)


def expected_logs(spark: SparkSession, like: Covariance, starts: Sequence[KMeansModel]) -> np.ndarray:
    """Expected logarithm of a chance table's cost from every start.

    The larger the tables, the less their costs differ. Two tables are enough where they agree
    within ``ALIKE`` from every start; otherwise the mean is taken over ``TABLES``.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        logs = np.log(chance_costs(spark, like, starts, tables=2))
        if not (np.abs(logs[0] - logs[1]) < ALIKE).all():
            logs = np.log(chance_costs(spark, like, starts))
    return logs.mean(axis=0)


def chance_costs(spark: SparkSession, like: Covariance, starts: Sequence[KMeansModel],
                 tables: int = TABLES, max_updates: int = 20) -> np.ndarray:
    """Final cost of every chance table (rows) from every start (columns)."""
    n, d, blocks = like.rows, len(like.features), -(-like.rows // BLOCK)
    middle = np.array(like.means)
    values, vectors = np.linalg.eigh(like.matrix)
    shape = (vectors * np.sqrt(np.maximum(values, 0))).T
    now = {(t, r): np.array(s.centres) - middle for t in range(tables) for r, s in enumerate(starts)}
    before: dict[tuple[int, int], np.ndarray] = {}
    costs = np.zeros((tables, len(starts)))
    ids = spark.range(tables * blocks, numPartitions=min(
        tables * blocks, 4 * spark.sparkContext.defaultParallelism + blocks // 16))
    names = ["of", "run", "cluster", "rows", "cost", "changed", *[f"s{i}" for i in range(d)]]

    def assigned(now: dict, before: dict):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[tuple[int, int], np.ndarray] = {}
            for at in (i for batch in batches for i in batch.column(0).to_pylist()):
                table, block = divmod(at, blocks)
                draw = np.random.default_rng((SEED, table, block))
                x = draw.normal(size=(min(BLOCK, n - block * BLOCK), d)) @ shape
                for key in ((table, r) for r in range(len(starts)) if (table, r) in now):
                    near, cost = _nearest(x, now[key])
                    moved = near != _nearest(x, before[key])[0] if key in before else np.ones(len(x))
                    member = np.eye(len(now[key]))[near]
                    sums = member.T @ np.column_stack([np.ones(len(x)), cost, moved, x])
                    total[key] = total.get(key, 0) + sums
            rows = [(*key, c, *row) for key, sums in total.items() for c, row in enumerate(sums.tolist())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
        return run

    schema = "of bigint, run bigint, cluster bigint, " + ", ".join(f"{c} double" for c in names[3:])
    sizes: dict[tuple[int, int], list[float]] = {}
    for update in range(max_updates + 1):
        found = (ids.mapInArrow(assigned(now, before), schema).groupBy(*names[:3])
                 .agg(*[F.sum(c).alias(c) for c in names[3:]]).orderBy(*names[:3]).collect())
        moving, last, alike = {}, now, set()
        for key, centres in now.items():
            sums = np.array([r[3:] for r in found if (r["of"], r["run"]) == key])
            if not sums[:, 2].any() or update == max_updates:
                costs[key] = sums[:, 1].sum()
                continue
            if sizes.get(key) == sums[:, 0].tolist():
                alike.add(key)      # only then can all rows have stayed: the next pass compares them
            sizes[key] = sums[:, 0].tolist()
            some = sums[:, 0] > 0
            moving[key] = centres.copy()
            moving[key][some] = sums[some, 3:] / sums[some, :1]
        now, before = moving, {key: last[key] for key in alike}
        if not now:
            break
    return costs
