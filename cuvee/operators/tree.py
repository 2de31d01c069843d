"""A tree of clusters: many small ones, joined pair by pair.

The rows are first divided into a few dozen leaves. Each pass over the rows splits every leaf
in two along its longest direction, and rows go to the nearest. No starting centres are
needed, and the result is repeatable.

A leaf is then known by its number of rows, mean and squared distances alone. Such summaries
add up exactly, so the joins need no further pass: at each step the two clusters are joined
whose union adds least to the squared distances.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions.vectors import widened
from cuvee.operators.kmeans import Centres, KMeansModel
from cuvee.operators.mixture import cluster_sums, nearest_centre

FLAT = 1e-9             # variance along the longest direction below which a leaf isn't split


@dataclass(frozen=True)
class Summary:
    """Rows of a cluster, their mean and their squared distances from it."""

    rows: int
    mean: np.ndarray
    cost: float

    def added_cost(self, other: Summary) -> float:
        """By how much the squared distances grow when the two are joined."""
        apart = ((self.mean - other.mean) ** 2).sum()
        return float(self.rows * other.rows / (self.rows + other.rows) * apart)

    def __add__(self, other: Summary) -> Summary:
        rows = self.rows + other.rows
        mean = (self.rows * self.mean + other.rows * other.mean) / rows
        return Summary(rows, mean, self.cost + other.cost + self.added_cost(other))


@dataclass(frozen=True)
class ClusterTree:
    """Leaves over named features, and the pairs joined, cheapest first.

    A leaf holds the rows nearest to its place. A join (a, b) puts the cluster that holds leaf b into the one that holds leaf a.
    """

    features: tuple[str, ...]
    places: Centres
    parts: tuple[Summary, ...]
    joins: tuple[tuple[int, int], ...]

    @property
    def leaves(self) -> int:
        return len(self.parts)

    def groups(self, k: int) -> list[int]:
        """Each leaf's cluster when there are ``k``, numbered by falling rows."""
        if not 1 <= k <= self.leaves:
            raise ValueError(f"the tree has 1 to {self.leaves} clusters, not {k}")
        held = [[i] for i in range(self.leaves)]
        for a, b in self.joins[:self.leaves - k]:
            held[a], held[b] = held[a] + held[b], []
        held = sorted(filter(None, held), key=lambda g: (-sum(self.parts[i].rows for i in g), min(g)))
        return [next(c for c, g in enumerate(held) if i in g) for i in range(self.leaves)]

    def summaries(self, k: int) -> list[Summary]:
        groups = self.groups(k)
        return [reduce(Summary.__add__, [p for p, g in zip(self.parts, groups) if g == c]) for c in range(k)]

    def assign(self, df: DataFrame, k: int) -> DataFrame:
        """Append ``cluster``, the one of ``k`` that holds the row's nearest leaf."""
        leaf = KMeansModel(self.features, self.places).nearest()["cluster"]
        return df.withColumn("cluster", F.get(F.array(*map(F.lit, self.groups(k))), leaf))


def join_pairs(parts: Sequence[Summary]) -> list[tuple[int, int]]:
    """The order in which clusters are joined; ties go to the lowest numbers."""
    now, joins = dict(enumerate(parts)), []
    while len(now) > 1:
        _, a, b = min((now[a].added_cost(now[b]), a, b) for a in now for b in now if a < b)
        now[a] = now[a] + now.pop(b)
        joins.append((a, b))
    return joins


def fit_tree(rows: DataFrame, features: Sequence[str], splits: int = 5, updates: int = 3) -> ClusterTree:
    """The tree over at most 2^splits leaves of ``rows``.

    ``rows`` must have all features, in comparable units, and should be cached. After each split,
    rows settle for ``updates`` passes.
    """
    points = rows.select(*[x.alias(f"x{i}") for i, x in enumerate(widened(features))])
    centres = np.zeros((1, len(features)))
    for split in range(splits + 1):
        for _ in range(updates if split else 1):
            sums, _ = cluster_sums(points, len(centres), nearest_centre, centres)
            places, sums = centres[sums[:, 0, 0] > 0], sums[sums[:, 0, 0] > 0]
            n = sums[:, 0, 0]
            centres = sums[:, 0, 1:] / n[:, None]
        spread = sums[:, 1:, 1:] / n[:, None, None] - centres[:, :, None] * centres[:, None, :]
        if split < splits:
            values, vectors = np.linalg.eigh(spread)
            way = vectors[:, :, -1] * np.sqrt(np.maximum(values[:, -1:], 0))
            way[values[:, -1] < FLAT] = 0
            centres = np.unique(np.concatenate([centres - way, centres + way]), axis=0)
    costs = np.maximum(np.trace(spread, axis1=1, axis2=2), 0) * n
    parts = [Summary(int(r), m, float(c)) for r, m, c in zip(n, centres, costs)]
    return ClusterTree(tuple(features), tuple(map(tuple, places.tolist())), tuple(parts),
                       tuple(join_pairs(parts)))
