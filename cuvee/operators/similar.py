"""Exact nearest rows in a space of a few measurements.

A tree of median cuts, fitted on a bounded sample, divides the space into boxes. Each row
first searches its own box; the distance of the k-th row found there then bounds which other
boxes can hold a nearer one, and only these are searched. The result equals a comparison with
all rows. The sample only decides where the cuts lie, never which rows are compared.

Each search is a co-grouped task over one box: boxes with more rows than ``BOX_ROWS`` are dealt
to parts, and the searching rows of a crowded box to blocks, so no task holds more than a
bounded number of either. Inside a task a second tree, down to leaves of ``LEAF_ROWS``, leaves
out most of the box in the same way. Of rows with equal readings, only the k smallest ids can
be an answer, so the others are dropped before the search.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.session import new_run_dir

BOX_ROWS = 100_000
MOST_LEVELS = 14         # at most 16,384 boxes; beyond, boxes get more parts
SAMPLE_ROWS = 200_000
BLOCK_ROWS = 50_000      # searching rows of one task
LEAF_ROWS = 256
NEAR_LEVELS = 3          # the first distances come from the leaves below this many forks
CELLS = 4_000_000        # distances held at once


@dataclass(frozen=True)
class Boxes:
    """A complete binary tree of cuts in heap order, and the bounds of every node."""

    levels: int
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def box_of(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        for _ in range(self.levels):
            right = x[np.arange(len(x)), self.axis[node]] > self.cut[node]
            node = 2 * node + 1 + right
        return node - (2 ** self.levels - 1)

    def within(self, x: np.ndarray, d2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and a box that reaches into the row's ball of squared radius ``d2``."""
        row, node = np.arange(len(x)), np.zeros(len(x), dtype=np.int64)
        reach = d2 * (1 + 1e-9)      # rounding must not shut out a box that just touches the ball
        for _ in range(self.levels):
            row, node = np.repeat(row, 2), np.repeat(2 * node + 1, 2)
            node[1::2] += 1
            gap = np.zeros(len(row))
            for v, low, high in zip(x.T, self.low.T, self.high.T):
                at = v[row]
                gap += np.maximum(np.maximum(low[node] - at, at - high[node]), 0.0) ** 2
            near = gap <= reach[row]
            row, node = row[near], node[near]
        return row, node - (2 ** self.levels - 1)


def fit_boxes(sample: np.ndarray, levels: int, tight: bool = False) -> Boxes:
    """Cut the sample at about the median of its widest axis, ``levels`` times over.

    The boxes fill the space, or with ``tight`` reach only as far as the sample's rows.
    """
    d = sample.shape[1]
    inner = 2 ** levels - 1
    axis, cut = np.zeros(inner, dtype=np.int64), np.zeros(inner)
    low, high = np.full((2 * inner + 1, d), -np.inf), np.full((2 * inner + 1, d), np.inf)
    rows = {0: sample}
    for node in range(2 * inner + 1):
        here = rows.pop(node)
        if tight:
            low[node], high[node] = here.min(axis=0, initial=np.inf), here.max(axis=0, initial=-np.inf)
        if node >= inner:
            continue
        if len(here):
            some = np.sort(here[::1 + len(here) // 4096], axis=0)
            a = int(np.argmax(some[int(0.9 * len(some))] - some[int(0.1 * len(some))]))
            line = some[:, a]
            below = np.searchsorted(line, line[-1])       # a cut at the largest value parts nothing
            axis[node], cut[node] = a, line[min(len(line) // 2, max(below - 1, 0))]
        a, c = axis[node], cut[node]
        for child in (2 * node + 1, 2 * node + 2):
            low[child], high[child] = low[node], high[node]
        high[2 * node + 1, a] = min(high[node, a], c)
        low[2 * node + 2, a] = max(low[node, a], c)
        right = here[:, a] > c
        rows[2 * node + 1], rows[2 * node + 2] = here[~right], here[right]
    return Boxes(levels, axis, cut, low, high)


def nearest_rows(queries: DataFrame, rows: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """The ``k`` nearest ``rows`` of every query: query_id, rank, found_id, distance.

    Both tables hold a unique bigint ``id`` and the double columns ``axes``. Euclidean
    distance; ties go to the smaller id; with fewer than ``k`` rows, all are returned.
    """
    copies = Window.partitionBy(*axes).orderBy("id")
    rows = (rows.select("id", *axes).withColumn("_n", F.row_number().over(copies))
            .where(F.col("_n") <= k).drop("_n"))
    folder = new_run_dir(queries.sparkSession, "nearest_rows")
    rows.write.parquet(f"{folder}/rows")
    rows = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
    total = rows.count()
    levels = min(MOST_LEVELS, max(0, math.ceil(math.log2(max(total, 1) / BOX_ROWS))))
    share = min(1.0, 1.2 * SAMPLE_ROWS / max(total, 1))
    sample = rows.select(*axes).sample(share, 1).limit(SAMPLE_ROWS).toPandas().to_numpy(np.float64)
    boxes = fit_boxes(sample.reshape(-1, len(axes)), levels)
    parts = max(1, math.ceil(total / (2 ** levels * BOX_ROWS * 2)))

    @F.pandas_udf("int")
    def box_of(x: pd.DataFrame) -> pd.Series:
        return pd.Series(boxes.box_of(x.to_numpy(np.float64)))

    @F.pandas_udf("array<int>")
    def boxes_within(x: pd.DataFrame, d2: pd.Series) -> pd.Series:
        row, box = boxes.within(x.to_numpy(np.float64), d2.to_numpy(np.float64))
        order = np.argsort(row, kind="stable")
        return pd.Series(np.split(box[order], np.searchsorted(row[order], np.arange(1, len(x)))))

    at = F.struct(*axes)
    rows = (rows.withColumn("box", box_of(at))
            .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")))
    home = queries.select("id", *axes, F.lit(float("inf")).alias("reach")).withColumn("box", box_of(at))
    first = _search(home, rows, axes, k, parts)
    if parts > 1:
        first = _best(first, ["id", *axes], k)
    first.write.parquet(f"{folder}/home")
    first = first.sparkSession.read.schema(first.schema).parquet(f"{folder}/home")
    reach = F.coalesce(F.get("found", F.lit(k - 1))["d2"], F.lit(float("inf")))
    others = (first.withColumn("reach", reach).withColumn("home", box_of(at))
              .withColumn("box", F.explode(boxes_within(at, "reach")))
              .where(F.col("box") != F.col("home")).select("id", *axes, "reach", "box"))
    found = _best(_search(others, rows, axes, k, parts).unionByName(first), ["id"], k)
    return (found.select(F.col("id").alias("query_id"), F.posexplode("found").alias("rank", "_row"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("_row.id").alias("found_id"),
                    F.sqrt("_row.d2").alias("distance")))


def _best(found: DataFrame, key: Sequence[str], k: int) -> DataFrame:
    """One row for each query, with the k best of all rows ``found`` for it."""
    together = F.array_sort(F.flatten(F.collect_list("found")))
    return found.groupBy(*key).agg(F.slice(together, 1, k).alias("found"))


def _search(queries: DataFrame, rows: DataFrame, axes: Sequence[str], k: int,
            parts: int) -> DataFrame:
    """The k best rows of each query in its box, for each part of the box.

    Rows farther away than the root of the query's ``reach`` may be left out.
    """
    axes = list(axes)
    # one row per box, so never more than 2 ** MOST_LEVELS
    blocks = queries.groupBy("box").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    asking = (queries.join(F.broadcast(blocks), "box")
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
              .drop("blocks"))
    asked = (rows.join(F.broadcast(blocks), "box")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .drop("blocks"))

    def search(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        ids, d2 = nearest_in_box(q[axes].to_numpy(np.float64), q["reach"].to_numpy(),
                                 r["id"].to_numpy(), r[axes].to_numpy(np.float64), k)
        out = {"id": q["id"], **{a: q[a] for a in axes}}
        for i in range(k):
            out |= {f"id{i}": ids[:, i], f"d{i}": d2[:, i]}
        return pd.DataFrame(out)

    key = ["box", "part", "block"]
    schema = ", ".join(["id bigint", *[f"`{a}` double" for a in axes],
                        *[f"id{i} bigint, d{i} double" for i in range(k)]])
    found = F.array(*[F.struct(F.col(f"d{i}").alias("d2"), F.col(f"id{i}").alias("id")) for i in range(k)])
    return (asking.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(search, schema)
            .select("id", *axes, F.filter(found, lambda row: row["d2"].isNotNull()).alias("found")))


def _exact(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    total = np.zeros(np.broadcast_shapes(q.shape, x.shape)[:-1])
    for i in range(x.shape[-1]):
        total += (q[..., i] - x[..., i]) ** 2
    return total


def nearest_in_box(q: np.ndarray, reach: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Ids and squared distances of the k rows of ``x`` nearest to each of ``q``.

    Places without a row have NaN as distance. Products of matrices single out the rows that
    may be near enough; the distances of these are then taken exactly.
    """
    best_ids, best = np.zeros((len(q), k), dtype=np.int64), np.full((len(q), k), np.nan)
    if not len(x) or not len(q):
        return best_ids, best
    levels = max(0, math.ceil(math.log2(len(x) / LEAF_ROWS)))
    tree = fit_boxes(x, levels, tight=True)
    box = tree.box_of(x)
    order = np.argsort(box, kind="stable")
    x, ids = x[order], ids[order]
    starts = np.searchsorted(box[order], np.arange(2 ** levels + 1))
    home = tree.box_of(q)
    asked = np.argsort(home, kind="stable")          # neighbours together
    q, home, reach = q[asked], home[asked], reach[asked].copy()
    with np.errstate(invalid="ignore", over="ignore"):
        middle = np.median(x, axis=0)
        xs, qs = x - middle, q - middle
        x2, q2 = (xs ** 2).sum(axis=1), (qs ** 2).sum(axis=1)
        right = np.vstack([xs.T, x2, np.ones(len(x))])
        left = np.column_stack([-2 * qs, np.ones(len(q)), q2])
        if len(x) >= k:
            _bound(q, left, home, reach, x, right, starts, min(levels, NEAR_LEVELS), k)
        for at in range(0, len(q), 4096):
            part = slice(at, at + 4096)
            row, leaf = tree.within(q[part], reach[part])
            by_leaf = np.argsort(leaf, kind="stable")
            row, leaf = row[by_leaf] + at, leaf[by_leaf]
            ends = np.searchsorted(leaf, np.arange(2 ** levels + 1))
            hits = []
            for b in np.unique(leaf):
                a, z = starts[b], starts[b + 1]
                who = row[ends[b]:ends[b + 1]]
                far = reach[who] * (1 + 1e-9) + 1e-14 * (q2[who] + x2[a:z].max(initial=0.0))
                i, j = np.nonzero(~(left[who] @ right[:, a:z] > far[:, None]))
                hits.append((who[i], a + j))
            i, j = (np.concatenate(h) for h in zip(*hits))
            d2 = _exact(q[i], x[j])
            by_query = np.lexsort((ids[j], d2, i))
            i, j, d2 = i[by_query], j[by_query], d2[by_query]
            rank = np.arange(len(i)) - np.searchsorted(i, i)
            top = rank < k
            best_ids[asked[i[top]], rank[top]], best[asked[i[top]], rank[top]] = ids[j[top]], d2[top]
    return best_ids, best


def _bound(q: np.ndarray, left: np.ndarray, home: np.ndarray, reach: np.ndarray, x: np.ndarray,
           right: np.ndarray, starts: np.ndarray, up: int, k: int) -> None:
    """Lower each ``reach`` to the k-th distance among the rows of the leaves around the query."""
    near = home >> up
    for b in np.unique(near):
        a, z = starts[b << up], starts[(b + 1) << up]
        rows = np.arange(a, z) if z - a >= k else np.arange(0, len(x), max(1, len(x) // max(k, 2048)))
        first, last = np.searchsorted(near, [b, b + 1])
        step = max(1, CELLS // len(rows))
        for at in range(first, last, step):
            who = slice(at, min(at + step, last))
            closest = np.argpartition(left[who] @ right[:, rows], k - 1, axis=1)[:, :k]
            d2 = _exact(q[who, None], x[rows[closest]]).max(axis=1)
            reach[who] = np.fmin(reach[who], d2)
