"""Approximate nearest neighbours by inner product, on robust-pruned directed graphs.

Vectors are dealt to shards of about ``SHARD`` by a hash of their id. Each shard gets a
graph: a greedy search for every vector proposes neighbours, and pruning keeps the nearest
one, drops all that lie clearly closer to it than to the vector, and goes on with the rest,
so that edges point in different directions. A query walks every shard's graph from a few
entry points, always keeping the ``BEAM`` best vectors met, and the shards' results are merged.

Inner products are turned into distances by one more component that gives all vectors the
same length. Equal vectors are one vertex of the graph that knows all its ids. Queries
meet the shards in blocks, so neither a task nor the driver holds all of either.

Defined cases: vectors that are null, empty, all zero or hold a null or non-finite component
take no part; vectors are compared only with vectors of as many components; a row is never
its own neighbour, though copies of it under other ids are; with fewer than k others, all are
returned; equal scores go to the smaller id. Rows of one id count once, with the least of
their usable vectors (compared component by component); rows without an id take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cuvee.llm.storage import Scratch

SHARD = 8192
QUERIES = 8192          # queries of one block
DEGREE = 32             # most neighbours of a vertex
BUILD_BEAM = 48
BEAM = 128
ENTRIES = 64
SPARE = 4               # neighbours that adopt a vertex without incoming edges
SLACK = 1.2             # an edge is dropped if a kept one is this much closer to its end
PASSES = 2              # the first vectors are placed anew once the graph is whole
BATCH = 512

INDEX = "dims int, shard int, vertex int, vector {vectors}, edges array<int>, ids array<bigint>"


class Graph:
    """A proximity graph over the rows of ``points``, all of which have the same length."""

    def __init__(self, points: np.ndarray, edges: np.ndarray | None = None):
        self.points = np.vstack([points, np.zeros((1, points.shape[1]), np.float32)])
        self.size = len(points)                     # also the number that stands for no vertex
        self.norm = float((points[:1] ** 2).sum()) if self.size else 0.0
        self.edges = np.full((self.size, DEGREE), self.size, np.int32) if edges is None else edges
        spread = np.random.default_rng(7)
        self.entries = spread.permutation(self.size)[:ENTRIES]
        if edges is None:
            for _ in range(PASSES):
                order, at = spread.permutation(self.size), 0
                while at < self.size:               # small batches while the graph is small
                    step = min(BATCH, max(16, at // 2))
                    self._insert(order[at:at + step])
                    at += step
            self._adopt()

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best vertices met by each query, best first, and their inner products."""
        rows = np.arange(len(queries))[:, None]
        met = np.zeros((len(queries), self.size + 1), bool)
        met[:, self.size] = True
        found = np.tile(self.entries, (len(queries), 1))
        met[rows, found] = True
        near = queries @ self.points[self.entries].T
        open_ = np.ones(found.shape, bool)
        while True:
            best = np.argsort(-near, axis=1)[:, :beam]
            found, near, open_ = (np.take_along_axis(x, best, 1) for x in (found, near, open_))
            busy = np.flatnonzero(open_.any(axis=1))
            if not len(busy):
                return found, near
            turn = open_[busy].argmax(axis=1)       # the best vertex not looked at yet
            open_[busy, turn] = False
            ahead = np.full((len(queries), DEGREE), self.size)
            ahead[busy] = self.edges[found[busy, turn]]
            ahead[met[rows, ahead]] = self.size
            met[rows, ahead] = True
            reach = np.einsum("qnd,qd->qn", self.points[ahead], queries)
            reach[ahead == self.size] = -np.inf
            found, near = np.hstack([found, ahead]), np.hstack([near, reach])
            open_ = np.hstack([open_, ahead < self.size])

    def _prune(self, at: np.ndarray, offered: np.ndarray) -> None:
        """Set the edges of the vertices ``at`` from rows of offered vertices."""
        offered = np.sort(offered, axis=1)
        offered[:, 1:][offered[:, 1:] == offered[:, :-1]] = self.size
        offered[offered == at[:, None]] = self.size
        ends = self.points[offered]
        away = self.norm - np.einsum("pnd,pd->pn", ends, self.points[at])
        away[offered == self.size] = np.inf
        order = np.argsort(away, axis=1)
        offered, away = np.take_along_axis(offered, order, 1), np.take_along_axis(away, order, 1)
        ends = self.points[offered]
        between = self.norm - ends @ ends.transpose(0, 2, 1)
        alive, rows = np.isfinite(away), np.arange(len(at))
        crowded = alive.sum(axis=1) > DEGREE        # with room for all, all are kept
        edges = np.full((len(at), DEGREE), self.size, np.int32)
        for slot in range(DEGREE):
            pick = alive.argmax(axis=1)
            some = alive[rows, pick]
            edges[some, slot] = offered[some, pick[some]]
            alive &= ~(crowded[:, None] & (SLACK * between[rows, pick] <= away))
            alive[rows, pick] = False
        self.edges[at] = edges

    def _insert(self, at: np.ndarray) -> None:
        found, _ = self.search(self.points[at], BUILD_BEAM)
        self._prune(at, np.hstack([found, self.edges[at]]))
        ends, starts = self.edges[at].ravel(), np.repeat(at, DEGREE)
        ends, starts = ends[ends < self.size], starts[ends < self.size]
        order = np.argsort(ends, kind="stable")
        ends, starts = ends[order], starts[order]
        back, first, count = np.unique(ends, return_index=True, return_counts=True)
        offered = np.full((len(back), DEGREE), self.size)
        place = np.arange(len(ends)) - np.repeat(first, count)
        fits = place < DEGREE
        offered[np.repeat(np.arange(len(back)), count)[fits], place[fits]] = starts[fits]
        for part in np.array_split(np.arange(len(back)), -(-len(back) // BATCH) or 1):
            self._prune(back[part], np.hstack([offered[part], self.edges[back[part]]]))


    def _adopt(self) -> None:
        """Let the nearest neighbours of vertices that no edge leads to lead to them."""
        reached = np.zeros(self.size + 1, bool)
        reached[self.edges] = True
        lost = np.flatnonzero(~reached[:-1])
        for rank in range(SPARE):
            ends = self.edges[lost, rank]
            self.edges[ends[ends < self.size], DEGREE - 1 - rank] = lost[ends < self.size]


def same_length(vectors: np.ndarray) -> np.ndarray:
    """Scaled vectors with one more component, so that larger products mean nearer points."""
    exact = vectors.astype(np.float64)
    squares = (exact ** 2).sum(axis=1)
    most = squares.max(initial=1e-300)
    return np.hstack([exact, np.sqrt(most - squares)[:, None]]).astype(np.float32) / np.float32(
        np.sqrt(most))


def usable(vector: Column) -> Column:
    """Whether a vector can be compared at all."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def one_of_each_id(vectors: DataFrame) -> DataFrame:
    """(id, vector) with one usable vector for each id."""
    return (vectors.where(F.col("id").isNotNull() & usable(F.col("vector")))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def build_index(vectors: DataFrame, shards: int) -> DataFrame:
    """The graphs of all shards as rows of ``INDEX``, from (id, vector).

    Vectors keep their type, so scores are those of the original numbers.
    """
    kind = vectors.schema["vector"].dataType.simpleString()

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        points, owner = np.unique(np.stack(rows["vector"]), axis=0, return_inverse=True)
        order = np.argsort(owner.ravel(), kind="stable")
        ids = np.split(rows["id"].to_numpy()[order], np.cumsum(np.bincount(owner.ravel()))[:-1])
        graph = Graph(same_length(points))
        return pd.DataFrame({"dims": key[0], "shard": key[1], "vertex": np.arange(len(points)),
                             "vector": list(points), "edges": list(graph.edges), "ids": ids})

    place = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    return (vectors.select(F.size("vector").alias("dims"), place.alias("shard"), "id", "vector")
            .groupBy("dims", "shard").applyInPandas(build, INDEX.format(vectors=kind)))


def _answers(graph_rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """Each query's k best of one shard, scored in double precision."""
    graph_rows = graph_rows.sort_values("vertex")
    vectors = np.stack(graph_rows["vector"])
    ids = [i[:k + 1] for i in graph_rows["ids"]]        # ascending; one may be the query's own
    graph = Graph(same_length(vectors), np.stack(graph_rows["edges"]))
    exact = vectors.astype(np.float64)
    for at in range(0, len(queries), BATCH):
        part = queries.iloc[at:at + BATCH]
        asked = np.stack(part["vector"]).astype(np.float64)
        longest = np.sqrt((asked ** 2).sum(axis=1, keepdims=True))
        found, near = graph.search(
            np.hstack([asked / longest, np.zeros((len(asked), 1))]).astype(np.float32), BEAM)
        for query, vector, row, reached in zip(part["id"], asked, found, near):
            row = row[np.isfinite(reached)]
            scores = exact[row] @ vector
            best = np.argsort(-scores, kind="stable")[:k + 1]
            if len(scores) > k + 1:                     # with those that tie with the last
                best = np.flatnonzero(scores >= scores[best[-1]])
            sizes = [len(ids[v]) for v in row[best]]
            near_ids = np.concatenate([ids[v] for v in row[best]])
            scores = np.repeat(scores[best], sizes)
            order = np.lexsort((near_ids, -scores))
            order = order[near_ids[order] != query][:k]
            yield pd.DataFrame({"query_id": query, "vec_id": near_ids[order], "score": scores[order]})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, shard: int = SHARD) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: each query's k nearest vectors.

    Both inputs are (id, vector); a vector with the query's own id is left out.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    vectors = scratch.keep(one_of_each_id(vectors), "vectors")
    queries = scratch.keep(one_of_each_id(queries), "queries")
    shards = max(1, -(-vectors.count() // shard))
    blocks = max(1, -(-queries.count() // QUERIES))
    index = scratch.keep(build_index(vectors, shards), "index")
    numbers = F.sequence(F.lit(0), F.lit(blocks - 1))
    left = index.withColumn("block", F.explode(numbers))
    right = queries.select(
        F.size("vector").alias("dims"), "id", "vector",
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def answer(graph_rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if not len(graph_rows) or not len(asked):
            return none
        return pd.concat([none, *_answers(graph_rows, asked, k)], ignore_index=True)

    keys = ["dims", "shard", "block"]
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInPandas(answer, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
