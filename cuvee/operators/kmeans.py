"""k-means clustering of feature columns.

Two ways to fit:

* ``fit_fixed_start`` / ``fit_until_stable`` / ``sweep_until_stable``: Lloyd's
  algorithm from given starting centres, which is repeatable whatever the
  partitioning. Each update is one pass over the rows: every task compares blocks of
  its rows with the current centres, picks the nearest (ties to the lower id), and adds
  up counts, coordinates and squared distances per (run, cluster). Only these sums are
  shuffled, and k x d numbers per run come back to the driver. Several runs (for example
  one per k of an elbow sweep, or one per set of measurements) share one pass.
* ``fit_mllib``: Spark ML's ``KMeans`` (k-means|| seeding), with the clusters
  renumbered in ascending lexicographic order of their centres so that ids do not
  depend on the partitioning.

The fitted ``KMeansModel`` is plain data (features and centres), so it scores any
other table with the same columns and round-trips through a small table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.vectors import nearest, widened

Centres = tuple[tuple[float | None, ...], ...]


@dataclass(frozen=True)
class KMeansModel:
    """Centres over named feature columns; cluster ids are centre positions."""

    features: tuple[str, ...]
    centres: Centres

    @property
    def k(self) -> int:
        return len(self.centres)

    def nearest(self, xs: Sequence[Column] | None = None) -> Column:
        """Struct (d2, cluster) of each row's nearest centre."""
        return nearest(xs if xs is not None else widened(self.features), self.centres)

    def assign(self, df: DataFrame, cluster_col: str = "cluster",
               distance_col: str | None = None) -> DataFrame:
        """Append the nearest centre's id (and optionally the distance)."""
        near = "_nearest"
        out = df.withColumn(near, self.nearest())
        out = out.withColumn(cluster_col, F.col(f"{near}.cluster"))
        if distance_col:
            out = out.withColumn(distance_col, F.sqrt(F.col(f"{near}.d2")))
        return out.drop(near)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Long form: one row per (cluster, feature) with the coordinate."""
        rows = [(i, f, float(v)) for i, c in enumerate(self.centres)
                for f, v in zip(self.features, c, strict=True)]
        return spark.createDataFrame(rows, "cluster int, feature string, value double")

    def centres_frame(self, spark: SparkSession) -> DataFrame:
        """One row per cluster with its centre as an array."""
        rows = [(i, [float(v) for v in c]) for i, c in enumerate(self.centres)]
        return spark.createDataFrame(rows, "cluster int, centre array<double>")

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str],
                   max_rows: int = 100_000) -> KMeansModel:
        """Read centres from a long table ``(cluster, feature, value)``.

        The table is model-sized; at most ``max_rows`` rows are ever collected.
        """
        rows = table.select("cluster", "feature", "value").limit(max_rows + 1).collect()
        if len(rows) > max_rows:
            raise ValueError(f"centre table has more than {max_rows} rows")
        coords: dict[int, dict[str, float]] = {}
        for r in rows:
            coords.setdefault(int(r["cluster"]), {})[r["feature"]] = float(r["value"])
        if sorted(coords) != list(range(len(coords))):
            raise ValueError(f"cluster ids must be 0..k-1, got {sorted(coords)}")
        missing = [(c, f) for c in coords for f in features if f not in coords[c]]
        if missing:
            raise ValueError(f"centre coordinates missing: {missing[:5]}")
        centres = tuple(tuple(coords[c][f] for f in features) for c in range(len(coords)))
        return cls(tuple(features), centres)


def start_model(centre_table: DataFrame, centre_set: str,
                features: Sequence[str]) -> KMeansModel:
    """The starting centres of one named set of a long ``start_centres`` table."""
    chosen = centre_table.where(F.col("centre_set") == centre_set)
    return KMeansModel.from_table(chosen, features)


def outermost_rows(points: DataFrame, features: Sequence[str]) -> KMeansModel:
    """Two starting centres: the first and the last row in ascending order of the features."""
    row = F.struct(*[x.alias(f"x{i}") for i, x in enumerate(widened(features))])
    ends = points.agg(F.min(row).alias("first"), F.max(row).alias("last")).collect()[0]
    if ends["first"] is None:
        raise ValueError("there are no rows to take starting centres from")
    return KMeansModel(tuple(features), (tuple(ends["first"]), tuple(ends["last"])))


@contextmanager
def persisted(df: DataFrame, spread: bool = True) -> Iterator[DataFrame]:
    """Keep ``df`` in memory (spilling to disk) while several passes read it.

    With ``spread``, an input with fewer partitions than the cluster's default
    parallelism is first spread evenly over that many, so iterative passes use
    every core; a large input already has enough partitions and is left as is.
    Cached blocks lost with an executor are recomputed from lineage.
    """
    if spread:
        target = df.sparkSession.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


# ---------------------------------------------------------------------------
# Lloyd passes


@dataclass
class PassStats:
    """Per-cluster statistics of one assignment pass."""

    rows: list[int]
    sums: list[list[float]]
    cost: list[float]
    changed: int | None = None

    def means(self, previous: Centres) -> Centres:
        """New centres: each cluster's mean; a cluster without rows stays put."""
        out = []
        for c, old in enumerate(previous):
            n = self.rows[c]
            out.append(tuple(None if v is None else s / n for s, v in zip(self.sums[c], old))
                       if n > 0 else tuple(old))
        return tuple(out)


# A coordinate farther away than any reading, whose square is still a number.
FAR = 1e150


def _runs_table(spark: SparkSession, tables: dict[str, Sequence[Centres]], k: int,
                d: int) -> DataFrame:
    """One row per run with every coordinate as a column, ``{tag}{cluster}_{feature}``.

    A cluster that a run lacks lies ``FAR`` from every row. ``u{feature}`` is 0 where the
    run leaves the measurement out (a coordinate of None), else 1. Nothing is null, which
    keeps the generated code small enough for the JVM to compile.
    """
    runs = next(iter(tables.values()))
    rows = [(r, *[float(v is not None) for v in runs[r][0]],
             *[float(v or 0.0) for centres in tables.values() for c in range(k)
               for v in (centres[r][c] if c < len(centres[r]) else (FAR,) * d)])
            for r in range(len(runs))]
    names = [f"u{i}" for i in range(d)] + [f"{t}{c}_{i}" for t in tables for c in range(k)
                                           for i in range(d)]
    return spark.createDataFrame(
        rows, ", ".join(["run int not null", *[f"{n} double not null" for n in names]]))


def nearest_by_run(points: DataFrame, names: Sequence[str], runs: Sequence[Centres],
                   previous: Sequence[Centres] | None = None) -> DataFrame:
    """Each row once per run, with the run's nearest ``cluster`` and its distance ``d2``.

    The centres are joined as data (one row per run, so the table is as small as the
    models), and the generated code stays the same from pass to pass: Spark compiles it
    once however many updates follow. With ``previous``, ``before`` is the cluster that
    the row had under those centres.
    """
    k = max(len(c) for c in runs)
    tables = {"c": runs} | ({"p": previous} if previous else {})
    centres = _runs_table(points.sparkSession, tables, k, len(names))
    partial = any(v is None for run in runs for v in run[0])
    kept = [c for c in points.columns if c not in names]
    spread = points.select(*kept, *[F.coalesce(x, F.lit(float("nan"))).alias(x) for x in names],
                           F.explode(F.array(*[F.lit(r) for r in range(len(runs))])).alias("run"))

    def distance(tag: str, c: int) -> str:
        return squared_sum(names, f"{tag}{c}_", partial) + f" AS _{tag}{c}"

    def choice(tag: str) -> tuple[str, str]:
        ds = [f"_{tag}{c}" for c in range(k)]
        best = ds[0] if k == 1 else f"least({', '.join(ds)})"
        return "CASE " + " ".join(f"WHEN {d} = {best} THEN {c}" for c, d in enumerate(ds)) + " END", best

    cluster, d2 = choice("c")
    before = [f"{choice('p')[0]} AS before"] if previous else []
    return (spread.join(F.broadcast(centres), "run")
            .selectExpr(*points.columns, "run", *[distance(t, c) for t in tables for c in range(k)])
            .selectExpr(*points.columns, "run", f"{cluster} AS cluster", f"{d2} AS d2", *before))


def squared_sum(names: Sequence[str], centre: str, partial: bool) -> str:
    """SQL for the squared distance to the point in columns ``{centre}{feature}``.

    With ``partial``, measurements with weight ``u{feature}`` = 0 are left out.
    """
    return " + ".join((f"u{i} * " if partial else "") + f"({x} - {centre}{i}) * ({x} - {centre}{i})"
                      for i, x in enumerate(names))


BLOCK = 4096      # rows compared with all centres at a time


def _columns(batch: pa.RecordBatch) -> np.ndarray:
    """The batch with one contiguous line for each feature; a missing reading is NaN."""
    return np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])


def _squared(x: np.ndarray, centre: Sequence[float | None]) -> np.ndarray:
    """Squared distance of every row to a centre; coordinates of None are left out."""
    total = np.zeros(x.shape[1])
    gap = np.empty_like(total)
    for line, v in zip(x, centre):
        if v is not None:
            np.subtract(line, v, out=gap)
            np.multiply(gap, gap, out=gap)
            total += gap
    return total


def _nearest_centres(x: np.ndarray, centres: Centres) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each row (ties to the lower) and the squared distance."""
    best = _squared(x, centres[0])
    near = np.zeros(x.shape[1], dtype=np.intp)
    for c in range(1, len(centres)):
        away = _squared(x, centres[c])
        np.copyto(near, c, where=away < best)
        np.minimum(best, away, out=best)
    return near, best


def _pass_frame(points: DataFrame, features: Sequence[str], runs: Sequence[Centres],
                previous: Sequence[Centres] | None = None) -> DataFrame:
    """Per (run, cluster): rows, cost, changed rows and coordinate sums.

    Each task returns at most one row for each cluster.
    """
    names = ["n", "cost", "changed", *[f"s{i}" for i in range(len(features))]]

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(names), len(c))) for c in runs]
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                x = _columns(batch.slice(at, BLOCK))
                for r, centres in enumerate(runs):
                    near, d2 = _nearest_centres(x, centres)
                    moved = near != _nearest_centres(x, previous[r])[0] if previous else None
                    for i, weights in enumerate((None, d2, moved, *x)):
                        if i != 2 or previous:
                            total[r][i] += np.bincount(near, weights, len(centres))
        rows = [(r, c, *sums) for r, t in enumerate(total) for c, sums in enumerate(t.T.tolist()) if sums[0]]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["run", "cluster", *names])

    schema = "run bigint, cluster bigint, " + ", ".join(f"{n} double" for n in names)
    return (points.select(*widened(features)).mapInArrow(assigned, schema)
            .groupBy("run", "cluster").agg(*[F.sum(n).alias(n) for n in names]))


def _lloyd_pass(points: DataFrame, features: Sequence[str], runs: Sequence[Centres],
                previous: Sequence[Centres] | None = None) -> list[PassStats]:
    """Assign rows under each run's centres and aggregate per cluster, in one job."""
    stats = _pass_frame(points, features, runs, previous).collect()
    out = [PassStats([0] * len(c), [[0.0] * len(features) for _ in c], [0.0] * len(c),
                     0 if previous else None)
           for c in runs]
    for row in stats:
        st, c = out[row["run"]], row["cluster"]
        st.rows[c] = int(row["n"])
        st.cost[c] = float(row["cost"])
        st.sums[c] = [float(row[f"s{i}"]) for i in range(len(features))]
        if previous:
            st.changed += int(row["changed"])
    return out


@dataclass
class FitResult:
    """A fitted model with the statistics of its final assignment."""

    model: KMeansModel
    rows: list[int]
    cost: list[float]
    updates: int
    history: list[Centres] = field(default_factory=list)

    def summary(self, spark: SparkSession) -> DataFrame:
        """One row per cluster: cluster, centre, rows, cost."""
        data = [(c, [float(v) for v in centre], self.rows[c], self.cost[c])
                for c, centre in enumerate(self.model.centres)]
        return spark.createDataFrame(
            data, "cluster int, centre array<double>, rows bigint, cost double")


def fit_fixed_start(points: DataFrame, start: KMeansModel, updates: int = 5,
                    final_stats: bool = True) -> FitResult:
    """``updates`` Lloyd updates from ``start``, then one more assignment.

    The returned rows and cost describe the assignment to the final centres; a
    caller that needs only the centres passes ``final_stats=False`` and saves that
    pass (rows and cost are then empty). ``points`` should be persisted by the
    caller when it is expensive to scan.
    """
    features = start.features
    centres = start.centres
    history = [centres]
    for _ in range(updates):
        stats = _lloyd_pass(points, features, [centres])[0]
        centres = stats.means(centres)
        history.append(centres)
    if not final_stats:
        return FitResult(KMeansModel(features, centres), [], [], updates, history)
    final = _lloyd_pass(points, features, [centres])[0]
    return FitResult(KMeansModel(features, centres), final.rows, final.cost, updates, history)


def sweep_until_stable(points: DataFrame, starts: Sequence[KMeansModel],
                       max_updates: int = 20) -> list[FitResult]:
    """Lloyd iterations for several starts at once, each until it is stable.

    A run stops when an assignment changes no row's cluster compared with the
    previous assignment, or after ``max_updates`` updates. All runs that are still going
    share one pass over the rows per iteration. Rows are compared with their previous
    clusters only when the clusters' sizes are the same as before.
    """
    if not starts:
        return []
    features = starts[0].features
    if any(s.features != features for s in starts):
        raise ValueError("all starts must use the same features")
    current: list[Centres] = [s.centres for s in starts]
    previous: list[Centres] = list(current)
    sizes: list[list[int]] = [[] for _ in starts]
    updates = [0] * len(starts)
    done: dict[int, FitResult] = {}
    while len(done) < len(starts):
        active = [r for r in range(len(starts)) if r not in done]
        stats = dict(zip(active, _lloyd_pass(points, features, [current[r] for r in active])))
        alike = [r for r in active if stats[r].rows == sizes[r] and updates[r] < max_updates]
        compared = _lloyd_pass(points, features, [current[r] for r in alike],
                               [previous[r] for r in alike]) if alike else []
        stable = {r for r, st in zip(alike, compared) if st.changed == 0}
        for r, st in stats.items():
            if r in stable or updates[r] >= max_updates:
                done[r] = FitResult(KMeansModel(features, current[r]), st.rows, st.cost,
                                    updates[r])
                continue
            previous[r], sizes[r] = current[r], st.rows
            current[r] = st.means(current[r])
            updates[r] += 1
    return [done[r] for r in range(len(starts))]


OPEN_ROWS = 100_000      # rows midway between clusters that a scan may return, for all runs
BINS = 128               # powers of two that the gaps between distances are counted in


def settled(points: DataFrame, models: Sequence[KMeansModel]) -> list[KMeansModel]:
    """Lloyd updates of several models until no row changes cluster, however many that takes.

    Late updates move the centres little, so only rows about midway between two of them can
    still change sides. Each scan adds up all other rows and returns the midway ones. Updates
    go on with these sums and rows, exactly as over all rows, until the centres have moved so
    far that another row could change; then the rows are scanned again.
    """
    out = list(models)
    widths, least = [0.0] * len(out), [math.inf] * len(out)
    active = list(range(len(out)))
    while active:
        features = out[0].features
        found = _scan_midway(points, features, [out[r].centres for r in active],
                             [widths[r] for r in active])
        going = []
        for r, (sums, midway, bins) in zip(active, found):
            centres, stable = _updates_midway(out[r].centres, sums, midway, widths[r])
            if widths[r] == 0.0 and sums[1].sum() >= least[r]:
                continue                 # only rows exactly midway still change sides, by rounding
            least[r] = sums[1].sum()
            out[r] = KMeansModel(features, centres)
            if not stable:
                going.append(r)
                few = np.flatnonzero(np.cumsum(bins) <= OPEN_ROWS // len(active))
                widths[r] = math.ldexp(1.0, int(few[-1]) - BINS // 2) if len(few) else 0.0
        active = going
    return out


def _scan_midway(points: DataFrame, features: Sequence[str], runs: Sequence[Centres],
                 widths: Sequence[float]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each run: sums by cluster, the midway rows, and all rows counted by their gap.

    A row's gap is the distance to the second nearest centre minus that to the nearest; it is
    midway below the run's width. The sums (rows, cost, coordinates) leave out midway rows,
    except for the cost.
    """
    d = len(features)

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((d + 2, len(c))) for c in runs]
        bins = [np.zeros(BINS) for _ in runs]
        midway: list[list[np.ndarray]] = [[] for _ in runs]
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                x = _columns(batch.slice(at, BLOCK))
                for r, centres in enumerate(runs):
                    near, best = _nearest_centres(x, centres)
                    second = np.full(len(near), np.inf)
                    for c, centre in enumerate(centres):
                        np.minimum(second, _squared(x, centre), out=second, where=near != c)
                    gap = np.sqrt(second) - np.sqrt(best)
                    power = np.where(np.isfinite(gap), np.frexp(gap)[1], BINS) + BINS // 2
                    power[gap <= 0] = 0
                    bins[r] += np.bincount(np.clip(power, 0, BINS - 1), minlength=BINS)
                    near_edge = gap < widths[r]
                    midway[r].append(x[:, near_edge].T.ravel())
                    rest = (~near_edge).astype(float)
                    for i, weights in enumerate((rest, best, *(x * rest))):
                        total[r][i] += np.bincount(near, weights, len(centres))
        rows = [(r, kind, values) for r in range(len(runs)) for kind, values in enumerate(
            (total[r].ravel(), np.concatenate([np.zeros(0), *midway[r]]), bins[r]))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["run", "kind", "numbers"])

    out = [[np.zeros((d + 2) * len(c)), [np.zeros(0)], np.zeros(BINS)] for c in runs]
    for row in points.select(*widened(features)).mapInArrow(
            scanned, "run bigint, kind bigint, numbers array<double>").toArrow().to_batches():
        for r, kind, numbers in zip(*(row.column(i) for i in range(3))):
            values = numbers.values.to_numpy(zero_copy_only=False)
            if kind.as_py() == 1:
                out[r.as_py()][1].append(values)
            else:
                out[r.as_py()][kind.as_py()] += values
    return [(sums.reshape(d + 2, -1), np.concatenate(midway).reshape(-1, d).T, bins)
            for sums, midway, bins in out]


def _updates_midway(start: Centres, sums: np.ndarray, midway: np.ndarray, width: float
                    ) -> tuple[Centres, bool]:
    """Updates while no row but the midway ones can change, and whether they came to rest."""
    now, seen = np.array(start), set()
    while True:
        near = _nearest_centres(midway, now)[0]
        rows = sums[0] + np.bincount(near, minlength=len(now))
        if near.tobytes() in seen:
            return tuple(map(tuple, now.tolist())), True
        seen.add(near.tobytes())
        totals = np.stack([s + np.bincount(near, x, len(now)) for s, x in zip(sums[2:], midway)], axis=1)
        now = np.where(rows[:, None] > 0, totals / np.maximum(rows, 1)[:, None], now)
        if np.sqrt(((now - np.array(start)) ** 2).sum(axis=1)).max() >= 0.499 * width:
            return tuple(map(tuple, now.tolist())), False


def fit_runs(points: DataFrame, starts: Sequence[KMeansModel], updates: int = 5
             ) -> list[KMeansModel]:
    """``updates`` Lloyd updates of several runs at once, each over its own features.

    All runs share every pass over the rows. A run may leave out some of the features of
    ``points``, whose columns are the features of all runs together.
    """
    features = tuple(points.columns)
    runs = [aligned_centres(s, features) for s in starts]
    for _ in range(updates):
        runs = [st.means(c) for st, c in zip(_lloyd_pass(points, features, runs), runs)]
    return [KMeansModel(s.features, tuple(tuple(c[features.index(f)] for f in s.features)
                                          for c in run))
            for s, run in zip(starts, runs)]


def aligned_centres(model: KMeansModel, features: Sequence[str]) -> Centres:
    """The centres over ``features``, with None where the model leaves one out."""
    return tuple(tuple(c[model.features.index(f)] if f in model.features else None
                       for f in features) for c in model.centres)


def fit_until_stable(points: DataFrame, start: KMeansModel, max_updates: int = 20) -> FitResult:
    return sweep_until_stable(points, [start], max_updates)[0]


def assignment_stats(points: DataFrame, model: KMeansModel) -> PassStats:
    """Rows, coordinate sums and cost per cluster of one assignment."""
    return assignment_stats_by_run(points, model.features, [model.centres])[0]


def assignment_stats_by_run(points: DataFrame, features: Sequence[str],
                            runs: Sequence[Centres]) -> list[PassStats]:
    """The same for several runs, in one pass over the rows."""
    return _lloyd_pass(points, features, runs)


# ---------------------------------------------------------------------------
# Spark ML k-means


PART_ROWS = 500_000      # rows of a partition that Spark ML is given, at most (see dealt_out)


def canonical_order(centres: Sequence[Sequence[float]]) -> list[int]:
    """Old cluster ids listed in ascending lexicographic order of their centres."""
    return sorted(range(len(centres)), key=lambda i: tuple(centres[i]))


def fit_mllib(points: DataFrame, features: Sequence[str], k: int = 2, seed: int = 1,
              max_iter: int = 20, tol: float = 1e-4, finish: bool = True) -> KMeansModel:
    """Spark ML k-means (k-means|| seeding), clusters renumbered canonically.

    The vectors are assembled from the double-widened columns; rows must already
    be usable (no null or NaN). Seeding samples per partition, so pass the rows
    in their natural partitioning for results that match a plain read.

    When Spark ML stops at ``max_iter`` before its centres settle, its centres
    are not yet the means of their rows. With ``finish`` (the default) Lloyd
    updates then continue from those centres until no row changes cluster, so the
    model returned is always a fixed point: every centre is the mean of the rows
    nearest to it.
    """
    model, capped = spark_ml_kmeans(points, features, k, seed, max_iter, tol)
    if finish and capped:
        model = settled(points, [model])[0]
    return canonical(model)


def fit_mllib_by_k(points: DataFrame, features: Sequence[str], ks: Sequence[int], seed: int = 1,
                   workers: int = 6) -> list[KMeansModel]:
    """``fit_mllib`` for several numbers of clusters, which share the scans after Spark ML's."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        fits = list(pool.map(lambda k: spark_ml_kmeans(points, features, k, seed, 20, 1e-4), ks))
    capped = [i for i, (_, stopped) in enumerate(fits) if stopped]
    models = [model for model, _ in fits]
    for i, model in zip(capped, settled(points, [models[i] for i in capped])):
        models[i] = model
    return [canonical(m) for m in models]


def dealt_out(points: DataFrame) -> DataFrame:
    """The rows in partitions of about ``PART_ROWS`` at most.

    Spark ML keeps every row as an object, many times the size of its readings, and each
    task reads a whole partition of them. Files may be read in partitions of very different
    sizes, so the largest one counts. Dealing leaves some partitions a few rows larger than
    others; up to a tenth more than ``PART_ROWS`` is not dealt out again.
    """
    sizes = points.groupBy(F.spark_partition_id().alias("part")).count()
    rows, largest = sizes.agg(F.sum("count"), F.max("count")).first()
    if (largest or 0) <= 1.1 * PART_ROWS:
        return points
    return points.repartition(max(math.ceil(rows / PART_ROWS), points.rdd.getNumPartitions()))


def spark_ml_kmeans(points: DataFrame, features: Sequence[str], k: int, seed: int,
                    max_iter: int, tol: float) -> tuple[KMeansModel, bool]:
    """Spark ML's centres as fitted, and whether it stopped at ``max_iter``."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = "_features"
    points = dealt_out(points)
    assembled = VectorAssembler(inputCols=list(features), outputCol=vec).transform(
        points.select(*[F.col(c).cast("double").alias(c) for c in features]))
    km = (KMeans().setK(k).setSeed(seed).setMaxIter(max_iter).setTol(tol)
          .setFeaturesCol(vec).setPredictionCol("_prediction"))
    fitted = km.fit(assembled)
    centres = tuple(tuple(float(v) for v in c) for c in fitted.clusterCenters())
    return KMeansModel(tuple(features), centres), fitted.summary.numIter >= max_iter


def canonical(model: KMeansModel) -> KMeansModel:
    """The model with clusters numbered in ascending lexicographic centre order."""
    order = canonical_order(model.centres)
    return KMeansModel(model.features, tuple(model.centres[i] for i in order))
