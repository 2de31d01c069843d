"""Soft clusters and dense regions against NumPy, and on shapes that k-means can't tell apart."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuvee import schema as S
from cuvee.operators.density import find_regions, link_cells
from cuvee.operators.kmeans import KMeansModel, start_model
from cuvee.operators.mixture import MixtureModel, fit_mixture
from cuvee.operators.tree import Summary, fit_tree, join_pairs
from cuvee.plans import regions
from cuvee.sources import tables
from test_grade_analyses import LATEST, frame, ranges

FEATS = list(S.SELECTED)


def memberships(x, shares, means, covariances):
    """Each row's part in each cluster, and the log likelihood, by the density's formula."""
    logs = []
    for share, mean, cov in zip(shares, means, covariances):
        away = np.einsum("ni,ij,nj->n", x - mean, np.linalg.inv(cov), x - mean)
        logs.append(np.log(share) - (away + np.linalg.slogdet(2 * np.pi * cov)[1]) / 2)
    top = np.max(logs, axis=0)
    parts = np.exp(np.array(logs) - top)
    return (parts / parts.sum(axis=0)).T, (top + np.log(parts.sum(axis=0))).sum()


def expectation_maximisation(x, centres, steps=200):
    part = np.eye(len(centres))[((x[:, None] - centres) ** 2).sum(-1).argmin(1)]
    for _ in range(steps):
        shares = part.mean(axis=0)
        means = part.T @ x / part.sum(axis=0)[:, None]
        covs = [np.cov(x.T, aweights=p, ddof=0) for p in part.T]
        part, _ = memberships(x, shares, means, covs)
    return part


def test_soft_clusters_are_those_of_expectation_maximisation(spark, small_dir):
    rows = frame(small_dir, LATEST, ["sample_id", *FEATS]).set_index("sample_id").sort_index()
    x = rows[FEATS].to_numpy(np.float64)
    start = np.array(start_model(tables.start_centres(spark, small_dir), "raw7_k2", FEATS).centres)
    mean, spread = x.mean(axis=0), x.std(axis=0)
    part = expectation_maximisation((x - mean) / spread, (start - mean) / spread)
    got = regions.soft_clusters(spark, small_dir).toPandas().set_index("sample_id").sort_index()
    assert got.index.tolist() == rows.index.tolist()
    assert np.stack(got.memberships) == pytest.approx(part, abs=0.01)
    sure = np.abs(part[:, 0] - 0.5) > 0.01
    assert (got.cluster.to_numpy() == part.argmax(axis=1))[sure].all()


def test_long_clusters_are_told_apart_and_the_model_can_be_stored(spark):
    draw = np.random.default_rng(3)
    x = np.concatenate([draw.normal(size=(1500, 2)) * (10, 0.5) + (0, -2),
                        draw.normal(size=(500, 2)) * (10, 0.5) + (0, 2)])
    true = np.repeat([0, 1], [1500, 500])
    rows = spark.createDataFrame([(*map(float, p), int(t)) for p, t in zip(x, true)],
                                 "x double, y double, drawn_from int")
    start = KMeansModel(("x", "y"), ((0.0, -1.0), (0.0, 1.5)))
    model = fit_mixture(rows, start)
    assert model.shares == pytest.approx([0.75, 0.25], abs=0.01)
    assert model.assign(rows).where("cluster <> drawn_from").count() <= 2
    again = MixtureModel.from_table(model.to_table(spark))
    odd = spark.createDataFrame([(None, 1.0), (float("nan"), 1.0), (0.0, 2.0)], "x double, y double")
    assert [r["cluster"] for r in again.assign(odd).collect()] == [None, None, 1]
    assert [r["memberships"] is None for r in again.assign(odd).collect()] == [True, True, False]


def test_repeated_rows_and_clusters_without_rows_do_no_harm(spark):
    rows = spark.createDataFrame([(1.0, 5.0)] * 20 + [(3.0, 5.0)] * 10, "x double, y double")
    start = KMeansModel(("x", "y"), ((0.0, 5.0), (4.0, 5.0), (99.0, 5.0)))
    model = fit_mixture(rows, start)
    assert model.shares == pytest.approx([2 / 3, 1 / 3, 0])
    assert model.means[:2] == pytest.approx(np.array([[1.0, 5.0], [3.0, 5.0]]))
    assert {(r["x"], r["cluster"]) for r in model.assign(rows).collect()} == {(1.0, 0), (3.0, 1)}
    with pytest.raises(ValueError, match="no rows"):
        fit_mixture(rows.where("false"), start)


def test_a_ring_is_one_region_and_its_middle_another(spark):
    draw = np.random.default_rng(5)
    angle = draw.uniform(0, 2 * np.pi, 4000)
    ring = np.column_stack([np.cos(angle), np.sin(angle)]) * draw.normal(10, 0.3, (4000, 1))
    points = np.concatenate([ring, draw.normal(size=(2000, 2)), [[30, 30], [-25, 4]]])
    rows = [(*map(float, p), kind) for p, kind in zip(points, ["ring"] * 4000 + ["middle"] * 2000 + ["far"] * 2)]
    rows += [(None, 0.0, "far"), (float("inf"), 0.0, "far"), (float("nan"), 0.0, "far")]
    df = spark.createDataFrame(rows, "x double, y double, kind string")
    places = [F.col("x"), F.col("y")]
    found = find_regions(df, places, width=1.5, share=0.002, rise=math.inf)
    placed = {(r["kind"], r["cluster"]) for r in found.assign(df, places).collect()}
    assert placed == {("ring", 0), ("middle", 1), ("far", None)}
    none = find_regions(df.where("false"), places, width=1.5, share=0.002)
    assert {r["cluster"] for r in none.assign(df, places).collect()} == {None}
    with pytest.raises(ValueError, match="too many"):
        find_regions(df, places, width=1.5, share=1e-9)


def test_regions_part_where_rows_thin_out():
    line = {(i,): n for i, n in enumerate([3, 9, 4, 2, 5, 8, 7, 1, 1])} | {(20,): 50}
    assert link_cells(line, rise=2) == {(20,): 0} | {
        (i,): c for i, c in enumerate([2, 2, 2, 1, 1, 1, 1, 1, 1])}
    assert set(link_cells(line, rise=5).values()) == {0, 1}     # 8 is less than 5 times 2
    assert link_cells({}, rise=2) == {}


def test_dense_regions_match_a_count_of_cells(spark, small_dir):
    rows = frame(small_dir, LATEST, ["sample_id", *FEATS]).set_index("sample_id").sort_index()
    x = rows[FEATS].to_numpy(np.float64)
    middle = np.sort(x, axis=0)[math.ceil(0.5 * len(x)) - 1]
    even = (x - middle) / ranges(x)
    values, vectors = np.linalg.eigh(np.cov(np.clip(even, -3, 3).T))
    top = vectors[:, np.argsort(-values)[:3]]
    top *= np.sign(top[np.abs(top).argmax(axis=0), range(3)])
    scores = even @ top
    cells = [tuple(c) for c in np.floor(scores / ranges(scores) / 0.25).astype(int).tolist()]
    held = {c: cells.count(c) for c in set(cells)}
    dense = {c: n for c, n in held.items() if n >= max(5, 0.0005 * len(x))}
    clusters = link_cells(dense, 2)
    got = regions.dense_regions(spark, small_dir).toPandas().set_index("sample_id").sort_index()
    assert got.index.tolist() == rows.index.tolist()
    assert got.core.tolist() == [c in dense for c in cells]
    for cell, cluster in zip(cells, got.cluster):
        near = [c for c in dense if max(abs(a - b) for a, b in zip(c, cell)) <= 1]
        if cell in dense:
            assert cluster == clusters[cell]
        elif near:
            assert cluster == clusters[min(near, key=lambda c: (-dense[c], c))]
        else:
            assert np.isnan(cluster)


def squares(x: np.ndarray) -> float:
    return float(((x - x.mean(axis=0)) ** 2).sum())


def test_each_join_adds_least_to_the_squared_distances():
    draw = np.random.default_rng(8)
    groups = [draw.normal(size=(n, 3)) + draw.normal(size=3) * 4 for n in (1, 4, 9, 2, 30, 5)]
    joins = join_pairs([Summary(len(g), g.mean(axis=0), squares(g)) for g in groups])
    now = dict(enumerate(groups))
    for pair in joins:
        added = {(a, b): squares(np.concatenate([now[a], now[b]])) - squares(now[a]) - squares(now[b])
                 for a in now for b in now if a < b}
        assert added[pair] == pytest.approx(min(added.values()))
        now[pair[0]] = np.concatenate([now[pair[0]], now.pop(pair[1])])
    assert len(now) == 1


def test_tree_holds_groups_within_groups(spark):
    draw = np.random.default_rng(9)
    middles = [(0, 0), (6, 0), (60, 0), (60, 8)]
    x = np.concatenate([draw.normal(size=(n, 2)) + m for n, m in zip((400, 300, 200, 100), middles)])
    kinds = np.repeat(range(4), [400, 300, 200, 100])
    rows = spark.createDataFrame([(*map(float, p), int(k)) for p, k in zip(x, kinds)],
                                 "x double, y double, kind int")
    tree = fit_tree(rows, ("x", "y"))

    def placed(k: int) -> dict[int, int]:
        found = {(r["kind"], r["cluster"]) for r in tree.assign(rows, k).collect()}
        assert len(found) == 4
        return dict(found)

    assert placed(2) == {0: 0, 1: 0, 2: 1, 3: 1}
    assert placed(4) == {0: 0, 1: 1, 2: 2, 3: 3}
    for kind, summary in enumerate(tree.summaries(4)):
        own = x[kinds == kind]
        assert summary.rows == len(own)
        assert summary.mean == pytest.approx(own.mean(axis=0))
        assert summary.cost == pytest.approx(squares(own))


def test_tree_of_few_different_rows(spark):
    rows = spark.createDataFrame([(1.0,)] * 5 + [(2.0,)] * 3, "x double")
    tree = fit_tree(rows, ("x",))
    assert [(s.rows, s.mean.tolist()) for s in tree.summaries(2)] == [(5, [1.0]), (3, [2.0])]
    assert tree.leaves == 2
    with pytest.raises(ValueError, match="no rows"):
        fit_tree(rows.where("false"), ("x",))


def test_cluster_tree_splits_one_cluster_at_a_time(spark, small_dir):
    rows = frame(small_dir, LATEST, ["sample_id", *FEATS])
    x = rows[FEATS].to_numpy(np.float64)
    even = np.clip((x - np.sort(x, axis=0)[math.ceil(0.5 * len(x)) - 1]) / ranges(x), -3, 3)
    got = regions.cluster_tree(spark, small_dir).toPandas()
    before = {0: len(x)}
    for k in range(2, 8):
        now = got[got.clusters == k]
        assert now.cluster.tolist() == list(range(k))
        assert now.groupby("parent").rows.sum().to_dict() == before
        middle = (np.stack(now.means) * now.rows.to_numpy()[:, None]).sum(axis=0) / len(x)
        assert middle == pytest.approx(even.mean(axis=0), abs=1e-9)
        between = (now.rows.to_numpy() * ((np.stack(now.means) - middle) ** 2).sum(axis=1)).sum()
        assert now.cost.sum() + between == pytest.approx(squares(even))
        before = now.set_index("cluster").rows.to_dict()
