"""Filled-in readings and ranges of chance against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from cuvee import schema as S
from cuvee.operators import missing, resampling
from cuvee.operators.kmeans import KMeansModel, start_model
from cuvee.plans import certainty
from cuvee.sources import tables
from test_grade_analyses import LATEST, frame, lloyd


def log_likelihood(x: np.ndarray, means: np.ndarray, cov: np.ndarray) -> float:
    total = 0.0
    for row in x:
        has = ~np.isnan(row)
        if has.any():
            part, off = cov[np.ix_(has, has)], row[has] - means[has]
            total -= (np.linalg.slogdet(part)[1] + off @ np.linalg.solve(part, off)
                      + has.sum() * np.log(2 * np.pi)) / 2
    return total


@pytest.fixture(scope="module")
def gappy(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(size=(400, 3)) @ np.array([[1, 0.8, 0], [0, 0.5, 0.3], [0, 0, 100.0]]) + [5, -3, 1e4]
    x[draw.random(x.shape) < 0.25] = np.nan
    x[:3] = np.nan
    rows = [(i, *[None if np.isnan(v) and i % 2 else float(v) for v in r], "x") for i, r in enumerate(x)]
    return x, spark.createDataFrame(rows, "id int, a double, b double, c double, filled string").drop("filled")


def test_the_fitted_distribution_is_the_likeliest(gappy):
    x, table = gappy
    model = missing.fit_normal(table, ("a", "b", "c"))
    best = log_likelihood(x, model.means, model.covariance)
    scale = np.sqrt(model.covariance.diagonal())
    for i in range(3):
        for step in (-1e-3, 1e-3):
            moved = model.means.copy()
            moved[i] += step * scale[i]
            assert log_likelihood(x, moved, model.covariance) < best
            for j in range(i, 3):
                cov = model.covariance.copy()
                cov[i, j] += step * scale[i] * scale[j]
                cov[j, i] = cov[i, j]
                assert log_likelihood(x, model.means, cov) < best


def test_gaps_get_expected_values_and_readings_stay(spark, gappy, tmp_path):
    x, table = gappy
    fitted = missing.fit_normal(table, ("a", "b", "c"))
    fitted.to_table(spark).write.parquet(f"{tmp_path}/model")
    model = missing.NormalModel.from_table(spark.read.parquet(f"{tmp_path}/model"))
    for r in model.fill(table).collect():
        row, has = x[r["id"]], ~np.isnan(x[r["id"]])
        want = row.copy()
        off = np.linalg.solve(model.covariance[np.ix_(has, has)], row[has] - model.means[has])
        want[~has] = model.means[~has] + model.covariance[np.ix_(~has, has)] @ off
        assert r["filled"] == (~has).sum()
        assert [r["a"], r["b"], r["c"]] == pytest.approx(want, rel=1e-9)
        assert all(v == w for v, w, h in zip((r["a"], r["b"], r["c"]), row, has) if h)


def test_incomplete_samples_are_clustered(spark, small_dir):
    feats = list(S.MEASUREMENTS)
    df = frame(small_dir, LATEST, []).sort_values("sample_id")
    got = certainty.cluster_incomplete_samples(spark, small_dir).toPandas().sort_values("sample_id")
    assert got.sample_id.tolist() == df.sample_id.tolist()
    assert got.filled.tolist() == df[feats].isna().sum(axis=1).tolist() and got.filled.max() > 0
    x = got[feats].to_numpy()
    start = start_model(tables.start_centres(spark, small_dir), "raw11_k2", feats)
    assert got.cluster.tolist() == lloyd(x, start.centres)[1].tolist()


def test_draws_are_poisson_and_independent():
    weights = resampling.draws(np.arange(4000, dtype=np.int64), 50, resampling._poisson_table())
    assert weights.shape == (4000, 50)
    assert weights.mean() == pytest.approx(1, abs=0.01) and weights.var() == pytest.approx(1, abs=0.03)
    assert np.abs(np.corrcoef(weights.T) - np.eye(50)).max() < 0.08


def test_ranges_match_a_plain_bootstrap(spark, small_dir):
    df = frame(small_dir, LATEST, S.SELECTED)
    x, q = df[list(S.SELECTED)].to_numpy(np.float64), df[S.GRADE].to_numpy(np.float64)
    start = start_model(tables.start_centres(spark, small_dir), "raw7_k2", S.SELECTED)

    def shares(rows: np.ndarray) -> np.ndarray:
        lab, g = lloyd(x[rows], start.centres)[1], q[rows]
        cells = np.array([((g < 6) & (lab == 0)).sum(), ((g < 6) & (lab == 1)).sum(),
                          ((g >= 6) & (lab == 0)).sum(), ((g >= 6) & (lab == 1)).sum()])
        return cells / cells.sum()

    draw = np.random.default_rng(1)
    drawn = np.array([shares(draw.integers(0, len(x), len(x))) for _ in range(1500)])
    low, high = np.quantile(drawn, [0.025, 0.975], axis=0)
    got = certainty.threshold_count_ranges(spark, small_dir).collect()
    assert [r["cell"] for r in got] == list(resampling.CELLS)
    assert [r["share"] for r in got] == pytest.approx(shares(np.arange(len(x))))
    for r, a, b in zip(got, low, high):
        assert abs(r["lower"] - a) < (b - a) / 5 and abs(r["upper"] - b) < (b - a) / 5


def test_ranges_of_few_or_no_rows(spark):
    start = KMeansModel(("x",), ((0.0,), (10.0,)))
    rows = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, None)], "id int, x double, quality double")
    counts = resampling.resampled_cells(rows, start, "id", "quality", replicates=10)
    assert (counts[:, 1:] == 0).all() and counts[:, 0].max() > 0
    none = resampling.resampled_cells(rows.where("false"), start, "id", "quality", replicates=10)
    assert resampling.share_ranges(none) == [(None, None)] * 4


def test_totals_of_all_rows_are_added_up_once(spark):
    rows = spark.createDataFrame([(1, 0, 1.0), (2, 1, 9.0)], "key bigint, side int, x0 double")
    centres = np.repeat(np.array([[[0.0], [10.0]]]), 5, axis=0)
    whole = resampling._pass(rows, 1, centres, whole=True)
    assert whole.shape == (5, 4) and (resampling._pass(rows, 1, centres) == whole[:, :2]).all()
