"""Ordered grades, outlier-proof components, chance tables and day summaries against NumPy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cuvee import schema as S
from cuvee.operators import ordinal, summaries
from cuvee.operators.core import fit_core
from cuvee.operators.kmeans import start_model
from cuvee.plans import certainty, features, grades
from cuvee.sources import tables
from test_grade_analyses import LATEST, frame

FEATS = list(S.SELECTED)


def log_likelihood(x, grade, thresholds, weights) -> float:
    ends = np.concatenate([[-np.inf], thresholds, [np.inf]])
    with np.errstate(over="ignore"):
        up_to = 1 / (1 + np.exp(x @ weights - ends[:, None]))
    return float(np.log(up_to[grade + 1, range(len(x))] - up_to[grade, range(len(x))]).sum())


def test_slope_and_curvature_are_those_of_the_likelihood():
    draw = np.random.default_rng(0)
    x, grade = draw.normal(size=(40, 2)), draw.integers(0, 4, 40)
    at, g = np.array([-1.0, 0.2, 1.5, 0.3, -0.7]), 3
    sums = ordinal.likelihood_sums(x, grade, at[:g], at[g:])
    slope, curve = sums[1:6], sums[6:].reshape(5, 5)
    assert sums[0] == pytest.approx(log_likelihood(x, grade, at[:g], at[g:]))
    for i in range(5):
        step = np.eye(5)[i] * 1e-6
        up, down = (ordinal.likelihood_sums(x, grade, (at + s)[:g], (at + s)[g:]) for s in (step, -step))
        assert slope[i] == pytest.approx((up[0] - down[0]) / 2e-6, abs=1e-5)
        assert curve[i] == pytest.approx((up[1:6] - down[1:6]) / 2e-6, abs=1e-5)


def test_grade_forecasts_come_from_the_likeliest_model(spark, small_dir):
    train = frame(small_dir, LATEST, [S.GRADE, *FEATS])
    rows = spark.createDataFrame(train[[S.GRADE, *FEATS]].astype(float))
    model = ordinal.fit_ordered(rows, FEATS, S.GRADE)
    x = train[FEATS].to_numpy(np.float64)
    known = np.unique(train[S.GRADE])
    grade = np.searchsorted(known, train[S.GRADE])
    assert list(model.grades) == known.tolist()
    a, b = np.array(model.thresholds), np.array(model.weights)
    best = log_likelihood(x, grade, a, b)
    sd = x.std(axis=0)
    for i in range(len(a)):
        assert all(log_likelihood(x, grade, a + s * np.eye(len(a))[i], b) < best for s in (-1e-3, 1e-3))
    for i in range(len(b)):
        move = np.eye(len(b))[i] / sd[i] * 1e-3
        shift = move @ x.mean(axis=0)           # turn about the middle, not the origin
        assert all(log_likelihood(x, grade, a + s * shift, b + s * move) < best for s in (-1, 1))
    got = grades.ordered_grade_forecast(spark, small_dir).toPandas().set_index("sample_id").sort_index()
    new = (tables.incoming_samples(spark, small_dir).select("sample_id", *FEATS).distinct().toPandas()
           .dropna().set_index("sample_id").sort_index())
    assert got.index.tolist() == new.index.tolist()
    up_to = 1 / (1 + np.exp((new.to_numpy(np.float64) @ b)[:, None] - np.append(a, np.inf)))
    chances = np.diff(up_to, prepend=0)
    assert got.grade.tolist() == known[chances.argmax(axis=1)].tolist()
    assert got.expected.to_numpy() == pytest.approx(chances @ known, rel=1e-6)
    assert got.high.to_numpy() == pytest.approx(chances[:, known >= 6].sum(axis=1), rel=1e-5, abs=1e-9)


def test_a_single_grade_is_certain(spark):
    rows = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0)], "quality double, x double")
    model = ordinal.fit_ordered(rows, ["x"], "quality")
    assert rows.select(model.chances().alias("p")).first()["p"] == [1.0]
    with pytest.raises(ValueError, match="no graded rows"):
        ordinal.fit_ordered(rows.where("false"), ["x"], "quality")


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_components_of_the_core(spark, request, data):
    folder = request.getfixturevalue(data)
    df = frame(folder, LATEST, FEATS).sort_values("sample_id")
    x = df[FEATS].to_numpy(np.float64)
    core = np.ones(len(x), bool)
    while True:
        m, s = x[core].mean(axis=0), np.cov(x[core].T)
        away = np.sqrt(np.einsum("ij,jk,ik->i", x - m, np.linalg.inv(s), x - m))
        new = away <= np.sort(away)[math.ceil(0.75 * len(x)) - 1]
        if (new == core).all():
            break
        core = new
    vectors = np.linalg.eigh(s)[1][:, ::-1][:, :3]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), range(3)])
    got = certainty.outlier_proof_components(spark, folder).toPandas().sort_values("sample_id")
    assert got.sample_id.tolist() == df.sample_id.tolist()
    assert got.core.tolist() == core.tolist()
    assert got.distance.to_numpy() == pytest.approx(away, rel=1e-6)
    assert got[["pc1", "pc2", "pc3"]].to_numpy() == pytest.approx(x @ vectors, rel=1e-6, abs=1e-6)


def test_an_outlier_does_not_tilt_the_core(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(200, 2)) * [5, 1]
    x[:20] = [0, 1000]                          # made-up faulty readings
    rows = spark.createDataFrame(x.tolist(), "a double, b double").cache()
    assert abs(fit_core(rows, ["a", "b"]).components(1).loadings[0, 0]) > 0.98


@pytest.mark.parametrize("edge_rows", [0, 40, 100_000])
def test_the_core_settles_in_few_scans(spark, monkeypatch, edge_rows):
    from cuvee.operators import core

    scans = []
    scan = core._scan
    monkeypatch.setattr(core, "_scan", lambda *a: scans.append(1) or scan(*a))
    monkeypatch.setattr(core, "EDGE_ROWS", edge_rows)
    draw = np.random.default_rng(4)
    x = np.column_stack([draw.standard_t(3, size=(600, 2)).round(1), np.full(600, 0.1)])
    x[:200] = x[0]                              # many equal rows
    held = np.ones(600, bool)
    while True:
        m, s = x[held, :2].mean(axis=0), np.cov(x[held, :2].T)
        away = np.einsum("ij,jk,ik->i", x[:, :2] - m, np.linalg.inv(s), x[:, :2] - m).round(12)
        new = away <= np.sort(away)[449]
        if (new == held).all():
            break
        held = new
    rows = spark.createDataFrame(x.tolist(), "a double, b double, c double").cache()
    found = fit_core(rows, ["a", "b", "c"])
    assert found.spread.rows == held.sum() == rows.where(found.holds()).count()
    assert found.spread.matrix[:2, :2] == pytest.approx(s) and not found.spread.matrix[2].any()
    assert edge_rows < 100_000 or len(scans) == 1
    flat = fit_core(rows.where("a is null or true").selectExpr("1D AS a", "2D AS b"), ["a", "b"])
    assert flat.spread.rows == 600 and flat.limit == 0


def test_gaps_to_chance_match_a_plain_simulation(spark, small_dir):
    x = frame(small_dir, "SELECT * FROM '{t}/wine_samples.parquet'", FEATS)[FEATS].to_numpy(np.float64)
    sets = tables.start_centres(spark, small_dir)

    def cost(x: np.ndarray, centres: np.ndarray) -> float:
        before = None
        for update in range(21):
            d = ((x[:, None] - centres[None]) ** 2).sum(-1)
            lab = d.argmin(1)
            if update == 20 or (before is not None and (lab == before).all()):
                return d.min(1).sum()
            before = lab
            centres = np.array([x[lab == c].mean(0) if (lab == c).any() else centres[c]
                                for c in range(len(centres))])

    got = certainty.cluster_count_against_chance(spark, small_dir).collect()
    draw = np.random.default_rng(9)
    chance = [draw.multivariate_normal(x.mean(axis=0), np.cov(x.T), len(x)) for _ in range(40)]
    for r in got:
        start = np.array(start_model(sets, f"raw7_k{r['k']}", FEATS).centres)
        assert r["cost"] == pytest.approx(cost(x, start), rel=1e-9)
        want = np.mean([np.log(cost(t, start)) for t in chance]) - np.log(r["cost"])
        assert r["gap"] == pytest.approx(want, abs=0.05)
    assert [r["k"] for r in got if r["chosen"]] == [max(got, key=lambda r: r["gap"])["k"]]


def test_rolling_ranges_come_from_day_summaries(spark, small_dir, tmp_path):
    samples = tables.wine_samples(spark, small_dir)
    df = samples.select("loaded_at", *FEATS).toPandas().dropna()
    month = df.loaded_at.dt.to_period("M")
    kept = str(tmp_path / "days")
    cut = dt.datetime(2025, 3, 10)
    summaries.add_days(samples.where(F.col("loaded_at") < F.lit(cut)), "loaded_at", FEATS, kept)
    got = features.rolling_scaler_ranges(spark, small_dir, kept).collect()      # adds the later days
    assert len(got) == len(FEATS) * month.nunique()

    def close(value: float, p: float, values: np.ndarray) -> bool:
        n, rank = len(values), math.ceil(p * len(values))
        low, high = np.searchsorted(values, [value, np.nextafter(value, np.inf)])
        return low < high and low + 1 - rank <= math.ceil(n / 1000) and rank - high <= math.ceil(n / 1000)

    for r in got:
        this = pd.Period(r["month"], "M")
        part = np.sort(df[(month <= this) & (month > this - 12)][r["feature"]].to_numpy(np.float64))
        assert r["rows"] == len(part) and r["iqr"] == r["q3"] - r["q1"]
        assert all(close(r[c], p, part) for c, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)))
    daily = spark.read.parquet(kept)
    assert daily.groupBy("day", "feature").count().where("count > 1").count() == 0
    year = summaries.period_ranges(daily, dt.date(2024, 1, 1), dt.date(2024, 12, 31)).collect()
    part = df[df.loaded_at.dt.year == 2024]
    assert len(year) == len(FEATS)
    assert all(r["rows"] == len(part) and close(r["median"], 0.5, np.sort(part[r["feature"]].to_numpy(float)))
               for r in year)


def test_chance_tables_that_agree_are_not_drawn_again(monkeypatch):
    from cuvee.operators import chance

    for differ, want in ((0.001, [2]), (0.1, [2, chance.TABLES])):
        drawn = []

        def costs(spark, like, starts, tables=chance.TABLES, differ=differ, drawn=drawn):
            drawn.append(tables)
            return np.exp(np.arange(tables)[:, None] % 2 * differ + np.zeros((1, 3)))

        monkeypatch.setattr(chance, "chance_costs", costs)
        assert chance.expected_logs(None, None, []) == pytest.approx([differ / 2] * 3)
        assert drawn == want
