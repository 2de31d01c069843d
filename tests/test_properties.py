"""Laws the analyses obey, checked against brute-force NumPy on the test tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from cuvee import schema as S
from cuvee.functions.predicates import all_readings
from cuvee.operators import kmeans
from cuvee.operators.kmeans import KMeansModel, fit_until_stable, start_model, sweep_until_stable
from cuvee.operators.quantiles import exact_quantiles, target_rank
from cuvee.plans import clustering, curation, exports, features
from cuvee.sources import tables


def usable_matrix(folder: str) -> np.ndarray:
    cond = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in S.SELECTED)
    rows = duckdb.sql(f"SELECT {', '.join(S.SELECTED)} FROM '{folder}/wine_samples.parquet' "
                      f"WHERE {cond}").fetchall()
    return np.array(rows, dtype=np.float32).astype(np.float64)


def lloyd_until_stable(x: np.ndarray, centres: np.ndarray, cap: int = 20):
    prev = None
    updates = 0
    while True:
        d = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
        lab = d.argmin(1)
        if (prev is not None and (lab == prev).all()) or updates >= cap:
            return centres, lab, updates
        new = centres.copy()
        for c in range(len(centres)):
            if (lab == c).any():
                new[c] = x[lab == c].mean(0)
        prev, centres, updates = lab, new, updates + 1


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60),
       st.sampled_from([0.1, 0.25, 0.5, 0.75, 0.9, 1.0]))
def test_exact_quantiles_match_sorting(spark, values, p):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    # a tiny collect limit and accuracy force the bracket-narrowing rounds
    got = exact_quantiles(df, ["x"], [p], accuracy=20, max_collect=3)["x"][0]
    want = sorted(values)[target_rank(p, len(values)) - 1]
    assert got == want


def test_approx_quantiles_within_rank_error(spark, sf_dir):
    x = usable_matrix(sf_dir)
    got = features.robust_stats_approx(spark, sf_dir).collect()
    for r in got:
        col = np.sort(x[:, S.SELECTED.index(r["feature"])])
        n = len(col)
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            lo, hi = np.searchsorted(col, v, "left") + 1, np.searchsorted(col, v, "right")
            target = target_rank(p, n)
            assert v in col
            assert lo - 0.001 * n <= target <= hi + 0.001 * n
        assert r["iqr"] == r["q3"] - r["q1"]
    deciles = features.approx_feature_quantiles(spark, sf_dir).collect()
    assert len(deciles) == 63
    for f in S.SELECTED:
        vals = [r["value"] for r in sorted(deciles, key=lambda r: r["p"]) if r["feature"] == f]
        assert vals == sorted(vals)
    for r in deciles:
        cond = f"{r['feature']} IS NOT NULL AND NOT isnan({r['feature']})"
        col = np.sort(np.array(duckdb.sql(
            f"SELECT {r['feature']} FROM '{sf_dir}/wine_samples.parquet' WHERE {cond}"
        ).fetchall(), dtype=np.float32).astype(np.float64)[:, 0])
        n = len(col)
        lo = np.searchsorted(col, r["value"], "left") + 1
        hi = np.searchsorted(col, r["value"], "right")
        assert r["value"] in col
        assert lo - 0.001 * n <= target_rank(r["p"], n) <= hi + 0.001 * n


def test_until_stable_and_sweep_match_numpy(spark, sf_dir):
    x = usable_matrix(sf_dir)
    centre_table = tables.start_centres(spark, sf_dir)
    got = {r["cluster"]: r for r in clustering.kmeans_until_stable(spark, sf_dir).collect()}
    start = start_model(centre_table, "raw7_k2", S.SELECTED)
    centres, lab, updates = lloyd_until_stable(x, np.array(start.centres))
    for c in range(2):
        assert got[c]["updates"] == updates
        assert got[c]["rows"] == int((lab == c).sum())
        assert got[c]["centre"] == pytest.approx(list(centres[c]), rel=1e-9)
    sweep = {r["k"]: r for r in clustering.elbow_k_sweep(spark, sf_dir).collect()}
    for k in (2, 3, 5):
        s = start_model(centre_table, f"raw7_k{k}", S.SELECTED)
        c, lab, u = lloyd_until_stable(x, np.array(s.centres))
        cost = sum(((x[lab == j] - c[j]) ** 2).sum() for j in range(k))
        assert sweep[k]["updates"] == u
        assert sweep[k]["cost"] == pytest.approx(cost, rel=1e-9)
        assert sweep[k]["smallest"] == min(int((lab == j).sum()) for j in range(k))


def test_shared_sweep_equals_separate_runs(spark):
    rng = np.random.default_rng(3)
    pts = spark.createDataFrame([tuple(map(float, r)) for r in rng.normal(size=(200, 2))],
                                "a double, b double")
    starts = [KMeansModel(("a", "b"), tuple(tuple(map(float, c)) for c in rng.normal(size=(k, 2))))
              for k in (2, 3, 4)]
    together = sweep_until_stable(pts, starts, 20)
    for s, t in zip(starts, together):
        alone = fit_until_stable(pts, s, 20)
        assert np.allclose(alone.model.centres, t.model.centres, rtol=1e-12)
        assert alone.updates == t.updates and alone.rows == t.rows


def test_models_settle_where_plain_updates_do(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "OPEN_ROWS", 300)       # so that several scans are needed
    x = np.random.default_rng(4).normal(size=(4000, 2))
    pts = spark.createDataFrame(x.tolist(), "a double, b double").cache()
    starts = [KMeansModel(("a", "b"), tuple(map(tuple, x[:k].tolist()))) for k in (1, 3, 5)]
    for start, model in zip(starts, kmeans.settled(pts, starts)):
        centres, lab = np.array(start.centres), None
        while True:
            new = ((x[:, None] - centres[None]) ** 2).sum(-1).argmin(1)
            if lab is not None and (new == lab).all():
                break
            lab = new
            centres = np.array([x[lab == c].mean(axis=0) for c in range(len(centres))])
        assert np.allclose(model.centres, centres, rtol=1e-9)


def test_silhouette_matches_pairwise_definition(spark, small_dir):
    x = usable_matrix(small_dir)
    model = clustering.fixed_start_fit(spark, small_dir).model
    c = np.array(model.centres)
    lab = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
    d = ((x[:, None, :] - x[None]) ** 2).sum(-1)
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        n = own.sum()
        if n == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (n - 1)
        b = min(d[i, lab == j].mean() for j in set(lab) if j != lab[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    got = clustering.silhouette(spark, small_dir).collect()[0]["silhouette"]
    assert got == pytest.approx(float(np.mean(s)), rel=1e-9)


def test_scaled_silhouette_in_both_spaces(spark, sf_dir):
    r = clustering.silhouette_scaled_fit(spark, sf_dir).collect()[0]
    assert -1 <= r["scaled_space"] <= 1 and -1 <= r["raw_space"] <= 1


def test_upsert_is_idempotent_and_keeps_newest(spark, sf_dir, tmp_path):
    loads = tables.wine_samples(spark, sf_dir)
    table_dir = str(tmp_path / "curated")
    first = curation.upsert_latest(spark, table_dir, loads)
    n = first.count()
    again = curation.upsert_latest(spark, table_dir, loads)
    assert again.count() == n
    assert again.exceptAll(first).isEmpty()
    older = loads.withColumn("loaded_at", loads["loaded_at"] - F.expr("INTERVAL 1 DAY"))
    third = curation.upsert_latest(spark, table_dir, older)
    assert third.exceptAll(first).isEmpty()


def test_ingest_rerun_adds_nothing(spark, sf_dir, tmp_path):
    lines = tables.sample_lines(spark, sf_dir)
    target = str(tmp_path / "exports")
    first = exports.ingest(spark, lines, target).count()
    second = exports.ingest(spark, lines, target).count()
    assert first == second > 0
    assert spark.read.parquet(f"{target}/quarantine").count() > 0


def test_grade_export_round_trip_and_rewrite(spark, odd_dir, tmp_path):
    samples = tables.wine_samples(spark, odd_dir)
    path = str(tmp_path / "by_grade")
    curation.write_by_grade(samples, path)
    curation.write_by_grade(samples, path)
    back = curation.read_by_grade(spark, path, samples)
    assert back.count() == samples.count()
    assert back.exceptAll(samples).isEmpty() and samples.exceptAll(back).isEmpty()
    grades = {r[0] if r[0] is None or not math.isnan(r[0]) else "nan"
              for r in back.select(S.GRADE).distinct().collect()}
    assert None in grades and "nan" in grades


def test_model_tables_score_identically(spark, sf_dir, tmp_path):
    fit = clustering.fixed_start_fit(spark, sf_dir)
    path = str(tmp_path / "centres")
    fit.model.to_table(spark).write.parquet(path)
    again = KMeansModel.from_table(spark.read.parquet(path), S.SELECTED)
    rows = tables.wine_samples(spark, sf_dir).where(all_readings(S.SELECTED))
    a = fit.model.assign(rows).select("sample_id", "loaded_at", "cluster")
    b = again.assign(rows).select("sample_id", "loaded_at", "cluster")
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("values", [[1.0] * 10 + [2.0] * 10, [1.0] * 7 + [2.0] * 6 + [3.0] * 7,
                                    [5.0] * 20, [float(i % 4) for i in range(41)]])
def test_exact_quantiles_settle_on_common_values(spark, values):
    from cuvee.operators.quantiles import exact_quantiles, target_rank

    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.25, 0.5, 0.75]
    got = exact_quantiles(df, ["x"], probs, accuracy=20, max_collect=3)["x"]
    assert got == [sorted(values)[target_rank(p, len(values)) - 1] for p in probs]
