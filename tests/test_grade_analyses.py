"""The grade analyses, the monthly model and the export analysis against NumPy."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from cuvee import schema as S
from cuvee.operators.kmeans import start_model
from cuvee.operators.similar import nearest_rows
from cuvee.plans import grades, refresh
from cuvee.sources import tables


def lloyd(x: np.ndarray, centres: np.ndarray, updates: int = 5) -> tuple[np.ndarray, np.ndarray]:
    centres = np.array(centres, dtype=np.float64)
    for _ in range(updates):
        lab = ((x[:, None] - centres[None]) ** 2).sum(-1).argmin(1)
        centres = np.array([x[lab == c].mean(0) if (lab == c).any() else centres[c]
                            for c in range(len(centres))])
    return centres, ((x[:, None] - centres[None]) ** 2).sum(-1).argmin(1)


def pairwise_silhouette(x: np.ndarray, lab: np.ndarray) -> float:
    d = ((x[:, None] - x[None]) ** 2).sum(-1)
    own = np.array([d[i, lab == lab[i]].sum() / max((lab == lab[i]).sum() - 1, 1) for i in range(len(x))])
    other = np.array([d[i, lab != lab[i]].mean() for i in range(len(x))])
    return float(((other - own) / np.maximum(own, other)).mean())


def ranges(x: np.ndarray) -> np.ndarray:
    s, n = np.sort(x, axis=0), len(x)
    return s[math.ceil(0.75 * n) - 1] - s[math.ceil(0.25 * n) - 1]


def frame(folder: str, sql: str, columns) -> pd.DataFrame:
    df = duckdb.sql(sql.format(t=folder)).df()
    return df.dropna(subset=list(columns)).reset_index(drop=True)


LATEST = ("SELECT * FROM '{t}/wine_samples.parquet' QUALIFY row_number() OVER "
          "(PARTITION BY sample_id ORDER BY loaded_at DESC) = 1")


def test_grade_predictions(spark, small_dir, tmp_path):
    feats = list(S.SELECTED)
    train = frame(small_dir, LATEST, [S.GRADE, *feats])
    test = frame(small_dir, "SELECT i.*, r.quality FROM (SELECT DISTINCT * FROM "
                 "'{t}/incoming_samples.parquet') i JOIN (SELECT * FROM '{t}/tasting_results.parquet' "
                 "QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY tasted_at DESC) = 1) r "
                 "USING (sample_id)", [S.GRADE, *feats])
    x, y = train[feats].to_numpy(np.float64), train[S.GRADE].to_numpy(np.float64)
    tx, ty = test[feats].to_numpy(np.float64), test[S.GRADE].to_numpy(np.float64)
    start = start_model(tables.start_centres(spark, small_dir), "raw7_k2", S.SELECTED)
    centres, lab = lloyd(x, start.centres)
    means = np.array([y[lab == c].mean() for c in range(2)])
    centre = x.mean(0)
    w = np.linalg.lstsq(np.c_[(x - centre) / x.std(0), np.ones(len(x))], y, rcond=None)[0]
    want = {"mean": np.full(len(ty), y.mean()),
            "cluster": means[((tx[:, None] - centres[None]) ** 2).sum(-1).argmin(1)],
            "linear": np.c_[(tx - centre) / x.std(0), np.ones(len(tx))] @ w}
    out = str(tmp_path / "check")
    got = {r["model"]: r for r in grades.grade_prediction_check(spark, small_dir, out).collect()}
    assert set(got) == set(want)
    for name, p in want.items():
        assert got[name]["samples"] == len(ty)
        assert got[name]["mae"] == pytest.approx(np.abs(p - ty).mean(), rel=1e-7)
        assert got[name]["rmse"] == pytest.approx(np.sqrt(((p - ty) ** 2).mean()), rel=1e-7)
        assert got[name]["same_side"] == pytest.approx(((p < 6) == (ty < 6)).mean())
    models = grades.GradeModels.read(spark, f"{out}/models")
    sample = tables.distinct_incoming(spark, small_dir, S.SELECTED)
    again = sample.select("sample_id", models.predictions()["linear"].alias("p"))
    kept = spark.read.parquet(f"{out}/predictions").where("model = 'linear'")
    assert kept.join(again, "sample_id").where("prediction <> p").count() == 0


def test_nearest_rows_equal_all_pairs(spark, monkeypatch):
    from cuvee.operators import similar

    monkeypatch.setattr(similar, "BOX_ROWS", 40)
    monkeypatch.setattr(similar, "MOST_LEVELS", 3)      # so that boxes are dealt to parts
    monkeypatch.setattr(similar, "BLOCK_ROWS", 25)
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(900, 3)), 1)
    x[:200] = x[0]                                      # many equal rows
    q = np.vstack([np.round(rng.normal(size=(150, 3)), 1), [[50.0, 0.0, 0.0]], x[:1]])

    def table(v):
        return spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(v)],
                                     "id bigint, a double, b double, c double")

    got = nearest_rows(table(q), table(x), ["a", "b", "c"], 5).collect()
    found = {(r["query_id"], r["rank"]): (r["found_id"], r["distance"]) for r in got}
    assert len(found) == 5 * len(q)
    for i, p in enumerate(q):
        d2 = np.zeros(len(x))
        for axis in range(3):
            d2 += (p[axis] - x[:, axis]) ** 2
        for rank, j in enumerate(np.lexsort((np.arange(len(x)), d2))[:5], 1):
            assert found[i, rank] == (j, pytest.approx(math.sqrt(d2[j])))
    few = nearest_rows(table(q[:2]), table(x[:3]), ["a", "b", "c"], 5)
    assert few.count() == 6
    assert nearest_rows(table(q[:2]), table(x[:0]), ["a", "b", "c"], 5).count() == 0


def test_a_search_leaves_out_most_of_the_rows(monkeypatch):
    from cuvee.operators import similar

    compared = []
    exact = similar._exact
    monkeypatch.setattr(similar, "_exact", lambda q, x: compared.append(x.size // 3) or exact(q, x))
    rng = np.random.default_rng(8)
    x, q = rng.normal(size=(40_000, 3)), rng.normal(size=(500, 3))
    x[7] = np.inf                                       # made-up faulty readings
    x[8], q[0] = 1e30, [40.0, 0.0, 0.0]
    found, d2 = similar.nearest_in_box(q, np.full(500, np.inf), np.arange(40_000), x, 5)
    assert sum(compared) < 500 * 100
    boxes = similar.fit_boxes(x[9:], 10)
    assert len(boxes.within(q, d2[:, 4])[0]) < 500 * 30
    for p, ids in zip(q, found):
        assert ids.tolist() == np.argsort(((p - x) ** 2).sum(axis=1))[:5].tolist()


def test_measurement_dropout(spark, small_dir):
    feats = list(S.MEASUREMENTS)
    df = frame(small_dir, "SELECT * FROM '{t}/wine_samples.parquet'", feats)
    x, y = df[feats].to_numpy(np.float64), df[S.GRADE].to_numpy(np.float64)
    r = ranges(x)
    start = np.array(start_model(tables.start_centres(spark, small_dir), "raw11_k2", feats).centres)
    got = {g["left_out"]: g for g in grades.measurement_dropout_analysis(spark, small_dir).collect()}
    assert set(got) == {"none", *feats}
    for left in ("none", "alcohol", "total_sulfur_dioxide"):
        keep = [i for i, f in enumerate(feats) if f != left]
        v = (x / r)[:, keep]
        _, lab = lloyd(v, (start / r)[:, keep])
        g = got[left]
        assert (g["low_in"], g["low_out"], g["high_in"], g["high_out"]) == tuple(
            int((side & (lab == 0 if inside else lab != 0)).sum())
            for side in (y < 6, y >= 6) for inside in (True, False))
        assert g["silhouette"] == pytest.approx(pairwise_silhouette(v, lab), rel=1e-8)


def test_monthly_models_go_on_where_they_stopped(spark, small_dir, tmp_path):
    feats = list(S.SELECTED)
    df = frame(small_dir, "SELECT *, CAST(date_trunc('month', timezone('UTC', loaded_at)) AS DATE) AS m "
               "FROM '{t}/wine_samples.parquet'", feats)
    start = start_model(tables.start_centres(spark, small_dir), "raw7_k2", S.SELECTED)
    centres, sums, n = np.array(start.centres), np.zeros((2, 7)), np.zeros(2)
    want = {}
    for month, part in df.groupby("m"):
        x = part[feats].to_numpy(np.float64)
        lab = ((x[:, None] - centres[None]) ** 2).sum(-1).argmin(1)
        for c in range(2):
            old = centres[c].copy()
            sums[c] += x[lab == c].sum(0)
            n[c] += (lab == c).sum()
            if n[c]:
                centres[c] = sums[c] / n[c]
            want[pd.Timestamp(month).date(), c] = (int((lab == c).sum()), int(n[c]), centres[c].copy(),
                                                   float(np.linalg.norm(centres[c] - old)))
    samples = tables.wine_samples(spark, small_dir)
    kept = str(tmp_path / "models")
    refresh.refresh_months(samples.where("loaded_at < '2026-06-01'"), start, kept)
    rows = refresh.refresh_months(samples, start, kept).collect()
    assert len(rows) == len(want)
    for r in rows:
        given, total, centre, shift = want[r["month"], r["cluster"]]
        assert (r["rows"], r["total_rows"]) == (given, total)
        assert r["centre"] == pytest.approx(centre, rel=1e-9)
        assert r["shift"] == pytest.approx(shift, rel=1e-6, abs=1e-9)


def test_csv_files_are_analysed_from_the_command_line(spark, tmp_path, monkeypatch):
    from cuvee import cli

    header = ";".join(f'"{n}"' for n in S.LAB_HEADER_NAMES)
    # made-up readings: low grades with little alcohol, high grades with much
    lines = [";".join(["7", "0.3", "0.3", "2", "0.05", "30", "100", "0.99", "3.2", "0.5",
                       str((9 if i % 2 else 13) + i / 100), str(5 if i % 2 else 7)]) for i in range(40)]
    (tmp_path / "lab.csv").write_text("\n".join([header, *lines]) + "\n")
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    out = tmp_path / "out"
    cli.main(["analyse", "--csv", str(tmp_path / "lab.csv"), "--out", str(out),
              "--features", "alcohol,ph,density", "--scaling", "mean", "--score-raw"])
    counts = spark.read.parquet(f"{out}/threshold_counts").collect()[0]
    assert tuple(counts) == (20, 0, 0, 20)
    assert spark.read.parquet(f"{out}/points_2d").columns == ["pc1", "pc2", "cluster", "band"]


def test_stored_models_score_alike(spark, small_dir, tmp_path):
    from cuvee.operators.pca import Components, fit_pca
    from cuvee.operators.scaling import MeanCentre, RobustStats, fit_mean, fit_robust
    from cuvee.plans.common import usable

    rows = usable(tables.wine_samples(spark, small_dir)).select(*S.SELECTED)
    pcs, scaler, mean = fit_pca(rows, S.SELECTED), fit_robust(rows, S.SELECTED), fit_mean(rows, S.SELECTED)
    pcs.to_model_table(spark).write.parquet(f"{tmp_path}/components")
    scaler.to_table(spark).write.parquet(f"{tmp_path}/scaler")
    mean.to_table(spark).write.parquet(f"{tmp_path}/mean")
    again = Components.from_model_table(spark.read.parquet(f"{tmp_path}/components"))
    assert (again.features, again.eigenvalues, again.means) == (pcs.features, pcs.eigenvalues, pcs.means)
    assert (again.loadings == pcs.loadings).all()
    assert RobustStats.from_table(spark.read.parquet(f"{tmp_path}/scaler"), S.SELECTED) == scaler
    assert MeanCentre.from_table(spark.read.parquet(f"{tmp_path}/mean"), S.SELECTED) == mean
