"""Monthly winery models against plain NumPy, with later months added in a second call."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cuvee import schema as S
from cuvee.operators.kmeans import start_model
from cuvee.plans import winery_models
from cuvee.sources import tables


def test_winery_models_follow_each_month(spark, small_dir, tmp_path):
    feats = list(S.SELECTED)
    # The latest loads are enough here: every month is a round of its own.
    samples = tables.wine_samples(spark, small_dir).where(F.col("loaded_at") >= "2026-03-01")
    start = start_model(tables.start_centres(spark, small_dir), "raw7_k2", feats)
    df = samples.select("winery_code", "loaded_at", *feats).toPandas().dropna(subset=feats)
    df["winery"], df["month"] = df.winery_code.str.strip().str.upper(), df.loaded_at.dt.to_period("M")
    models: dict = {}
    want = {}

    def give(name, x):
        centres, totals = models.setdefault(name, [np.array(start.centres), np.zeros(2)])
        lab = ((x[:, None] - centres[None]) ** 2).sum(-1).argmin(1)
        counts = np.bincount(lab, minlength=2)
        moved = centres.copy()
        for c in range(2):
            if counts[c]:
                moved[c] = (centres[c] * totals[c] + x[lab == c].sum(0)) / (totals[c] + counts[c])
        models[name] = [moved, totals + counts]
        return counts

    for month, rows in df.groupby("month"):
        give(None, rows[feats].to_numpy(np.float64))
        for winery, own in rows.groupby("winery"):
            counts = give(winery, own[feats].to_numpy(np.float64))
            for c in range(2):
                centre, total = models[winery][0][c], models[winery][1][c]
                drift = np.linalg.norm(centre - models[None][0][c]) if total else None
                want[winery, month, c] = (counts[c], total, centre, drift)
    kept = str(tmp_path / "models")
    winery_models.refresh_wineries(samples.where(F.col("loaded_at") < "2026-07-01"), start, kept)
    got = winery_models.refresh_wineries(samples, start, kept).collect()
    assert len(got) == len(want) > 100
    for r in got:
        rows, total, centre, drift = want[r["winery_code"], pd.Period(r["month"], "M"), r["cluster"]]
        assert (r["rows"], r["total_rows"]) == (rows, total)
        assert r["centre"] == pytest.approx(centre, rel=1e-9)
        assert r["drift"] == (None if drift is None else pytest.approx(drift, rel=1e-6, abs=1e-9))
    none = winery_models.refresh_wineries(samples.where("false"), start, str(tmp_path / "none"))
    assert none.count() == 0
