"""Brute-force NumPy checks of the analyses that have no reference SQL."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from cuvee import schema as S
from cuvee.operators.kmeans import start_model
from cuvee.operators.quantiles import target_rank
from cuvee.plans import clustering
from cuvee.sources import tables

USABLE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in S.SELECTED)


def frame(folder: str, table: str = "wine_samples", cols: str = "*", where: str = USABLE):
    return duckdb.sql(f"SELECT {cols} FROM '{folder}/{table}.parquet' WHERE {where}").df()


def matrix(df) -> np.ndarray:
    return df[list(S.SELECTED)].to_numpy(dtype=np.float32).astype(np.float64)


def components(x: np.ndarray, p: int = 3) -> tuple[np.ndarray, np.ndarray]:
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    vals, vecs = vals[::-1], vecs[:, ::-1][:, :p].copy()
    for j in range(p):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs


def exact_ranges(x: np.ndarray) -> np.ndarray:
    s = np.sort(x, axis=0)
    n = len(x)
    q1, q3 = s[target_rank(0.25, n) - 1], s[target_rank(0.75, n) - 1]
    return q3 - q1


def lloyd(x: np.ndarray, c: np.ndarray, updates: int = 5):
    for _ in range(updates):
        lab = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        c = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(len(c))])
    return c, ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)


def silhouette(x: np.ndarray, lab: np.ndarray) -> float:
    d = ((x[:, None, :] - x[None]) ** 2).sum(-1)
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        n = own.sum()
        if n == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (n - 1)
        b = min(d[i, lab == j].mean() for j in set(lab.tolist()) if j != lab[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def readings_by_key(folder: str) -> dict:
    df = frame(folder, cols="sample_id, loaded_at, " + ", ".join(S.SELECTED))
    return {(int(sid), ts.to_pydatetime().replace(tzinfo=None)): vals
            for sid, ts, *vals in df.itertuples(index=False)}


def test_silhouette_scaled_fit_matches_pairwise(spark, small_dir):
    x = matrix(frame(small_dir))
    r = exact_ranges(x)
    scaled = np.where(r == 0, 0.0, x / np.where(r == 0, 1.0, r))
    start = start_model(tables.start_centres(spark, small_dir), "scaled7_k2", S.SELECTED)
    _, lab = lloyd(scaled, np.array(start.centres))
    got = clustering.silhouette_scaled_fit(spark, small_dir).collect()[0]
    assert got["scaled_space"] == pytest.approx(silhouette(scaled, lab), rel=1e-9)
    assert got["raw_space"] == pytest.approx(silhouette(x, lab), rel=1e-9)
