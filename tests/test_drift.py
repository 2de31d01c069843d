"""Drift alarms: any batching and order gives the levels of one pass in order of arrival."""

from __future__ import annotations

import os

import numpy as np
import pytest

from compare import assert_same_rows, rows_of_spark
from cuvee import schema as S
from cuvee.operators.kmeans import start_model
from cuvee.plans import streams
from cuvee.plans.common import fixed_start_fit, usable
from cuvee.sources import tables
from cuvee.streaming import drift, jobs
from test_grade_analyses import lloyd
from test_streaming import staged


def plain_levels(spark, folder: str) -> tuple[list[tuple], list[tuple]]:
    feats = list(S.SELECTED)
    x = tables.wine_samples(spark, folder).select(*feats).toPandas().dropna().to_numpy(np.float64)
    start = start_model(tables.start_centres(spark, folder), "raw7_k2", feats)
    centres, _ = lloyd(x, start.centres)

    def distance(v: np.ndarray) -> np.ndarray:
        return np.sqrt(((v[:, None] - centres[None]) ** 2).sum(-1).min(1))

    mean, spread = distance(x).mean(), distance(x).std(ddof=1)
    new = tables.incoming_samples(spark, folder).dropDuplicates(["sample_id"]).toPandas().dropna(subset=feats)
    new["d"] = distance(new[feats].to_numpy(np.float64))
    new["winery"] = new.winery_code.str.strip().str.upper()
    levels, alarms = [], []
    for winery, rows in new.sort_values(["arrived_at", "sample_id"]).groupby("winery"):
        level, times = 0.0, []
        for d, sample, at in zip(rows.d, rows.sample_id, rows.arrived_at):
            level = max(0.0, level + (d - mean) / spread - 0.5)
            if level > 5:
                times.append(at.to_pydatetime())
                alarms.append((winery, sample, times[-1], level))
                level = 0.0
        levels.append((winery, len(rows), level, len(times), times[-1] if times else None))
    return levels, alarms


@pytest.mark.parametrize("reverse", [False, True])
def test_levels_and_alarms_survive_restart_in_any_order(spark, sf_dir, tmp_path, reverse):
    levels, alarms = plain_levels(spark, sf_dir)
    assert len(alarms) > 5
    release = staged(os.path.join(sf_dir, "incoming_samples.parquet"), tmp_path, 4, reverse)
    paths = jobs.StreamPaths(str(tmp_path / "job"))
    samples = tables.wine_samples(spark, sf_dir)
    model = drift.fit_drift(usable(samples), fixed_start_fit(spark, sf_dir, samples).model)
    drift.winery_drift(spark, release(2), lambda: model, paths, S.SELECTED, 1)

    def refit():
        raise AssertionError("a restarted job keeps its first model")

    watch = drift.winery_drift(spark, release(4), refit, paths, S.SELECTED, 1)
    assert_same_rows(rows_of_spark(watch.current(spark)), levels, abs_tol=1e-6)
    assert_same_rows(rows_of_spark(watch.alarms(spark)), alarms, abs_tol=1e-6)


def test_registered_job_on_dirty_tables(spark, odd_dir):
    assert_same_rows(rows_of_spark(streams.stream_winery_drift_alarms(spark, odd_dir)),
                     plain_levels(spark, odd_dir)[0], abs_tol=1e-6)


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    watch = drift.DriftWatch(str(tmp_path))
    # made-up excesses; the second batch brings winery A a sample older than its last
    first = spark.createDataFrame([("A", 10, 1, 4.0), ("A", 30, 2, 4.0), ("B", 5, 3, 1.0)], drift.SAMPLES)
    second = spark.createDataFrame([("A", 20, 4, -9.0), ("B", 6, 5, 1.0)], drift.SAMPLES)
    watch(first, 0)
    assert [r["sample_id"] for r in watch.alarms(spark).collect()] == [2]
    for _ in range(2):
        watch(second, 1)
        got = {r["winery_code"]: tuple(r)[1:4] for r in watch.current(spark).collect()}
        assert got == {"A": (3, 3.5, 0), "B": (2, 1.0, 0)}
        assert watch.alarms(spark).count() == 0
