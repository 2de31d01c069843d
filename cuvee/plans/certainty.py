"""Analyses of incomplete samples, and of how sure a finding is."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cuvee import schema as S
from cuvee.operators import evaluation
from cuvee.operators.chance import expected_logs
from cuvee.operators.core import fit_core
from cuvee.operators.curation import latest_per_key
from cuvee.operators.kmeans import fit_fixed_start, persisted, start_model, sweep_until_stable
from cuvee.operators.missing import fit_normal
from cuvee.operators.pca import covariance
from cuvee.operators.resampling import CELLS, resampled_cells, share_ranges
from cuvee.plans.common import RAW7_K2, usable, written
from cuvee.session import new_run_dir
from cuvee.sources import tables


def latest_samples(spark: SparkSession, folder: str, columns: tuple[str, ...]) -> DataFrame:
    """Each sample's latest load, with only the columns named, written once."""
    needed = tables.wine_samples(spark, folder).select("sample_id", "loaded_at", *columns)
    return written(latest_per_key(needed, "sample_id", "loaded_at"), "latest_samples")


def cluster_incomplete_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample clustered on all measurements, with missing readings filled in.

    A missing reading becomes its expected value given the sample's other readings. The
    fitted means and covariances are kept as a table, to fill later samples.
    """
    samples = latest_samples(spark, folder, S.MEASUREMENTS)
    model = fit_normal(samples, S.MEASUREMENTS)
    model.to_table(spark).write.parquet(new_run_dir(spark, "reading_model"))
    whole = model.fill(samples.drop("loaded_at"))
    start = start_model(tables.start_centres(spark, folder), "raw11_k2", S.MEASUREMENTS)
    with persisted(whole.select(*S.MEASUREMENTS)) as points:
        clusters = fit_fixed_start(points, start, final_stats=False).model
    return clusters.assign(whole)


def threshold_count_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each threshold cell, with the range that chance alone could give it.

    The range holds 95 % of the shares found when the clustering is repeated on as many
    samples drawn at random.
    """
    samples = usable(latest_samples(spark, folder, (S.GRADE, *S.SELECTED)))
    start = start_model(tables.start_centres(spark, folder), RAW7_K2, S.SELECTED)
    with persisted(samples.select("sample_id", S.GRADE, *S.SELECTED)) as rows:
        model = fit_fixed_start(rows, start, final_stats=False).model
        counts = evaluation.threshold_counts(model.assign(rows)).collect()[0]
        ranges = share_ranges(resampled_cells(rows, start, "sample_id", S.GRADE))
    total = sum(counts)
    table = [(cell, counts[cell], counts[cell] / total if total else None, *bounds)
             for cell, bounds in zip(CELLS, ranges)]
    return spark.createDataFrame(
        table, "cell string, samples bigint, share double, lower double, upper double")


def outlier_proof_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component scores that extreme samples can't tilt, and each sample's distance from the bulk.

    Components and distances come from the core, the three quarters of the samples nearest to
    its middle. The loadings are kept as a table.
    """
    samples = usable(latest_samples(spark, folder, S.SELECTED)).select("sample_id", *S.SELECTED)
    with persisted(samples) as rows:
        core = fit_core(rows, S.SELECTED)
    pcs = core.components(3)
    pcs.to_model_table(spark).write.parquet(new_run_dir(spark, "core_components"))
    return samples.select("sample_id", core.distance().alias("distance"), core.holds().alias("core"),
                          *pcs.scores())


def cluster_count_against_chance(spark: SparkSession, folder: str) -> DataFrame:
    """For two to seven clusters, how much lower their cost is than structureless data's.

    ``gap`` is the difference of logarithms; the number of clusters with the largest is chosen.
    """
    sets = tables.start_centres(spark, folder)
    starts = [start_model(sets, f"raw7_k{k}", S.SELECTED) for k in range(2, 8)]
    with persisted(usable(tables.wine_samples(spark, folder)).select(*S.SELECTED)) as rows:
        costs = [sum(fit.cost) for fit in sweep_until_stable(rows, starts)]
        spread = covariance(rows, S.SELECTED)
    with np.errstate(divide="ignore", invalid="ignore"):
        gaps = [float(g) if np.isfinite(g) else None
                for g in expected_logs(spark, spread, starts) - np.log(costs)]
    best = max((g for g in gaps if g is not None), default=None)
    chosen = gaps.index(best) if best is not None else None
    return spark.createDataFrame(
        [(start.k, cost, gap, i == chosen) for i, (start, cost, gap) in enumerate(zip(starts, costs, gaps))],
        "k int, cost double, gap double, chosen boolean")
