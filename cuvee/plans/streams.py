"""Streaming versions of the analyses, run over the tables as file streams.

Each function streams one table from the data folder into a fresh job folder
under the shared checkpoint root, runs until it has caught up, and returns the
job's result table. Running the same job again on the same folders resumes from
its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cuvee import schema as S
from cuvee.operators.kmeans import KMeansModel
from cuvee.plans import clustering, curation, exports, profile
from cuvee.plans import sql_blocks as Q
from cuvee.plans.common import RAW7_K2, fixed_start_fit, usable
from cuvee.session import new_run_dir
from cuvee.sources import tables
from cuvee.streaming import drift, jobs


def _paths(spark: SparkSession, purpose: str) -> jobs.StreamPaths:
    return jobs.StreamPaths(new_run_dir(spark, purpose))


def stream_grade_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Grade counts kept current while sample records stream in."""
    return jobs.grade_counts(spark, tables.table_path(folder, S.SAMPLE_TABLE),
                             _paths(spark, "stream_grade_counts"))


def stream_curated_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The curated sample table kept current from streamed sample records."""
    return jobs.curated_upsert(spark, tables.table_path(folder, S.SAMPLE_TABLE),
                               _paths(spark, "stream_curated"))


def stream_ingest_lab_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines loaded into the typed table as files arrive."""
    paths = _paths(spark, "stream_exports")
    jobs.ingest_exports(spark, tables.table_path(folder, S.LINES_TABLE), paths)
    return jobs.finish_exports(spark, paths)


def stream_score_incoming(spark: SparkSession, folder: str) -> DataFrame:
    """New samples scored once each, as they arrive, against a fixed model."""
    model = fixed_start_fit(spark, folder).model
    return jobs.score_incoming(spark, tables.table_path(folder, S.INCOMING_TABLE), model,
                               _paths(spark, "stream_scores"))


def stream_cluster_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving samples per measurement day and cluster of a fixed model."""
    model = fixed_start_fit(spark, folder).model
    return jobs.cluster_share_by_day(spark, tables.table_path(folder, S.INCOMING_TABLE), model,
                                     _paths(spark, "stream_share"))


def stream_winery_cluster_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each winery's monthly cluster shares, current after every load that streams in."""
    def fit():
        curated = clustering._curated(spark, folder, ())
        return fixed_start_fit(spark, folder, curated).model

    return winery_cluster_share(spark, tables.table_path(folder, S.SAMPLE_TABLE), fit,
                                _paths(spark, "stream_winery_share"))


def winery_cluster_share(spark: SparkSession, source: str, fit: Callable[[], KMeansModel],
                         paths: jobs.StreamPaths, max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """The shares over the streamed curated table, under the job's first model.

    A later load of a sample replaces its earlier one in the curated table, so its old
    winery, month and cluster no longer count.
    """
    model = jobs.first_model(spark, paths, S.SELECTED, fit)
    curated = jobs.curated_upsert(spark, source, paths, max_files_per_trigger)
    return clustering.monthly_shares(model.assign(usable(curated)))


def stream_winery_drift_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms when a winery's arriving wines move away from the graded samples' clusters."""
    def fit() -> drift.DriftModel:
        samples = tables.wine_samples(spark, folder)
        return drift.fit_drift(usable(samples), fixed_start_fit(spark, folder, samples).model)

    watch = drift.winery_drift(spark, tables.table_path(folder, S.INCOMING_TABLE), fit,
                               _paths(spark, "stream_drift"), S.SELECTED)
    watch.alarms(spark).write.parquet(new_run_dir(spark, "drift_alarms"))
    return watch.current(spark)


# ---------------------------------------------------------------------------
# Reference SQL: the final results equal the batch results.

STREAM_GRADE_COUNTS_SQL = profile.GRADE_COUNTS_SQL
STREAM_CURATED_UPSERT_SQL = curation.UPSERT_CURATED_SAMPLES_SQL
STREAM_INGEST_LAB_EXPORTS_SQL = exports.INGEST_LAB_EXPORTS_SQL
STREAM_SCORE_INCOMING_SQL = clustering.SCORE_INCOMING_SAMPLES_SQL
STREAM_WINERY_CLUSTER_SHARE_SQL = clustering.WINERY_CLUSTER_SHARE_BY_MONTH_SQL

_D = len(S.SELECTED)

STREAM_CLUSTER_SHARE_BY_DAY_SQL = Q.fixed_start_ctes(S.SELECTED, RAW7_K2, 2) + f""",
inc AS (SELECT DISTINCT ON (sample_id) sample_id, CAST(timezone('UTC', measured_at) AS DATE) AS day,
               {", ".join(f"CAST({c} AS DOUBLE) AS x{i}" for i, c in enumerate(S.SELECTED))}
        FROM incoming_samples WHERE {Q.usable_sql(S.SELECTED)}),
dist AS (SELECT p.sample_id, p.day,
                {", ".join(f"({' + '.join(f'(p.x{i} - w.c{c}_x{i}) * (p.x{i} - w.c{c}_x{i})' for i in range(_D))}) AS d{c}" for c in range(2))}
         FROM inc p, cw5 w)
SELECT day, {Q.nearest_case_sql(2)} AS cluster, CAST(count(*) AS BIGINT) AS samples
FROM dist GROUP BY 1, 2
"""
