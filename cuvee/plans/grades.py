"""What the graded samples say about the grade: prediction, look-alikes, measurements that matter."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee import schema as S
from cuvee.functions.vectors import dot, widened
from cuvee.operators import evaluation
from cuvee.operators.curation import latest_per_key
from cuvee.operators.kmeans import KMeansModel, fit_fixed_start, fit_runs, persisted, start_model
from cuvee.operators.ordinal import fit_ordered
from cuvee.operators.pca import covariance
from cuvee.operators.scaling import fit_robust
from cuvee.operators.similar import nearest_rows
from cuvee.plans.common import RAW7_K2, usable, written
from cuvee.session import new_run_dir
from cuvee.sources import tables

NEEDED = (S.GRADE, *S.SELECTED)


def graded_samples(spark: SparkSession, folder: str) -> DataFrame:
    """sample_id, grade and measurements of every sample whose latest load has them all."""
    loads = tables.wine_samples(spark, folder).select("sample_id", "loaded_at", *NEEDED)
    latest = latest_per_key(loads, "sample_id", "loaded_at").drop("loaded_at")
    return written(usable(latest, NEEDED), "graded_samples")


# ---------------------------------------------------------------------------
# Predicting the grade


@dataclass(frozen=True)
class GradeModels:
    """Three ways to predict a grade: the overall mean, the cluster's mean, a linear fit."""

    mean: float
    clusters: KMeansModel            # only clusters with training samples
    cluster_means: tuple[float, ...]
    intercept: float
    weights: tuple[float, ...]

    def predictions(self) -> dict[str, Column]:
        cluster = self.clusters.nearest().getField("cluster")
        means = F.array(*[F.lit(m) for m in self.cluster_means])
        return {"mean": F.lit(self.mean), "cluster": F.get(means, cluster),
                "linear": dot(widened(self.clusters.features), self.weights) + F.lit(self.intercept)}

    def write(self, spark: SparkSession, out: str) -> None:
        self.clusters.to_table(spark).coalesce(1).write.parquet(f"{out}/centres")
        spark.createDataFrame(
            [("mean", "", self.mean), ("linear", "", self.intercept),
             *[("cluster", str(c), m) for c, m in enumerate(self.cluster_means)],
             *[("linear", f, w) for f, w in zip(self.clusters.features, self.weights)]],
            "model string, item string, value double").coalesce(1).write.parquet(f"{out}/values")

    @classmethod
    def read(cls, spark: SparkSession, out: str,
             features: Sequence[str] = S.SELECTED) -> GradeModels:
        """The models that ``write`` left in ``out``."""
        clusters = KMeansModel.from_table(spark.read.parquet(f"{out}/centres"), features)
        v = {(r["model"], r["item"]): r["value"]
             for r in spark.read.parquet(f"{out}/values").collect()}
        return cls(v["mean", ""], clusters,
                   tuple(v["cluster", str(c)] for c in range(clusters.k)),
                   v["linear", ""], tuple(v["linear", f] for f in features))


def fit_grade_models(graded: DataFrame, start: KMeansModel) -> GradeModels:
    """Fit all three on samples with a grade and the measurements of ``start``."""
    feats = start.features
    with persisted(graded.select(S.GRADE, *feats)) as rows:
        model = fit_fixed_start(rows, start, final_stats=False).model
        means = {r["cluster"]: float(r["m"]) for r in model.assign(rows).groupBy("cluster")
                 .agg(F.avg(F.col(S.GRADE).cast("double")).alias("m")).collect()}
        moments = covariance(rows, (*feats, S.GRADE))
    if not means:
        raise ValueError("no graded sample to learn from")
    filled = sorted(means)
    # Solved in units of each column's spread: the readings differ by orders of magnitude.
    spread = np.sqrt(np.diag(moments.matrix))
    spread = np.where(np.isfinite(spread) & (spread > 0), spread, 1.0)
    scaled = np.nan_to_num(moments.matrix / np.outer(spread, spread))
    weights = np.linalg.lstsq(scaled[:-1, :-1], scaled[:-1, -1], rcond=None)[0]
    weights = weights * spread[-1] / spread[:-1]
    intercept = moments.means[-1] - float(np.dot(weights, moments.means[:-1]))
    return GradeModels(moments.means[-1],
                       KMeansModel(feats, tuple(model.centres[c] for c in filled)),
                       tuple(means[c] for c in filled), intercept, tuple(map(float, weights)))


def grade_prediction_check(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How well do models of the graded samples predict the grades given after tasting?

    Fits the models on the latest load of each graded sample and tests them on new samples
    with the grade of their latest tasting. ``out`` (a new folder by default) keeps the
    fitted models and every prediction. One row per model: samples, mae, rmse, same_side.
    """
    out = out or new_run_dir(spark, "grade_prediction")
    start = start_model(tables.start_centres(spark, folder), RAW7_K2, S.SELECTED)
    models = fit_grade_models(graded_samples(spark, folder), start)
    models.write(spark, f"{out}/models")
    tasted = latest_per_key(tables.read_table(spark, folder, S.TASTING_TABLE), "sample_id", "tasted_at")
    tested = usable(tables.distinct_incoming(spark, folder, S.SELECTED)
                    .join(tasted.select("sample_id", S.GRADE), "sample_id"), NEEDED)
    guesses = F.array(*[F.struct(F.lit(name).alias("model"), p.alias("prediction"))
                        for name, p in models.predictions().items()])
    (tested.select("sample_id", F.col(S.GRADE).cast("double").alias(S.GRADE), F.inline(guesses))
     .write.parquet(f"{out}/predictions"))
    error = F.col("prediction") - F.col(S.GRADE)
    same = (F.col("prediction") < 6) == (F.col(S.GRADE) < 6)
    return (spark.read.parquet(f"{out}/predictions").groupBy("model")
            .agg(F.count(F.lit(1)).alias("samples"), F.avg(F.abs(error)).alias("mae"),
                 F.sqrt(F.avg(error * error)).alias("rmse"),
                 F.avg(same.cast("double")).alias("same_side")))


def ordered_grade_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each new sample's likeliest grade before tasting, its mean grade and chance of 6 or more.

    The chances come from a model that knows the order of the grades, fitted on the graded
    samples. Its weights and thresholds are kept as a table.
    """
    with persisted(graded_samples(spark, folder)) as rows:
        model = fit_ordered(rows, S.SELECTED, S.GRADE)
    model.to_table(spark).write.parquet(new_run_dir(spark, "ordered_grades"))
    new = usable(tables.distinct_incoming(spark, folder, S.SELECTED))
    grades, chances = F.lit(list(model.grades)), F.col("chances")
    weighted = F.zip_with(grades, chances, lambda g, p: g * p)
    high = F.zip_with(grades, chances, lambda g, p: F.when(g >= 6, p).otherwise(0.0))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    return new.select("sample_id", model.chances().alias("chances")).select(
        "sample_id", F.get(grades, F.array_position(chances, F.array_max(chances)).cast("int") - 1)
        .cast("float").alias("grade"), total(weighted).alias("expected"), total(high).alias("high"))


# ---------------------------------------------------------------------------
# Samples alike


def similar_graded_samples(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five graded samples most like each new sample, as a guide before tasting.

    Distance over the selected measurements, each divided by its interquartile range
    among the graded samples; exact, with ties going to the lower graded_id.
    """
    graded = graded_samples(spark, folder)
    ranges = fit_robust(graded, S.SELECTED, exact=True)
    named = [F.col("sample_id").alias("id"), *[x.alias(f) for x, f in
                                               zip(ranges.scaled(), S.SELECTED)]]
    new = usable(tables.distinct_incoming(spark, folder, S.SELECTED))
    found = nearest_rows(new.select(*named), graded.select(*named), S.SELECTED, k)
    grades = graded.select(F.col("sample_id").alias("found_id"), S.GRADE)
    return found.join(grades, "found_id").select(
        F.col("query_id").alias("sample_id"), "rank", F.col("found_id").alias("graded_id"),
        S.GRADE, "distance")


# ---------------------------------------------------------------------------
# Which measurements matter


def compare_feature_sets(samples: DataFrame, start: KMeansModel,
                         feature_sets: dict[str, Sequence[str]]) -> DataFrame:
    """Cluster ``samples`` once for each named set of measurements, and compare.

    Values are divided by their exact interquartile ranges, ``start`` (in raw units) too.
    Rows need all the measurements of ``start``. One row per set: threshold counts and the
    silhouette over the set's scaled values (null if fewer than two clusters have rows).
    """
    feats = start.features
    with persisted(usable(samples, feats).select(S.GRADE, *feats)) as raw:
        ranges = fit_robust(raw, feats, exact=True)
        with persisted(ranges.apply(raw, keep=(S.GRADE,)), spread=False) as rows:
            scaled = [ranges.scaled_point(c) for c in start.centres]
            starts = [KMeansModel(tuple(kept), tuple(tuple(c[feats.index(f)] for f in kept)
                                                     for c in scaled))
                      for kept in feature_sets.values()]
            models = fit_runs(rows.select(*feats), starts)
            scores = evaluation.scores_by_run(rows, feats, models).collect()
    by_run = {r["run"]: r for r in scores}
    cells = ("low_in", "low_out", "high_in", "high_out")
    data = [(name, *[by_run[i][c] if i in by_run else 0 for c in cells],
             by_run[i]["silhouette"] if i in by_run else None)
            for i, name in enumerate(feature_sets)]
    return samples.sparkSession.createDataFrame(
        data, "name string, " + ", ".join(f"{c} bigint" for c in cells) + ", silhouette double")


def measurement_dropout_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Which measurements make the clusters follow the grade? Leaves out each in turn."""
    start = start_model(tables.start_centres(spark, folder), "raw11_k2", S.MEASUREMENTS)
    sets = {"none": S.MEASUREMENTS} | {
        left: tuple(f for f in S.MEASUREMENTS if f != left) for left in S.MEASUREMENTS}
    return (compare_feature_sets(tables.wine_samples(spark, folder), start, sets)
            .withColumnRenamed("name", "left_out"))
