"""A cluster model kept current from each month's new loads alone.

The kept table has one row per month and cluster: the centre after the month, how many rows
the cluster was given in the month and so far, and how far the centre moved. A centre is the
mean of all rows it was ever given, so its count and position are all that the next month
needs, and earlier loads are never read again. Cluster ids stay those of the first centres.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee import schema as S
from cuvee.functions.text import utc_day
from cuvee.operators.kmeans import KMeansModel, assignment_stats, start_model
from cuvee.plans.common import RAW7_K2, usable
from cuvee.session import new_run_dir
from cuvee.sources import store, tables

MODEL_SCHEMA = ("month date, cluster int, centre array<double>, rows bigint, "
                "total_rows bigint, shift double")


def month_start(month: date):
    """The first instant of a month, UTC, as a constant that reaches the scan's filters."""
    at = datetime(month.year, month.month, 1, tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(at.timestamp()) * 1_000_000))


def _columns(start: KMeansModel) -> str:
    return ", ".join(f"{f} float" for f in start.features)


def next_month(month: date) -> date:
    return date(month.year + month.month // 12, month.month % 12 + 1, 1)


def refresh_months(samples: DataFrame, start: KMeansModel, kept: str) -> DataFrame:
    """Add every month after the last kept one to the model table in folder ``kept``.

    In a month, each usable row goes to the nearest centre as the month began; then each
    centre moves to the mean of all rows it has been given so far. Call it once a month's
    loads are complete. Every month is written as one file before the next begins, so a
    stopped run goes on where it was.
    """
    spark = samples.sparkSession
    centres, totals, last = list(start.centres), [0] * start.k, None
    if store.glob_matches(spark, f"{kept}/*.parquet"):
        models = spark.read.schema(MODEL_SCHEMA).parquet(kept)
        last = models.agg(F.max("month")).collect()[0][0]
        for r in models.where(F.col("month") == F.lit(last)).limit(start.k).collect():
            centres[r["cluster"]], totals[r["cluster"]] = tuple(r["centre"]), r["total_rows"]
    rows = usable(samples, start.features).select("loaded_at", *start.features)
    if last:
        rows = rows.where(F.col("loaded_at") >= month_start(next_month(last)))
    # Split by month once, so that each step reads only its own month.
    split = new_run_dir(spark, "loads_by_month")
    (rows.where("loaded_at IS NOT NULL")
     .select(*start.features, F.trunc(utc_day("loaded_at"), "month").alias("month"))
     .hint("rebalance", "month").write.partitionBy("month").parquet(split))
    loads = spark.read.schema(f"{_columns(start)}, month date").parquet(split)
    for month in sorted(r["month"] for r in loads.select("month").distinct().collect()):
        loads = spark.read.schema(_columns(start)).parquet(f"{split}/month={month}")
        stats = assignment_stats(loads, KMeansModel(start.features, tuple(centres)))
        table = []
        for c, old in enumerate(centres):
            n, before = stats.rows[c], totals[c]
            totals[c] = before + n
            if n:
                centres[c] = tuple((v * before + s) / totals[c] for v, s in zip(old, stats.sums[c]))
            table.append((month, c, list(centres[c]), n, totals[c], math.dist(old, centres[c])))
        (spark.createDataFrame(table, MODEL_SCHEMA).coalesce(1)
         .write.mode("append").parquet(kept))
    if not store.glob_matches(spark, f"{kept}/*.parquet"):
        return spark.createDataFrame([], MODEL_SCHEMA)
    return spark.read.schema(MODEL_SCHEMA).parquet(kept)


def monthly_model_refresh(spark: SparkSession, folder: str, kept: str | None = None) -> DataFrame:
    """Each month's centres and how far they moved; ``kept`` holds the models of all months."""
    start = start_model(tables.start_centres(spark, folder), RAW7_K2, S.SELECTED)
    return refresh_months(tables.wine_samples(spark, folder), start,
                          kept or new_run_dir(spark, "monthly_models"))
