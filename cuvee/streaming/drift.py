"""Alarms for wineries whose wines move away from the clusters of the graded samples.

Every arriving sample is scored by its distance to the nearest cluster, in standard deviations
above the graded samples' mean distance. Each winery has a level: it rises by what exceeds
``SLACK``, never falls below 0, and raises an alarm above ``LIMIT``, after which it starts
again. Single odd samples fade out; a lasting shift adds up.

A level depends on the order of samples, and files may bring them in any order. Each batch
therefore goes on from a winery's last level if all its samples are later than those seen.
Otherwise that winery alone is followed again from its first sample, and its earlier alarms
give way to the new ones.

Under the job's output folder, ``samples`` keeps the scored samples of each batch, split by
winery, and ``levels`` has each winery's level after the batch and the alarms raised in it. A
repeated batch starts from the batch before it and replaces its own output. A winery's samples
are followed one after the other in one task, which holds only a block of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.predicates import all_readings
from cuvee.functions.text import strip_space
from cuvee.operators.kmeans import KMeansModel
from cuvee.sources import store
from cuvee.streaming.jobs import INCOMING_SCHEMA, StreamPaths, read_stream, run_until_caught_up

SLACK = 0.5
LIMIT = 5.0
BUCKETS = 64

SAMPLES = "winery_code string, at bigint, sample_id bigint, excess double"
# The last sample seen (or, for an alarm, the sample that raised it), and the batch from which
# the winery was last followed from its first sample.
LEVELS = ("winery_code string, samples bigint, level double, alarms bigint, last_alarm bigint, "
          "at bigint, sample_id bigint, since bigint")


@dataclass(frozen=True)
class DriftModel:
    """Clusters of the graded samples, and how far samples usually lie from them."""

    clusters: KMeansModel
    mean: float
    spread: float

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.clusters.to_table(spark).withColumns(
            {"mean": F.lit(self.mean), "spread": F.lit(self.spread)})

    @classmethod
    def from_table(cls, table: DataFrame, features: tuple[str, ...]) -> DriftModel:
        row = table.select("mean", "spread").first()
        return cls(KMeansModel.from_table(table, features), row["mean"], row["spread"])

    def score(self, incoming: DataFrame) -> DataFrame:
        """The usable samples, with their distance in standard deviations above the mean."""
        near = F.sqrt(self.clusters.nearest()["d2"])
        return incoming.where(all_readings(self.clusters.features)).select(
            F.upper(strip_space("winery_code")).alias("winery_code"),
            F.unix_micros("arrived_at").alias("at"), "sample_id",
            ((near - F.lit(self.mean)) / F.lit(self.spread)).alias("excess"))


def fit_drift(rows: DataFrame, clusters: KMeansModel) -> DriftModel:
    """The usual distance of ``rows``, which need all features, from their clusters."""
    near = F.sqrt(clusters.nearest()["d2"])
    mean, spread = rows.agg(F.avg(near), F.stddev_samp(near)).first()
    if not spread:
        raise ValueError("the graded samples all lie equally far from their clusters")
    return DriftModel(clusters, mean, spread)


def _follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Levels and alarms of rows sorted by winery, its last level first, and time."""
    names = ["winery_code", "samples", "level", "alarms", "last_alarm", "at", "sample_id", "since", "alarm"]
    types = [pa.string(), pa.int64(), pa.float64(), *[pa.int64()] * 5, pa.bool_()]

    def made(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    now: list | None = None         # the winery at hand, as a row of LEVELS
    for batch in batches:
        out = []
        for winery, at, sample, excess, samples, level, alarms, last, since in zip(
                *[c.to_pylist() for c in batch.columns]):
            if now is None or now[0] != winery:
                if now:
                    out.append((*now, False))
                now = [winery, samples or 0, level or 0.0, alarms or 0, last, at, sample, since]
            if excess is None:
                continue
            now[1], now[5], now[6] = now[1] + 1, at, sample
            now[2] = max(0.0, now[2] + excess - SLACK)
            if now[2] > LIMIT:
                now[3], now[4] = now[3] + 1, at
                out.append((*now, True))
                now[2] = 0.0
        yield made(out)
    if now:
        yield made([(*now, False)])


class DriftWatch:
    """foreachBatch handler for scored samples; see the module notes."""

    def __init__(self, root: str):
        self.samples, self.levels = f"{root}/samples", f"{root}/levels"

    def __call__(self, scored: DataFrame, batch_id: int) -> None:
        spark = scored.sparkSession
        bucket = F.pmod(F.xxhash64("winery_code"), F.lit(BUCKETS)).cast("int")
        path = store.snapshot_path(self.samples, batch_id)
        (scored.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite")
         .partitionBy("bucket").parquet(path))
        new = spark.read.schema(SAMPLES + ", bucket int").parquet(path)
        before = store.latest_snapshot(spark, self.levels, batch_id)
        known = (self._read(spark, before).where("NOT alarm").drop("alarm") if before is not None
                 else spark.createDataFrame([], LEVELS))
        place = F.struct("at", "sample_id")
        first = new.groupBy("winery_code", "bucket").agg(F.min(place).alias("first"))
        late = (first.join(known.select("winery_code", place.alias("last")), "winery_code")
                .where("first < last").select("winery_code", "bucket"))
        buckets = [r[0] for r in late.select("bucket").distinct().limit(BUCKETS).collect()]
        rows = new.drop("bucket")
        if buckets:
            late = late.select("winery_code")
            old = self._history(spark, buckets, batch_id).join(late, "winery_code", "left_semi")
            rows, resumed = rows.unionByName(old), known.join(late, "winery_code", "left_anti")
        else:
            resumed = known
        sample = rows.select("winery_code", "at", "sample_id", "excess", *[
            F.lit(None).cast(t).alias(c) for c, t in (
                ("samples", "bigint"), ("level", "double"), ("alarms", "bigint"), ("last_alarm", "bigint"))],
            F.lit(batch_id).cast("bigint").alias("since"))
        level = resumed.select("winery_code", "at", "sample_id", F.lit(None).cast("double").alias("excess"),
                               "samples", "level", "alarms", "last_alarm", "since")
        steps = (sample.unionByName(level).repartition("winery_code")
                 .sortWithinPartitions("winery_code", F.col("excess").isNotNull(), "at", "sample_id")
                 .mapInArrow(_follow, LEVELS + ", alarm boolean"))
        steps.write.mode("overwrite").parquet(store.snapshot_path(self.levels, batch_id))

    def _read(self, spark: SparkSession, batch: int) -> DataFrame:
        return spark.read.schema(LEVELS + ", alarm boolean").parquet(store.snapshot_path(self.levels, batch))

    def _history(self, spark: SparkSession, buckets: list[int], before: int) -> DataFrame:
        """Scored samples of earlier batches in some buckets."""
        found = (spark.read.schema(SAMPLES + ", snapshot int, bucket int").option("basePath", self.samples)
                 .parquet(f"{self.samples}/{store.SNAPSHOT_PREFIX}*"))
        return found.where(F.col("bucket").isin(buckets) & (F.col("snapshot") < before)).drop("snapshot", "bucket")

    def current(self, spark: SparkSession) -> DataFrame:
        """Each winery's samples, level, number of alarms and time of the last one."""
        last = store.latest_snapshot(spark, self.levels)
        rows = (self._read(spark, last).where("NOT alarm") if last is not None
                else spark.createDataFrame([], LEVELS))
        return rows.select("winery_code", "samples", "level", "alarms",
                           F.timestamp_micros("last_alarm").alias("last_alarm_at"))

    def alarms(self, spark: SparkSession) -> DataFrame:
        """Every alarm that stands: winery, sample, its arrival and the level it reached."""
        last = store.latest_snapshot(spark, self.levels)
        if last is None:
            return spark.createDataFrame([], "winery_code string, sample_id bigint, arrived_at timestamp, "
                                             "level double")
        valid = self._read(spark, last).where("NOT alarm").select("winery_code", F.col("since").alias("_since"))
        every = (spark.read.schema(LEVELS + ", alarm boolean, snapshot int").option("basePath", self.levels)
                 .parquet(f"{self.levels}/{store.SNAPSHOT_PREFIX}*"))
        return (every.where(F.col("alarm") & (F.col("snapshot") <= last)).join(valid, "winery_code")
                .where("snapshot >= _since")
                .select("winery_code", "sample_id", F.timestamp_micros("at").alias("arrived_at"), "level"))


def winery_drift(spark: SparkSession, source: str, fit: Callable[[], DriftModel], paths: StreamPaths,
                 features: tuple[str, ...], max_files_per_trigger: int | None = None) -> DriftWatch:
    """Follow arriving samples until caught up; ``fit`` is called on the job's first run only.

    Repeated deliveries of a sample count once. A restarted job keeps its first model.
    """
    kept = f"{paths.root}/model"
    if not store.glob_matches(spark, f"{kept}/*.parquet"):
        fit().to_table(spark).coalesce(1).write.mode("append").parquet(kept)
    model = DriftModel.from_table(spark.read.parquet(kept), features)
    incoming = read_stream(spark, source, INCOMING_SCHEMA, max_files_per_trigger)
    watch = DriftWatch(paths.out)
    scored = model.score(incoming).dropDuplicates(["sample_id"])
    run_until_caught_up(scored.writeStream.foreachBatch(watch), paths.checkpoint)
    return watch
