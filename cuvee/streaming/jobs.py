"""Structured Streaming jobs that keep the batch results current.

Every job reads its input as a stream of files, keeps its progress in a
checkpoint folder, and writes output that a retried micro-batch rewrites
identically (outputs are keyed by batch id, or go through Spark's exactly-once
file sink). Stopping a job and starting it again with the same folders therefore
loses and repeats nothing. ``run_until_caught_up`` processes everything that is
available and stops, which is how a scheduled job runs; a long-running service
would use a processing-time trigger instead.

Folders: ``paths.checkpoint`` for Spark's progress and state, ``paths.out`` for
results; both must be on shared storage on a cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cuvee import schema as S
from cuvee.functions.predicates import all_readings
from cuvee.functions.text import utc_day
from cuvee.operators.curation import latest_per_key
from cuvee.operators.kmeans import KMeansModel
from cuvee.sources import lab_exports, store
from cuvee.sources.keyed import KeyedTable

INCOMING_SCHEMA = (
    "sample_id bigint, winery_code string, wine_type string, "
    + ", ".join(f"{m} float" for m in S.MEASUREMENTS)
    + ", measured_at timestamp, arrived_at timestamp"
)
LINES_SCHEMA = "file_name string, line_no int, line string, received_at timestamp"


@dataclass(frozen=True)
class StreamPaths:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def out(self) -> str:
        return f"{self.root}/out"


def read_stream(spark: SparkSession, path: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file or folder read as a stream with a declared schema.

    The file source watches a folder or a glob; a single file is watched through
    a glob that matches only itself.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if store.is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run the query over all available input, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _batch_snapshot(out: str):
    """foreachBatch function writing each batch's rows as snapshot number batch_id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(store.snapshot_path(out, batch_id))
    return write


def _latest_snapshot(spark: SparkSession, out: str, schema: str) -> DataFrame:
    current = store.read_current(spark, out)
    return current if current is not None else spark.createDataFrame([], schema)


# ---------------------------------------------------------------------------
# Grade counts


def grade_counts(spark: SparkSession, source: str, paths: StreamPaths,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows per grade value, kept current as sample records stream in.

    A streaming aggregate in complete mode: its result has one row per grade, so
    each micro-batch writes the whole (small) table as a new snapshot.
    """
    samples = read_stream(spark, source, S.SAMPLE_SCHEMA, max_files_per_trigger)
    counts = samples.groupBy(S.GRADE).agg(F.count(F.lit(1)).alias("rows"))
    run_until_caught_up(counts.writeStream.outputMode("complete")
                        .foreachBatch(_batch_snapshot(paths.out)), paths.checkpoint)
    return _latest_snapshot(spark, paths.out, "quality float, rows bigint")


# ---------------------------------------------------------------------------
# Curated table (latest load of each sample)


FOLD = 16       # batches of changes that are merged into the table at a time


def curated_upsert(spark: SparkSession, source: str, paths: StreamPaths,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The curated table kept current from streamed sample records; see ``CuratedLog``."""
    samples = read_stream(spark, source, S.SAMPLE_SCHEMA, max_files_per_trigger)
    log = CuratedLog(paths.out, samples.schema)
    run_until_caught_up(samples.writeStream.foreachBatch(log), paths.checkpoint)
    return log.table(spark)


class CuratedLog:
    """foreachBatch handler that keeps the latest row of each sample.

    Each batch is reduced to its samples' latest rows and written as one set of changes.
    Every ``FOLD`` batches, the changes since the last time are merged into the table. The
    current state is the table with at most that many sets of changes on top, so neither a
    batch nor a reader has to go through the job's whole past. An older load never replaces a
    newer one, whatever order rows arrive in, and repeated batches change nothing.
    """

    def __init__(self, root: str, schema: StructType):
        self.changes = f"{root}/changes"
        self.base = KeyedTable(f"{root}/table", "sample_id", "loaded_at", schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (latest_per_key(batch, "sample_id", "loaded_at").write.mode("overwrite")
         .parquet(store.snapshot_path(self.changes, batch_id)))
        merged = self.base.mark(spark)
        if batch_id - merged >= FOLD:
            self.base.upsert(self._since(spark, merged), mark=batch_id)

    def _since(self, spark: SparkSession, merged: int) -> DataFrame:
        """Changes of the batches after ``merged``."""
        paths = [store.snapshot_path(self.changes, n)
                 for n in store.complete_snapshots(spark, self.changes, after=merged)]
        return (spark.read.schema(self.base.schema).parquet(*paths) if paths
                else spark.createDataFrame([], self.base.schema))

    def table(self, spark: SparkSession) -> DataFrame:
        """The latest row of every sample so far."""
        recent = self._since(spark, self.base.mark(spark))
        return latest_per_key(self.base.read(spark).unionByName(recent), "sample_id", "loaded_at")


# ---------------------------------------------------------------------------
# Scoring new samples against a fixed model


def _scored(incoming: DataFrame, model: KMeansModel) -> DataFrame:
    ok = all_readings(model.features)
    near = model.nearest()
    return incoming.select(
        "sample_id", "measured_at",
        F.when(ok, near.getField("cluster")).alias("cluster"),
        F.when(ok, F.sqrt(near.getField("d2"))).alias("distance"))


def first_model(spark: SparkSession, paths: StreamPaths, features: Sequence[str],
                fit: Callable[[], KMeansModel]) -> KMeansModel:
    """The model that the job started with; ``fit`` is called only on its first run.

    It is kept beside the checkpoint as one file, which appears whole or not at all, so
    a restarted job never mixes two models in its output.
    """
    kept = f"{paths.root}/model"
    if not store.glob_matches(spark, f"{kept}/*.parquet"):
        fit().to_table(spark).coalesce(1).write.mode("append").parquet(kept)
    return KMeansModel.from_table(spark.read.parquet(kept), features)


def score_incoming(spark: SparkSession, source: str, model: KMeansModel, paths: StreamPaths,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Each new sample scored once against ``model``, as samples arrive.

    Deliveries are deduplicated on sample_id with streaming state, and scores go
    to Spark's exactly-once Parquet sink. A restarted job keeps its first model.
    """
    model = first_model(spark, paths, model.features, lambda: model)
    incoming = read_stream(spark, source, INCOMING_SCHEMA, max_files_per_trigger)
    scored = _scored(incoming.dropDuplicates(["sample_id"]), model).drop("measured_at")
    run_until_caught_up(scored.writeStream.outputMode("append").format("parquet")
                        .option("path", paths.out), paths.checkpoint)
    return spark.read.schema("sample_id bigint, cluster int, distance double").parquet(paths.out)


def cluster_share_by_day(spark: SparkSession, source: str, model: KMeansModel,
                         paths: StreamPaths, max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """New samples per measurement day (UTC) and cluster of a fixed model.

    Each sample counts once however often it is delivered; a late sample is
    counted in its own day. Samples with a missing or NaN measurement are left out.
    A restarted job keeps its first model.
    """
    model = first_model(spark, paths, model.features, lambda: model)
    incoming = read_stream(spark, source, INCOMING_SCHEMA, max_files_per_trigger)
    scored = _scored(incoming.dropDuplicates(["sample_id"]), model)
    counts = (scored.where(F.col("cluster").isNotNull())
              .groupBy(utc_day("measured_at").alias("day"), "cluster")
              .agg(F.count(F.lit(1)).alias("samples")))
    run_until_caught_up(counts.writeStream.outputMode("complete")
                        .foreachBatch(_batch_snapshot(paths.out)), paths.checkpoint)
    return _latest_snapshot(spark, paths.out, "day date, cluster int, samples bigint")


# ---------------------------------------------------------------------------
# Lab export ingestion


def ingest_exports(spark: SparkSession, source: str, paths: StreamPaths,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Load export lines into the typed table as they arrive; see ``ExportIngest``.

    Lines whose file header has not arrived yet wait for a later call. Once no more
    input will come, ``finish_exports`` loads those still waiting.
    """
    lines = read_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)
    job = ExportIngest(paths.out)
    run_until_caught_up(lines.writeStream.foreachBatch(job), paths.checkpoint)
    return job.typed(spark)


def finish_exports(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Load the lines of files that have no header line, after the last input."""
    job = ExportIngest(paths.out)
    job.flush_headerless(spark)
    return job.typed(spark)


class ExportIngest:
    """foreachBatch handler that loads export lines incrementally.

    A data line can be classified once its file's line 1 (the header) is known,
    because copies of the header are not data. Per micro-batch:

    * new header lines are appended to ``headers``;
    * data lines whose header is known are classified now; the others wait in
      ``pending`` until their header arrives in a later batch;
    * classified lines already loaded or quarantined (by file_name, line_no) are
      dropped, so re-delivered files add nothing;
    * typed rows and quarantined lines are written under the batch id; a repeated
      batch leaves its own earlier output out of account and replaces it.

    Every table is partitioned by a hash bucket of the file name, and a batch
    reads only the buckets of the files it holds, so the work per batch follows
    the batch, not everything loaded before it.

    ``flush_headerless`` loads lines of files whose header never came, as the
    batch load does once the input is complete.
    """

    BUCKETS = 64
    HEADERS = "file_name string, header string"
    LINES = "file_name string, line_no int, line string"
    TYPED = f"file_name string, line_no int, {S.EXPORT_SCHEMA}"
    QUARANTINE = "file_name string, line_no int, reason string, bad_fields int, line string"

    def __init__(self, root: str):
        self.root = root

    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("file_name"), F.lit(self.BUCKETS)).cast("int")

    def _read(self, spark: SparkSession, name: str, schema: str,
              buckets: list[int] | None = None, but: int | None = None) -> DataFrame:
        """Rows of all batches, or all but one, only from ``buckets`` when set."""
        which = "*" if buckets is None else "{" + ",".join(map(str, buckets)) + "}"
        pattern = f"{self._dir(name)}/{store.SNAPSHOT_PREFIX}*/bucket={which}"
        if (buckets is not None and not buckets) or not store.glob_matches(spark, pattern):
            return spark.createDataFrame([], schema)
        rows = (spark.read.schema(f"{schema}, snapshot int").option("basePath", self._dir(name))
                .parquet(pattern))
        return (rows if but is None else rows.where(F.col("snapshot") != but)).drop("snapshot", "bucket")

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        (df.withColumn("bucket", self._bucket()).write.mode("overwrite").partitionBy("bucket")
         .parquet(store.snapshot_path(self._dir(name), batch_id)))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = lab_exports.distinct_lines(batch).select("file_name", "line_no", "line")
        buckets = [r[0] for r in lines.select(self._bucket()).distinct().collect()]
        self._write(lab_exports.file_headers(lines), "headers", batch_id)
        headers = self._read(spark, "headers", self.HEADERS, buckets).distinct()
        body = lines.where(F.col("line_no") != 1)
        waiting = body.join(headers.select("file_name"), "file_name", "left_anti")
        self._write(waiting, "pending", batch_id)
        new_files = lab_exports.file_headers(lines).select("file_name").distinct()
        pending = self._read(spark, "pending", self.LINES, buckets)
        released = pending.join(new_files, "file_name", "left_semi")
        ready = (body.join(headers.select("file_name"), "file_name", "left_semi")
                 .unionByName(released))
        self._classify(spark, ready.distinct(), headers, batch_id, buckets)

    def _classify(self, spark: SparkSession, ready: DataFrame, headers: DataFrame,
                  batch_id: int, buckets: list[int] | None) -> None:
        with_header = ready.join(headers, "file_name", "left")
        typed, malformed = lab_exports.split_loaded(with_header)
        done = (self._read(spark, "typed", self.TYPED, buckets, but=batch_id)
                .select(*lab_exports.KEY)
                .unionByName(self._read(spark, "quarantine", self.QUARANTINE, buckets, but=batch_id)
                             .select(*lab_exports.KEY)))
        self._write(typed.join(done, lab_exports.KEY, "left_anti"), "typed", batch_id)
        self._write(malformed.join(done, lab_exports.KEY, "left_anti"), "quarantine", batch_id)

    def flush_headerless(self, spark: SparkSession) -> None:
        """Load waiting lines of files that have no header line at all."""
        headers = self._read(spark, "headers", self.HEADERS)
        pending = self._read(spark, "pending", self.LINES)
        orphans = pending.join(headers.select("file_name"), "file_name", "left_anti")
        if orphans.isEmpty():
            return
        marker = 10**9 + len(store.complete_snapshots(spark, self._dir("typed")))
        empty = spark.createDataFrame([], self.HEADERS)
        self._classify(spark, orphans.distinct(), empty, marker, None)

    def typed(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "typed", self.TYPED)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "quarantine", self.QUARANTINE)
