"""Intermediate tables of one run, in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cuvee.session import new_run_dir


BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_DEFAULT = "67108864b"
BATCH_BYTES = "8388608b"


def bound_batches(df: DataFrame) -> DataFrame:
    """The same rows, in Arrow batches of about 8 MB for the rest of the session.

    Texts run from a word to a book, and Spark's default of 64 MB, held several times over
    in every task, is much for them. A session with a setting of its own keeps it.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING) == BATCH_DEFAULT:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return df


_watched: list[list[Scratch]] = []


@contextmanager
def passing_tables() -> Iterator[None]:
    """Delete the tables that operators write inside this block once it ends.

    Results that read them must have been written elsewhere by then.
    """
    made: list[Scratch] = []
    _watched.append(made)
    try:
        yield
    finally:
        _watched.remove(made)
        for scratch in made:
            scratch.drop()


class Scratch:
    """Writes steps of a run as Parquet under a new shared folder and reads them back.

    Lineage ends at each written step, so a lost executor costs only the step at hand.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = new_run_dir(spark, purpose)
        self._made: list[str] = []
        if _watched:
            _watched[-1].append(self)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{len(self._made):03d}-{name}"
        df.write.parquet(path)
        self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_before(self, keep_last: int) -> None:
        """Delete all but the last ``keep_last`` steps, which nothing reads any more."""
        for i, path in enumerate(self._made[:-keep_last]):
            if path:
                self._delete(path)
                self._made[i] = ""

    def drop(self) -> None:
        """Delete all steps and their folder, which is this run's own."""
        if self._made:
            self._delete(self.folder)
            self._made = []

    def _delete(self, path: str) -> None:
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
