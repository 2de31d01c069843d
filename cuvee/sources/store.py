"""Writing result tables as Parquet folders, and reading them back.

Small tables are kept as numbered, immutable snapshots inside a table folder
(``snapshot=000001``, ``snapshot=000002``, ...). A change writes the next
snapshot and never touches an older one, so a reader always sees a complete
table, and a failed write leaves the previous snapshot current (only snapshots
with Spark's ``_SUCCESS`` marker count). The next snapshot is numbered after every
existing folder, so what a killed write left behind blocks nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "snapshot="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """True when the Hadoop glob ``pattern`` matches at least one path."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def _numbers(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of all snapshot folders, finished or not, ascending."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    return sorted(int(name[len(SNAPSHOT_PREFIX):]) for st in fs.listStatus(p)
                  if st.isDirectory() and (name := st.getPath().getName()).startswith(SNAPSHOT_PREFIX))


def complete_snapshots(spark: SparkSession, table_dir: str, after: int = -1) -> list[int]:
    """Numbers of the snapshots above ``after`` that finished writing."""
    return [n for n in _numbers(spark, table_dir)
            if n > after and exists(spark, f"{snapshot_path(table_dir, n)}/_SUCCESS")]


def snapshot_path(table_dir: str, number: int) -> str:
    return f"{table_dir.rstrip('/')}/{SNAPSHOT_PREFIX}{number:06d}"


def latest_snapshot(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """Number of the last snapshot that finished writing, or the last one below ``before``.

    Only the latest folders are looked into, however many there are.
    """
    for number in reversed(_numbers(spark, table_dir)):
        if (before is None or number < before) and exists(
                spark, f"{snapshot_path(table_dir, number)}/_SUCCESS"):
            return number
    return None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    last = latest_snapshot(spark, table_dir)
    return None if last is None else spark.read.parquet(snapshot_path(table_dir, last))


def write_next_snapshot(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next snapshot of the table and return its path."""
    taken = _numbers(df.sparkSession, table_dir)
    path = snapshot_path(table_dir, taken[-1] + 1 if taken else 1)
    df.write.mode("errorifexists").parquet(path)
    return path
