"""A table with one row for each key, kept current without being rewritten.

Rows are stored by a hash of their key in ``buckets`` parts. An upsert rewrites only the parts
that its keys fall into, as new files, and then publishes a small index that says where
each part's current files are. Readers follow the last complete index, so they always see
a whole table, and a failed upsert changes nothing. Files of earlier versions stay until the
storage's own clean-up.

    <root>/index/snapshot=000007     bucket, version, mark
    <root>/data/version=000007/bucket=12/...
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuvee.operators.curation import latest_per_key
from cuvee.sources import store

INDEX = "bucket int, version int, buckets int, mark bigint"
BUCKETS = 32


@dataclass(frozen=True)
class KeyedTable:
    """The table in folder ``root``: of rows with equal ``key`` it keeps the greatest ``order``."""

    root: str
    key: str
    order: str
    schema: StructType
    buckets: int = BUCKETS          # of a new table; an existing one keeps its number

    def _index(self, spark: SparkSession) -> list:
        last = store.latest_snapshot(spark, f"{self.root}/index")
        if last is None:
            return []
        path = store.snapshot_path(f"{self.root}/index", last)
        return spark.read.schema(INDEX).parquet(path).collect()     # one row for each bucket

    def _data(self, spark: SparkSession, entries: list) -> DataFrame:
        """The current rows of the parts that the index ``entries`` name."""
        paths = [f"{self.root}/data/version={e['version']:06d}/bucket={e['bucket']}" for e in entries
                 if e["version"]]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._data(spark, self._index(spark))

    def mark(self, spark: SparkSession) -> int:
        """The mark of the last upsert that had one, or -1."""
        return max((e["mark"] for e in self._index(spark)), default=-1)

    def upsert(self, rows: DataFrame, mark: int = -1) -> DataFrame:
        """Merge ``rows`` into the table and return it.

        Merging the same rows again changes nothing, and an older row never replaces a newer
        one. ``mark`` tells a caller later how far it had come.
        """
        spark, index = rows.sparkSession, self._index(rows.sparkSession)
        buckets = index[0]["buckets"] if index else self.buckets
        index = {e["bucket"]: e for e in index}
        number = F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")
        touched = [r[0] for r in rows.select(number.alias("b")).distinct().collect()]   # at most one for each bucket
        version = 1 + max((e["version"] for e in index.values()), default=0)
        old = self._data(spark, [index[b] for b in touched if b in index])
        merged = latest_per_key(old.unionByName(rows), self.key, self.order)
        if touched:
            (merged.withColumn("bucket", number).repartition(buckets, "bucket").write.mode("overwrite")
             .partitionBy("bucket").parquet(f"{self.root}/data/version={version:06d}"))
        last = max(mark, max((e["mark"] for e in index.values()), default=-1))
        table = [(b, version if b in touched else index[b]["version"] if b in index else 0, buckets, last)
                 for b in range(buckets)]
        store.write_next_snapshot(spark.createDataFrame(table, INDEX).coalesce(1), f"{self.root}/index")
        return self.read(spark)
