"""Curating the sample records: versions, latest-load merge, quarantine, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee import schema as S
from cuvee.operators.curation import split_valid, version_audit
from cuvee.plans import sql_blocks as Q
from cuvee.session import new_run_dir
from cuvee.sources import tables
from cuvee.sources.keyed import KeyedTable


def sample_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Samples loaded more than once: loads, versions, first/last load, changed."""
    return version_audit(tables.wine_samples(spark, folder), "sample_id", "loaded_at",
                         list(S.EXPORT_VALUES))


def upsert_latest(spark: SparkSession, table_dir: str, loads: DataFrame) -> DataFrame:
    """Merge ``loads`` into the curated table at ``table_dir``; the latest load wins.

    Only the parts of the table that hold these samples are rewritten.
    """
    return KeyedTable(table_dir, "sample_id", "loaded_at", loads.schema).upsert(loads)


def upsert_curated_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table: one row per sample_id, from its latest load."""
    return upsert_latest(spark, new_run_dir(spark, "curated_samples"),
                         tables.wine_samples(spark, folder))


def quarantine_invalid_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that cannot be clustered, with the offending measurement names."""
    out = new_run_dir(spark, "quarantine_samples")
    _, invalid = separate_invalid(tables.wine_samples(spark, folder), out)
    return invalid.select("sample_id", "loaded_at", "bad_columns")


def separate_invalid(samples: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write ``samples`` as two tables under ``out`` and return both.

    ``valid`` has the rows that can be clustered, unchanged; ``quarantine`` has all others,
    whole, with the names of the measurements at fault as ``bad_columns``.
    """
    spark, written = samples.sparkSession, []
    for name, part in zip(("valid", "quarantine"), split_valid(samples, S.SELECTED)):
        part.write.parquet(f"{out}/{name}")
        written.append(spark.read.schema(part.schema).parquet(f"{out}/{name}"))
    return written[0], written[1]


def write_by_grade(df: DataFrame, path: str) -> None:
    """Write every row into the subset folder of its grade value, replacing ``path``.

    Rows are first gathered by grade into parts of an even size, so a grade gets as
    many files as its size needs, and a common grade is still spread over many tasks.
    """
    df.hint("rebalance", S.GRADE).write.mode("overwrite").partitionBy(S.GRADE).parquet(path)


def read_by_grade(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a grade-split folder back with the original schema and column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def grade_partitioned_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the samples split by grade and report rows and samples per subset."""
    samples = tables.wine_samples(spark, folder)
    path = new_run_dir(spark, "samples_by_grade")
    write_by_grade(samples, path)
    back = read_by_grade(spark, path, samples)
    return back.groupBy(S.GRADE).agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_distinct("sample_id").alias("distinct_samples"))


# ---------------------------------------------------------------------------
# Reference SQL

_VALUES = ", ".join(S.EXPORT_VALUES)

SAMPLE_VERSIONS_SQL = f"""
SELECT sample_id, CAST(count(*) AS BIGINT) AS loads,
       CAST(count(DISTINCT loaded_at) AS BIGINT) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT ({_VALUES})) > 1 AS changed
FROM wine_samples GROUP BY sample_id HAVING count(*) > 1
"""

UPSERT_CURATED_SAMPLES_SQL = """
SELECT * FROM wine_samples
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at DESC) = 1
"""

QUARANTINE_INVALID_SAMPLES_SQL = f"""
SELECT sample_id, loaded_at,
       list_filter([{", ".join(f"CASE WHEN NOT {Q.is_reading_sql(c)} THEN '{c}' END" for c in S.SELECTED)}],
                   lambda x: x IS NOT NULL) AS bad_columns
FROM wine_samples WHERE NOT ({Q.usable_sql(S.SELECTED)})
"""

GRADE_PARTITIONED_EXPORT_SQL = """
SELECT quality, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT sample_id) AS BIGINT) AS distinct_samples
FROM wine_samples GROUP BY quality
"""
