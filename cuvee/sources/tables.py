"""Reading the Parquet tables of a data folder.

Each table lives at ``<folder>/<name>.parquet``. Reads are lazy, so the column
selection and filters of the consuming query reach the Parquet scan
(``ReadSchema`` / ``PushedFilters``) through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuvee import schema as S


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def wine_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, S.SAMPLE_TABLE)


def incoming_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, S.INCOMING_TABLE)


def sample_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, S.LINES_TABLE)


def start_centres(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, S.CENTRES_TABLE)


def cluster_styles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, S.STYLES_TABLE)


def distinct_incoming(spark: SparkSession, folder: str, cols: tuple[str, ...]) -> DataFrame:
    """One row per incoming sample: repeated deliveries are identical copies.

    ``distinct`` over the needed columns keeps one copy of each and plans as a hash
    aggregate that drops copies inside each task before the shuffle.
    """
    return incoming_samples(spark, folder).select("sample_id", *cols).distinct()


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """A graded sample table read with the declared schema."""
    return spark.read.schema(S.SAMPLE_SCHEMA).parquet(path)


def read_lab_csv(spark: SparkSession, path: str, check_header: bool = False) -> DataFrame:
    """Read ``;``-delimited lab export files with the declared twelve-float schema.

    Fields bind by position and parse permissively (a bad field becomes null,
    extra fields are dropped). With ``check_header`` Spark compares each file's
    header with the declared names and fails on a mismatch, so reordered columns
    cannot load silently.
    """
    schema = ", ".join(f"`{n}` float" for n in S.LAB_HEADER_NAMES)
    return (spark.read.schema(schema)
            .option("header", "true").option("sep", ";").option("mode", "PERMISSIVE")
            .option("enforceSchema", "false" if check_header else "true")
            .csv(path))
