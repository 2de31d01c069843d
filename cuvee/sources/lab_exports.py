"""Parsing raw ``;``-delimited lab exports, one table row per text line.

An export file arrives as rows ``(file_name, line_no, line, received_at)``.
Line 1 of a file is its header. Data lines are the other lines, except copies of
the file's own line 1 (a header repeated mid-file) and lines that are blank after
trimming. Fields bind by position to the eleven measurements and the grade;
header names are not compared unless header checking is asked for.

Everything is column expressions over the lines plus one join to the per-file
header table. Spark broadcasts that table if its bytes allow; otherwise adaptive
execution splits a file holding a large share of all lines over several tasks,
which a per-file window could not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee import schema as S
from cuvee.functions.text import strip_space

# A plain decimal number: optional sign, digits with at most one point, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# The header a well-formed export starts with: the lab names, double-quoted, ';'-joined.
EXPECTED_HEADER = ";".join(f'"{name}"' for name in S.LAB_HEADER_NAMES)

KEY = ["file_name", "line_no"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); a re-delivered file's copies count once.

    Lines with the same (file_name, line_no) are copies of each other, so a plain
    ``distinct`` over the line columns keeps exactly one of each. It plans as a
    hash aggregate that drops copies inside each task before the shuffle.
    """
    return lines.select(*KEY, "line").distinct()


def file_headers(lines: DataFrame) -> DataFrame:
    """Line 1 of each file: ``(file_name, header)``."""
    return lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))


def with_headers(lines: DataFrame) -> DataFrame:
    """Deduplicated non-header lines with their file's header (null when missing)."""
    unique = distinct_lines(lines)
    body = unique.where(F.col("line_no") != 1)
    return body.join(file_headers(unique), "file_name", "left")


def drop_non_data(joined: DataFrame) -> DataFrame:
    """Drop blank lines and copies of the file's header from lines with ``header``."""
    blank = strip_space(F.col("line")) == ""
    repeat = F.col("header").isNotNull() & (F.col("line") == F.col("header"))
    return joined.where(~blank & ~repeat)


def data_lines(lines: DataFrame) -> DataFrame:
    """Deduplicated data lines with their file's header (null when it is missing)."""
    return drop_non_data(with_headers(lines))


def with_fields(df: DataFrame) -> DataFrame:
    """Add ``fields`` (trimmed, split at every ';'), ``n_fields`` and ``n_bad``."""
    fields = F.transform(F.split(F.col("line"), ";", -1), strip_space)
    return (df.withColumn("fields", fields)
            .withColumn("n_fields", F.size("fields"))
            .withColumn("n_bad", F.size(F.filter("fields", lambda f: ~f.rlike(NUMBER_PATTERN)))))


def _typed_value(field: Column, permissive: bool) -> Column:
    good = field.rlike(NUMBER_PATTERN)
    value = F.when(good, field.cast("float"))
    if permissive:
        value = value.when(field == "NaN", F.lit(float("nan")).cast("float"))
    return value


def typed_columns(permissive: bool) -> list[Column]:
    """The twelve values by position; a missing field is null."""
    return [_typed_value(F.get(F.col("fields"), i), permissive).alias(name)
            for i, name in enumerate(S.EXPORT_VALUES)]


def scan(lines: DataFrame) -> DataFrame:
    """Permissive positional scan of every data line.

    A plain decimal field becomes the nearest 32-bit float, exactly 'NaN' becomes
    NaN, anything else (or a missing field) becomes null; fields past the twelfth
    are dropped.
    """
    return with_fields(data_lines(lines)).select(*KEY, *typed_columns(permissive=True))


def header_report(lines: DataFrame) -> DataFrame:
    """Per file: whether line 1 matches the declared header, and its data lines."""
    unique = distinct_lines(lines)
    headers = (file_headers(unique)
               .select("file_name",
                       (F.regexp_replace("header", r"\s+$", "") == EXPECTED_HEADER)
                       .alias("header_ok")))
    counts = data_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))
    files = unique.select("file_name").distinct()
    return (files.join(headers, "file_name", "left").join(counts, "file_name", "left")
            .select("file_name", F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
                    F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines")))


def load(lines: DataFrame, check_header: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split data lines into (typed rows, malformed lines with a reason).

    A line loads when it has exactly twelve fields, all plain decimal numbers.
    Otherwise it is quarantined with reason 'field_count' (not twelve fields) or
    'bad_value', and the number of bad fields. With ``check_header`` a file whose
    line 1 is not the declared header is rejected whole, reason 'header'.
    """
    return split_loaded(with_headers(lines), check_header)


def split_loaded(joined: DataFrame, check_header: bool = False) -> tuple[DataFrame, DataFrame]:
    """``load`` for lines already joined to their file's ``header``."""
    parsed = with_fields(drop_non_data(joined))
    ok = (F.col("n_fields") == len(S.EXPORT_VALUES)) & (F.col("n_bad") == 0)
    reason = F.when(F.col("n_fields") != len(S.EXPORT_VALUES), "field_count").otherwise("bad_value")
    if check_header:
        good_header = F.coalesce(
            F.regexp_replace("header", r"\s+$", "") == EXPECTED_HEADER, F.lit(False))
        reason = F.when(~good_header, "header").otherwise(reason)
        ok = ok & good_header
    typed = parsed.where(ok).select(*KEY, *typed_columns(permissive=False))
    malformed = parsed.where(~ok).select(*KEY, reason.alias("reason"),
                                         F.col("n_bad").cast("int").alias("bad_fields"), "line")
    return typed, malformed
