"""Loading the raw lab exports into the typed measurement table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuvee import schema as S
from cuvee.session import new_run_dir
from cuvee.sources import lab_exports, store, tables
from cuvee.sources.lab_exports import EXPECTED_HEADER, KEY, NUMBER_PATTERN


def delimited_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line read by position with the twelve-float schema, permissively."""
    return lab_exports.scan(tables.sample_lines(spark, folder))


def header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: does its header match the declared column order?"""
    return lab_exports.header_report(tables.sample_lines(spark, folder))


def ingest(spark: SparkSession, lines: DataFrame, target_dir: str,
           check_header: bool = False) -> DataFrame:
    """Load export lines into ``target_dir``/typed, malformed ones into /quarantine.

    Lines already present in the target (by file_name and line_no) are skipped,
    so loading the same files again adds nothing. Returns the whole typed table.
    """
    typed, malformed = lab_exports.load(lines, check_header)
    for name, rows in (("typed", typed), ("quarantine", malformed)):
        path = f"{target_dir}/{name}"
        if store.exists(spark, path):
            rows = rows.join(spark.read.parquet(path).select(*KEY), KEY, "left_anti")
        rows.write.mode("append").parquet(path)
    return spark.read.parquet(f"{target_dir}/typed")


def ingest_lab_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The typed measurement table loaded from the raw exports."""
    return ingest(spark, tables.sample_lines(spark, folder), new_run_dir(spark, "lab_exports"))


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines that are not twelve plain numbers, with the reason."""
    _, malformed = lab_exports.load(tables.sample_lines(spark, folder))
    return malformed


# ---------------------------------------------------------------------------
# Reference SQL

_DATA_LINES = f"""
uniq AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM sample_lines),
hdr AS (SELECT file_name, line AS header FROM uniq WHERE line_no = 1),
body AS (SELECT u.file_name, u.line_no, u.line,
                list_transform(string_split(u.line, ';'),
                               lambda f: regexp_replace(f, '^\\s+|\\s+$', '', 'g')) AS fields
         FROM uniq u LEFT JOIN hdr h USING (file_name)
         WHERE u.line_no <> 1 AND regexp_replace(u.line, '^\\s+|\\s+$', '', 'g') <> ''
           AND (h.header IS NULL OR u.line <> h.header)),
parsed AS (SELECT *, len(fields) AS n_fields,
                  len(list_filter(fields, lambda f: NOT regexp_full_match(f, '{NUMBER_PATTERN[1:-1]}')))
                  AS n_bad
           FROM body)"""


def _value_sql(i: int, permissive: bool) -> str:
    f = f"fields[{i + 1}]"
    good = f"regexp_full_match({f}, '{NUMBER_PATTERN[1:-1]}')"
    nan = f" WHEN {f} = 'NaN' THEN CAST('NaN' AS FLOAT)" if permissive else ""
    return f"CASE WHEN {good} THEN CAST({f} AS FLOAT){nan} END AS {S.EXPORT_VALUES[i]}"


DELIMITED_SCAN_SQL = f"""WITH {_DATA_LINES}
SELECT file_name, line_no, {", ".join(_value_sql(i, True) for i in range(12))} FROM parsed
"""

INGEST_LAB_EXPORTS_SQL = f"""WITH {_DATA_LINES}
SELECT file_name, line_no, {", ".join(_value_sql(i, False) for i in range(12))} FROM parsed
WHERE n_fields = 12 AND n_bad = 0
"""

QUARANTINE_MALFORMED_LINES_SQL = f"""WITH {_DATA_LINES}
SELECT file_name, line_no,
       CASE WHEN n_fields <> 12 THEN 'field_count' ELSE 'bad_value' END AS reason,
       CAST(n_bad AS INTEGER) AS bad_fields, line
FROM parsed WHERE NOT (n_fields = 12 AND n_bad = 0)
"""

HEADER_CHECK_SQL = f"""WITH {_DATA_LINES}
SELECT f.file_name,
       coalesce(regexp_replace(h.header, '\\s+$', '') = '{EXPECTED_HEADER}', false) AS header_ok,
       CAST(coalesce(c.n, 0) AS BIGINT) AS data_lines
FROM (SELECT DISTINCT file_name FROM uniq) f
LEFT JOIN hdr h USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS n FROM parsed GROUP BY file_name) c USING (file_name)
"""
