"""Curated tables: upserts touch only their own part, streams don't reread their past."""

from __future__ import annotations

import os

from compare import assert_same_rows, rows_of_spark
from cuvee.plans import curation
from cuvee.sources import tables
from cuvee.sources.keyed import KeyedTable
from cuvee.streaming import jobs
from test_streaming import staged


def versions(root) -> list[str]:
    return sorted(p.parent.name + "/" + p.name for p in root.glob("data/version=*/bucket=*"))


def test_an_upsert_of_one_row_rewrites_one_part(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id", "1L AS at", "'old' AS note")
    table = KeyedTable(str(tmp_path), "id", "at", rows.schema, buckets=8)
    assert table.read(spark).count() == 0 and table.mark(spark) == -1
    table.upsert(rows, mark=4)
    assert len(versions(tmp_path)) == 8
    newer = spark.createDataFrame([(7, 2, "new"), (7, 3, "newest"), (7, 0, "late")], rows.schema)
    for _ in range(2):                          # a repeated upsert gives the same table
        got = table.upsert(newer)
        assert got.where("note <> 'old'").collect() == [(7, 3, "newest")] and got.count() == 1000
    added = versions(tmp_path)[8:]
    assert len(added) == 2 and len({a.split("/")[1] for a in added}) == 1
    assert table.mark(spark) == 4
    os.makedirs(tmp_path / "index" / "snapshot=000099")     # what a killed upsert leaves
    assert table.upsert(spark.createDataFrame([(5000, 1, "old")], rows.schema)).count() == 1001
    assert table.upsert(newer.where("false")).count() == 1001


def test_streamed_changes_are_merged_now_and_then(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FOLD", 3)
    release = staged(os.path.join(small_dir, "wine_samples.parquet"), tmp_path, 8, reverse=True)
    paths = jobs.StreamPaths(str(tmp_path / "job"))
    jobs.curated_upsert(spark, release(4), paths, max_files_per_trigger=1)
    got = jobs.curated_upsert(spark, release(8), paths, max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(got), rows_of_spark(curation.upsert_curated_samples(spark, small_dir)))
    log = jobs.CuratedLog(paths.out, tables.wine_samples(spark, small_dir).schema)
    assert log.base.mark(spark) == 5            # batches 0 to 2 and 3 to 5; 6 and 7 lie on top
    first = spark.read.parquet(f"{log.changes}/snapshot=000000")
    log(first, 8)                               # old loads delivered again
    assert_same_rows(rows_of_spark(log.table(spark)), rows_of_spark(got))
