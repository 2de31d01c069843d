"""Streaming jobs: any batching, stop and restart give the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from cuvee import schema as S
from cuvee.plans import clustering, curation, exports, profile
from cuvee.plans.common import fixed_start_fit
from cuvee.sources import store
from cuvee.streaming import jobs


def split_table(src: str, dest: str, parts: int, reverse: bool = False) -> list[str]:
    """Copy a Parquet table into ``parts`` files, optionally in reverse row order."""
    table = pq.read_table(src)
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def staged(src: str, tmp_path, parts: int, reverse: bool = False):
    """All parts written to a staging folder; ``release(n)`` exposes the first n."""
    stage = tmp_path / "stage"
    files = split_table(src, str(stage), parts, reverse)
    live = tmp_path / "live"
    live.mkdir()

    def release(n: int) -> str:
        for f in files[:n]:
            target = live / os.path.basename(f)
            if not target.exists():
                os.link(f, target)
        return str(live)
    return release


@pytest.mark.parametrize("job,batch_fn,reverse", [
    ("grade_counts", profile.grade_counts, True),
    ("curated_upsert", curation.upsert_curated_samples, True),
])
def test_sample_streams_survive_restart(spark, sf_dir, tmp_path, job, batch_fn, reverse):
    release = staged(os.path.join(sf_dir, "wine_samples.parquet"), tmp_path, 5, reverse)
    paths = jobs.StreamPaths(str(tmp_path / "job"))
    run = getattr(jobs, job)
    run(spark, release(2), paths, max_files_per_trigger=1)      # stop after two files
    result = run(spark, release(5), paths, max_files_per_trigger=2)
    assert_same_rows(rows_of_spark(result), rows_of_spark(batch_fn(spark, sf_dir)))


def test_scoring_streams_survive_restart(spark, sf_dir, tmp_path, duck):
    release = staged(os.path.join(sf_dir, "incoming_samples.parquet"), tmp_path, 4)
    model = fixed_start_fit(spark, sf_dir).model
    scores = jobs.StreamPaths(str(tmp_path / "scores"))
    share = jobs.StreamPaths(str(tmp_path / "share"))
    jobs.score_incoming(spark, release(1), model, scores, max_files_per_trigger=1)
    jobs.cluster_share_by_day(spark, release(1), model, share, max_files_per_trigger=1)
    got = jobs.score_incoming(spark, release(4), model, scores, max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(got),
                     rows_of_spark(clustering.score_incoming_samples(spark, sf_dir)))
    got = jobs.cluster_share_by_day(spark, release(4), model, share, max_files_per_trigger=1)
    from cuvee.plans.streams import STREAM_CLUSTER_SHARE_BY_DAY_SQL
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck, STREAM_CLUSTER_SHARE_BY_DAY_SQL))


def test_export_stream_with_headers_arriving_late(spark, sf_dir, tmp_path):
    # Reverse order puts every file's header after its data lines.
    release = staged(os.path.join(sf_dir, "sample_lines.parquet"), tmp_path, 6, reverse=True)
    paths = jobs.StreamPaths(str(tmp_path / "ingest"))
    jobs.ingest_exports(spark, release(3), paths, max_files_per_trigger=1)
    jobs.ingest_exports(spark, release(6), paths, max_files_per_trigger=1)
    got = jobs.finish_exports(spark, paths)
    want = exports.ingest_lab_exports(spark, sf_dir)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))
    quarantined = jobs.ExportIngest(paths.out).quarantine(spark)
    assert_same_rows(rows_of_spark(quarantined),
                     rows_of_spark(exports.quarantine_malformed_lines(spark, sf_dir)))


@pytest.mark.parametrize("job,batch_fn", [
    ("grade_counts", profile.grade_counts),
    ("curated_upsert", curation.upsert_curated_samples),
])
def test_sample_streams_on_dirty_tables(spark, odd_dir, tmp_path, job, batch_fn):
    release = staged(os.path.join(odd_dir, "wine_samples.parquet"), tmp_path, 4, reverse=True)
    paths = jobs.StreamPaths(str(tmp_path / "job"))
    run = getattr(jobs, job)
    run(spark, release(1), paths, max_files_per_trigger=1)
    result = run(spark, release(4), paths, max_files_per_trigger=3)
    assert_same_rows(rows_of_spark(result), rows_of_spark(batch_fn(spark, odd_dir)))


HEADER = ";".join(f'"{n}"' for n in S.LAB_HEADER_NAMES)
ROW = ";".join(["1.5"] * 12)


def export_lines(spark, lines):
    """Made-up export lines: (line_no, text) of one file."""
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([("f.csv", n, text, at) for n, text in lines], jobs.LINES_SCHEMA)


def loaded(job, spark):
    return (sorted(r.line_no for r in job.typed(spark).collect()),
            sorted(r.line_no for r in job.quarantine(spark).collect()))


def test_a_repeated_export_batch_changes_nothing(spark, tmp_path):
    job = jobs.ExportIngest(str(tmp_path))
    first = export_lines(spark, [(1, HEADER), (2, ROW), (3, "bad;line")])
    for _ in range(3):
        job(first, 0)
        assert loaded(job, spark) == ([2], [3])
    for _ in range(2):
        job(export_lines(spark, [(2, ROW), (4, ROW)]), 1)
        assert loaded(job, spark) == ([2, 4], [3])


@pytest.mark.parametrize("first_line,typed", [(HEADER, [2]), (ROW, [2])])
def test_export_lines_wait_for_a_late_header(spark, tmp_path, first_line, typed):
    job = jobs.ExportIngest(str(tmp_path))
    job(export_lines(spark, [(2, ROW if first_line == HEADER else "2" + ROW), (3, first_line)]), 0)
    assert loaded(job, spark) == ([], [])
    job(export_lines(spark, [(1, first_line)]), 1)
    job.flush_headerless(spark)
    assert loaded(job, spark) == (typed, [])            # line 3 repeats the file's first line


def test_a_half_written_snapshot_blocks_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    store.write_next_snapshot(spark.range(3), table)
    os.makedirs(store.snapshot_path(table, 2))          # what a killed write leaves
    assert store.read_current(spark, table).count() == 3
    store.write_next_snapshot(spark.range(5), table)
    assert store.read_current(spark, table).count() == 5
