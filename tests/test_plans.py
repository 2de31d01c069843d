"""Plan shape guards: no Python in the row path, no cartesian joins, pruned scans."""

from __future__ import annotations

import pytest

from cuvee.plans import clustering, curation, features, groups, profile

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(profile.grade_counts(spark, small_dir))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "quality" in schema and "lab_note" not in schema and "alcohol" not in schema


def test_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(profile.grade_slice(spark, small_dir))
    assert "PushedFilters: [IsNotNull(quality), EqualTo(quality,6.0)]" in text


def test_lloyd_pass_prunes_scan_and_aggregates_map_side(spark, small_dir):
    from cuvee import schema as S
    from cuvee.operators.kmeans import _pass_frame, start_model
    from cuvee.plans.common import usable
    from cuvee.sources import tables

    start = start_model(tables.start_centres(spark, small_dir), "raw7_k2", S.SELECTED)
    points = usable(tables.wine_samples(spark, small_dir)).select(*S.SELECTED)
    spark.catalog.clearCache()       # samples cached by another test would hide the scan
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")   # show the whole ReadSchema
    try:
        text = plan_text(_pass_frame(points, S.SELECTED, [start.centres]))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert all(c in schema for c in S.SELECTED)
    assert "quality" not in schema and "lab_note" not in schema and "citric_acid" not in schema
    assert "IsNotNull(alcohol)" in text
    assert "partial_sum" in text and text.index("partial_sum") > text.index("Exchange")


def test_runs_share_a_pass_without_copies_of_the_rows(spark):
    from cuvee.operators.kmeans import _pass_frame

    points = spark.createDataFrame([(0.0,), (1.0,)], "x double")
    assert "Generate" not in plan_text(_pass_frame(points, ["x"], [((0.0,), (1.0,)), ((0.5,),)]))


def test_latest_loads_are_picked_from_needed_columns_only(spark, small_dir):
    from cuvee import schema as S

    curated = clustering._curated(spark, small_dir, (S.GRADE,))
    assert curated.columns == ["sample_id", "loaded_at", S.GRADE, *S.SELECTED]
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        text = plan_text(curated)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "lab_note" not in text


def test_grade_export_writes_few_files_for_each_grade(spark, small_dir, tmp_path):
    from cuvee.sources import tables

    samples = tables.wine_samples(spark, small_dir).repartition(16)
    curation.write_by_grade(samples, str(tmp_path / "out"))
    for grade in (tmp_path / "out").glob("quality=*"):
        assert len(list(grade.glob("*.parquet"))) == 1


def test_winery_models_are_not_broadcast(spark):
    from cuvee.operators.kmeans import KMeansModel
    from cuvee.plans.winery_models import _month_rule, _schema

    start = KMeansModel(("x",), ((0.0,), (1.0,)))
    loads = spark.createDataFrame([("A", 1.0)], "winery_code string, x0 double")
    text = plan_text(_month_rule(start)(loads, spark.createDataFrame([], _schema(2, 1)), start.centres))
    assert text.count("SortMergeJoin") == 2


def test_spark_ml_is_given_small_partitions(spark, monkeypatch):
    from cuvee.operators import kmeans

    monkeypatch.setattr(kmeans, "PART_ROWS", 10)
    points = spark.createDataFrame([(float(i),) for i in range(95)], "x double").coalesce(2)
    assert kmeans.dealt_out(points).rdd.getNumPartitions() == 10


def test_spark_ml_is_given_small_partitions_of_uneven_files(spark, monkeypatch):
    from cuvee.operators import kmeans

    monkeypatch.setattr(kmeans, "PART_ROWS", 100)
    large = spark.range(400).coalesce(1)
    points = large.union(spark.range(8).repartition(8)).selectExpr("double(id) AS x")
    assert max(len(part) for part in kmeans.dealt_out(points).rdd.glom().collect()) <= 100


def test_rows_are_dealt_out_once(spark, monkeypatch):
    from cuvee.operators import kmeans

    monkeypatch.setattr(kmeans, "PART_ROWS", 100)
    points = spark.range(0, 700, 1, 3).selectExpr("double(id) AS x")
    dealt = kmeans.dealt_out(points)
    assert max(len(part) for part in dealt.rdd.glom().collect()) > 100     # by a row or two
    assert kmeans.dealt_out(dealt) is dealt
