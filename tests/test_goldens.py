"""Small hand-checked cases for the operators, built from tiny tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cuvee.operators.kmeans import KMeansModel, fit_fixed_start, fit_mllib
from cuvee.operators.pca import fit_pca
from cuvee.operators.quantiles import exact_quantiles
from cuvee.operators.scaling import fit_mean, fit_robust
from cuvee.sources import lab_exports


def test_exact_quantiles_without_interpolation(spark):
    df = spark.createDataFrame([(float(v), 5.0) for v in [1, 2, 3, 4, 5, 6, 7, 100]],
                               "x double, c double")
    q = exact_quantiles(df, ["x", "c"], [0.25, 0.5, 0.75])
    assert q["x"] == [2.0, 4.0, 6.0]
    stats = fit_robust(df, ["x", "c"])
    assert stats.ranges == (4.0, 0.0)
    first = df.limit(1).select(*stats.scaled()).collect()[0]
    assert tuple(first) == (0.25, 0.0)


def test_mean_centring(spark):
    df = spark.createDataFrame([(float(v), 5.0) for v in [1, 2, 3, 4, 5, 6, 7, 100]],
                               "x double, c double")
    m = fit_mean(df, ["x", "c"])
    assert m.means == (16.0, 5.0)
    assert tuple(df.limit(1).select(*m.scaled()).collect()[0]) == (-15.0, 0.0)


def test_empty_cluster_keeps_its_centre(spark):
    df = spark.createDataFrame([(1.0, 1.0)] * 5, "a double, b double")
    fit = fit_fixed_start(df, KMeansModel(("a", "b"), ((0.0, 0.0), (9.0, 9.0))), updates=3)
    assert fit.model.centres == ((1.0, 1.0), (9.0, 9.0))
    assert fit.rows == [5, 0]


def test_pca_small_case(spark):
    df = spark.createDataFrame([(12.0, 10.0), (8.0, 10.0), (10.0, 11.0), (10.0, 9.0)],
                               "a double, b double")
    pcs = fit_pca(df, ["a", "b"], 2)
    assert np.allclose(pcs.loadings, [[1.0, 0.0], [0.0, 1.0]])
    assert pcs.shares() == pytest.approx([0.8, 0.2])
    proj = [tuple(r) for r in df.select(*pcs.scores()).collect()]
    assert proj == [(12.0, 10.0), (8.0, 10.0), (10.0, 11.0), (10.0, 9.0)]


def test_delimited_scan_binds_by_position(spark):
    # Made-up export lines for the test, header columns deliberately reversed.
    lines = ['"y";"x"', "0.27;1", "bad;2", "3", "4;5;6", ";7", "1,5;8", "  ", '"y";"x"',
             " 2.5 ;NaN\r"]
    df = spark.createDataFrame([("f.csv", i + 1, t, None) for i, t in enumerate(lines)],
                               "file_name string, line_no int, line string, received_at timestamp")
    got = {r["line_no"]: (r["fixed_acidity"], r["volatile_acidity"])
           for r in lab_exports.scan(df).collect()}
    assert set(got) == {2, 3, 4, 5, 6, 7, 10}
    assert got[2] == (pytest.approx(0.27000001072883606, abs=0), 1.0)
    assert got[3] == (None, 2.0)
    assert got[4] == (3.0, None)
    assert got[5] == (4.0, 5.0)
    assert got[6] == (None, 7.0)
    assert got[7] == (None, 8.0)
    assert got[10][0] == 2.5 and math.isnan(got[10][1])
    typed, bad = lab_exports.load(df)
    assert typed.count() == 0
    reasons = {r["line_no"]: (r["reason"], r["bad_fields"]) for r in bad.collect()}
    assert reasons[2] == ("field_count", 0) and reasons[3] == ("field_count", 1)


def test_csv_reader_checks_header_on_request(spark, tmp_path):
    # Made-up export file whose header lists the columns in the wrong order.
    names = list(lab_exports.S.LAB_HEADER_NAMES)
    swapped = names[1:2] + names[0:1] + names[2:]
    path = tmp_path / "export.csv"
    path.write_text(";".join(f'"{n}"' for n in swapped) + "\n" +
                    ";".join(str(v) for v in range(1, 13)) + "\n")
    from cuvee.sources.tables import read_lab_csv
    loose = read_lab_csv(spark, str(path)).collect()
    assert loose[0][0] == 1.0
    with pytest.raises(Exception):
        read_lab_csv(spark, str(path), check_header=True).collect()


def test_header_check_rejects_reordered_files(spark):
    good = lab_exports.EXPECTED_HEADER
    bad = good.replace('"fixed acidity";"volatile acidity"', '"volatile acidity";"fixed acidity"')
    row = ";".join(["1"] * 12)
    data = [("a", 1, good + "\r", None), ("a", 2, row, None), ("b", 1, bad, None),
            ("b", 2, row, None), ("b", 3, row, None)]
    df = spark.createDataFrame(data, "file_name string, line_no int, line string, "
                                     "received_at timestamp")
    report = {r["file_name"]: (r["header_ok"], r["data_lines"])
              for r in lab_exports.header_report(df).collect()}
    assert report == {"a": (True, 1), "b": (False, 2)}
    typed, bad_lines = lab_exports.load(df, check_header=True)
    assert [r["file_name"] for r in typed.collect()] == ["a"]
    assert {r["reason"] for r in bad_lines.collect()} == {"header"}


def test_grouped_kmeans_matches_single_fit(spark):
    from cuvee.operators.grouped_kmeans import fit_fixed_start_by_group

    rng = np.random.default_rng(7)
    rows = [("g1" if i % 3 else "g2", float(x), float(y))
            for i, (x, y) in enumerate(rng.normal(size=(120, 2)) * 3)]
    df = spark.createDataFrame(rows, "g string, a double, b double")
    start = KMeansModel(("a", "b"), ((-1.0, 0.0), (1.0, 0.0)))
    for limit in (10, 0):   # broadcast centre table, then the salted shuffle join
        out = fit_fixed_start_by_group(df, "g", start, 5, "g", broadcast_limit=limit, salts=4)
        for g in ("g1", "g2"):
            single = fit_fixed_start(df.where(F.col("g") == g), start, 5)
            got = {r["cluster"]: r for r in out.where(F.col("g") == g).collect()}
            for c in range(2):
                assert got[c]["centre"] == pytest.approx(single.model.centres[c])
                assert got[c]["rows"] == single.rows[c]
                assert got[c]["cost"] == pytest.approx(single.cost[c])


def test_vector_assembly_and_elements(spark):
    from cuvee.operators.assembly import assemble_vector, vector_elements

    df = spark.createDataFrame([(0.27, 1.0), (None, 2.0), (3.0, float("nan")), (0.0, 0.0)],
                               "x float, y double")
    with pytest.raises(Exception):
        assemble_vector(df, ["x", "y"]).collect()
    kept = assemble_vector(df, ["x", "y"], on_invalid="skip")
    rows = kept.select(*vector_elements("features", 2)).collect()
    assert [tuple(r) for r in rows] == [(0.27000001072883606, 1.0), (0.0, 0.0)]


def test_adjusted_rand_index():
    from cuvee.plans.clustering import adjusted_rand

    assert adjusted_rand([(0, 0, 2), (1, 1, 2)]) == (4, 1.0)
    assert adjusted_rand([(0, 0, 1), (0, 1, 1), (1, 0, 1), (1, 1, 1)])[1] == pytest.approx(-0.5)


def test_spark_ml_fit_is_finished_to_a_fixed_point(spark):
    rng = np.random.default_rng(11)
    pts = np.vstack([rng.normal(0, 1, size=(150, 2)), rng.normal(3, 1, size=(150, 2))])
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "a double, b double")
    model = fit_mllib(df, ["a", "b"], 2, 1, max_iter=1)
    c = np.array(model.centres)
    lab = ((pts[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
    for j in range(2):
        assert c[j] == pytest.approx(pts[lab == j].mean(0), rel=1e-9)
    assert list(c[0]) <= list(c[1])
