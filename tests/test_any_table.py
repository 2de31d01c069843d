"""The analysis on tables of any kind, charts for any number of clusters, and settled fits."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cuvee import schema as S
from cuvee.operators.kmeans import assignment_stats, fit_mllib, fit_mllib_by_k
from cuvee.plans import curation
from cuvee.plans.common import usable
from cuvee.sources import tables
from test_grade_analyses import  ranges


def test_clusters_settle_whatever_the_first_limit(spark, small_dir):
    points = usable(tables.wine_samples(spark, small_dir)).select(*S.SELECTED).cache()
    model = fit_mllib(points, S.SELECTED, k=6, max_iter=2)
    stats = assignment_stats(points, model)
    for mean, centre in zip(stats.means(model.centres), model.centres):
        assert centre == pytest.approx(mean, rel=1e-9)


def test_models_of_several_sizes_settle_together(spark, small_dir):
    points = usable(tables.wine_samples(spark, small_dir)).select(*S.SELECTED).cache()
    for k, model in zip((2, 5), fit_mllib_by_k(points, S.SELECTED, (2, 5))):
        alone = fit_mllib(points, S.SELECTED, k)
        for centre, other in zip(model.centres, alone.centres, strict=True):
            assert centre == pytest.approx(other, rel=1e-9)


def test_valid_and_invalid_samples_add_up(spark, odd_dir, tmp_path):
    samples = tables.wine_samples(spark, odd_dir)
    valid, invalid = curation.separate_invalid(samples, str(tmp_path))
    both = valid.unionByName(invalid.drop("bad_columns"))
    assert Counter(map(str, both.collect())) == Counter(map(str, samples.collect()))
    assert invalid.where("size(bad_columns) = 0").count() == 0 < invalid.count()
