"""Each analysis equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import duck_views
from cuvee.plans import clustering, curation, exports, features, groups, profile, streams

CASES = [
    (profile.preview, profile.PREVIEW_SQL),
    (profile.grade_values, profile.GRADE_VALUES_SQL),
    (profile.grade_counts, profile.GRADE_COUNTS_SQL),
    (profile.grade_cardinality, profile.GRADE_CARDINALITY_SQL),
    (profile.grade_slice, profile.GRADE_SLICE_SQL),
    (profile.grade_threshold_split, profile.GRADE_THRESHOLD_SPLIT_SQL),
    (profile.grade_bands, profile.GRADE_BANDS_SQL),
    (profile.measurement_profile, profile.MEASUREMENT_PROFILE_SQL),
    (profile.cluster_split_sizes, profile.CLUSTER_SPLIT_SIZES_SQL),
    (profile.grade_feature_profile, profile.GRADE_FEATURE_PROFILE_SQL),
    (curation.sample_versions, curation.SAMPLE_VERSIONS_SQL),
    (curation.upsert_curated_samples, curation.UPSERT_CURATED_SAMPLES_SQL),
    (curation.quarantine_invalid_samples, curation.QUARANTINE_INVALID_SAMPLES_SQL),
    (curation.grade_partitioned_export, curation.GRADE_PARTITIONED_EXPORT_SQL),
    (exports.delimited_scan, exports.DELIMITED_SCAN_SQL),
    (exports.header_check, exports.HEADER_CHECK_SQL),
    (exports.ingest_lab_exports, exports.INGEST_LAB_EXPORTS_SQL),
    (exports.quarantine_malformed_lines, exports.QUARANTINE_MALFORMED_LINES_SQL),
    (features.assemble_selected, features.ASSEMBLE_SELECTED_SQL),
    (features.assemble_all, features.ASSEMBLE_ALL_SQL),
    (features.robust_stats_exact, features.ROBUST_STATS_EXACT_SQL),
    (features.robust_scale, features.ROBUST_SCALE_SQL),
    (features.mean_center, features.MEAN_CENTER_SQL),
    (features.feature_covariance, features.FEATURE_COVARIANCE_SQL),
    (features.scaler_apply_incoming, features.SCALER_APPLY_INCOMING_SQL),
    (clustering.threshold_counts, clustering.THRESHOLD_COUNTS_SQL),
    (clustering.curated_threshold_counts, clustering.CURATED_THRESHOLD_COUNTS_SQL),
    (clustering.kmeans_fixed_start, clustering.KMEANS_FIXED_START_SQL),
    (clustering.kmeans_fixed_start_assign, clustering.KMEANS_FIXED_START_ASSIGN_SQL),
    (clustering.kmeans_all_features_fixed_start,
     clustering.KMEANS_ALL_FEATURES_FIXED_START_SQL),
    (clustering.kmeans_scaled_fixed_start, clustering.KMEANS_SCALED_FIXED_START_SQL),
    (clustering.cluster_feature_profile, clustering.CLUSTER_FEATURE_PROFILE_SQL),
    (clustering.grade_cluster_crosstab, clustering.GRADE_CLUSTER_CROSSTAB_SQL),
    (clustering.grade_cluster_histogram, clustering.GRADE_CLUSTER_HISTOGRAM_SQL),
    (clustering.cluster_style_lookup, clustering.CLUSTER_STYLE_LOOKUP_SQL),
    (clustering.silhouette, clustering.SILHOUETTE_SQL),
    (clustering.silhouette_per_cluster, clustering.SILHOUETTE_PER_CLUSTER_SQL),
    (clustering.score_incoming_samples, clustering.SCORE_INCOMING_SAMPLES_SQL),
    (clustering.cluster_grade_purity, clustering.CLUSTER_GRADE_PURITY_SQL),
    (clustering.incoming_cluster_shift, clustering.INCOMING_CLUSTER_SHIFT_SQL),
    (clustering.cluster_grade_agreement, clustering.CLUSTER_GRADE_AGREEMENT_SQL),
    (clustering.winery_cluster_share_by_month, clustering.WINERY_CLUSTER_SHARE_BY_MONTH_SQL),
    (groups.kmeans_per_wine_type, groups.KMEANS_PER_WINE_TYPE_SQL),
    (groups.kmeans_per_winery, groups.KMEANS_PER_WINERY_SQL),
    (streams.stream_grade_counts, streams.STREAM_GRADE_COUNTS_SQL),
    (streams.stream_curated_upsert, streams.STREAM_CURATED_UPSERT_SQL),
    (streams.stream_ingest_lab_exports, streams.STREAM_INGEST_LAB_EXPORTS_SQL),
    (streams.stream_score_incoming, streams.STREAM_SCORE_INCOMING_SQL),
    (streams.stream_cluster_share_by_day, streams.STREAM_CLUSTER_SHARE_BY_DAY_SQL),
    (streams.stream_winery_cluster_share, streams.STREAM_WINERY_CLUSTER_SHARE_SQL),
]

# A cross-section run again on the deliberately dirty copy of the tables.
ODD = {"grade_bands", "measurement_profile", "sample_versions", "upsert_curated_samples",
       "delimited_scan", "ingest_lab_exports", "quarantine_malformed_lines", "header_check",
       "robust_stats_exact", "threshold_counts", "kmeans_per_winery", "silhouette",
       "score_incoming_samples", "grade_cardinality", "curated_threshold_counts",
       "cluster_style_lookup", "kmeans_scaled_fixed_start", "cluster_grade_agreement",
       "stream_curated_upsert", "stream_ingest_lab_exports", "quarantine_invalid_samples",
       "grade_partitioned_export", "kmeans_per_wine_type"}


@pytest.mark.parametrize("fn,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, fn, sql):
    assert_same_rows(rows_of_spark(fn(spark, sf_dir)), rows_of_duck(duck, sql))


@pytest.mark.parametrize("fn,sql", [c for c in CASES if c[0].__name__ in ODD],
                         ids=sorted(ODD, key=[c[0].__name__ for c in CASES].index))
def test_matches_reference_sql_on_dirty_tables(spark, odd_dir, fn, sql):
    con = duck_views(odd_dir)
    assert_same_rows(rows_of_spark(fn(spark, odd_dir)), rows_of_duck(con, sql))
