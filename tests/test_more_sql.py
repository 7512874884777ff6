"""More jobs against their SQL statements, on the small tables and on the odd ones."""

from __future__ import annotations

import pytest

from riskframe.plans import (cohorts, cohorts_sql, models, models_sql, records, records_sql,
                             scores, scores_sql)
from tests.oracle import check_against_sql

CASES = [
    (records, "search_patients", records_sql.SEARCH_PATIENTS_SQL),
    (records, "backfill_assessments", records_sql.BACKFILL_ASSESSMENTS_SQL),
    (records, "pack_key_features", records_sql.PACK_KEY_FEATURES_SQL),
    (records, "resolve_disease_label", records_sql.RESOLVE_DISEASE_LABEL_SQL),
    (records, "audit_events", records_sql.AUDIT_EVENTS_SQL),
    (models, "validate_ranges", models_sql.VALIDATE_RANGES_SQL),
    (models, "features_from_map", models_sql.FEATURES_FROM_MAP_SQL),
    (models, "risk_interpretation", models_sql.RISK_INTERPRETATION_SQL),
    (models, "risk_band", models_sql.RISK_BAND_SQL),
    (models, "model_versions", models_sql.MODEL_VERSIONS_SQL),
]


@pytest.mark.parametrize("module,name,statement", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, sf_small, odd_dir, module, name, statement, which):
    folder = sf_small if which == "small" else odd_dir
    check_against_sql(getattr(module, name)(spark, folder), folder, statement)


MORE = [
    (scores, "classification_report", scores_sql.CLASSIFICATION_REPORT_SQL),
    (scores, "pr_curve", scores_sql.PR_CURVE_SQL),
    (scores, "best_f1_threshold", scores_sql.BEST_F1_THRESHOLD_SQL),
    (scores, "recall_floor_threshold", scores_sql.RECALL_FLOOR_THRESHOLD_SQL),
    (scores, "compare_thresholds", scores_sql.COMPARE_THRESHOLDS_SQL),
    (scores, "performance_drift", scores_sql.PERFORMANCE_DRIFT_SQL),
    (cohorts, "class_histogram", cohorts_sql.CLASS_HISTOGRAM_SQL),
    (cohorts, "compare_histograms", cohorts_sql.COMPARE_HISTOGRAMS_SQL),
    (cohorts, "ks_drift", cohorts_sql.KS_DRIFT_SQL),
    (cohorts, "merge_feedback", cohorts_sql.MERGE_FEEDBACK_SQL),
]


@pytest.mark.parametrize("module,name,statement", MORE, ids=[c[1] for c in MORE])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_more_matches_sql(spark, sf_small, odd_dir, module, name, statement, which):
    folder = sf_small if which == "small" else odd_dir
    check_against_sql(getattr(module, name)(spark, folder), folder, statement)


LAST = [
    (records, "key_feature_summary", models_sql.KEY_FEATURE_SUMMARY_SQL),
    (models, "model_catalog", models_sql.MODEL_CATALOG_SQL),
]


@pytest.mark.parametrize("module,name,statement", LAST, ids=[c[1] for c in LAST])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_last_matches_sql(spark, sf_small, odd_dir, module, name, statement, which):
    folder = sf_small if which == "small" else odd_dir
    check_against_sql(getattr(module, name)(spark, folder), folder, statement)


HIST = [
    (scores, "score_histogram", scores_sql.SCORE_HISTOGRAM_SQL),
    (cohorts, "monitor_histograms", cohorts_sql.MONITOR_HISTOGRAMS_SQL),
]


@pytest.mark.parametrize("module,name,statement", HIST, ids=[c[1] for c in HIST])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_hist_matches_sql(spark, sf_small, odd_dir, module, name, statement, which):
    folder = sf_small if which == "small" else odd_dir
    check_against_sql(getattr(module, name)(spark, folder), folder, statement)
