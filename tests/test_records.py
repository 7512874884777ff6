"""Record jobs against their SQL statements, and small cases with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from riskframe.plans import records as jobs
from riskframe.plans import records_sql as sql
from tests.oracle import check_against_sql

CASES = [
    ("pending_followups", sql.PENDING_FOLLOWUPS_SQL, True),
    ("followup_counts", sql.FOLLOWUP_COUNTS_SQL, False),
    ("followup_history", sql.FOLLOWUP_HISTORY_SQL, False),
    ("followup_accuracy", sql.FOLLOWUP_ACCURACY_SQL, False),
    ("confirmed_cases", sql.CONFIRMED_CASES_SQL, False),
    ("latest_assessment", sql.LATEST_ASSESSMENT_SQL, False),
    ("assessment_history", sql.ASSESSMENT_HISTORY_SQL, False),
    ("patient_rollup", sql.PATIENT_ROLLUP_SQL, False),
    ("features_from_record", sql.FEATURES_FROM_RECORD_SQL, False),
    ("audit_totals", sql.AUDIT_TOTALS_SQL, False),
    ("audit_top_actors", sql.AUDIT_TOP_ACTORS_SQL, True),
    ("audit_by_action", sql.AUDIT_BY_ACTION_SQL, False),
    ("audit_search", sql.AUDIT_SEARCH_SQL, True),
]


@pytest.mark.parametrize("name,statement,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, sf_small, odd_dir, name, statement, ordered, which):
    folder = sf_small if which == "small" else odd_dir
    df = getattr(jobs, name)(spark, folder)
    check_against_sql(df, folder, statement, ordered=ordered)


def _patients(spark, rows):
    return spark.createDataFrame(rows, "id bigint, hn string, name string, age int, "
                                       "created_at timestamp_ntz")


def _assessments(spark, rows):
    cols = ("id bigint, patient_id bigint, disease string, features_json string, "
            "glucose double, bmi double, risk_prob double, risk_level string, prediction int, "
            "note string, created_at timestamp_ntz")
    return spark.createDataFrame(rows, cols)
