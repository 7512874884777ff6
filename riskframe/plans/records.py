"""Jobs over patients, assessments, follow-ups and the audit log."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import audit, followups, records
from riskframe.session import new_output_path, path_exists, shared_dir
from riskframe.sources.tables import Tables

AS_OF_WORKLIST = dt.date(2024, 12, 1)
AS_OF_AUDIT = dt.date(2024, 12, 31)


def latest_assessment(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return records.latest_assessment(t.patients, t.assessments)


def assessment_history(spark: SparkSession, folder: str) -> DataFrame:
    return records.assessment_history(Tables(spark, folder).assessments)


def patient_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return records.patient_rollup(t.patients, t.assessments)


def search_patients(spark: SparkSession, folder: str, query: str = "hn-00") -> DataFrame:
    t = Tables(spark, folder)
    return records.search_patients(t.patients, t.assessments, query)


def backfill_assessments(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """Copy legacy patient scores into assessments; writes the new assessment table."""
    t = Tables(spark, folder)
    if write:
        full = records.backfill_full_rows(t.patients, t.assessments)
        path = new_output_path(spark, "assessments_backfilled")
        full.write.mode("errorifexists").parquet(path)
    return records.backfill_assessments(t.patients, t.assessments)


def pack_key_features(spark: SparkSession, folder: str) -> DataFrame:
    return records.pack_key_features(Tables(spark, folder).assessments)


def key_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    return records.key_feature_summary(Tables(spark, folder).assessments)


def resolve_disease_label(spark: SparkSession, folder: str) -> DataFrame:
    return records.resolve_disease_label(Tables(spark, folder).assessments)


def features_from_record(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return records.features_from_record(t.assessments, t.patients)


def pending_followups(spark: SparkSession, folder: str, as_of: dt.date = AS_OF_WORKLIST,
                      days_ahead: int = 30) -> DataFrame:
    t = Tables(spark, folder)
    return followups.pending_followups(t.followups, t.patients, t.assessments, as_of, days_ahead)


def followup_counts(spark: SparkSession, folder: str) -> DataFrame:
    return followups.followup_counts(Tables(spark, folder).followups)


def followup_history(spark: SparkSession, folder: str) -> DataFrame:
    return followups.followup_history(Tables(spark, folder).followups)


def followup_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return followups.followup_accuracy(t.followups, t.patients, t.assessments)


def confirmed_cases(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return followups.confirmed_cases(t.followups, t.patients, t.assessments)


def audit_search(spark: SparkSession, folder: str, actor: str | None = "NURSE",
                 action: str | None = "predict_disease",
                 date_from: dt.date | None = dt.date(2024, 3, 1),
                 date_to: dt.date | None = dt.date(2024, 6, 30), limit: int = 100) -> DataFrame:
    return audit.audit_search(Tables(spark, folder).audit_logs, actor, action, date_from,
                              date_to, limit)


def audit_totals(spark: SparkSession, folder: str, as_of: dt.date = AS_OF_AUDIT) -> DataFrame:
    return audit.audit_totals(Tables(spark, folder).audit_logs, as_of)


def audit_top_actors(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_top_actors(Tables(spark, folder).audit_logs)


def audit_by_action(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_by_action(Tables(spark, folder).audit_logs)


def audit_events(spark: SparkSession, folder: str) -> DataFrame:
    """One audit event per scoring call, appended to the audit table that this job keeps.

    Events that the table already has are not appended again.
    """
    t = Tables(spark, folder)
    events = audit.audit_events(t.score_requests)
    path = audit_table(spark, folder)
    kept = spark.read.schema(t.audit_logs.schema).parquet(path) if path_exists(spark, path) else t.audit_logs.limit(0)
    audit.new_audit_rows(events, kept).write.mode("append").parquet(path)
    return events


def audit_table(spark: SparkSession, folder: str) -> str:
    """Where the audit events of the calls in ``folder`` are kept."""
    return f"{shared_dir(spark)}/audit/calls/{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:12]}"
