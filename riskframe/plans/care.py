"""Jobs that run care processes: worklists of gaps, screening funnels, merges, imports, monitoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.text import ntz_literal
from riskframe.operators import care, evaluation as ev, monitoring
from riskframe.plans.cohorts import ASSESSMENT_COLUMNS, DIABETES_FEATURES, output_location, write_once
from riskframe.plans.scores import pairs
from riskframe.registry import DIABETES
from riskframe.session import new_output_path
from riskframe.sources.tables import Tables

MONITOR_FROM = dt.datetime(2024, 1, 1)
#: Stands for all time before the monitored periods.
BASELINE = dt.date(1900, 1, 1)


def care_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return care.care_gaps(t.assessments, t.patients, t.followups)


def screening_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return care.screening_funnel(t.assessments, t.followups)


def merge_duplicate_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Merge people registered more than once and write the tables that follow from it.

    Writes the merged patients, and assessments and follow-ups that point to
    the surviving ids, to a new folder of snapshots. Returns the merged people
    with the numbers of their assessments and follow-ups.
    """
    t = Tables(spark, folder)
    base = new_output_path(spark, "merged")
    care.merged_people(t.patients).write.parquet(f"{base}/people")
    people = spark.read.parquet(f"{base}/people")
    details = t.patients.drop("hn", "name", "age", "created_at")
    people.drop("merged_ids").join(details, "id").select(*t.patients.columns).write.parquet(f"{base}/patients.parquet")
    out = people
    for table, count in (("assessments", "n_assessments"), ("followups", "n_followups")):
        care.moved_to_survivors(t.get(table), people).write.parquet(f"{base}/{table}.parquet")
        n = spark.read.parquet(f"{base}/{table}.parquet").groupBy("patient_id").agg(F.count("*").alias(count))
        out = out.join(n.withColumnRenamed("patient_id", "id"), "id", "left")
    none = F.lit(0).cast("bigint")
    return out.select(*people.columns, *[F.coalesce(c, none).alias(c) for c in ("n_assessments", "n_followups")])


def import_records(spark: SparkSession, folder: str) -> DataFrame:
    """Load an export of the four record tables under their constraints, and count what happened.

    Replayed audit rows are loaded once. Assessments and follow-ups of unknown
    patients are written to ``quarantine`` with their reason. The same export
    is loaded once: a rerun finds its tables written.
    """
    t = Tables(spark, folder)
    base = output_location(spark, "import", folder)
    known = t.patients.select(F.col("id").alias("patient_id"))
    zero = F.lit(0).cast("bigint")
    counts, stray = [], []
    for name in ("patients", "assessments", "followups", "audit_logs"):
        rows = loaded = t.get(name)
        defaulted = bad_dates = zero
        if name in ("assessments", "followups"):
            loaded = rows.join(known, "patient_id", "left_semi")
            stray.append(rows.join(known, "patient_id", "left_anti").select(
                F.lit(name).alias("table_name"), "id", F.lit("unknown patient").alias("reason"), F.to_json(F.struct(*rows.columns)).alias("row")))
        if name == "assessments":
            defaulted = F.count_if(F.col("disease").isNull())
            written = loaded.withColumn("disease", F.coalesce("disease", F.lit(DIABETES.key)))
        elif name == "followups":
            bad_dates = F.count_if(care.any_ymd(F.col("scheduled_date")).isNull())
            written = loaded.withColumn("scheduled_date", care.any_ymd(F.col("scheduled_date")))
        else:
            loaded = written = rows.dropDuplicates(["id"]) if name == "audit_logs" else rows
        write_once(written.select(*rows.columns), f"{base}/{name}")
        n = loaded.agg(F.count("*").alias("loaded"), defaulted.alias("defaulted"), bad_dates.alias("bad_dates"))
        lost = (F.col("rows_in") - F.col("loaded")).alias("lost")
        counts.append(rows.agg(F.count("*").alias("rows_in")).crossJoin(n).select(F.lit(name).alias("table_name"), "*", lost))
    write_once(stray[0].unionByName(stray[1]), f"{base}/quarantine")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    copies = F.col("table_name") == "audit_logs"
    return out.select("table_name", "rows_in", "loaded", F.when(copies, F.col("lost")).otherwise(zero).alias("copies"),
                      F.when(copies, zero).otherwise(F.col("lost")).alias("quarantined"), "defaulted", "bad_dates")


def _input_drift(t: Tables, start: F.Column) -> DataFrame:
    """Per week, the share of diabetes features whose values drift from the training cohort's."""
    current = (t.assessments.where((F.col("disease") == DIABETES.key) & (F.col("created_at") >= start))
               .join(t.patients.select(F.col("id").alias("patient_id"), F.col("age").alias("Age")), "patient_id", "left")
               .withColumn("period", F.to_date(F.date_trunc("week", "created_at"))))
    weeks = current.groupBy("period").agg(F.count("*").alias("n"))
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(ASSESSMENT_COLUMNS.get(c, c)).cast("double").alias("value"))
                                for c in DIABETES_FEATURES]))
    cur = current.select("period", values).where("value is not null").groupBy("period", "feature", "value").agg(F.count("*").alias("nc"))
    ref = monitoring.long_values(t.diabetes_cohort, [(c, c) for c in DIABETES_FEATURES], "ref").groupBy(
        "feature", "value").agg(F.count("*").alias("nr"))
    none = F.lit(0).cast("bigint")
    both = cur.select("period", "feature", "value", none.alias("nr"), "nc").unionByName(
        weeks.select("period").crossJoin(ref).select("period", "feature", "value", "nr", none.alias("nc")))
    tested = monitoring.ks_from_counts(both.groupBy("period", "feature", "value").agg(F.sum("nr").alias("nr"), F.sum("nc").alias("nc")), ["period"])
    drifted = tested.groupBy("period").agg(F.count_if("drift").alias("drifted"))
    value = F.coalesce("drifted", none) / F.lit(float(len(DIABETES_FEATURES)))
    return weeks.join(drifted, "period", "left").select(
        F.lit("input_drift").alias("check_name"), "period", "n", value.alias("value"), (value > 0.5).alias("alert"))


def scheduled_monitoring(spark: SparkSession, folder: str, start: dt.datetime = MONITOR_FROM) -> DataFrame:
    """The diabetes model's monitoring calendar, one row per check and period from ``start`` on.

    Weekly input drift, monthly shift of the mean score, and quarterly AUC and
    recall, each with its alert. Earlier data is the baseline; a check without
    a value or baseline never alerts.
    """
    t, begin = Tables(spark, folder), ntz_literal(start)
    scored = t.assessments.where(F.col("risk_prob").isNotNull() & (F.coalesce("disease", F.lit(DIABETES.key)) == DIABETES.key))
    base = scored.where(F.col("created_at") < begin).agg(F.avg("risk_prob").alias("base"))
    shift = F.when(F.col("base") != 0, (F.col("mean") - F.col("base")) / F.col("base"))
    months = scored.where(F.col("created_at") >= begin).groupBy(F.to_date(F.date_trunc("month", "created_at")).alias("period")).agg(
        F.count("*").alias("n"), F.avg("risk_prob").alias("mean")).crossJoin(base).select(
        F.lit("score_shift").alias("check_name"), "period", "n", shift.alias("value"), (F.abs(shift) > 0.10).alias("alert"))
    cases = pairs(spark, folder).where(F.col("disease") == DIABETES.key).withColumn(
        "period", F.when(F.col("followup_at") >= begin, F.to_date(F.date_trunc("quarter", "followup_at"))).otherwise(F.lit(BASELINE)))
    quality = cases.groupBy("period").agg(F.count("*").alias("n")).join(ev.roc_auc(cases, ["period"]).select("period", "auc", "n_pos"), "period") \
        .join(ev.binary_metrics(cases, ["period"]).select("period", "recall"), "period") \
        .withColumn("recall", F.when(F.col("n_pos") > 0, F.col("recall")))
    earlier = F.col("period") == F.lit(BASELINE)
    before = quality.agg(F.max(F.when(earlier, F.col("auc"))).alias("base_auc"))
    checks = F.inline(F.array(
        F.struct(F.lit("auc").alias("check_name"), F.col("auc").alias("value"), (F.col("base_auc") - F.col("auc") > 0.05).alias("alert")),
        F.struct(F.lit("recall").alias("check_name"), F.col("recall").alias("value"), (F.col("recall") < 0.70).alias("alert"))))
    quarters = quality.where(~earlier).crossJoin(before).select("period", "n", checks)
    rows = _input_drift(t, begin).unionByName(months).unionByName(quarters)
    return rows.select("check_name", F.col("period").alias("period_start"), "n", "value", F.coalesce("alert", F.lit(False)).alias("alert"))
