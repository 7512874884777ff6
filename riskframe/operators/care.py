"""Care processes over the record tables: open gaps, screening funnels, merged people, imports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import norm_key, strip_ws
from riskframe.operators.ordering import latest_per_key, running_totals
from riskframe.registry import DIABETES

MEDIUM_RISK, HIGH_RISK = 0.4, 0.7


def _disease() -> Column:
    return F.coalesce("disease", F.lit(DIABETES.key))


def care_gaps(assessments: DataFrame, patients: DataFrame, followups: DataFrame) -> DataFrame:
    """Patients at medium or high risk without a follow-up booked or completed since.

    The latest scored assessment per patient and disease counts. Follow-ups
    name no disease, so one closes all gaps of its patient assessed until then;
    ``lost`` counts those missed or cancelled since the assessment.
    """
    scored = assessments.where(F.col("risk_prob").isNotNull() & ~F.isnan("risk_prob")).withColumn("disease", _disease())
    latest = latest_per_key(scored, ["patient_id", "disease"], ["created_at", "id"], ["risk_prob"])
    risky = latest.where(F.col("risk_prob") >= MEDIUM_RISK).join(
        patients.select(F.col("id").alias("patient_id"), "hn", "name"), "patient_id")
    visits = followups.select("patient_id", F.col("created_at").alias("booked_at"), norm_key(F.col("status")).alias("status"))
    since = F.col("booked_at") >= F.col("created_at")
    seen = (risky.select("patient_id", "disease", "created_at").join(visits, "patient_id").where(since)
            .groupBy("patient_id", "disease").agg(
                F.count_if(F.col("status").isin("scheduled", "completed")).alias("closing"),
                F.count_if(F.col("status").isin("missed", "cancelled")).alias("lost")))
    none = F.lit(0).cast("bigint")
    return risky.join(seen, ["patient_id", "disease"], "left").where(F.coalesce("closing", none) == 0).select(
        "patient_id", "disease", "hn", "name", F.col("id").alias("assessment_id"), F.col("created_at").alias("assessed_at"),
        "risk_prob", F.when(F.col("risk_prob") >= HIGH_RISK, "high").otherwise("medium").alias("band"),
        F.coalesce("lost", none).alias("lost"))


def screening_funnel(assessments: DataFrame, followups: DataFrame) -> DataFrame:
    """Per month and disease, how many screenings led to a visit, a confirmed outcome and a diagnosis.

    A follow-up belongs to its patient's latest assessment until then. Both
    are put in one order of time and assessments are counted along it, so a
    follow-up's running count is the number of the assessment it belongs to. The
    count is skew-safe: a patient with a large share of the rows spans many tasks.
    """
    kind = F.lit(1).alias("is_assessment"), F.lit(0).alias("is_followup")
    events = assessments.select(
        "patient_id", "created_at", "id", *kind, _disease().alias("disease"), "risk_prob",
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("int").alias("outcome")).unionByName(
        followups.select(
            "patient_id", "created_at", "id", F.lit(0).alias("is_assessment"), F.lit(1).alias("is_followup"),
            F.lit(None).cast("string").alias("disease"), F.lit(None).cast("double").alias("risk_prob"),
            norm_key(F.col("status")).alias("status"), F.col("actual_outcome").cast("int").alias("outcome")))
    order = [("created_at", "asc"), ("is_followup", "asc"), ("id", "asc")]
    placed = running_totals(events, ["patient_id"], order, {"number": F.col("is_assessment")})
    visits = placed.where("is_followup = 1 and number > 0").groupBy("patient_id", "number").agg(
        F.lit(True).alias("booked"), F.max(F.coalesce(F.col("status") == "completed", F.lit(False))).alias("completed"),
        F.max(F.coalesce(F.col("outcome").isin(0, 1), F.lit(False))).alias("confirmed"),
        F.max(F.coalesce(F.col("outcome") == 1, F.lit(False))).alias("positive"))
    screened = placed.where("is_assessment = 1").join(visits, ["patient_id", "number"], "left")
    at_risk = (F.col("risk_prob") >= MEDIUM_RISK) & ~F.isnan("risk_prob")
    return screened.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"), "disease").agg(
        F.count("*").alias("screened"), F.count_distinct("patient_id").alias("patients"), F.count_if(at_risk).alias("at_risk"),
        *[F.count_if(F.col(c)).alias(c) for c in ("booked", "completed", "confirmed", "positive")])


def merged_people(patients: DataFrame) -> DataFrame:
    """One row per person: patients with one hospital number, whatever its case, are the same.

    The lowest id survives with its ``hn`` and ``created_at``; ``name`` and
    ``age`` are those registered last. ``merged_ids`` lists the other ids.
    Blank numbers and ``-`` match nobody.
    """
    hn = strip_ws(F.col("hn"))
    number = F.when((hn != "") & (hn != "-"), F.lower(hn))
    p = patients.select("id", hn.alias("hn"), "name", "age", "created_at", number.alias("number"))
    key = F.when(F.col("number").isNull(), F.col("id"))
    return p.groupBy("number", key.alias("own")).agg(
        F.min(F.struct("id", "hn", "created_at")).alias("first"), F.max(F.struct("created_at", "id", "name", "age")).alias("last"),
        F.array_sort(F.collect_list("id")).alias("ids")).select(
        "first.id", "first.hn", "last.name", "last.age", "first.created_at",
        F.array_remove("ids", F.col("first.id")).alias("merged_ids"))


def moved_to_survivors(rows: DataFrame, people: DataFrame) -> DataFrame:
    """``rows`` with ``patient_id`` changed from merged ids to the surviving one; other rows stay."""
    moves = people.select(F.col("id").alias("survivor"), F.explode("merged_ids").alias("patient_id"))
    return rows.join(moves, "patient_id", "left").withColumn(
        "patient_id", F.coalesce("survivor", "patient_id")).select(*rows.columns)


def any_ymd(text: Column) -> Column:
    """A date written yyyy-MM-dd, yyyy/MM/dd or dd/MM/yyyy after trimming; anything else is NULL."""
    t = strip_ws(text)
    return (F.when(t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
            .when(t.rlike("^[0-9]{4}/[0-9]{2}/[0-9]{2}$"), F.try_to_date(t, "yyyy/MM/dd"))
            .when(t.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, "dd/MM/yyyy")))
