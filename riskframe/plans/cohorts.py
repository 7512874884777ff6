"""Jobs over the training cohorts: cleaning, profiling, fills, scaling, sampling and drift."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import cleaning, features as feat, monitoring, profiling, sampling
from riskframe.operators.followups import confirmed_cases
from riskframe.registry import DIABETES
from riskframe.session import path_exists, path_state, shared_dir
from riskframe.sources.tables import Tables

DIABETES_FEATURES = DIABETES.feature_names
FILL_COLS = list(DIABETES.zero_missing)
ASSESSMENT_COLUMNS = {"Glucose": "glucose", "BloodPressure": "blood_pressure",
                      "SkinThickness": "skin_thickness", "Insulin": "insulin", "BMI": "bmi",
                      "Pregnancies": "pregnancies", "DiabetesPedigree": "diabetes_pedigree"}


def output_location(spark: SparkSession, kind: str, folder: str, *params: object) -> str:
    """A stable place under the shared folder for an output derived from ``folder``.

    The same tables and parameters always map to the same place, so writes
    that skip an existing output are idempotent across runs. Tables that have
    changed since (by size or time) map to another place.
    """
    folder = folder.rstrip("/")
    state = path_state(spark, f"{folder}/*.parquet")
    tag = hashlib.sha1("|".join([folder, str(state), *map(str, params)]).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{kind}/{tag}"


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet below ``path`` unless a finished write is there; return its folder.

    Each write has a folder of its own, and only one that Spark has marked
    as successful counts, so what an interrupted write left is never read.
    """
    spark = df.sparkSession
    finished = [name for name, _, _ in path_state(spark, f"{path}/*")
                if path_exists(spark, f"{path}/{name}/_SUCCESS")]
    if finished:
        return f"{path}/{finished[0]}"
    target = f"{path}/{uuid.uuid4().hex[:12]}"
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return target


def diabetes_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The diabetes cohort with features as doubles and an int label."""
    return feat.as_double_features(Tables(spark, folder).diabetes_cohort, "row_id",
                                   DIABETES_FEATURES, "Outcome")


def cohort_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return profiling.preview(Tables(spark, folder).diabetes_cohort, "row_id", n)


def cohort_describe(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe(Tables(spark, folder).diabetes_cohort,
                              [*DIABETES_FEATURES, "Outcome"])


def cohort_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    a = Tables(spark, folder).assessments.where(F.col("disease") == DIABETES.key)
    cols = ["glucose", "blood_pressure", "skin_thickness", "insulin", "bmi", "diabetes_pedigree"]
    return profiling.quantiles_approx(a, cols, [0.05, 0.25, 0.5, 0.75, 0.95])


def _label_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    parts = [feat.label_counts(t.get(table), cleaning.cohort_label(table), name)
             for name, table in cleaning.COHORT_TABLES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    parts = [profiling.class_balance(t.get(table), cleaning.cohort_label(table), name)
             for name, table in cleaning.COHORT_TABLES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_weight(spark: SparkSession, folder: str) -> DataFrame:
    return feat.class_weight(_label_counts(spark, folder))


def rebalance_gate(spark: SparkSession, folder: str) -> DataFrame:
    return feat.rebalance_gate(_label_counts(spark, folder))


def zero_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    cohort = profiling.zero_profile(t.diabetes_cohort, [(c, c) for c in FILL_COLS],
                                    "diabetes_cohort")
    a = t.assessments.where(F.col("disease") == DIABETES.key)
    recs = profiling.zero_profile(a, [(c, ASSESSMENT_COLUMNS[c]) for c in FILL_COLS],
                                  "assessments")
    return cohort.unionByName(recs)


def class_histogram(spark: SparkSession, folder: str, bins: int = 22) -> DataFrame:
    h = profiling.histograms(diabetes_cohort(spark, folder), DIABETES_FEATURES, ["Outcome"], bins)
    return h.select("feature", "Outcome", "bin", "left", "right", "count",
                    (F.col("count") / (F.col("n") * F.col("width"))).alias("density"))


def impute_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return feat.impute_by_class(diabetes_cohort(spark, folder), FILL_COLS, "Outcome")


def compare_histograms(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    before = diabetes_cohort(spark, folder).withColumn("side", F.lit("before"))
    after = impute_by_class(spark, folder).withColumn("side", F.lit("after"))
    h = profiling.histograms(before.unionByName(after), FILL_COLS, ["side"], bins)
    return h.select("feature", "side", "bin", "left", "right", "count")


def fit_fill_values(spark: SparkSession, folder: str) -> DataFrame:
    return feat.fit_fill_table(diabetes_cohort(spark, folder), FILL_COLS, "Outcome")


def apply_fill_values(spark: SparkSession, folder: str) -> DataFrame:
    fills = feat.fit_fill_values(diabetes_cohort(spark, folder), FILL_COLS, "Outcome")
    a = Tables(spark, folder).assessments.where(F.col("disease") == DIABETES.key)
    cols = {ASSESSMENT_COLUMNS[c]: c for c in FILL_COLS}
    rows = a.select("id", *cols)
    return fills.apply(rows, cols, count_col="filled")


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    from riskframe.operators.records import features_from_record
    scaling = feat.fit_scaling(diabetes_cohort(spark, folder), DIABETES_FEATURES)
    t = Tables(spark, folder)
    return scaling.apply(features_from_record(t.assessments, t.patients), DIABETES_FEATURES)


def diabetes_feature_set(spark: SparkSession, folder: str) -> DataFrame:
    return feat.add_diabetes_features(impute_by_class(spark, folder)).select(
        "row_id", *feat.ENGINEERED)


def stratified_split(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """80/20 split keeping class shares; written partitioned by split unless already there."""
    cohort = Tables(spark, folder).diabetes_cohort
    split = sampling.stratified_split(cohort, "row_id", "Outcome")
    if write:
        write_once(split, output_location(spark, "splits/diabetes", folder, sampling.SEED),
                   ["split"])
    return split.select("row_id", F.col("Outcome").cast("int").alias("Outcome"), "split")


def stratified_kfold(spark: SparkSession, folder: str) -> DataFrame:
    cohort = Tables(spark, folder).diabetes_cohort
    return sampling.stratified_folds(cohort, "row_id", "Outcome").select(
        "row_id", F.col("Outcome").cast("int").alias("Outcome"), "fold")


def smote(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.smote(diabetes_cohort(spark, folder), "row_id", DIABETES_FEATURES, "Outcome")


def merge_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Base cohort rows tagged original, plus three copies of every confirmed follow-up case."""
    t = Tables(spark, folder)
    base = diabetes_cohort(spark, folder).select(
        F.lit("original").alias("source"), F.col("row_id").alias("source_id"),
        F.lit(1).alias("copy"), *DIABETES_FEATURES, "Outcome")
    cases = confirmed_cases(t.followups, t.patients, t.assessments)
    fb = cases.select(F.lit("followup").alias("source"), F.col("followup_id").alias("source_id"),
                      F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("copy"),
                      *DIABETES_FEATURES, "Outcome")
    return base.unionByName(fb)


def _prepared(spark: SparkSession, folder: str, name: str, df: DataFrame, write: bool) -> DataFrame:
    if write:
        write_once(df, output_location(spark, f"cohorts/{name}", folder))
    return df


def prepare_stroke_cohort(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    return _prepared(spark, folder, "stroke",
                     cleaning.prepare_stroke(Tables(spark, folder).stroke_raw), write)


def prepare_liver_cohort(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    return _prepared(spark, folder, "liver",
                     cleaning.prepare_liver(Tables(spark, folder).liver_raw), write)


def prepare_ckd_cohort(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    return _prepared(spark, folder, "ckd", cleaning.prepare_ckd(Tables(spark, folder).ckd_raw),
                     write)


def prepare_breast_cancer_cohort(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    return _prepared(spark, folder, "breast_cancer",
                     cleaning.prepare_breast_cancer(Tables(spark, folder).breast_cancer_raw), write)


def drift_samples(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Reference (the training cohort) and current (stored diabetes assessments) long tables."""
    t = Tables(spark, folder)
    ref = monitoring.long_values(t.diabetes_cohort, [(c, c) for c in DIABETES_FEATURES], "ref")
    a = t.assessments.where(F.col("disease") == DIABETES.key)
    p = t.patients.select(F.col("id").alias("patient_id"), F.col("age").alias("Age"))
    cur_rows = a.join(p, "patient_id", "left")
    cols = [(c, ASSESSMENT_COLUMNS.get(c, c)) for c in DIABETES_FEATURES]
    cur = monitoring.long_values(cur_rows, cols, "cur")
    return ref, cur


def ks_drift(spark: SparkSession, folder: str) -> DataFrame:
    ref, cur = drift_samples(spark, folder)
    return monitoring.ks_drift(ref, cur)


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    ref, cur = drift_samples(spark, folder)
    return monitoring.drift_report(ref, cur, len(DIABETES_FEATURES))


def retrain_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Four retraining flags: input drift, score shift, AUC loss and low recall."""
    from riskframe.plans import scores
    share = drift_report(spark, folder).agg(F.max("drifted_share").alias("drifted_share"))
    pd_ = scores.prediction_drift(spark, folder).where(F.col("disease") == DIABETES.key) \
        .select("rel_change")
    perf = scores.performance_drift(spark, folder).where(F.col("disease") == DIABETES.key)
    perf = perf.agg(F.max(F.when(F.col("period") == "baseline", F.col("auc"))).alias("auc_base"),
                    F.max(F.when(F.col("period") == "current", F.col("auc"))).alias("auc_cur"),
                    F.max(F.when(F.col("period") == "current", F.col("recall"))).alias("recall_cur"))
    one = share.crossJoin(pd_.agg(F.max("rel_change").alias("rel_change"))).crossJoin(perf)

    def flag(cond):
        return F.coalesce(cond, F.lit(False))

    out = one.select(
        "drifted_share", flag(F.col("drifted_share") > 0.5).alias("input_flag"),
        "rel_change", flag(F.abs(F.col("rel_change")) > 0.10).alias("score_flag"),
        "auc_base", "auc_cur", flag(F.col("auc_base") - F.col("auc_cur") > 0.05).alias("auc_flag"),
        "recall_cur", flag(F.col("recall_cur") < 0.70).alias("recall_flag"))
    return out.withColumn("retrain", F.col("input_flag") | F.col("score_flag") |
                          F.col("auc_flag") | F.col("recall_flag"))


def class_balance_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each label on each side of the stratified diabetes split."""
    split = stratified_split(spark, folder, write=False)
    counts = split.groupBy("split", F.col("Outcome").alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("split").agg(F.sum("n").alias("_t"))
    return counts.join(F.broadcast(totals), "split").select(
        "split", "label", "n", (F.col("n") / F.col("_t")).alias("share"))


def monitor_histograms(spark: SparkSession, folder: str, split_at=None) -> DataFrame:
    """Paired histograms of stored diabetes assessments, baseline period against current.

    Features use 20 equal bins and the stored score 25, each over its own
    period's range, as the monitoring plots compare them.
    """
    import datetime as dt

    from riskframe.functions.text import ntz_literal
    cut = ntz_literal(split_at or dt.datetime(2024, 1, 1))
    a = Tables(spark, folder).assessments.where(F.col("disease") == DIABETES.key) \
        .withColumn("period", F.when(F.col("created_at") < cut, F.lit("baseline"))
                    .otherwise(F.lit("current")))
    cols = [ASSESSMENT_COLUMNS[c] for c in DIABETES_FEATURES if c in ASSESSMENT_COLUMNS]
    feats = profiling.histograms(a.select("period", *cols), cols, ["period"], 20) \
        .withColumn("kind", F.lit("feature"))
    score = profiling.histograms(a.select("period", "risk_prob"), ["risk_prob"], ["period"], 25) \
        .withColumn("kind", F.lit("score"))
    out = feats.unionByName(score)
    return out.select("kind", "feature", "period", "bin", "left", "right", "count")
