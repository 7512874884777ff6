"""Jobs that evaluate, calibrate and monitor the stored risk scores against confirmed outcomes.

Pairs are follow-ups with a 0/1 outcome scored by the patient's latest
stored score; groups are diseases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.text import ntz_literal

from riskframe.operators import calibration, evaluation as ev
from riskframe.registry import DIABETES
from riskframe.session import cut_lineage
from riskframe.sources.tables import Tables

BY = ["disease"]
SPLIT_AT = dt.datetime(2024, 1, 1)


def pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ev.scored_pairs(t.followups, t.assessments)


def confusion_matrix(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    return ev.confusion(pairs(spark, folder), BY, threshold=threshold).select(
        "disease", "tn", "fp", "fn", "tp")


def binary_metrics(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    return ev.binary_metrics(pairs(spark, folder), BY, threshold=threshold)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return ev.classification_report(pairs(spark, folder), BY)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_curve(pairs(spark, folder), BY)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_auc(pairs(spark, folder), BY)


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    return ev.pr_curve(pairs(spark, folder), BY)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return ev.threshold_sweep(pairs(spark, folder), BY)


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return ev.best_f1_threshold(threshold_sweep(spark, folder), BY)


def recall_floor_threshold(spark: SparkSession, folder: str, min_recall: float = 0.90) -> DataFrame:
    return ev.recall_floor_threshold(threshold_sweep(spark, folder), BY, min_recall)


def compare_thresholds(spark: SparkSession, folder: str, min_recall: float = 0.90) -> DataFrame:
    # stored once, because the comparison reads the sweep four times
    return ev.compare_thresholds(cut_lineage(threshold_sweep(spark, folder)), BY, min_recall)


def brier_score(spark: SparkSession, folder: str) -> DataFrame:
    return ev.brier_score(pairs(spark, folder), BY)


def calibration_curve(spark: SparkSession, folder: str) -> DataFrame:
    return ev.calibration_curve(pairs(spark, folder), BY)


def exemplar_cases(spark: SparkSession, folder: str) -> DataFrame:
    return ev.exemplar_cases(pairs(spark, folder), BY)


def calibrate_platt(spark: SparkSession, folder: str) -> DataFrame:
    return calibration.calibrate_platt(pairs(spark, folder), BY)


def calibrate_isotonic(spark: SparkSession, folder: str) -> DataFrame:
    return calibration.calibrate_isotonic(pairs(spark, folder), BY)


def prediction_drift(spark: SparkSession, folder: str, split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Mean stored score before and after ``split_at``, per disease, and the relative change."""
    a = Tables(spark, folder).assessments.where(F.col("risk_prob").isNotNull())
    base = F.col("created_at") < ntz_literal(split_at)
    agg = a.groupBy(F.coalesce("disease", F.lit(DIABETES.key)).alias("disease")).agg(
        F.count_if(base).alias("n_base"), F.count_if(~base).alias("n_cur"),
        F.avg(F.when(base, F.col("risk_prob"))).alias("mean_base"),
        F.avg(F.when(~base, F.col("risk_prob"))).alias("mean_cur"))
    rel = F.when(F.col("mean_base") != 0,
                 (F.col("mean_cur") - F.col("mean_base")) / F.col("mean_base"))
    return agg.where((F.col("n_base") > 0) & (F.col("n_cur") > 0)).select(
        "disease", "n_base", "n_cur", "mean_base", "mean_cur", rel.alias("rel_change"))


def performance_drift(spark: SparkSession, folder: str,
                      split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """AUC, recall, precision and mean score per disease, baseline period against current."""
    p = pairs(spark, folder).withColumn(
        "period", F.when(F.col("followup_at") < ntz_literal(split_at),
                         F.lit("baseline")).otherwise(F.lit("current")))
    by = ["disease", "period"]
    auc = ev.roc_auc(p, by)
    m = ev.binary_metrics(p, by)
    mean = p.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"))
    return mean.join(auc, by).join(m, by).select(
        "disease", "period", "n", "auc", "recall", "precision", "mean_score")


def score_histogram(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Density histogram of stored scores per disease and confirmed outcome, over each group's range."""
    from riskframe.operators import profiling
    h = profiling.histograms(pairs(spark, folder), ["score"], ["disease", "label"], bins)
    return h.select("disease", "label", "bin", "left", "right", "count",
                    (F.col("count") / (F.col("n") * F.col("width"))).alias("density"))
