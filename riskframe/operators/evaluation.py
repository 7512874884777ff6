"""Evaluation of scores against 0/1 labels: counts, metrics, curves, AUC and thresholds.

Every operator takes ``(df, by, label, score)`` so one plan evaluates many
diseases, models, folds or periods at once. Curves and AUC first collapse
rows to one per (group, distinct score), so their cost after that grows
with the number of distinct scores, not with rows; running sums over the
scores use the skew-safe ``running_totals``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ordering import latest_per_key, running_totals
from riskframe.registry import DECISION_CUT, DIABETES
from riskframe.session import cut_lineage

SWEEP_LO = 10
SWEEP_HI = 89


def scored_pairs(followups: DataFrame, assessments: DataFrame) -> DataFrame:
    """Confirmed outcomes paired with the patient's latest stored score.

    One row per follow-up with ``actual_outcome`` 0 or 1, scored by its
    patient's latest assessment that has a score (created_at, then id).
    The group is that assessment's disease, NULL read as diabetes.
    """
    labelled = followups.where(F.col("actual_outcome").isin(0, 1)).select(
        F.col("id").alias("followup_id"), "patient_id",
        F.col("actual_outcome").cast("int").alias("label"),
        F.col("created_at").alias("followup_at"))
    latest = latest_per_key(assessments.where(F.col("risk_prob").isNotNull()),
                            ["patient_id"], ["created_at", "id"], ["risk_prob", "disease"])
    return labelled.join(latest, "patient_id").select(
        "followup_id", F.coalesce("disease", F.lit(DIABETES.key)).alias("disease"), "label",
        F.col("risk_prob").alias("score"), "followup_at")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def confusion(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score",
              threshold: float = DECISION_CUT) -> DataFrame:
    y, p = F.col(label), F.col(score) >= threshold
    return df.groupBy(*by).agg(
        F.count_if((y == 0) & ~p).alias("tn"), F.count_if((y == 0) & p).alias("fp"),
        F.count_if((y == 1) & ~p).alias("fn"), F.count_if((y == 1) & p).alias("tp"))


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to a table of tp, fp, fn, tn; 0 for 0/0."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "*", _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def binary_metrics(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score",
                   threshold: float = DECISION_CUT) -> DataFrame:
    m = with_metrics(confusion(df, by, label, score, threshold))
    return m.select(*by, "accuracy", "precision", "recall", "f1")


def classification_report(df: DataFrame, by: Sequence[str], label: str = "label",
                          score: str = "score", threshold: float = DECISION_CUT) -> DataFrame:
    """Per-class precision, recall, F1, support, plus accuracy, macro and weighted means."""
    c = confusion(df, by, label, score, threshold)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def cls(name, t_p, f_p, f_n):
        prec, rec = _ratio(t_p, t_p + f_p), _ratio(t_p, t_p + f_n)
        return F.struct(F.lit(name).alias("row"), prec.alias("precision"),
                        rec.alias("recall"), _ratio(2 * t_p, 2 * t_p + f_p + f_n).alias("f1"),
                        (t_p + f_n).alias("support"))

    rows = c.select(*by, n.alias("n"), _ratio(tp + tn, n).alias("acc"),
                    F.filter(F.array(cls("0", tn, fn, fp), cls("1", tp, fp, fn)),
                             lambda r: r["support"] > 0).alias("cls"))
    k = F.size("cls")

    def mean(f):
        return F.aggregate(F.col("cls"), F.lit(0.0), lambda a, r: a + r[f]) / k

    def wmean(f):
        return F.aggregate(F.col("cls"), F.lit(0.0),
                           lambda a, r: a + r[f] * r["support"]) / F.col("n")

    acc_row = F.struct(F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                       F.lit(None).cast("double").alias("recall"), F.col("acc").alias("f1"),
                       F.col("n").alias("support"))
    macro = F.struct(F.lit("macro avg").alias("row"), mean("precision").alias("precision"),
                     mean("recall").alias("recall"), mean("f1").alias("f1"),
                     F.col("n").alias("support"))
    weighted = F.struct(F.lit("weighted avg").alias("row"), wmean("precision").alias("precision"),
                        wmean("recall").alias("recall"), wmean("f1").alias("f1"),
                        F.col("n").alias("support"))
    allrows = F.concat(F.col("cls"), F.array(acc_row, macro, weighted))
    return rows.select(*by, F.inline(allrows))


def score_counts(df: DataFrame, by: Sequence[str], label: str = "label",
                 score: str = "score") -> DataFrame:
    """One row per (group, distinct score) with positive and negative counts.

    The result is checkpointed: it is small (one row per distinct score), and
    the running sums that follow read it several times.
    """
    return cut_lineage(df.groupBy(*by, score).agg(F.count_if(F.col(label) == 1).alias("pos"),
                                                  F.count_if(F.col(label) == 0).alias("neg")))


def _cumulative_desc(counts: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Positives and negatives with score >= each distinct score, plus group totals."""
    cum = running_totals(counts, by, [(score, "desc")],
                         {"cum_pos": F.col("pos"), "cum_neg": F.col("neg")})
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, list(by)) if by else cum.crossJoin(totals)


def roc_auc(df: DataFrame, by: Sequence[str], label: str = "label",
            score: str = "score") -> DataFrame:
    """Exact ROC AUC with tied scores counted half; NULL when a group lacks a class."""
    return auc_of_counts(score_counts(df, by, label, score), by, score)


def auc_of_counts(counts: DataFrame, by: Sequence[str], score: str = "score") -> DataFrame:
    """The same from the numbers of positives and negatives (``pos``, ``neg``) at each distinct score."""
    cum = running_totals(counts, by, [(score, "asc")], {"neg_upto": F.col("neg")})
    wins = cum.select(*by, (F.col("pos") * (F.col("neg_upto") - F.col("neg") * 0.5)).alias("w"),
                      "pos", "neg")
    agg = wins.groupBy(*by).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                F.sum("w").alias("w"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("w") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return agg.select(*by, "n_pos", "n_neg", auc.alias("auc"))


def roc_curve(df: DataFrame, by: Sequence[str], label: str = "label",
              score: str = "score") -> DataFrame:
    """False and true positive rates at every distinct score (score >= s is positive)."""
    cum = _cumulative_desc(score_counts(df, by, label, score), by, score)
    both = cum.where((F.col("P") > 0) & (F.col("N") > 0))
    return both.select(*by, F.col(score).alias("score"),
                       (F.col("cum_neg") / F.col("N")).alias("fpr"),
                       (F.col("cum_pos") / F.col("P")).alias("tpr"))


def pr_curve(df: DataFrame, by: Sequence[str], label: str = "label",
             score: str = "score") -> DataFrame:
    """Precision and recall at every distinct score, for groups with a positive."""
    cum = _cumulative_desc(score_counts(df, by, label, score), by, score)
    return cum.where(F.col("P") > 0).select(
        *by, F.col(score).alias("score"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        (F.col("cum_pos") / F.col("P")).alias("recall"))


def _cell(score: Column) -> Column:
    """Number of sweep thresholds i/100 (i = 10..89) that a score reaches, as the top i, or 9."""
    c = F.floor(score * 100).cast("int")
    c = F.when(score < c / F.lit(100.0), c - 1).when(score >= (c + 1) / F.lit(100.0), c + 1) \
         .otherwise(c)
    return F.least(F.greatest(c, F.lit(SWEEP_LO - 1)), F.lit(SWEEP_HI))


def threshold_sweep(df: DataFrame, by: Sequence[str], label: str = "label",
                    score: str = "score") -> DataFrame:
    """Confusion counts and metrics at thresholds i/100 for i = 10..89 (score >= t positive).

    Rows are counted once per grid cell; each cell then contributes to the
    thresholds at or below it, so the work after the first aggregate is
    bounded by groups x 80 x 81.
    """
    cells = df.groupBy(*by, _cell(F.col(score)).alias("cell")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    totals = cells.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    spread = cells.where(F.col("cell") >= SWEEP_LO).select(
        *by, "pos", "neg", F.explode(F.sequence(F.lit(SWEEP_LO), F.col("cell"))).alias("i"))
    reached = spread.groupBy(*by, "i").agg(
        F.sum("pos").alias("tp"), F.sum("neg").alias("fp"))
    grid = totals.select(*by, "P", "N", F.explode(F.sequence(F.lit(SWEEP_LO), F.lit(SWEEP_HI)))
                         .alias("i"))
    full = grid.join(reached, [*by, "i"], "left").select(
        *by, (F.col("i") / F.lit(100.0)).alias("threshold"),
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
        F.coalesce("fp", F.lit(0)).cast("bigint").alias("fp"),
        (F.col("P") - F.coalesce("tp", F.lit(0))).cast("bigint").alias("fn"),
        (F.col("N") - F.coalesce("fp", F.lit(0))).cast("bigint").alias("tn"))
    m = with_metrics(full)
    return m.select(*by, "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1",
                    "accuracy")


def best_f1_threshold(sweep: DataFrame, by: Sequence[str]) -> DataFrame:
    """The threshold with the greatest F1 per group, the lowest on ties."""
    best = sweep.groupBy(*by).agg(F.max(F.struct("f1", (-F.col("threshold")).alias("nt"),
                                                 "precision", "recall")).alias("b"))
    return best.select(*by, (-F.col("b.nt")).alias("threshold"), F.col("b.f1").alias("f1"),
                       F.col("b.precision").alias("precision"), F.col("b.recall").alias("recall"))


def recall_floor_threshold(sweep: DataFrame, by: Sequence[str],
                           min_recall: float = 0.90) -> DataFrame:
    """The most precise threshold keeping recall >= ``min_recall``; no row if none does."""
    ok = sweep.where(F.col("recall") >= min_recall)
    best = ok.groupBy(*by).agg(F.max(F.struct("precision", (-F.col("threshold")).alias("nt"),
                                              "recall", "f1")).alias("b"))
    return best.select(*by, (-F.col("b.nt")).alias("threshold"),
                       F.col("b.precision").alias("precision"), F.col("b.recall").alias("recall"),
                       F.col("b.f1").alias("f1"))


def compare_thresholds(sweep: DataFrame, by: Sequence[str], min_recall: float = 0.90) -> DataFrame:
    """Sweep rows at 0.5 and at the best-F1 and recall-floor thresholds, side by side."""
    default = sweep.select(*by, "threshold").where(F.col("threshold") == DECISION_CUT) \
                   .withColumn("name", F.lit("default"))
    f1 = best_f1_threshold(sweep, by).select(*by, "threshold").withColumn("name", F.lit("best_f1"))
    rf = recall_floor_threshold(sweep, by, min_recall).select(*by, "threshold") \
        .withColumn("name", F.lit("recall_floor"))
    chosen = default.unionByName(f1).unionByName(rf)
    return chosen.join(sweep, [*by, "threshold"]).select(
        *by, "name", "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "accuracy")


def brier_score(df: DataFrame, by: Sequence[str], label: str = "label",
                score: str = "score") -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                               F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"))


def calibration_curve(df: DataFrame, by: Sequence[str], label: str = "label",
                      score: str = "score", bins: int = 8) -> DataFrame:
    """Mean score and positive rate in equal right-closed bins of [0, 1]; empty bins omitted."""
    b = F.greatest(F.ceil(F.col(score) * bins) - 1, F.lit(0)).cast("int")
    return df.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("positive_rate"))


def exemplar_cases(df: DataFrame, by: Sequence[str], key: str = "followup_id",
                   label: str = "label", score: str = "score") -> DataFrame:
    """Highest-scored positive, lowest-scored negative and the case nearest 0.5, per group."""
    y, s, k = F.col(label), F.col(score), F.col(key)
    agg = df.groupBy(*by).agg(
        F.max(F.when(y == 1, F.struct(s.alias("a"), (-k).alias("b"), s.alias("s"), k.alias("k"),
                                      y.alias("y")))).alias("top_positive"),
        F.min(F.when(y == 0, F.struct(s.alias("a"), k.alias("b"), s.alias("s"), k.alias("k"),
                                      y.alias("y")))).alias("low_negative"),
        F.min(F.struct(F.abs(s - 0.5).alias("a"), k.alias("b"), s.alias("s"), k.alias("k"),
                       y.alias("y"))).alias("borderline"))
    cases = F.array(*[F.struct(F.lit(n).alias("case"), F.col(n).alias("c"))
                      for n in ("top_positive", "low_negative", "borderline")])
    out = agg.select(*by, F.inline(cases)).where(F.col("c").isNotNull())
    return out.select(*by, "case", F.col("c.k").alias(key), F.col("c.s").alias("score"),
                      F.col("c.y").alias("label"))
