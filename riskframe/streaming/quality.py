"""Score quality kept up to date while assessments and, months later, their outcomes arrive.

Three streaming aggregates keep what the figures need, whatever the order of
arrival: score totals per disease and month, the latest scored assessment per
patient, and outcome counts per patient and quarter. Their state grows with
patients and months, not with assessments, so an outcome may arrive at any time
and still meet its patient's score. Each update replaces the one before, and a
replayed batch rewrites its own folder, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.text import ntz_literal
from riskframe.operators import evaluation as ev
from riskframe.registry import DIABETES
from riskframe.schemas import schema
from riskframe.session import path_exists

#: A change of the mean score, a loss of AUC and a recall that call for attention.
SHIFT_ALERT, AUC_LOSS_ALERT, RECALL_ALERT = 0.10, 0.05, 0.70
POSITIVE_SCORE = 0.5

SINKS = {
    "months": "disease string, month date, n bigint, total decimal(38,18)",
    "latest": "patient_id bigint, latest struct<created_at: timestamp_ntz, id: bigint, disease: string, score: double>",
    "outcomes": "patient_id bigint, quarter date, outcome int, n bigint",
}


def _stream(spark: SparkSession, path: str, table: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema(table)).option("pathGlobFilter", "*.parquet")
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(path)


def aggregates(assessments: DataFrame, followups: DataFrame) -> dict[str, DataFrame]:
    """The three aggregates by the name of their sink; each input may be a stream or a table."""
    score = F.col("risk_prob")
    scored = assessments.where(score.isNotNull() & ~F.isnan(score)).withColumn("disease", F.coalesce("disease", F.lit(DIABETES.key)))
    confirmed = followups.where(F.col("actual_outcome").isin(0, 1))
    return {
        # decimals, so that the order of arrival does not change a total
        "months": scored.groupBy("disease", F.to_date(F.date_trunc("month", "created_at")).alias("month"))
        .agg(F.count("*").alias("n"), F.sum(score.cast("decimal(38,18)")).cast("decimal(38,18)").alias("total")),
        "latest": scored.groupBy("patient_id").agg(F.max(F.struct("created_at", "id", "disease", score.alias("score"))).alias("latest")),
        "outcomes": confirmed.groupBy("patient_id", F.to_date(F.date_trunc("quarter", "created_at")).alias("quarter"),
                                      F.col("actual_outcome").alias("outcome")).agg(F.count("*").alias("n")),
    }


def run_quality(spark: SparkSession, assessments: str, followups: str, base: str, max_files: int | None = None) -> None:
    """Bring the sinks under ``base`` up to date with all files there are now, going on from its checkpoints."""
    streams = aggregates(_stream(spark, assessments, "assessments", max_files), _stream(spark, followups, "followups", max_files))
    for name, aggregate in streams.items():
        def write(batch: DataFrame, batch_id: int, name: str = name) -> None:
            batch.write.mode("overwrite").parquet(f"{base}/{name}/batch_id={batch_id}")

        (aggregate.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoints/{name}")
         .foreachBatch(write).trigger(availableNow=True).start().awaitTermination())


def quality_result(spark: SparkSession, base: str, start: dt.datetime) -> DataFrame:
    """``(check_name, disease, period_start, n, value, alert)`` from ``start`` on, as of the last update."""
    def sink(name: str) -> DataFrame:
        path = f"{base}/{name}"
        return spark.read.schema(SINKS[name]).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], SINKS[name])

    # counts only grow and the latest assessment only moves on, so the greatest update is the newest
    months = sink("months").groupBy("disease", "month").agg(F.max(F.struct("n", "total")).alias("s")).select("disease", "month", "s.*")
    latest = sink("latest").groupBy("patient_id").agg(F.max("latest").alias("latest")).select("patient_id", "latest.disease", "latest.score")
    outcomes = sink("outcomes").groupBy("patient_id", "quarter", "outcome").agg(F.max("n").alias("n"))
    begin = F.to_date(ntz_literal(start))
    return _shift(months, begin).unionByName(_hits(latest.join(outcomes, "patient_id"), begin))


def _shift(months: DataFrame, begin: F.Column) -> DataFrame:
    """Relative change of each month's mean score from the mean of all earlier data."""
    before = months.where(F.col("month") < begin).groupBy("disease").agg(
        (F.sum("total").cast("double") / F.sum("n")).alias("base"))
    mean = F.col("total").cast("double") / F.col("n")
    value = F.when(F.col("base") != 0, (mean - F.col("base")) / F.col("base"))
    return months.where(F.col("month") >= begin).join(before, "disease", "left").select(
        F.lit("score_shift").alias("check_name"), "disease", F.col("month").alias("period_start"), "n", value.alias("value"),
        F.coalesce(F.abs(value) > SHIFT_ALERT, F.lit(False)).alias("alert"))


def _hits(cases: DataFrame, begin: F.Column) -> DataFrame:
    """AUC and recall of each quarter's outcomes, AUC against that of all earlier outcomes."""
    by = ["disease", "quarter"]
    counts = cases.withColumn("quarter", F.when(F.col("quarter") >= begin, F.col("quarter")).otherwise(F.to_date(F.lit("1900-01-01")))) \
        .groupBy(*by, "score").agg(F.sum(F.when(F.col("outcome") == 1, F.col("n")).otherwise(0)).alias("pos"),
                                   F.sum(F.when(F.col("outcome") == 0, F.col("n")).otherwise(0)).alias("neg"))
    found = counts.groupBy(*by).agg(F.sum(F.when(F.col("score") >= POSITIVE_SCORE, F.col("pos")).otherwise(0)).alias("tp"))
    quality = ev.auc_of_counts(counts, by).join(found, by)
    earlier = F.col("quarter") < begin
    before = quality.where(earlier).select("disease", F.col("auc").alias("base_auc"))
    recall = F.when(F.col("n_pos") > 0, F.col("tp") / F.col("n_pos"))
    checks = F.inline(F.array(
        F.struct(F.lit("auc").alias("check_name"), F.col("auc").alias("value"),
                 F.coalesce(F.col("base_auc") - F.col("auc") > AUC_LOSS_ALERT, F.lit(False)).alias("alert")),
        F.struct(F.lit("recall").alias("check_name"), recall.alias("value"), F.coalesce(recall < RECALL_ALERT, F.lit(False)).alias("alert"))))
    return quality.where(~earlier).join(before, "disease", "left").select(
        "disease", F.col("quarter").alias("period_start"), (F.col("n_pos") + F.col("n_neg")).alias("n"), checks)
