"""Feature preparation: zero-as-missing fills, z-scaling, engineered features, class weights.

Learned state (fills, means, deviations) is computed by one small aggregate
and applied as literal Column expressions, so applying it is a projection
with no join or shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.registry import DIABETES


def as_double_features(df: DataFrame, key: str, features: Sequence[str], label: str) -> DataFrame:
    return df.select(key, *[F.col(c).cast("double").alias(c) for c in features],
                     F.col(label).cast("int").alias(label))


def _missing(c: Column) -> Column:
    """Zero, NaN and NULL all mean "not measured"."""
    return c.isNull() | F.isnan(c) | (c == 0)


def class_medians(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Exact median of the non-zero values of each column, per label value."""
    return df.groupBy(label).agg(
        *[F.median(F.when(~_missing(F.col(c)), F.col(c).cast("double"))).alias(c) for c in cols])


def impute_by_class(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Replace zeros with the median of the non-zero values of the row's own class.

    Uses the label, so it belongs to training rows only. A class with no
    non-zero value keeps its zeros.
    """
    med = class_medians(df, cols, label).select(
        label, *[F.col(c).alias(f"_f_{c}") for c in cols])
    j = df.join(F.broadcast(med), label, "left")
    out = []
    for c in df.columns:
        if c in cols:
            x = F.col(c)
            out.append(F.when(_missing(x), F.coalesce(F.col(f"_f_{c}"), x)).otherwise(x).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


@dataclass(frozen=True)
class FillValues:
    """One learned fill value per zero-as-missing column."""
    values: dict[str, float | None]

    def apply(self, df: DataFrame, mapping: dict[str, str] | None = None,
              count_col: str | None = None) -> DataFrame:
        """Replace 0, NaN and NULL by the fill; ``mapping`` maps table columns to fill names."""
        mapping = mapping or {c: c for c in self.values}
        out, flags = [], []
        for c in df.columns:
            if c in mapping and self.values.get(mapping[c]) is not None:
                x = F.col(c)
                out.append(F.when(_missing(x), F.lit(float(self.values[mapping[c]])))
                            .otherwise(x.cast("double")).alias(c))
                flags.append(F.when(_missing(x), 1).otherwise(0))
            else:
                out.append(F.col(c))
        if count_col:
            total = flags[0] if flags else F.lit(0)
            for f in flags[1:]:
                total = total + f
            out.append(total.cast("int").alias(count_col))
        return df.select(*out)


def fit_fill_table(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Per column: mean of the class medians (classes without values left out), and the overall median."""
    med = class_medians(df, cols, label)
    with_labels = med.agg(*[F.avg(c).alias(c) for c in cols])
    without = df.agg(*[F.median(F.when(~_missing(F.col(c)), F.col(c).cast("double"))).alias(c)
                       for c in cols])
    a = with_labels.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("fill_with_labels")) for c in cols])))
    b = without.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("fill_without_labels")) for c in cols])))
    return a.join(b, "feature")


def fit_fill_values(df: DataFrame, cols: Sequence[str], label: str | None) -> FillValues:
    """Learn fills: mean of class medians when labelled, else the overall median of non-zeros."""
    if label is None:
        row = df.agg(*[F.median(F.when(~_missing(F.col(c)), F.col(c).cast("double"))).alias(c)
                       for c in cols]).first()
        return FillValues({c: row[c] for c in cols})
    med = class_medians(df, cols, label)
    row = med.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return FillValues({c: row[c] for c in cols})


@dataclass(frozen=True)
class Scaling:
    """Training means and population deviations (a deviation of 0 divides by 1)."""
    means: dict[str, float]
    stds: dict[str, float]

    def apply(self, df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
        cols = list(cols or self.means)
        return df.select(*[((F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(self.stds[c]))
                           .alias(c) if c in cols else F.col(c) for c in df.columns])

    def to_dict(self) -> dict:
        return {"means": self.means, "stds": self.stds}


def fit_scaling(df: DataFrame, cols: Sequence[str]) -> Scaling:
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    means = {c: float(row[f"m_{c}"]) if row[f"m_{c}"] is not None else 0.0 for c in cols}
    stds = {}
    for c in cols:
        s = row[f"s_{c}"]
        stds[c] = 1.0 if s is None or s == 0 or math.isnan(s) else float(s)
    return Scaling(means, stds)


def add_diabetes_features(df: DataFrame) -> DataFrame:
    """Interaction terms, right-closed clinical bins and a composite score."""
    g, b, a = F.col("Glucose"), F.col("BMI"), F.col("Age")
    glucose_bin = (F.when((g > 0) & (g <= 100), 0).when((g > 100) & (g <= 125), 1)
                    .when((g > 125) & (g <= 999), 2))
    bmi_bin = (F.when((b > 0) & (b <= 18.5), 0).when((b > 18.5) & (b <= 25), 1)
                .when((b > 25) & (b <= 30), 2).when((b > 30) & (b <= 999), 3))
    return df.select(
        "*", (g * b).alias("glucose_x_bmi"), (g * a).alias("glucose_x_age"),
        (b * a).alias("bmi_x_age"), (F.col("Insulin") / (g + 1e-6)).alias("insulin_per_glucose"),
        (g * g).alias("glucose_sq"), (b * b).alias("bmi_sq"),
        glucose_bin.cast("int").alias("glucose_bin"), bmi_bin.cast("int").alias("bmi_bin"),
        (g / 200 + b / 50 + a / 100 + F.col("DiabetesPedigree")).alias("composite"))


ENGINEERED = ["glucose_x_bmi", "glucose_x_age", "bmi_x_age", "insulin_per_glucose", "glucose_sq",
              "bmi_sq", "glucose_bin", "bmi_bin", "composite"]


def label_counts(df: DataFrame, label: Column, name: str) -> DataFrame:
    return df.agg(F.lit(name).alias("cohort"), F.count_if(label == 1).alias("n_pos"),
                  F.count_if(label == 0).alias("n_neg"), F.count(F.lit(1)).alias("n"))


def class_weight(counts: DataFrame) -> DataFrame:
    return counts.select("cohort", "n_pos", "n_neg",
                         (F.col("n_neg") / F.greatest(F.col("n_pos"), F.lit(1))).alias("pos_weight"))


def rebalance_gate(counts: DataFrame, min_share: float = 0.4) -> DataFrame:
    """Oversample when the positive share is below ``min_share``; then positives weigh 1."""
    share = F.col("n_pos") / F.col("n")
    over = share < min_share
    return counts.select(
        "cohort", share.alias("pos_share"), over.alias("oversample"),
        F.when(over, F.lit(1.0)).otherwise(F.col("n_neg") / F.greatest(F.col("n_pos"), F.lit(1)))
         .alias("pos_weight"),
        F.when(over, 2 * F.greatest(F.col("n_pos"), F.col("n_neg"))).otherwise(F.col("n"))
         .cast("bigint").alias("rows_after"))


DIABETES_FILL_COLS = list(DIABETES.zero_missing)
