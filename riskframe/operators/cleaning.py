"""Turn raw cohort rows into numeric, labelled training cohorts in registry column order.

Text categories are lower-cased and mapped to codes; text numbers are
parsed with surrounding white space ignored; failed parses take the
column's exact median; labels become 0/1; rows still holding a NULL are
dropped. Content duplicates are kept: they are separate observations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import parse_number, strip_ws
from riskframe.registry import BREAST_CANCER, CKD, LIVER, STROKE

# Category codes of the raw survey and panel files; unknown text takes the default.
GENDER_CODES = {"female": 0, "male": 1, "other": 2}
MARRIED_CODES = {"no": 0, "yes": 1}
SMOKING_CODES = {"never smoked": 0, "formerly smoked": 1, "smokes": 2, "unknown": 3}
SMOKING_DEFAULT = 3
LIVER_GENDER_CODES = {"female": 0, "f": 0, "male": 1, "m": 1}
YES_NO_CODES = {"no": 0, "yes": 1}
CKD_LABELS = {"notckd": 0, "ckd": 1}


def encode(c: Column, codes: dict[str, int], default: int = 0) -> Column:
    """Map text to an integer code; NULL and unknown text give ``default``."""
    m = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, c), F.lit(default)).cast("int")


def fill_with_median(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NULLs in ``cols`` by each column's exact median over its non-NULL values.

    The medians come from one aggregate (a single row) that is joined back
    by broadcast.
    """
    if not cols:
        return df
    med = df.agg(*[F.median(c).alias(f"_m_{c}") for c in cols])
    j = df.crossJoin(F.broadcast(med))
    return j.select(*[F.coalesce(F.col(c), F.col(f"_m_{c}")).alias(c) if c in cols else F.col(c)
                      for c in df.columns])


def prepare_stroke(raw: DataFrame) -> DataFrame:
    df = raw.select(
        "id", encode(F.lower("gender"), GENDER_CODES).alias("gender"),
        F.col("age").cast("double").alias("age"),
        F.col("hypertension").cast("int").alias("hypertension"),
        F.col("heart_disease").cast("int").alias("heart_disease"),
        encode(F.lower("ever_married"), MARRIED_CODES).alias("ever_married"),
        F.col("avg_glucose_level").cast("double").alias("avg_glucose_level"),
        parse_number(F.col("bmi")).alias("bmi"),
        encode(F.lower("smoking_status"), SMOKING_CODES, SMOKING_DEFAULT).alias("smoking_status"),
        F.when(F.col("stroke") == 1, 1).otherwise(0).alias("target"))
    df = fill_with_median(df, ["bmi"])
    return df.select("id", *STROKE.feature_names, "target").na.drop()


def prepare_liver(raw: DataFrame) -> DataFrame:
    measures = [f for f in LIVER.feature_names if f not in ("Gender",)]
    df = raw.select(
        "row_id", *[F.col(c).cast("double").alias(c) for c in measures],
        encode(F.lower("Gender"), LIVER_GENDER_CODES).alias("Gender"),
        F.when(F.col("Dataset") == 1, 1).otherwise(0).alias("target"))
    df = fill_with_median(df, ["Albumin_and_Globulin_Ratio"])
    return df.select("row_id", *LIVER.feature_names, "target").na.drop()


CKD_NUMERIC = ["age", "bp", "bgr", "bu", "sc", "sod", "pot", "hemo", "pcv", "wbcc", "rbcc"]
CKD_FLAGS = ["htn", "dm", "cad", "ane"]


def prepare_ckd(raw: DataFrame) -> DataFrame:
    df = raw.select(
        "id", *[parse_number(F.col(c)).alias(c) for c in CKD_NUMERIC],
        *[encode(F.lower(strip_ws(F.col(c))), YES_NO_CODES).alias(c) for c in CKD_FLAGS],
        encode(F.lower(strip_ws(F.col("classification"))), CKD_LABELS).alias("target"))
    df = fill_with_median(df, CKD_NUMERIC)
    return df.select("id", *CKD.feature_names, "target").na.drop()


def prepare_breast_cancer(raw: DataFrame) -> DataFrame:
    """Keep the ten registry measurements; 1 marks malignant (raw 0)."""
    return raw.select(
        "row_id", *[F.col(c).cast("double").alias(c) for c in BREAST_CANCER.feature_names],
        F.when(F.col("target") == 0, 1).otherwise(0).alias("target")).na.drop()


def cohort_label(table: str) -> Column:
    """The 0/1 training label of a raw cohort table."""
    return {
        "diabetes_cohort": F.col("Outcome"),
        "heart_cohort": F.col("target"),
        "stroke_raw": F.col("stroke"),
        "liver_raw": F.when(F.col("Dataset") == 1, 1).otherwise(0),
        "breast_cancer_raw": F.when(F.col("target") == 0, 1).otherwise(0),
        "ckd_raw": F.when(F.lower(strip_ws(F.col("classification"))) == "ckd", 1).otherwise(0),
    }[table].cast("int")


COHORT_TABLES = {"diabetes": "diabetes_cohort", "heart": "heart_cohort", "stroke": "stroke_raw",
                 "liver": "liver_raw", "breast_cancer": "breast_cancer_raw"}
