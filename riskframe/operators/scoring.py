"""Scoring: feature vectors from requests and records, range checks, bands and advice,
and the fitted scoring model (fills, scaling, boosted trees, sigmoid calibration).

Scoring is a projection plus the trees' own evaluation: it needs no shuffle
and behaves the same on a batch table and on a stream.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.bands import band, prediction, round_half_even
from riskframe.functions.text import norm_key
from riskframe.operators.features import FillValues, Scaling
from riskframe.operators.tree_scoring import batch_scorer, score_by_key
from riskframe.registry import BAND_ADVICE, DIABETES, DISEASES, DiseaseSpec
from riskframe.session import ship_package

UNKNOWN_DISEASE = "unknown disease"


def disease_key(c: Column) -> Column:
    """Trimmed, lower-cased disease; anything that is not a registry key becomes NULL."""
    k = norm_key(c)
    return F.when(k.isin(list(DISEASES)), k)


def _feature_specs() -> Column:
    """disease -> its features as (name, lo, hi) structs in registry order, as one literal map."""
    return F.create_map(*[x for s in DISEASES.values() for x in (
        F.lit(s.key),
        F.array(*[F.struct(F.lit(f.name).alias("name"), F.lit(f.lo).alias("lo"),
                           F.lit(f.hi).alias("hi")) for f in s.features]))])


def features_from_map(requests: DataFrame) -> DataFrame:
    """One ordered feature array per distinct request of a registry disease.

    One higher-order ``transform`` over the disease's feature list keeps the
    generated code small whatever the number of diseases.
    """
    r = requests.withColumn("disease", disease_key(F.col("disease")))
    specs = F.try_element_at(_feature_specs(), F.col("disease"))
    vec = F.transform(specs, lambda f: F.coalesce(F.try_element_at(F.col("features"), f["name"]),
                                                  F.lit(0.0)))
    # copies of a request are identical rows, so their outputs are too: removing repeated
    # outputs is a hash aggregate, where removing repeated inputs (with their map) needs a sort
    return r.where(F.col("disease").isNotNull()).select(
        "request_id", "received_at", "disease", vec.alias("features")).distinct()


def violations(m: Column, specs: Column) -> Column:
    """'<feature>: missing' or '<feature>: out of range' per failing feature, in registry order."""
    def check(f):
        v = F.try_element_at(m, f["name"])
        return (F.when(v.isNull(), F.concat(f["name"], F.lit(": missing")))
                 .when((v < f["lo"]) | (v > f["hi"]) | F.isnan(v),
                       F.concat(f["name"], F.lit(": out of range"))))
    return F.array_compact(F.transform(specs, check))


def validate_ranges(requests: DataFrame) -> DataFrame:
    """Every violation of each request against its disease's required fields and ranges."""
    k = norm_key(F.col("disease"))
    specs = F.try_element_at(_feature_specs(), k)
    out = F.when(specs.isNull(), F.array(F.lit("disease: unknown"))) \
           .otherwise(violations(F.col("features"), specs))
    checked = requests.select("request_id", "received_at", k.alias("disease"),
                              out.alias("violations"))
    return checked.select("request_id", "received_at", "disease",
                          (F.size("violations") == 0).alias("valid"), "violations").distinct()


def risk_band(assessments: DataFrame) -> DataFrame:
    p = F.col("risk_prob")
    return assessments.select("id", round_half_even(p, 4).alias("risk_prob_4"),
                              band(p).alias("band"), prediction(p).alias("prediction"))


def risk_interpretation(assessments: DataFrame) -> DataFrame:
    """The disease's result label and the band's advice, as one sentence per scored assessment."""
    d = F.coalesce(F.col("disease"), F.lit(DIABETES.key))
    a = assessments.where(F.col("risk_prob").isNotNull() & d.isin(list(DISEASES))).select(
        "id", d.alias("disease"), prediction(F.col("risk_prob")).alias("prediction"),
        band(F.col("risk_prob")).alias("band"))
    labels = F.create_map(*[x for s in DISEASES.values() for i in (0, 1)
                            for x in (F.lit(f"{s.key}:{i}"), F.lit(s.result_labels[i]))])
    advice = F.create_map(*[x for k, v in BAND_ADVICE.items() for x in (F.lit(k), F.lit(v))])
    label = F.element_at(labels, F.concat_ws(":", F.col("disease"), F.col("prediction").cast("string")))
    return a.select("id", "disease", "prediction", "band", label.alias("label"),
                    F.concat(label, F.lit(" — "), F.element_at(advice, F.col("band")))
                     .alias("interpretation"))


@dataclass
class ScoringModel:
    """A fitted scoring unit: label-free fills, z-scaling, boosted trees, sigmoid calibration.

    Label-aware imputation and oversampling are training steps and are not
    part of it.
    """
    disease: str
    features: list[str]
    fills: dict[str, float | None]
    scaling: Scaling
    trees: GBTClassificationModel
    platt: tuple[float, float] | None = None
    info: dict = field(default_factory=dict)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Fill, scale and assemble the model's features into a ``features`` vector."""
        filled = FillValues(self.fills).apply(df) if self.fills else df
        scaled = self.scaling.apply(filled, self.features)
        return VectorAssembler(inputCols=self.features, outputCol="_fv",
                               handleInvalid="keep").transform(scaled)

    def raw_scores(self, df: DataFrame, out: str = "raw_score") -> DataFrame:
        """The trees' probability of the positive class, before calibration."""
        prepared = self.prepare(df)
        scored = self.trees.copy().setFeaturesCol("_fv").setPredictionCol("_pred") \
            .setProbabilityCol("_prob").setRawPredictionCol("_rawp").transform(prepared)
        return scored.withColumn(out, vector_to_array(F.col("_prob"))[1]).drop(
            "_fv", "_pred", "_prob", "_rawp")

    def calibrate(self, score: Column) -> Column:
        if self.platt is None:
            return score
        a, b = self.platt
        return 1.0 / (1.0 + F.exp(F.lit(a) * score + F.lit(b)))

    def score(self, df: DataFrame, out: str = "p") -> DataFrame:
        raw = self.raw_scores(df, "_raw")
        return raw.withColumn(out, self.calibrate(F.col("_raw"))).drop("_raw")

    def meta(self) -> dict:
        return {"disease": self.disease, "feature_names": self.features, "fills": self.fills,
                "scaling": self.scaling.to_dict(), "platt": list(self.platt) if self.platt else None,
                **self.info}

    def to_json(self) -> str:
        return json.dumps(self.meta(), sort_keys=False)


def band_columns(p: Column) -> list[Column]:
    return [round_half_even(p, 4).alias("risk_prob"), band(p).alias("risk_level"),
            prediction(p).alias("prediction")]


def score_requests(requests: DataFrame, models: dict[str, ScoringModel]) -> DataFrame:
    """Score each request with its disease's model; unknown diseases and bad inputs become error rows.

    One scan serves all diseases: a batch of requests is handed to the tree
    tables of the models that its diseases name.
    """
    ship_package(requests.sparkSession)
    scorers = {key: batch_scorer(requests.sparkSession, model) for key, model in models.items()}
    r = requests.withColumn("disease", norm_key(F.col("disease")))
    m = F.col("features")
    names = F.create_map(*[x for key, s in scorers.items() for x in (F.lit(key), F.array(*map(F.lit, s.features)))]) \
        if scorers else F.create_map().cast("map<string,array<string>>")
    vector = F.transform(F.try_element_at(names, F.col("disease")), lambda f: F.coalesce(F.try_element_at(m, f), F.lit(0.0)))
    finite = F.forall(vector, lambda v: ~F.isnan(v) & (F.abs(v) != float("inf")))
    error = (F.when(vector.isNull() & F.col("disease").isin(list(DISEASES)), "no model")
              .when(F.try_element_at(names, F.col("disease")).isNull(), UNKNOWN_DISEASE)
              .when(m.isNull() | (F.size(m) == 0), "no features")
              .when(~finite, "non-finite feature value"))
    checked = r.select("request_id", "received_at", "disease", error.alias("error"),
                       F.when(error.isNull(), vector).alias("_vector"))
    p = score_by_key(scorers, F.col("disease"), F.col("_vector"))
    scored = checked.select("request_id", "received_at", "disease", "error", p.alias("_p"))
    return scored.select("request_id", "received_at", "disease", *band_columns(F.col("_p")), "error")
