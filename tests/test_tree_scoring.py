"""Flat tree tables: same scores as the fitted models, for all diseases in one pass and at every number of trees."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import scoring
from riskframe.plans import models as jobs
from riskframe.plans.training import  BoostPreset, load_training_cohort, metrics, train_disease

SMALL = BoostPreset(trees=6, learning_rate=0.3, leaves=8, feature_fraction=0.7, row_fraction=0.8)


@pytest.fixture(scope="module")
def fitted(spark, sf_small):
    out = {}
    for disease in ("diabetes", "heart"):
        cohort, s = load_training_cohort(spark, sf_small, disease)
        td = train_disease(cohort, s, SMALL)
        out[disease] = td.model
        td.split.release()
    return out


def test_requests_are_scored_like_the_models_score_tables(spark, sf_small, fitted):
    requests = spark.read.parquet(f"{sf_small}/score_requests.parquet")
    nan = spark.createDataFrame([(-1, " Heart ", {"age": float("nan")}), (-2, "heart", {}), (-3, "heart", None), (-4, "liver", {"a": 1.0}),
                                 (-5, "flu", {"a": 1.0}), (-6, None, None)], "request_id long, disease string, features map<string,double>")
    got = {r.request_id: r for r in scoring.score_requests(requests.unionByName(nan, True), fitted).distinct().collect()}
    assert [got[i].error for i in range(-1, -7, -1)] == [
        "non-finite feature value", "no features", "no features", "no model", "unknown disease", "unknown disease"]
    n = 0
    for disease, model in fitted.items():
        rows = requests.where((F.lower(F.trim("disease")) == disease) & (F.size("features") > 0)).select(
            "request_id", *[F.coalesce(F.try_element_at("features", F.lit(f)), F.lit(0.0)).alias(f) for f in model.features])
        for r in model.score(rows).collect():
            if got[r.request_id].error is None:
                n += 1
                assert math.isclose(got[r.request_id].risk_prob, r.p, abs_tol=5.1e-5)
    assert n > 20


def test_requests_are_read_once(spark, sf_small, fitted):
    plan = scoring.score_requests(spark.read.parquet(f"{sf_small}/score_requests.parquet"), fitted)
    assert plan._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_staged_search(spark, sf_small):
    out = jobs.tune_boosted_trees(spark, sf_small, n_trials=4, k=3, stages=(2, 4)).toPandas()
    assert len(out) == 8 and out.is_best.sum() == 1
    assert sorted(out.groupby("trial").folds.first()) == [1, 1, 3, 3]
    assert (out.stopped == (out.folds < 3)).all()
    best = out[out.is_best].iloc[0]
    assert best.cv_auc == out[~out.stopped].cv_auc.max()
    assert out.num_leaves.between(4, 16).all() and out.learning_rate.between(0.05, 0.4).all()
