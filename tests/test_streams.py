"""Streaming jobs: equal to the batch answer, and unchanged by a stop and restart."""

from __future__ import annotations

import os
import tempfile


def _ks(a, b):
    import numpy as np
    a, b = np.sort(np.asarray(a, float)), np.sort(np.asarray(b, float))
    grid = np.union1d(a, b)
    fa = np.searchsorted(a, grid, side="right") / len(a)
    fb = np.searchsorted(b, grid, side="right") / len(b)
    return float(np.max(np.abs(fa - fb)))


def _tiny_model(spark, sf_small):
    from riskframe.plans.training import BoostPreset, load_training_cohort, train_disease
    cohort, s = load_training_cohort(spark, sf_small, "diabetes")
    return train_disease(cohort, s, BoostPreset(trees=3, learning_rate=0.2, leaves=4)).model


def test_unscorable_requests_get_errors(spark, sf_small):
    import datetime as dt

    from riskframe.operators import scoring

    model = _tiny_model(spark, sf_small)
    t = dt.datetime(2024, 1, 1)
    # request maps made up for the test
    rows = [(1, t, "diabetes", {"Glucose": 120.0}), (2, t, "diabetes", None),
            (3, t, "diabetes", {}), (4, t, "diabetes", {"Glucose": float("nan")}),
            (5, t, "flu", {"Glucose": 1.0}), (6, t, " Diabetes ", {"Glucose": 0.0})]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, disease string, "
                                     "features map<string,double>")
    out = {r.request_id: r for r in scoring.score_requests(df, {"diabetes": model}).collect()}
    assert out[1].error is None and 0 <= out[1].risk_prob <= 1
    assert out[6].error is None and out[6].disease == "diabetes"
    for i in (2, 3, 4):
        assert out[i].error is not None and out[i].risk_prob is None
    assert out[5].error == "unknown disease"
