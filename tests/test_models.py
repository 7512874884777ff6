"""Model jobs: Shapley additivity and brute force, calibration laws, save/load, scoring, store."""

from __future__ import annotations

import itertools
import math
import os
import tempfile
import time
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import scoring
from riskframe.plans import models as jobs
from riskframe.plans.training import KEY, LABEL, BoostPreset, fit_tasks, fit_trees, prepare_split, run_parallel
from riskframe.registry import DIABETES
from riskframe.session import ship_package

FEATS = DIABETES.feature_names


def _cond_expectation(nodes_by_tree, weights, x, subset):
    total = 0.0
    for (tid, by_id), w in zip(nodes_by_tree, weights):
        def rec(nid):
            r = by_id[nid]
            if r.left < 0:
                return r.value
            if int(r.feature) in subset:
                return rec(int(r.left) if x[int(r.feature)] <= r.threshold else int(r.right))
            l, rr = by_id[int(r.left)], by_id[int(r.right)]
            return (l.cover * rec(int(r.left)) + rr.cover * rec(int(r.right))) / (l.cover + rr.cover)
        total += 2 * w * rec(0)
    return total


def test_tasks_of_a_fit_do_not_outnumber_the_cores():
    assert [fit_tasks(rows, 12) for rows in (0, 50_000, 7_000_000, 30_000_000)] == [1, 3, 12, 30]


def test_fits_at_the_same_time_share_the_cores(spark, monkeypatch):
    assert [fit_tasks(rows, 12, 6) for rows in (100_000, 500_000, 7_000_000, 30_000_000)] == [1, 5, 12, 30]
    monkeypatch.setattr("riskframe.plans.training.ROWS_PER_TASK", 100)
    sizes = []
    monkeypatch.setattr(BoostPreset, "classifier", lambda *_: type("Fit", (), {"fit": lambda _, rows: sizes.append(rows.rdd.getNumPartitions())})())
    rows = spark.range(400).selectExpr("cast(id as double) a", f"cast(id % 2 as int) {LABEL}")
    cores = spark.sparkContext.defaultParallelism
    fit_trees(rows, ["a"], BoostPreset(1, 0.1, 2), None)
    run_parallel([lambda: fit_trees(rows, ["a"], BoostPreset(1, 0.1, 2), None)] * 4)
    assert sizes == [min(4, cores), 1, 1, 1, 1]


def test_preparing_a_split_makes_its_rows_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def measured(i):
        made.add(1)
        return float(i % 7)

    split = spark.range(400).select(F.col("id").alias(KEY), measured("id").alias("a"), (F.col("id") % 2).cast("int").alias(LABEL),
                                    F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"))
    ps = prepare_split(split, ["a"], ["a"], split=split)
    assert (ps.n_train, ps.n_test, made.value) == (320, 80, 400)
    ps.release()


def test_threads_ship_the_package_once():
    shipped = []
    context = SimpleNamespace(addPyFile=lambda path: (time.sleep(0.2), shipped.append(path)))
    run_parallel([lambda: ship_package(SimpleNamespace(sparkContext=context))] * 4)
    assert len(shipped) == 1


def test_band_edges(spark):
    df = spark.createDataFrame([(1, 0.39996), (2, 0.4), (3, 0.5), (4, 0.7), (5, None)],
                               "id long, risk_prob double")
    got = {r.id: (r.band, r.prediction, r.risk_prob_4) for r in scoring.risk_band(df).collect()}
    assert got[1] == ("low", 0, 0.4) and got[2] == ("medium", 0, 0.4)
    assert got[3] == ("medium", 1, 0.5) and got[4] == ("high", 1, 0.7)
    assert got[5] == (None, None, None)


def test_validate_ranges_rows_stand_alone(spark):
    # feature maps made up for the test
    rows = [(1, "diabetes", {"Pregnancies": 2.0, "Glucose": 148.0, "BloodPressure": 72.0,
                             "SkinThickness": 35.0, "Insulin": 0.0, "BMI": 33.6,
                             "DiabetesPedigree": 0.627, "Age": 45.0}),
            (2, "diabetes", {"Pregnancies": 2.0, "Glucose": 9999.0, "BloodPressure": 72.0,
                             "SkinThickness": 35.0, "Insulin": 0.0, "BMI": 33.6,
                             "DiabetesPedigree": 0.627}),
            (3, " Flu ", {}), (4, "heart", None)]
    df = spark.createDataFrame([(i, __import__("datetime").datetime(2024, 1, 1), d, m)
                                for i, d, m in rows],
                               "request_id long, received_at timestamp_ntz, disease string, "
                               "features map<string,double>")
    out = {r.request_id: r for r in scoring.validate_ranges(df).collect()}
    assert out[1].valid and out[1].violations == []
    assert out[2].violations == ["Glucose: out of range", "Age: missing"]
    assert out[3].violations == ["disease: unknown"]
    assert len(out[4].violations) == 13 and all(v.endswith("missing") for v in out[4].violations)


def test_tuning_laws_on_a_small_space(spark, sf_small):
    space = {"n_trees": (2, 3), "learning_rate": (0.05, 0.3), "num_leaves": (2, 4),
             "min_rows_per_leaf": (1, 5), "feature_fraction": (0.5, 1.0),
             "row_fraction": (0.5, 1.0)}
    out = jobs.tune_hyperparameters(spark, sf_small, n_trials=3, k=2, space=space) \
        .orderBy("trial").toPandas()
    assert list(out.trial) == [1, 2, 3]
    assert (out.best_so_far.diff().dropna() >= 0).all()
    assert out.is_best.sum() == 1
    best = out[out.is_best].iloc[0]
    assert best.cv_auc == out.cv_auc.max() and best.trial == out[out.cv_auc == out.cv_auc.max()].trial.min()
    assert out.n_trees.between(2, 3).all() and out.num_leaves.between(2, 4).all()


def test_training_flow_with_a_small_preset(spark, sf_small):
    from riskframe.plans.training import load_training_cohort, train_disease
    cohort, s = load_training_cohort(spark, sf_small, "diabetes")
    td = train_disease(cohort, s, BoostPreset(trees=3, learning_rate=0.1, leaves=4))
    n = cohort.count()
    assert td.split.n_test == math.ceil(0.2 * n) and td.split.n_train == n - td.split.n_test
    assert td.split.oversampled
    assert 0.0 <= td.metrics["auc"] <= 1.0 and td.model.platt is not None
    scored = td.model.score(cohort).select("p").toPandas()
    assert scored.p.between(0, 1).all()


def _write_tables(spark, folder, n_cases):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    # patients, assessments and follow-ups made up for the test
    spark.createDataFrame([(i, f"HN-{i}", f"P{i}", 40 + i, t0) for i in range(10)],
                          "id bigint, hn string, name string, age int, created_at timestamp_ntz") \
        .write.parquet(f"{folder}/patients.parquet")
    a_rows = [(100 + i, i, "diabetes", None, 1.0, 140.0, 70.0, 20.0, 80.0, 31.0, 0.5, 0.7, "สูง", 1,
               None, t0) for i in range(10)]
    spark.createDataFrame(a_rows, "id bigint, patient_id bigint, disease string, features_json string, "
                                  "pregnancies double, glucose double, blood_pressure double, "
                                  "skin_thickness double, insulin double, bmi double, "
                                  "diabetes_pedigree double, risk_prob double, risk_level string, "
                                  "prediction int, note string, created_at timestamp_ntz") \
        .write.parquet(f"{folder}/assessments.parquet")
    f_rows = [(200 + i, i, "2024-02-01", None, "completed", (i % 2) if i < n_cases else None,
               0.0, None, None, "nurse", t0, t0) for i in range(10)]
    spark.createDataFrame(f_rows, "id bigint, patient_id bigint, scheduled_date string, "
                                  "actual_date string, status string, actual_outcome int, "
                                  "glucose_new double, bmi_new double, note string, "
                                  "created_by string, created_at timestamp_ntz, "
                                  "updated_at timestamp_ntz") \
        .write.parquet(f"{folder}/followups.parquet")
    spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001",
                                    "diabetes_cohort.parquet")) \
        .write.parquet(f"{folder}/diabetes_cohort.parquet")


def test_retrain_gate_and_feedback_rows(spark):
    from riskframe.plans import cohorts
    four = tempfile.mkdtemp(prefix="four-")
    _write_tables(spark, four, 4)
    out = jobs.retrain_from_followups(spark, four).first()
    assert out.status == "skipped" and out.n_followup == 4 and out.version is None
    five = tempfile.mkdtemp(prefix="five-")
    _write_tables(spark, five, 5)
    fb = cohorts.merge_feedback(spark, five)
    base = spark.read.parquet(f"{five}/diabetes_cohort.parquet").count()
    assert fb.count() == base + 15
    assert fb.where("source = 'followup'").groupBy("source_id").count() \
             .where("count != 3").count() == 0


SMALL = BoostPreset(trees=3, learning_rate=0.2, leaves=4)


def test_scoring_unit_ignores_test_labels_and_reapplies(spark, sf_small):
    from riskframe.operators import sampling
    from riskframe.plans.models import _fit_unit
    from riskframe.plans.training import load_training_cohort
    a = jobs.fit_scoring_model(spark, sf_small, SMALL).toPandas()
    assert a.score.between(0, 1).all() and set(a.split) == {"train", "test"}
    cohort, s = load_training_cohort(spark, sf_small, "diabetes")
    split = sampling.stratified_split(cohort, KEY, LABEL).cache()
    flipped = split.withColumn(LABEL, F.when(F.col("split") == "test", 1 - F.col(LABEL))
                               .otherwise(F.col(LABEL)))
    u1 = _fit_unit(split.where("split = 'train'"), s, SMALL)
    u2 = _fit_unit(flipped.where("split = 'train'"), s, SMALL)
    s1 = u1.raw_scores(split, "p").select(KEY, "p").toPandas().set_index(KEY).sort_index()
    s2 = u2.raw_scores(flipped, "p").select(KEY, "p").toPandas().set_index(KEY).sort_index()
    assert np.array_equal(s1.p.to_numpy(), s2.p.to_numpy())
    again = u1.raw_scores(split, "p").select(KEY, "p").toPandas().set_index(KEY).sort_index()
    assert np.array_equal(s1.p.to_numpy(), again.p.to_numpy())


def test_save_load_round_trip(spark, sf_small):
    out = jobs.model_save_load(spark, sf_small, SMALL).toPandas()
    assert (out.score_saved == out.score_loaded).all()
    assert out.score_saved.between(0, 1).all()


def test_cross_validation_rows(spark, sf_small):
    out = jobs.cross_val_auc(spark, sf_small, preset=SMALL).toPandas().set_index("fold")
    assert list(out.index) == [0, 1, 2, 3, 4, 5]
    assert out.loc[0, "n_rows"] == out.loc[1:, "n_rows"].sum()
    assert abs(out.loc[0, "auc"] - out.loc[1:, "auc"].mean()) < 1e-12


def test_imbalance_row_counts(spark, sf_small):
    out = jobs.compare_imbalance(spark, sf_small, SMALL).toPandas().set_index("method")
    cohort = spark.read.parquet(os.path.join(sf_small, "diabetes_cohort.parquet"))
    n = cohort.count()
    n_train = n - math.ceil(0.2 * n)
    assert out.loc["plain", "n_train_rows"] == n_train == out.loc["weighted", "n_train_rows"]
    assert out.loc["smote", "n_train_rows"] == out.loc["smote_weighted", "n_train_rows"]
    assert out.loc["smote", "n_train_rows"] > n_train
    assert ((out.auc >= 0) & (out.auc <= 1)).all()


def test_compare_models_laws(spark, sf_small):
    out = jobs.compare_models(spark, sf_small, SMALL, SMALL).toPandas().set_index("model")
    assert set(out.index) == {"logistic", "boosted_default", "boosted_tuned", "calibrated_sigmoid",
                              "calibrated_isotonic"}
    assert out.n_test.nunique() == 1
    for c in ("auc", "accuracy", "precision", "recall", "f1", "brier"):
        assert out[c].between(0, 1).all()
    assert abs(out.loc["calibrated_sigmoid", "auc"] - out.loc["boosted_tuned", "auc"]) < 0.05


def test_logistic_matches_newton(spark, sf_small):
    from riskframe.plans.models import _diabetes_split
    out = {r.feature: r.value for r in jobs.train_logistic(spark, sf_small).collect()}
    ps, s = _diabetes_split(spark, sf_small, oversample_below=None, weighted=False)
    tr = ps.train.toPandas()
    X = np.column_stack([tr[s.feature_names].to_numpy(float), np.ones(len(tr))])
    y = tr[LABEL].to_numpy(float)
    w = np.zeros(X.shape[1])
    pen = np.ones(X.shape[1])
    pen[-1] = 0.0  # the intercept is not penalised
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ w))
        g = X.T @ (p - y) + pen * w
        H = X.T @ (X * (p * (1 - p))[:, None]) + np.diag(pen)
        w = w - np.linalg.solve(H, g)
    for name, want in zip([*s.feature_names, "intercept"], w):
        assert math.isclose(out[name], want, rel_tol=1e-4, abs_tol=1e-6), (name, out[name], want)
    assert 0 <= out["auc"] <= 1 and 0 <= out["recall"] <= 1
