"""Score evaluation jobs against SQL, and the small cases with known answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import calibration, evaluation as ev
from riskframe.plans import scores as jobs
from riskframe.plans import scores_sql as sql
from tests.oracle import check_against_sql

CASES = [
    ("confusion_matrix", sql.CONFUSION_MATRIX_SQL),
    ("binary_metrics", sql.BINARY_METRICS_SQL),
    ("roc_auc", sql.ROC_AUC_SQL),
    ("roc_curve", sql.ROC_CURVE_SQL),
    ("threshold_sweep", sql.THRESHOLD_SWEEP_SQL),
    ("brier_score", sql.BRIER_SCORE_SQL),
    ("calibration_curve", sql.CALIBRATION_CURVE_SQL),
    ("exemplar_cases", sql.EXEMPLAR_CASES_SQL),
    ("prediction_drift", sql.PREDICTION_DRIFT_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, sf_small, odd_dir, name, statement, which):
    folder = sf_small if which == "small" else odd_dir
    check_against_sql(getattr(jobs, name)(spark, folder), folder, statement)


LABELS = [0, 0, 1, 0, 1, 1]
SCORES = [0.1, 0.4, 0.4, 0.5, 0.7, 0.9]


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(
        [(i, "x", y, s) for i, (y, s) in enumerate(zip(LABELS, SCORES))],
        "followup_id bigint, disease string, label int, score double")


def test_known_answers(tiny):
    by = ["disease"]
    assert round(ev.roc_auc(tiny, by).first().auc, 4) == 0.8333
    assert round(ev.brier_score(tiny, by).first().brier, 4) == 0.1467
    c = ev.confusion(tiny, by).first()
    assert (c.tn, c.fp, c.fn, c.tp) == (2, 1, 1, 2)
    sweep = ev.threshold_sweep(tiny, by)
    best = ev.best_f1_threshold(sweep, by).first()
    assert best.threshold == 0.51 and round(best.f1, 4) == 0.8
    floor = ev.recall_floor_threshold(sweep, by).first()
    assert floor.threshold == 0.11 and round(floor.precision, 4) == 0.6
    assert sweep.count() == 80


def test_curves_laws(tiny):
    roc = ev.roc_curve(tiny, ["disease"]).orderBy("score").collect()
    assert roc[0].fpr == 1.0 and roc[0].tpr == 1.0
    fprs = [r.fpr for r in roc]
    assert fprs == sorted(fprs, reverse=True)
    pr = ev.pr_curve(tiny, ["disease"]).orderBy("score").collect()
    rec = [r.recall for r in pr]
    assert rec == sorted(rec, reverse=True)


def test_classification_report(tiny):
    rows = {r.row: r for r in ev.classification_report(tiny, ["disease"]).collect()}
    assert set(rows) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert rows["accuracy"].support == 6 and math.isclose(rows["accuracy"].f1, 4 / 6)
    assert math.isclose(rows["1"].precision, 2 / 3) and rows["1"].support == 3


def _platt_by_newton(s, y):
    s, y = np.asarray(s, float), np.asarray(y, float)
    n_pos, n_neg = y.sum(), len(y) - y.sum()
    t = np.where(y == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    a, b = 0.0, math.log((n_neg + 1) / (n_pos + 1))
    for _ in range(200):
        q = 1 / (1 + np.exp(a * s + b))
        g = t - q
        h = q * (1 - q)
        H = np.array([[np.sum(h * s * s), np.sum(h * s)], [np.sum(h * s), np.sum(h)]])
        step = np.linalg.solve(H, np.array([np.sum(g * s), np.sum(g)]))
        a, b = a - step[0], b - step[1]
    return a, b


def test_platt_settles_when_the_loss_is_large(spark):
    """A loss in the ten thousands is only known up to rounding, which is no sign of a step too far."""
    part = F.pmod(F.xxhash64("id"), F.lit(99_991)) / 99_991
    df = spark.range(20_000).select(part.alias("score"), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(7)) < 2).cast("int").alias("label"))
    fit = calibration.calibrate_platt(df, []).first()
    at = calibration.apply_platt(F.col("score"), fit["a"], fit["b"])
    target = F.when(F.col("label") == 1, (fit["n_pos"] + 1) / (fit["n_pos"] + 2)).otherwise(1 / (fit["n_neg"] + 2))
    slope = df.agg(F.avg(target - at), F.avg((target - at) * F.col("score"))).first()
    assert max(map(abs, slope)) < 1e-9


def test_platt_matches_reference_optimiser(spark):
    rng = np.random.default_rng(7)
    s = np.round(rng.random(300), 3)
    y = (rng.random(300) < s).astype(int)
    df = spark.createDataFrame([("x", int(a), float(b)) for a, b in zip(y, s)],
                               "disease string, label int, score double")
    r = calibration.calibrate_platt(df, ["disease"]).first()
    a, b = _platt_by_newton(s, y)
    assert math.isclose(r.a, a, rel_tol=1e-4) and math.isclose(r.b, b, rel_tol=1e-4)


def test_isotonic_laws(spark, sf_small):
    t = jobs.calibrate_isotonic(spark, sf_small).toPandas()
    for _, g in t.groupby("disease"):
        g = g.sort_values("score")
        assert (np.diff(g["calibrated"].to_numpy()) >= -1e-12).all()
    pairs = jobs.pairs(spark, sf_small).toPandas()
    for d, g in t.groupby("disease"):
        rate = pairs[pairs.disease == d].label.mean()
        assert math.isclose((g.calibrated * g.n).sum() / g.n.sum(), rate, rel_tol=1e-9)


def _pav_in_numpy(x, y):
    order = np.argsort(x, kind="stable")
    xs, ys = np.asarray(x)[order], np.asarray(y, float)[order]
    uniq = np.unique(xs)
    vals = [ys[xs == u].mean() for u in uniq]
    wts = [float((xs == u).sum()) for u in uniq]
    blocks = []
    for v, w in zip(vals, wts):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] > blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks.pop()
            blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    fitted = np.repeat([b[0] for b in blocks], [b[2] for b in blocks])
    return dict(zip(uniq, fitted))


def test_isotonic_matches_pool_adjacent_violators(spark):
    rng = np.random.default_rng(11)
    s = np.round(rng.random(400), 2)
    y = (rng.random(400) < s).astype(int)
    df = spark.createDataFrame([("x", int(a), float(b)) for a, b in zip(y, s)],
                               "disease string, label int, score double")
    got = {r.score: r.calibrated for r in calibration.calibrate_isotonic(df, ["disease"]).collect()}
    want = _pav_in_numpy(s, y)
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, abs_tol=1e-12)


def test_score_histogram_densities(spark, sf_small):
    out = jobs.score_histogram(spark, sf_small).toPandas()
    for _, g in out.groupby(["disease", "label"]):
        assert len(g) == 20
        assert math.isclose((g.density * (g.right - g.left)).sum(), 1.0, rel_tol=1e-9)
