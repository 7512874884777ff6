"""Cohort jobs against their SQL statements, and laws of the seeded samplers."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from pyspark.sql import functions as F

from riskframe.operators import features as feat, monitoring, ordering, profiling, sampling
from riskframe.plans import cohorts as jobs
from riskframe.plans import cohorts_sql as sql
from tests.oracle import check_against_sql, duck

CASES = [
    ("cohort_preview", sql.COHORT_PREVIEW_SQL),
    ("cohort_describe", sql.COHORT_DESCRIBE_SQL),
    ("class_balance", sql.CLASS_BALANCE_SQL),
    ("class_weight", sql.CLASS_WEIGHT_SQL),
    ("rebalance_gate", sql.REBALANCE_GATE_SQL),
    ("zero_profile", sql.ZERO_PROFILE_SQL),
    ("impute_by_class", sql.IMPUTE_BY_CLASS_SQL),
    ("fit_fill_values", sql.FIT_FILL_VALUES_SQL),
    ("apply_fill_values", sql.APPLY_FILL_VALUES_SQL),
    ("standard_scale", sql.STANDARD_SCALE_SQL),
    ("diabetes_feature_set", sql.DIABETES_FEATURE_SET_SQL),
    ("prepare_breast_cancer_cohort", sql.PREPARE_BREAST_CANCER_COHORT_SQL),
    ("prepare_liver_cohort", sql.PREPARE_LIVER_COHORT_SQL),
    ("prepare_stroke_cohort", sql.PREPARE_STROKE_COHORT_SQL),
    ("prepare_ckd_cohort", sql.PREPARE_CKD_COHORT_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, sf_small, odd_dir, name, statement, which):
    folder = sf_small if which == "small" else odd_dir
    check_against_sql(getattr(jobs, name)(spark, folder), folder, statement)


def test_fill_example(spark):
    df = spark.createDataFrame([(1, 0.0, 0), (2, 80.0, 0), (3, 100.0, 0), (4, 0.0, 1),
                                (5, 140.0, 1), (6, 160.0, 1), (7, 200.0, 1)],
                               "row_id long, Glucose double, Outcome int")
    out = {r.row_id: r.Glucose for r in feat.impute_by_class(df, ["Glucose"], "Outcome").collect()}
    assert out[1] == 90.0 and out[4] == 160.0
    t = feat.fit_fill_table(df, ["Glucose"], "Outcome").first()
    assert t.fill_with_labels == 125.0 and t.fill_without_labels == 140.0


def test_scale_example(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    s = feat.fit_scaling(df, ["a", "b"])
    rows = s.apply(df).collect()
    assert [r.a for r in rows] == [-1.0, 1.0] and [r.b for r in rows] == [0.0, 0.0]


def test_bins_example(spark):
    vals = [0, 100, 100.5, 125, 126, 999, 1000]
    df = spark.createDataFrame([(float(v), 30.0, 30.0, 0.5, 0.0) for v in vals],
                               "Glucose double, BMI double, Age double, DiabetesPedigree double, "
                               "Insulin double")
    got = [r.glucose_bin for r in feat.add_diabetes_features(df).collect()]
    assert got == [None, 0, 1, 1, 2, 2, None]


def test_histogram_example(spark):
    df = spark.createDataFrame([(float(v), "a") for v in [0, 1, 2, 3, 4]] +
                               [(5.0, "b"), (5.0, "b")], "x double, g string")
    h = {(r.g, r.bin): r for r in profiling.histograms(df, ["x"], ["g"], 2).collect()}
    assert h[("a", 0)]["count"] == 2 and h[("a", 1)]["count"] == 3
    assert math.isclose(h[("a", 0)]["count"] / (5 * 2.0), 0.2)
    assert (h[("b", 0)].left, h[("b", 0)].right, h[("b", 1)].right) == (4.5, 5.0, 5.5)
    assert (h[("b", 0)]["count"], h[("b", 1)]["count"]) == (0, 2)


def test_histogram_sums(spark, sf_small):
    h = jobs.class_histogram(spark, sf_small).toPandas()
    for _, g in h.groupby(["feature", "Outcome"]):
        assert math.isclose((g.density * (g.right - g.left)).sum(), 1.0, rel_tol=1e-9)
    c = jobs.compare_histograms(spark, sf_small).toPandas()
    n = duck(sf_small).execute("SELECT count(*) FROM diabetes_cohort").fetchall()[0][0]
    assert (c.groupby(["feature", "side"])["count"].sum() == n).all()


def test_ks_example(spark):
    ref = spark.createDataFrame([("f", float(v)) for v in [1, 2, 3, 4]], "feature string, value double")
    cur = spark.createDataFrame([("f", float(v)) for v in [3, 4, 5, 6]], "feature string, value double")
    assert monitoring.ks_drift(ref, cur).first().statistic == 0.5


def test_split_quotas(spark, sf_small):
    s = jobs.stratified_split(spark, sf_small, write=False).toPandas()
    n = len(s)
    test = s[s.split == "test"]
    assert len(test) == math.ceil(0.2 * n)
    counts = s.groupby("Outcome").size().to_dict()
    quotas = sampling.test_quotas(counts)
    assert test.groupby("Outcome").size().to_dict() == quotas
    again = jobs.stratified_split(spark, sf_small, write=False).toPandas()
    assert set(again[again.split == "test"].row_id) == set(test.row_id)


def test_quota_rule():
    assert sampling.test_quotas({0: 5, 1: 5}) == {0: 1, 1: 1}
    assert sum(sampling.test_quotas({0: 498, 1: 270}).values()) == math.ceil(0.2 * 768)


def test_folds_balanced(spark, sf_small):
    f = jobs.stratified_kfold(spark, sf_small).toPandas()
    sizes = f.groupby("fold").size()
    assert sizes.max() - sizes.min() <= 1
    for _, g in f.groupby("Outcome"):
        s = g.groupby("fold").size()
        assert s.max() - s.min() <= 1 and len(s) == 5


def test_smote_against_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = np.round(rng.random((60, 3)) * 10, 1)
    labels = np.array([1] * 15 + [0] * 45)
    pts[3] = pts[2]  # a repeated row counts as its own point
    rows = [(i, *map(float, p), int(y)) for i, (p, y) in enumerate(zip(pts, labels))]
    df = spark.createDataFrame(rows, "row_id long, a double, b double, c double, y int")
    minority = df.where("y = 1")
    nn = sampling.nearest_neighbours(minority, "row_id", ["a", "b", "c"], 5, per_box=2).toPandas()
    mins = {i: pts[i] for i in range(15)}
    for i in range(15):
        d = sorted((float(np.linalg.norm(mins[i] - mins[j])), j) for j in mins if j != i)
        want = [j for _, j in d[:5]]
        got = nn[nn.row_id == i].sort_values("nb_rank").nb_key.tolist()
        assert got == want
    out = sampling.smote(df, "row_id", ["a", "b", "c"], "y").toPandas()
    synth = out[out.synthetic]
    assert len(synth) == 30 and (out.groupby("y").size() == 45).all()
    assert synth.row_id.min() == 60
    for _, r in synth.iterrows():
        x, yv = pts[int(r.source_id)], pts[int(r.neighbour_id)]
        z = np.array([r.a, r.b, r.c])
        d = yv - x
        if np.allclose(d, 0):
            assert np.allclose(z, x)
            continue
        u = float(np.dot(z - x, d) / np.dot(d, d))
        assert -1e-9 <= u <= 1 + 1e-9 and np.allclose(x + u * d, z)
        assert int(r.neighbour_id) in nn[nn.row_id == int(r.source_id)].nb_key.tolist()


def test_neighbours_with_heavy_copies(spark):
    rng = np.random.default_rng(5)
    pts = [tuple(np.round(rng.random(2) * 4, 0)) for _ in range(40)]
    pts += [(1.0, 1.0)] * 25  # a vector repeated many times
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(pts)]
    df = spark.createDataFrame(rows, "row_id long, a double, b double")
    nn = sampling.nearest_neighbours(df, "row_id", ["a", "b"], 5, per_box=3).toPandas()
    arr = np.array(pts)
    for i in range(len(pts)):
        d = sorted((float(np.linalg.norm(arr[i] - arr[j])), j) for j in range(len(pts)) if j != i)
        want = [j for _, j in d[:5]]
        got = nn[nn.row_id == i].sort_values("nb_rank").nb_key.tolist()
        assert got == want, (i, got, want)


def test_quantiles_rank_error(spark, sf_medium):
    import pandas as pd
    out = jobs.cohort_quantiles_approx(spark, sf_medium).toPandas()
    a = pd.read_parquet(os.path.join(sf_medium, "assessments.parquet"))
    a = a[a.disease == "diabetes"]
    assert len(out) > 0
    for _, r in out.iterrows():
        vals = np.sort(a[r.feature].dropna().to_numpy(float))
        vals = vals[vals != 0]
        assert r.n == len(vals)
        target = math.ceil(r.q * len(vals))
        lo = np.searchsorted(vals, r.value, side="left") + 1
        hi = np.searchsorted(vals, r.value, side="right")
        assert hi >= lo, "value must be one of the column's values"
        assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else 10**9) \
            <= 0.01 * len(vals) + 1e-9


@pytest.mark.parametrize("n", [1, 2, 3, 7, 8, 100])
def test_slice_is_the_number_of_cuts_below(spark, n):
    df = spark.range(-3, 2 * n + 3).select(F.struct(F.when(F.col("id") > -3, F.col("id")).alias("a"), F.lit("x").alias("b")).alias("k"))
    found = df.select("k.a", ordering._slice_expr(F.col("k"), df.schema["k"].dataType, [(2 * i, "x") for i in range(n)]).alias("s"))
    assert all(r.s == (0 if r.a is None else sum(2 * i < r.a for i in range(n))) for r in found.collect())


def test_running_totals_across_slices(spark, monkeypatch):
    from riskframe.operators import ordering
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 7)
    rows = [(k, i, float(i % 5)) for k in (1, 2) for i in range(60)] + [(3, 0, 1.0)]
    rows += [(1, 1000 + i, 2.0) for i in range(200)]  # one key holds most rows
    df = spark.createDataFrame(rows, "k long, i long, v double")
    out = ordering.running_totals(df, ["k"], [("v", "desc"), ("i", "asc")],
                                  {"rn": F.lit(1), "s": F.col("v")}, slices=8).toPandas()
    pdf = df.toPandas().sort_values(["k", "v", "i"], ascending=[True, False, True])
    pdf["rn"] = pdf.groupby("k").cumcount() + 1
    pdf["s"] = pdf.groupby("k")["v"].cumsum()
    got = out.sort_values(["k", "rn"]).reset_index(drop=True)
    want = pdf.sort_values(["k", "rn"]).reset_index(drop=True)
    assert (got[["k", "i", "rn"]].to_numpy() == want[["k", "i", "rn"]].to_numpy()).all()
    assert np.allclose(got.s.to_numpy(), want.s.to_numpy())


def test_kolmogorov_p_matches_series(spark):
    lams = [0.04, 0.3, 0.5, 0.8, 1.0, 1.36, 2.0, 3.0]
    df = spark.createDataFrame([(x,) for x in lams], "lam double")
    got = [r[0] for r in df.select(monitoring.kolmogorov_p(F.col("lam"))).collect()]
    for lam, p in zip(lams, got):
        k = np.arange(1, 2000)
        want = 1.0 if lam < 0.05 else min(max(2 * np.sum((-1.0) ** (k - 1) * np.exp(-2 * k * k * lam * lam)), 0), 1)
        assert abs(p - want) < 1e-9
    assert abs(got[5] - 0.0494) < 1e-3


def test_drift_report_uses_proportions_for_binary(spark):
    ref = spark.createDataFrame([("flag", float(v)) for v in [0, 1] * 50] +
                                [("x", float(v)) for v in range(100)], "feature string, value double")
    cur = spark.createDataFrame([("flag", float(v)) for v in [1] * 80 + [0] * 20] +
                                [("x", float(v)) for v in range(100)], "feature string, value double")
    out = {r.feature: r for r in monitoring.drift_report(ref, cur, 2).collect()}
    assert out["flag"].test == "z" and out["flag"].drift
    assert out["x"].test == "ks" and not out["x"].drift
    assert out["x"].drifted_share == 0.5 and out["x"].dataset_drift


def test_split_sides_keep_class_shares(spark, sf_small):
    out = jobs.class_balance_by_split(spark, sf_small).toPandas()
    test_n = out[out.split == "test"].n.sum()
    for label, g in out.groupby("label"):
        shares = dict(zip(g.split, g.share))
        assert abs(shares["train"] - shares["test"]) <= 1.0 / test_n + 1e-9


def test_monitor_histograms_count_every_value(spark, sf_small):
    import pandas as pd
    out = jobs.monitor_histograms(spark, sf_small).toPandas()
    a = pd.read_parquet(os.path.join(sf_small, "assessments.parquet"))
    a = a[a.disease == "diabetes"]
    a["period"] = np.where(a.created_at < pd.Timestamp("2024-01-01"), "baseline", "current")
    for (kind, feature, period), g in out.groupby(["kind", "feature", "period"]):
        assert len(g) == (25 if kind == "score" else 20)
        assert g["count"].sum() == a[a.period == period][feature].notna().sum()
