"""Care process jobs against plain pandas versions over the small and the odd tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from riskframe.plans import care
from riskframe.registry import DIABETES


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def status(f: pd.DataFrame) -> pd.Series:
    return f.status.str.strip().str.lower()


def test_care_gaps(spark, folder):
    a, p, f = (read(folder, n) for n in ("assessments", "patients", "followups"))
    a = a[a.risk_prob.notna()].assign(disease=a.disease.fillna("diabetes")).sort_values(["created_at", "id"])
    latest = a.groupby(["patient_id", "disease"]).tail(1)
    want, visits = {}, dict(list(f.assign(s=status(f)).groupby("patient_id")))
    for r in latest[(latest.risk_prob >= 0.4) & latest.patient_id.isin(p.id)].itertuples():
        v = visits.get(r.patient_id)
        since = [] if v is None else v[v.created_at >= r.created_at].s.tolist()
        if not {"scheduled", "completed"} & set(since):
            want[r.patient_id, r.disease] = (r.id, "high" if r.risk_prob >= 0.7 else "medium", sum(s in ("missed", "cancelled") for s in since))
    got = {(r.patient_id, r.disease): (r.assessment_id, r.band, r.lost) for r in care.care_gaps(spark, folder).collect()}
    assert got == want and want


def test_screening_funnel(spark, folder):
    a, f = read(folder, "assessments"), read(folder, "followups")
    a = a.assign(disease=a.disease.fillna("diabetes"), month=a.created_at.dt.to_period("M").dt.start_time.dt.date).sort_values(["created_at", "id"])
    by = dict(list(a.groupby("patient_id")))
    found = {}
    for r in f.assign(s=status(f)).itertuples():
        before = by[r.patient_id][by[r.patient_id].created_at <= r.created_at] if r.patient_id in by else ()
        if len(before):
            hit = found.setdefault(before.id.iloc[-1], [True, False, False, False])
            hit[1] |= r.s == "completed"
            hit[2] |= r.actual_outcome in (0, 1)
            hit[3] |= r.actual_outcome == 1
    want = {}
    for key, g in a.groupby(["month", "disease"]):
        hits = [found[i] for i in g.id if i in found]
        want[key] = (len(g), g.patient_id.nunique(), int((g.risk_prob >= 0.4).sum()), *[sum(h[k] for h in hits) for k in range(4)])
    got = {(r.month, r.disease): tuple(r)[2:] for r in care.screening_funnel(spark, folder).collect()}
    assert got == want


def test_merged_patients(spark, folder):
    p, a = read(folder, "patients"), read(folder, "assessments")
    hn = p.hn.str.strip()
    key = hn.str.lower().where(hn.notna() & ~hn.isin(["", "-"]), p.id.map("own {}".format))
    visits, want = a.patient_id.value_counts(), {}
    for _, g in p.groupby(key):
        last = g.sort_values(["created_at", "id"]).iloc[-1]
        want[g.id.min()] = (last["name"], sorted(set(g.id) - {g.id.min()}), sum(visits.get(i, 0) for i in g.id))
    got = {r.id: (r.name, r.merged_ids, r.n_assessments) for r in care.merge_duplicate_patients(spark, folder).collect()}
    assert got == want


def test_imported_records_add_up(spark, folder):
    got = {r.table_name: r for r in care.import_records(spark, folder).collect()}
    assert got == {r.table_name: r for r in care.import_records(spark, folder).collect()}
    known = set(read(folder, "patients").id)
    for name, r in got.items():
        rows = read(folder, name)
        assert r.rows_in == len(rows) == r.loaded + r.copies + r.quarantined
        if name in ("assessments", "followups"):
            assert r.loaded == rows.patient_id.isin(known).sum()
    assert got["audit_logs"].copies == read(folder, "audit_logs").id.duplicated().sum()
    assert got["followups"].bad_dates > 0 and got["assessments"].defaulted > 0


def test_monitoring_calendar(spark, folder):
    got = care.scheduled_monitoring(spark, folder).toPandas()
    a = read(folder, "assessments")
    a = a[a.disease.fillna("diabetes") == DIABETES.key]
    scored, start = a[a.risk_prob.notna()], pd.Timestamp("2024-01-01")
    base, now = scored[scored.created_at < start].risk_prob.mean(), scored[scored.created_at >= start]
    shift = now.groupby(now.created_at.dt.to_period("M")).risk_prob.mean() / base - 1
    found = got[got.check_name == "score_shift"].sort_values("period_start")
    assert np.allclose(found.value, shift) and (found.alert == (found.value.abs() > 0.1)).all()
    weekly = got[got.check_name == "input_drift"]
    diabetes = a[(a.disease == DIABETES.key) & (a.created_at >= start)]
    assert weekly.n.sum() == len(diabetes) and weekly.value.between(0, 1).all()
    assert all(d.weekday() == 0 for d in weekly.period_start)
    assert len(got[got.check_name == "auc"]) == len(got[got.check_name == "recall"]) > 0
    assert not got.duplicated(["check_name", "period_start"]).any()
