"""Small cases with answers worked out by hand. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from riskframe.operators import audit
from riskframe.plans import cohorts, records as jobs
from riskframe.plans.training import DEFAULT, LABEL, REGISTRY, TUNED, BoostPreset, fit_trees
from riskframe.schemas import DDL
from riskframe.sources.csv_cohorts import read_cohort_csv
from riskframe.sources.records import read_records


def table(spark, name: str, *rows: dict):
    columns = [part.split()[0] for part in DDL[name].split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], DDL[name])


def test_audit_events_are_appended_once(spark):
    calls = table(spark, "score_requests",
                  *[dict(request_id=i, received_at=dt.datetime(2024, 1, 1, i), disease=" Heart", actor="pk_12345...") for i in (1, 2, 2)])
    events, kept = audit.audit_events(calls), table(spark, "audit_logs")
    added = audit.new_audit_rows(events, kept)
    assert added.schema.simpleString() == kept.schema.simpleString()
    assert sorted((r.actor_type, r.action, r.status) for r in added.collect()) == [("api_key", "predict_heart", "success")] * 2
    assert audit.new_audit_rows(events, added).isEmpty()


def test_audit_job_adds_nothing_when_run_again(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("score_requests", "audit_logs"):
        os.symlink(os.path.join(sf_small, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    sizes = []
    for _ in range(2):
        jobs.audit_events(spark, folder)
        sizes.append(spark.read.parquet(jobs.audit_table(spark, folder)).count())
    assert sizes[0] == sizes[1] == jobs.audit_events(spark, folder).count()


def test_csv_columns_are_matched_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/x.csv", "w", encoding="utf-8-sig", newline="") as f:
        f.write("b,a\r\n2,1\r\n")
    assert read_cohort_csv(spark, folder, "a int, b int").collect() == [(1, 2)]
    with pytest.raises(ValueError, match="columns"):
        read_cohort_csv(spark, folder, "a int, c int").collect()


def test_records_of_mixed_layouts(spark):
    folder = tempfile.mkdtemp(prefix="mixed-") + "/assessments"
    table(spark, "assessments", dict(id=1, note="kept")).write.parquet(folder)
    table(spark, "assessments", dict(id=2)).drop("note", "bmi").write.mode("append").parquet(folder)
    assert {r.id: r.note for r in read_records(spark, folder, "assessments").collect()} == {1: "kept", 2: None}


def test_interrupted_and_outdated_outputs_are_not_used(spark):
    rows, place = spark.range(3), tempfile.mkdtemp(prefix="once-")
    rows.limit(1).write.parquet(f"{place}/broken")
    os.rename(f"{place}/broken/_SUCCESS", f"{place}/broken/_was_success")
    path = cohorts.write_once(rows, place)
    assert spark.read.parquet(path).count() == 3
    assert cohorts.write_once(rows.limit(0), place) == path
    folder = tempfile.mkdtemp(prefix="tables-")
    rows.write.parquet(f"{folder}/a.parquet")
    before = cohorts.output_location(spark, "x", folder)
    assert cohorts.output_location(spark, "x", folder) == before
    rows.write.mode("append").parquet(f"{folder}/a.parquet")
    assert cohorts.output_location(spark, "x", folder) != before


def test_trees_keep_their_leaf_limit(spark):
    rows = spark.range(600).selectExpr("cast(id % 37 as double) a", "cast(id % 11 as double) b", f"cast((id * 7919) % 5 < 2 as int) {LABEL}")
    for preset in (DEFAULT, REGISTRY, TUNED):
        small = BoostPreset(2, preset.learning_rate, preset.leaves)
        for tree in fit_trees(rows, ["a", "b"], small, None).trees:
            assert 4 < (tree.numNodes + 1) // 2 <= preset.leaves
