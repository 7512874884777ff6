"""Streamed score quality: equal to SQL over the whole tables, whatever the order of arrival and after a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.plans import streams_sql
from riskframe.plans.care import MONITOR_FROM
from riskframe.streaming import quality
from tests.oracle import check_against_sql


def test_outcomes_may_come_first_and_the_stream_may_stop(spark, sf_small, tmp_path):
    assessments, followups = (spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("assessments", "followups"))
    base, at = str(tmp_path / "sinks"), {"a": str(tmp_path / "a"), "f": str(tmp_path / "f")}
    newest_first = assessments.withColumn("_part", F.when(F.col("created_at") < "2023-09-01", 2).when(F.col("id") % 2 == 0, 1).otherwise(0))
    sizes = []
    for part in range(3):
        newest_first.where(F.col("_part") == part).drop("_part").write.mode("append").parquet(at["a"])
        followups.where(F.col("id") % 3 == part).write.mode("append").parquet(at["f"])
        for _ in range(2):  # the second start finds nothing new
            quality.run_quality(spark, at["a"], at["f"], base, max_files=2)
        sizes.append(quality.quality_result(spark, base, MONITOR_FROM).agg(F.sum("n")).first()[0])
    assert sizes[0] < sizes[1]
    check_against_sql(quality.quality_result(spark, base, MONITOR_FROM), sf_small, streams_sql.STREAM_SCORE_QUALITY_SQL)


def test_nothing_arrived(spark, tmp_path):
    assert quality.quality_result(spark, str(tmp_path), MONITOR_FROM).count() == 0
