"""The audit log: events per scoring call, search, and summary counts.

Exported audit rows may be replayed, so every job first keeps one row per id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.hashing import input_hash
from riskframe.functions.text import norm_key, ntz_literal


def unique_events(audit: DataFrame) -> DataFrame:
    """One row per audit id (replayed copies are identical)."""
    return audit.dropDuplicates(["id"])


def audit_search(audit: DataFrame, actor: str | None = None, action: str | None = None,
                 date_from: dt.date | None = None, date_to: dt.date | None = None,
                 limit: int = 100) -> DataFrame:
    """The ``limit`` newest events matching the filters, without the input hash.

    ``actor`` matches as a case-insensitive substring, ``action`` exactly;
    each date bound is read as midnight at the start of that day, inclusive.
    """
    # replayed copies are identical rows, so filtering before removing them is exact and
    # lets the filters reach the scan
    df = audit
    if actor is not None:
        df = df.where(F.lower(F.col("actor")).contains(actor.lower()))
    if action is not None:
        df = df.where(F.col("action") == action)
    if date_from is not None:
        df = df.where(F.col("timestamp") >= ntz_literal(date_from))
    if date_to is not None:
        df = df.where(F.col("timestamp") <= ntz_literal(date_to))
    df = unique_events(df)
    top = df.drop("input_hash").orderBy(F.col("timestamp").desc(), F.col("id").desc()).limit(limit)
    w = Window.orderBy(F.col("timestamp").desc(), F.col("id").desc())
    return top.select(F.row_number().over(w).alias("position"), *[c for c in top.columns])


def audit_totals(audit: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: all events, events on ``as_of``, and events with status error."""
    df = audit.select("id", "timestamp", "status").distinct()
    return df.agg(F.count(F.lit(1)).alias("total"),
                  F.count_if(F.to_date("timestamp") == F.lit(as_of)).alias("today"),
                  F.count_if(F.col("status") == "error").alias("errors"))


def audit_top_actors(audit: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` actors with the most events, ties by actor name."""
    counts = audit.select("id", "actor").distinct().groupBy("actor").count()
    top = counts.orderBy(F.col("count").desc(), F.col("actor").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("actor").asc())
    return top.select(F.row_number().over(w).alias("position"), "actor", "count")


def audit_by_action(audit: DataFrame) -> DataFrame:
    """Events per action, largest first, with their position."""
    counts = audit.select("id", "action").distinct().groupBy("action").count()
    w = Window.orderBy(F.col("count").desc(), F.col("action").asc())
    return counts.select("action", "count", F.row_number().over(w).alias("position"))


def audit_events(requests: DataFrame) -> DataFrame:
    """One audit event per distinct scoring call (request_id, received_at).

    The input is kept only as a 16-digit hash of its sorted items; API-key
    actors arrive already cut to 8 characters plus ``...``. Copies of a call
    are identical rows and give identical events, which ``distinct`` removes.
    """
    return requests.select(
        "request_id", F.col("received_at").alias("timestamp"), "actor",
        F.when(F.col("actor").startswith("pk_"), F.lit("api_key")).otherwise(F.lit("user"))
         .alias("actor_type"),
        F.concat(F.lit("predict_"), norm_key(F.col("disease"))).alias("action"),
        "patient_hn", input_hash(F.col("features")).alias("input_hash"),
        "ip_address").distinct()


def new_audit_rows(events: DataFrame, audit: DataFrame) -> DataFrame:
    """``events`` that ``audit`` lacks, as rows of its columns.

    An event's id is a positive hash of its call, so building the same events
    again gives the same ids and adds nothing. What an event does not say, such
    as the score, is NULL; its status is ``success``, as the call was received.
    """
    key = F.xxhash64("request_id", F.col("timestamp").cast("string")).bitwiseAND(F.lit(2**63 - 1))
    rows = events.withColumn("id", key).withColumn("status", F.lit("success"))
    missing = rows.join(audit.select("id"), "id", "left_anti")
    return missing.select(*[F.col(f.name).cast(f.dataType) if f.name in rows.columns
                            else F.lit(None).cast(f.dataType).alias(f.name) for f in audit.schema])
