"""Calibration of scores to observed outcomes: Platt's sigmoid and isotonic (monotone) fits.

Both first collapse rows to one per (group, distinct score, label), so the
fits read a table whose size is the number of distinct scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import cut_lineage


#: Sums of the same loss may differ by this share of it, by the order in which rows are added.
LOSS_NOISE = 1e-11


def platt_targets(n_pos: int, n_neg: int) -> tuple[float, float]:
    """Smoothed targets for positives and negatives (Platt, 1999)."""
    return (n_pos + 1.0) / (n_pos + 2.0), 1.0 / (n_neg + 2.0)


def calibrate_platt(df: DataFrame, by: Sequence[str], label: str = "label",
                    score: str = "score", max_iter: int = 100, tol: float = 1e-10) -> DataFrame:
    """Fit q = 1 / (1 + exp(a*s + b)) per group by Newton's method on the smoothed log-loss.

    Each Newton step is one distributed aggregate of gradient, Hessian and
    loss per group; only the two parameters per group reach the driver.
    Groups lacking a class give no row.
    """
    spark = df.sparkSession
    counts = (df.groupBy(*by, F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("npos"), F.count_if(F.col(label) == 0).alias("nneg")))
    counts = cut_lineage(counts)
    totals = counts.groupBy(*by).agg(F.sum("npos").alias("n_pos"), F.sum("nneg").alias("n_neg")) \
                   .where((F.col("n_pos") > 0) & (F.col("n_neg") > 0)).collect()
    state = {}
    for r in totals:
        key = tuple(r[c] for c in by)
        n_pos, n_neg = int(r["n_pos"]), int(r["n_neg"])
        t1, t0 = platt_targets(n_pos, n_neg)
        state[key] = dict(a=0.0, b=math.log((n_neg + 1.0) / (n_pos + 1.0)), t1=t1, t0=t0,
                          n_pos=n_pos, n_neg=n_neg, done=False, loss=math.inf)
    key_schema = ", ".join(f"{c} {dict(counts.dtypes)[c]}" for c in by)
    for _ in range(max_iter):
        active = [k for k, v in state.items() if not v["done"]]
        if not active:
            break
        params = spark.createDataFrame(
            [(*k, state[k]["a"], state[k]["b"], state[k]["t1"], state[k]["t0"]) for k in active],
            f"{key_schema + ', ' if by else ''}a double, b double, t1 double, t0 double")
        j = counts.join(F.broadcast(params), list(by)) if by else counts.crossJoin(params)
        f = F.col("a") * F.col("s") + F.col("b")
        q = 1.0 / (1.0 + F.exp(f))
        # per distinct score: weight npos with target t1 and nneg with target t0
        w, tw = F.col("npos") + F.col("nneg"), F.col("npos") * F.col("t1") + F.col("nneg") * F.col("t0")
        logq = -F.log1p(F.exp(f))
        log1q = f - F.log1p(F.exp(f))
        stable_logq = F.when(f > 30, -f).otherwise(logq)
        stable_log1q = F.when(f > 30, F.lit(0.0)).otherwise(log1q)
        loss = -(tw * stable_logq + (w - tw) * stable_log1q)
        g = tw - w * q
        h = w * q * (1 - q)
        stats = j.groupBy(*by).agg(
            F.sum(g * F.col("s")).alias("ga"), F.sum(g).alias("gb"),
            F.sum(h * F.col("s") * F.col("s")).alias("haa"), F.sum(h * F.col("s")).alias("hab"),
            F.sum(h).alias("hbb"), F.sum(loss).alias("loss")).collect()
        for r in stats:
            k = tuple(r[c] for c in by)
            st = state[k]
            if r["loss"] > st["loss"] + LOSS_NOISE * (1 + abs(st["loss"])) and "prev" in st:
                # the last step overshot: go back half way
                pa, pb = st["prev"]
                st["a"], st["b"] = (st["a"] + pa) / 2, (st["b"] + pb) / 2
                continue
            st["loss"] = r["loss"]
            det = r["haa"] * r["hbb"] - r["hab"] ** 2
            if det <= 0:
                st["done"] = True
                continue
            da = (r["hbb"] * r["ga"] - r["hab"] * r["gb"]) / det
            db = (r["haa"] * r["gb"] - r["hab"] * r["ga"]) / det
            st["prev"] = (st["a"], st["b"])
            st["a"], st["b"] = st["a"] - da, st["b"] - db
            if abs(da) + abs(db) < tol * (1 + abs(st["a"]) + abs(st["b"])):
                st["done"] = True
    if not all(v["done"] for v in state.values()):
        raise RuntimeError(f"sigmoid calibration did not settle within {max_iter} steps")
    rows = [(*k, v["a"], v["b"], v["n_pos"], v["n_neg"]) for k, v in state.items()]
    return spark.createDataFrame(
        rows, f"{key_schema + ', ' if by else ''}a double, b double, n_pos bigint, n_neg bigint")


def apply_platt(score, a, b):
    """The calibrated probability of a score Column under fitted (a, b)."""
    return 1.0 / (1.0 + F.exp(F.lit(a) * score + F.lit(b)))


def calibrate_isotonic(df: DataFrame, by: Sequence[str], label: str = "label",
                       score: str = "score") -> DataFrame:
    """Non-decreasing least-squares fit of labels on scores, as a score-to-probability table.

    Rows are first reduced to (group, distinct score, count, positive rate);
    MLlib's isotonic regression, weighted by the counts, then fits each group
    (pooling adjacent violators within partitions in parallel), which is the
    same least-squares problem over all rows.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import IsotonicRegression

    reduced = df.groupBy(*by, F.col(score).alias("score")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("rate"))
    reduced = cut_lineage(reduced)
    groups = [tuple(r) for r in reduced.select(*by).distinct().collect()] if by else [()]
    parts = []
    for g in groups:
        cond = F.lit(True)
        for c, v in zip(by, g):
            cond = cond & (F.col(c) == F.lit(v))
        rows = VectorAssembler(inputCols=["score"], outputCol="_x").transform(reduced.where(cond))
        fit = IsotonicRegression(featuresCol="_x", labelCol="rate", weightCol="n",
                                 predictionCol="_fit", isotonic=True).fit(
            rows.withColumn("n", F.col("n").cast("double")))
        parts.append(fit.transform(rows).select(
            *by, "score", "n", F.least(F.greatest("_fit", F.lit(0.0)), F.lit(1.0))
            .alias("calibrated")))
    if not parts:
        return reduced.select(*by, "score", "n", F.lit(None).cast("double").alias("calibrated"))
    out = parts[0]
    for p_ in parts[1:]:
        out = out.unionByName(p_)
    return out
