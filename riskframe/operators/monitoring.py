"""Input drift between a reference sample and a current sample, per feature.

The two-sample Kolmogorov-Smirnov statistic is computed exactly: values are
counted per (feature, value, side), those counts are accumulated in value
order with the skew-safe running sum, and the largest gap between the two
empirical distribution functions is taken. Only counts per distinct value
cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ordering import running_totals
from riskframe.session import cut_lineage

KS_TERMS = 150


def kolmogorov_p(lam: Column) -> Column:
    """Asymptotic p-value 2 * sum_k (-1)^(k-1) exp(-2 k^2 L^2), clipped to [0, 1], 1 at small L."""
    terms = F.sequence(F.lit(1), F.lit(KS_TERMS))
    total = F.aggregate(terms, F.lit(0.0), lambda acc, k: acc + F.when(
        k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.exp(-2.0 * k * k * lam * lam))
    p = F.least(F.greatest(2 * total, F.lit(0.0)), F.lit(1.0))
    return F.when(lam < 0.05, F.lit(1.0)).otherwise(p)


def normal_sf2(z: Column) -> Column:
    """Two-sided normal tail 2 * (1 - Phi(|z|)) = erfc(|z| / sqrt 2), Chebyshev approximation."""
    x = F.abs(z) / F.sqrt(F.lit(2.0))
    t = 1.0 / (1.0 + 0.5 * x)
    poly = (-x * x - 1.26551223 + t * (1.00002368 + t * (0.37409196 + t * (0.09678418 + t * (
        -0.18628806 + t * (0.27886807 + t * (-1.13520398 + t * (1.48851587 + t * (
            -0.82215223 + t * 0.17087277)))))))))
    return F.least(t * F.exp(poly), F.lit(1.0))


def long_values(df: DataFrame, cols: Sequence[tuple[str, str]], side: str) -> DataFrame:
    """(feature, value, side) for every non-NULL value; ``cols`` pairs (feature, column)."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(c).cast("double").alias("value"))
        for name, c in cols]))).where(F.col("value").isNotNull()).withColumn("side", F.lit(side))


def ks_from_counts(counts: DataFrame, by: Sequence[str] = (), alpha: float = 0.05) -> DataFrame:
    """KS test per (``by``, feature) from counts (``by``, feature, value, nr, nc) of each side."""
    keys = [*by, "feature"]
    counts = cut_lineage(counts)
    cum = running_totals(counts, keys, [("value", "asc")], {"cr": F.col("nr"), "cc": F.col("nc")})
    totals = counts.groupBy(*keys).agg(F.sum("nr").alias("n_ref"), F.sum("nc").alias("n_cur"))
    gaps = cum.join(totals, keys).select(
        *keys, "n_ref", "n_cur",
        F.abs(F.col("cr") / F.col("n_ref") - F.col("cc") / F.col("n_cur")).alias("gap"))
    stat = gaps.groupBy(*keys, "n_ref", "n_cur").agg(F.max("gap").alias("statistic"))
    n, m = F.col("n_ref"), F.col("n_cur")
    lam = F.col("statistic") * F.sqrt(n * m / (n + m))
    p = kolmogorov_p(lam)
    return stat.where((n > 0) & (m > 0)).select(
        *keys, F.col("n_ref").cast("bigint").alias("n_ref"), F.col("n_cur").cast("bigint").alias("n_cur"),
        "statistic", p.alias("p_value"), (p < alpha).alias("drift"))


def ks_drift(reference: DataFrame, current: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per feature: sample sizes, KS statistic D, asymptotic p-value and drift = p < alpha.

    Both inputs are long tables of (feature, value).
    """
    both = reference.select("feature", "value", F.lit(1).alias("r"), F.lit(0).alias("c")) \
        .unionByName(current.select("feature", "value", F.lit(0).alias("r"), F.lit(1).alias("c")))
    counts = both.groupBy("feature", "value").agg(F.sum("r").alias("nr"), F.sum("c").alias("nc"))
    return ks_from_counts(counts, (), alpha)


def proportion_drift(reference: DataFrame, current: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Two-sided two-proportion z-test with pooled variance, per 0/1 feature."""
    r = reference.groupBy("feature").agg(F.count(F.lit(1)).alias("n1"), F.sum("value").alias("x1"))
    c = current.groupBy("feature").agg(F.count(F.lit(1)).alias("n2"), F.sum("value").alias("x2"))
    j = r.join(c, "feature")
    p1, p2 = F.col("x1") / F.col("n1"), F.col("x2") / F.col("n2")
    pool = (F.col("x1") + F.col("x2")) / (F.col("n1") + F.col("n2"))
    se = F.sqrt(pool * (1 - pool) * (1 / F.col("n1") + 1 / F.col("n2")))
    z = F.when(se > 0, (p1 - p2) / se).otherwise(F.lit(0.0))
    p = normal_sf2(z)
    return j.select("feature", F.abs(z).alias("statistic"), p.alias("p_value"),
                    (p < alpha).alias("drift"))


def drift_report(reference: DataFrame, current: DataFrame, n_features: int,
                 alpha: float = 0.05, share_cut: float = 0.5) -> DataFrame:
    """One verdict per feature (KS, or a proportion test for 0/1 features) and the drifted share."""
    kinds = reference.groupBy("feature").agg(F.count_distinct("value").alias("_d"))
    binary = kinds.where(F.col("_d") <= 2).select("feature")
    cont = kinds.where(F.col("_d") > 2).select("feature")
    ks = ks_drift(reference.join(cont, "feature", "left_semi"),
                  current.join(cont, "feature", "left_semi"), alpha) \
        .select("feature", F.lit("ks").alias("test"), "statistic", "p_value", "drift")
    z = proportion_drift(reference.join(binary, "feature", "left_semi"),
                         current.join(binary, "feature", "left_semi"), alpha) \
        .select("feature", F.lit("z").alias("test"), "statistic", "p_value", "drift")
    rows = ks.unionByName(z)
    share = rows.agg((F.count_if("drift") / F.lit(float(n_features))).alias("drifted_share"))
    return rows.crossJoin(F.broadcast(share)).withColumn(
        "dataset_drift", F.col("drifted_share") >= share_cut)
