"""Profiles of cohorts: preview, summary statistics, quantiles, class and zero counts, histograms.

Statistics over many columns are computed in one aggregate pass; histogram
rows are unpivoted inside the map stage and combined before the shuffle, so
only (feature, group, bin) counts cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest key, with the table's row and column counts."""
    total = df.agg(F.count(F.lit(1)).alias("n_rows"))
    head = df.orderBy(key).limit(n)
    return head.crossJoin(F.broadcast(total)).withColumn("n_columns", F.lit(len(df.columns)))


def describe(df: DataFrame, cols: Sequence[str], places: int = 2) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per column."""
    stats = []
    for c in cols:
        x = F.col(c).cast("double")
        stats += [F.count(x).alias(f"{c}|count"), F.avg(x).alias(f"{c}|mean"),
                  F.stddev_samp(x).alias(f"{c}|std"), F.min(x).alias(f"{c}|min"),
                  F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{c}|q"), F.max(x).alias(f"{c}|max")]
    one = df.agg(*stats)
    rows = F.array(*[F.struct(
        F.lit(c).alias("feature"), F.col(f"`{c}|count`").alias("count"),
        F.bround(F.col(f"`{c}|mean`"), places).alias("mean"),
        F.bround(F.col(f"`{c}|std`"), places).alias("std"),
        F.bround(F.col(f"`{c}|min`"), places).alias("min"),
        F.bround(F.col(f"`{c}|q`")[0], places).alias("q25"),
        F.bround(F.col(f"`{c}|q`")[1], places).alias("q50"),
        F.bround(F.col(f"`{c}|q`")[2], places).alias("q75"),
        F.bround(F.col(f"`{c}|max`"), places).alias("max")) for c in cols])
    return one.select(F.inline(rows))


def quantiles_approx(df: DataFrame, cols: Sequence[str], qs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles over the non-NULL, non-zero values of each column, one pass."""
    aggs = []
    for c in cols:
        x = F.nullif(F.col(c).cast("double"), F.lit(0.0))
        aggs += [F.count(x).alias(f"{c}|n"),
                 F.percentile_approx(x, list(qs), accuracy).alias(f"{c}|v")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(q).alias("q"),
                              F.col(f"`{c}|n`").alias("n"), F.col(f"`{c}|v`")[i].alias("value"))
                     for c in cols for i, q in enumerate(qs)])
    return one.select(F.inline(rows)).where(F.col("n") > 0)


def class_balance(df: DataFrame, label: Column, name: str) -> DataFrame:
    counts = df.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_t"))
    return counts.crossJoin(F.broadcast(total)).select(
        F.lit(name).alias("cohort"), "label", "n", (F.col("n") / F.col("_t")).alias("share"))


def zero_profile(df: DataFrame, cols: Sequence[tuple[str, str]], source: str) -> DataFrame:
    """Rows, exact zeros and NULLs per column; ``cols`` pairs (reported name, column)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for name, c in cols:
        aggs += [F.count_if(F.col(c) == 0).alias(f"{name}|z"),
                 F.count_if(F.col(c).isNull()).alias(f"{name}|u")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(f"`{name}|z`").alias("zeros"),
                              F.col(f"`{name}|u`").alias("nulls")) for name, _ in cols])
    return one.select(F.lit(source).alias("source"), "_n", F.inline(rows)).select(
        "source", "feature", F.col("_n").alias("n"), "zeros", "nulls",
        (F.lit(100.0) * F.col("zeros") / F.col("_n")).alias("pct_zero"))


def _bin_of(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """Index of the equal-width bin holding x: bins are left-closed, the last one closed."""
    i = F.floor((x - lo) / width).cast("int")
    i = F.when(x < lo + i * width, i - 1).when(x >= lo + (i + 1) * width, i + 1).otherwise(i)
    return F.least(F.greatest(i, F.lit(0)), F.lit(bins - 1))


def histograms(df: DataFrame, cols: Sequence[str], group: Sequence[str], bins: int) -> DataFrame:
    """Equal-width histograms of each column per group, over each group's own range.

    A group whose values are all equal spans value - 0.5 to value + 0.5;
    NULLs are left out and a column with no value in a group gives no rows.
    Every bin is reported, empty ones with count 0. Returns
    (feature, *group, bin, left, right, count, n, width), n the column's
    non-NULL count in the group.
    """
    ranges = df.groupBy(*group).agg(
        *[F.count(F.col(c)).alias(f"{c}|n") for c in cols],
        *[F.min(F.col(c).cast("double")).alias(f"{c}|lo") for c in cols],
        *[F.max(F.col(c).cast("double")).alias(f"{c}|hi") for c in cols])
    parts = []
    for c in cols:
        lo, hi = F.col(f"`{c}|lo`"), F.col(f"`{c}|hi`")
        same = lo == hi
        parts.append(F.struct(F.lit(c).alias("feature"), F.col(f"`{c}|n`").alias("_n"),
                              F.when(same, lo - 0.5).otherwise(lo).alias("lo"),
                              F.when(same, hi + 0.5).otherwise(hi).alias("hi")))
    spans = ranges.select(*group, F.inline(F.array(*parts))).where(F.col("_n") > 0) \
        .withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    values = df.select(*group, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols]))) \
        .where(F.col("x").isNotNull())
    located = values.join(F.broadcast(spans), [*group, "feature"])
    counts = located.groupBy("feature", *group,
                             _bin_of(F.col("x"), F.col("lo"), F.col("width"), bins).alias("bin")) \
        .agg(F.count(F.lit(1)).alias("count"))
    grid = spans.select("feature", *group, "_n", "lo", "width",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = grid.join(counts, ["feature", *group, "bin"], "left")
    return full.select(
        "feature", *group, "bin", (F.col("lo") + F.col("bin") * F.col("width")).alias("left"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("right"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), F.col("_n").alias("n"),
        "width")
