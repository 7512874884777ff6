"""Seeded, partition-independent sampling: stratified splits, stratified folds and SMOTE.

Every random choice derives from a hash of a seed and the row key, so the
result does not depend on partitioning, row order or retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.nearest import nearest_neighbours
from riskframe.operators.ordering import row_number_within

SEED = 42


def seeded_hash(key: Column, seed: int = SEED, salt: str = "") -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), key)


def seeded_uniform(key: Column, seed: int = SEED, salt: str = "u") -> Column:
    """A value in [0, 1) from a hash of seed, salt and key."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), key)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def test_quotas(counts: dict[int, int], fraction: float = 0.2) -> dict[int, int]:
    """Test rows per class: ceil(fraction * n) shared by largest remainder, ties to the lower class."""
    n = sum(counts.values())
    total = math.ceil(fraction * n - 1e-9)
    base = {c: (total * k) // n for c, k in counts.items()}
    rem = sorted(counts, key=lambda c: (-((total * counts[c]) % n), c))
    left = total - sum(base.values())
    for c in rem[:left]:
        base[c] += 1
    return base


def _ranked(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    hashed = df.withColumn("_h", seeded_hash(F.col(key), seed, "split"))
    return row_number_within(hashed, [label], [("_h", "asc"), (key, "asc")], out="_rank")


def stratified_split(df: DataFrame, key: str, label: str, fraction: float = 0.2,
                     seed: int = SEED) -> DataFrame:
    """Add ``split`` (train or test); the test side keeps class shares exactly."""
    counts = {int(r[label]): int(r["count"]) for r in df.groupBy(label).count().collect()}
    quotas = test_quotas(counts, fraction) if counts else {}
    q = F.create_map(*[x for c, k in quotas.items() for x in (F.lit(c), F.lit(k))]) \
        if quotas else F.create_map().cast("map<int,int>")
    ranked = _ranked(df, key, label, seed)
    is_test = F.col("_rank") <= F.coalesce(F.try_element_at(q, F.col(label).cast("int")), F.lit(0))
    return ranked.withColumn("split", F.when(is_test, "test").otherwise("train")) \
                 .drop("_h", "_rank")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5,
                     seed: int = SEED) -> DataFrame:
    """Add ``fold`` 1..k: each class is dealt round-robin over the folds in hash order,
    continuing where the previous class stopped, so fold sizes differ by at most one."""
    counts = {int(r[label]): int(r["count"]) for r in df.groupBy(label).count().collect()}
    offsets, acc = {}, 0
    for c in sorted(counts):
        offsets[c] = acc
        acc += counts[c]
    off = F.create_map(*[x for c, o in offsets.items() for x in (F.lit(c), F.lit(o))]) \
        if offsets else F.create_map().cast("map<int,int>")
    ranked = _ranked(df, key, label, seed)
    fold = F.pmod(F.col("_rank") - 1 + F.coalesce(F.try_element_at(off, F.col(label).cast("int")),
                                                  F.lit(0)), F.lit(k)) + 1
    return ranked.withColumn("fold", fold.cast("int")).drop("_h", "_rank")


def smote_counts(df: DataFrame, label: str) -> tuple[int, int, int, int]:
    """(minority label, majority label, minority size, majority size)."""
    counts = {int(r[label]): int(r["count"]) for r in df.groupBy(label).count().collect()}
    if len(counts) < 2:
        (c, n), = counts.items()
        return c, c, n, n
    (lo, m), (hi, big) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    return lo, hi, m, big


def smote(df: DataFrame, key: str, features: Sequence[str], label: str, k: int = 5,
          seed: int = SEED) -> DataFrame:
    """Add synthetic minority rows until both classes have the majority's size.

    Minority rows are numbered in seeded hash order and dealt round-robin as
    sources; each synthetic row lies at a seeded point u in [0, 1] on the
    segment from its source x to one of x's ``k`` nearest minority
    neighbours y: x + u * (y - x). New keys continue above the maximum key.
    """
    lo, _, m, big = smote_counts(df, label)
    need = big - m
    base = df.select(F.col(key).cast("bigint").alias(key),
                     F.lit(False).alias("synthetic"), F.lit(None).cast("bigint").alias("source_id"),
                     F.lit(None).cast("bigint").alias("neighbour_id"),
                     *[F.col(c).cast("double").alias(c) for c in features],
                     F.col(label).cast("int").alias(label))
    if need <= 0 or m == 0:
        return base
    minority = base.where(F.col(label) == lo)
    nb = nearest_neighbours(minority, key, features, k)
    nbs = nb.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("nb_rank", "nb_key")))
                              .alias("_nbs"))
    ordered = row_number_within(minority.withColumn("_h", seeded_hash(F.col(key), seed, "smote")),
                                [], [("_h", "asc"), (key, "asc")], out="_i")
    i0 = F.col("_i") - 1
    copies = F.when(i0 < need, F.floor((F.lit(need - 1) - i0) / m) + 1).otherwise(0)
    gen = ordered.where(copies > 0).select(
        key, *features, F.explode(F.sequence(F.lit(0), (copies - 1).cast("int"))).alias("_c"), i0.alias("_i0"))
    gen = gen.withColumn("_j", (F.col("_i0") + F.col("_c") * m).cast("bigint"))
    gen = gen.join(nbs, key, "left")
    pick = F.pmod(seeded_hash(F.col("_j"), seed, "nb"), F.greatest(F.size("_nbs"), F.lit(1))) + 1
    gen = gen.withColumn("_y", F.coalesce(F.element_at("_nbs", pick.cast("int"))["nb_key"],
                                          F.col(key)))
    ys = minority.select(F.col(key).alias("_y"), *[F.col(c).alias(f"_y_{c}") for c in features])
    gen = gen.join(ys, "_y").withColumn("_u", seeded_uniform(F.col("_j"), seed, "gap"))
    max_key = df.agg(F.max(key).alias("_mk"))
    synth = gen.crossJoin(F.broadcast(max_key)).select(
        (F.col("_mk") + 1 + F.col("_j")).cast("bigint").alias(key), F.lit(True).alias("synthetic"),
        F.col(key).alias("source_id"), F.col("_y").alias("neighbour_id"),
        *[(F.col(c) + F.col("_u") * (F.col(f"_y_{c}") - F.col(c))).alias(c) for c in features],
        F.lit(lo).cast("int").alias(label))
    return base.unionByName(synth)
