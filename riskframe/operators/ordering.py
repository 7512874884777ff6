"""Ordering primitives that stay balanced when one key holds a large share of rows.

A window partitioned only by a key sends all of that key's rows to one task.
The helpers here avoid that:

- ``latest_per_key`` keeps the greatest row per key with a struct ``max``,
  which Spark aggregates partially on the map side, so a hot key costs no
  more than any other.
- ``running_totals`` and ``row_number_within`` cut the (key, order) space
  into slices at boundaries sampled once from the data, so a hot key spans
  several slices. Each slice is numbered by its own task, and a small table
  of per-slice totals supplies the offsets. A row's slice is a pure function
  of its values, so recomputing a lost task gives the same answer.

Orders are lists of ``(column, direction)`` with direction ``asc`` (NULLs
first) or ``desc`` (NULLs last), as Spark sorts by default. Order columns
must be numeric, date or timestamp columns; keys may be of any orderable type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.session import default_parallelism

Order = Sequence[tuple[str, str]]
SAMPLE_PER_SLICE = 50
SAMPLE_SEED = 42
ROWS_PER_SLICE = 100_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str], prefix: str = "") -> DataFrame:
    """One row per key: the ``values`` of the row that is greatest by ``order``.

    ``order`` columns compare left to right, greatest wins; give a unique
    tie-breaker last (for example ``created_at`` then ``id``).
    """
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"v_{c}") for c in values])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_top"))
    out = [F.col(k) for k in keys]
    out += [F.col(f"_top.o{i}").alias(prefix + c) for i, c in enumerate(order) if c not in values]
    out += [F.col(f"_top.v_{c}").alias(prefix + c) for c in values]
    return agg.select(*out)


def _sortable(df: DataFrame, name: str, direction: str) -> list[Column]:
    """Fields that sort ascending exactly as ``name`` sorts in ``direction``."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType) or isinstance(dtype, T.TimestampType):
        v = F.unix_micros(c.cast("timestamp")) if isinstance(dtype, T.TimestampNTZType) \
            else F.unix_micros(c)
    elif isinstance(dtype, T.DateType):
        v = F.unix_date(c).cast("bigint")
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        v = c.cast("bigint")
    else:
        v = c.cast("double")
    if direction == "desc":
        return [c.isNull(), -v]
    return [c.isNotNull(), v]


def _slice_key(df: DataFrame, keys: Sequence[str], order: Order) -> Column:
    fields = [F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]
    for j, (name, direction) in enumerate(order):
        flag, value = _sortable(df, name, direction)
        fields += [flag.alias(f"n{j}"), value.alias(f"v{j}")]
    return F.struct(*fields)


def _boundaries(df: DataFrame, key: Column, slices: int) -> list:
    """Cut points of the (key, order) space from a seeded sample.

    The number of slices grows with the data (about ROWS_PER_SLICE rows
    each, at most ``slices``), so small inputs need no sample at all.
    """
    n = df.count()
    slices = min(slices, -(-n // ROWS_PER_SLICE))
    if n == 0 or slices <= 1:
        return []
    fraction = min(1.0, SAMPLE_PER_SLICE * slices / n)
    sample = [r[0] for r in df.select(key.alias("_s")).sample(False, fraction, SAMPLE_SEED)
              .orderBy("_s").collect()]
    if not sample:
        return []
    step = len(sample) / slices
    cuts = []
    for i in range(1, slices):
        b = sample[min(len(sample) - 1, int(i * step))]
        if not cuts or b != cuts[-1]:
            cuts.append(b)
    return cuts


def _slice_expr(key: Column, key_type: T.StructType, cuts: list) -> Column:
    """The number of ``cuts`` below ``key``, found by halving: a few comparisons however many cuts there are."""
    if not cuts:
        return F.lit(0)
    lits = []
    for cut in cuts:
        lits.append(F.struct(*[F.lit(cut[i]).cast(f.dataType).alias(f.name)
                               for i, f in enumerate(key_type.fields)]))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda below, step: F.when(
        F.try_element_at(F.array(*lits), below + step) < key, below + step).otherwise(below))


def running_totals(df: DataFrame, keys: Sequence[str], order: Order,
                   sums: dict[str, Column], slices: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``sums`` within each key, in ``order``.

    ``order`` must be a total order within a key (end with a unique column)
    for the result to be deterministic.
    """
    n_slices = slices or default_parallelism(df.sparkSession)
    key = _slice_key(df, keys, order)
    keyed = df.withColumn("_sk", key)
    key_type = keyed.schema["_sk"].dataType
    cuts = _boundaries(keyed, F.col("_sk"), n_slices)
    sliced = keyed.withColumn("_slice", _slice_expr(F.col("_sk"), key_type, cuts)).drop("_sk")
    for name, col in sums.items():
        sliced = sliced.withColumn(f"_x_{name}", col)
    spark_order = [F.col(c).asc() if d == "asc" else F.col(c).desc() for c, d in order]
    within = Window.partitionBy("_slice", *keys).orderBy(*spark_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = sliced.select("*", *[F.sum(f"_x_{s}").over(within).alias(f"_l_{s}") for s in sums])
    totals = sliced.groupBy("_slice", *keys).agg(
        *[F.sum(f"_x_{s}").alias(f"_t_{s}") for s in sums])
    before = (Window.partitionBy(*keys).orderBy("_slice") if keys else Window.orderBy("_slice")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_slice").alias("_os"), *[F.col(k).alias(f"_ok_{k}") for k in keys],
        *[F.coalesce(F.sum(f"_t_{s}").over(before), F.lit(0)).alias(f"_o_{s}") for s in sums])
    cond = [local["_slice"] == offsets["_os"]]
    cond += [local[k].eqNullSafe(offsets[f"_ok_{k}"]) for k in keys]
    joined = local.join(offsets, cond)
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_l_{s}") + F.col(f"_o_{s}")).alias(s) for s in sums])


def row_number_within(df: DataFrame, keys: Sequence[str], order: Order,
                      out: str = "rn", slices: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... (bigint) within each key in ``order`` (a total order), skew-safe."""
    return running_totals(df, keys, order, {out: F.lit(1)}, slices)
