"""Intermediate tables in the shared folder, and bounded blocks of small query tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import new_output_path, ship_package


#: Where the tables are that were stored on the way to the result of ``stored_alone``.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def _delete(spark: SparkSession, path: str) -> None:
    old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in this block when the query ends.

    Spark otherwise keeps them until the driver happens to collect its garbage.
    By then a chain of queries may have filled the disks.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation of what
    came before, and columns that are not read are not loaded.
    """
    spark = df.sparkSession
    path = new_output_path(spark, "llm")
    if (made := _on_the_way.get()) is not None:
        made.append(path)
    with brief_shuffles(spark):
        df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame]) -> DataFrame:
    """Store what ``make`` returns, then delete the tables that it stored on the way there."""
    made: list[str] = []
    outer = _on_the_way.set(made)
    try:
        df = make()
    finally:
        _on_the_way.reset(outer)
    out = stored(df)
    for path in made:
        _delete(df.sparkSession, path)
    return out


def split_rows(df: DataFrame, key: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` is in the one column of ``wanted``, with few others, and all other rows.

    No row is moved to tell them apart. NULL is a key like any other.

    A bitmap with about 16 bits for each wanted value goes to all executors,
    32 MB at most. Beyond 16 million values it lets more other rows pass.
    """
    bits = 1 << min(28, max(15, (16 * wanted.count()).bit_length()))

    def place(column: F.Column) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(bits))

    # stored, because both parts read it, and so that callers can join ``wanted`` to them
    maps = stored(wanted.select(place(wanted[0]).alias("_at")).groupBy(F.floor(F.col("_at") / 32_768).alias("_map")).agg(
        F.bitmap_construct_agg(F.col("_at") % 32_768).alias("_bits")))
    at = place(df[key]) % 32_768
    byte = F.conv(F.hex(F.substring(maps["_bits"], F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = df.join(F.broadcast(maps), F.floor(place(df[key]) / 32_768) == maps["_map"], "left")
    likely = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    columns = [df[c] for c in df.columns]
    return marked.where(likely).select(*columns), marked.where(~likely).select(*columns)


def likely_rows(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The first part of ``split_rows``."""
    return split_rows(df, key, wanted)[0]


class Rewritten:
    """A table that is stored anew in each round; the version before is deleted once the new one is whole."""

    def __init__(self) -> None:
        self._path: str | None = None

    def write(self, df: DataFrame) -> DataFrame:
        spark, before = df.sparkSession, self._path
        self._path = new_output_path(spark, "llm")
        with brief_shuffles(spark):
            df.write.option("compression", "zstd").parquet(self._path)
        if before:
            _delete(spark, before)
        return spark.read.schema(df.schema).parquet(self._path)


def prepare(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the executors."""
    ship_package(spark)


def in_blocks(df: DataFrame, rows_per_block: int, *columns: str) -> DataFrame:
    """Gather a query table into rows ``(block, rows)`` of about ``rows_per_block`` rows."""
    blocks = -(-max(1, df.count()) // rows_per_block)
    packed = F.struct(*[F.col(c) for c in columns])
    return (df.select(packed.alias("r"), F.pmod(F.xxhash64(*columns), F.lit(blocks)).alias("block"))
            .groupBy("block").agg(F.collect_list("r").alias("rows")))
