"""Record tables written under older layouts, read into the current schema.

Columns an older layout lacks are added as typed NULLs; columns present are
cast to their current types; extra columns are kept at the end. A folder may
mix files of several layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.schemas import schema


def conform(df: DataFrame, table: str) -> DataFrame:
    target = schema(table)
    have = set(df.columns)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in have
            else F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields]
    extra = [F.col(c) for c in df.columns if c not in {f.name for f in target.fields}]
    return df.select(*cols, *extra)


def read_records(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a record table at ``path`` (any layout) into the current schema of ``table``."""
    return conform(spark.read.option("mergeSchema", True).parquet(path), table)
