"""Cohort CSV files: read with explicit schemas, with or without a header row.

Files may start with a UTF-8 byte-order mark and end lines with CRLF; the
schema names the columns, so neither reaches a column name or a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_cohort_csv(spark: SparkSession, path: str, schema: StructType | str,
                    header: bool = True, names: Sequence[str] | None = None) -> DataFrame:
    """Read a cohort CSV into the columns of ``schema``.

    With a header, columns are matched by name: they may stand in any order,
    but all files of a folder must have the same one, and each column of the
    schema must be there. Without one they are read in the schema's order, and
    ``names`` may rename them.
    """
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if names is not None:
        st = StructType([f.__class__(n, f.dataType, f.nullable) for n, f in zip(names, st.fields)])
    reader = spark.read.option("header", header).option("encoding", "UTF-8").option("mode", "PERMISSIVE")
    if not header:
        return reader.schema(st).csv(path)
    found = [c.lstrip("\ufeff") for c in reader.csv(path).columns]
    if sorted(found) != sorted(st.names):
        raise ValueError(f"{path} has the columns {found}, not {st.names}")
    in_file = StructType([st[c] for c in found])
    return reader.schema(in_file).option("enforceSchema", False).csv(path).select(*st.names)


def non_null_cells(df: DataFrame, cols: Sequence[str]) -> F.Column:
    total = F.lit(0)
    for c in cols:
        total = total + F.when(F.col(c).isNotNull(), 1).otherwise(0)
    return total.cast("int")
