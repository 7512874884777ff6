"""Connected components of a distributed edge list, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import brief_shuffles, stored


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node ``a`` has one edge and no node is both end and centre."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("n"), F.lit(0).alias("centre"))
    centres = edges.select(F.col("b").alias("node"), F.lit(0).alias("n"), F.lit(1).alias("centre"))
    roles = ends.union(centres).groupBy("node").agg(F.sum("n").alias("n"), F.max("centre").alias("centre"))
    with brief_shuffles(edges.sparkSession):
        return roles.where((F.col("n") > 1) | ((F.col("n") == 1) & (F.col("centre") == 1))).isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a long, b long)``.

    A component is named by its smallest node. Each pass first ties every
    node's larger neighbours to its smallest one, then its smaller ones; the
    number of passes grows with the logarithm of the node count. Edges are
    stored after each pass. Nodes with many edges only take part in ``min``
    aggregates and joins, never in a gathered list.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct())
    while not _is_star_forest(edges):
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = stored(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.where("a <> b").union(smallest).distinct())
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
