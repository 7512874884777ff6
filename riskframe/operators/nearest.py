"""Exact nearest neighbours of every point, by boxes of a divided space.

Space is halved again and again across the widest feature, on a bounded sample,
until a box holds few points. A point's neighbours in its own box bound how far its
real ones can be; it then visits only the boxes that this distance reaches. Any
division gives the same neighbours, so the sample affects speed alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import cut_lineage, ship_package

POINTS_PER_BOX = 2_000
#: Points that the division is made from, at most about.
SAMPLE_POINTS = 200_000
_QUERIES_PER_STEP = 256


@dataclass(frozen=True)
class Boxes:
    """A binary division of space. A child below zero is box number ``~child``."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    count: int

    @classmethod
    def divide(cls, points: np.ndarray, per_box: int) -> Boxes:
        """Halve ``points`` until no box has ``2 * per_box`` of them; each has ``per_box`` or more, if there are so many."""
        feature, threshold, children, count = [], [], [], 0
        todo = [(points, None)]
        while todo:
            inside, parent = todo.pop()
            cut = None
            if len(inside) >= 2 * per_box:
                for f in np.argsort(-np.ptp(inside, 0), kind="stable"):
                    column = np.sort(inside[:, f])
                    # the last place at or before the middle, or else the first after it, where the value changes
                    steps = np.flatnonzero(column[1:] > column[:-1]) + 1
                    steps = steps[(steps >= per_box) & (steps <= len(column) - per_box)]
                    if len(steps):
                        cut = f, column[steps[np.argmin(np.abs(steps - len(column) // 2))] - 1]
                        break
            if parent is not None:
                children[parent[0]][parent[1]] = ~count if cut is None else len(feature)
            if cut is None:
                count += 1
                continue
            feature.append(cut[0])
            threshold.append(cut[1])
            children.append([0, 0])
            left = inside[:, cut[0]] <= cut[1]
            todo += [(inside[left], (len(feature) - 1, 0)), (inside[~left], (len(feature) - 1, 1))]
        return cls(np.array(feature, np.int64), np.array(threshold, float), np.array(children, np.int64).reshape(-1, 2), count)

    def reached(self, x: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of row and box so that the box comes within ``radius`` of the row's point."""
        rows, node = np.arange(len(x)), np.zeros(len(x), np.int64) if len(self.feature) else np.full(len(x), -1)
        apart = np.zeros_like(x)
        reach = radius ** 2 * (1 + 1e-9)
        found = []
        while len(rows):
            done = node < 0
            found.append((rows[done], ~node[done]))
            rows, node, apart = rows[~done], node[~done], apart[~done]
            f = self.feature[node]
            gap = x[rows, f] - self.threshold[node]
            right = (gap > 0).astype(np.int64)
            far = apart.copy()
            far[np.arange(len(rows)), f] = np.maximum(far[np.arange(len(rows)), f], gap ** 2)
            near_enough = far.sum(1) <= reach[rows]
            node = np.concatenate([self.children[node, right], self.children[node, 1 - right][near_enough]])
            rows, apart = np.concatenate([rows, rows[near_enough]]), np.concatenate([apart, far[near_enough]])
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (rows, node)

    def of(self, x: np.ndarray) -> np.ndarray:
        """The box that holds each point."""
        node = np.zeros(len(x), np.int64) if len(self.feature) else np.full(len(x), -1)
        while (open_ := np.flatnonzero(node >= 0)).size:
            at = node[open_]
            node[open_] = self.children[at, (x[open_, self.feature[at]] > self.threshold[at]).astype(np.int64)]
        return ~node


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def _closest(queries: pd.DataFrame, points: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest of ``points``, without itself; equal distances go by key."""
    points = points.sort_values("_key")
    keys, at = points["_key"].to_numpy(), _matrix(points["_x"])
    out = []
    for start in range(0, len(queries), _QUERIES_PER_STEP):
        part = queries.iloc[start:start + _QUERIES_PER_STEP]
        x, squares = _matrix(part["_x"]), np.zeros((len(part), len(points)))
        for f in range(at.shape[1]):  # in order, so that equal distances are equal numbers in every box
            squares += (x[:, f, None] - at[:, f]) ** 2
        squares[part["_key"].to_numpy()[:, None] == keys] = np.inf
        order = np.argsort(squares, axis=1, kind="stable")[:, :k]
        best = np.take_along_axis(squares, order, 1)
        rows, nth = np.nonzero(np.isfinite(best))
        out.append(pd.DataFrame({"_key": part["_key"].to_numpy()[rows], "nb_key": keys[order[rows, nth]], "dist": np.sqrt(best[rows, nth])}))
    return pd.concat(out)


def nearest_neighbours(points: DataFrame, key: str, features: Sequence[str], k: int = 5,
                       per_box: int = POINTS_PER_BOX) -> DataFrame:
    """Exact ``k`` nearest other points of every point (Euclidean, ties by smaller key).

    Exact copies are handled first: a point with at least ``k`` copies takes the
    smallest keys of its own copies (distance 0). The others search points that
    carry at most ``k + 1`` keys per distinct vector, which is all any point can
    need from one vector, so a heavily repeated vector never meets everything
    near it. Returns (key, nb_key, dist, nb_rank).
    """
    feats = list(features)
    ship_package(points.sparkSession)
    pts = points.select(F.col(key).alias("_key"), F.array(*[F.col(c).cast("double") for c in feats]).alias("_x"))
    # a top-k window, which Spark limits per task before the shuffle, so that a repeated vector sends few rows
    copies = Window.partitionBy("_x")
    heads = cut_lineage(pts.withColumn("_nth", F.row_number().over(copies.orderBy("_key"))).where(F.col("_nth") <= k + 1)
                        .withColumn("_copies", F.count("*").over(copies)))
    firsts = heads.where(F.col("_copies") > k).groupBy("_x").agg(F.sort_array(F.collect_list("_key")).alias("_ids"))
    rich = pts.join(firsts, "_x").select("_key", F.posexplode(F.slice(F.filter("_ids", lambda i: i != F.col("_key")), 1, k)).alias("_p", "nb_key")) \
        .select("_key", "nb_key", F.lit(0.0).alias("dist"), (F.col("_p") + 1).alias("nb_rank"))

    n = max(1, heads.count())
    share = min(1.0, SAMPLE_POINTS / n)
    in_sample = F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = heads.where(in_sample).select("_x").toPandas()["_x"]
    boxes = Boxes.divide(_matrix(sample) if len(sample) else np.zeros((0, len(feats))), max(k + 1, round(per_box * share)))

    @F.pandas_udf("int")
    def box_of(x: pd.Series) -> pd.Series:
        return pd.Series(boxes.of(_matrix(x)))

    @F.pandas_udf("array<int>")
    def other_boxes(x: pd.Series, radius: pd.Series, own: pd.Series) -> pd.Series:
        rows, found = boxes.reached(_matrix(x), radius.to_numpy())
        other = found != own.to_numpy()[rows]
        rows, found = rows[other], found[other]
        order = np.argsort(rows, kind="stable")
        return pd.Series(np.split(found[order], np.searchsorted(rows[order], np.arange(1, len(x)))))

    def search(queries: pd.DataFrame, inside: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame({"_key": [], "nb_key": [], "dist": []})
        return _closest(queries, inside, k) if len(queries) and len(inside) else found.astype({"_key": "int64", "nb_key": "int64"})

    placed = cut_lineage(heads.withColumn("_box", box_of("_x")))
    schema = "_key long, nb_key long, dist double"
    near = cut_lineage(placed.groupBy("_box").applyInPandas(lambda rows: search(rows[rows["_copies"] <= k], rows), schema))
    found = near
    if boxes.count > 1:
        radius = near.groupBy("_key").agg(F.when(F.count("*") == k, F.max("dist")).otherwise(F.lit(float("inf"))).alias("_r"))
        visits = placed.where(F.col("_copies") <= k).join(radius, "_key", "left").select(
            F.col("_key").alias("_of"), F.col("_x").alias("_at"), F.explode(other_boxes("_x", F.coalesce("_r", F.lit(float("inf"))), "_box")).alias("_box"))
        found = near.unionByName(visits.groupBy("_box").cogroup(placed.groupBy("_box")).applyInPandas(
            lambda queries, inside: search(queries.rename(columns={"_of": "_key", "_at": "_x"}), inside), schema))
    ranked = found.withColumn("nb_rank", F.row_number().over(Window.partitionBy("_key").orderBy("dist", "nb_key"))).where(F.col("nb_rank") <= k)
    return rich.unionByName(ranked).withColumnRenamed("_key", key)
