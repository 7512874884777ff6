"""Neighbours by boxes: equal to comparing all points, also where half of them share values."""

from __future__ import annotations

import numpy as np
import pytest

from riskframe.operators.nearest import Boxes, nearest_neighbours


def points(rng, n: int) -> np.ndarray:
    x = np.round(rng.normal(size=(n, 4)) * [1, 5, 30, 2], 1)
    x[: n // 2, 1] = 0  # not measured
    return rng.permutation(x)


def test_equals_all_pairs(spark):
    x = points(np.random.default_rng(1), 900)
    df = spark.createDataFrame([(i * 3, *map(float, p)) for i, p in enumerate(x)], "k long, a double, b double, c double, d double")
    got = {}
    for r in nearest_neighbours(df, "k", ["a", "b", "c", "d"], 5, per_box=40).orderBy("k", "nb_rank").collect():
        got.setdefault(r.k, []).append((r.nb_rank, r.nb_key, round(r.dist, 9)))
    squares = sum((x[:, f, None] - x[:, f]) ** 2 for f in range(4))
    np.fill_diagonal(squares, np.inf)
    order = np.argsort(squares, axis=1, kind="stable")[:, :5]
    assert got == {i * 3: [(n + 1, int(j) * 3, round(float(np.sqrt(squares[i, j])), 9)) for n, j in enumerate(row)] for i, row in enumerate(order)}


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_points_than_neighbours(spark, n):
    df = spark.createDataFrame([(i, float(i)) for i in range(n)], "k long, a double")
    assert nearest_neighbours(df, "k", ["a"], 5).count() == n * (n - 1)


def test_comparisons_grow_about_linearly():
    def compared(n: int) -> int:
        x = points(np.random.default_rng(2), n)
        boxes = Boxes.divide(x, 50)
        own = boxes.of(x)
        radius = np.empty(n)
        for b in range(boxes.count):
            inside = np.flatnonzero(own == b)
            squares = ((x[inside, None] - x[inside]) ** 2).sum(2)
            radius[inside] = np.sqrt(np.sort(squares, 1)[:, 5])
        return int(np.bincount(own)[boxes.reached(x, radius)[1]].sum())

    assert compared(16_000) < 2.6 * compared(8_000)
