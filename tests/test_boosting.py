"""Boosted trees fitted from histograms: the trees of MLlib's learner, whatever the number of tasks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from riskframe.operators import boosting
from riskframe.plans.training import LABEL, BoostPreset, tree_scores

PRESET = BoostPreset(6, 0.3, 8, min_rows_per_leaf=15)


@pytest.fixture(scope="module")
def rows(spark):
    # measurements made up for the test: one continuous, one with a very frequent value, one with few values
    return spark.range(3000).select(
        ((F.col("id") * 7919) % 2999 / 100).alias("a"), F.when(F.col("id") % 3 > 0, 5.5).otherwise((F.col("id") * 31) % 997 / 90).alias("b"),
        (F.col("id") % 4).cast("double").alias("c"), ((F.col("id") * 13) % 701 / 7).alias("d")) \
        .withColumn(LABEL, (F.col("a") + 2 * F.col("b") + 3 * F.col("c") + F.col("d") / 9 > 36).cast("double")) \
        .withColumn("weight", 1 + F.col(LABEL) / 2).coalesce(1).cache()


def shape(model):
    return [line.strip() for tree in model.trees for line in tree.toDebugString.splitlines()[1:] if "Predict" not in line]


def scores(model, rows):
    return np.array([r.score for r in tree_scores(model, rows, ["a", "b", "c", "d"]).collect()])


def test_trees_are_those_of_mllib(rows):
    booster = PRESET.classifier("weight")
    ours = booster.fit(rows)
    theirs = booster.settings.fit(VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="features").transform(rows))
    assert shape(ours) == shape(theirs)
    assert np.allclose(scores(ours, rows), scores(theirs, rows), rtol=0, atol=1e-9)
    assert ours.treeWeights == theirs.treeWeights and np.allclose(ours.featureImportances.toArray(), theirs.featureImportances.toArray())


def test_tasks_and_replayed_trees_do_not_change_the_model(rows, monkeypatch):
    once = scores(PRESET.classifier("weight").fit(rows), rows)
    monkeypatch.setattr(boosting, "TREES_PER_REPLAY", 2)
    monkeypatch.setattr(boosting, "MOST_SENT", 0)
    assert np.allclose(scores(PRESET.classifier("weight").fit(rows.repartition(3)), rows), once, rtol=0, atol=1e-9)


def test_drawn_rows_and_features_still_fit(rows):
    drawn = BoostPreset(12, 0.3, 8, 15, 0.6, 0.6).classifier()
    first, again = (scores(drawn.fit(rows.drop("weight")), rows) for _ in range(2))
    label = np.array([r[0] for r in rows.select(LABEL).collect()])
    assert (first == again).all() and ((first > 0.5) == (label == 1)).mean() > 0.85


def test_one_class_gives_single_leaves(rows):
    same = rows.withColumn(LABEL, F.lit(1.0))
    model = PRESET.classifier().fit(same.drop("weight"))
    assert {tree.numNodes for tree in model.trees} == {1} and scores(model, same).min() > 0.8


def test_missing_measurements_are_refused(rows):
    with pytest.raises(Exception, match="features must be finite"):
        PRESET.classifier().fit(rows.drop("weight").withColumn("d", F.when(F.col("d") > 5, F.col("d"))))


def test_joint_bins_give_each_feature_its_own_sums():
    draw = np.random.default_rng(1)
    growth = boosting.Growth(1, 2, 0.1, 1, 4, 4, 1.0, 8, 1)
    n = 4 * growth.bins ** 3
    assert boosting.features_at_once(n, growth.bins) == 3
    block = boosting.Block(0, draw.integers(0, 8, (4, n)).astype(np.uint8), draw.choice([-1, 1], n).astype(np.int8), draw.random(n), np.zeros(n))
    sums = boosting.level_sums(block, boosting.Tree.empty(2, 0.1), 0, 0, growth)
    for f, bins in enumerate(block.bins):
        for got, of_rows in zip(sums[:, f, 0], (None, block.weight, block.weight * block.label)):
            assert np.allclose(got, np.bincount(bins, of_rows, 8))
