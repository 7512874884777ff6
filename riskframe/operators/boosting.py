"""Gradient-boosted trees of two classes, fitted from histograms of binned rows.

The settings, the loss and the way trees grow are those of MLlib's
``GBTClassifier``, and so is the fitted model. What differs is the work per
row. Each feature is binned once; every task then holds its rows as one block of
bytes and adds up a whole level of a tree with a few NumPy calls. Tasks send sums per
node, feature and bin, whose size does not depend on the rows; where all of them would be
much for Spark's driver, they are added up before they reach it. Rows so few that they
make a single block need no sums from elsewhere, so their task grows one tree after the other.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import new_output_path, ship_package

#: Trees after which new margins are kept. Until then, tasks add the newest trees anew, which costs less than moving all rows.
TREES_PER_STATE = 5
#: Trees after which the margins are computed from the binned rows again, so that a lost block never replays more steps.
TREES_PER_REPLAY = 100
#: Bytes of sums that the driver takes from all tasks of one fit; beyond them it gets one sum a level.
MOST_SENT = 128 << 20
#: Rows whose values choose the bins, as in MLlib. All rows are then binned and fitted.
ROWS_FOR_CUTS = 10_000


@dataclass(frozen=True)
class Growth:
    """Settings by which trees grow; ``tried`` features are drawn for each node, and ``share`` of the rows for each tree."""
    trees: int
    depth: int
    rate: float
    least_rows: int
    features: int
    tried: int
    share: float
    bins: int
    seed: int


@dataclass(frozen=True)
class Block:
    """The rows of one task: bins as features x rows, labels -1 or 1, and the sum of the trees so far."""
    number: int
    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    margin: np.ndarray


@dataclass(frozen=True)
class Tree:
    """A full binary tree, level by level; all rows of a node without a split go left."""
    feature: np.ndarray
    cut: np.ndarray       # the last bin that goes left
    gain: np.ndarray      # 0 without a split
    totals: np.ndarray    # rows, weight and weighted residuals of each node, leaves included
    rate: float

    @classmethod
    def empty(cls, depth: int, rate: float) -> Tree:
        splits = (1 << depth) - 1
        return cls(np.zeros(splits, np.int64), np.zeros(splits, np.int64), np.zeros(splits), np.zeros((2 * splits + 1, 3)), rate)

    @property
    def depth(self) -> int:
        return len(self.totals).bit_length() - 1

    def places(self, bins: np.ndarray, level: int) -> np.ndarray:
        """Each row's node in ``level``, counted from the left."""
        at = np.zeros(bins.shape[1], np.uint8 if level < 8 else np.uint16)
        for above in range(level):
            right = np.zeros(len(at), bool)
            for k in range(1 << above):
                node = (1 << above) - 1 + k
                if self.gain[node] > 0:
                    right |= (at == k) & (bins[self.feature[node]] > self.cut[node])
            at = 2 * at + right
        return at

    def values(self) -> np.ndarray:
        """Mean residual of each node; 0 where no row arrives."""
        return self.totals[:, 2] / np.where(self.totals[:, 1] > 0, self.totals[:, 1], 1)

    def steps(self, bins: np.ndarray) -> np.ndarray:
        """What the tree adds to each row's margin."""
        return self.rate * self.values()[len(self.feature):].take(self.places(bins, self.depth))


def choose_cuts(values: np.ndarray, weights: np.ndarray, most_bins: int) -> np.ndarray:
    """Cuts half way between values: all of them if they are few, else such that bins hold similar weights."""
    distinct, which = np.unique(values, return_inverse=True)
    counts = np.bincount(which, weights)
    between = (distinct[1:] + distinct[:-1]) / 2
    if len(distinct) > most_bins:
        # each cut goes where the rows before it come closest to the next equal share, so a frequent value gets a bin alone
        before, share, cuts = np.cumsum(counts), counts.sum() / most_bins, []
        for i in range(len(between)):
            wanted = share * (len(cuts) + 1)
            if len(cuts) < most_bins - 1 and abs(before[i] - wanted) < abs(before[i + 1] - wanted):
                cuts.append(between[i])
        between = np.array(cuts)
    return between


def binned_blocks(rows: DataFrame, features: Sequence[str], label: str, weight: str | None, cuts: Sequence[np.ndarray]) -> RDD:
    """One ``Block`` for each partition that has rows."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, labels, weights = [], [], []
        for b in batches:
            if not b[label].isin((0, 1)).all():
                raise ValueError("labels must be 0 or 1")
            x = b[list(features)].to_numpy(float)
            if not np.isfinite(x).all():
                raise ValueError("features must be finite numbers")
            bins.append(np.stack([np.searchsorted(c, x[:, f]).astype(np.uint8) for f, c in enumerate(cuts)]))
            labels.append(np.where(b[label] == 1, 1, -1).astype(np.int8))
            weights.append(b[weight].to_numpy(float) if weight else np.ones(len(b)))
        if sum(map(len, labels)):
            yield pd.DataFrame({"bins": [np.concatenate(bins, 1).tobytes()], "label": [np.concatenate(labels).tobytes()],
                                "weight": [np.concatenate(weights).tobytes()]})

    def unpack(number: int, packed: Iterator) -> Iterator[Block]:
        for p in packed:
            y = np.frombuffer(p.label, np.int8)
            yield Block(number, np.frombuffer(p.bins, np.uint8).reshape(len(features), len(y)), y,
                        np.frombuffer(p.weight), np.zeros(len(y)))

    return rows.mapInPandas(pack, "bins binary, label binary, weight binary").rdd.mapPartitionsWithIndex(unpack)


def add_trees(block: Block, trees: Sequence[Tree]) -> Block:
    margin = block.margin.copy()
    for tree in trees:
        margin += tree.steps(block.bins)
    return replace(block, margin=margin)


def features_at_once(rows: int, most_bins: int) -> int:
    """Features counted together, by their joint bins, which pays when the rows far outnumber these."""
    return 3 if rows >= 4 * most_bins ** 3 else 1


def level_sums(block: Block, tree: Tree, level: int, number: int, growth: Growth) -> np.ndarray:
    """Rows, weight and weighted residuals by node, feature and bin, for the left nodes of ``level``.

    Their right neighbours hold the rest of the node above. The residuals are those of the
    log loss, after the first tree, which is fitted to the labels themselves.
    """
    at, most_bins = tree.places(block.bins, level), growth.bins
    used = at % 2 == 0
    if growth.share < 1:
        used &= np.random.default_rng((growth.seed, number, block.number)).random(len(at), np.float32) < growth.share
    rows = np.flatnonzero(used)
    nodes = 1 << max(0, level - 1)
    first = (at[rows] >> 1).astype(np.int64)
    y, w = block.label[rows].astype(float), block.weight[rows]
    residual = w * (y if number == 0 else 4 * y / (1 + np.exp(2 * y * block.margin[rows])))
    plain = bool((w == 1).all())
    out = np.empty((3, len(block.bins), nodes, most_bins))
    together = features_at_once(len(at), most_bins)
    for start in range(0, len(block.bins), together):
        group = block.bins[start:start + together]
        cell = first
        for bins in group:
            cell = cell * most_bins + bins[rows]
        shape = (nodes, *[most_bins] * len(group))
        for i, values in enumerate((None, None if plain else w, residual)):
            joint = np.bincount(cell, values, math.prod(shape)).reshape(shape)
            for f in range(len(group)):
                out[i, start + f] = joint.sum(tuple(a for a in range(1, len(shape)) if a != f + 1))
    return out


def added_up(parts: RDD, before_sending: bool) -> np.ndarray:
    """Sum of one array per block; if ``before_sending``, only the sum reaches Spark's driver."""
    if before_sending:
        parts = parts.map(lambda sums: (0, sums)).reduceByKey(np.add, 1).values()
    return np.sum(parts.collect(), 0)


def best_splits(sums: np.ndarray, allowed: np.ndarray, least_rows: int) -> tuple[np.ndarray, ...]:
    """Feature, last bin on the left, gain and the totals on the left of each node's best split."""
    left = np.cumsum(sums, 3)
    total = left[..., -1:]
    right = total - left

    def score(side):
        return side[2] ** 2 / np.where(side[1] > 0, side[1], np.inf)

    gain = (score(left) + score(right) - score(total)) / np.maximum(total[1], 1e-300)
    gain[(np.minimum(left[0], right[0]) < max(1, least_rows)) | ~allowed[:, :, None]] = 0
    by_node = gain.transpose(1, 0, 2).reshape(gain.shape[1], -1)
    best = by_node.argmax(1)
    nodes, (feature, cut) = np.arange(len(best)), np.divmod(best, sums.shape[3])
    found = by_node[nodes, best]
    return feature, cut, np.where(found > 1e-12, found, 0), left[:, feature, nodes, cut].T


def grow_tree(growth: Growth, number: int, sums_of: Callable[[Tree, int], np.ndarray]) -> Tree:
    """One tree, level by level; ``sums_of`` adds up the left nodes of a level over all rows."""
    tree = Tree.empty(growth.depth, growth.rate if number else 1.0)
    draw = np.random.default_rng((growth.seed, number))
    sums = None
    for level in range(tree.depth):
        part = sums_of(tree, level)
        # a node's rows that are not on the left are on the right
        sums = part if sums is None else np.stack([part, sums - part], 3).reshape(3, growth.features, -1, growth.bins)
        first, nodes = (1 << level) - 1, 1 << level
        if level == 0:
            tree.totals[0] = sums[:, 0, 0].sum(1)
        open_nodes = np.ones(1, bool) if level == 0 else np.repeat(tree.gain[first // 2:first] > 0, 2)
        allowed = draw.random((nodes, growth.features)).argsort(1).argsort(1).T < growth.tried
        feature, cut, gain, left = best_splits(sums, allowed & open_nodes, growth.least_rows)
        here = slice(first, first + nodes)
        tree.feature[here], tree.cut[here], tree.gain[here] = feature, cut, gain
        left = np.where(gain[:, None] > 0, left, tree.totals[here])
        tree.totals[first + nodes:first + 3 * nodes] = np.stack([left, tree.totals[here] - left], 1).reshape(-1, 3)
        if not gain.any():
            for below in range(level + 1, tree.depth):  # all rows stay on the left down to the leaves
                first, nodes = (1 << below) - 1, 1 << below
                kept = tree.totals[first:first + nodes]
                tree.totals[first + nodes:first + 3 * nodes] = np.stack([kept, 0 * kept], 1).reshape(-1, 3)
            break
    return tree


def trees_of_block(block: Block, growth: Growth) -> list[Tree]:
    """All trees of a fit whose rows make a single block."""
    trees: list[Tree] = []
    for number in range(growth.trees):
        trees.append(grow_tree(growth, number, lambda tree, level: level_sums(block, tree, level, number, growth)))
        block = add_trees(block, trees[-1:])
    return trees


def trees_of_blocks(blocks: RDD, growth: Growth) -> list[Tree]:
    """All trees of a fit over many blocks: one Spark job for each level of each tree."""
    sent = 24 * growth.features * growth.bins * growth.trees * blocks.getNumPartitions() << (growth.depth - 1)
    trees: list[Tree] = []
    state, before, kept = blocks, None, 0
    for number in range(growth.trees):
        newest = trees[kept:]
        trees.append(grow_tree(growth, number, lambda tree, level: added_up(
            state.map(lambda block: level_sums(add_trees(block, newest), tree, level, number, growth)), sent > MOST_SENT)))
        if len(trees) - kept < TREES_PER_STATE:
            continue
        if before not in (None, blocks):
            before.unpersist()
        base, new = (blocks, list(trees)) if len(trees) % TREES_PER_REPLAY == 0 else (state, trees[kept:])
        before, state, kept = state, base.map(partial(add_trees, trees=new)).persist(StorageLevel.MEMORY_AND_DISK), len(trees)
    for held in (before, state):
        if held is not None:
            held.unpersist()
    return trees


class HistogramBooster:
    """Fits the model that the settings of a ``GBTClassifier`` describe."""

    def __init__(self, settings: GBTClassifier):
        self.settings = settings

    def fit(self, rows: DataFrame) -> GBTClassificationModel:
        """Fit to the label, the weight and all other columns of ``rows``, which are the features in their order."""
        s, spark = self.settings, rows.sparkSession
        ship_package(spark)
        label, weight = s.getLabelCol(), s.getWeightCol() if s.isSet(s.weightCol) else None
        features = [c for c in rows.columns if c not in (label, weight)]
        seen = rows.sample(min(1.0, ROWS_FOR_CUTS / max(1, rows.count())), s.getSeed()).toPandas()
        weights = seen[weight].to_numpy(float) if weight else np.ones(len(seen))
        cuts = [choose_cuts(seen[f].to_numpy(float), weights, s.getMaxBins()) for f in features]
        subset = s.getFeatureSubsetStrategy()
        tried = len(features) if subset == "all" else max(1, int(np.ceil(float(subset) * len(features))))
        growth = Growth(s.getMaxIter(), s.getMaxDepth(), s.getStepSize(), s.getMinInstancesPerNode(), len(features), tried,
                        s.getSubsamplingRate(), s.getMaxBins(), abs(s.getSeed()))
        blocks = binned_blocks(rows, features, label, weight, cuts)
        if blocks.getNumPartitions() == 1:
            trees = blocks.map(partial(trees_of_block, growth=growth)).collect()[0]
        else:
            blocks.persist(StorageLevel.MEMORY_AND_DISK)
            trees = trees_of_blocks(blocks, growth)
            blocks.unpersist()
        return saved_model(spark, s, trees, cuts)


def tree_nodes(tree: Tree, cuts: Sequence[np.ndarray]) -> list[tuple]:
    """The nodes of a tree from the root down, left before right, as MLlib stores them."""
    out: list[tuple] = []
    values = tree.values()

    def visit(node: int) -> int:
        at = len(out)
        out.append(())
        n, w, r = map(float, tree.totals[node])
        split = node < len(tree.gain) and tree.gain[node] > 0
        left, right = (visit(2 * node + 1), visit(2 * node + 2)) if split else (-1, -1)
        how = (int(tree.feature[node]), [float(cuts[tree.feature[node]][tree.cut[node]])], -1) if split else (-1, [], -1)
        out[at] = (at, float(values[node]), 0.0, [w, r, 0.0], int(n), float(tree.gain[node]) if split else -1.0, left, right, how)
        return at

    visit(0)
    return out


def saved_model(spark: SparkSession, settings: GBTClassifier, trees: Sequence[Tree], cuts: Sequence[np.ndarray]) -> GBTClassificationModel:
    """The trees as an MLlib model, through a folder in MLlib's format. Impurities, which scoring does not use, are 0."""
    def described(kind: str, params, **more) -> str:
        def plain(of):
            return {p.name: v for p, v in of.items()}
        return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": spark.version, "uid": params.uid,
                           "paramMap": plain(params._paramMap), "defaultParamMap": plain(params._defaultParamMap), **more})

    path = new_output_path(spark, "fits")
    single = described("regression.DecisionTreeRegressionModel", DecisionTreeRegressor(maxDepth=settings.getMaxDepth()))
    spark.createDataFrame([(described("classification.GBTClassificationModel", settings, numFeatures=len(cuts), numTrees=len(trees)),)],
                          "value string").coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame([(i, single, float(t.rate)) for i, t in enumerate(trees)], "_1 int, _2 string, _3 double") \
        .coalesce(1).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame(
        [(i, node) for i, t in enumerate(trees) for node in tree_nodes(t, cuts)],
        "treeID int, nodeData struct<id:int, prediction:double, impurity:double, impurityStats:array<double>, rawCount:bigint, "
        "gain:double, leftChild:int, rightChild:int, split:struct<featureIndex:int, leftCategoriesOrThreshold:array<double>, "
        "numCategories:int>>").coalesce(1).write.parquet(f"{path}/data")
    return GBTClassificationModel.load(path)
