"""Text quality scores from an additive model with pairwise interactions.

The model is one lookup table per feature and per chosen pair of features.
Boosting visits the features in turn; each visit fits a shallow tree to the
current gradients and adds it to that feature's table, then pairs are chosen by
what they still explain and boosted the same way. A score is the sum of the
tables' entries for a text's bins, through the logistic function.

Fitting works on a bounded sample of labelled documents (``TRAINING_ROWS``), so
its data, some features per row, fit on the driver at any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import prepare
from riskframe.llm.text_hash import WHITE_SPACE, word_hashes

#: At most this many labelled documents are used to fit, taken by a hash of their ids.
TRAINING_ROWS = 20_000

BYTE_CLASSES = {
    "upper case": range(0x41, 0x5B), "lower case": range(0x61, 0x7B), "digits": range(0x30, 0x3A),
    "line ends": b"\n", "stops": b".", "commas": b",", "exclamation": b"!", "bars": b"|",
    "symbols": b"#$%&*<>=+@^_~{}[]\\/", "beyond ASCII": range(0x80, 0x100),
}
FEATURES = ["characters", *BYTE_CLASSES, "word length", "short words", "long words", "capitalised words",
            "words ending in a letter", "distinct words", "distinct word pairs"]
_CLASSES = np.zeros((256, len(BYTE_CLASSES)))
for _k, _bytes in enumerate(BYTE_CLASSES.values()):
    _CLASSES[list(_bytes), _k] = 1
_UPPER, _LETTER = np.zeros(256, bool), np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text. NULL and empty texts have zeros only."""
    rows = np.zeros((len(texts), len(FEATURES)), np.float32)
    at = 1 + len(BYTE_CLASSES)
    for run in word_hashes(texts, WHITE_SPACE):
        size = run.ends - run.begins
        traits = np.stack([size, size <= 3, size >= 12, _UPPER[run.data[run.begins]], _LETTER[run.data[run.ends - 1]]]) \
            if len(size) else np.zeros((5, 0))
        sums = np.concatenate([np.zeros((5, 1)), np.cumsum(traits, axis=1)], axis=1)
        word = 0
        for k, n in enumerate(run.counts.tolist()):
            row, start, end = rows[run.first + k], run.cuts[k], run.cuts[k + 1]
            if end > start:
                row[0] = np.log1p(end - start)
                row[1:at] = np.bincount(run.data[start:end], minlength=256) @ _CLASSES / (end - start)
            if n:
                row[at:at + 5] = (sums[:, word + n] - sums[:, word]) / n
                h = run.hashes[word:word + n]
                row[at + 5] = len(np.unique(h)) / n
                row[at + 6] = len(np.unique(h[1:] - np.uint64(3) * h[:-1])) / max(1, n - 1)
            word += n
    return rows


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature, and tables of pairs on coarser bins."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]
    base: float
    coarse: int

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, k]) for k, e in enumerate(self.edges)], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(rows)
        total = np.full(len(rows), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        small = bins // self.coarse
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[small[:, a], small[:, b]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, leaves: int) -> np.ndarray:
    """Leaf values, by bin, of a tree that splits one axis of gradient sums."""
    parts = [(0, len(g))]
    cg, ch = np.append(0, np.cumsum(g)), np.append(0, np.cumsum(h))
    while len(parts) < leaves:
        best = (1e-9, None, 0)
        for start, end in parts:
            cut = np.arange(start + 1, end)
            if len(cut):
                gain = (_gain(cg[cut] - cg[start], ch[cut] - ch[start]) + _gain(cg[end] - cg[cut], ch[end] - ch[cut])
                        - _gain(cg[end] - cg[start], ch[end] - ch[start]))
                if gain.max() > best[0]:
                    best = (gain.max(), (start, end), int(cut[gain.argmax()]))
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    out = np.zeros(len(g))
    for start, end in parts:
        out[start:end] = (cg[end] - cg[start]) / (ch[end] - ch[start] + 1.0)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best split of the first axis with a split of the second on either side: gain and leaf values."""
    def halves(x: np.ndarray) -> np.ndarray:
        sums = np.cumsum(np.cumsum(x, 0), 1)
        low = sums[:-1]
        high = sums[-1] - low
        return np.stack([low[:, :-1], low[:, -1:] - low[:, :-1], high[:, :-1], high[:, -1:] - high[:, :-1]])

    hg, hh = halves(g), halves(h)
    gains = _gain(hg, hh)
    low, high = gains[0] + gains[1], gains[2] + gains[3]
    total = low.max(1) + high.max(1) - _gain(g.sum(), h.sum())
    row = int(total.argmax())
    left, right = int(low[row].argmax()), int(high[row].argmax())
    values = hg / (hh + 1.0)
    out = np.empty_like(g)
    out[:row + 1, :left + 1], out[:row + 1, left + 1:] = values[0, row, left], values[1, row, left]
    out[row + 1:, :right + 1], out[row + 1:, right + 1:] = values[2, row, right], values[3, row, right]
    return float(total[row]), out


def fit_additive(rows: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 200, rate: float = 0.1,
                 leaves: int = 3, pairs: int = 8, coarse: int = 4) -> AdditiveModel:
    """Fit the tables to 0/1 ``labels``. With labels of one kind only, every score is near that label."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in rows.T]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, [np.zeros(bins) for _ in edges], [], [], float(np.log(share / (1 - share))), coarse)
    if len(np.unique(labels)) < 2:
        return model
    at, total = model.bins(rows), np.full(len(labels), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            g, h = slopes()
            step = rate * _tree(np.bincount(at[:, k], g, bins), np.bincount(at[:, k], h, bins), leaves)
            table += step
            total += step[at[:, k]]
    small, side = at // coarse, -(-bins // coarse)

    def fitted(a: int, b: int) -> tuple[float, np.ndarray]:
        g, h = slopes()
        cell = small[:, a] * side + small[:, b]
        return _pair_tree(*(np.bincount(cell, x, side * side).reshape(side, side) for x in (g, h)))

    ranked = sorted(((fitted(a, b)[0], a, b) for a in range(len(edges)) for b in range(a)), reverse=True)
    model.pairs = [(a, b) for _, a, b in ranked[:pairs]]
    model.pair_tables = [np.zeros((side, side)) for _ in model.pairs]
    for _ in range(rounds // 2):
        for (a, b), table in zip(model.pairs, model.pair_tables):
            step = rate * fitted(a, b)[1]
            table += step
            total += step[small[:, a], small[:, b]]
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_features(batch.column(1))
        offsets = pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))], ["label", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    The sample is chosen by a hash of the ids, at most ``max_rows`` of them.
    Labels that are NULL or name no document teach nothing.
    """
    prepare(docs.sparkSession)
    chosen = (labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
             .mapInArrow(_features, "label int, features array<float>").toPandas())
    rows = np.stack(found["features"]) if len(found) else np.zeros((0, len(FEATURES)), np.float32)
    order = np.lexsort([found["label"].to_numpy(), *rows.T])
    return fit_additive(rows[order].astype(np.float64), found["label"].to_numpy()[order].astype(np.float64))


def quality_of(text: Column, model: AdditiveModel) -> Column:
    """The score, from 0 to 1, of a text column. NULL and empty texts score as texts without characters."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_features(pa.array(texts, pa.large_string()))))

    return score(text)
