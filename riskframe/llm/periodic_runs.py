"""Periodic runs of words, found on a grammar of each text.

A run is a stretch of consecutive words that repeats itself with a smallest
period ``q`` at least ``MIN_REPEATS`` times, is at least ``MIN_WORDS`` long, and
cannot be extended to either side.

1. Re-Pair: frequent pairs of neighbouring symbols become rules, round after
   round, until each text is one symbol. A round replaces all pairs that are
   more frequent than the pairs they overlap.
2. A run that lies inside a rule's text either crosses the boundary between the
   rule's two halves or lies inside one of them. So each rule is searched once,
   and only for runs across its boundary.
3. Runs found in a rule are carried over to every place where the rule stands.
   Pieces that a neighbouring word extends are dropped, since the whole run is
   found in a larger rule, and equal intervals are merged.

Texts that come in one Arrow batch share their rules, about a megabyte at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.storage import prepare
from riskframe.llm.text_hash import WHITE_SPACE, mix, range_hashes, word_hashes

MIN_REPEATS, MIN_WORDS = 4, 6
#: Periods tried at once; bounds the memory of a search in very long texts.
PERIODS_PER_STEP = 1 << 21
_PRIME = np.uint64((1 << 31) - 1)
_BASES = np.random.default_rng(11).integers(1 << 20, 1 << 30, 2, dtype=np.uint64)
#: Another number for each byte, so that upper and lower case differ.
_BYTES = np.random.default_rng(12).integers(1, 1 << 63, 256, dtype=np.uint64)

RUN_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class _Stretches:
    """Compares stretches of a word sequence by hashes modulo a prime, for two bases at once."""

    def __init__(self, words: np.ndarray) -> None:
        powers = np.ones((2, 1), np.uint64)
        while powers.shape[1] <= len(words):
            powers = np.hstack([powers, powers * (powers[:, -1:] * _BASES[:, None] % _PRIME) % _PRIME])
        self.powers = powers[:, :len(words) + 1]
        values = (mix(words.astype(np.uint64) + np.uint64(1)) >> np.uint64(33)) % _PRIME
        self.sums = np.zeros((2, len(words) + 1), np.uint64)
        np.cumsum(values * self.powers[:, :-1] % _PRIME, axis=1, out=self.sums[:, 1:])

    def equal(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``at`` on equal those ``shift`` words later."""
        left = (self.sums[:, at + length] - self.sums[:, at]) % _PRIME * self.powers[:, shift] % _PRIME
        right = (self.sums[:, at + shift + length] - self.sums[:, at + shift]) % _PRIME
        return (left == right).all(0)

    def common(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """For how many words, up to ``most``, the two stretches agree, going forwards or back from ``at``."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(at - middle if back else at, shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes, each member's group and its number within it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def _chosen_pairs(symbols: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a pair is replaced in this round, and which pair stands there.

    ``last`` marks the last symbol of each text. Pairs of about the same
    frequency take turns in random order, so that rounds stay few. In a
    stretch of equal symbols, every second pair is replaced.
    """
    code = (symbols[:-1] << 32) | symbols[1:]
    inside = np.flatnonzero(~last[:-1])
    _, kind, count = np.unique(code[inside], return_inverse=True, return_counts=True)
    rank = np.zeros(len(code) + 2, np.int64)
    scale = np.frexp(count.astype(np.float64))[1].astype(np.int64)
    turn = (mix(np.arange(1, len(count) + 1, dtype=np.uint64)) >> np.uint64(24)).astype(np.int64)
    rank[inside + 1] = ((scale << 40) | turn)[kind]
    here = rank[1:-1]
    starts = np.where(here != rank[:-2], np.arange(len(here)), 0)
    even = (np.arange(len(here)) - np.maximum.accumulate(starts)) % 2 == 0
    wins = (here > 0) & (here >= rank[:-2]) & (here >= rank[2:]) & even
    kinds = np.zeros(len(code), np.int64)
    kinds[inside] = kind
    at = np.flatnonzero(wins)
    return at, kinds[at]


def _runs_across(words: np.ndarray, stretches: _Stretches, begin: np.ndarray, middle: np.ndarray,
                 end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs across ``middle`` within ``begin`` to ``end``: rule number, start, end and smallest period.

    Of at least four periods, two lie whole on one side of the boundary.
    """
    most = (end - begin) // MIN_REPEATS
    found = []
    for right in (True, False):
        periods = np.minimum(most, (end - middle if right else middle - begin) // 2)
        cuts = np.searchsorted(np.cumsum(periods), np.arange(PERIODS_PER_STEP, periods.sum(), PERIODS_PER_STEP))
        for part in np.split(np.arange(len(periods)), np.unique(cuts)):
            rule, q = _spread(periods[part])
            rule, q = part[rule], q + 1
            for word in (0, 1):  # most periods fail on one of two words
                one = middle[rule] + np.minimum(word, q - 1) if right else middle[rule] - 1 - np.minimum(word, q - 1)
                keep = words[one] == words[one + q if right else one - q]
                rule, q = rule[keep], q[keep]
            keep = stretches.equal(middle[rule] if right else middle[rule] - 2 * q, q, q)
            rule, q = rule[keep], q[keep]
            found.append((rule, q, middle[rule] if right else middle[rule] - q))
    rule, q, at = (np.concatenate(x) for x in zip(*found))
    ahead = stretches.common(at, q, end[rule] - q - at, back=False)
    behind = stretches.common(at, q, at - begin[rule], back=True)
    first, past = at - behind, at + ahead + q
    keep = ((past - first >= np.maximum(MIN_WORDS, MIN_REPEATS * q)) & (first < middle[rule]) & (past > middle[rule]))
    rule, first, past, q = rule[keep], first[keep], past[keep], q[keep]
    order = np.lexsort((q, past, first, rule))
    rule, first, past, q = rule[order], first[order], past[order], q[order]
    new = np.ones(len(rule), bool)
    new[1:] = (np.diff(rule) != 0) | (np.diff(first) != 0) | (np.diff(past) != 0)
    return rule[new], first[new], past[new], q[new]


def find_runs(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs in texts that have ``counts`` words each, by start and period.

    ``words`` holds a small number per word, equal for equal words only; a run never leaves its text.
    """
    cuts = np.concatenate([[0], np.cumsum(counts)])
    none = np.zeros(0, np.int64)
    if not len(words):
        return none, none, none
    stretches = _Stretches(words)
    symbols, starts = words.astype(np.int64), np.arange(len(words))
    last = np.zeros(len(words), bool)
    last[cuts[1:][counts > 0] - 1] = True
    found, unused = [(none, none, none)], int(words.max()) + 1
    while not last.all():
        at, kind = _chosen_pairs(symbols, last)
        ends = np.append(starts[1:], len(words))
        rules, example, rule = np.unique(kind, return_index=True, return_inverse=True)
        one = at[example]
        of, first, past, q = _runs_across(words, stretches, starts[one], starts[one + 1], ends[one + 1])
        if len(of):
            places = np.argsort(rule, kind="stable")
            per_rule = np.bincount(rule, minlength=len(rules))
            run, nth = _spread(per_rule[of])
            place = places[(np.cumsum(per_rule) - per_rule)[of[run]] + nth]
            moved = starts[at[place]] - starts[one[of[run]]]
            found.append((first[run] + moved, past[run] + moved, q[run]))
        symbols[at] = unused + rule
        unused += len(rules)
        last[at] = last[at + 1]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, starts, last = symbols[left], starts[left], last[left]
    first, past, q = (np.concatenate(x) for x in zip(*found))
    text = np.searchsorted(cuts, first, "right") - 1
    more_left = (first > cuts[text]) & (words[first - 1] == words[first - 1 + q])
    more_right = (past < cuts[text + 1]) & (words[np.minimum(past, len(words) - 1)] == words[past - q])
    whole = ~(more_left | more_right)
    runs = np.unique(np.stack([first[whole], past[whole], q[whole]], 1), axis=0)
    runs = runs[np.append(True, (np.diff(runs[:, 0]) != 0) | (np.diff(runs[:, 1]) != 0))[:len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[:, 0], runs[:, 1], runs[:, 2]


def _without_repeats(data: np.ndarray, cuts: np.ndarray, begins: np.ndarray, ends: np.ndarray, counts: np.ndarray,
                     runs: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with each run cut to its first period and words joined by one space, and their bounds."""
    first, past, q = runs
    inside = np.bincount(first + q, minlength=len(begins) + 1) - np.bincount(past, minlength=len(begins) + 1)
    kept = np.flatnonzero(np.cumsum(inside[:-1]) == 0)
    text = np.repeat(np.arange(len(counts)), counts)[kept]
    later = np.append(False, text[1:] == text[:-1])[:len(text)]
    # a word that is not its text's first has a separator before it, which becomes the space
    out, edges = data.copy(), np.zeros(len(data) + 1, np.int8)
    out[begins[kept[later]] - 1] = 0x20
    edges[begins[kept] - later] = 1
    edges[ends[kept]] -= 1  # the next word's space may begin here
    take = np.cumsum(edges[:-1], dtype=np.int8) > 0
    return out[take], np.concatenate([[0], np.cumsum(take)])[cuts]


def _runs_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in word_hashes(batch.column(1), WHITE_SPACE):
            texts = len(w.counts)
            numbers = np.unique(range_hashes(_BYTES[w.data], w.begins, w.ends), return_inverse=True)[1]
            runs = first, past, q = find_runs(numbers, w.counts)
            word_cuts = np.concatenate([[0], np.cumsum(w.counts)])
            run_cuts = np.searchsorted(first, word_cuts)
            text = np.searchsorted(word_cuts, first, "right") - 1
            entries = pa.StructArray.from_arrays(
                [pa.array(first - word_cuts[text]), pa.array(past - first), pa.array(q)], ["start", "length", "period"])
            data, bounds = _without_repeats(w.data, w.cuts, w.begins, w.ends, w.counts, runs)
            collapsed = pa.LargeStringArray.from_buffers(
                texts, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(w.first, texts),
                 pa.ListArray.from_arrays(pa.array(run_cuts, pa.int32()), entries), collapsed.cast(pa.string())],
                ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All periodic runs of each text, and the text with every run cut to its first period.

    ``docs`` has ``doc_id`` and ``text``. Returns per row ``doc_id``, ``runs``
    (``start`` and ``length`` in words and ``period``, by start, then period) and
    ``collapsed`` (the words that are left, joined by one space). Words are what
    white space separates; case counts. NULL, empty and blank texts have no runs
    and an empty ``collapsed``. Repeated rows and rows without ``doc_id`` each
    keep a row, and other columns are not read. A text is handled whole in one
    task, in memory that grows with its length.
    """
    prepare(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_runs_of_batches, RUN_SCHEMA)
