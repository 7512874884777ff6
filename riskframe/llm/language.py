"""The language of texts, from known words first and shorter letter groups for others.

A word seen in training adds its log frequency in each language. An unseen word
is looked up by its groups of five bytes; only if none of them is known, by groups
of four, and so on down to single bytes. Words are runs of ASCII letters and
non-ASCII characters, with A-Z taken as a-z; they are hashed and looked up a batch
of texts at a time.

Training uses a bounded sample of labelled documents (``TRAINING_ROWS``) and
keeps at most ``MAX_ENTRIES`` words and letter groups, the most frequent ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import prepare
from riskframe.llm.text_hash import NOT_WORD, Words, byte_values, range_hashes, word_hashes

#: At most this many labelled documents are used to learn, taken by a hash of their ids.
TRAINING_ROWS = 20_000
#: At most this many words and letter groups are kept, the most frequent ones.
MAX_ENTRIES = 500_000
GROUPS = (5, 4, 3, 2, 1)
UNKNOWN = "und"

NOT_LETTER = NOT_WORD.copy()
NOT_LETTER[0x30:0x3A] = True


def _groups(run: Words, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all groups of ``size`` bytes in the given words, and each one's place in ``words``."""
    count = np.maximum(run.ends[words] - run.begins[words] - size + 1, 0)
    owner = np.repeat(np.arange(len(words)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    first = run.begins[words][owner] + place
    return range_hashes(byte_values(run.data), first, first + size) ^ np.uint64(size), owner


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of words, and of letter groups over each run's distinct words."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for run in word_hashes(batch.column(1), NOT_LETTER):
            of_word = np.repeat(langs[run.first:run.first + len(run.counts)], run.counts)
            for lang in set(of_word):
                mine = np.flatnonzero(of_word == lang)
                keys, first, n = np.unique(run.hashes[mine], return_index=True, return_counts=True)
                found = [(0, keys, n)]
                for size in GROUPS:
                    found.append((size, *np.unique(_groups(run, mine[first], size)[0], return_counts=True)))
                for level, keys, n in found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(keys), pa.string()), pa.array(np.full(len(keys), level, np.int32)),
                         pa.array(keys.astype(np.int64)), pa.array(n.astype(np.int64))], ["lang", "level", "hash", "n"])


@dataclass
class LanguageModel:
    """Languages, their prior, and log frequencies by sorted hash of word or letter group."""

    langs: list[str]
    prior: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's place in the table, and whether it is known."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return at, self.keys[at] == hashes

    def score_words(self, run: Words) -> np.ndarray:
        """Log frequencies, by language, of every distinct word of a run."""
        words, first, inverse = np.unique(run.hashes, return_index=True, return_inverse=True)
        at, known = self.look_up(words)
        scores = np.zeros((len(words), len(self.langs)))
        scores[known] = self.values[at[known]]
        left = np.flatnonzero(~known)
        for size in GROUPS:
            if not len(left):
                break
            hashes, owner = _groups(run, first[left], size)
            at, known = self.look_up(hashes)
            n = np.bincount(owner[known], minlength=len(left))
            for k in range(len(self.langs)):
                sums = np.bincount(owner[known], self.values[at[known], k], len(left))
                scores[left, k] = np.where(n > 0, sums / np.maximum(n, 1), 0)
            left = left[n == 0]
        return scores[inverse]

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        langs, shares = [], []
        for run in word_hashes(texts, NOT_LETTER):
            scores = self.score_words(run) if len(run.hashes) and self.langs else np.zeros((0, len(self.langs)))
            sums = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0)])
            ends = np.cumsum(run.counts)
            for k, (end, n) in enumerate(zip(ends.tolist(), run.counts.tolist())):
                if not n or not self.langs or not _has_letter(run.data[run.cuts[k]:run.cuts[k + 1]]):
                    langs.append(UNKNOWN)
                    shares.append(0.0)
                    continue
                total = self.prior + sums[end] - sums[end - n]
                odds = np.exp(total - total.max())
                langs.append(self.langs[int(odds.argmax())])
                shares.append(float(odds.max() / odds.sum()))
        return langs, shares


def _has_letter(data: np.ndarray) -> bool:
    lower = data | 0x20
    return bool(((lower >= 0x61) & (lower <= 0x7A)).any()) or any(c.isalpha() for c in data.tobytes().decode())


def learn_languages(docs: DataFrame, max_rows: int = TRAINING_ROWS, max_entries: int = MAX_ENTRIES) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows without a language or id teach nothing."""
    prepare(docs.sparkSession)
    labelled = docs.where("lang is not null and doc_id is not null")
    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen.distinct()), "doc_id")
    rows = sample.groupBy("lang").count().orderBy("lang").collect()
    langs = [r["lang"] for r in rows]
    by = [F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).alias(f"n{k}") for k, x in enumerate(langs)]
    counts = (sample.select("lang", "text").mapInArrow(_count, "lang string, level int, hash long, n long")
              .groupBy("level", "hash").agg(F.sum("n").alias("total"), *by)
              .orderBy(F.desc("total"), "level", "hash").limit(max_entries).toPandas())
    n = counts[[f"n{k}" for k in range(len(langs))]].to_numpy(float)
    level = counts["level"].to_numpy()
    for k in set(level.tolist()):
        part = n[level == k] + 0.5
        n[level == k] = np.log(part / part.sum(0))
    keys = counts["hash"].to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(keys)
    shares = np.array([r["count"] for r in rows], float)
    return LanguageModel(langs, np.log(shares / shares.sum()) if langs else shares, keys[order], n[order])


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each row of ``docs``.

    NULL texts and texts without a letter are ``und`` with score 0, as is
    everything when the model has learned no language.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, shares = model.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(shares, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
