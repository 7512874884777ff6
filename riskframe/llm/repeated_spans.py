"""Passages that repeat across a corpus, found and removed by hashed runs of words.

A run of whole sentences is hashed from every sentence on, until it has at least
two sentences and ``MIN_WORDS`` words, and likewise back from every sentence's
end. A sentence ends with ``.``, ``!`` or ``?`` before white space, or with its
line; runs that pass over line ends are hashed too, so wrapped lines match
unwrapped ones.

Where ``PASSAGE_WORDS`` words in a row hold no such run, as in text without
punctuation, runs of ``MIN_WORDS`` words are hashed instead: of every ``PLACES``
neighbouring ones, those with the least hash. All choices depend only on the words
of the passage, so two copies of ``PASSAGE_WORDS`` words always share a run.

A run that occurs more than once stays where it occurs first, by ``doc_id`` and
place, and the words of its other occurrences are removed. Words count as equal
whatever the case of A-Z and the white space between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import prepare, split_rows, stored
from riskframe.llm.text_hash import WHITE_SPACE, Words, range_hashes, word_hashes

MIN_WORDS = 20
PASSAGE_WORDS = 51
PLACES = 16


class Sentences(NamedTuple):
    """Sentences of a run of texts: their first words, and the same when lines end none."""

    words: np.ndarray
    unwrapped: np.ndarray


def sentences(run: Words) -> Sentences:
    last = run.data[run.ends - 1] if len(run.ends) else run.data[:0]
    closes = np.isin(last, np.frombuffer(b".!?", np.uint8))
    text_ends = np.cumsum(run.counts)
    closes[text_ends[text_ends > 0] - 1] = True
    unwrapped = np.concatenate([[0], np.flatnonzero(closes) + 1])
    breaks = np.flatnonzero(run.data == 0x0A)
    if len(breaks) and len(run.ends):
        before = np.searchsorted(run.ends, breaks, "right") - 1
        closes[before[before >= 0]] = True
    return Sentences(np.concatenate([[0], np.flatnonzero(closes) + 1]), unwrapped)


def _onward(cuts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs from every sentence on: their first word and the word after."""
    end = np.maximum(np.arange(len(cuts)) + 2, np.searchsorted(cuts, cuts + min_words))
    whole = end < len(cuts)
    return cuts[whole], cuts[end[whole]]


def _back(cuts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs back from every sentence's end."""
    first = np.minimum(np.arange(len(cuts)) - 2, np.searchsorted(cuts, cuts - min_words, "right") - 1)
    whole = first >= 0
    return cuts[first[whole]], cuts[whole]


def _between(hashes: np.ndarray, text_end: np.ndarray, first: np.ndarray, end: np.ndarray, min_words: int) -> np.ndarray:
    """First words of the runs hashed where a passage holds none of the sentence runs ``first`` to ``end``."""
    passage = max(PASSAGE_WORDS, min_words + PLACES - 1)
    at = np.arange(len(hashes))
    # a text's bounds also bound its sentences, so the words before and after a run have to be in the passage too
    inside = np.append(end, len(hashes) + passage)[np.searchsorted(first, at + 1)]
    bare = np.flatnonzero((at + passage <= text_end) & (inside >= at + passage))
    steps = np.bincount(bare, minlength=len(at) + 1)
    steps = steps - np.bincount(bare + passage - min_words + 1, minlength=len(at) + 1)
    places = np.flatnonzero(np.cumsum(steps))
    if len(places) < PLACES:
        return places[:0]
    values = range_hashes(hashes, places, places + min_words)
    near = np.flatnonzero(places[PLACES - 1:] - places[:1 - PLACES] == PLACES - 1)
    windows = np.lib.stride_tricks.sliding_window_view(values, PLACES)[near]
    row, column = np.nonzero(windows == windows.min(1, keepdims=True))
    return places[np.unique(near[row] + column)]


def span_runs(run: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of words: their first word, the word after, and a hash."""
    found, text_ends = sentences(run), np.cumsum(run.counts)
    text_end = np.repeat(text_ends, run.counts)
    runs = [f(cuts, min_words) for f in (_onward, _back) for cuts in found]
    places = _between(run.hashes, text_end, *runs[1], min_words)
    first, end = np.hstack([*runs, (places, places + min_words)])
    whole = end <= text_end[first] if len(first) else first > 0
    first, end = np.divmod(np.unique(first[whole] * (len(text_end) + 1) + end[whole]), len(text_end) + 1)
    return first, end, range_hashes(run.hashes, first, end)


def _hash_spans(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for words in word_hashes(batch.column(1), WHITE_SPACE):
                first, end, hashes = span_runs(words, min_words)
                starts = np.concatenate([[0], np.cumsum(words.counts)])
                text = np.searchsorted(starts, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[words.first + text]), pa.array(versions[words.first + text]), pa.array((first - starts[text]).astype(np.int32)),
                     pa.array((end - first).astype(np.int32)), pa.array(hashes.astype(np.int64))],
                    ["doc_id", "version", "start", "size", "hash"])
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column(2)
        texts, totals, removed = [], [], []
        for words in word_hashes(batch.column(1), WHITE_SPACE):
            cuts = sentences(words).words
            starts = np.concatenate([[0], np.cumsum(words.counts)])
            for k in range(len(words.counts)):
                row, at, end = words.first + k, starts[k], starts[k + 1]
                first = cuts[np.searchsorted(cuts, at):np.searchsorted(cuts, end)] - at
                totals.append(len(first))
                if not spans[row].is_valid:
                    removed.append(0)
                    texts.append(batch.column(1)[row].as_py())
                    continue
                gone = np.zeros(end - at, bool)
                for span in spans[row].as_py():
                    gone[span["start"]:span["end"]] = True
                removed.append(int(np.logical_or.reduceat(gone, first).sum()))
                bounds = np.append(words.begins[at:end], words.cuts[k + 1])
                edges = np.flatnonzero(np.diff(gone, prepend=True, append=True))
                parts = [words.data[words.cuts[k]:bounds[0]].tobytes()]
                parts += [words.data[bounds[i]:bounds[j]].tobytes() for i, j in edges.reshape(-1, 2)]
                texts.append(b"".join(parts).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(totals, pa.int32()),
             pa.array(removed, pa.int32()), batch.column(3)],
            ["doc_id", "text", "n_sentences", "n_removed", "first_doc_ids"])


def remove_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Texts without the passages that repeat an earlier one.

    ``docs`` has ``doc_id`` and ``text``. Returns per row ``doc_id``, the
    cleaned ``text``, ``n_sentences`` before, ``n_removed`` (how many of them lost
    words), and ``first_doc_ids``: the documents that keep the removed passages. A
    document that repeats earlier ones throughout gets an empty text. NULL
    texts stay NULL. Rows that share both ``doc_id`` and text are one document and
    repeat nothing of each other; different texts under one ``doc_id`` are told
    apart by a hash. Rows without a ``doc_id`` are returned as they are.
    """
    prepare(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    runs = stored(texts.where("doc_id is not null").mapInArrow(
        _hash_spans(min_words), "doc_id long, version long, start int, size int, hash long"))
    # stored, so that the join reads it through an exchange of its own and Spark can split a frequent hash
    first = stored(runs.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "version", "start")).alias("first"))
                   .where("n > 1").select("hash", "first"))
    # a run that overlaps its first occurrence leaves that one whole
    own = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.version") == F.col("version"))
    start = F.when(own, F.greatest("start", F.col("first.start") + F.col("size"))) \
        .otherwise(F.col("start"))
    again = stored(runs.join(first, "hash").where(F.struct("doc_id", "version", "start") != F.col("first"))
             .groupBy("doc_id", "version").agg(F.collect_set(F.struct(start.alias("start"), (F.col("start") + F.col("size")).alias("end"))).alias("spans"),
                                    F.array_sort(F.collect_set("first.doc_id")).alias("first_doc_ids")))
    touched, others = split_rows(texts, "doc_id", again.select("doc_id").distinct())
    spans = touched.join(again, ["doc_id", "version"], "left").unionByName(others, allowMissingColumns=True)
    return (spans.select("doc_id", "text", "spans", F.coalesce("first_doc_ids", F.array().cast("array<long>")).alias("first_doc_ids"))
            .mapInArrow(_remove, "doc_id long, text string, n_sentences int, n_removed int, first_doc_ids array<long>"))
