"""Benchmark passages inside training documents, found with a positional inverted index.

``build_index`` stores the postings of every word of every document, in shards
of neighbouring documents. ``search`` looks phrases up in all shards: it starts
from a phrase's rarest word in the shard and intersects its positions, shifted
by the word's place in the phrase, with those of the next rarest words.
``contamination`` cuts benchmark items into windows and reports, per document,
how many words lie inside any occurrence.

Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import in_blocks, prepare, stored
from riskframe.llm.text_hash import NOT_WORD, Words, word_hashes

WINDOW = 13
ITEMS_PER_BLOCK = 1000
SHARD_WORDS = 1_000_000

INDEX_SCHEMA = ("shard long, doc_ids array<long>, first_words binary, terms binary, "
                "first_postings binary, steps binary")
MATCH_SCHEMA = ("shard long, place int, doc_id long, n_words long, items array<string>, "
                "spans array<struct<start:long,end:long>>")


def _shard(number: int, ids: list, runs: list[Words]) -> dict:
    """One shard: its documents' first words, and each term's positions as steps from the last."""
    words = np.concatenate([r.hashes for r in runs])
    first_words = np.concatenate([[0], np.cumsum(np.concatenate([r.counts for r in runs]))])
    order = np.argsort(words, kind="stable")
    terms, first = np.unique(words[order], return_index=True)
    steps = np.diff(order, prepend=0)
    steps[first] = order[first]
    return {"shard": number, "doc_ids": ids, "first_words": first_words.astype("<i8").tobytes(),
            "terms": terms.astype("<u8").tobytes(), "first_postings": first.astype("<u4").tobytes(),
            "steps": steps.astype("<u4").tobytes()}


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    schema = pa.schema([("shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        *[(c, pa.binary()) for c in ("first_words", "terms", "first_postings", "steps")]])
    ids, runs, size = [], [], 0
    for batch in batches:
        doc_ids = batch.column(0).to_pylist()
        for run in word_hashes(batch.column(1), NOT_WORD):
            ids += doc_ids[run.first:run.first + len(run.counts)]
            runs.append(run)
            size += len(run.hashes)
            if size >= SHARD_WORDS:
                yield pa.RecordBatch.from_pylist([_shard(number, ids, runs)], schema)
                number, ids, runs, size = number + 1, [], [], 0
    if ids:
        yield pa.RecordBatch.from_pylist([_shard(number, ids, runs)], schema)


def build_index(docs: DataFrame) -> DataFrame:
    """Store the positional index of ``doc_id`` and ``text``; NULL texts have no words."""
    prepare(docs.sparkSession)
    return stored(docs.select("doc_id", "text").mapInArrow(_index_batches, INDEX_SCHEMA))


class Shard:
    """The postings of one stored shard."""

    def __init__(self, row: dict):
        self.number, self.doc_ids = row["shard"], row["doc_ids"]
        self.first_words = np.frombuffer(row["first_words"], "<i8")
        self.terms = np.frombuffer(row["terms"], "<u8")
        self.steps = np.frombuffer(row["steps"], "<u4")
        self.first = np.append(np.frombuffer(row["first_postings"], "<u4"), len(self.steps)).astype(np.int64)

    def term_numbers(self, words: np.ndarray) -> np.ndarray:
        """The place of each word among the shard's terms, -1 for absent words."""
        if not len(self.terms):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def postings(self, term: int) -> np.ndarray:
        return np.cumsum(self.steps[self.first[term]:self.first[term + 1]], dtype=np.int64)

    def find(self, terms: np.ndarray, slop: int = 0) -> np.ndarray:
        """Where the phrase starts: each word within ``slop`` words of its exact place."""
        counts = self.first[terms + 1] - self.first[terms]
        starts = None
        for k in np.argsort(counts, kind="stable"):
            places = self.postings(terms[k]) - k
            if starts is None:
                starts = places
            elif slop:
                after = np.searchsorted(places, starts - slop)
                near = places[np.minimum(after, len(places) - 1)]
                starts = starts[(after < len(places)) & (near <= starts + slop)]
            else:
                at = np.minimum(np.searchsorted(places, starts), len(places) - 1)
                starts = starts[places[at] == starts]
            if not len(starts):
                return starts
        doc = np.searchsorted(self.first_words, starts, "right") - 1
        inside = (starts >= 0) & (starts + len(terms) <= self.first_words[np.minimum(doc + 1, len(self.first_words) - 1)])
        return starts[inside]


def _item_words(rows: list[dict]) -> list[tuple[str, np.ndarray]]:
    texts = pa.array([r["text"] for r in rows], pa.large_string())
    words = []
    for run in word_hashes(texts, NOT_WORD):
        words += np.split(run.hashes, np.cumsum(run.counts)[:-1])
    return [(str(r["item_id"]), w) for r, w in zip(rows, words) if len(w)]


def search_shard(shard: Shard, items: list[tuple[str, np.ndarray]], window: int,
                 slop: int) -> dict[int, dict[str, list[tuple[int, int]]]]:
    """Spans of words hit, by document place in the shard and item."""
    found: dict[int, dict[str, list[tuple[int, int]]]] = {}
    for item, words in items:
        terms = shard.term_numbers(words)
        size = min(window, len(words))
        absent = np.concatenate([[0], np.cumsum(terms < 0)])
        for first in np.flatnonzero(absent[size:] == absent[:-size]):
            for start in shard.find(terms[first:first + size], slop).tolist():
                doc = int(np.searchsorted(shard.first_words, start, "right")) - 1
                at = start - int(shard.first_words[doc])
                found.setdefault(doc, {}).setdefault(item, []).append((at, at + size))
    return found


def search(index: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Look up every window of ``window`` words of ``items`` (``item_id``, ``text``) in the index.

    An item with fewer words is one window; items without words match
    nothing. ``slop=0`` finds exact phrases; a larger value also finds
    windows whose words each lie up to that many words off their place.

    Returns one row per document and block of items: ``shard, place`` (which
    tell repeated rows apart), ``doc_id, n_words``, the ``items`` found and
    the ``spans`` of words they cover.
    """
    blocks = in_blocks(items.select(F.col("item_id"), F.coalesce("text", F.lit("")).alias("text")),
                       ITEMS_PER_BLOCK, "item_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, list] = {}
        schema = pa.schema([("shard", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()),
                            ("n_words", pa.int64()), ("items", pa.list_(pa.string())),
                            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                block = row["block"][0].as_py()
                if block not in known:
                    known = {block: _item_words(row["rows"][0].as_py() or [])}
                shard = Shard({c: row[c][0].as_py() for c in ("shard", "doc_ids", "first_words", "terms", "first_postings", "steps")})
                found = search_shard(shard, known[block], window, slop)
                counts = np.diff(shard.first_words).tolist()
                yield pa.RecordBatch.from_pylist([
                    {"shard": shard.number, "place": k, "doc_id": d, "n_words": n, "items": list(found.get(k, ())),
                     "spans": [{"start": a, "end": b} for s in found.get(k, {}).values() for a, b in s]}
                    for k, (d, n) in enumerate(zip(shard.doc_ids, counts))], schema)

    if blocks.isEmpty():
        blocks = index.sparkSession.createDataFrame([(0, [])], blocks.schema)
    return index.crossJoin(blocks).mapInArrow(run, MATCH_SCHEMA)


def contamination(docs: DataFrame, items: DataFrame, words_per_hit: int = 20) -> DataFrame:
    """Per row of ``docs``: words, words hit by benchmark windows, and the items found.

    ``contaminated`` says that at least one in ``words_per_hit`` words is hit.
    NULL and empty texts have no words and are clean. Repeated rows each keep
    a row. With no items, all documents are clean.
    """
    found = search(build_index(docs), items).groupBy("shard", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("until")),
        lambda a, s: F.struct(
            (a.hit + F.greatest(F.lit(0).cast("long"), s.end - F.greatest(s.start, a.until))).alias("hit"),
            F.greatest(a.until, s.end).alias("until")),
        lambda a: a.hit)
    counted = found.select("doc_id", "n_words", covered.alias("n_hit"), "items")
    return counted.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words")))
