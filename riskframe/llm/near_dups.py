"""Near-duplicate documents: MinHash bands, odd sketches, then exact word shingles.

1. Every document gets the set of its word shingles, MinHash values joined into
   band keys, and an odd sketch: one-permutation MinHash samples folded into a
   bitmap of parities. Equal sets become one node, so exact copies cost nothing
   further.
2. Nodes that share a band key are compared by sketch: the population count of
   the XOR of two sketches tells how many samples differ. Each group of
   comparisons returns one edge per node it could link, not its pairs.
3. The groups so found are a superset of the real ones. Inside each, the full
   shingle sets are compared and only real links join documents.

Large groups are compared in pairs of blocks of bounded size, in separate tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import components
from riskframe.llm.storage import likely_rows, prepare, stored
from riskframe.llm.text_hash import WHITE_SPACE, mix, word_hashes

BAND_ROWS = 6
#: Of pairs right at the wanted similarity, about one in so many shares no band.
PAIRS_PER_MISS = 80_000
SAMPLE_BITS = 11
SKETCH_BITS = 1024
#: Nodes of one band key in a block, and shingles of one group in a block.
NODES_PER_BLOCK, SHINGLES_PER_BLOCK = 512, 250_000


def band_count(similarity: float) -> int:
    """Bands that miss no more than one in ``PAIRS_PER_MISS`` pairs of this similarity."""
    return math.ceil(math.log(PAIRS_PER_MISS) / -math.log1p(-similarity ** BAND_ROWS)) if similarity < 1 else 1


@cache
def _hashing(bands: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers that make one hash function of each row of ``bands`` bands."""
    rng, n = np.random.default_rng(7), bands * BAND_ROWS
    flip, times = rng.integers(0, 1 << 32, (2, n), dtype=np.uint64).astype(np.uint32)
    return flip, times | np.uint32(1), rng.integers(0, 1 << 63, n, dtype=np.uint64) | np.uint64(1)


SIGNATURE_SCHEMA = "doc_id long, n_shingles long, node long, bands array<long>, samples int, sketch binary"


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, for shingles of ``words`` words.

    A text with fewer words has its whole sequence as its only shingle.
    """
    for run in word_hashes(texts, WHITE_SPACE):
        h = run.hashes
        rolled = np.zeros(max(0, len(h) - words + 1), np.uint64)
        for k in range(words):
            rolled = mix(rolled + h[k:k + len(rolled)])
        at = 0
        for n in run.counts.tolist():
            if n >= words:
                yield np.unique(rolled[at:at + n - words + 1])
            elif n:
                yield np.frombuffer(xxhash.xxh3_64_digest(h[at:at + n].tobytes()), "<u8")
            else:
                yield h[:0]
            at += n


def node_of(shingles: np.ndarray) -> int:
    """One number for a whole set, as a signed 64-bit value."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    flip, times, place = _hashing(bands)
    values = np.full(bands * BAND_ROWS, 0xFFFFFFFF, np.uint32)
    top = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(top), 1024):
        np.minimum(values, ((top[at:at + 1024, None] ^ flip) * times).min(0), out=values)
    parts = mix((values.astype(np.uint64) + np.uint64(1)) * place).reshape(bands, BAND_ROWS)
    return mix(parts.sum(1, dtype=np.uint64)).astype(np.int64)


def odd_sketch(shingles: np.ndarray) -> tuple[int, bytes]:
    """Number of samples (the least hash of each bin) and the parity bitmap of them."""
    bins = shingles >> np.uint64(64 - SAMPLE_BITS)
    least = shingles[np.diff(bins, prepend=np.uint64(1 << SAMPLE_BITS)) != 0]
    parity = np.bincount((least % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return len(least), np.packbits(parity.astype(np.uint8)).tobytes()


def _signatures(words: int, n_bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, node, bands, samples, sketch = [], [], [], [], []
            for s in shingle_sets(batch.column(1), words):
                size.append(len(s))
                node.append(node_of(s))
                bands.append(band_keys(s, n_bands))
                n, bits = odd_sketch(s)
                samples.append(n)
                sketch.append(bits)
            flat = np.concatenate(bands) if bands else np.zeros(0, np.int64)
            offsets = pa.array(np.arange(len(size) + 1) * n_bands, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(node, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(flat)), pa.array(samples, pa.int32()),
                 pa.array(sketch, pa.binary())],
                ["doc_id", "n_shingles", "node", "bands", "samples", "sketch"])
    return run


def linked(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that join the groups of ``count`` members under ``near``.

    ``near(member, others)`` tells which of the others are linked to it. Each
    member is compared only with those not reached yet.
    """
    edges, left = [], np.arange(1, count)
    root, front = 0, [0]
    while True:
        while front and len(left):
            hit = near(front.pop(), left)
            edges += [(root, int(k)) for k in left[hit]]
            front += left[hit].tolist()
            left = left[~hit]
        if not len(left):
            return edges
        root, front, left = int(left[0]), [int(left[0])], left[1:]


def sketch_matcher(similarity: float, sizes: np.ndarray, samples: np.ndarray,
                   sketches: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Whether two sketches agree with the given similarity, five deviations allowed.

    Three things vary: how many bins the union fills, how many of their samples
    are common, and how many differing samples meet in one bit of the bitmap.
    """
    bins = 1 << SAMPLE_BITS

    def near(one: int, others: np.ndarray) -> np.ndarray:
        odd = np.bitwise_count(sketches[others] ^ sketches[one]).sum(1, dtype=np.int64)
        share = np.maximum(1 - 2 * odd / SKETCH_BITS, 1e-3)
        common = (samples[others] + samples[one] + SKETCH_BITS / 2 * np.log(share)) / 2
        total = (sizes[others] + sizes[one]) / (1 + similarity)
        empty = np.exp(-total / bins)
        filled = bins * (1 - empty)
        differ = 2 * (1 - similarity) * filled
        even = np.exp(-2 * differ / SKETCH_BITS)
        variance = (similarity ** 2 * bins * empty * (1 - (1 + total / bins) * empty)
                    + similarity * (1 - similarity) * filled * (1 - filled / total)
                    + (SKETCH_BITS / 4 * (1 / even ** 2 - 1) - differ) / 4)
        return common >= similarity * filled - 5 * np.sqrt(variance) - 3
    return near


def shingle_matcher(percent: int, sets: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
    """Whether the intersection is at least ``percent`` per cent of the union, counted exactly."""
    sizes = np.array([len(s) for s in sets])
    known, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.split(numbers, np.cumsum(sizes)[:-1])
    mark = np.zeros(len(known), bool)
    cache: dict[str, np.ndarray] = {}

    def near(one: int, others: np.ndarray) -> np.ndarray:
        if cache.get("others") is not others:
            cache.update(others=others, flat=np.concatenate([rows[k] for k in others]),
                         starts=np.concatenate([[0], np.cumsum(sizes[others])[:-1]]))
        mark[rows[one]] = True
        common = np.add.reduceat(mark[cache["flat"]], cache["starts"], dtype=np.int64)
        mark[rows[one]] = False
        return 100 * common >= percent * (sizes[others] + sizes[one] - common)
    return near


def _group_edges(matcher: Callable[[pa.StructArray], Callable]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            offsets, rows = groups.offsets.to_numpy(), groups.values
            nodes = rows.field("node").to_numpy()
            a, b = [], []
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                for x, y in linked(end - start, matcher(rows.slice(start, end - start))):
                    a.append(nodes[start + x])
                    b.append(nodes[start + y])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def _in_pairs_of_blocks(members: DataFrame, key: str, blocks: F.Column, *columns: str) -> DataFrame:
    """Lists of members so that any two of a key meet in at least one list of two blocks."""
    mine = F.pmod(F.xxhash64("node"), F.col("_blocks"))
    other = F.explode(F.when(F.col("_blocks") == 1, F.array(F.lit(0).cast("long")))
                      .otherwise(F.filter(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1),
                                          lambda k: k != F.col("_mine"))))
    return (members.withColumn("_blocks", blocks).withColumn("_mine", mine).withColumn("_other", other)
            .groupBy(key, F.least("_mine", "_other").alias("_i"), F.greatest("_mine", "_other").alias("_j"))
            .agg(F.collect_list(F.struct("node", *columns)).alias("members"))
            .where(F.size("members") > 1).select("members"))


def _alike_by_sketch(nodes: DataFrame, similarity: float) -> DataFrame:
    """Groups of nodes that may be linked: ``(node, component)``."""
    keyed = nodes.select("node", F.explode("bands").alias("key"))
    # stored, so that the join reads it through an exchange of its own and Spark can split a frequent key
    shared = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    members = keyed.join(shared, "key").join(nodes.select("node", "n_shingles", "samples", "sketch"), "node")

    def matcher(rows: pa.StructArray) -> Callable:
        bits = np.frombuffer(b"".join(rows.field("sketch").to_pylist()), np.uint64)
        return sketch_matcher(similarity, rows.field("n_shingles").to_numpy(), rows.field("samples").to_numpy(),
                              bits.reshape(len(rows), -1))

    groups = _in_pairs_of_blocks(members, "key", F.ceil(F.col("n") / NODES_PER_BLOCK),
                                 "n_shingles", "samples", "sketch")
    return components(groups.mapInArrow(_group_edges(matcher), "a long, b long"))


def _alike_by_shingles(docs: DataFrame, nodes: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """The real groups within ``groups``, from the full shingle sets of their texts."""
    totals = groups.join(nodes, "node").groupBy("component").agg(F.sum("n_shingles").alias("total"))
    members = stored(groups.join(nodes.select("node", "doc_id"), "node").join(totals, "component"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # repeated rows of one document give its set once
        for batch in batches:
            found = list(shingle_sets(batch.column(3), words))
            new = []
            for s, n in zip(found, batch.column(1).to_pylist()):
                new.append(n not in seen and node_of(s) == n)
                if new[-1]:
                    seen.add(n)
            same = pa.array(new, pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([s.tobytes() for s in found], pa.binary())],
                ["component", "node", "total", "shingles"]).filter(same)

    def matcher(rows: pa.StructArray) -> Callable:
        return shingle_matcher(percent, [np.frombuffer(s, np.uint64) for s in rows.field("shingles").to_pylist()])

    texts = likely_rows(docs.select("doc_id", "text"), "doc_id", members.select("doc_id"))
    full = (members.join(texts, "doc_id").select("component", "node", "total", "text")
            .mapInArrow(sets, "component long, node long, total long, shingles binary"))
    lists = _in_pairs_of_blocks(full, "component", F.ceil(F.col("total") / SHINGLES_PER_BLOCK), "shingles")
    return components(lists.mapInArrow(_group_edges(matcher), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets overlap by at least ``percent`` per cent.

    ``docs`` has ``doc_id`` and ``text``. Returns per row ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept`` (true for that document). A document with fewer than
    ``words`` words has its whole word sequence as its one shingle. NULL, empty
    and blank texts have no shingles and link to nothing. Repeated rows each
    keep a row. A row without ``doc_id`` is linked to nothing and is kept, with
    a NULL ``component_id``.
    """
    prepare(docs.sparkSession)
    signatures = stored(docs.select("doc_id", "text").mapInArrow(_signatures(words, band_count(percent / 100)), SIGNATURE_SCHEMA))
    nodes = stored(signatures.where("doc_id is not null and n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"),
        *[F.first(c).alias(c) for c in ("n_shingles", "bands", "samples", "sketch")]))
    groups = _alike_by_sketch(nodes, percent / 100)
    real = _alike_by_shingles(docs, nodes, groups, words, percent)
    placed = nodes.select("node", "doc_id").join(real, "node")
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = (nodes.select("node", F.col("doc_id").alias("own"))
             .join(placed.join(smallest, "component").select("node", "component_id"), "node", "left")
             .select("node", F.coalesce("component_id", "own").alias("component_id")))
    out = signatures.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id"))) \
        .otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
