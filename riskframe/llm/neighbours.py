"""Nearest vectors by collision counting on sorted projections.

Vectors are scaled to length one and kept in blocks. Each block is sorted along many
random directions. For a query, a window around its own projection opens on every
direction and widens step by step; a vector collides once per direction whose window
holds it. Widening stops when enough vectors have collided on ``MIN_COLLISIONS`` of
the directions, and all of those are compared exactly. When even the widest windows
find too few, the whole block is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.storage import prepare, stored

DIRECTIONS = 128
#: Share of the directions on which a vector must collide to be compared.
MIN_COLLISIONS = 0.75
#: Share of a block that is compared before the windows stop widening.
COMPARED = 0.1
#: Half the width of the windows, step by step; projections have a deviation of about 1.
WIDTHS = 0.9 * 1.15 ** np.arange(8)
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 16_384, 1024


def valid_vectors(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Usable vectors by length: the length, their places in the column and their values.

    NULL and zero vectors and those with a NULL or non-finite component are left out.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().fill_null(0).to_numpy()
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        values = flat[starts[rows, None] + np.arange(size)]
        good = np.isfinite(values).all(1) & (values != 0).any(1)
        if good.any():
            yield size, rows[good], values[good]


def _blocks(rows_per_block: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, values = (np.concatenate(x) for x in zip(*held.pop(size)))
            rows = np.column_stack([ids.view(np.float64), values])
            first = np.sort(np.unique(rows.view(f"V{rows.itemsize * rows.shape[1]}").ravel(), return_index=True)[1])
            ids, values = ids[first], values[first]  # repeated rows would crowd others out of the nearest
            return pa.RecordBatch.from_pylist(
                [{"size": size, "ids": ids[k:k + rows_per_block].tobytes(), "vectors": values[k:k + rows_per_block].tobytes()}
                 for k in range(0, len(ids), rows_per_block)],
                pa.schema([("size", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))

        for batch in batches:
            ids = batch.column(0).to_numpy()
            for size, rows, values in valid_vectors(batch.column(1)):
                held.setdefault(size, []).append((ids[rows], values))
                if sum(len(x) for x, _ in held[size]) >= rows_per_block:
                    yield block(size)
        for size in list(held):
            yield block(size)
    return run


class SortedBlock:
    """A block of vectors, sorted along random directions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(1))
        self.directions = np.random.default_rng(11).standard_normal((vectors.shape[1], DIRECTIONS))
        places = ((vectors / self.norms[:, None]) @ self.directions).T
        order = np.argsort(places, axis=1, kind="stable")
        self.sorted = np.take_along_axis(places, order, axis=1)
        self.ranks = np.empty(order.shape, np.uint16)
        np.put_along_axis(self.ranks, order, np.arange(len(ids), dtype=np.uint16)[None, :], axis=1)

    def windows(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First rank and number of ranks of each query's window, by query, width and direction."""
        at = queries @ self.directions
        first = np.empty((len(queries), len(WIDTHS), DIRECTIONS), np.uint16)
        count = np.empty_like(first)
        for d, places in enumerate(self.sorted):
            first[:, :, d] = low = np.searchsorted(places, at[:, d, None] - WIDTHS)
            count[:, :, d] = np.searchsorted(places, at[:, d, None] + WIDTHS, "right") - low
        return first, count

    def candidates(self, first: np.ndarray, count: np.ndarray, enough: int) -> np.ndarray:
        """Rows that collide on enough directions, from the least width that gives ``enough`` of them."""
        for low, size in zip(first, count):
            inside = self.ranks - low[:, None] < size[:, None]
            hits = np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8)
            found = np.flatnonzero(hits >= MIN_COLLISIONS * DIRECTIONS)
            if len(found) >= enough:
                return found
        return np.arange(len(self.ids))

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id, and ids and cosines of the ``k`` nearest found, without the query itself."""
        norms = np.sqrt((queries * queries).sum(1))
        for query_id, query, norm, first, count in zip(query_ids.tolist(), queries, norms, *self.windows(queries / norms[:, None])):
            rows = self.candidates(first, count, k + 1 + int(COMPARED * len(self.ids)))
            rows = rows[self.ids[rows] != query_id]
            scores = (self.vectors[rows] * query).sum(1) / (self.norms[rows] * norm)
            best = np.lexsort([self.ids[rows], -scores])[:k]
            yield query_id, self.ids[rows[best]], scores[best]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple[bytes, SortedBlock] | None = None
        for batch in batches:
            for i in range(len(batch)):
                size = batch["size"][i].as_py()
                if size != batch["query_size"][i].as_py():
                    continue
                ids, vectors, query_ids, queries = (batch[c][i].as_py() for c in ("ids", "vectors", "query_ids", "queries"))
                if known is None or known[0] != ids:
                    known = ids, SortedBlock(np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, size))
                out = list(known[1].nearest(np.frombuffer(query_ids, np.int64), np.frombuffer(queries).reshape(-1, size), k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in out], [len(f) for _, f, _ in out]).astype(np.int64)),
                     pa.array(np.concatenate([f for _, f, _ in out])), pa.array(np.concatenate([s for _, _, s in out]))],
                    ["query_id", "vec_id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors nearest to each query by cosine: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``; a query is never its own
    neighbour. Equal scores rank by smaller ``vec_id``. Vectors that are NULL,
    zero, or hold a NULL or non-finite component take no part, nor do rows without
    ``vec_id``; vectors of different lengths are never compared. Repeated rows
    count once.
    """
    prepare(vectors.sparkSession)
    fields = [F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")]
    schema = "size int, ids binary, vectors binary"
    data = stored(vectors.where("vec_id is not null").select(*fields).mapInArrow(_blocks(VECTORS_PER_BLOCK), schema))
    asked = queries.where("vec_id is not null").select(*fields)
    asked = stored(asked.repartition(-(-max(1, asked.count()) // QUERIES_PER_BLOCK)).mapInArrow(_blocks(QUERIES_PER_BLOCK), schema)
                   .select(F.col("size").alias("query_size"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")))
    found = data.crossJoin(asked).mapInArrow(_search(k), "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
