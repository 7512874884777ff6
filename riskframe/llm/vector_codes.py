"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are fitted in rounds over all vectors, in whole numbers, so that every run
and every partitioning gives the same codes. A round costs little after the first, by
adaptive distance bounds: with each part are kept its ``b`` + 1 closest entries, lower
bounds of the distances to all but the assigned one, in order, and one outer bound for
all entries that are not listed. When entries move, the bounds shrink by as much. A part
whose distance to its own entry is below all bounds keeps it unseen; otherwise the listed
entries, or all of them if the outer bound is reached as well, are compared in whole
numbers. After each round, ``b`` falls to what nearly all parts needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import Rewritten, prepare

#: Components become whole numbers of this fraction.
SCALE = 4096
#: Vectors with a larger component have no code; squared distances stay below 2 ** 63.
LARGEST = 65_536
#: Of the parts that the listed entries settle, the share that a shorter list may leave to a full comparison.
UNSETTLED = 0.02


def whole_numbers(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows with a usable vector, and their scaled components, rounded down."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().fill_null(0).to_numpy()
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    bad = np.concatenate([[0], np.cumsum(~(np.abs(flat) <= LARGEST))])
    rows = np.flatnonzero((sizes > 0) & (bad[cuts[1:]] == bad[cuts[:-1]]))
    numbers = np.floor(np.where(np.abs(flat) <= LARGEST, flat, 0) * SCALE).astype(np.int64)
    return rows, [numbers[cuts[r]:cuts[r + 1]] for r in rows]


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each point to its row of entries (points x listed entries)."""
    return ((points[:, None] - entries) ** 2).sum(2)


def _below(distance: np.ndarray) -> np.ndarray:
    """A 32-bit number that is surely not above the distance."""
    return (np.maximum(distance, 0) * (1 - 1e-6)).astype(np.float32)


def reassign(points: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, low: np.ndarray,
             b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entries after the codebook moved: new ``near``, ``low``, squared distances, and bounds needed.

    ``near`` lists entries, the assigned one first; ``low`` has a bound for each
    other one listed and the outer bound. Of equally near entries, the first wins.
    """
    k, listed = len(book), near.shape[1]
    low = np.concatenate([low[:, :-1] - moved[near[:, 1:]], low[:, -1:] - moved.max(initial=0)], 1)
    low = np.minimum.accumulate(low[:, ::-1], 1)[:, ::-1]
    own = squared_distances(points, book[near[:, :1]])[:, 0]
    needed = (low <= (np.sqrt(own) * (1 + 1e-6))[:, None]).sum(1)
    near = near.copy()
    some = np.flatnonzero((needed > 0) & (needed < listed))
    exact = squared_distances(points[some], book[near[some]])
    order = np.lexsort((near[some], exact), axis=1)
    near[some], exact = np.take_along_axis(near[some], order, 1), np.take_along_axis(exact, order, 1)
    own[some], low[some, :-1] = exact[:, 0], np.sqrt(exact[:, 1:])
    # shorter lists: the outer bound takes over what is no longer listed
    keep = min(b + 1, k)
    if keep < listed:
        low = np.concatenate([low[:, :keep - 1], low[:, keep - 1:].min(1, keepdims=True)], 1)
        near = near[:, :keep]
    every = np.flatnonzero(needed >= listed)
    exact = squared_distances(points[every], book[None])
    order = np.argsort(exact, axis=1, kind="stable")
    exact = np.take_along_axis(exact, order, 1)
    near[every], own[every] = order[:, :near.shape[1]], exact[:, 0]
    outer = np.sqrt(exact[:, near.shape[1]:near.shape[1] + 1]) if near.shape[1] < k else np.full((len(every), 1), np.inf)
    low[every] = np.concatenate([np.sqrt(exact[:, 1:near.shape[1]]), outer], 1)
    return near, _below(low), own, needed


def _lists(values: np.ndarray) -> pa.ListArray:
    """A matrix as one list per row."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, vectors = whole_numbers(batch.column(0))
        flat = np.concatenate(vectors) if vectors else np.zeros(0, np.int64)
        cuts = np.cumsum([0, *map(len, vectors)])
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(flat)), *(c.take(pa.array(rows)) for c in batch.columns[1:])],
            ["vector", *batch.schema.names[1:]])


class _Round:
    """The step of one round over stored parts: ``sizes`` holds each part's ``b`` before and after it."""

    def __init__(self, books: np.ndarray, moved: np.ndarray, sizes: list[tuple[int, int]]) -> None:
        self.books, self.moved, self.sizes = books, moved, sizes

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, k = self.books.shape[:2]
        for batch in batches:
            points = _matrix(batch.column("vector")).reshape(len(batch), parts, -1)
            first = batch.schema.get_field_index("near") < 0
            near, low = (None, None) if first else (_matrix(batch.column("near")), _matrix(batch.column("low")))
            out: list[tuple] = []
            at = 0
            for p, (b, new_b) in enumerate(self.sizes):
                listed = min(b + 1, k)
                mine = (np.zeros((len(batch), listed), np.int16), np.zeros((len(batch), listed), np.float32)) if first \
                    else (near[:, at:at + listed], low[:, at:at + listed])
                at += listed
                out.append(reassign(points[:, p], self.books[p], self.moved[p], *mine, new_b))
            new_near, new_low, own, needed = zip(*out)
            columns = {"vector": batch.column("vector"), "near": _lists(np.concatenate(new_near, 1).astype(np.int16)),
                       "low": _lists(np.concatenate(new_low, 1)),
                       "code": pa.array([row.tobytes() for row in np.stack([n[:, 0] for n in new_near], 1).astype(np.uint8)], pa.binary()),
                       "needed": _lists(np.stack(needed, 1).astype(np.int16)),
                       "error": pa.array(np.sum(own, 0, dtype=np.int64))}
            rest = [n for n in batch.schema.names if n not in columns]
            yield pa.RecordBatch.from_arrays([*columns.values(), *(batch.column(n) for n in rest)], [*columns, *rest])


def _sums(parts: int, k: int):
    """Per batch: for each part and entry the sum of each position and the count, and how many bounds were needed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(0)).reshape(len(batch), parts, -1)
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, parts)
            needed = _matrix(batch.column(2))
            rows = []
            for p in range(parts):
                chosen = (codes[:, p] == np.arange(k)[:, None]).astype(np.int64)
                totals = np.concatenate([chosen @ points[:, p], chosen.sum(1, keepdims=True)], 1)
                rows += [(p, e, i, int(t)) for (e, i), t in np.ndenumerate(totals) if totals[e, -1]]
                rows += [(p, -1, i, int(t)) for i, t in enumerate(np.bincount(needed[:, p])) if t]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4,
                                             ["part", "entry", "position", "total"])
    return run


def fit_codes(vectors: DataFrame, *carried: str, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to all vectors and encode each: the coded rows and the codebooks (part, entry, position).

    ``vectors`` has ``vec_id`` and ``embedding``. The rows returned have
    ``vec_id``, the columns named in ``carried``, ``code`` (binary, one byte per
    part) and ``error`` (the squared distance to the coded vector, in units of
    1/4096). Codebooks begin with the vectors of smallest ``vec_id``; there are
    fewer entries than asked for if there are fewer vectors. Entries that no
    part uses stay as they are. Left out are NULL and empty vectors, those with
    a NULL, non-finite or very large component (beyond 65,536), and those whose
    length is not the most frequent one (the larger of two) that ``parts``
    divides. Repeated rows and rows without ``vec_id`` count and keep a row each.
    """
    spark = vectors.sparkSession
    prepare(spark)
    columns = ["vec_id", *carried]
    kept = vectors.select(F.col("embedding"), *columns)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[1:])
    table = Rewritten()
    numbers = table.write(kept.mapInArrow(_numbers, f"vector array<long>, {fields}"))
    length = (numbers.groupBy(F.size("vector").alias("n")).count().where(F.col("n") % parts == 0)
              .orderBy(F.desc("count"), F.desc("n")).first())
    width = length.n if length else parts
    numbers = numbers.where(F.size("vector") == width)
    first = numbers.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    k = len(first)
    schema = f"vector array<long>, near array<short>, low array<float>, code binary, needed array<short>, error long, {fields}"
    if not k:
        return numbers.mapInArrow(lambda batches: iter(()), schema).select(*columns, "code", "error"), books

    state, moved, sizes = numbers, np.zeros((parts, k)), [(max(2, k // 4),) * 2] * parts
    for _ in range(rounds):
        state = table.write(state.mapInArrow(_Round(books, moved, sizes), schema))
        totals = (state.select("vector", "code", "needed")
                  .mapInArrow(_sums(parts, k), "part long, entry long, position long, total long")
                  .groupBy("part", "entry", "position").agg(F.sum("total").alias("total")).collect())
        before, books = books, books.copy()
        sums = {(r.part, r.entry, r.position): r.total for r in totals}
        for p, e in {(p, e) for p, e, _ in sums if e >= 0}:
            count = sums[p, e, width // parts]
            books[p, e] = [sums[p, e, i] // count for i in range(width // parts)]
        moved = np.sqrt(((books - before) ** 2).sum(2)) * (1 + 1e-6)
        sizes = [(b, _next_size(b, k, {i: n for (q, e, i), n in sums.items() if q == p and e < 0})) for p, (_, b) in enumerate(sizes)]
    return table.write(state.mapInArrow(_Round(books, moved, sizes), schema).select(*columns, "code", "error")), books


def _next_size(b: int, k: int, needed: dict[int, int]) -> int:
    """How many bounds to keep, when ``needed`` counts the parts that had to go so deep (past ``b``: to all entries)."""
    settled = {depth: n for depth, n in needed.items() if depth <= b}
    if not sum(settled.values()):
        return b
    enough = next(d for d in range(b + 1) if sum(n for depth, n in settled.items() if depth > d) <= UNSETTLED * sum(settled.values()))
    return min(b, max(enough, k // 8, 1))
