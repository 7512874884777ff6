"""Packing of tokenized documents into training sequences of a fixed length.

Only how many pieces there are of each length matters for the plan, so it is made
from a table of at most ``capacity`` counts. First the reduction of Martello and
Toth fixes small sets that are at least as good as any other set with their longest
piece: two that fill a sequence, a piece that nothing else fits beside, and the best
one or two partners where no more can fit. The rest goes best-fit by decreasing
length. The plan says, for the n-th piece of a length, its sequence and place; all
pieces are then numbered within their lengths and placed in parallel.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.storage import prepare, stored
from riskframe.llm.tokens import cached_tokenizer
from riskframe.session import default_parallelism

#: Sequences with the same contents: how many, and ``(length, copies)`` in order.
Group = tuple[int, tuple[tuple[int, int], ...]]


def reduce_by_dominance(counts: list[int], capacity: int) -> list[Group]:
    """Fix dominating sets and take them out of ``counts`` (number of pieces by length)."""
    fixed: list[Group] = []

    def fits(limit: int) -> int:
        """The greatest length up to ``limit`` that is left, or 0."""
        while limit > 0 and not counts[limit]:
            limit -= 1
        return max(limit, 0)

    def fix(*lengths: int) -> None:
        need = {x: lengths.count(x) for x in lengths}
        n = min(counts[x] // k for x, k in need.items())
        for x, k in need.items():
            counts[x] -= n * k
        fixed.append((n, tuple(need.items())))

    for longest in range(capacity, 0, -1):
        while counts[longest]:
            room = capacity - longest
            counts[longest] -= 1
            smallest, taken = [], 0
            for x in range(1, room + 1):
                take = min(counts[x], 3 - len(smallest))
                smallest += [x] * take
                if len(smallest) == 3 or sum(smallest) > room:
                    break
            one = fits(room)
            two = half = 0
            if one:
                counts[one] -= 1
                two = fits(room - one)
                counts[one] += 1
                half = fits(room // 2)
                if half and half == one and counts[half] < 2:
                    half = fits(half - 1)
            counts[longest] += 1
            if not one:
                fix(longest)
            elif one == room or len(smallest) < 2 or sum(smallest[:2]) > room:
                fix(longest, one)
            elif two and two >= half and (len(smallest) < 3 or sum(smallest) > room):
                fix(longest, one, two)
            else:
                break
    return fixed


def best_fit(counts: list[int], capacity: int) -> list[Group]:
    """Pack all of ``counts``, longest first, each into the fullest sequence with room."""
    open_groups: dict[int, list[Group]] = {capacity: []}
    gaps: list[int] = []

    def put(n: int, gap: int, contents: tuple) -> None:
        if n:
            if not open_groups.setdefault(gap, []):
                insort(gaps, gap)
            open_groups[gap].append((n, contents))

    for length in range(capacity, 0, -1):
        left = counts[length]
        while left:
            at = bisect_left(gaps, length)
            gap = gaps[at] if at < len(gaps) else capacity
            if at < len(gaps):
                n, contents = open_groups[gap].pop()
                if not open_groups[gap]:
                    gaps.pop(at)
            else:
                n, contents = left, ()
            each = min(gap // length, left)
            used = min(n, left // each)
            left -= used * each
            put(used, gap - each * length, (*contents, (length, each)))
            if contents:
                put(n - used, gap, contents)
    return [group for groups in open_groups.values() for group in groups]


def packing_plan(counts: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, as ranges of their numbers.

    Piece ``n`` of a length, counted from 0, is in the last range with
    ``first <= n`` of that length. There it has sequence
    ``sequence + (n - first) // each`` and follows the pieces before it.
    """
    left = [counts.get(k, 0) for k in range(capacity + 1)]
    groups = reduce_by_dominance(left, capacity) + best_fit(left, capacity)
    ranges, used, sequence = [], dict.fromkeys(counts, 0), 0
    for n, contents in groups:
        offset = 0
        for length, each in contents:
            ranges.append((length, used[length], each, sequence, offset))
            used[length] += n * each
            offset += length * each
        sequence += n
    table = np.array(sorted(ranges), np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "each", "sequence", "offset"), table.T))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Cut each tokenized document into pieces of at most ``capacity`` ids.

    Only a document longer than that is cut, and only its first piece may be
    shorter. Every document ends with ``end_id``, so NULL and empty texts have
    one id.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = cached_tokenizer(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"]) if rows else batch.slice(0, 0)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document of ``docs`` (``doc_id``, ``text``) in sequences of ``capacity`` ids.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Returns one row per piece: ``doc_id, piece, start`` (ids of the document
    before it), ``length, ids_crc32``, the ``sequence_id`` and the ``offset``
    there. Repeated rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    prepare(spark)
    parts = default_parallelism(spark)
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id)
                    .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int")))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    plan = packing_plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    keys = plan["length"] << 48 | plan["first"]
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    local = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    numbered = pieces.withColumn("number", local - 1).join(starts, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            at = np.searchsorted(keys, length << 48 | number, "right") - 1
            n, each = number - plan["first"][at], plan["each"][at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(plan["sequence"][at] + n // each), pa.array(plan["offset"][at] + n % each * length)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
