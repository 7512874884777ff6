"""Token ids of a corpus in compressed files that decode in parallel.

Ids are coded with a range variant of asymmetric numeral systems. A file is a row
of frames, each followed by a line feed. A frame has its documents' ids and lengths,
one frequency table, and blocks that share it:

    "RANS" | size of the rest (u64) | part, documents, symbols, blocks, table bits (u32 each)
    | ids of earlier frames of the part, ids of the frame (u64 each)
    | document ids (i64) | whether each id is known (u8) | document lengths (u32)
    | symbols (u32) | frequencies (u32)
    | per block: ids, lanes, words, CRC-32 of its ids (u32 each)
    | per block: final state of each lane (u64), words (u32)

All numbers are little-endian. Lane ``k`` of a block codes its ids ``k, k + lanes,
...``, so all lanes advance together in array operations, and a block needs nothing
from the ones before it. Parts hold ascending ranges of document ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.storage import prepare
from riskframe.llm.tokens import cached_tokenizer

FRAME_IDS, BLOCK_IDS, MAX_LANES = 1 << 22, 1 << 20, 4096
FRAMES_PER_FILE = 16
_HEAD = struct.Struct("<4sQIIIIIQQ")
_LOW, _WORD = np.uint64(1 << 31), np.uint64(32)


def frequency_table(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Frequencies of at least 1 that sum up to a power of two, and its exponent."""
    bits = max(12, int(len(counts)).bit_length() + 2)
    table = np.maximum(1, counts * (1 << bits) // counts.sum())
    rest = (1 << bits) - int(table.sum())
    order = np.argsort(-table, kind="stable")
    for k in order:
        if rest >= 0:
            break
        less = min(int(table[k]) - 1, -rest)
        table[k] -= less
        rest += less
    table[order[0]] += rest
    return table.astype(np.uint64), bits


def encode_block(symbols: np.ndarray, table: np.ndarray, starts: np.ndarray, bits: int, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Lane states and words for numbers of table entries."""
    states, words = np.full(lanes, _LOW), []
    room, shift = np.uint64(63 - bits), np.uint64(bits)
    for at in range((len(symbols) - 1) // lanes * lanes, -1, -lanes):
        s = symbols[at:at + lanes]
        f, x = table[s], states[:len(s)]
        full = x >= f << room
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        q = x // f
        states[:len(s)] = (q << shift) + (x - q * f) + starts[s]
    return states, np.concatenate(words[::-1])


def decode_block(n: int, states: np.ndarray, words: np.ndarray, table: np.ndarray, starts: np.ndarray,
                 slots: np.ndarray, bits: int) -> np.ndarray:
    """The ``n`` numbers of table entries that ``encode_block`` coded."""
    out, x, lanes, at = np.empty(n, np.int64), states.copy(), len(states), 0
    mask, shift = np.uint64((1 << bits) - 1), np.uint64(bits)
    for k in range(0, n, lanes):
        y = x[:min(lanes, n - k)]
        slot = y & mask
        s = slots[slot.astype(np.int64)]
        y = table[s] * (y >> shift) + slot - starts[s]
        need = np.flatnonzero(y < _LOW)
        y[need] = y[need] << _WORD | words[at:at + len(need)]
        x[:len(y)] = y
        out[k:k + len(y)] = s
        at += len(need)
    return out


def encode_frame(part: int, before: int, doc_ids: list[int | None], texts: list[bytes]) -> bytes:
    """One frame for documents given as little-endian 32-bit ids."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    counted = np.bincount(ids.astype(np.int64))  # ids stay below the size of a vocabulary
    symbols = np.flatnonzero(counted)
    counts = counted[symbols]
    numbers = (np.cumsum(counted > 0) - 1)[ids] if len(ids) else ids
    table, bits = frequency_table(counts) if len(ids) else (np.zeros(0, np.uint64), 0)
    starts = np.cumsum(table, dtype=np.uint64) - table
    index, data = [], []
    for at in range(0, len(ids), BLOCK_IDS):
        block = numbers[at:at + BLOCK_IDS]
        lanes = min(MAX_LANES, max(1, len(block) // 256))
        states, words = encode_block(block, table, starts, bits, lanes)
        index.append((len(block), lanes, len(words), zlib.crc32(ids[at:at + BLOCK_IDS])))
        data += [states.astype("<u8").tobytes(), words.tobytes()]
    body = b"".join([
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(), np.array([d is not None for d in doc_ids], "u1").tobytes(),
        np.array([len(t) // 4 for t in texts], "<u4").tobytes(), symbols.astype("<u4").tobytes(),
        table.astype("<u4").tobytes(), np.array(index, "<u4").tobytes(), *data])
    rest = _HEAD.size - 12 + len(body)
    return _HEAD.pack(b"RANS", rest, part, len(doc_ids), len(symbols), len(index), bits, before, len(ids)) + body


def frame_heads(data: memoryview) -> Iterator[tuple[int, tuple]]:
    """Where each frame of a file begins, and its head's fields."""
    at = 0
    while at < len(data):
        head = _HEAD.unpack_from(data, at)
        if head[0] != b"RANS":
            raise ValueError(f"no frame at byte {at}")
        yield at, head
        at += 12 + head[1] + 1


def decode_frame(data: memoryview, at: int, head: tuple) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, lengths and token ids of a frame; raises when a checksum fails."""
    _, _, _, docs, n_symbols, blocks, bits, _, total = head
    at += _HEAD.size

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, n, at)
        at += found.nbytes
        return found

    doc_ids, known, lengths = take("<i8", docs), take("u1", docs), take("<u4", docs)
    symbols, table = take("<u4", n_symbols), take("<u4", n_symbols).astype(np.uint64)
    index = take("<u4", 4 * blocks).reshape(-1, 4)
    starts, slots = np.cumsum(table, dtype=np.uint64) - table, np.repeat(np.arange(n_symbols), table.astype(np.int64))
    ids, done = np.empty(total, "<u4"), 0
    for n, lanes, n_words, checksum in index.tolist():
        states, words = take("<u8", lanes), take("<u4", n_words)
        ids[done:done + n] = symbols[decode_block(n, states, words, table, starts, slots, bits)]
        if zlib.crc32(ids[done:done + n]) != checksum:
            raise ValueError("the checksum of a block of token ids is wrong")
        done += n
    return [d if k else None for d, k in zip(doc_ids.tolist(), known.tolist())], lengths, ids


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write them to ``path`` by ascending ``doc_id``.

    ``end_id`` follows every document; NULL and empty texts have only that.
    Rows without a ``doc_id`` come first. Repeated rows are written as often as
    they occur.
    """
    prepare(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = cached_tokenizer(tokenizer).encode, TaskContext.get().partitionId()
        doc_ids, texts, size, before = [], [], 0, 0

        def frame() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([encode_frame(part, before, doc_ids, texts)], pa.binary())], ["frame"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(encode(text.as_py()) + end)
                size += len(texts[-1]) // 4
                if size >= FRAME_IDS:
                    yield frame()
                    doc_ids, texts, size, before = [], [], 0, before + size
        if doc_ids:
            yield frame()

    frames = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
              .mapInArrow(run, "frame binary"))
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", "\n") \
        .option("maxRecordsPerFile", FRAMES_PER_FILE).text(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of each document.

    ``ids`` are little-endian unsigned 32-bit integers. Only one total per
    part passes through the driver.
    """
    prepare(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [h for data in batch.column(0) for _, h in frame_heads(memoryview(data.as_buffer()))]
            yield pa.RecordBatch.from_arrays([pa.array([h[2] for h in heads], pa.int32()), pa.array([h[8] for h in heads], pa.int64())], ["part", "n"])

    sizes = files.mapInArrow(totals, "part int, n long").groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    starts = dict(zip([r["part"] for r in sizes], np.cumsum([0, *[r["n"] for r in sizes]]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column(0):
                data = memoryview(row.as_buffer())
                for at, head in frame_heads(data):
                    doc_ids, lengths, ids = decode_frame(data, at, head)
                    ends = np.cumsum(lengths, dtype=np.int64)
                    offsets = pa.array(np.append(0, 4 * ends).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, pa.int64()), pa.array(starts[head[2]] + head[7] + ends - lengths),
                         pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(ids)])],
                        ["doc_id", "start", "ids"])

    return files.mapInArrow(run, "doc_id long, start long, ids binary")
