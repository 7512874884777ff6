"""Vectorised word splitting and hashing of whole batches of texts.

A batch of texts is one byte buffer with offsets. Words are found with array
operations over the buffer, and each word gets a 64-bit polynomial hash taken
from one running sum, so no Python code runs per word. Texts are handled in
runs of about ``CHUNK_BYTES``; a longer text is one run of its own.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
#: Caches of other tasks of this process. Spark reuses Python processes, so hashing empties them first.
KEPT_BETWEEN_TASKS: list[dict] = []
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[0x41:0x5B] = _BYTE_VALUE[0x61:0x7B]

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Everything in ASCII but letters and digits separates words.
NOT_WORD = np.zeros(256, bool)
NOT_WORD[:0x80] = True
NOT_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False


class Words(NamedTuple):
    """Words of a run of texts, in order.

    ``first`` is the run's first text in the batch, ``counts`` has each text's
    number of words, ``begins`` and ``ends`` are the words' bytes in ``data``
    (ends exclusive), and ``cuts`` has the texts' bounds in ``data``.
    """

    first: int
    counts: np.ndarray
    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    cuts: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of the base and of its inverse, grown to the longest run seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * CHUNK_BYTES)
            factors = np.full(size, _BASE, np.uint64)
            factors[0] = 1
            up = np.cumprod(factors, dtype=np.uint64)
            factors[1:] = _INVERSE
            down = np.cumprod(factors, dtype=np.uint64)
            if size > 2 * CHUNK_BYTES:
                return up, down
            self.up, self.down = up, down
        return self.up, self.down


_POWERS = _Powers()


def range_hashes(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each range ``values[first:end]`` that depends on the values and their order only."""
    up, down = _POWERS.get(len(values) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * up[:len(values)], dtype=np.uint64)])
    return mix((sums[end] - sums[first]) * down[first])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its offsets; NULL texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def runs(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of whole texts of about CHUNK_BYTES bytes."""
    start, n = 0, len(offsets) - 1
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
        end = min(n, max(start + 1, end))
        yield start, end
        start = end


def byte_values(data: np.ndarray) -> np.ndarray:
    """The number that stands for each byte in a hash, the same for A-Z as for a-z."""
    return _BYTE_VALUE[data]


def word_hashes(texts: pa.Array, separators: np.ndarray) -> Iterator[Words]:
    """Hash the words of every text, with A-Z taken as a-z."""
    for cache in filter(None, KEPT_BETWEEN_TASKS):
        cache.clear()
        gc.collect()
    data, offsets = text_buffer(texts)
    for start, end in runs(offsets):
        raw = data[offsets[start]:offsets[end]]
        cuts = offsets[start:end + 1] - offsets[start]
        if not len(raw):
            none = np.zeros(0, np.int64)
            yield Words(start, np.zeros(end - start, np.int64), none.astype(np.uint64), none, none, cuts, raw)
            continue
        inside = ~separators[raw]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        edges = cuts[(cuts > 0) & (cuts < len(raw))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        yield Words(start, np.diff(np.searchsorted(first, cuts)), range_hashes(byte_values(raw), first, last),
                    first, last, cuts, raw)
