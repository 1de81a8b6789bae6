"""Hashing whole columns of text at once, on their packed UTF-8 bytes.

An Arrow string column is one run of bytes and a list of offsets. The helpers
here hash every word or every stretch of such a column with a handful of numpy
passes, so that no task loops over words in Python."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)

#: White space of ASCII, and the same without regard to the case of A-Z.
ASCII_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def packed(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset of each text; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with at most ``most`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, first = np.cumsum(sizes, dtype=np.int64), 0
        while first < len(batch):
            before = total[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(total, before + most, "right")))
            yield batch.slice(first, last - first)
            first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each value's bits over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n + 1, base, np.uint64), np.full(n + 1, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Stretches:
    """64-bit hashes of any stretches of some bytes, each in constant time.

    With random odd ``base`` b and a random value t per byte, the sums
    ``t[x0] + t[x1] b + t[x2] b^2 ...`` of all prefixes give the hash of a
    stretch as a difference. ``fold_case`` treats A-Z as a-z. ``data`` may also
    hold a 64-bit hash for each word instead of bytes."""

    def __init__(self, data: np.ndarray, seed: int = 0, fold_case: bool = False):
        values = np.random.default_rng(seed + 1).integers(0, 1 << 64, 256, np.uint64)
        if fold_case:
            values[65:91] = values[97:123]
        base = (_BASE + 16 * seed) % (1 << 64)
        up, self.down = _powers(base, 1 << max(20, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        terms = values[data] if data.dtype == np.uint8 else mixed(data ^ values[0])
        np.cumsum(terms * up[: len(data)], out=self.sums[1:])

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of ``data[first:last]``, element by element."""
        h = (self.sums[last] - self.sums[first]) * self.down[first]
        return mixed(h + (last - first).astype(np.uint64) * _MIX)


def words(data: np.ndarray, ends: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last offset of every word, and the first word of each text.

    ``between`` marks the byte values that separate words; words never cross
    texts. The third array has one more entry than there are texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]
    opens[edges] |= inside[edges + 1]
    closes[edges - 1] |= inside[edges]
    first = np.flatnonzero(opens)
    return first, np.flatnonzero(closes) + 1, np.searchsorted(first, ends)


def counted_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``words`` as a word count has them: between ASCII white space, and each
    Chinese or Japanese character by itself, as these stand without spaces."""
    first, last, begins = words(data, ends, ASCII_SPACE)
    alone = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))  # U+3000 to U+9FFF, three bytes each
    if len(alone):
        edges = np.union1d(alone, alone + 3)
        word = np.searchsorted(first, edges, "right") - 1
        edges = edges[(edges > first[word]) & (edges < last[word])]
        first, last = np.sort(np.concatenate([first, edges])), np.sort(np.concatenate([last, edges]))
        begins = np.searchsorted(first, ends)
    return first, last, begins


def hashed_words(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``packed``, with a hash for each word in place of the bytes."""
    data, ends = packed(column)
    first, last, begins = counted_words(data, ends)
    return Stretches(data).hashes(first, last), begins


def shingles(word_hashes: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's begin.

    A text with fewer words, but not none, has one shingle: all its words."""
    counts = np.diff(texts)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(begins[-1]) + np.repeat(texts[:-1] - begins[:-1], n)
    left = np.repeat(np.minimum(counts, size), n)
    h = np.zeros(len(at), np.uint64)
    for k in range(size):
        more = left > k
        nxt = mixed(h * _MIX + word_hashes[np.minimum(at + k, max(0, len(word_hashes) - 1))]) if len(at) else h
        h = np.where(more, nxt, h)
    return h, begins
