"""Vectorised word and shingle hashes of Arrow text columns.

Words are runs of characters other than ASCII white space, compared as they
stand. All functions work on the raw UTF-8 bytes of a whole column, so Python
never handles single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 600_000
#: Longer words are hashed apart, byte by byte.
SHORT_WORD = 16
_U = np.uint64
_PLACES = np.random.default_rng(7).integers(0, 2**63, 4096, dtype=np.uint64) * _U(2) + _U(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a column into row ranges of about ``size`` bytes: first row, end row, bytes, offsets."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def text_lists(column: pa.Array) -> Iterator[list[str]]:
    """The texts of a column as lists of Python strings of about ``CHUNK_BYTES`` bytes each; null counts as empty."""
    _, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield column.slice(first, end - first).fill_null("").to_pylist()
        first = end


def words(data: np.ndarray, offsets: np.ndarray,
          inner: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each row (with the total at the end).

    ``inner`` marks the bytes that belong to words; by default all but ASCII white space.
    """
    if inner is None:
        inner = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inner.copy(), inner.copy()
    begins[1:] &= ~inner[:-1] | edge[1:-1]
    ends[:-1] &= ~inner[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, summed up place by place for short words."""
    lengths = ends - starts
    total = lengths.astype(np.uint64)
    left = np.flatnonzero(lengths <= SHORT_WORD)
    for place in range(SHORT_WORD):
        left = left[lengths[left] > place]
        total[left] += (data[starts[left] + place].astype(np.uint64) + _U(1)) * _PLACES[place]
    long = np.flatnonzero(lengths > SHORT_WORD)
    if len(long):
        first = np.cumsum(lengths[long]) - lengths[long]
        place = np.arange(int(lengths[long].sum())) - np.repeat(first, lengths[long])
        byte = data[place + np.repeat(starts[long], lengths[long])].astype(np.uint64) + _U(1)
        total[long] += np.add.reduceat(byte * _PLACES[place & 4095] + (place >> 12).astype(np.uint64), first)
    return mix(total)


def shingles(hashes: np.ndarray, word_offsets: np.ndarray,
             size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, the row of each and the number of its first word.

    A row with fewer words has one shingle of all its words; a row without
    words has none.
    """
    counts = np.diff(word_offsets)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - word_offsets[:-1][row]
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        total += np.where(place + k < counts[row], padded[k:k + len(hashes)], _U(0)) * _PLACES[k + 1]
    full = place <= np.maximum(counts[row] - size, 0)
    return mix(total[full]), row[full], np.flatnonzero(full)
