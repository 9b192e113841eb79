"""Whole texts as NumPy arrays inside Arrow tasks.

Arrow hands a task its texts as one UTF-8 buffer with offsets. The helpers
here work on that buffer, a few megabytes at a time, without making a Python
string for every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: What separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
WORD = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 21

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one more for the end).

    A null counts as an empty text.
    """
    column = column.fill_null("").cast(pa.large_binary())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts (first, past the last) of about ``size`` bytes; a longer text is alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (one-to-one)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[ord(c) for c in SPACES]] = True


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, in order, and where each text's words start.

    Equal words have equal hashes in every task and run.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:n]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers = np.full(n, _MULTIPLIER, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    powers *= data.astype(np.uint64) + np.uint64(1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(powers, out=sums[1:])
    back = np.full(n, _INVERSE, np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    words = mix((sums[end] - sums[begin]) * back[begin])
    return words, np.searchsorted(begin, offsets)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct runs of ``width`` words of one text, as sorted hashes.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    if len(words) == 0:
        return words
    n = max(len(words) - width + 1, 1)
    take = min(width, len(words))
    total = np.full(n, take, np.uint64)
    for k in range(take):
        total = total * np.uint64(_MULTIPLIER) + words[k:k + n]
    return np.unique(mix(total))
