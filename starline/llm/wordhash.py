"""Word and word n-gram hashes of a batch of texts, computed with array operations.

Words are runs of bytes other than ASCII white space (space, tab to carriage
return); ASCII capitals count as small letters.  A hash has 64 bits, so two
different n-grams of one comparison are taken for equal about once in 10**19.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CHUNK_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_RADIX = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _RADIX, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def chunks(column: pa.Array, max_bytes: int = MAX_CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column whose texts hold about max_bytes; a longer text stands alone."""
    ends = np.cumsum(_byte_lengths(column))
    start, base = 0, 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield start, stop
        start, base = stop, int(ends[stop - 1])


def _byte_lengths(column: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all rows, in order, and the offsets of each row's words in them."""
    # A space after every text keeps the last word of a row apart from the next row's first.
    spaced = pc.binary_join_element_wise(pc.fill_null(column, ""), "", " ")
    row_end = np.cumsum(_byte_lengths(spaced))
    data = np.frombuffer(spaced.buffers()[2] or b"", dtype=np.uint8)[: row_end[-1] if len(row_end) else 0]
    gap = _SPACE[data]
    edge = np.flatnonzero(np.diff(gap, prepend=True))
    starts, ends = edge[0::2], edge[1::2]
    offsets = np.concatenate([[0], np.searchsorted(starts, row_end)])
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), offsets
    letters = data[~gap]
    size = ends - starts
    first = np.concatenate([[0], np.cumsum(size)[:-1]])
    place = np.arange(len(letters)) - np.repeat(first, size)
    value = _BYTE[_LOWER[letters]] * _powers(int(size.max()))[place]
    return mix(np.add.reduceat(value, first)), offsets


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hashes of all runs of n words (of the whole sequence if it is shorter; none if it is empty)."""
    if not len(words):
        return words
    size = min(n, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = total * _RADIX + words[k : len(words) - size + 1 + k]
    return mix(total)
