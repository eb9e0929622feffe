"""Words and shingles of whole Arrow batches as numpy arrays.

A word is a run of characters other than blank, tab and line ends, with A to
Z lower-cased.  Words are known by 64-bit hashes that are equal on every
executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE = 1 << 20
SHINGLE = 5

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without nulls, and where each text starts and ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    text = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return text[at[0] : at[-1]], at - at[0]


def _word_cut(data: np.ndarray, begins: np.ndarray, at: int, stop: int) -> int:
    """The last place up to ``stop`` where no word is cut, or the first one beyond."""
    while stop < len(data):
        places = np.flatnonzero(_BLANK[data[at + 1 : stop + 1]] | begins[at + 1 : stop + 1])
        if len(places):
            return at + 1 + int(places[-1])
        stop = min(len(data), at + 2 * (stop - at))
    return len(data)


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of every word, in text order."""
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[offsets] = True
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    at = 0
    while at < len(data):
        stop = _word_cut(data, begins, at, at + SLICE)
        part, edge = _LOWER[data[at:stop]], begins[at:stop]
        inside = ~_BLANK[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:]
        last[:-1] &= ~inside[1:] | edge[1:]
        power, inverse = _powers(max(SLICE, len(part)))
        terms = _BYTE[part] * power[: len(part)]
        total = np.cumsum(terms, dtype=np.uint64)
        f, t = np.flatnonzero(first), np.flatnonzero(last)
        hashes = mix((total[t] - total[f] + terms[f]) * inverse[f])
        found.append((np.searchsorted(offsets, at + f, "right") - 1, hashes))
        at = stop
    owners, hashes = map(np.concatenate, zip(*found))
    return owners, hashes


def words_by_document(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The word hashes of each document, one array per document."""
    owners, hashes = hashed_words(data, offsets)
    ends = np.searchsorted(owners, np.arange(len(offsets)))
    for i in range(len(offsets) - 1):
        yield hashes[ends[i] : ends[i + 1]]


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; fewer words are one shingle."""
    n = min(size, len(words))
    if not n:
        return np.zeros(0, np.uint64)
    out = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(_BASE) + words[k : k + len(out)])
    return np.unique(out)
