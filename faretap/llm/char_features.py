"""Hashed character n-grams of a text, shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from faretap.llm.arrow_text import mix

BITS = 15
SIZE = 1 << BITS
LONGEST = 3
#: Characters that are counted at a time, so that a long text needs no more memory.
PIECE = 1 << 20
_SALT = mix(np.arange(1, LONGEST + 1, dtype=np.uint64))


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(feature numbers, counts) of the n-grams of one to three characters of a text."""
    counts = np.zeros(SIZE, dtype=np.int64)
    for at in range(0, len(text), PIECE):
        points = np.frombuffer(text[at : at + PIECE + LONGEST - 1].encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        gram = np.zeros(len(points), dtype=np.uint64)
        for n in range(1, min(LONGEST, len(points)) + 1):
            gram = gram[: len(points) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1 :] + np.uint64(1)
            starts = min(PIECE, len(gram))
            hashed = (gram[:starts] ^ _SALT[n - 1]) * np.uint64(0xBF58476D1CE4E5B9)
            counts += np.bincount((hashed >> np.uint64(64 - BITS)).astype(np.int64), minlength=SIZE)
    found = np.flatnonzero(counts)
    return found, counts[found]


def tfidf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(feature numbers, weights) with logarithmic counts, scaled to length 1."""
    found, counts = ngram_counts(text)
    weights = (1 + np.log(counts)) * idf[found]
    norm = np.sqrt((weights**2).sum())
    return found, weights / norm if norm else weights


def document_frequencies(texts: Iterator[list[str]]) -> np.ndarray:
    """In how many of the texts each feature occurs; its last entry counts the texts."""
    seen = np.zeros(SIZE + 1, dtype=np.int64)
    for batch in texts:
        for text in batch:
            seen[ngram_counts(text)[0]] += 1
            seen[SIZE] += 1
    return seen
