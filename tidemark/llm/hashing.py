"""Vectorised hashes of words and byte strings."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    """A number for each byte; A to Z count as a to z, blanks as 0."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[65:91] = codes[97:123]
    codes[[9, 10, 11, 12, 13, 32]] = 0
    return codes


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    base[0] = inverse[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word between blanks, in lower case."""
    codes = _codes()[np.frombuffer(text, np.uint8)]
    inside = np.concatenate([[False], codes != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(1 << max(16, int(len(codes)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power[: len(codes)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """The distinct hashes of all runs of ``width`` words, or of the whole text if it is shorter."""
    words = word_hashes(text) if text else np.empty(0, np.uint64)
    if not len(words):
        return words
    size = min(width, len(words))
    runs = words[: len(words) - size + 1] + np.uint64(size)
    for i in range(1, size):
        runs = mix(runs) + words[i : len(words) - size + 1 + i]
    return np.unique(mix(runs))
