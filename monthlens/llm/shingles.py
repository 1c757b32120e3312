"""Hashed word shingles of whole texts, worked out for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes between words: blank and the ASCII controls from tab to carriage return.
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
SLICE = 1 << 20
ODD, INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word in UTF-8 bytes."""
    inside = np.concatenate([[False], ~BLANK[data], [False]])
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, stop = edge[::2], edge[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_HASH[data] * powers(ODD, len(data)))])
    return start, mix((sums[stop] - sums[start]) * powers(INVERSE, len(data) + 1)[start])


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text, its distinct hashed shingles of ``size`` words, sorted.

    A text of fewer words has one shingle of them all; one without words, like
    a null, has none.
    """
    held: list[bytes] = []
    n = 0
    for text in texts:
        data = (text.as_py() or "").encode("utf-8", "surrogatepass")
        held.append(data)
        n += len(data) + 1
        if n >= SLICE:
            yield from _sets(held, size)
            held, n = [], 0
    if held:
        yield from _sets(held, size)


def _sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    start, words = word_hashes(np.frombuffer(b"\n".join(texts), np.uint8))
    first = np.searchsorted(start, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * ODD + words[k : len(words) - size + 1 + k]
    rolled = mix(rolled)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            yield np.unique(rolled[a : b - size + 1])
        elif b > a:
            few = np.zeros(1, np.uint64)
            for w in words[a:b]:
                few = few * ODD + w
            yield mix(few)
        else:
            yield np.zeros(0, np.uint64)
