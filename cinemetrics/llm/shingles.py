"""Hashed word shingles of whole texts, computed for a batch at a time.

All functions work on the UTF-8 bytes of many texts at once, so the cost per
word is a few numpy operations and no Python code.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# A to Z become a to z; the blanks that separate words become 0.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[[32, *range(9, 14)]] = 0

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
VALUES[0] = 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; equal values stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class Shingler:
    """Sets of hashed shingles of ``size`` words, lower-cased in A to Z."""

    def __init__(self, size: int = 5):
        self.size = size
        self.up = self.down = np.ones(0, np.uint64)
        self.places = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word of the texts, and the number of words of each."""
        texts = texts.cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        if len(data) >= len(self.up):
            self.up, self.down = powers(BASE, len(data) + 1), powers(BASE_INVERSE, len(data) + 1)
        folded = FOLDED[data]
        solid = np.concatenate([[False], folded != 0, [False]])
        edge = np.zeros(len(data) + 1, bool)
        edge[ends] = True  # a word never spans two texts
        first = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
        last = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[folded] * self.up[: len(data)], dtype=np.uint64)])
        hashes = mixed((sums[last] - sums[first]) * self.down[first])
        return hashes, np.diff(np.searchsorted(first, ends))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """The distinct shingles of each text, sorted; a shorter text is one shingle."""
        hashes, counts = self.words(texts)
        padded = np.concatenate([hashes, np.zeros(self.size, np.uint64)])
        rolled = mixed(sum(padded[j : j + len(hashes)] * self.places[j] for j in range(self.size)))
        out, at = [], 0
        for n in counts.tolist():
            if n >= self.size:
                out.append(np.unique(rolled[at : at + n - self.size + 1]))
            elif n:
                whole = (hashes[at : at + n] * self.places[:n]).sum(dtype=np.uint64) + np.uint64(n)
                out.append(mixed(np.array([whole], np.uint64)))
            else:
                out.append(hashes[:0])
            at += n
        return out
