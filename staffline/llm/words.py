"""Hashes of all words of many texts at once, straight from their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np

from .common import groups

# Bytes hashed at a time. A longer word is hashed by itself.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> _SHIFT)) * _MIX
    return x ^ (x >> _SHIFT)


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


class WordHashes:
    """64-bit hashes of words, which end at ASCII white space; ASCII letters are folded.

    A word is a polynomial of its bytes, so sums over a whole block give the hashes of all its words.
    """

    def __init__(self):
        self.up, self.down = (np.full(BLOCK_BYTES, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        self.up[0] = self.down[0] = 1
        self.up, self.down = np.multiply.accumulate(self.up), np.multiply.accumulate(self.down)

    def stretches(self, values: np.ndarray, first: np.ndarray, last: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the stretches of ``values`` from each ``first`` up to its ``last`` (exclusive), both ascending.

        ``table`` turns small values into numbers to hash. Only a block is worked on at a time.
        """
        hashes, start = np.zeros(len(first), np.uint64), 0
        while start < len(first):
            a = first[start]
            end = int(np.searchsorted(last, a + BLOCK_BYTES))
            if end <= start:
                hashes[start], end = int.from_bytes(blake2b(values[a:last[start]].tobytes(), digest_size=8).digest(), "little"), start + 1
            else:
                block = values[a:last[end - 1]] if table is None else table[values[a:last[end - 1]]]
                total = np.zeros(len(block) + 1, np.uint64)
                np.cumsum(block * self.up[:len(block)], out=total[1:])
                hashes[start:end] = mixed((total[last[start:end] - a] - total[first[start:end] - a]) * self.down[first[start:end] - a])
            start = end
        return hashes

    def words(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's hash, and where it begins and ends."""
        codes = np.frombuffer(text.lower(), np.uint8)
        edges = np.flatnonzero(np.diff(np.r_[True, _IS_SPACE[codes], True]))
        first, last = edges[::2], edges[1::2]
        return self.stretches(codes, first, last, _BYTES), first, last

    def of_texts(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the hashes and the lengths of its words."""
        for group in groups(texts, BLOCK_BYTES):
            hashes, first, last = self.words(b"\n".join(group))
            edges = np.searchsorted(first, np.cumsum([0, *(len(t) + 1 for t in group)]))
            for a, b in zip(edges, edges[1:]):
                yield hashes[a:b], last[a:b] - first[a:b]
