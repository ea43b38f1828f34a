"""A wavelet matrix over a sequence of small classes, built and queried with numpy.

Level by level, from the highest bit of a class down, the sequence is parted into the
items whose bit is 0 and those whose bit is 1, each part in its old order.  The bits of a
level stay packed, with a count for each 64 of them, so that the number of set bits before
any place takes one lookup.  Counting a class before a place follows that place through
the levels.
"""

from __future__ import annotations

import numpy as np


class BitRank:
    """Packed bits that answer how many of them are set before a place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, dtype="<u8")
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def rank(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletMatrix:
    """``classes`` are numbers below ``2 ** bits``."""

    def __init__(self, classes: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            high = (classes >> shift & 1).astype(bool)
            self.levels.append((shift, BitRank(high), len(classes) - int(np.count_nonzero(high))))
            classes = np.concatenate([classes[~high], classes[high]])

    def rank(self, kind: int, at: np.ndarray) -> np.ndarray:
        """How many items of class ``kind`` stand before each place of ``at``."""
        start = np.zeros(1, dtype=np.int64)
        for shift, bits, zeros in self.levels:
            if kind >> shift & 1:
                start, at = zeros + bits.rank(start), zeros + bits.rank(at)
            else:
                start, at = start - bits.rank(start), at - bits.rank(at)
        return at - start
