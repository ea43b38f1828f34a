"""Recompression: name runs and pairs of symbols in rounds, the same way in every text.

A round first names each run of equal symbols, then each pair whose left symbol falls in
one half of all names and whose right symbol falls in the other.  Names are digests, so
equal pieces get equal names everywhere without a dictionary.  Next to each symbol stand
the words that decide it: any text that has those words has the symbol too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quarry.llm.text import mix

NEVER = 1 << 40


@dataclass
class Symbols:
    """``name[i]`` covers the words from ``start[i]``; words ``low[i]:high[i]`` decide it."""

    name: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def _joined(self) -> np.ndarray:
        """Whether a symbol follows another of the same text."""
        return np.append(False, self.owner[1:] == self.owner[:-1])

    def _widened(self, which: np.ndarray, step: int, low: np.ndarray, high: np.ndarray, joined: np.ndarray) -> None:
        """Let the symbol ``step`` places on help to decide those marked; at a text's edge no words decide."""
        at = np.flatnonzero(which)
        beside = np.clip(at + step, 0, len(joined) - 1)
        there = joined[at] if step < 0 else (beside != at) & joined[beside]
        low[at] = np.where(there, np.minimum(low[at], self.low[beside]), -NEVER)
        high[at] = np.where(there, np.maximum(high[at], self.high[beside]), NEVER)

    def name_runs(self) -> Symbols:
        joined = self._joined()
        first = ~joined
        first[1:] |= self.name[1:] != self.name[:-1]
        last = np.append(first[1:], True)
        low, high = self.low.copy(), self.high.copy()
        self._widened(first, -1, low, high, joined)
        self._widened(last, 1, low, high, joined)
        at, ends = np.flatnonzero(first), np.flatnonzero(last)
        count = (ends - at + 1).astype(np.uint64)
        name = np.where(count > 1, mix(self.name[at] + count * np.uint64(0x9E3779B97F4A7C15)), self.name[at])
        return Symbols(name, self.owner[at], self.start[at], np.minimum.reduceat(low, at), np.maximum.reduceat(high, at))

    def name_pairs(self, turn: int) -> Symbols:
        joined = self._joined()
        left = (mix(self.name + np.uint64(turn)) >> np.uint64(63)) == 0
        second = np.append(False, left[:-1] & ~left[1:]) & joined
        pair = np.append(second[1:], False)
        name, low, high = self.name.copy(), self.low.copy(), self.high.copy()
        one = np.flatnonzero(pair)
        name[one] = mix(self.name[one] * np.uint64(0xC2B2AE3D27D4EB4F) + self.name[one + 1])
        low[one], high[one] = np.minimum(low[one], low[one + 1]), np.maximum(high[one], high[one + 1])
        # A left symbol stays alone because of what follows it, a right one because of what is before it.
        self._widened(~pair & ~second & left, 1, low, high, joined)
        self._widened(~pair & ~second & ~left, -1, low, high, joined)
        kept = ~second
        return Symbols(name[kept], self.owner[kept], self.start[kept], low[kept], high[kept])


def recompress(words: np.ndarray, owners: np.ndarray, rounds: int) -> Symbols:
    """The symbols of all texts after some rounds; ``owners`` tells the text of each word."""
    at = np.arange(len(words))
    symbols = Symbols(words, owners, at, at, at + 1)
    for turn in range(rounds):
        if len(symbols.name):
            symbols = symbols.name_runs().name_pairs(turn)
    return symbols
