"""A compressed full-text index over words, for searches of many passages at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts of a symbol before a position, from one packed bit per level and symbol."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, dtype=bool)
            padded[: len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        self.start = self.down(np.arange(size), np.zeros(size, dtype=np.int64))

    def down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            block, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << rest) - np.uint64(1)))
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def count(self, symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
        return self.down(symbols, before) - self.start[symbols]


class FmIndex:
    """Backward search for sequences of up to ``depth`` words in ``text``, an array of numbers from 0."""

    def __init__(self, text: np.ndarray, depth: int):
        size = int(text.max()) + 1
        rank, step = text.astype(np.int64), 1
        while step < depth:  # order by 1, 2, 4, ... words
            key = rank * (rank.max() + 1) + np.roll(rank, -step)
            rank, step = np.unique(key, return_inverse=True)[1], 2 * step
        self.order = np.argsort(rank, kind="stable")
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=size))))[:-1]
        self.tree = WaveletTree(text[self.order - 1], size)
        self.text = text

    def repeated(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the ``length`` words from each start occur more than once, and
        the range in ``order`` where they do. The search for others ends early."""
        which = np.arange(len(starts))
        low, high = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), len(self.text))
        for back in reversed(range(length)):
            word = self.text[starts[which] + back]
            low = self.smaller[word] + self.tree.count(word, low)
            high = self.smaller[word] + self.tree.count(word, high)
            more = high - low > 1
            if not more.all():
                which, low, high = which[more], low[more], high[more]
        return which, low, high
