"""Ranks over sequences of small classes: how often a class occurs before a position."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """A packed bit sequence that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(len(bits) // 64 + 1, "<u8")  # one word more than needed at most, so that the end is a position too
        packed.view(np.uint8)[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self.words = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])

    def ones(self, positions: np.ndarray) -> np.ndarray:
        word, bit = positions >> 6, (positions & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class WaveletMatrix:
    """Classes 0 to 2**bits - 1, stored as one bit sequence a level.

    Each level holds one bit of every class and passes the classes on with those of
    bit 0 first, so a rank takes two bit ranks a level, however long the sequence.
    """

    def __init__(self, classes: np.ndarray, bits: int):
        self.levels = []
        for shift in reversed(range(bits)):
            ones = (classes >> shift & 1).astype(bool)
            self.levels.append((shift, len(classes) - int(ones.sum()), BitRanks(ones)))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, value: int, positions: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each position."""
        begin, end = np.zeros(1, np.int64), positions
        for shift, zeros, ranks in self.levels:
            if value >> shift & 1:
                begin, end = zeros + ranks.ones(begin), zeros + ranks.ones(end)
            else:
                begin, end = begin - ranks.ones(begin), end - ranks.ones(end)
        return end - begin
