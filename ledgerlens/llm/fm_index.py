"""An FM-index over a sequence of numbers: finds where patterns occur by backward search.

The Burrows-Wheeler transform of the sequence is kept as a wavelet matrix, one packed bit
vector for each bit of the symbols. All patterns are searched at once.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes, sorted by their first ``depth`` symbols at least."""
    _, rank = np.unique(symbols, return_inverse=True)
    length = 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-length or None] = rank[length:] + 1
        key = rank.astype(np.int64) * (len(rank) + 1) + following
        order = np.argsort(key, kind="stable")
        length *= 2
        if length >= depth:
            return order
        ranked = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(len(order), np.int64)
        rank[order] = ranked


class _Bits:
    """A packed bit vector that counts the ones before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.packed = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.packed), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, place: np.ndarray) -> np.ndarray:
        block = place >> 6
        mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.packed[block] & mask)

    def follow(self, one: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The place in the next level, where zeros come before ones."""
        ones = self.ones(place)
        return np.where(one, self.zeros + ones, place - ones)


class FMIndex:
    """Index of ``symbols``, numbers from 0 on, for patterns of up to ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int):
        symbols = np.append(symbols + 1, 0)  # an end smaller than every symbol
        self.order = suffix_order(symbols, depth)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.width = max(1, int(symbols.max(initial=0)).bit_length())
        column = symbols[self.order - 1]
        self.levels = []
        for bit in range(self.width)[::-1]:
            bits = (column >> bit & 1).astype(np.uint8)
            self.levels.append(_Bits(bits))
            column = np.concatenate([column[bits == 0], column[bits == 1]])
        self.begins = np.zeros(len(self.first), np.int64)
        self.begins[column[::-1]] = np.arange(len(column))[::-1]

    def search(self, patterns: np.ndarray) -> np.ndarray:
        """For each row, the first place in ``order`` of the suffixes that begin with it.

        The patterns must occur in the sequence.
        """
        place = np.zeros(len(patterns), np.int64)
        for symbol in patterns.T[::-1] + 1:
            for bit, level in zip(range(self.width)[::-1], self.levels, strict=True):
                place = level.follow((symbol >> bit & 1).astype(bool), place)
            # The last level holds each symbol's occurrences together.
            place += self.first[symbol] - self.begins[symbol]
        return place
