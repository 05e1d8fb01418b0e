"""An FM-index over a sequence of words: counts and places of phrases by backward search."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order; 0 is a separator, and earlier separators are smaller.

    Ranks by the first 1, 2, 4, ... symbols are refined until they differ, which takes as many
    rounds as the logarithm of the longest repeat between separators.
    """
    n = len(symbols)
    separator = symbols == 0
    key = np.where(separator, np.cumsum(separator), separator.sum() + symbols.astype(np.int64))
    span = 1
    while True:
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], key[order][1:] != key[order][:-1]])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == n - 1:
            return order
        after = np.zeros(n, np.int64)
        after[:n - span] = rank[span:] + 1
        key = rank * (n + 1) + after
        span *= 2


class WaveletRanks:
    """How often a symbol occurs before a position, from one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            words = np.zeros((len(ones) // 64 + 1) * 8, np.uint8)
            packed = np.packbits(ones, bitorder="little")
            words[:len(packed)] = packed
            words = words.view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        start = np.zeros_like(at)
        for bit, words, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start_ones, at_ones = self._ones(words, before, start), self._ones(words, before, at)
            start = np.where(one, zeros + start_ones, start - start_ones)
            at = np.where(one, zeros + at_ones, at - at_ones)
        return at - start


class FMIndex:
    """Finds phrases in ``symbols`` (positive numbers, with 0 between parts that are not adjacent)."""

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = np.concatenate([symbols, [0]]).astype(np.int64)
        order = suffix_order(symbols)
        self.last = symbols[order - 1]  # the symbol before each suffix
        bits = max(1, int(symbols.max()).bit_length())
        self.ranks = WaveletRanks(self.last, bits)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << bits))])
        self.size = len(symbols)
        # Positions are kept for every eighth symbol and wherever a part begins, so that walking
        # back from any suffix meets one before a separator.
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.samples_before = np.cumsum(self.sampled) - self.sampled
        self.positions = order[self.sampled]

    def _step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.ranks.rank(symbol, at)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges [low, high) of phrases given as rows, padded with 0 on the left."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size)
        high[(phrases >= len(self.first) - 1).any(axis=1)] = 0  # symbols that do not occur
        for symbol in phrases.T[::-1]:
            used = np.flatnonzero((symbol > 0) & (high > low))
            low[used], high[used] = (self._step(symbol[used], x[used]) for x in (low, high))
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence in the suffix ranges."""
        n = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(n)), n)
        row = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[phrase]
        steps = np.zeros(len(row), np.int64)
        away = np.flatnonzero(~self.sampled[row])
        while len(away):
            row[away] = self._step(self.last[row[away]], row[away])
            steps[away] += 1
            away = away[~self.sampled[row[away]]]
        return phrase, self.positions[self.samples_before[row]] + steps
