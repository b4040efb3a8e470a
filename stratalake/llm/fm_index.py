"""A compressed full-text index over words: Burrows-Wheeler transform in a wavelet tree.

Suffixes are sorted by their first ``window`` words only, which is as far as searches go.
All functions take arrays, so that many searches advance together.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts of each symbol in any prefix of a sequence, in one packed bit row per level."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.bits = max(1, int(symbols.max()).bit_length())
        n_symbols = int(symbols.max()) + 1
        self.levels = []
        for level in range(self.bits - 1, -1, -1):
            ones = (symbols >> level) & 1
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64)).astype(np.uint8), bitorder="little")
            words = packed.view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64)).astype(np.int32)
            self.levels.append((words, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        self.start = np.zeros(n_symbols, np.int64)
        self.start = self._descend(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for k, (words, before, zeros) in enumerate(self.levels):
            block, rest = at >> 6, (at & 63).astype(np.uint64)
            mask = (np.uint64(1) << rest) - np.uint64(1)
            ones = before[block] + np.bitwise_count(words[block] & mask)
            at = np.where((symbols >> (self.bits - 1 - k)) & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position ``at``."""
        return self._descend(symbols, at) - self.start[symbols]


class WordIndex:
    """Index of passages, given as one array of word hashes and the passages' lengths.

    ``key`` orders all places of the array (one per word). ``first`` holds, for each distinct
    sequence of ``window`` words, the place with the smallest key at which it starts."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, key: np.ndarray, window: int) -> None:
        ends = np.cumsum(lengths + 1) - 1  # symbol 0 closes each passage
        symbols = np.zeros(len(words) + len(lengths), np.int64)
        inside = np.ones(len(symbols), bool)
        inside[ends] = False
        symbols[inside] = np.unique(words, return_inverse=True)[1] + 1
        self.symbols, self.ends, self.window = symbols, ends, window
        group = self._groups(symbols, window)
        order = np.argsort(group, kind="stable")
        self.group = group[order]
        self.group_start = np.flatnonzero(np.diff(self.group, prepend=-1))
        places = np.full(len(symbols), np.iinfo(np.int64).max)
        places[inside] = key
        self.first = np.minimum.reduceat(places[order], self.group_start)
        self.before = np.append(0, np.cumsum(np.bincount(symbols)))
        self.tree = WaveletTree(symbols[order - 1])

    @staticmethod
    def _groups(symbols: np.ndarray, window: int) -> np.ndarray:
        """The rank of each suffix by its first ``window`` symbols, by doubling."""
        def joined(a: np.ndarray, b: np.ndarray, shift: int) -> np.ndarray:
            later = np.zeros_like(b)
            later[:-shift] = b[shift:]
            return np.unique(a * (int(b.max()) + 1) + later, return_inverse=True)[1]

        ranks, size, result, done = symbols, 1, None, 0
        while True:  # binary digits of the window, smallest first: new digits go in front
            if window & size:
                result = ranks if result is None else joined(ranks, result, size)
                done += size
            if done == window:
                return result
            if size < len(symbols):
                ranks = joined(ranks, ranks, size)
            size *= 2

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """For every window of every passage, read from the passage's end: its place in the
        symbols and ``first`` of its sequence.

        Each step extends all matches by one word to the left (backward search). A match longer
        than the window falls back to the interval of its first ``window`` words, so a passage
        costs one step per word."""
        at, low = self.ends.copy(), np.zeros(len(self.ends), np.int64)
        high = np.full(len(self.ends), len(self.symbols))
        starts = np.append(0, self.ends[:-1] + 1)
        found_at, found = [], []
        length = 0
        while len(at):
            more = at > starts
            at, low, high, starts = at[more] - 1, low[more], high[more], starts[more]
            if not len(at):
                break
            word = self.symbols[at]
            low = self.before[word] + self.tree.rank(word, low)
            length += 1
            if length <= self.window:
                high = self.before[word] + self.tree.rank(word, high)
            if length >= self.window:
                group = self.group[low]
                low = self.group_start[group]
                found_at.append(at)
                found.append(self.first[group])
        return np.concatenate(found_at or [at]), np.concatenate(found or [at])
