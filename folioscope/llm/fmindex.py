"""A compressed full-text index over sequences of word numbers."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts occurrences of a symbol before a position, from one bit row per binary digit."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for digit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (symbols >> digit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self._levels.append((digit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position; rows of ``positions`` share symbols."""
        at = np.concatenate([np.zeros((1, len(symbols)), np.int64), positions])
        for digit, packed, before, zeros in self._levels:
            word = at >> 6
            ones = before[word] + np.bitwise_count(packed[word] & (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            at = np.where(symbols >> digit & 1, zeros + ones, at - ones)
        return at[1:] - at[0]


class PassageIndex:
    """An FM-index that knows the smallest owner of each run of ``window`` words.

    ``texts`` are arrays of numbers from 1 on and ``owners`` their documents.
    """

    def __init__(self, texts: list[np.ndarray], owners: np.ndarray, window: int):
        self._window = window
        sizes = np.array([len(t) for t in texts]) + 1
        symbols = np.concatenate([np.append(t, 0) for t in texts]).astype(np.int64)
        n = len(symbols)
        # Suffixes are sorted by their first 1, 2, 4, ... words; each text ends in a symbol of its own.
        rank = symbols + len(texts)
        rank[np.cumsum(sizes) - 1] = np.arange(len(texts))
        rank, width, half = np.unique(rank, return_inverse=True)[1], 1, None
        while True:
            if half is None and 2 * width > window:
                apart = window - width
                half = rank * (n + 1) + np.append(rank[apart:], np.full(apart, n))
            if half is not None and rank.max() == n - 1:
                break
            key = rank * (n + 1) + np.append(rank[width:] + 1, np.zeros(min(width, n), np.int64))[:n]
            order = np.argsort(key, kind="stable")
            sorted_key = key[order]
            rank[order] = np.concatenate([[0], np.cumsum(sorted_key[1:] != sorted_key[:-1])])
            width *= 2
        suffixes = np.empty(n, np.int64)
        suffixes[rank] = np.arange(n)
        self._matrix = WaveletMatrix(symbols[suffixes - 1])
        self._first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        # Suffixes that begin with the same window are neighbours.
        same = half[suffixes]
        begins = np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]]))
        smallest = np.minimum.reduceat(np.repeat(owners, sizes)[suffixes], begins)
        self._owner = np.repeat(smallest, np.diff(np.append(begins, n)))

    def first_owners(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """For each window of each text, the smallest owner of the same words.

        The texts must be in the index. All are searched backwards at once, a word at a
        time: the rows that begin with what was read so far are always neighbours.
        """
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        table = np.zeros((sizes[0], len(texts)), np.int64)
        for lane, i in enumerate(order):
            table[: sizes[lane], lane] = texts[i][::-1]
        found = np.zeros_like(table)
        rows = np.stack([np.zeros(len(texts), np.int64), np.full(len(texts), self._first[-1])])
        for step, symbols in enumerate(table):
            lanes = int(np.searchsorted(-sizes, -step, side="left"))
            symbols = symbols[:lanes]
            rows = self._first[symbols] + self._matrix.rank(symbols, rows[:, :lanes])
            if step + 1 >= self._window:
                found[step, :lanes] = self._owner[rows[0]]
        out: list[np.ndarray] = [None] * len(texts)
        for lane, i in enumerate(order):
            out[i] = found[self._window - 1 : sizes[lane], lane][::-1]
        return out
