"""Hashes of the words of a text and of runs of its words."""

from __future__ import annotations

import numpy as np
import xxhash


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    _MOST = 1_000_000

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self._MOST:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size if len(total) else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(total)]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ total >> np.uint64(32)
