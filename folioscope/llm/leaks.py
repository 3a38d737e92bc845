"""Benchmark passages in training documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.words import WordHashes, run_hashes
from folioscope.plans.storage import run_folder, write_and_read

SHINGLE = 5

_BLOCK_BYTES = 20_000_000

_LEAKS = "array<struct<item_id:long,start:long,similarity:double>>"
_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("similarity", pa.float64())]))

# A-Z become lower case; all other ASCII but letters and digits becomes a space.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text without case and ASCII punctuation."""
    return (text or b"").translate(_PLAIN).split()


def _shingles(words: list[bytes]) -> Counter:
    return Counter(tuple(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1))


def similarity(a: Counter, b: Counter) -> float:
    """Shared share of two texts' shingles, each weighted by how often it occurs."""
    both = sum(min(a[s], b[s]) for s in a.keys() & b.keys())
    return both / max(1, a.total() + b.total() - both)


def _prints(sums: np.ndarray, count: int) -> np.ndarray:
    """Fingerprints from how many of ``count`` hashes set each of the 64 bits."""
    return np.packbits(2 * sums > count, axis=1).view(">u8")[:, 0].astype(np.uint64)


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)


def _blocks(prints: np.ndarray) -> np.ndarray:
    return prints.astype(">u8").view(np.uint8).reshape(-1, 8)


class FingerprintIndex:
    """Finds all fingerprints within ``max_bits`` of others, by their eight blocks of eight bits.

    Each block has a radius of its own, and the radii add up to ``max_bits - 7``. Two fingerprints
    that are further apart than that in every block differ in more than ``max_bits`` in all, so
    looking up each block's value in lists of the fingerprints near it misses none.
    """

    _PAIRS = 1 << 21

    def __init__(self, prints: np.ndarray, max_bits: int):
        self._all, self._max_bits, self._lists = prints, max_bits, []
        values, (radius, wider) = np.arange(256, dtype=np.uint8), divmod(max_bits - 7, 8)
        for b, block in enumerate(_blocks(prints).T):
            near = np.bitwise_count(values[:, None] ^ block).astype(int) <= radius + (b < wider)
            self._lists.append((np.concatenate([[0], np.cumsum(near.sum(axis=1))]), np.nonzero(near)[1]))

    def near(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of positions, in ``prints`` and in the index, in ascending order."""
        step = max(1, self._PAIRS // len(self._all))
        for at in range(0, len(prints), step):
            part = prints[at : at + step]
            listed = np.zeros(len(part) * len(self._all), bool)
            for (begins, members), block in zip(self._lists, _blocks(part).T.astype(int), strict=True):
                sizes = begins[block + 1] - begins[block]
                skipped = np.cumsum(sizes) - sizes
                place = np.arange(sizes.sum()) + np.repeat(begins[block] - skipped, sizes)
                listed[members[place] + np.repeat(np.arange(len(part)) * len(self._all), sizes)] = True
            one, other = np.divmod(np.flatnonzero(listed), len(self._all))
            close = np.bitwise_count(part[one] ^ self._all[other]) <= self._max_bits
            yield from zip((one[close] + at).tolist(), other[close].tolist(), strict=True)


class LeakFinder:
    """Finds where texts hold something like one of the given items.

    Items with equal numbers of words share an index of fingerprints. Items too short
    for a shingle are one sequence each, found where a text has the same words.
    """

    _STEP = 1 << 16

    def __init__(self, items: list[tuple[int, bytes]], min_similarity: float = 0.8, max_bits: int = 20):
        self._least, self._hashes = min_similarity, WordHashes()
        by_length: dict[int, list] = {}
        for item_id, text in items:
            words = plain_words(text)
            if words:
                hashes = run_hashes(self._hashes.of(words), min(SHINGLE, len(words)))
                by_length.setdefault(len(words), []).append((item_id, words, hashes))
        self._short = {n: by_length.pop(n) for n in range(1, SHINGLE) if n in by_length}
        self._known = np.unique(np.concatenate([h for group in by_length.values() for *_, h in group] or [np.zeros(0, np.uint64)]))
        self._groups = []
        for length, group in sorted(by_length.items()):
            sums = np.stack([_bits(h).sum(axis=0, dtype=np.int64) for *_, h in group])
            index = FingerprintIndex(_prints(sums, length - SHINGLE + 1), max_bits)
            self._groups.append((length, [(item_id, _shingles(words)) for item_id, words, _ in group], index))

    def find(self, text: bytes | None) -> list[dict]:
        """Each item in ``text`` with the place (in words) and similarity of its best match, the earliest of equal ones."""
        words = plain_words(text)
        hashes = self._hashes.of(words)
        found: dict[int, tuple[float, int]] = {}
        for item_id, start, score in (*self._same(words, hashes), *self._similar(words, run_hashes(hashes, SHINGLE))):
            found[item_id] = max(found.get(item_id, (0.0, 0)), (score, -start))
        return [{"item_id": k, "start": -s, "similarity": v} for k, (v, s) in sorted(found.items())]

    def _same(self, words: list[bytes], hashes: np.ndarray) -> Iterator[tuple[int, int, float]]:
        for length, group in self._short.items():
            runs = run_hashes(hashes, length)
            held = np.flatnonzero(np.isin(runs, np.concatenate([h for *_, h in group])))
            values, first = np.unique(runs[held], return_index=True)
            starts = dict(zip(values.tolist(), held[first].tolist(), strict=True))
            for item_id, item, (value,) in group:
                start = starts.get(int(value))
                if start is not None and words[start : start + length] == item:
                    yield item_id, start, 1.0

    def _similar(self, words: list[bytes], hashes: np.ndarray) -> Iterator[tuple[int, int, float]]:
        if not len(hashes) or not len(self._known):
            return
        at = np.minimum(np.searchsorted(self._known, hashes), len(self._known) - 1)
        shared = np.concatenate([[0], np.cumsum(self._known[at] == hashes)])
        if not shared[-1]:
            return
        longest = self._groups[-1][0]
        # Bits are added up for a slice of the text at a time, which bounds the memory of long ones.
        for begin in range(0, len(hashes), self._STEP):
            sums = None
            for length, items, index in self._groups:
                # Windows of the item's size, or the whole of a shorter text. To be similar
                # enough, a window needs that share of the item's shingles.
                size = min(length, len(words)) - SHINGLE + 1
                held = shared[begin + size : begin + size + self._STEP]
                least = self._least * (length - SHINGLE + 1) - 1e-9
                starts = np.flatnonzero(held - shared[begin : begin + len(held)] >= least)
                if not len(starts):
                    continue
                if sums is None:
                    bits = _bits(hashes[begin : begin + self._STEP + longest])
                    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
                last = None
                for window, item in index.near(_prints(sums[starts + size] - sums[starts], size)):
                    if window != last:
                        start = begin + int(starts[window])
                        last, window_shingles = window, _shingles(words[start : start + length])
                    score = similarity(window_shingles, items[item][1])
                    if score >= self._least:
                        yield items[item][0], start, score


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, max_bits: int = 20, block_items: int = 20_000
) -> DataFrame:
    """``row`` (the input row) and ``leaks``: the items of ``benchmark(item_id, text)`` in its text.

    SimHash fingerprints of all windows as long as an item are looked up among the items'
    own; those within ``max_bits`` are compared exactly, by weighted
    five-word shingles, and count from ``min_similarity`` on. Case and ASCII punctuation are
    ignored. Each leak has the item's id, the word where its best match starts and the similarity.

    The items go to all tasks in blocks of about ``block_items``, or fewer if their texts are long.
    Each block is a pass of its own over the documents, so a large benchmark takes more
    time rather than more memory. Items of fewer than five words match where a text has just these
    words in a row. Items with a null id or without words match nothing. A null or empty text has no leaks.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna().distinct()
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = ceil(max(count / block_items, size / _BLOCK_BYTES))
    rows, text = docs.select(F.struct("*").alias("row")), F.col("row.text").cast("string")

    def share(block: int):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        return spark.sparkContext.broadcast([(r.item_id, r.text.encode()) for r in part.toLocalIterator()])

    if blocks == 0:
        return rows.withColumn("leaks", F.array().cast(_LEAKS))
    if blocks == 1:
        return rows.withColumn("leaks", _finder(share(0), min_similarity, max_bits)(text))

    # Equal texts have equal leaks, so two hashes of the text stand for the document.
    keys = {"h1": F.xxhash64(text), "h2": F.xxhash64(F.lit(1), text)}
    folder, found = run_folder(spark, "leaks"), []
    for block in range(blocks):
        shared = share(block)
        leaks = rows.select(*(k.alias(n) for n, k in keys.items()), _finder(shared, min_similarity, max_bits)(text).alias("leaks"))
        found.append(write_and_read(leaks.select("h1", "h2", F.inline("leaks")), f"{folder}/block-{block}"))
        shared.destroy()
    best = (
        reduce(DataFrame.union, found).groupBy("h1", "h2", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
        .select("h1", "h2", F.struct("item_id", (-F.col("best.back")).alias("start"), "best.similarity").alias("leak"))
        .groupBy("h1", "h2").agg(F.sort_array(F.collect_list("leak")).alias("leaks"))
    )
    return rows.withColumns(keys).join(best, ["h1", "h2"], "left").select("row", F.coalesce("leaks", F.array().cast(_LEAKS)).alias("leaks"))


def _finder(items, min_similarity: float, max_bits: int):
    def find(texts: pa.Array) -> pa.Array:
        if not hasattr(items, "finder"):
            items.finder = LeakFinder(items.value, min_similarity, max_bits)
        return pa.array([items.finder.find(t.as_py()) for t in texts.cast(pa.binary())], _ARROW)

    return F.arrow_udf(find, _LEAKS)
