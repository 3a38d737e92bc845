"""Where the tokens of two tokenizers lie in the same text, and which of them usually meet."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.frequent import most_frequent
from folioscope.llm.tokens import TextEncoder, _Remembered, _UNUSUAL, narrow_type
from folioscope.plans.storage import run_folder, write_and_read

_PAIRS_HELD = 1_000_000


# Stands among the ids of a word whose tokens are not its bytes.
_CHANGED = np.uint32(0xFFFFFFFF)


class ByteLevelTokens(TextEncoder):
    """Encodes a space and the text with a byte-level model; special tokens in a text are plain text."""

    _MAX_WORDS = 250_000

    def __init__(self, path: str):
        super().__init__(path)
        self._tokenizer.encode_special_tokens = True
        self._special = []
        bytes_of = {letter: b for b, letter in self._letters.items()}
        self.bytes = [b""] * self.vocab_size
        for token, i in self._tokenizer.get_vocab().items():
            self.bytes[i] = b"".join(bytes((bytes_of[c],)) if c in bytes_of else c.encode("latin-1", "replace") for c in token)

    def _learn(self, word: str) -> bytes:
        found = super()._learn(word)
        return found if self._bytes(found) == word.encode() else _CHANGED.tobytes()

    def _bytes(self, ids: bytes) -> bytes:
        return b"".join(self.bytes[i] for i in np.frombuffer(ids, np.uint32).tolist())

    def ids(self, text: str) -> np.ndarray:
        text = " " + text
        found = self.encode(text)
        if self._split is None or _UNUSUAL.search(text):
            return found if self._bytes(found.tobytes()) == text.encode() else np.array([_CHANGED])
        return found


class PieceTokens:
    """Encodes a text with a sentence-piece model, which itself adds a space in front.

    If no piece goes on over a space, a text falls into runs of spaces with a word, each of which is
    encoded once and then looked up. Texts with unusual characters are encoded whole.
    """

    _MAX_WORDS = 250_000

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        ids = range(self._model.get_piece_size())
        pieces = [self._model.id_to_piece(i) for i in ids]
        self.vocab_size = len(pieces)
        self.bytes = [
            bytes([int(p[3:-1], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces, strict=True)
        ]
        self._whole = any(b" " in b.lstrip(b" ") for b in self.bytes)
        self._words = _Remembered(self._learn)

    def _learn(self, word: str) -> bytes:
        found = self._model.encode(word[1:]) if len(word) > 1 else [self._model.piece_to_id("▁")]
        same = b"".join(self.bytes[i] for i in found) == word.encode()
        return np.array(found if same else [_CHANGED], np.uint32).tobytes()

    def ids(self, text: str) -> np.ndarray:
        if self._whole or _UNUSUAL.search(text):
            found = self._model.encode(text)
            same = b"".join(self.bytes[i] for i in found) == b" " + text.encode()
            return np.array(found if same else [_CHANGED], np.uint32)
        if len(self._words) > self._MAX_WORDS:
            self._words.clear()
        return np.frombuffer(b"".join(map(self._words.__getitem__, re.findall(" +[^ ]*", " " + text))), np.uint32)


@lru_cache(maxsize=2)
def _tokens(kind: type, path: str):
    """A tokenizer, kept by each Python worker from one task to the next."""
    return kind(path)


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of tokens with a byte in common, by their places; the arguments are where tokens end."""
    marks = np.zeros((2, int(ends_a[-1]) + 1 if len(ends_a) else 0), bool)
    marks[0, ends_a] = marks[1, ends_b] = True
    ends = marks[:, np.flatnonzero(marks.any(axis=0))]
    before = np.cumsum(ends, axis=1) - ends
    return before[0], before[1]


def groups(at_a: np.ndarray, at_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each token's group, from the overlaps; groups end where tokens of both kinds end.

    Every token points to the overlapping token that reaches farthest, one of the first kind if two end together.
    Pointers are followed in jumps that double until all have come to the last token of their group.
    """
    over_a, over_b = at_b[np.append(np.diff(at_a) > 0, True)], at_a[np.append(np.diff(at_b) > 0, True)]
    own = np.arange(len(over_a))
    to = np.concatenate([np.where(over_b[over_a] == own, own, len(own) + over_a), over_b])
    while not np.array_equal(further := to[to], to):
        to = further
    last = np.cumsum(to[: len(own)] == own) - 1
    return last[to[: len(own)]], last[to[len(own) :]]


@lru_cache(maxsize=2)
def _numerals(count: int) -> np.ndarray:
    """Each number below ``count`` with a comma, a bar and a semicolon after it, filled up with zero bytes."""
    return np.array([f"{i}{mark}" for i in range(count) for mark in ",|;"], "S")


def _written(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, numerals: np.ndarray) -> bytes:
    """The groups as text: ids of the first kind, a bar, ids of the second, and a semicolon between groups."""
    parts = np.empty(len(a) + len(b), np.int64)
    parts[np.arange(len(a)) + np.searchsorted(of_b, of_a)] = 3 * a.astype(np.int64) + np.append(np.diff(of_a) > 0, True)
    parts[np.arange(len(b)) + np.searchsorted(of_a, of_b, side="right")] = 3 * b.astype(np.int64) + 2 * np.append(np.diff(of_b) > 0, True)
    return numerals[parts].tobytes().replace(b"\0", b"")[:-1]


def _encoded(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """The ids of every text under both tokenizers; none where their bytes are not a space and the text."""

    def run(batches):
        first, second = _tokens(ByteLevelTokens, path_a), _tokens(PieceTokens, path_b)
        kinds = narrow_type(first.vocab_size), narrow_type(second.vocab_size)
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            ids = []
            for text in batch.column(2).to_pylist():
                a, b = (first.ids(text), second.ids(text)) if text else ((), ())
                changed = _CHANGED in a or _CHANGED in b
                ids.append((b"", b"") if changed else tuple(np.array(i, kind).tobytes() for i, kind in zip((a, b), kinds, strict=True)))
            columns = [pa.array([i[k] for i in ids], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["row", "doc_id", "a", "b"])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "row long, doc_id long, a binary, b binary")


class _Aligner:
    """Token ids as stored, and the overlaps between them."""

    def __init__(self, path_a: str, path_b: str):
        first, second = _tokens(ByteLevelTokens, path_a), _tokens(PieceTokens, path_b)
        self.width = second.vocab_size
        self._kinds = narrow_type(first.vocab_size), narrow_type(second.vocab_size)
        self.numerals = _numerals(max(first.vocab_size, second.vocab_size))
        self._lengths = [np.array([len(b) for b in t.bytes]) for t in (first, second)]

    def read(self, stored_a: bytes, stored_b: bytes):
        """Ids of both kinds, the places of overlapping tokens, and each such pair of ids as one number."""
        a, b = (np.frombuffer(x, kind) for x, kind in zip((stored_a, stored_b), self._kinds, strict=True))
        at_a, at_b = overlaps(*(np.cumsum(n[i]) for n, i in zip(self._lengths, (a, b), strict=True)))
        return a, b, at_a, at_b, a[at_a].astype(np.int64) * self.width + b[at_b]


def _pair_counts(encoded: DataFrame, aligner) -> DataFrame:
    """``pair, docs``: how many documents have each pair of ids linked. Tasks add up what they read first."""

    def tally(batches):
        reader, held, size = aligner(), [], 0
        for batch in batches:
            for a, b in zip(batch.column(0), batch.column(1), strict=True):
                held.append(np.unique(reader.read(a.as_py(), b.as_py())[-1]))
                size += len(held[-1])
                if size >= _PAIRS_HELD:
                    yield added(held)
                    held, size = [], 0
        if held:
            yield added(held)

    def added(held):
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(held), return_counts=True)], ["pair", "docs"])

    return encoded.select("a", "b").mapInArrow(tally, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))


def align_tokens(docs: DataFrame, path_a: str, path_b: str, most_pairs: int = 1 << 21) -> DataFrame:
    """Align the tokens that two tokenizers give for each text.

    ``path_a`` is a byte-level file of the ``tokenizers`` library, which is given a space and the text, and ``path_b``
    a sentence-piece model. Two tokens are linked if they share a byte of the text. A link's count is the number of
    documents that have its two ids linked anywhere.

    Returns for every row of ``docs``: ``doc_id``, ``n_a``, ``n_b`` (tokens), ``groups`` (as text: ids of the
    first kind, ``|``, ids of the second, with ``;`` between groups), ``n_groups``, ``n_links``, ``n_best`` (links whose
    count is the highest of their first id) and ``count_sum`` (of all links).

    Texts are encoded once, and their ids stored. The ``most_pairs`` most frequent pairs of ids go to every task as a
    table of bounded size; links of rarer pairs meet their counts in a join.

    Null and empty texts have no tokens, nor have texts that a tokenizer does not keep byte for byte. Repeated rows
    and rows with a null ``doc_id`` count like any others. An empty table gives an empty result. Other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "alignment")
    encoded = write_and_read(_encoded(docs, path_a, path_b), f"{folder}/ids")

    def aligner():
        return _Aligner(path_a, path_b)

    width = _tokens(PieceTokens, path_b).vocab_size
    counts = write_and_read(_pair_counts(encoded, aligner), f"{folder}/pairs")
    # One row for each id of the vocabulary, at most.
    tops = counts.groupBy(F.floor(F.col("pair") / width).cast("long").alias("a")).agg(F.max("docs").alias("docs")).toArrow()
    highest = np.zeros(_tokens(ByteLevelTokens, path_a).vocab_size, np.int64)
    highest[tops.column("a").to_numpy()] = tops.column("docs").to_numpy()
    frequent = most_frequent(counts, "docs", most_pairs).toArrow()
    order = np.argsort(frequent.column("pair").to_numpy())
    known, times = (frequent.column(c).to_numpy()[order] for c in ("pair", "docs"))

    def place(pairs):
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1) if len(known) else np.zeros(len(pairs), np.int64)
        return at, known[at] == pairs if len(known) else np.zeros(len(pairs), bool)

    def describe(batches):
        reader = aligner()
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            numbers, texts = [], []
            for stored_a, stored_b in zip(batch.column(2), batch.column(3), strict=True):
                a, b, at_a, at_b, pairs = reader.read(stored_a.as_py(), stored_b.as_py())
                if not len(a):
                    numbers.append((0,) * 6)
                    texts.append(b"")
                    continue
                of_a, of_b = groups(at_a, at_b)
                at, found = place(pairs)
                docs_of, best = times[at[found]], highest[pairs[found] // width]
                numbers.append((len(a), len(b), int(of_a[-1]) + 1, len(pairs), int((docs_of == best).sum()), int(docs_of.sum())))
                texts.append(_written(a, b, of_a, of_b, reader.numerals))
            columns = [pa.array([n[k] for n in numbers], pa.int64()) for k in range(6)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *columns, pa.array(texts, pa.binary()).cast(pa.string())],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
            )

    def rare(batches):
        reader = aligner()
        for batch in batches:
            for row, a, b in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3), strict=True):
                pairs = reader.read(a.as_py(), b.as_py())[-1]
                pairs, links = np.unique(pairs[~place(pairs)[1]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), row)), pa.array(pairs), pa.array(links)], ["row", "pair", "links"])

    result = encoded.mapInArrow(
        describe, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    )
    if counts.count() > len(known):
        best = docs.sparkSession.createDataFrame(tops.rename_columns(["first", "top"]))
        of_pair = counts.withColumn("first", F.floor(F.col("pair") / width).cast("long")).join(F.broadcast(best), "first")
        more = encoded.mapInArrow(rare, "row long, pair long, links long").join(of_pair, "pair").groupBy("row").agg(
            F.sum(F.when(F.col("docs") == F.col("top"), F.col("links")).otherwise(0)).alias("more_best"),
            F.sum(F.col("docs") * F.col("links")).alias("more_sum"),
        )
        result = result.join(more, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0)),
        })
    return result.select("doc_id", "n_a", "n_b", "groups", "n_groups", "n_links", "n_best", "count_sum")
