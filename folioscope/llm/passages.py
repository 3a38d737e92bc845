"""Removing passages that an earlier document already has."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.fmindex import PassageIndex
from folioscope.llm.words import WordHashes, run_hashes
from folioscope.plans.storage import run_folder, write_and_read

_SHARD_WORDS = 500_000

# Changes word hashes so that other runs have the smallest hash.
_OTHER = np.uint64(0x5851F42D4C957F2D)


def _window_keys(hashes: np.ndarray, window: int) -> np.ndarray:
    """The smallest hash of a tenth of each window's words: equal windows have equal keys."""
    part = max(1, window // 5)
    least, span, want = run_hashes(hashes, part), 1, window - part + 1
    while span < want:
        step = min(span, want - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def _key_runs(keys: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal keys begin, and their lengths.

    One place in a text gives its hash to no more windows than overlap there. Only words that
    repeat keep a key for longer; such runs are cut at that length, so that no passage is long.
    """
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    most = window - max(1, window // 5) + 1
    pieces = -(-np.diff(np.append(begins, len(keys))) // most)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begins = np.repeat(begins, pieces) + most * nth
    return begins, np.diff(np.append(begins, len(keys)))


def remove_repeated_passages(docs: DataFrame, window: int = 50, heavy: int = 2_000) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``docs(doc_id, text)``.

    Removes each word that lies in a run of ``window`` words which also occurs in a
    document with a smaller ``doc_id``. Words lie between ASCII white space; those
    left are joined by one space. Runs are judged on the input.

    A run's key is the smallest hash among its shorter runs, so equal runs have equal keys, and
    neighbouring runs mostly share one. Only keys found in several texts go on:
    the words under them are cut out and sent to the shard of their key, which indexes
    them (an FM-index) and searches them backwards for each run's first document. Of texts
    that are equal as a whole, the one with the smallest id stands for all; the others
    lose all their words if they have a full run.

    A common phrase can be the key of runs in very many contexts. Keys of more than ``heavy`` passages are therefore split by
    a second one. What still meets under one key is searched in blocks by ascending ``doc_id``, of which only
    passages with runs not seen before are kept, so a passage of very many documents takes no more memory than one of a few.

    A null or empty text has no words. Rows with a null ``doc_id`` neither lose words
    nor make others lose them. Repeated rows share an id and so don't affect each other. An empty table gives
    an empty result. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumns(
        {"h1": F.xxhash64("text"), "h2": F.xxhash64(F.lit(1), "text")}
    )
    named = rows.filter("doc_id is not null")

    def keys(batches):
        hashes = WordHashes()
        for batch in batches:
            found = [[], [], []]
            for row, text in enumerate(batch.column(3).cast(pa.binary())):
                words = text.as_py().split()
                if len(words) >= window:
                    least = _window_keys(hashes.of(words), window)
                    begins, sizes = _key_runs(least, window)
                    for out, x in zip(found, (np.full(len(begins), row), least[begins].view(np.int64), begins), strict=True):
                        out.append(x)
            row, key, begin = (np.concatenate([np.zeros(0, np.int64), *x]) for x in found)
            columns = [batch.column(i).take(pa.array(row)) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(key), pa.array(begin)], ["doc_id", "h1", "h2", "key", "begin"])

    folder = run_folder(docs.sparkSession, "passages")
    marked = write_and_read(
        named.select("doc_id", "h1", "h2", "text").mapInArrow(keys, "doc_id long, h1 long, h2 long, key long, begin long"),
        f"{folder}/marked",
    )
    counted = marked.groupBy("key").agg(F.min("h1").alias("a"), F.max("h1").alias("b"), F.count("*").alias("passages"))
    # From a table of its own, Spark can split the join for a very common key.
    repeated = write_and_read(
        counted.filter("a <> b").select("key", (F.col("passages") > heavy).alias("heavy")), f"{folder}/repeated"
    )
    wanted = (
        marked.join(repeated, "key").groupBy("h1", "h2")
        .agg(F.min("doc_id").alias("doc_id"), F.collect_set(F.struct("begin", "heavy")).alias("begins"))
    )

    def cut(batches):
        hashes = WordHashes()
        for batch in batches:
            out = []
            for doc, h1, h2, text, wanted_begins in zip(*(batch.column(i) for i in (0, 1, 2)), batch.column(3).cast(pa.binary()), batch.column(4), strict=True):
                words = text.as_py().split()
                hashed = hashes.of(words)
                keys = _window_keys(hashed, window)
                begins, sizes = _key_runs(keys, window)
                marks = {x["begin"]: x["heavy"] for x in wanted_begins.as_py()}
                if any(marks.values()):
                    begins, sizes, keys = _split_runs(begins, sizes, keys, _window_keys(hashed ^ _OTHER, window), marks)
                else:
                    take = np.isin(begins, list(marks))
                    begins, sizes = begins[take], sizes[take]
                for b, n in zip(begins.tolist(), sizes.tolist(), strict=True):
                    out.append((int(keys[b].view(np.int64)), doc.as_py(), h1.as_py(), h2.as_py(), b, b" ".join(words[b : b + n + window - 1])))
                if len(out) >= 20_000:
                    yield _passages(out)
                    out = []
            yield _passages(out)

    def search(batches):
        held, size, known, limit = [], 0, 0, _SHARD_WORDS
        for batch in batches:
            at = 0
            keys_ = batch.column(0).to_numpy()
            cuts = np.append(np.flatnonzero(np.diff(keys_)) + 1, len(keys_))
            while at < len(keys_):
                if held and size >= limit:
                    found, firsts = _search_shard(held, known, window)
                    yield from found
                    # If the last key goes on, its later passages still have to meet the first ones.
                    held = firsts.filter(pc.equal(firsts.column(0), int(keys_[at]))).to_batches()
                    known, size = sum(x.num_rows for x in held), sum(map(_word_count, held))
                    limit = max(_SHARD_WORDS, 2 * size)
                end = int(cuts[np.searchsorted(cuts, at, side="right")])
                held.append(batch.slice(at, end - at))
                size += _word_count(held[-1])
                at = end
        if held:
            yield from _search_shard(held, known, window)[0]

    passages = named.join(wanted, ["h1", "h2", "doc_id"]).select("doc_id", "h1", "h2", "text", "begins").mapInArrow(
        cut, "key long, doc_id long, h1 long, h2 long, begin long, words string"
    )
    covered = (
        passages.repartition("key").sortWithinPartitions("key", "doc_id")
        .mapInArrow(search, "doc_id long, h1 long, h2 long, begin long, end long")
        .groupBy("doc_id", "h1", "h2").agg(F.collect_set(F.struct("begin", "end")).alias("cuts"))
    )
    firsts = named.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"))
    fate = (
        named.select("doc_id", "h1", "h2").distinct().join(firsts, ["h1", "h2"]).join(covered, ["doc_id", "h1", "h2"], "left")
        .select("h1", "h2", "doc_id", (F.col("doc_id") > F.col("first")).alias("copy"), "cuts")
    )

    def remove(batches):
        for batch in batches:
            counts, gone, texts = [], [], []
            for text, copy, cuts in zip(batch.column(1).cast(pa.binary()), batch.column(2), batch.column(3), strict=True):
                words = text.as_py().split()
                if copy.as_py() and len(words) >= window:
                    kept = []
                elif cuts.is_valid:
                    keep = np.ones(len(words), bool)
                    for c in cuts.as_py():
                        keep[c["begin"] : c["end"]] = False
                    kept = [words[i] for i in np.flatnonzero(keep).tolist()]
                else:
                    kept = words
                counts.append(len(words))
                gone.append(len(words) - len(kept))
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    schema = "doc_id long, n_words long, n_removed long, text string"
    plain = rows.filter("doc_id is null").select("doc_id", "text", F.lit(False).alias("copy"), F.lit(None).cast("array<struct<begin:long,end:long>>").alias("cuts"))
    return (
        named.join(fate, ["h1", "h2", "doc_id"]).select("doc_id", "text", "copy", "cuts").union(plain).mapInArrow(remove, schema)
    )


def _passages(rows: list[tuple]) -> pa.RecordBatch:
    names = ["key", "doc_id", "h1", "h2", "begin"]
    columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(5)]
    return pa.RecordBatch.from_arrays([*columns, pa.array([r[5] for r in rows], pa.binary()).cast(pa.string())], [*names, "words"])


def _split_runs(begins, sizes, keys, second, marks: dict[int, bool]):
    """The marked runs, the heavy ones cut where the second key changes, and the keys that they then have."""
    keys, places, lengths = keys.copy(), [], []
    for b, n in zip(begins.tolist(), sizes.tolist(), strict=True):
        if b in marks:
            inner = np.flatnonzero(np.diff(second[b : b + n])) + 1 if marks[b] else np.zeros(0, np.int64)
            if marks[b]:
                keys[b : b + n] ^= second[b : b + n]
            edges = np.concatenate([[0], inner, [n]])
            places.append(b + edges[:-1])
            lengths.append(np.diff(edges))
    return np.concatenate(places), np.concatenate(lengths), keys


def _word_count(passages: pa.RecordBatch) -> int:
    """About how many words the passages have."""
    return (pc.sum(pc.binary_length(passages.column(5))).as_py() or 0) // 6


def _search_shard(held: list[pa.RecordBatch], known: int, window: int) -> tuple[list[pa.RecordBatch], pa.Table]:
    """The stretches of words in the shard's passages that an earlier document has.

    The first ``known`` passages were searched before. Also returns the passages that are the first to have some run.
    """
    table = pa.Table.from_batches(held)
    docs, begins = table.column(1).to_numpy(), table.column(4).to_numpy()
    numbers: dict[bytes, int] = {}
    seen: dict[bytes, int] = {}
    which = np.fromiter((seen.setdefault(t, len(seen)) for t in table.column(5).cast(pa.binary()).to_pylist()), np.int64, len(docs))
    texts = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in t.split(b" ")]) for t in seen]
    owners = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(owners, which, docs)
    first = PassageIndex(texts, owners, window).first_owners(texts)
    rows, starts, ends = [], [], []
    for row, (text, doc, begin) in enumerate(zip(which[known:].tolist(), docs[known:].tolist(), begins[known:].tolist(), strict=True), known):
        hit = np.flatnonzero(np.diff(np.concatenate([[False], first[text] < doc, [False]])))
        for a, b in hit.reshape(-1, 2).tolist():
            rows.append(row)
            starts.append(begin + a)
            ends.append(begin + b + window - 1)
    found = table.select([1, 2, 3]).take(pa.array(rows, pa.int64()))
    for name, values in (("begin", starts), ("end", ends)):
        found = found.append_column(name, pa.array(values, pa.int64()))
    new = np.array([(f == owner).any() for f, owner in zip(first, owners.tolist(), strict=True)])
    own = np.flatnonzero(new[which] & (docs == owners[which]))
    own = own[np.unique(which[own], return_index=True)[1]]
    return found.to_batches(), table.take(pa.array(own))
