"""Near-duplicate documents by SimHash fingerprints and a covering code."""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.components import connected_components
from folioscope.plans.storage import run_folder, write_and_read

_SEED = 42


def fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles, as a signed integer.

    Words lie between ASCII white space and have A-Z in lower case. A bit is 1
    if it is set in over half of the shingles' XXH64 hashes, repeats included.
    A text shorter than one shingle is a single shingle; without words it is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], _SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``row_hash`` (of id and text) and ``fingerprint`` for every row of ``docs``."""

    def run(batches):
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(2).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.int64())], ["doc_id", "row_hash", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), _row_hash(), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, row_hash long, fingerprint long"
    )


def _row_hash():
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("row_hash")


# The binary Golay code: 4,096 words of 23 bits, each pattern of 23 bits lying
# within 3 bits of exactly one of them.
_BITS, _CHECKS, _RADIUS, _GENERATOR = 23, 11, 3, 0b101011100011


@cache
def _patterns(most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All 23-bit patterns of up to ``most`` bits grouped by their remainder in the code.

    Returns the patterns ordered by remainder and number of bits, that number,
    and where each remainder's patterns begin. A word XOR a pattern with the
    same remainder is a code word, as far from it as the pattern has bits.
    """
    single = []
    for bit in range(_BITS):
        rest = 1 << bit
        for at in range(_BITS - 1, _CHECKS - 1, -1):
            if rest >> at & 1:
                rest ^= _GENERATOR << (at - _CHECKS)
        single.append(rest)
    found = [(0, 0, 0)]
    for n in range(1, most + 1):
        for bits in combinations(range(_BITS), n):
            rest = 0
            for b in bits:
                rest ^= single[b]
            found.append((rest, n, sum(1 << b for b in bits)))
    table = np.array(sorted(found), np.int64)
    return table[:, 2], table[:, 1], np.searchsorted(table[:, 0], np.arange((1 << _CHECKS) + 1))


@cache
def _remainders() -> np.ndarray:
    """The remainder of every 23-bit pattern."""
    rest = np.arange(1 << _BITS, dtype=np.int32)
    for at in range(_BITS - 1, _CHECKS - 1, -1):
        rest ^= (rest >> at & 1) * np.int32(_GENERATOR << (at - _CHECKS))
    return rest.astype(np.int16)


def _near_words(part: np.ndarray, extra: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code words within 3 + ``extra`` bits of each pattern: its row, the word, the bits beyond 3."""
    patterns, weight, begin = _patterns(_RADIUS + extra)
    rest = _remainders()[part]
    count = begin[rest + 1] - begin[rest]
    row = np.repeat(np.arange(len(part)), count)
    at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + begin[rest[row]]
    return row, part[row] ^ patterns[at], np.maximum(weight[at] - _RADIUS, 0)


def anchors(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where fingerprints meet: row, anchor, and whether the anchor is the row's own.

    The 64 bits fall into three parts. Two prints within ``distance`` differ by
    at most two thirds of it in some pair of parts. Each pair of parts is
    covered by pairs of Golay code words: a print's own anchor is the pair
    nearest to it, at most 3 bits away in each part. Any print at most ``d``
    bits from it lies at most ``d`` bits further from that anchor, and so is
    sent there, too. All pairs within ``distance`` therefore meet at an own anchor.
    """
    prints = prints.astype(np.uint64)
    mask = np.uint64((1 << _BITS) - 1)
    parts = [(prints >> np.uint64(s) & mask).astype(np.int64) for s in (0, _BITS, 2 * _BITS)]
    most = 2 * distance // 3
    near = [_near_words(p, most) for p in parts]
    first = [np.searchsorted(n[0], np.arange(len(prints) + 1)) for n in near]
    out = []
    for k, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        row, word, extra = near[i]
        count = (first[j][1:] - first[j][:-1])[row]
        left = np.repeat(np.arange(len(row)), count)
        right = np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count) + first[j][row[left]]
        beyond = extra[left] + near[j][2][right]
        keep = beyond <= most
        left, right = left[keep], right[keep]
        anchor = (k << 2 * _BITS) | word[left] << _BITS | near[j][1][right]
        out.append((row[left], anchor, _own(near[i], left) & _own(near[j], right)))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _own(near, at: np.ndarray) -> np.ndarray:
    return near[2][at] == 0


def _links_in_runs(anchor: np.ndarray, own: np.ndarray, prints: np.ndarray, distance: int):
    """Links between prints that share an anchor; rows are ordered by anchor, own ones first.

    Small groups are compared at once. In a large group each own print links
    only to what is not yet linked to it through others, so a group of near
    copies gives about as many links as it has members.
    """
    begins = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    sizes = np.diff(np.append(begins, len(anchor)))
    run = np.repeat(np.arange(len(begins)), sizes)
    small = own & (sizes[run] <= 16)
    row = np.flatnonzero(small)
    left = np.repeat(row, sizes[run[row]])
    right = np.arange(len(left)) - np.repeat(np.cumsum(sizes[run[row]]) - sizes[run[row]], sizes[run[row]]) + begins[run[left]]
    close = (np.bitwise_count(prints[left] ^ prints[right]) <= distance) & (prints[left] != prints[right])
    a, b = [prints[left[close]]], [prints[right[close]]]
    for r in np.flatnonzero((sizes > 16) & own[begins]):
        group = prints[begins[r] : begins[r] + sizes[r]]
        group_of = np.arange(len(group))
        for i in range(int(own[begins[r] : begins[r] + sizes[r]].sum())):
            near = np.flatnonzero(np.bitwise_count(group ^ group[i]) <= distance)
            others, at = np.unique(group_of[near], return_index=True)
            new = others != group_of[i]
            if new.any():
                b.append(group[near[at[new]]])
                a.append(np.full(len(b[-1]), group[i]))
                group_of[np.isin(group_of, others)] = group_of[i]
    return np.concatenate(a), np.concatenate(b)


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` bits.

    ``prints`` has distinct, non-null values in ``fingerprint``. Two prints
    within the distance are linked directly or through others within it.
    """

    def spread(batches):
        for batch in batches:
            values = batch.column(0).to_numpy()
            for at in range(0, len(values), 2000):
                part = values[at : at + 2000]
                row, anchor, own = anchors(part.view(np.uint64), distance)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor << 1 | ~own), pa.array(part[row])], ["anchor", "fingerprint"]
                )

    def compare(batches):
        held: list[np.ndarray] = []  # the last anchor's rows, which may go on in the next batch
        for batch in batches:
            new = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            if held and new[0, -1] >> 1 == held[0][0, 0] >> 1:
                held.append(new)
                continue
            rows = np.concatenate([*held, new], axis=1)
            cut = np.searchsorted(rows[0], rows[0, -1] >> 1 << 1)
            held = [rows[:, cut:]]
            yield from links(rows[:, :cut])
        if held:
            yield from links(np.concatenate(held, axis=1))

    def links(rows):
        if rows.shape[1]:
            a, b = _links_in_runs(rows[0] >> 1, rows[0] & 1 == 0, rows[1].view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    met = prints.select("fingerprint").mapInArrow(spread, "anchor long, fingerprint long")
    return (
        met.repartition(F.shiftright("anchor", 1)).sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )


def _grouped(docs: DataFrame, shingle: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of each row, and the group of each fingerprint (one of its members)."""
    folder = run_folder(docs.sparkSession, "simhash")
    marked = write_and_read(fingerprints(docs, shingle), f"{folder}/fingerprints")
    distinct = marked.select("fingerprint").distinct()
    linked = connected_components(near_links(distinct, distance))
    groups = (
        distinct.join(linked, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", F.coalesce("component", "fingerprint").alias("group"))
    )
    return marked, write_and_read(groups, f"{folder}/groups")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Rows whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over such links, its
    own included. Fingerprints are made once per row and compared once per
    distinct value, so exact copies cost nothing further.

    Texts without words (null texts too) have fingerprint 0 and are linked like
    any others. Rows with a null ``doc_id`` take part; a component of such rows
    alone has a null ``component_id``. Repeated rows all come back. An empty
    table gives an empty result. Other columns are ignored.
    """
    marked, groups = _grouped(docs, shingle, distance)
    smallest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")).join(groups, "fingerprint")
    ids = smallest.groupBy("group").agg(F.min("smallest").alias("component_id"))
    return (
        marked.join(groups.join(ids, "group").select("fingerprint", "component_id"), "fingerprint")
        .select("doc_id", "fingerprint", "component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of ``docs``, with all its columns, for each component of ``near_duplicates``.

    The row with the smallest ``doc_id`` stays; a row without an id only if no other has one.
    Of rows that repeat both id and text, one stays.
    """
    marked, groups = _grouped(docs, shingle, distance)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash")
    first = marked.groupBy("fingerprint").agg(F.min(order).alias("first")).join(groups, "fingerprint")
    kept = first.groupBy("group").agg(F.min("first").alias("first")).select("first.row_hash")
    return (
        docs.select(F.struct("*").alias("row"), _row_hash()).join(kept, "row_hash", "left_semi")
        .dropDuplicates(["row_hash"]).select("row.*")
    )
