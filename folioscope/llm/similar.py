"""Documents that share most of their word shingles, found by equal parts of their shingle sets."""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.llm.components import connected_components
from folioscope.llm.frequent import most_frequent
from folioscope.llm.words import WordHashes, run_hashes
from folioscope.operators.common import bounded_broadcast
from folioscope.plans.storage import run_folder, write_and_read

_LARGE = 3000
_FEW_ROWS = 2_000_000
_ODD = [f"odd{i}" for i in range(4)]


def shingle_set(hashes: WordHashes, text: bytes | None, size: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; a shorter text is one shingle, without words it has none."""
    words = (text or b"").lower().split()
    return np.unique(run_hashes(hashes.of(words), min(size, len(words)))) if words else np.zeros(0, np.uint64)


def parity(found: np.ndarray) -> np.ndarray:
    """Which of 1,024 places get an odd number of the set's hashes, as 64-bit integers; 16,384 for a large set.

    Two sets differ in at least as many shingles as their places differ.
    """
    places = 1024 if len(found) < _LARGE else 16_384
    odd = np.bincount((found % np.uint64(places)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _too_far(percent: int):
    """Whether two sets cannot be similar enough, judged by their sizes and the parities of 256 places."""
    n, m = F.col("n_shingles"), F.col("other_shingles")
    differing = sum(F.bit_count(F.col(f"odd{i}").bitwiseXOR(F.col(f"other_odd{i}"))) for i in range(4))
    return (100 * F.least(n, m) < percent * F.greatest(n, m)) | ((100 + percent) * differing > (100 - percent) * (n + m))


@lru_cache(maxsize=8)
def _size_limits(percent: int) -> list[int]:
    """The largest size in each class of sizes; similar sets are in one class or in neighbouring ones."""
    limits = [1]
    while limits[-1] < 1 << 32:
        limits.append(max(limits[-1] + 1, 100 * limits[-1] // percent))
    return limits


@lru_cache(maxsize=1024)
def _parts(limit: int, percent: int) -> tuple[np.ndarray, int]:
    """Where the parts begin into which sets of up to ``limit`` shingles are cut, and how many parts may be empty.

    There are more parts than two similar sets of that size have differences, by one and the number that may be empty.
    Without differences there are no parts.
    """
    differences = 2 * (100 - percent) * limit // (100 + percent)
    spare = differences // 24 + (differences >= 3) + (differences >= 10)
    count = differences + 1 + spare if differences else 0
    return np.arange(count, dtype=np.uint64) * np.uint64((1 << 64) // max(count, 2)), spare


def part_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two different sets share at least one if they are similar.

    A set is cut by the values of its hashes, and each part gives a key. Differences cannot touch all parts, so
    similar sets have equal ones. Empty parts say little and give keys only if there are so many of them
    that no other part need be equal. A set is cut once for its own class of sizes and once for the next.
    """
    keys = [np.zeros(0, np.uint64)]
    if percent == 100:
        return keys[0]
    limits = _size_limits(percent)
    total = np.append(np.uint64(0), np.cumsum(found, dtype=np.uint64))
    own = bisect_left(limits, len(found))
    for limit in limits[own : own + 2]:
        begins, spare = _parts(limit, percent)
        ends = np.append(np.searchsorted(found, begins), len(found))
        used = np.diff(ends) > 0
        if len(used) - np.count_nonzero(used) > spare:
            used[:] = True
        place = np.arange(len(used), dtype=np.uint64) + np.uint64(limit << 24)
        key = (np.diff(total[ends]) + place * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
        keys.append((key ^ key >> np.uint64(32))[used])
    return np.concatenate(keys)


def _describe(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """For each row, a digest of its set of shingles, its parity and the keys of its parts."""

    def run(batches):
        hashes = WordHashes()
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            sizes, digests, keys, parities, few = [], [], [], [], []
            for text in batch.column(0).cast(pa.binary()):
                found = shingle_set(hashes, text.as_py(), shingle)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                keys.append(part_keys(found, percent).view(np.int64))
                parities.append(parity(found))
                few.append(np.bitwise_xor.reduce(parities[-1].reshape(-1, 4)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(keys), _lists(parities), *map(pa.array, np.array(few).T)],
                [*batch.schema.names[1:], "n_shingles", "digest", "keys", "parity", *_ODD],
            )

    return texts.select("text", F.monotonically_increasing_id().alias("row"), "doc_id", "h1", "h2").mapInArrow(
        run,
        "row long, doc_id long, h1 long, h2 long, n_shingles long, digest binary, keys array<long>, parity array<long>, "
        + ", ".join(f"{c} long" for c in _ODD),
    )


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(v) for v in values]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *values])))


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, shingle: int, percent: int, folder: str) -> DataFrame:
    """The pairs ``a, b`` of rows whose sets are similar enough, compared shingle by shingle.

    Pairs whose parities differ too much go first. Only the texts of the others are read, and their sets made again.
    """
    total = F.col("n_shingles") + F.col("other_shingles")
    differing = F.aggregate(F.zip_with("parity", "other", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    near = (F.size("parity") != F.size("other")) | ((100 + percent) * differing <= (100 - percent) * total)
    near &= 100 * F.least("n_shingles", "other_shingles") >= percent * F.greatest("n_shingles", "other_shingles")
    paired = bounded_broadcast(pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct(), _FEW_ROWS)
    known = sets.join(paired, "row", "left_semi").select(F.col("row").alias("a"), "n_shingles", "parity")
    pairs = write_and_read(
        pairs.join(known, "a").join(known.toDF("b", "other_shingles", "other"), "b").filter(near).select("a", "b"), f"{folder}-near"
    )

    def run(batches):
        hashes = WordHashes()
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            found = [shingle_set(hashes, text.as_py(), shingle).view(np.int64) for text in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(found)], ["row", "shingles"])

    rows = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct()
    needed = write_and_read(sets.select("row", "h1", "h2").join(rows, "row"), f"{folder}-rows")
    # Copies of a text are told apart no further: any of them gives the set.
    chosen = texts.join(bounded_broadcast(needed, _FEW_ROWS), ["h1", "h2"]).select("row", "text").dropDuplicates(["row"])
    known = write_and_read(chosen.mapInArrow(run, "row long, shingles array<long>"), f"{folder}-sets")
    both = pairs.join(known.select(F.col("row").alias("a"), F.col("shingles").alias("left")), "a").join(
        known.select(F.col("row").alias("b"), F.col("shingles").alias("right")), "b"
    )
    shared = F.size(F.array_intersect("left", "right")).cast("long")
    enough = both.select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).cast("long").alias("total"))
    return enough.filter((100 + percent) * F.col("shared") >= percent * F.col("total")).select("a", "b")


def _links(index: DataFrame, percent: int, most_common: int, verified, folder: str) -> DataFrame | None:
    """Links ``a, b`` between members that connect all similar sets; None if no two share a key.

    ``index`` lists the members under each key; ``verified`` takes pairs and a folder and returns the similar ones.
    A turn compares one member of each list with the others. Those found similar become one component, and a list
    matters only as long as it holds several. Once few pairs between components are left, all of them are
    compared. A large group of near copies thus costs about as many comparisons as it has members. The first
    turn takes the member that is in most of the large lists, since the others mostly differ least from it.
    """
    links, before = None, float("inf")
    listed = index.withColumn("component", F.col("member"))
    entries = index.count()
    for turn in count():
        of_each = listed.groupBy("key", "component").count()
        lists = write_and_read(
            of_each.groupBy("key").agg(F.sum("count").alias("size"), F.max(F.struct("count", "component")).alias("main"))
            .select("key", "size", F.col("main.component").alias("main"), (F.col("size") - F.col("main.count")).alias("outside")).filter("outside > 0"),
            f"{folder}/lists-{turn}",
        )
        left = lists.agg(F.sum(F.col("outside") * F.col("size"))).first()[0]
        if not left:
            return links
        last = left <= 4 * entries or left > before / 2
        before = left
        mixed = listed.join(lists.select("key", "main"), "key")
        order = F.xxhash64(F.lit(turn), "member")
        if not last and turn == 0:
            large = F.broadcast(most_frequent(lists, "size", most_common).select("key", "size"))
            central = write_and_read(listed.join(large, "key").groupBy("member").agg(F.sum("size").alias("met")), f"{folder}/central")
            mixed, order = mixed.join(central, "member", "left"), -F.coalesce("met", F.lit(0))
        outside, rest = mixed.filter("component <> main"), mixed
        if not last:
            # At first each member is its own component, and any of them may be compared with the others.
            rest = mixed if turn == 0 else mixed.filter("component = main")
            one = F.struct("member", "component", "n_shingles", *_ODD)
            rest = rest.groupBy("key").agg(F.min_by(one, F.struct(order, "member")).alias("one")).select("key", "one.*")
            outside = mixed if turn == 0 else outside
        other = rest.select(
            "key", F.col("member").alias("other"), F.col("component").alias("other_component"), F.col("n_shingles").alias("other_shingles"),
            *[F.col(c).alias(f"other_{c}") for c in _ODD],
        )
        close = outside.join(other, "key").filter("component <> other_component").filter(~_too_far(percent))
        pairs = write_and_read(close.select(F.least("member", "other").alias("a"), F.greatest("member", "other").alias("b")).distinct(), f"{folder}/pairs-{turn}")
        found = write_and_read(verified(pairs, f"{folder}/compared-{turn}"), f"{folder}/links-{turn}")
        links = found if links is None else links.union(found)
        if last:
            return links
        merged = connected_components(links).withColumnRenamed("component", "merged")
        listed = write_and_read(
            index.join(merged, F.col("member") == F.col("node"), "left").select(*index.columns, F.coalesce("merged", "member").alias("component")),
            f"{folder}/listed-{turn}",
        )


def similar_documents(docs: DataFrame, shingle: int = 4, percent: int = 85, most_common: int = 1 << 20) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    Two documents are linked if the shingles they share are at least ``percent`` % of
    those that either has. Shingles are runs of ``shingle`` words between ASCII white space,
    A-Z in lower case; repeats count once, and a shorter text is one shingle.
    ``component_id`` is the smallest ``doc_id`` reachable over such links, its own included.

    Equal sets are compared once. Each set is cut into more parts than similar sets have differences, so
    similar ones have a whole part in common. Sets meet under their parts, which hold several shingles
    and are hardly ever equal by chance, and are then compared exactly. The ``most_common`` parts
    tell which set lies in the middle of a large group, to be compared first.

    Null and empty texts have no shingles and no links. Rows with a null ``doc_id`` take part;
    a component of such rows alone has a null ``component_id``. Repeated rows all come back. An
    empty table gives an empty result. Other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "similar")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).withColumns(
        {"h1": F.xxhash64("text"), "h2": F.xxhash64(F.lit(1), "text")}
    )
    sets = write_and_read(_describe(texts, shingle, percent), f"{folder}/sets")
    filled = sets.filter("n_shingles > 0")
    distinct = write_and_read(filled.groupBy("digest").agg(F.min("row").alias("member"), F.min("doc_id").alias("smallest")), f"{folder}/distinct")
    copies = write_and_read(filled.select("row").join(distinct, F.col("row") == F.col("member"), "left_anti"), f"{folder}/copies")
    parts = filled.join(bounded_broadcast(copies, _FEW_ROWS), "row", "left_anti").select(
        F.col("row").alias("member"), F.explode("keys").alias("key")
    )
    # Nearly all parts are in one set only and end here.
    of_part = Window.partitionBy("key")
    met = parts.withColumn("sets", F.count("*").over(of_part)).filter("sets > 1")
    # Near copies have many parts in common. Parts found in the same sets are put together under a hash of these sets.
    met = met.withColumn("met", F.bit_xor(F.xxhash64("member")).over(of_part)).select(F.col("met").alias("key"), "member")
    met = write_and_read(met.distinct(), f"{folder}/met")
    index = write_and_read(met.join(sets.select(F.col("row").alias("member"), "n_shingles", *_ODD), "member"), f"{folder}/index")
    links = _links(index, percent, most_common, lambda pairs, to: _verified(pairs, sets, texts, shingle, percent, to), folder)
    named = distinct
    if links is not None:
        merged = connected_components(links)
        named = named.join(merged, F.col("member") == F.col("node"), "left").withColumn("member", F.coalesce("component", "member"))
    ids = named.groupBy("member").agg(F.min("smallest").alias("component_id"))
    named = write_and_read(named.join(ids, "member").select("digest", "component_id"), f"{folder}/named")
    return (
        filled.join(named, "digest").select("doc_id", "n_shingles", "component_id")
        .union(sets.filter("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
    )
