"""A hash tree over the rows of a dataset: one root for all, and a short proof for each row."""

from __future__ import annotations

from hashlib import sha256
from itertools import count, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioscope.plans.storage import path_exists, write_and_read

# Only every sixth level is stored; blocks of 64 nodes hold what it takes to make the levels between.
_LEVELS = 6


def row_digest(*columns):
    """Hash of a row: for each value its UTF-8 byte count, a colon and the value, or a dash if it is null."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded(digest, proof):
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.replace(step, F.lit("*"), node).cast("binary"), 256))


def _numbered(leaves: DataFrame, folder: str) -> DataFrame:
    """``leaves`` with their ``place`` in their group, in order of ``key``, and the group's ``size``.

    Rows are sorted into ranges, however large a group is. Only counts of rows by range
    and group are added up in order.
    """
    # Rows that repeat in all of this are equal, so any order of them gives the same tree.
    order = ["group", "key", "digest", F.monotonically_increasing_id()]
    number = F.monotonically_increasing_id()
    ranges = leaves.repartitionByRange(*order).sortWithinPartitions("group", "key", "digest")
    stored = write_and_read(ranges.select("*", number.alias("place")), f"{folder}/sorted")
    part = F.shiftright("place", 33)
    counts = stored.groupBy("group", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("group")
    starts = write_and_read(
        counts.select(
            F.col("group").alias("of_group"), "part", F.sum("n").over(whole).alias("size"),
            (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        ),
        f"{folder}/starts",
    )
    same = F.col("group").eqNullSafe(F.col("of_group")) & (part == F.col("part"))
    return stored.join(starts, same).withColumn("place", F.col("place") + F.col("shift")).drop("of_group", "part", "shift")


def _tree(nodes: list[str], size: int) -> list[list[str]]:
    """The levels above ``nodes``, up to the next stored one or to the group's top."""
    levels = [nodes]
    for _ in range(min(_LEVELS, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([sha256((a + b).encode()).hexdigest() for a, b in zip_longest(below[::2], below[1::2], fillvalue="")])
    return levels


def _proofs(levels: list[list[str]], above: list[str]) -> list[list[str]]:
    """The steps from each of the lowest nodes to the root: what is hashed, with a star for the node so far."""
    steps = [above]
    for level in reversed(levels[:-1]):
        new = []
        for i in range(len(level)):
            step = f"{level[i - 1]}*" if i & 1 else f"*{level[i + 1]}" if i + 1 < len(level) else "*"
            new.append([step, *steps[i >> 1]])
        steps = new
    return steps


def _blocks(batches):
    """Tables of whole blocks, and where each begins; those rows are marked in the column ``starts``."""
    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        starts = np.flatnonzero(held.column("starts").to_numpy())
        if len(starts) > 1:
            yield held.slice(0, starts[-1]), starts.tolist()
            held = held.slice(starts[-1])
    if held is not None and held.num_rows:
        yield held, [0, held.num_rows]


def _top(spark: SparkSession, folder: str) -> int:
    """The number of the highest stored level."""
    return next(n for n in count(1) if not path_exists(spark, f"{folder}/level-{n + 1}"))


def _in_blocks(nodes: DataFrame, *then) -> DataFrame:
    block = F.shiftright("place", _LEVELS)
    return nodes.repartition("group", block).sortWithinPartitions("group", "place", *then)


def _store_levels(leaves: DataFrame, folder: str) -> None:
    """Write the numbered leaves as ``level-0``, then every sixth level up to the top of each group."""

    def climb(batches):
        for table, starts in _blocks(batches):
            digests, sizes = table.column("digest").to_pylist(), table.column("size").to_pylist()
            tops = [_tree(digests[a:b], sizes[a])[-1][0] for a, b in zip(starts[:-1], starts[1:], strict=True)]
            first = table.take(pa.array(starts[:-1]))
            yield from pa.table(
                [first.column("group"), pc.shift_right(first.column("place"), _LEVELS),
                 pa.array([-(-sizes[a] >> _LEVELS) for a in starts[:-1]], pa.int64()), pa.array(tops, pa.string())],
                ["group", "place", "size", "digest"],
            ).to_batches()

    level = write_and_read(_numbered(leaves, folder), f"{folder}/level-0")
    for number in count(1):
        marked = level.select("group", "place", "size", "digest", (F.col("place") % (1 << _LEVELS) == 0).alias("starts"))
        above = _in_blocks(marked).mapInArrow(climb, "group string, place long, size long, digest string")
        level = write_and_read(above, f"{folder}/level-{number}")
        if level.filter("size > 1").isEmpty():
            return


def _extract(spark: SparkSession, folder: str, above: DataFrame) -> DataFrame:
    """The leaves stored in ``folder`` with their ``proof``, made level by level from what lies ``above``.

    ``above`` has the proof of each group's top and its ``subroot``. Each stored level is met by the proofs of the
    level over it; the levels between are made again from their block's nodes and not kept.
    """

    def descend(batches):
        for table, starts in _blocks(batches):
            node = ~table.column("starts").to_numpy()
            digests, sizes, over = (table.column(c).to_pylist() for c in ("digest", "size", "above"))
            proofs = []
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                proofs += _proofs(_tree(digests[a + 1 : b], sizes[a + 1]), over[a])
            subroots = table.column("subroot").take(pa.array(np.repeat(starts[:-1], np.diff(starts) - 1)))
            found = table.drop(["starts", "size", "above", "subroot"]).filter(pa.array(node))
            yield from found.append_column("subroot", subroots).append_column("proof", pa.array(proofs, pa.list_(pa.string()))).to_batches(10_000)

    for below in range(_top(spark, folder) - 1, -1, -1):
        nodes = spark.read.parquet(f"{folder}/level-{below}")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.drop("size").schema)
        heads = above.select("group", F.shiftleft("place", _LEVELS).alias("place"), "subroot", F.col("proof").alias("above"), F.lit(True).alias("starts"))
        met = nodes.withColumn("starts", F.lit(False)).unionByName(heads, allowMissingColumns=True)
        above = _in_blocks(met, F.desc("starts")).mapInArrow(descend, f"{schema}, subroot string, proof array<string>")
    return above


def write_manifest(leaves: DataFrame, folder: str) -> None:
    """Write the hash tree of ``leaves(group, key, digest)`` to the new ``folder``.

    The leaves of each group are taken in order of ``key``, nulls first, equal keys by digest. While several nodes are
    left, every two neighbours become the hash of their digests, and a last one alone that of its own.
    The groups' tops, in order of ``group`` with null first, make one more tree in the same way; its top is the root.

    Leaves are sorted into ranges and hashed in blocks of 64, so neither a large group nor
    repeated rows gather in one task. Every sixth level is stored. Further columns are
    kept with the leaves. An empty table has no root.
    """
    spark = leaves.sparkSession
    hashed = write_and_read(leaves.withColumn("group", F.col("group").cast("string")), f"{folder}/leaves")
    _store_levels(hashed, f"{folder}/groups")
    tops = spark.read.parquet(f"{folder}/groups/level-{_top(spark, f'{folder}/groups')}")
    _store_levels(tops.select(F.lit(None).cast("string").alias("group"), F.col("group").alias("key"), "digest"), f"{folder}/root")


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The leaves of a manifest with their ``subroot``, the ``root``, and a ``proof``.

    A proof holds a text for each level up to the root: the digests hashed there, with a star in place of the node that
    the steps before give. ``folded(digest, proof)`` follows them. Of a row that is as it was, it gives the root.
    """
    top = spark.read.parquet(f"{folder}/root/level-{_top(spark, f'{folder}/root')}")
    root = top.first()
    heads = top.select("group", "place", F.array().cast("array<string>").alias("proof"), F.lit(None).cast("string").alias("subroot"))
    groups = _extract(spark, f"{folder}/root", heads)
    above = groups.select(F.col("key").alias("group"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"))
    return _extract(spark, f"{folder}/groups", above).drop("place").withColumn("root", F.lit(root and root.digest).cast("string"))
