"""Approximate nearest neighbours with balanced posting lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.plans.storage import run_folder, write_and_read


def _balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of ``lists`` groups of equal size: each group is halved across its two centres."""
    groups = [np.arange(len(sample))]
    while len(groups) < lists:
        halves = []
        for g in groups:
            x = sample[g]
            ends = x[[0, np.argmax(((x - x[0]) ** 2).sum(axis=1))]]
            for _ in range(4):
                near = ((x - ends[0]) ** 2).sum(axis=1) <= ((x - ends[1]) ** 2).sum(axis=1)
                if near.all() or not near.any():
                    break
                ends = np.stack([x[near].mean(axis=0), x[~near].mean(axis=0)])
            order = np.argsort(x @ (ends[1] - ends[0]), kind="stable")
            halves += [g[order[: len(g) // 2]], g[order[len(g) // 2 :]]]
        groups = halves
    return np.stack([sample[g].mean(axis=0) for g in groups])


class CentroidGraph:
    """A graph of each centroid's nearest others, searched from a few spread entry points."""

    def __init__(self, centroids: np.ndarray, degree: int = 16):
        self.centroids = centroids.astype(np.float32)
        self._squares = (centroids * centroids).sum(axis=1)
        self._entries = np.arange(0, len(centroids), max(1, len(centroids) // 128))
        near = []
        for at in range(0, len(centroids), 512):
            far = _squares(centroids[at : at + 512], centroids)
            near.append(np.argsort(far, axis=1, kind="stable")[:, : degree + 1])
        self._near = np.concatenate(near)

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest ``width`` centroids found for each vector, nearest first, and their distances."""
        width = min(width, len(self.centroids))
        rows, vectors = np.arange(len(vectors))[:, None], vectors.astype(np.float32)
        own = (vectors * vectors).sum(axis=1, keepdims=True)
        far = _squares(vectors, self.centroids[self._entries])
        first = np.argsort(far, axis=1, kind="stable")[:, :width]
        best = self._entries[first]
        while True:
            seen = np.sort(np.concatenate([best, self._near[best].reshape(len(vectors), -1)], axis=1), axis=1)
            gap = own - 2 * (self.centroids[seen] @ vectors[:, :, None])[:, :, 0] + self._squares[seen]
            gap[:, 1:][seen[:, 1:] == seen[:, :-1]] = np.inf
            order = np.argsort(gap, axis=1, kind="stable")[:, :width]
            new, gap = seen[rows, order], gap[rows, order]
            if new.shape == best.shape and (new == best).all():
                return best, np.sqrt(np.maximum(gap, 0))
            best = new


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, list_size: int = 128, max_lists: int = 1 << 14,
    sample_rows: int = 1 << 16, copies: int = 8, border: float = 1.3, probes: int = 64, ratio: float = 1.6,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each query.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``; ``score`` is the
    Euclidean distance in double precision, and ties go to the smaller ``vec_id``. A
    query never finds its own id.

    Centroids of about ``list_size`` vectors each come from a sample of about ``sample_rows``
    at most, drawn by hash, so that all tasks together send no more than that; all vectors are indexed. A vector near a border is put on
    up to ``copies`` lists whose centroids are at most ``border`` times as far as the nearest.
    A query reads up to ``probes`` lists whose centroids are at most ``ratio`` times as far
    as the nearest, and at least eight. Lists and queries meet in a shuffle by list.

    Of equal vectors, only the ``k + 1`` with the smallest ids are listed: no
    result can hold another, so a vector with very many copies makes no long list.
    Rows take no part if their id or vector is null, or the vector is zero, has
    null or non-finite components, or another dimension than most sampled ones. If
    nothing is left, the result is empty.
    """
    value = F.col("embedding").cast("array<double>")

    def usable(df):
        fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        some = F.exists("embedding", lambda x: x != 0)
        return df.select(F.col("vec_id").cast("long"), value.alias("embedding")).filter(F.col("vec_id").isNotNull() & fine & some)

    rows = usable(vectors)
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    folder = run_folder(vectors.sparkSession, "neighbours")
    listed = write_and_read(rows.distinct().withColumn("copy", copy).filter(F.col("copy") <= k + 1).drop("copy"), f"{folder}/vectors")
    count = listed.count()
    wanted = min(sample_rows, 32 * (count // list_size + 32))
    drawn = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(max(count, 1))) < wanted
    sample = listed.filter(drawn).select("vec_id", F.col("embedding").cast("array<float>")).toArrow().sort_by("vec_id").column(1)
    sizes = pc.list_value_length(sample)
    modes = pc.value_counts(sizes).to_pylist()
    dimension = max(((m["counts"], m["values"]) for m in modes), default=(0, 0))[1]
    points = _matrix(sample.filter(pc.equal(sizes, dimension)).combine_chunks()).astype(float) if dimension else np.zeros((0, 1))
    lists = 1
    while lists * 2 <= min(max_lists, count / list_size, len(points) / 4):
        lists *= 2
    graph = vectors.sparkSession.sparkContext.broadcast(
        CentroidGraph(_balanced_centroids(points, lists)) if len(points) else None
    )

    def place(width, reach, least, kind):
        def run(batches):
            for batch in batches:
                for at in range(0, batch.num_rows, 64):
                    part = batch.slice(at, 64)
                    values = _matrix(part.column(1))
                    found, gap = (x[:, :width] for x in graph.value.search(values, max(width, 16)))
                    keep = (gap <= reach * gap[:, :1]) | (np.arange(found.shape[1]) < least)
                    row = np.repeat(np.arange(len(values)), keep.sum(axis=1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[keep] * 2 + kind), part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row))],
                        ["list", "vec_id", "embedding"],
                    )

        return run

    def search(batches):
        current, asked = -1, []
        for batch in batches:
            lists_, ids, values = batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2))
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(lists_)) + 1, [len(lists_)]])
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                if lists_[a] >> 1 != current:
                    current, asked = lists_[a] >> 1, []
                if lists_[a] & 1 == 0:
                    asked.append((ids[a:b], values[a:b]))
                    continue
                for names, wanted in asked:
                    for q in range(0, len(names), 64):
                        yield from best(names[q : q + 64], wanted[q : q + 64], ids[a:b], values[a:b])

    def best(names, wanted, ids, values):
        for at in range(0, len(ids), 1024):
            part = ids[at : at + 1024]
            gap = np.sqrt(((wanted[:, None, :] - values[None, at : at + 1024]) ** 2).sum(axis=2))
            gap[names[:, None] == part] = np.inf
            order = np.lexsort((np.broadcast_to(part, gap.shape), gap), axis=1)[:, :k]
            row = np.repeat(np.arange(len(names)), order.shape[1])
            column, fine = order.reshape(-1), np.isfinite(gap[row, order.reshape(-1)])
            row, column = row[fine], column[fine]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[row]), pa.array(part[column]), pa.array(gap[row, column])], ["query_id", "vec_id", "score"]
            )

    schema = "list long, vec_id long, embedding array<double>"
    right = F.size("embedding") == dimension
    met = (
        usable(queries).distinct().filter(right).mapInArrow(place(probes, ratio, 8, 0), schema)
        .union(listed.filter(right).mapInArrow(place(copies, border, 1, 1), schema))
        .repartition(F.shiftright("list", 1)).sortWithinPartitions("list")
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        met.mapInArrow(search, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
