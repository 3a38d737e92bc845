"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.tokens import narrow_type, text_encoder
from folioscope.plans.storage import run_folder, write_and_read


def tokenise(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id, ids, n_tokens, part, before`` for every row of ``docs``.

    ``ids`` are the text's token ids and ``end_id``, as bytes of the narrowest
    unsigned type. ``part`` numbers the task that encoded the row and
    ``before`` counts that task's ids ahead of it.
    """

    def encode(batches):
        encoder, part, before = text_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        kind = narrow_type(max(encoder.vocab_size, end_id + 1))
        for batch in batches:
            texts = batch.column(1)
            rows, counts, starts = [], [], []
            for text in texts:
                ids = encoder.encode(text.as_py())
                rows.append(np.append(ids, np.uint32(end_id)).astype(kind).tobytes())
                counts.append(len(ids) + 1)
                starts.append(before)
                before += len(ids) + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.binary()), pa.array(counts, pa.int64()),
                 pa.array([part] * len(rows), pa.int64()), pa.array(starts, pa.int64())],
                ["doc_id", "ids", "n_tokens", "part", "before"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary, n_tokens long, part long, before long"
    )


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Concatenate all documents' ids and cut them into sequences of ``length`` ids.

    Two passes. The first encodes every text once, into a table under the
    session's shared folder, and totals the ids of each task; running sums of
    those totals (one number per task) give each task its place in the whole
    corpus. The second cuts each document where the fixed windows end. Only
    the very last sequence can be short, so there is next to no padding.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in there).

    A null or empty text is one end id. Rows with a null or repeated
    ``doc_id`` are packed like any other. An empty table gives no pieces.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    stored = write_and_read(tokenise(docs, tokenizer_path, end_id), run_folder(spark, "packing"))
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    firsts = dict(zip([r.part for r in totals], np.cumsum([0] + [r.n for r in totals]).tolist(), strict=False))
    kind = narrow_type(max(text_encoder(tokenizer_path).vocab_size, end_id + 1))

    def cut(batches):
        for batch in (b.slice(at, 100) for b in batches for at in range(0, b.num_rows, 100)):
            count, part, before = (batch.column(i).to_numpy() for i in (2, 3, 4))
            first = before + np.array([firsts[p] for p in part.tolist()], np.int64)
            last = first + count - 1
            pieces = last // length - first // length + 1
            row = np.repeat(np.arange(len(count)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = first[row] // length + nth
            begin = np.maximum(first[row], sequence * length)
            size = np.minimum(last[row] + 1, (sequence + 1) * length) - begin
            start = begin - first[row]
            # The pieces in order are the rows' ids in order, cut elsewhere.
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), kind).astype("<u4")
            ends = np.concatenate([[0], np.cumsum(4 * size)]).astype(np.int32)
            cuts = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(row)), pa.array(start), pa.array(size), cuts,
                 pa.array(count[row]), pa.array(sequence), pa.array(begin - sequence * length)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    return stored.select("ids", "doc_id", "n_tokens", "part", "before").mapInArrow(
        cut,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
