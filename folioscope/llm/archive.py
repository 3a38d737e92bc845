"""Files of token ids for a whole corpus, in document order.

A file holds blocks (see ``codec``), then a directory and its size:

    blocks, compressed directory, its size in bytes (unsigned 32 bits), "TIDX"

The directory lists the file's place (two integers), its number of documents, their
identifiers, 1 for each null one, and their numbers of ids, all as little-endian
signed 64-bit integers.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm.codec import BLOCK_IDS, block_size, decode_block, encode_block
from folioscope.llm.files import read_files, write_files
from folioscope.llm.tokens import text_encoder

_END = b"TIDX"


class _File:
    def __init__(self, vocabulary: int):
        self._vocabulary = vocabulary
        self._blocks: list[bytes] = []
        self._open: list[np.ndarray] = []
        self._waiting = 0
        self._docs: list[tuple[int, int, int]] = []
        self.ids = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._docs.append((doc_id or 0, int(doc_id is None), len(ids)))
        self._open.append(ids)
        self._waiting += len(ids)
        self.ids += len(ids)
        if self._waiting >= BLOCK_IDS:
            self._write(BLOCK_IDS)

    def _write(self, least: int) -> None:
        ids, at = np.concatenate(self._open), 0
        while len(ids) - at >= max(least, 1):
            self._blocks.append(encode_block(ids[at : at + BLOCK_IDS], self._vocabulary))
            at += BLOCK_IDS
        self._open = [ids[at:]]
        self._waiting = len(self._open[0])

    def finish(self, part: int, number: int) -> bytes:
        """The file without its last four bytes."""
        self._write(1)
        head = np.array([part, number, len(self._docs)], "<i8").tobytes()
        directory = zlib.compress(head + np.array(self._docs, "<i8").T.tobytes())
        return b"".join(self._blocks) + directory + struct.pack("<I", len(directory))


def _directory(content: bytes) -> tuple[tuple[int, int], list[int | None], np.ndarray, int]:
    """Place, document ids and numbers of ids of a file, and where its blocks end."""
    if content[-4:] != _END:
        raise ValueError("not a file of token ids")
    (size,) = struct.unpack_from("<I", content, len(content) - 8)
    end = len(content) - 8 - size
    values = np.frombuffer(zlib.decompress(content[end:-8]), "<i8")
    ids, null, lengths = values[3:].reshape(3, -1)
    return (int(values[0]), int(values[1])), [None if n else i for i, n in zip(ids.tolist(), null.tolist(), strict=True)], lengths, end


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1, file_ids: int = 8 * BLOCK_IDS) -> None:
    """Encode every whole text of ``docs(doc_id, text)`` and write the ids into files in ``folder``.

    Documents lie in ascending order of ``doc_id``, null ids first; rows with
    the same id are ordered by their text's hash. ``end_id`` follows each document; a
    null or empty text is that id alone. A file is closed after about ``file_ids`` ids, at the
    end of a document. An empty table gives no file. Other columns are ignored.
    """

    def encode(batches):
        encoder, part, number = text_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        vocabulary = max(encoder.vocab_size, end_id + 1)
        held = _File(vocabulary)
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1)), strict=True):
                held.add(doc_id, np.append(ids, np.uint32(end_id)))
                if held.ids >= file_ids:
                    yield pa.RecordBatch.from_arrays([pa.array([held.finish(part, number)], pa.binary())], ["content"])
                    held, number = _File(vocabulary), number + 1
        if held.ids:
            yield pa.RecordBatch.from_arrays([pa.array([held.finish(part, number)], pa.binary())], ["content"])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    write_files(ordered.mapInArrow(encode, "content binary"), folder, _END)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files of ``folder``: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes
    the end id, and ``ids`` are little-endian unsigned 32-bit integers.
    A first look at the directories gives each file's first ``start``: one number per file.
    """

    def sizes(batches):
        for batch in batches:
            for content in batch.column(0):
                (part, number), _, lengths, _ = _directory(content.as_py())
                yield pa.RecordBatch.from_pydict({"part": [part], "number": [number], "ids": [int(lengths.sum())]})

    files = read_files(spark, folder)
    starts, total = {}, 0
    for row in files.mapInArrow(sizes, "part long, number long, ids long").orderBy("part", "number").collect():
        starts[row.part, row.number] = total
        total += row.ids

    def decode(batches):
        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                place, docs, lengths, end = _directory(data)
                begins = np.cumsum(lengths) - lengths + starts[place]
                at, doc, held = 0, 0, np.zeros(0, np.uint32)
                while at < end:
                    held = np.concatenate([held, decode_block(data, at)])
                    at += block_size(data, at)
                    ends = np.cumsum(lengths[doc:])
                    ready = int(np.searchsorted(ends, len(held), side="right"))
                    if not ready:
                        continue
                    cuts = np.split(held, ends[:ready])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs[doc : doc + ready], pa.int64()), pa.array(begins[doc : doc + ready]),
                         pa.array(lengths[doc : doc + ready]), pa.array([c.astype("<u4").tobytes() for c in cuts[:-1]], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    held, doc = cuts[-1], doc + ready

    return files.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
