"""Web archives as seekable Zstandard bundles of WARC records."""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm.files import read_files, write_files
from folioscope.plans.storage import run_folder, write_and_read

# The seekable format's numbers: the kind of frame that decoders skip, and the end of the seek table.
_SKIPPED_INDEX, _SKIPPED_SEEK_TABLE = 0x184D2A50, 0x184D2A5E
SEEK_MAGIC = struct.pack("<I", 0x8F92EAB1)

_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> tuple[str, bytes]:
    """The identifier and bytes of a page's record: a response, or a revisit if ``refers_to`` is set."""
    name = f"urn:page:{'' if page_id is None else page_id}"
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_IDENTICAL}"]
    return name, "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record in ``data``."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        fields = {k.lower(): v for k, v in fields.items()}
        size = int(fields["content-length"])
        yield fields, data[end + 4 : end + 4 + size]
        at = end + 8 + size


class _Bundle:
    """Collects records into frames and frames into one file."""

    def __init__(self, frame_bytes: int):
        self._frame_bytes = frame_bytes
        self._zstd = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._frames: list[bytes] = []
        self._sizes: list[tuple[int, int]] = []
        self._open = bytearray()
        self._index: list[str] = []
        self.size = 0

    def add(self, name: str, record: bytes) -> None:
        self._index.append(f"{name}\t{len(self._frames)}\t{len(self._open)}\t{len(record)}")
        self._open += record
        if len(self._open) >= self._frame_bytes:
            self._close_frame()

    def _close_frame(self) -> None:
        if self._open:
            self._put(self._zstd.compress(bytes(self._open)), len(self._open))
            self._open = bytearray()

    def _put(self, frame: bytes, holds: int) -> None:
        self._frames.append(frame)
        self._sizes.append((len(frame), holds))
        self.size += len(frame)

    def finish(self) -> bytes:
        """The file without the seek table's last four bytes."""
        self._close_frame()
        index = self._zstd.compress("\n".join(self._index).encode())
        self._put(struct.pack("<II", _SKIPPED_INDEX, len(index)) + index, 0)
        table = b"".join(struct.pack("<II", *s) for s in self._sizes) + struct.pack("<IB", len(self._sizes), 0)
        return b"".join(self._frames) + struct.pack("<II", _SKIPPED_SEEK_TABLE, len(table) + 4) + table


class BundleReader:
    """Random access to a bundle: only the frames asked for are decompressed."""

    def __init__(self, content: bytes):
        if content[-4:] != SEEK_MAGIC:
            raise ValueError("not a seekable bundle: its seek table is missing")
        (count,) = struct.unpack_from("<I", content, len(content) - 9)
        table = struct.unpack_from(f"<{2 * count}I", content, len(content) - 9 - 8 * count)
        self._content, self._starts = content, [0]
        for size in table[::2]:
            self._starts.append(self._starts[-1] + size)
        self._count = count - 1  # the last frame is the index

    def frames(self) -> Iterator[bytes]:
        """The records of each frame in turn."""
        return (self.frame(i) for i in range(self._count))

    def frame(self, number: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self._content[self._starts[number] : self._starts[number + 1]])

    def index(self) -> dict[str, tuple[int, int, int]]:
        """Frame, offset in the decompressed frame and length of each record, by identifier."""
        raw = self._content[self._starts[self._count] + 8 : self._starts[self._count + 1]]
        lines = zstandard.ZstdDecompressor().decompress(raw).decode().split("\n")
        return {name: (int(a), int(b), int(c)) for name, a, b, c in (x.split("\t") for x in lines)}

    def record(self, name: str) -> bytes:
        frame, offset, size = self.index()[name]
        return self.frame(frame)[offset : offset + size]


def write_archives(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_revisit: int = 100,
    frame_bytes: int = 1 << 20, bundle_bytes: int = 32 << 20,
) -> None:
    """Write a WARC record for every row of ``pages(page_id, url, html)`` into bundles in ``folder``.

    The payload is the html in UTF-8, empty for null. Of rows with equal payloads of at least
    ``min_revisit`` bytes, those with the smallest ``page_id`` become responses
    and all others revisits of that page. Rows without a ``page_id`` never serve as the
    target; they are responses if no copy has an id. Repeated rows give
    repeated records. An empty table gives no bundle.

    The targets are written to a table first: a short one is broadcast, and beyond that size
    Spark can split a payload that very many pages have.

    Records are grouped into independent frames of about ``frame_bytes``; a
    bundle is closed at ``bundle_bytes``, which bounds a task's memory.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    known = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    repeated = (
        pages.select(F.col("page_id").cast("long"), payload.alias("payload")).filter(F.octet_length("payload") >= min_revisit)
        .groupBy(F.sha2("payload", 256).alias("digest")).agg(F.min("page_id").alias("target"), F.count("*").alias("copies"))
        .filter("copies > 1").select("digest", "target")
    )
    first = write_and_read(repeated, f"{run_folder(pages.sparkSession, 'payloads')}/first")
    rows = known.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("target").eqNullSafe(F.col("page_id")), F.col("target")).alias("refers_to"),
    )

    def bundle(batches):
        held = _Bundle(frame_bytes)
        for batch in batches:
            columns = [batch.column(i) for i in range(5)]
            for i in range(batch.num_rows):
                held.add(*build_record(*(c[i].as_py() for c in columns), date))
                if held.size >= bundle_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([held.finish()], pa.binary())], ["content"])
                    held = _Bundle(frame_bytes)
        if held.size or held._index:
            yield pa.RecordBatch.from_arrays([pa.array([held.finish()], pa.binary())], ["content"])

    write_files(rows.mapInArrow(bundle, "content binary"), folder, SEEK_MAGIC)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record in the bundles of ``folder``.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` of the full payload, and
    ``payload``, null for revisits. A response whose payload does not match its
    digest raises an error.
    """

    def read(batches):
        for batch in batches:
            for content in batch.column(0):
                for frame in BundleReader(content.as_py()).frames():
                    rows = [_row(*r) for r in parse_records(frame)]
                    yield pa.RecordBatch.from_pylist(rows, schema=_ROW)

    return read_files(spark, folder).mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )


_ROW = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def _page(name: str | None) -> int | None:
    number = (name or "").strip("<>").removeprefix("urn:page:")
    return int(number) if number else None


def _row(fields: dict[str, str], block: bytes) -> dict:
    http, payload = block.split(b"\r\n\r\n", 1)
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    response = fields["warc-type"] == "response"
    if response and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['warc-record-id']}")
    return {
        "page_id": _page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
        "refers_to": _page(fields.get("warc-refers-to")), "payload_bytes": size, "payload_digest": digest,
        "payload": payload if response else None,
    }
