"""Web archives as seekable bundles of Zstandard frames.

Each task writes WARC records into bundle files. Records are grouped into frames that can be unpacked
alone, and the last frame of a bundle is a seek table in the public seekable format: a skippable frame
with the packed and unpacked size of every other frame. An index maps each record to its bundle, its
frame and its place within the unpacked frame, so one record costs one small read.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.common import Scratch
from streamtally.session import work_path

#: Unpacked bytes at which a frame is closed, and packed bytes at which a bundle is.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 256 << 20
#: Smallest payload that is stored once and then referred to.
LEAST_SHARED_BYTES = 100
#: Numbers of the seekable format: the skippable frame, and the end of the seek table.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_SCHEMA = "page_id long, bundle string, frame int, start long, size long"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: an HTTP response, or a revisit that has only the head of one."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if url:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is None:
        block += payload
    else:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC head, HTTP head and payload of one record."""
    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, rest = data.split(b"\r\n\r\n", 1)
    warc = fields(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


def arrow_uri(path: str) -> str:
    """``path`` as Arrow names it: Spark's ``s3a`` and ``s3n`` addresses are plain ``s3`` there."""
    return re.sub(r"^s3[an]://", "s3://", path)


class Bundle:
    """Writes one bundle file frame by frame."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = fs.FileSystem.from_uri(arrow_uri(self.path))
        self.out, self.packer = store.open_output_stream(path, compression=None), zstandard.ZstdCompressor(level=3)
        self.records: list[bytes] = []
        self.waiting, self.written, self.frames = 0, 0, []

    def add(self, data: bytes) -> tuple[int, int]:
        """Frame and place of ``data``."""
        if self.waiting and self.waiting + len(data) > FRAME_BYTES:
            self.end_frame()
        self.records.append(data)
        self.waiting += len(data)
        return len(self.frames), self.waiting - len(data)

    def end_frame(self) -> None:
        if self.records:
            packed = self.packer.compress(b"".join(self.records))
            self.out.write(packed)
            self.frames.append((len(packed), self.waiting))
            self.written += len(packed)
            self.records, self.waiting = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


class Reader:
    """Reads frames of one bundle by its seek table."""

    def __init__(self, path: str):
        self.path = path
        store, inner = fs.FileSystem.from_uri(arrow_uri(path))
        self.file = store.open_input_file(inner)
        size = self.file.size()
        n, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = struct.unpack(f"<{2 * n}I", self.file.read_at(8 * n, size - 9 - 8 * n))
        self.starts, self.packed, self.unpacked = [sum(sizes[:2 * k:2]) for k in range(n)], sizes[::2], sizes[1::2]

    def frame(self, k: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(self.packed[k], self.starts[k]), max_output_size=self.unpacked[k])


def write_archive(spark: SparkSession, pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", date: datetime | None = None) -> DataFrame:
    """Write a record per row of ``pages`` and return the index (page_id, bundle, frame, start, size).

    ``folder`` is a URI that every executor can write to, by default a new one in the shared work
    folder. Of pages with equal payloads of at least ``LEAST_SHARED_BYTES``, the one with the smallest id
    is stored and the others refer to it. Null pages have an empty payload, null urls no target. A row
    without an id refers to an equal page that has one and is stored otherwise; rows that repeat an id
    never refer to it. An empty table gives an empty index. A task that runs again writes new bundles,
    and the index names only those of the tasks that counted.
    """
    scratch = Scratch(spark, "archive")
    folder = folder or work_path(spark, "bundles")
    store, path = fs.FileSystem.from_uri(arrow_uri(folder))
    store.create_dir(path, recursive=True)
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    lean = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"))
    lean = lean.withColumn("digest", F.sha2("payload", 256))
    shared = scratch.keep(lean.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id"))
    planned = lean.join(shared.hint("shuffle_hash"), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for part in parts:
            rows = []
            for row in part.to_pylist():
                bundle = bundle or Bundle(folder)
                data = record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], stamp)
                rows.append((row["page_id"], bundle.path, *bundle.add(data), len(data)))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)], names=["page_id", "bundle", "frame", "start", "size"]) if rows else part.slice(0, 0)
        if bundle:
            bundle.close()

    index = scratch.keep(planned.mapInArrow(write, _SCHEMA))
    scratch.drop(shared)
    return index


def read_archive(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """(page_id, payload, payload_bytes, payload_digest, record_type, refers_to) of every record in ``index``.

    Bytes and digest are those of the full payload: computed from what is stored, and for a revisit
    taken from its head. ``payload`` is null for a revisit, since the record it refers to has it, and
    everywhere if ``with_payload`` is off.
    """
    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, at, frame = None, None, b""
        for part in parts:
            rows = []
            for row in part.to_pylist():
                if reader is None or reader.path != row["bundle"]:
                    reader, at = Reader(row["bundle"]), None
                if at != row["frame"]:
                    at, frame = row["frame"], reader.frame(row["frame"])
                warc, http, payload = parse(frame[row["start"]:row["start"] + row["size"]])
                page_id, stored = warc["WARC-Record-ID"][10:-1], warc["WARC-Type"] == "response"
                rows.append({"page_id": int(page_id) if page_id else None, "payload": payload if stored and with_payload else None,
                             "payload_bytes": len(payload) if stored else int(http["Content-Length"]),
                             "payload_digest": hashlib.sha256(payload).hexdigest() if stored else warc["WARC-Payload-Digest"][7:],
                             "record_type": warc["WARC-Type"], "refers_to": None if stored else int(warc["WARC-Refers-To"][10:-1])})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    by_frame = index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "start")
    return by_frame.mapInArrow(read, "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")
