"""Archives: exact round trip, shared payloads, and the public file format."""

from __future__ import annotations

import hashlib
import random

import zstandard
from pyarrow import fs

from streamtally.llm import warc
from streamtally.llm.warc import parse, read_archive, write_archive

SCHEMA = "page_id long, url string, html string, frame int, digest string"


def _pages():
    rng = random.Random(2)
    shared, long = "<p>" + "same " * 60, "".join(rng.choice("añ€😀<>\r\n ") for _ in range(300_000))
    texts = [shared, None, "", "short", "short", shared, long, "x" * 99, "x" * 99, "y" * 100, "y" * 100, "a\r\n\r\nb" * 30, long, shared]
    return [(i, "http://a.example/ü\r\nX: y" if i % 3 else None, t, i, "d") for i, t in enumerate(texts)]


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 4000)
    pages = _pages()
    index = write_archive(spark, spark.createDataFrame(pages, SCHEMA).repartition(2))
    got = {r.page_id: r for r in read_archive(index).collect()}
    first: dict[bytes, int] = {}
    for page_id, _, html, *_ in pages:
        data, row = (html or "").encode(), got.pop(page_id)
        refers_to = first.setdefault(data, page_id) if len(data) >= 100 else page_id
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if refers_to == page_id else ("revisit", refers_to))
        assert row.payload == (data if refers_to == page_id else None)
    assert not got


def test_bundle_is_a_plain_zstandard_file(spark):
    index = write_archive(spark, spark.createDataFrame(_pages(), SCHEMA).coalesce(1)).collect()
    assert len({r.bundle for r in index}) == 1
    store, path = fs.FileSystem.from_uri(index[0].bundle)
    with store.open_input_stream(path, compression=None) as file:
        text = zstandard.ZstdDecompressor().stream_reader(file.read(), read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\n") == len(index)
    assert parse(text)[0]["WARC-Type"] in ("response", "revisit")


def test_odd_rows(spark):
    page = "<p>" + "twice " * 40
    rows = [(None, None, page), (4, "u", page), (4, "u", page), (9, None, page), (None, None, None)]
    index = write_archive(spark, spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in read_archive(index, with_payload=False).collect())
    assert got == [(0, "response", 0), (0, "revisit", 4), (4, "response", 0), (4, "response", 0), (9, "revisit", 4)]
    empty = write_archive(spark, spark.createDataFrame([], "page_id long, url string, html string"))
    assert read_archive(empty).count() == 0


def test_addresses_of_object_stores():
    assert [warc.arrow_uri(p) for p in ("s3a://bucket/s3a://x", "s3n://b/x", "s3://b/x", "file:///s3a/x", "/tmp/x")] == [
        "s3://bucket/s3a://x", "s3://b/x", "s3://b/x", "file:///s3a/x", "/tmp/x"]
