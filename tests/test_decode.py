"""Registry-framed Avro decoding: fixed bytes, every rejection reason, and a per-message decoder."""

from __future__ import annotations

import random
import tempfile

import pyarrow.parquet as pq
from frame_oracle import check, registry_fields

from streamtally.functions.avro import WriterSchema, decode_frames
from streamtally.operators.decode import load_registry
from streamtally.plans import topics
from streamtally.sources.tables import SCHEMA_REGISTRY

PLAY = WriterSchema(1, "play-events-value", (("song_id", "long"), ("duration", "long")))
SONG = WriterSchema(2, "song-feed-value", (("id", "long"), ("album", "string"), ("artist", "string"),
                                            ("name", "string"), ("genre", "string")))
HEAD_PLAY = bytes.fromhex("0000000001")
HEAD_SONG = bytes.fromhex("0000000002")


def varint(value: int) -> bytes:
    """Zigzag varint encoding of a 64-bit value."""
    n = ((value << 1) ^ (value >> 63)) & (2**64 - 1)
    out = bytearray()
    while True:
        low, n = n & 0x7F, n >> 7
        out.append(low | (0x80 if n else 0))
        if not n:
            return bytes(out)


def _decode(spark, rows, fields):
    df = spark.createDataFrame([(i, t, v) for i, (t, v) in enumerate(rows)], "i INT, topic STRING, value BINARY")
    out = decode_frames(df, [PLAY, SONG], fields).orderBy("i")
    return out.collect()


def test_fixed_bytes(spark):
    # Frames made up for the test, written byte by byte.
    rows = [
        ("play-events", HEAD_PLAY + bytes.fromhex("02c0a907")),
        ("play-events", HEAD_PLAY + bytes.fromhex("0001")),
        ("play-events", HEAD_PLAY + bytes.fromhex("feffffffffffffffff01ffffffffffffffffff01")),
        ("song-feed", HEAD_SONG + bytes.fromhex("020241024204c3a906706f70")),
    ]
    got = _decode(spark, rows, ["song_id", "duration", "id", "album", "artist", "name", "genre"])
    assert [(r.reason, r.schema_id, r.song_id, r.duration) for r in got[:3]] == [
        (None, 1, 1, 60000), (None, 1, 0, -1), (None, 1, 2**63 - 1, -(2**63))]
    assert (got[3].reason, got[3].id, got[3].album, got[3].artist, got[3].name, got[3].genre) == (
        None, 1, "A", "B", "é", "pop")


def test_rejections(spark):
    # Deliberately broken frames, made up for the test: one per rejection reason.
    rows = [
        ("play-events", None),
        ("play-events", bytes.fromhex("00000000")),
        ("play-events", bytes.fromhex("01") + bytes.fromhex("0000000102c0a907")[1:]),
        ("play-events", bytes.fromhex("0000000063") + bytes.fromhex("0202")),
        ("song-feed", HEAD_PLAY + bytes.fromhex("0202")),
        ("play-events", HEAD_PLAY + bytes.fromhex("02c0a9")),
        ("play-events", HEAD_PLAY + bytes.fromhex("02ffffffffffffffffff7f")),
        ("song-feed", HEAD_SONG + bytes.fromhex("020241024204c3")),
        ("song-feed", HEAD_SONG + bytes.fromhex("0202410242") + bytes.fromhex("02ff") + bytes.fromhex("06706f70")),
        ("song-feed", HEAD_SONG + bytes.fromhex("0203")),
        ("play-events", HEAD_PLAY + bytes.fromhex("02c0a907ffff")),
        ("song-feed", HEAD_SONG + varint(1) + varint(2**40) + b"A"),
        ("song-feed", HEAD_SONG + varint(1) + varint(-(2**62)) + b"A"),
        ("song-feed", HEAD_SONG + varint(1) + b"".join(varint(1) + b"x" for _ in range(4))),
    ]
    got = [r.reason for r in _decode(spark, rows, None)]
    assert got == ["null_value", "short_frame", "bad_magic", "unknown_schema", "unknown_schema", "bad_body",
                   "bad_body", "bad_body", "bad_body", "bad_body", None, "bad_body", "bad_body", None]


def test_any_bytes_decode_as_message_by_message(spark):
    """Frames made up at random, many of them broken, among them a number that never ends in a megabyte."""
    rng = random.Random(3)
    rows = [("play-events", HEAD_PLAY + b"\xff" * 1_000_000), ("song-feed", HEAD_SONG + b"\xff" * 1_000_000)]
    for _ in range(3000):
        topic, head = rng.choice([("play-events", HEAD_PLAY), ("song-feed", HEAD_SONG)])
        body = varint(rng.choice([0, 5, -2**63, 2**63 - 1]))
        for _ in range(4 if head == HEAD_SONG else 1):
            text = rng.choice(["", "é", "song", "😀" * 9]).encode()
            body += varint(len(text)) + text if head == HEAD_SONG else varint(rng.randrange(-9, 9))
        broken = bytearray(body)
        if rng.random() < 0.7:
            broken[rng.randrange(len(broken))] = rng.randrange(256)
        rows.append((topic, head + bytes(broken)[:rng.choice([99, 99, rng.randrange(12)])]))
    known = {s.schema_id: (s.subject, s.fields) for s in (PLAY, SONG)}
    got = _decode(spark, rows, ["song_id", "duration", "id", "album", "artist", "name", "genre"])
    for r, (topic, frame) in zip(got, rows, strict=True):
        reason, record = check(frame, topic, known)
        assert r.reason == reason
        fields = {k: v for k, v in r.asDict().items() if v is not None and k not in ("i", "topic", "value", "reason", "schema_id")}
        assert fields == {k: v for k, v in (record or {}).items() if k != "schema_id"}


def test_catalog_ignores_schemas_of_other_topics(spark, odd):
    base = tempfile.mkdtemp(prefix="foreign-")
    for table in ("catalog_topic", "catalog_schemas"):
        spark.read.parquet(f"{odd}/{table}.parquet").write.parquet(f"{base}/{table}.parquet")
    schemas = spark.read.parquet(f"{odd}/catalog_schemas.parquet")
    foreign = [(99, "clicks-value", 1, '{"type": "record", "name": "C", "fields": [{"name": "x", "type": "double"}]}')]
    spark.createDataFrame(foreign, schemas.schema).write.mode("append").parquet(f"{base}/catalog_schemas.parquet")
    assert topics.catalog_from_keyed_topic_job(spark, base).count() == topics.catalog_from_keyed_topic_job(spark, odd).count() > 0


def _oracle(base):
    reg = registry_fields(pq.read_table(f"{base}/schema_registry.parquet").to_pylist())
    seen = {}
    for m in pq.read_table(f"{base}/topic_messages.parquet").to_pylist():
        seen.setdefault((m["topic"], m["partition"], m["offset"]), m)
    return {k: check(m["value"], m["topic"], reg) for k, m in seen.items()}


def test_against_message_by_message_decoder(spark, sf001, odd):
    for base in (sf001, odd):
        expected = _oracle(base)
        report = {(r.topic, r.partition, r.offset): r.reason
                  for r in topics.frame_validation_report_job(spark, base).collect()}
        assert report == {k: reason for k, (reason, _) in expected.items() if reason}
        plays = {(r.partition, r.offset): (r.schema_id, r.song_id, r.duration)
                 for r in topics.decode_play_messages_job(spark, base).collect()}
        assert plays == {(p, o): (rec["schema_id"], rec["song_id"], rec["duration"])
                         for (t, p, o), (reason, rec) in expected.items() if t == "play-events" and not reason}
        songs = {(r.partition, r.offset): (r.id, r.album, r.artist, r.name, r.genre)
                 for r in topics.decode_song_messages_job(spark, base).collect()}
        assert songs == {(p, o): (rec["id"], rec["album"], rec["artist"], rec["name"], rec["genre"])
                         for (t, p, o), (reason, rec) in expected.items() if t == "song-feed" and not reason}


def test_other_subjects_in_the_registry_are_not_parsed(spark):
    rows = [(1, "play-events-value", 1, '{"type": "record", "fields": [{"name": "song_id", "type": "long"}]}'),
            (2, "clicks-value", 1, '{"type": "record", "fields": [{"name": "x", "type": "double"}]}')]
    found = load_registry(spark.createDataFrame(rows, SCHEMA_REGISTRY), ["play-events"])
    assert [s.schema_id for s in found] == [1]


def _apply_in_order(base):
    """The catalog by applying one message after the other."""
    reg = registry_fields(pq.read_table(f"{base}/catalog_schemas.parquet").to_pylist())
    log = {(m["offset"], m["partition"]): m for m in pq.read_table(f"{base}/catalog_topic.parquet").to_pylist()}
    catalog = {}
    for _, m in sorted(log.items()):
        reason, key = check(m["key"], m["topic"], reg, "key")
        value_reason, song = check(m["value"], m["topic"], reg)
        if reason or (m["value"] is not None and value_reason):
            continue
        catalog.pop(key["id"], None)
        if m["value"] is not None:
            catalog[key["id"]] = (*(song[c] for c in ("album", "artist", "name", "genre")), m["partition"], m["offset"])
    return catalog


def test_keyed_catalog_equals_applying_each_message(spark, sf001, odd):
    for base in (sf001, odd):
        got = {r.id: (r.album, r.artist, r.name, r.genre, r.partition, r.offset) for r in topics.catalog_from_keyed_topic_job(spark, base).collect()}
        assert got == _apply_in_order(base) != {}
