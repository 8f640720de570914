"""Straightforward per-message decoder of registry-framed Avro values, used to check the
job's decoder. It reads one byte at a time and follows the rules of the format directly."""

from __future__ import annotations

import json


def _varint(buf: bytes, pos: int):
    raw, shift = 0, 0
    for i in range(10):
        if pos + i >= len(buf):
            return None
        b = buf[pos + i]
        if i == 9 and b > 1:
            return None
        raw |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            raw &= (1 << 64) - 1
            value = (raw >> 1) ^ -(raw & 1)
            return value, pos + i + 1
    return None


def decode_record(body: bytes, fields):
    """Dict of field values, or None when the body does not decode completely."""
    pos, out = 0, {}
    for name, ftype in fields:
        got = _varint(body, pos)
        if got is None:
            return None
        num, pos = got
        if ftype == "long":
            out[name] = num
            continue
        if num < 0 or pos + num > len(body):
            return None
        chunk = body[pos:pos + num]
        try:
            out[name] = chunk.decode("utf-8", errors="strict")
        except UnicodeDecodeError:
            return None
        pos += num
    return out


def registry_fields(rows):
    """{schema_id: (subject, [(name, type), ...])} from registry rows."""
    return {r["schema_id"]: (r["subject"], [(f["name"], f["type"]) for f in json.loads(r["schema"])["fields"]])
            for r in rows}


def check(value: bytes | None, topic: str, schemas, part: str = "value"):
    """(reason, record): reason is None for a well-formed value."""
    if value is None:
        return "null_value", None
    if len(value) < 5:
        return "short_frame", None
    if value[0] != 0:
        return "bad_magic", None
    sid = int.from_bytes(value[1:5], "big")
    entry = schemas.get(sid)
    if entry is None or entry[0] != f"{topic}-{part}":
        return "unknown_schema", None
    rec = decode_record(value[5:], entry[1])
    if rec is None:
        return "bad_body", None
    return None, dict(rec, schema_id=sid)
