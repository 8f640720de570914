"""Registry-framed Avro decoding.

A framed message value or key is one zero byte, a 4-byte big-endian schema id and the Avro binary body
of a record written with that schema. Records here are flat: every field is an Avro ``long``
(a zigzag varint of at most ten bytes that must fit in 64 bits) or ``string`` (a non-negative long
length, then that many bytes of valid UTF-8). Fields follow the writer schema's order, so the
same reader columns are found at different places for different writer schemas.

Frames travel to Python in Arrow batches, without the other columns of their rows, and are decoded field
by field for a whole batch at once: each step reads one byte of every number, so no message, however
long or broken, holds up the others.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {"long": ("BIGINT", pa.int64()), "string": ("STRING", pa.string())}

# Reasons a frame is rejected, in the order the checks run.
REASONS = ("null_value", "short_frame", "bad_magic", "unknown_schema", "bad_body")


@dataclass(frozen=True)
class WriterSchema:
    """One registry entry: its id, subject and the record's fields as (name, type) pairs."""

    schema_id: int
    subject: str
    fields: tuple[tuple[str, str], ...]

    @classmethod
    def parse(cls, schema_id: int, subject: str, text: str) -> WriterSchema:
        doc = json.loads(text)
        if doc.get("type") != "record":
            raise ValueError(f"schema {schema_id}: only record schemas are decoded")
        fields = []
        for f in doc["fields"]:
            ftype = f["type"]
            if isinstance(ftype, dict):
                ftype = ftype.get("type")
            if ftype not in _TYPES:
                raise ValueError(f"schema {schema_id}: field {f['name']!r} has unsupported type {f['type']!r}")
            fields.append((f["name"], ftype))
        return cls(int(schema_id), subject, tuple(fields))


def _read_longs(data: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The zigzag varints at ``at``, the places behind them, and which of them are there, end before ``end`` and fit in 64 bits."""
    raw, at, more, good = np.zeros(len(at), np.uint64), at.copy(), np.ones(len(at), bool), np.ones(len(at), bool)
    for shift in range(0, 70, 7):
        good &= ~more | (at < end)
        more &= good
        byte = data[np.where(more, at, 0)]
        if shift == 63:
            good &= ~more | (byte < 2)
        raw |= np.where(more, byte & 127, 0).astype(np.uint64) << np.uint64(shift)
        at += more
        more &= byte > 127
    return (raw >> np.uint64(1)).view(np.int64) ^ -(raw & np.uint64(1)).view(np.int64), at, good


def _cut_strings(data: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The byte strings of ``sizes`` at ``at``."""
    ends = np.concatenate(([0], np.cumsum(sizes)))
    content = data[np.arange(ends[-1]) + np.repeat(at - ends[:-1], sizes)]
    return pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(content)])


def _broken_strings(strings: pa.Array) -> list[int]:
    """Places of the byte strings that are not valid UTF-8."""
    try:
        strings.cast(pa.large_string()).validate(full=True)
        return []
    except pa.ArrowInvalid:
        half = len(strings) // 2
        return [*_broken_strings(strings[:half]), *(half + k for k in _broken_strings(strings[half:]))] if half else [0]


class _Frames:
    """An Arrow batch of frames as one array of bytes, with where each frame starts and ends."""

    def __init__(self, frames: pa.Array):
        frames = frames.cast(pa.large_binary())
        self.there = frames.is_valid().to_numpy(zero_copy_only=False)
        offsets = np.frombuffer(frames.buffers()[1], np.int64)[frames.offset:frames.offset + len(frames) + 1]
        self.start, self.end = offsets[:-1], offsets[1:]
        held = frames.buffers()[2]
        self.data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(1, np.uint8)
        self.whole = self.there & (self.end - self.start >= 5)
        head = self.data[np.where(self.whole, self.start, 0)[:, None] + np.where(self.whole[:, None], np.arange(5), 0)]
        self.magic = self.whole & (head[:, 0] == 0)
        self.schema_id = head[:, 1:].astype(np.int64) @ np.array([1 << 24, 1 << 16, 1 << 8, 1])

    def records(self, rows: np.ndarray, fields: Sequence[tuple[str, str]]) -> tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]:
        """Which of ``rows`` have a complete body, and the fields of these."""
        at, end, found = self.start[rows] + 5, self.end[rows], {}
        good = np.ones(len(rows), bool)
        for name, kind in fields:
            numbers, at, read = _read_longs(self.data, at, end)
            good &= read
            if kind == "string":
                good &= (numbers >= 0) & (numbers <= end - at)
                found[name] = at, np.where(good, numbers, 0)
                at = at + found[name][1]
            else:
                found[name] = numbers
        strings = {name: _cut_strings(self.data, *found[name]) for name, kind in fields if kind == "string"}
        for cut in strings.values():
            good[_broken_strings(cut)] = False
        kept = pa.array(np.flatnonzero(good))
        return good, {name: strings[name].take(kept).cast(pa.large_string()).cast(pa.string()) if name in strings else pa.array(found[name][good]) for name, _ in fields}


def decode_frames(df: DataFrame, schemas: Sequence[WriterSchema], reader_fields: Sequence[str] | None,
                  value: str = "value", topic: str = "topic", part: str = "value") -> DataFrame:
    """Add ``schema_id``, ``reason`` and one column per reader field to framed messages.

    ``schemas`` are the registry entries; an entry applies to messages whose ``topic`` plus ``'-'`` and
    ``part`` (``value`` or ``key``) is its subject. ``reason`` is null for a well-formed message, else the
    first failing check of ``REASONS``. Reader fields are taken by name from whichever writer schema the
    frame names (null for a schema without that field); ``reader_fields=None`` validates without
    producing fields. Field values are null unless the whole record decoded.
    """
    known = {(s.subject, s.schema_id): s.fields for s in schemas}
    kinds = {name: kind for s in schemas for name, kind in s.fields}
    names = list(reader_fields or [])
    if missing := [n for n in names if n not in kinds]:
        raise ValueError(f"reader fields {missing} are in no writer schema")

    @F.arrow_udf(", ".join(["STRUCT<schema_id: INT", "reason: STRING", *(f"`{n}`: {_TYPES[kinds[n]][0]}" for n in names)]) + ">")
    def decoded(frames: pa.Array, topics: pa.Array) -> pa.Array:
        batch, subjects = _Frames(frames), np.array([f"{t}-{part}" for t in topics.to_pylist()], dtype=object)
        reason = np.select([~batch.there, ~batch.whole, ~batch.magic], [0, 1, 2], 3)
        found: dict[str, list[tuple[np.ndarray, pa.Array]]] = {n: [] for n in names}
        for (subject, schema_id), fields in known.items():
            rows = np.flatnonzero(batch.magic & (batch.schema_id == schema_id) & (subjects == subject))
            good, record = batch.records(rows, fields)
            reason[rows] = np.where(good, len(REASONS), REASONS.index("bad_body"))
            for n in found.keys() & record.keys():
                found[n].append((rows[good], record[n]))
        columns = [pa.array(batch.schema_id.astype(np.int32), mask=reason < REASONS.index("bad_body")), pa.array([*REASONS, None]).take(pa.array(reason))]
        for n in names:
            place = np.full(len(reason), -1)
            place[np.concatenate([rows for rows, _ in found[n]])] = np.arange(sum(len(rows) for rows, _ in found[n]))
            columns.append(pa.concat_arrays([values for _, values in found[n]]).take(pa.array(place, mask=place < 0)))
        return pa.StructArray.from_arrays(columns, names=["schema_id", "reason", *names])

    out = df.withColumn("_decoded", decoded(F.col(value), F.col(topic)))
    return out.withColumns({n: F.col(f"_decoded.`{n}`") for n in ("schema_id", "reason", *names)}).drop("_decoded")


def schemas_for(schemas: Sequence[WriterSchema], topic: str, part: str = "value") -> list[WriterSchema]:
    """The writer schemas registered for the values or keys of ``topic``."""
    return [s for s in schemas if s.subject == f"{topic}-{part}"]


def parse_registry(rows: Sequence[Mapping]) -> list[WriterSchema]:
    """Writer schemas from registry rows with ``schema_id``, ``subject`` and ``schema``."""
    return [WriterSchema.parse(r["schema_id"], r["subject"], r["schema"]) for r in rows]
