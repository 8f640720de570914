"""Decode topic messages into typed rows, setting malformed ones aside.

The writer schemas come from a registry table. Those of the topics at hand are read once on the driver
when the query is planned, because the decoding expressions depend on each schema's field order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.avro import WriterSchema, decode_frames, parse_registry, schemas_for

# Reader records: the typed columns produced per topic.
PLAY_EVENT_FIELDS = ("song_id", "duration")
SONG_FIELDS = ("id", "album", "artist", "name", "genre")


def load_registry(registry: DataFrame, topics: Sequence[str]) -> list[WriterSchema]:
    """Writer schemas of ``topics`` in a registry table (``schema_id``, ``subject``, ``schema``).

    Other subjects may hold schemas that the decoder doesn't know; they are not read.
    """
    rows = registry.where(F.col("subject").isin([f"{t}-{part}" for t in topics for part in ("key", "value")])).select("schema_id", "subject", "schema")
    return parse_registry([r.asDict() for r in rows.distinct().collect()])


def decode_topic(messages: DataFrame, schemas: Sequence[WriterSchema], topic: str,
                 reader_fields: Sequence[str]) -> DataFrame:
    """Messages of ``topic`` with ``schema_id``, ``reason`` and the reader fields added.

    Well-formed messages have a null ``reason``; see ``functions.avro.decode_frames``.
    """
    own = schemas_for(schemas, topic)
    for s in own:
        missing = set(reader_fields) - {name for name, _ in s.fields}
        if missing:
            raise ValueError(f"schema {s.schema_id} of {topic!r} lacks reader fields {sorted(missing)}")
    return decode_frames(messages.where(F.col("topic") == topic), own, reader_fields)


def validate_frames(messages: DataFrame, schemas: Sequence[WriterSchema]) -> DataFrame:
    """All messages with ``reason``: null when the value decodes under its topic's schemas."""
    return decode_frames(messages, schemas, None)
