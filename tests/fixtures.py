"""Small hand-made tables written as Parquet, so jobs that read ``<base>/<name>.parquet`` run on them.

Times are milliseconds after 2024-01-01 00:00:00 UTC. The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from streamtally.sources.tables import SCHEMAS

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def write_tables(spark, base: str, **tables) -> str:
    """Write each ``name=rows`` as ``base/name.parquet`` with the table's declared schema."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


def plays(rows):
    """(t, song_id, duration) in arrival order -> play_events rows on partition 0."""
    return [(0, i, at(t), s, d) for i, (t, s, d) in enumerate(rows)]


def songs(rows):
    """(t, id, name) -> song_feed rows on partition 0."""
    return [(0, i, at(t), sid, "album", "artist", name, "pop") for i, (t, sid, name) in enumerate(rows)]


def utc(value: dt.datetime) -> dt.datetime:
    """A collected timestamp (naive, in the UTC session zone) as an aware UTC datetime."""
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value
