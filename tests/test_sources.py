"""Sources: exact table names, replays in order, topic reader options."""

from __future__ import annotations

import tempfile

import pytest
from streamtally.sources.tables import TEXT_LINES, read_table_stream
from streamtally.sources.topics import topic_options
from streamtally.streaming.sinks import append_files


def test_table_stream_reads_the_exact_name(spark):
    base = tempfile.mkdtemp(prefix="names-")
    line = spark.createDataFrame([(1, None, "kept")], TEXT_LINES)
    line.write.parquet(f"{base}/text_lines.parquet")
    line.write.parquet(f"{base}/text_lines.parquet.bak")
    append_files(read_table_stream(spark, base, "text_lines"), f"{base}/out", f"{base}/checkpoint")
    assert spark.read.parquet(f"{base}/out").count() == 1


def test_topic_options():
    latest = topic_options("broker:9092", "play-events")
    assert latest["startingOffsets"] == "latest" and latest["subscribe"] == "play-events"
    assert topic_options("b", "song-feed", "earliest")["startingOffsets"] == "earliest"
    with pytest.raises(ValueError):
        topic_options("b", "t", "middle")
