"""Topic sources: a Kafka topic as a DataFrame of raw messages.

The columns are those Spark's Kafka source delivers (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``, ``timestampType``), the same layout as a landed capture, so every job
that reads captured messages runs unchanged on a live topic. The Kafka connector
(``spark-sql-kafka``) must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def topic_options(servers: str, topic: str, starting: str = "latest", group_id: str | None = None,
                  max_per_trigger: int | None = None) -> dict[str, str]:
    """Reader options for ``topic`` on brokers ``servers``.

    ``starting`` is ``"latest"`` (only messages arriving after the job starts; a restarted
    stream resumes from its checkpoint, which plays the role of committed group offsets) or
    ``"earliest"`` (replay every partition from its first offset).
    """
    if starting not in ("latest", "earliest"):
        raise ValueError("starting must be 'latest' or 'earliest'")
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting,
               "failOnDataLoss": "true"}
    if group_id:
        options["kafka.group.id"] = group_id
    if max_per_trigger:
        options["maxOffsetsPerTrigger"] = str(int(max_per_trigger))
    return options


def read_topic_stream(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
                      group_id: str | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """Stream of the raw messages of ``topic``."""
    options = topic_options(servers, topic, starting, group_id, max_per_trigger)
    return spark.readStream.format("kafka").options(**options).load().select(*RAW_COLUMNS)


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Batch read of everything currently in ``topic``, from the earliest offsets."""
    options = topic_options(servers, topic, "earliest")
    options["endingOffsets"] = "latest"
    return spark.read.format("kafka").options(**options).load().select(*RAW_COLUMNS)
