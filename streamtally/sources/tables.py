"""Table sources with declared schemas.

Every table is read with its schema declared rather than inferred, so a job fails loudly when
the data drifts and a streaming read of the same folder gets the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLAY_EVENTS = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("song_id", T.LongType()),
    T.StructField("duration", T.LongType()),
])

SONG_FEED = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("id", T.LongType()),
    T.StructField("album", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("genre", T.StringType()),
])

# The columns a topic source delivers for each message.
TOPIC_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

SCHEMA_REGISTRY = T.StructType([
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

GRADES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("grade", T.IntegerType()),
])

SALARIES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("salary", T.IntegerType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

CATALOG_SCHEMAS = T.StructType([
    T.StructField("schema_id", T.LongType()),
    *SCHEMA_REGISTRY.fields[1:],
])

JOB_STARTS = T.StructType([
    T.StructField("start_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("log_end_offset", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "job_starts": JOB_STARTS,
    "catalog_topic": TOPIC_MESSAGES,
    "catalog_schemas": CATALOG_SCHEMAS,
    "play_events": PLAY_EVENTS,
    "song_feed": SONG_FEED,
    "topic_messages": TOPIC_MESSAGES,
    "schema_registry": SCHEMA_REGISTRY,
    "text_lines": TEXT_LINES,
    "grades": GRADES,
    "salaries": SALARIES,
    "documents": DOCUMENTS,
    "events": EVENTS,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``{base}/{name}.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_table_stream(spark: SparkSession, base: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name`` under ``base``: new files become new micro-batches.

    ``base/name.parquet`` may be one file or a folder of files; both are watched. ``files_per_trigger``
    works through a backlog of files in micro-batches of that many.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", base)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    # A pattern that matches only this name also takes a single file, which a plain path does not.
    return reader.parquet(f"{base.rstrip('/')}/{{{name}.parquet}}")


def read_folder_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of Parquet files landing in sub-folders of ``folder`` (``folder/*/``).

    Each producer run drops its files into a new sub-folder; the stream picks up new files in
    every micro-batch and its checkpoint records which files were read.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/*")
