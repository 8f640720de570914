"""Jobs over raw topic messages: landing, replay, decoding and the end-to-end play-time jobs.

``topic_messages`` holds messages as a topic source delivers them (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``); a message is named by
``(topic, partition, offset)`` and repeated deliveries count once. Values are registry-framed Avro
records whose writer schemas are in ``schema_registry``.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.avro import decode_frames
from streamtally.operators.catalog import latest_per_key
from streamtally.operators.decode import PLAY_EVENT_FIELDS, SONG_FIELDS, decode_topic, load_registry, validate_frames
from streamtally.operators.messages import TOPIC_KEY, distinct_messages
from streamtally.operators.prefix import ROW_BLOCK, cut_by_rows
from streamtally.operators.totals import sum_changelog
from streamtally.plans.music import running_play_time
from streamtally.session import work_path
from streamtally.sinks.tables import BatchTable, batch_name, insert_new, save_and_load
from streamtally.sources.tables import TOPIC_MESSAGES, read_table

PLAY_TOPIC = "play-events"
SONG_TOPIC = "song-feed"
CATALOG_TOPIC = "song-catalog"
RAW_COLUMNS = [f.name for f in TOPIC_MESSAGES.fields]


def messages(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw messages of all topics."""
    return distinct_messages(read_table(spark, base, "topic_messages"), TOPIC_KEY)


def registry(spark: SparkSession, base: str):
    """Writer schemas of the registry table."""
    return load_registry(read_table(spark, base, "schema_registry"), (PLAY_TOPIC, SONG_TOPIC))


# --- landing and replay ------------------------------------------------------------------------

def land_topic_messages_job(spark: SparkSession, base: str) -> DataFrame:
    """Land the raw messages of both topics once each, in a table partitioned by topic."""
    path = work_path(spark, "landed_messages")
    messages(spark, base).write.partitionBy("topic").parquet(path)
    return spark.read.schema(TOPIC_MESSAGES).parquet(path).select(*RAW_COLUMNS)


def land_topic_messages_incremental_job(spark: SparkSession, base: str, root: str | None = None, batch_ms: int = 3_600_000,
                                        overlap_ms: int = 600_000) -> DataFrame:
    """Land raw messages batch by batch, merging each batch into the table by message key.

    The capture is cut into hourly batches that overlap by ten minutes, and the first batch is
    merged again at the end: overlaps and re-runs add nothing.
    """
    raw = read_table(spark, base, "topic_messages")
    span = raw.agg(F.min(F.unix_millis("timestamp")), F.max(F.unix_millis("timestamp"))).first()
    landed = BatchTable(spark, root or work_path(spark, "landed_incremental"), TOPIC_MESSAGES)
    starts = [] if span[0] is None else list(range(span[0] // batch_ms * batch_ms, span[1] + 1, batch_ms))
    for n, start in enumerate(starts + starts[:1], len(landed.batches())):
        since, until = (F.lit(datetime.fromtimestamp(ms / 1000, UTC)) for ms in (start, start + batch_ms + overlap_ms))
        batch = raw.where((F.col("timestamp") >= since) & (F.col("timestamp") < until))
        insert_new(landed, batch_name(n), batch, TOPIC_KEY, "timestamp")
    return landed.read()


def topic_replay_earliest_job(spark: SparkSession, base: str, topic: str = SONG_TOPIC) -> DataFrame:
    """Every message of ``topic``, from the first offset of each partition, as raw messages."""
    return distinct_messages(read_table(spark, base, "topic_messages").where(F.col("topic") == topic), TOPIC_KEY)


def _latest_starts(spark: SparkSession, base: str) -> DataFrame:
    """Where the latest start of each consumer group begins to read, by topic and partition.

    A group reads on from its committed offset. Without one it starts at the end of the log and gets only
    what arrives afterwards.
    """
    starts = latest_per_key(read_table(spark, base, "job_starts").withColumn("group_topic", F.struct("group_name", "topic", "partition")),
                            "group_topic", ["committed_offset", "log_end_offset"], ["started_at", "start_id"])
    return starts.select("group_topic.*", F.coalesce("committed_offset", "log_end_offset").alias("from_offset"))


def _from_start(log: DataFrame, starts: DataFrame) -> DataFrame:
    """The messages of ``log`` that each of ``starts`` reads. These are few, so Spark can send them to the log instead of moving it."""
    return log.join(starts, ["topic", "partition"]).where(F.col("offset") >= F.col("from_offset"))


def messages_from_committed_offsets_job(spark: SparkSession, base: str) -> DataFrame:
    """The raw messages that the latest start of each consumer group reads, each once per group."""
    log = distinct_messages(read_table(spark, base, "topic_messages"), TOPIC_KEY)
    return _from_start(log, _latest_starts(spark, base)).select("group_name", *RAW_COLUMNS)


def unread_messages_job(spark: SparkSession, base: str) -> DataFrame:
    """How many messages the latest start of each consumer group finds to read, by topic and partition; 0 where there are none."""
    starts, where = _latest_starts(spark, base), ["group_name", "topic", "partition", "from_offset"]
    log = distinct_messages(read_table(spark, base, "topic_messages"), TOPIC_KEY, TOPIC_KEY)
    found = _from_start(log, starts).groupBy(*where).agg(F.count("offset").alias("messages"), F.max("offset").alias("last_offset"))
    return starts.join(found, where, "left").select(*where, F.coalesce("messages", F.lit(0)).cast("long").alias("messages"), "last_offset")


# --- decoding ----------------------------------------------------------------------------------

def _decode_and_store(spark: SparkSession, base: str, topic: str, fields, label: str) -> DataFrame:
    """Decode ``topic`` and store typed rows and quarantined messages in one pass."""
    decoded = decode_topic(distinct_messages(
        read_table(spark, base, "topic_messages").where(F.col("topic") == topic), TOPIC_KEY),
        registry(spark, base), topic, fields)
    bad = F.col("reason").isNotNull()
    stored = decoded.select(
        "topic", "partition", "offset", "timestamp", "schema_id", *fields, "reason",
        F.when(bad, F.col("key")).alias("key"), F.when(bad, F.col("value")).alias("value"),
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("typed")).alias("table"))
    typed = save_and_load(spark, stored, work_path(spark, label), partition_by=["table"]).where(F.col("table") == "typed")
    return typed.select("partition", "offset", "timestamp", "schema_id", *fields)


def decode_play_messages_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed plays decoded from framed play-event messages; malformed ones are quarantined."""
    return _decode_and_store(spark, base, PLAY_TOPIC, list(PLAY_EVENT_FIELDS), "decoded_plays")


def decode_song_messages_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed songs decoded from framed song messages; malformed ones are quarantined."""
    return _decode_and_store(spark, base, SONG_TOPIC, list(SONG_FIELDS), "decoded_songs")


def frame_validation_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Every message of both topics whose value cannot be decoded, with the first failing check."""
    checked = validate_frames(messages(spark, base), registry(spark, base))
    return checked.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")


def catalog_from_keyed_topic_job(spark: SparkSession, base: str) -> DataFrame:
    """Current song catalog from a keyed topic: messages insert, replace or, without a value, delete a song.

    The song is named by the decoded key, and the greatest offset decides. Messages whose key or value does
    not decode are quarantined and change nothing.
    """
    columns = ["album", "artist", "name", "genre"]
    log = distinct_messages(read_table(spark, base, "catalog_topic"), TOPIC_KEY)
    schemas = load_registry(read_table(spark, base, "catalog_schemas"), [CATALOG_TOPIC])
    keyed = decode_frames(log, [s for s in schemas if s.subject.endswith("-key")], ["id"], value="key", part="key")
    keyed = keyed.withColumnsRenamed({"schema_id": "key_schema_id", "reason": "key_reason"})
    decoded = decode_frames(keyed, [s for s in schemas if s.subject.endswith("-value")], columns)
    bad = F.col("key_reason").isNotNull() | F.col("value").isNotNull() & F.col("reason").isNotNull()
    stored = save_and_load(spark, decoded.withColumn("table", F.when(bad, "quarantine").otherwise("changes")), work_path(spark, "catalog_messages"), ["table"])
    latest = latest_per_key(stored.where("table = 'changes'").withColumn("deleted", F.col("value").isNull()), "id",
                            [*columns, "partition", "offset", "timestamp", "deleted"], ["offset", "partition"])
    return save_and_load(spark, latest.where("not deleted").drop("deleted"), work_path(spark, "keyed_catalog"))


def _typed(spark: SparkSession, base: str, topic: str, fields) -> DataFrame:
    msgs = distinct_messages(read_table(spark, base, "topic_messages").where(F.col("topic") == topic), TOPIC_KEY)
    return decode_topic(msgs, registry(spark, base), topic, fields).where(F.col("reason").isNull())


def running_play_time_from_topics_job(spark: SparkSession, base: str) -> DataFrame:
    """Whole play-time job from raw topics: decode, 5-second window join, running total per song."""
    names = {"timestamp": "ts", "partition": "kafka_partition", "offset": "kafka_offset"}
    plays, songs = (_typed(spark, base, topic, list(fields)).withColumnsRenamed(names)
                    for topic, fields in ((PLAY_TOPIC, PLAY_EVENT_FIELDS), (SONG_TOPIC, SONG_FIELDS)))
    return running_play_time(plays, songs)


def play_time_changelog_from_topic_job(spark: SparkSession, base: str) -> DataFrame:
    """Whole changelog job from the raw play topic: decode, per-song totals, retract/add changes."""
    order = ["timestamp", "partition", "offset"]
    plays = cut_by_rows(_typed(spark, base, PLAY_TOPIC, list(PLAY_EVENT_FIELDS)).where(F.col("song_id").isNotNull()), ["song_id"], order)
    return sum_changelog(plays, "song_id", "duration", order, F.col(ROW_BLOCK), out="playTime", keep=["partition", "offset"])


# --- DuckDB statements -------------------------------------------------------------------------

_MESSAGES = "(SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM topic_messages)"

LAND_TOPIC_MESSAGES_SQL = f"""
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM {_MESSAGES}
"""

LAND_TOPIC_MESSAGES_INCREMENTAL_SQL = LAND_TOPIC_MESSAGES_SQL

TOPIC_REPLAY_EARLIEST_SQL = f"""
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM {_MESSAGES}
WHERE topic = 'song-feed'
"""

UNREAD_MESSAGES_SQL = f"""
WITH s AS (SELECT group_name, topic, "partition", arg_max(coalesce(committed_offset, log_end_offset), (started_at, start_id)) AS from_offset
           FROM job_starts GROUP BY ALL)
SELECT s.group_name, s.topic, s."partition", s.from_offset, count(m."offset")::BIGINT AS messages, max(m."offset") AS last_offset
FROM s LEFT JOIN {_MESSAGES} m ON m.topic = s.topic AND m."partition" = s."partition" AND m."offset" >= s.from_offset GROUP BY ALL
"""

MESSAGES_FROM_COMMITTED_OFFSETS_SQL = f"""
WITH s AS (SELECT group_name, topic, "partition", arg_max(coalesce(committed_offset, log_end_offset), (started_at, start_id)) AS from_offset
           FROM job_starts GROUP BY ALL)
SELECT s.group_name, m.key, m.value, m.topic, m."partition", m."offset", m."timestamp", m."timestampType"
FROM s JOIN {_MESSAGES} m ON m.topic = s.topic AND m."partition" = s."partition" AND m."offset" >= s.from_offset
"""
