"""Streaming jobs end to end: read a table folder as a stream, run it to the end, return the results.

Each job reads the tables under ``base`` with ``readStream`` (or replays a table in order over several
micro-batches) and returns what is stored once all available input is processed. Offsets, state and
results lie below ``root``, by default a new folder in the shared work folder. Called again on the same
``root``, a job takes up where it stopped and reads only what is new. With ``every`` (for example ``"5
seconds"``) its streams keep running at that interval, and the call returns what is stored so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.avro import decode_frames, schemas_for
from streamtally.functions.text import NON_WORD, WHITESPACE
from streamtally.functions.time import stamp_clock
from streamtally.operators.decode import PLAY_EVENT_FIELDS, SONG_FIELDS, load_registry
from streamtally.operators.messages import PLAY_KEY, SEQ_KEY, TOPIC_KEY, distinct_messages
from streamtally.plans.people import JOIN_WINDOW_MS
from streamtally.plans.topics import PLAY_TOPIC, SONG_TOPIC
from streamtally.session import work_path
from streamtally.sources.replay import end_marker, paced_stream, read_line_stream, replay_in_order, write_line_files
from streamtally.sources.tables import PLAY_EVENTS, TEXT_LINES, read_folder_stream, read_table, read_table_stream
from streamtally.streaming import jobs
from streamtally.streaming.sinks import append_files, read_file_sink, read_upserts, state_partitions, upsert_table, wait_for_sink_log

WINDOW_WORDS = ["window_start", "window_end", "word"]


def _upserted(spark: SparkSession, changing: DataFrame, root: str, keys: list[str], every: str | None,
              backlog: DataFrame | None = None) -> DataFrame:
    """Keep ``changing`` rows below ``root`` by their ``keys`` and return the current ones. ``backlog`` is what waits for the stream."""
    with state_partitions(spark, backlog=backlog):
        upsert_table(changing, f"{root}/out", f"{root}/checkpoint", keys, every)
    return read_upserts(spark, f"{root}/out", changing.schema, keys)


def word_count_stream_job(spark: SparkSession, base: str, root: str | None = None, every: str | None = None) -> DataFrame:
    """Word totals over text lines read as a stream; changed totals are published per micro-batch."""
    counts = jobs.word_count_stream(read_table_stream(spark, base, "text_lines"), "value", NON_WORD)
    return _upserted(spark, counts, root or work_path(spark, "word_count_stream"), ["word"], every, read_table(spark, base, "text_lines"))


def running_word_count_stream_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Running word counts over text lines replayed in line order; one appended row per token."""
    root = root or work_path(spark, "running_word_count_stream")
    with state_partitions(spark, backlog=read_table(spark, base, "text_lines")):
        replay_in_order(read_table(spark, base, "text_lines"), f"{root}/lines", "line_id", lambda: jobs.append_running_word_count(
            read_folder_stream(spark, f"{root}/lines", TEXT_LINES), root, NON_WORD))
    return jobs.results(spark, root, jobs.ORDERED_WORD).read()


def windowed_word_count_stream_job(spark: SparkSession, base: str, root: str | None = None, every: str | None = None) -> DataFrame:
    """Per-window whitespace word counts over a line stream, updated as rows arrive, late rows too."""
    counts = jobs.windowed_word_count_stream(read_table_stream(spark, base, "text_lines"), 30_000, WHITESPACE)
    return _upserted(spark, counts, root or work_path(spark, "windowed_word_count_stream"), WINDOW_WORDS, every, read_table(spark, base, "text_lines"))


def windowed_word_count_watermark_job(spark: SparkSession, base: str, delay: str = "0 seconds", root: str | None = None) -> DataFrame:
    """Per-window word counts emitted once each window closes; rows behind the watermark dropped.

    Lines are replayed in line order. An end marker closes the windows that are open when the input ends,
    as the watermark only moves when later rows arrive.
    """
    root = root or work_path(spark, "windowed_word_count_watermark")

    def counts() -> DataFrame:
        return jobs.windowed_word_count_stream(read_folder_stream(spark, f"{root}/lines", TEXT_LINES), 30_000, WHITESPACE, watermark=delay)

    def run() -> None:
        append_files(counts(), f"{root}/out", f"{root}/checkpoint")

    with state_partitions(spark, backlog=read_table(spark, base, "text_lines")):
        replay_in_order(read_table(spark, base, "text_lines"), f"{root}/lines", "line_id", run)
        end_marker(spark, f"{root}/lines", TEXT_LINES, "ts", delay, 30_000)
        run()
    return read_file_sink(spark, f"{root}/out", counts().schema)


def processing_time_word_count_job(spark: SparkSession, base: str, root: str | None = None, every: str | None = None) -> DataFrame:
    """Whitespace word counts per 30-second window of the clock time at which each line is processed."""
    lines = stamp_clock(read_table_stream(spark, base, "text_lines").drop("ts"), "ts")
    counts = jobs.windowed_word_count_stream(lines, 30_000, WHITESPACE)
    return _upserted(spark, counts, root or work_path(spark, "processing_time_word_count"), WINDOW_WORDS, every, read_table(spark, base, "text_lines"))


def line_file_word_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Word count over line files dropped into a watched folder, read as an endless line stream.

    The text lines (one per distinct ``line_id``) are written as line files; the stream picks the
    files up and keeps the word totals in its checkpoint.
    """
    root = work_path(spark, "line_file_word_count")
    write_line_files(distinct_messages(read_table(spark, base, "text_lines"), ["line_id"]), "value", f"{root}/lines")
    counts = jobs.word_count_stream(read_line_stream(spark, f"{root}/lines"), "value", NON_WORD, dedupe=False)
    return _upserted(spark, counts, root, ["word"], None, read_table(spark, base, "text_lines"))


def play_time_totals_stream_job(spark: SparkSession, base: str, root: str | None = None, every: str | None = None) -> DataFrame:
    """Per-song totals over plays read as a stream, changed totals published per micro-batch."""
    totals = jobs.play_totals_stream(read_table_stream(spark, base, "play_events"))
    return _upserted(spark, totals, root or work_path(spark, "play_time_totals_stream"), ["song_id"], every, read_table(spark, base, "play_events"))


def song_window_play_time_stream_job(spark: SparkSession, base: str, root: str | None = None, every: str | None = None) -> DataFrame:
    """Per-song, per-5-second-window play time over a play stream; late plays update their window."""
    windows = jobs.song_window_play_time_stream(read_table_stream(spark, base, "play_events"))
    return _upserted(spark, windows, root or work_path(spark, "song_window_play_time_stream"), ["window_start", "window_end", "song_id"], every, read_table(spark, base, "play_events"))


def play_time_changelog_stream_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Retract/add changelog of per-song totals over plays replayed in time order, appended."""
    root = root or work_path(spark, "play_time_changelog_stream")
    with state_partitions(spark, backlog=read_table(spark, base, "play_events")):
        replay_in_order(read_table(spark, base, "play_events"), f"{root}/plays", "ts", lambda: jobs.append_play_changes(
            read_folder_stream(spark, f"{root}/plays", PLAY_EVENTS), root))
    return jobs.results(spark, root, jobs.PLAY_CHANGE).read()


def running_play_time_stream_job(spark: SparkSession, base: str, root: str | None = None, every: str | None = None,
                                 lateness_ms: int | None = None) -> DataFrame:
    """Plays and songs read as streams, window-joined, with an appended running total per song.

    ``lateness_ms`` is how late rows may come before their window is totalled; without it, and always
    for the last windows, totals appear when the input ends. A job kept running needs it.
    """
    return jobs.append_running_play_time(
        read_table_stream(spark, base, "play_events"), read_table_stream(spark, base, "song_feed"),
        root or work_path(spark, "running_play_time_stream"), lateness_ms, every=every)


def grade_salary_join_stream_job(spark: SparkSession, base: str, root: str | None = None, every: str | None = None,
                                 size_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Grade/salary window join over two streams; each pair appended once, however late its rows are."""
    return jobs.append_person_pairs(read_table_stream(spark, base, "grades"), read_table_stream(spark, base, "salaries"),
                                    root or work_path(spark, "grade_salary_join_stream"), size_ms, every)


def land_play_events_stream_job(spark: SparkSession, base: str, root: str | None = None, every: str | None = None) -> DataFrame:
    """Land the play topic into an append-only table, each message once across stops and restarts."""
    root = root or work_path(spark, "landed_plays")
    with state_partitions(spark, backlog=read_table(spark, base, "play_events")):
        append_files(distinct_messages(read_table_stream(spark, base, "play_events"), PLAY_KEY), f"{root}/out", f"{root}/checkpoint", every=every)
    return read_file_sink(spark, f"{root}/out", PLAY_EVENTS)


def decode_topics_stream_to(spark: SparkSession, base: str, root: str, every: str | None = None) -> str:
    """Stream both topics, decoded, into one table at ``root/out`` partitioned by ``table``
    (``plays``, ``songs``, ``quarantine``); offsets and dedup state are checkpointed below ``root``."""
    schemas = load_registry(read_table(spark, base, "schema_registry"), (PLAY_TOPIC, SONG_TOPIC))
    msgs = distinct_messages(read_table_stream(spark, base, "topic_messages"), TOPIC_KEY)
    decoded = decode_frames(msgs, schemas_for(schemas, PLAY_TOPIC) + schemas_for(schemas, SONG_TOPIC),
                            list(PLAY_EVENT_FIELDS) + list(SONG_FIELDS))
    bad = F.col("reason").isNotNull()
    table = (F.when(bad, F.lit("quarantine")).when(F.col("topic") == PLAY_TOPIC, F.lit("plays"))
             .otherwise(F.lit("songs")))
    stored = decoded.select(
        "topic", "partition", "offset", "timestamp", "schema_id", *PLAY_EVENT_FIELDS, *SONG_FIELDS, "reason",
        F.when(bad, F.col("key")).alias("key"), F.when(bad, F.col("value")).alias("value"), table.alias("table"))
    with state_partitions(spark, backlog=read_table(spark, base, "topic_messages")):
        append_files(stored, f"{root}/out", f"{root}/checkpoint", partition_by=["table"], every=every)
    if every:
        wait_for_sink_log(spark, f"{root}/out")
    return f"{root}/out"


def decode_topics_stream_job(spark: SparkSession, base: str, root: str | None = None, every: str | None = None) -> DataFrame:
    """Streaming decode of both topics into typed play and song tables, malformed messages quarantined.

    One restartable query writes a table partitioned by ``table`` (``plays``, ``songs``,
    ``quarantine``); the typed plays are returned.
    """
    out = decode_topics_stream_to(spark, base, root or work_path(spark, "decoded_topics"), every)
    return read_file_sink(spark, out, DECODED).where(F.col("table") == "plays").select(
        "partition", "offset", "timestamp", "schema_id", "song_id", "duration")


DECODED = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("schema_id", T.IntegerType()), T.StructField("song_id", T.LongType()),
    T.StructField("duration", T.LongType()), T.StructField("id", T.LongType()),
    T.StructField("album", T.StringType()), T.StructField("artist", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("genre", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()), T.StructField("table", T.StringType())])


def _typed_stream(spark: SparkSession, decoded_root: str, table: str, fields) -> DataFrame:
    """The ``table`` partition of a decoded-topics table, read as a stream in the topic layout."""
    typed = spark.readStream.schema(DECODED).parquet(decoded_root).where(F.col("table") == table)
    return typed.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                        F.col("timestamp").alias("ts"), *fields)


def running_play_time_from_topics_stream_job(spark: SparkSession, base: str, root: str | None = None, every: str | None = None,
                                             lateness_ms: int | None = None) -> DataFrame:
    """Whole play-time job as streams from raw topics.

    Stage one decodes both topics once (the song topic from its earliest offset) into a table of
    typed plays, typed songs and quarantined messages; stage two reads the typed partitions of
    that table as streams, joins plays to songs in 5-second windows and appends the running total
    per song. ``lateness_ms`` works as in ``running_play_time_stream_job``.
    """
    root = root or work_path(spark, "running_play_time_from_topics")
    decoded = decode_topics_stream_to(spark, base, f"{root}/decoded", every)
    return jobs.append_running_play_time(_typed_stream(spark, decoded, "plays", PLAY_EVENT_FIELDS),
                                         _typed_stream(spark, decoded, "songs", SONG_FIELDS), root, lateness_ms, every=every)


def play_time_changelog_from_topic_stream_job(spark: SparkSession, base: str, root: str | None = None, every: str | None = None) -> DataFrame:
    """Whole changelog job as streams from the raw play topic: decode once into typed plays and
    quarantined messages, then append the retract/add changes of per-song totals."""
    root = root or work_path(spark, "play_time_changelog_from_topic")
    decoded = decode_topics_stream_to(spark, base, f"{root}/decoded", every)
    changes = jobs.append_play_changes(_typed_stream(spark, decoded, "plays", PLAY_EVENT_FIELDS), root, dedupe=False, every=every)
    return changes.select("is_add", "song_id", "playTime", F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"))


def ingestion_time_grade_salary_join_job(spark: SparkSession, base: str, rows_per_batch: int = 2_000,
                                         size_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Grade/salary window join on ingestion time: each row is stamped with the clock when read.

    Both tables are replayed in ``seq`` order, about ``rows_per_batch`` rows per micro-batch; a
    micro-batch's rows share one clock stamp, so rows pair with rows read within the same window of
    wall-clock time. The result depends on timing by design.
    """
    root = work_path(spark, "ingestion_time_join")
    grades, salaries = (stamp_clock(paced_stream(spark, distinct_messages(read_table(spark, base, table), SEQ_KEY), f"{root}/{table}", "seq", rows_per_batch)
                                    .drop("ts"), "ts") for table in ("grades", "salaries"))
    pairs = jobs.person_pairs_in_time_order(grades, salaries, size_ms)
    # A micro-batch holds few rows whatever the size of the tables, so its time goes into starting tasks and storing their state.
    with state_partitions(spark, 1):
        append_files(pairs, f"{root}/out", f"{root}/checkpoint")
    return read_file_sink(spark, f"{root}/out", pairs.schema)
