"""Streaming jobs: final results equal the batch statements, restarts lose and repeat nothing."""

from __future__ import annotations

import tempfile

import pytest
from compare import assert_same_rows
from fixtures import at, utc
from pyspark.sql import functions as F

from streamtally.functions.text import WHITESPACE
from streamtally.operators.messages import PLAY_KEY, distinct_messages
from streamtally.plans import music, streams, topics, words
from streamtally.sources.tables import GRADES, PLAY_EVENTS, SALARIES, TEXT_LINES, read_folder_stream, read_table, read_table_stream
from streamtally.streaming import jobs, sinks
from streamtally.streaming.sinks import append_files, print_stream, read_file_sink, read_upserts, start_at_latest, upsert_table


def test_closed_windows_are_all_windows_without_late_rows(spark, sf001):
    """Lines of a later id never have an earlier time here, and the last windows close when the input ends."""
    base, root = tempfile.mkdtemp(prefix="in-time-"), tempfile.mkdtemp(prefix="closed-")
    lines = read_table(spark, sf001, "text_lines").withColumn("ts", F.expr("timestamp_millis(line_id * 1700)"))
    lines.write.parquet(f"{base}/text_lines.parquet")
    want = sorted(map(tuple, words.windowed_word_count_job(spark, base).collect()))
    assert sorted(map(tuple, streams.windowed_word_count_watermark_job(spark, base, root=root).collect())) == want
    assert sorted(map(tuple, streams.windowed_word_count_watermark_job(spark, base, root=root).collect())) == want, "nothing comes twice"


def test_decode_stream_equals_batch_decode(spark, odd):
    got = sorted(map(tuple, streams.decode_topics_stream_job(spark, odd).collect()))
    want = sorted(map(tuple, topics.decode_play_messages_job(spark, odd).collect()))
    assert got == want
    out = streams.decode_topics_stream_to(spark, odd, tempfile.mkdtemp(prefix="decode-stream-"))
    stored = spark.read.parquet(out)
    songs = stored.where("table = 'songs'").select("partition", "offset", "timestamp", "schema_id", "id", "album",
                                                  "artist", "name", "genre")
    assert sorted(map(tuple, songs.collect())) == sorted(map(tuple, topics.decode_song_messages_job(spark, odd).collect()))
    bad = {(r.topic, r.partition, r.offset, r.reason) for r in stored.where("table = 'quarantine'").collect()}
    assert bad == {tuple(r) for r in topics.frame_validation_report_job(spark, odd).collect()}


@pytest.mark.parametrize("stream_job,batch_job", [
    (streams.running_play_time_from_topics_stream_job, topics.running_play_time_from_topics_job),
    (streams.play_time_changelog_from_topic_stream_job, topics.play_time_changelog_from_topic_job),
])
def test_topic_streams_equal_batch_jobs(spark, odd, stream_job, batch_job):
    got = sorted(map(tuple, stream_job(spark, odd).collect()), key=repr)
    assert got == sorted(map(tuple, batch_job(spark, odd).collect()), key=repr) and got


def _drop(spark, rows, schema, folder):
    """Land made-up rows as one file in ``folder``."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def test_windowed_counts_across_a_restart(spark):
    root = tempfile.mkdtemp(prefix="restart-")
    src, out, ck = f"{root}/src", f"{root}/out", f"{root}/checkpoint"

    def run():
        lines = read_folder_stream(spark, src, TEXT_LINES, 1)
        counts = jobs.windowed_word_count_stream(lines, 30_000, WHITESPACE, watermark="0 seconds")
        append_files(counts, out, ck)
        return {(utc(r.window_start), r.word, r["count"]) for r in read_file_sink(spark, out, counts.schema).collect()}

    _drop(spark, [(1, at(0), "A b a"), (2, at(29999), "a")], TEXT_LINES, f"{src}/b0")
    _drop(spark, [(3, at(30000), "a")], TEXT_LINES, f"{src}/b1")
    first = run()
    assert first == {(at(0), "a", 3), (at(0), "b", 1)}
    _drop(spark, [(4, at(31000), "a")], TEXT_LINES, f"{src}/b2")
    _drop(spark, [(5, at(10), "late")], TEXT_LINES, f"{src}/b3")
    _drop(spark, [(6, at(120000), "zz")], TEXT_LINES, f"{src}/b4")
    assert run() == first | {(at(30000), "a", 2)}


def test_landing_restart_stores_each_message_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="landing-")
    plays = read_table(spark, sf001, "play_events")
    first, second = plays.where("kafka_offset % 2 = 0"), plays

    def run():
        append_files(distinct_messages(read_folder_stream(spark, f"{root}/src", PLAY_EVENTS, None), PLAY_KEY),
                     f"{root}/out", f"{root}/checkpoint")

    first.write.parquet(f"{root}/src/run1")
    run()
    second.write.parquet(f"{root}/src/run2")
    run()
    landed = read_file_sink(spark, f"{root}/out", PLAY_EVENTS)
    assert landed.count() == plays.dropDuplicates(list(PLAY_KEY)).count()
    assert landed.dropDuplicates(list(PLAY_KEY)).count() == landed.count()


def test_ingestion_time_join_pairs_same_names_read_together(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    pairs = streams.ingestion_time_grade_salary_join_job(spark, base, rows_per_batch=200)
    rows = pairs.collect()
    grades = {r.seq: r.name for r in read_table(spark, base, "grades").collect()}
    salaries = {r.seq: r.name for r in read_table(spark, base, "salaries").collect()}
    assert rows
    assert all(grades[r.grade_seq] == r.name == salaries[r.salary_seq] for r in rows)
    assert len({(r.grade_seq, r.salary_seq) for r in rows}) == len(rows)


def test_join_in_time_order_forgets_closed_windows(spark):
    """Each micro-batch is a window of its own here; the state holds the rows of the last ones, not of all."""
    root = tempfile.mkdtemp(prefix="in-order-")
    for side, schema in (("grades", GRADES), ("salaries", SALARIES)):
        for n in range(6):
            _drop(spark, [(n * 10 + k, at(n * 2000 + k), "x", k) for k in range(3)], schema, f"{root}/{side}/b{n}")
    pairs = jobs.person_pairs_in_time_order(*(read_folder_stream(spark, f"{root}/{side}", schema, 1) for side, schema in (("grades", GRADES), ("salaries", SALARIES))))
    query = append_files(pairs, f"{root}/out", f"{root}/checkpoint")
    got = sorted((r.grade_seq, r.salary_seq) for r in read_file_sink(spark, f"{root}/out", pairs.schema).collect())
    assert got == [(n * 10 + a, n * 10 + b) for n in range(6) for a in range(3) for b in range(3)]
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= 2 * 2 * 3


def test_bounded_state_streams_equal_batch_when_lateness_fits(spark, sf001):
    counts = jobs.windowed_word_count_stream(read_table_stream(spark, sf001, "text_lines"), 30_000, WHITESPACE,
                                             allowed_lateness="1 day")
    root = tempfile.mkdtemp(prefix="bounded-")
    upsert_table(counts, f"{root}/words", f"{root}/words_checkpoint", ["window_start", "window_end", "word"])
    assert_same_rows(read_upserts(spark, f"{root}/words", counts.schema, ["window_start", "window_end", "word"]), words.WINDOWED_WORD_COUNT_SQL, sf001)
    windows = jobs.song_window_play_time_stream(read_table_stream(spark, sf001, "play_events"), allowed_lateness="1 day")
    upsert_table(windows, f"{root}/plays", f"{root}/plays_checkpoint", ["window_start", "window_end", "song_id"])
    assert_same_rows(read_upserts(spark, f"{root}/plays", windows.schema, ["window_start", "window_end", "song_id"]), music.SONG_WINDOW_PLAY_TIME_SQL, sf001)


@pytest.mark.parametrize("job,sql", [
    (streams.running_word_count_stream_job, words.RUNNING_WORD_COUNT_SQL),
    (streams.play_time_changelog_stream_job, music.PLAY_TIME_CHANGELOG_SQL),
    (streams.running_play_time_stream_job, music.RUNNING_PLAY_TIME_SQL),
    (streams.windowed_word_count_stream_job, words.WINDOWED_WORD_COUNT_SQL),
], ids=["running_words", "changelog", "running_play_time", "windowed_words"])
def test_stateful_streams_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_start_at_latest_reads_only_later_arrivals(spark, sf001):
    root = tempfile.mkdtemp(prefix="latest-")
    plays = read_table(spark, sf001, "play_events")
    plays.where("kafka_partition = 0").write.parquet(f"{root}/src/a")

    def scan():
        return read_folder_stream(spark, f"{root}/src", PLAY_EVENTS, None)

    start_at_latest(scan(), f"{root}/out", f"{root}/checkpoint")
    plays.where("kafka_partition = 1").write.parquet(f"{root}/src/b")
    append_files(scan(), f"{root}/out", f"{root}/checkpoint")
    start_at_latest(scan(), f"{root}/out", f"{root}/checkpoint")
    plays.where("kafka_partition = 2").write.parquet(f"{root}/src/c")
    append_files(scan(), f"{root}/out", f"{root}/checkpoint")
    got = read_file_sink(spark, f"{root}/out", PLAY_EVENTS)
    assert sorted(r[0] for r in got.select("kafka_partition").distinct().collect()) == [1, 2]
    assert got.count() == plays.where("kafka_partition IN (1, 2)").count()


def test_live_topic_changelog_matches_batch(spark, sf001):
    root = tempfile.mkdtemp(prefix="live-")
    streams.play_time_changelog_from_topic_stream_job(spark, sf001, root, every="2 seconds")
    running = list(spark.streams.active)
    try:
        for _ in range(2):  # the second stage catches up after the first has committed everything
            for query in running:
                query.processAllAvailable()
    finally:
        for query in running:
            query.stop()
    got = sorted(map(tuple, jobs.results(spark, root, jobs.PLAY_CHANGE).read().collect()))
    assert got == sorted(map(tuple, topics.play_time_changelog_from_topic_job(spark, sf001).collect()))


@pytest.mark.parametrize("job,sql,table", [
    (streams.word_count_stream_job, words.WORD_COUNT_SQL, "text_lines"),
    (streams.running_play_time_stream_job, None, "play_events"),
    (streams.land_play_events_stream_job, None, "play_events"),
    (streams.play_time_changelog_from_topic_stream_job, None, "topic_messages"),
], ids=["words", "running_play_time", "landing", "topic_changelog"])
def test_job_called_again_takes_up_where_it_stopped(spark, data_dir, job, sql, table):
    """New files arrive between two calls on one root; nothing is lost or repeated."""
    whole, base, root = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="grows-"), tempfile.mkdtemp(prefix="root-")
    for name in ("text_lines", "play_events", "song_feed", "topic_messages", "schema_registry"):
        rows = read_table(spark, whole, name)
        key = {"text_lines": "line_id", "topic_messages": "offset"}.get(name, "kafka_offset")
        (rows.where(f"{key} % 3 = 0") if name == table else rows).write.parquet(f"{base}/{name}.parquet")
    job(spark, base, root)
    read_table(spark, whole, table).write.mode("append").parquet(f"{base}/{table}.parquet")
    again = job(spark, base, root)
    if sql:
        assert_same_rows(again, sql, whole)
    else:
        fresh = job(spark, whole)
        ids = [c for c in fresh.columns if c.endswith(("partition", "offset", "duration"))]
        kept = ids if job is not streams.play_time_changelog_from_topic_stream_job else ["song_id", "playTime"]
        if kept == ids:
            assert sorted(map(tuple, again.select(*ids).collect()), key=repr) == sorted(map(tuple, fresh.select(*ids).collect()), key=repr)
        else:
            final = [df.where("is_add").groupBy("song_id").agg({"playTime": "count"}).count() for df in (again, fresh)]
            assert final[0] == final[1]


def test_lateness_allowance_drops_closed_windows_from_state(spark):
    root = tempfile.mkdtemp(prefix="bounded-state-")
    for i in range(4):
        _drop(spark, [(10 * i + k, at(i * 600_000 + 1000 * k), f"w{k} x") for k in range(5)], TEXT_LINES,
              f"{root}/src/b{i}")
    counts = jobs.windowed_word_count_stream(read_folder_stream(spark, f"{root}/src", TEXT_LINES, 1), 30_000,
                                             WHITESPACE, allowed_lateness="1 minute")
    query = upsert_table(counts, f"{root}/out", f"{root}/checkpoint", ["window_start", "window_end", "word"])
    window_state = [op for p in query.recentProgress for op in p["stateOperators"]
                    if op.get("operatorName") == "stateStoreSave"]
    assert window_state and max(op["numRowsRemoved"] for op in window_state) > 0


def test_console_sink_runs_to_the_end(spark):
    root = tempfile.mkdtemp(prefix="console-")
    _drop(spark, [(1, at(0), "A b a")], TEXT_LINES, f"{root}/src/b0")
    counts = jobs.word_count_stream(read_folder_stream(spark, f"{root}/src", TEXT_LINES), "value")
    query = print_stream(counts, mode="complete", every=None)
    assert query.lastProgress["numInputRows"] == 1


def test_processing_time_counts_every_token_once(spark, sf001):
    counts = streams.processing_time_word_count_job(spark, sf001)
    total = words.tokenize_whitespace_job(spark, sf001).count()
    assert counts.agg({"count": "sum"}).first()[0] == total > 0
    assert counts.groupBy("window_start", "word").count().where("count > 1").count() == 0


def test_state_is_cut_finer_for_a_large_backlog(spark, monkeypatch):
    monkeypatch.setattr(sinks, "STATE_ROWS", 100)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    for rows, want in ((50, spark.sparkContext.defaultParallelism), (950, 10)):
        with sinks.state_partitions(spark, backlog=spark.range(rows)):
            assert int(spark.conf.get(key)) == want
    assert spark.conf.get(key) == before


def test_micro_batches_are_planned_like_batch_work(spark):
    root, seen = tempfile.mkdtemp(prefix="planned-"), []
    spark.range(10).write.parquet(f"{root}/src/a")
    rows = read_folder_stream(spark, f"{root}/src", "id BIGINT")
    sinks.each_batch(rows, lambda batch, _: seen.append((batch.sparkSession.conf.get("spark.sql.adaptive.enabled"), batch.count())), f"{root}/checkpoint")
    assert seen == [("true", 10)]
