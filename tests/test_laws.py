"""Laws that tie the jobs together: changelogs fold to totals, windows add up, joins are m x n."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtally.functions.text import WHITESPACE
from streamtally.operators.messages import LINE_KEY, PLAY_KEY, distinct_messages
from streamtally.operators.words import word_count
from streamtally.plans import music, words
from streamtally.sources.tables import read_table


def test_changelog_retracts_the_latest_add(spark, odd):
    rows = music.play_time_changelog_job(spark, odd).collect()
    plays = {(r.kafka_partition, r.kafka_offset): r.ts for r in music.plays(spark, odd).collect()}
    current = {}
    for r in sorted(rows, key=lambda r: (plays[(r.kafka_partition, r.kafka_offset)], r.kafka_partition,
                                         r.kafka_offset, r.is_add)):
        if r.is_add:
            assert current.get(r.song_id) != r.playTime
            current[r.song_id] = r.playTime
        else:
            assert current.pop(r.song_id) == r.playTime


def test_window_counts_add_up_to_the_total(spark, odd):
    lines = distinct_messages(read_table(spark, odd, "text_lines"), LINE_KEY)
    per_window = words.windowed_word_count_job(spark, odd).groupBy("word").agg(F.sum("count").alias("count"))
    overall = word_count(lines.where(F.col("ts").isNotNull()), "value", WHITESPACE)
    assert sorted(map(tuple, per_window.collect())) == sorted(map(tuple, overall.collect()))


def test_last_running_count_is_the_word_count(spark, odd):
    last = words.running_word_count_job(spark, odd).groupBy("word").agg(F.max("count").alias("count"))
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, words.word_count_job(spark, odd).collect()))


def test_distinct_plays_are_counted_once(spark, odd):
    plays = read_table(spark, odd, "play_events")
    assert plays.count() > plays.dropDuplicates(list(PLAY_KEY)).count()
    assert music.quarantine_invalid_plays_job(spark, odd).count() == \
        plays.dropDuplicates(list(PLAY_KEY)).where("song_id IS NULL OR duration IS NULL").count()
