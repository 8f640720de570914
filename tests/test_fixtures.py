"""Hand-made inputs with known results: joins in windows, running totals and changelogs."""

from __future__ import annotations

import tempfile

from fixtures import at, plays, songs, utc, write_tables

from streamtally.plans import music

FX_PLAYS = [(1000, 1, 100), (2000, 2, 50), (4999, 1, 30), (5000, 1, 7), (6000, 2, 20), (7000, 3, 9)]
FX_SONGS = [(0, 1, "one"), (500, 2, "two"), (5500, 2, "two-b"), (8000, 2, "two-c")]


def _base(spark, **tables):
    return write_tables(spark, tempfile.mkdtemp(prefix="fixture-"), **tables)


def test_play_song_join_running_total_and_changelog(spark):
    base = _base(spark, play_events=plays(FX_PLAYS), song_feed=songs(FX_SONGS))
    joined = {(r.song_id, r.name, r.duration) for r in music.play_song_window_join_job(spark, base).collect()}
    assert joined == {(1, "one", 100), (1, "one", 30), (2, "two", 50), (2, "two-b", 20), (2, "two-c", 20)}

    running = {(r.song_id, r.name, r.total) for r in music.running_play_time_job(spark, base).collect()}
    assert running == {(1, "one", 100), (1, "one", 130), (2, "two", 50), (2, "two", 70), (2, "two", 90)}

    totals = {(r.song_id, r.playTime) for r in music.play_time_totals_job(spark, base).collect()}
    assert totals == {(1, 137), (2, 70), (3, 9)}

    changes = sorted((r.kafka_offset, r.is_add, r.song_id, r.playTime)
                     for r in music.play_time_changelog_job(spark, base).collect())
    assert [(add, s, t) for _, add, s, t in changes] == [
        (True, 1, 100), (True, 2, 50), (False, 1, 100), (True, 1, 130), (False, 1, 130), (True, 1, 137),
        (False, 2, 50), (True, 2, 70), (True, 3, 9)]

    unmatched = {(r.song_id, r.kafka_offset) for r in music.unmatched_plays_job(spark, base).collect()}
    assert unmatched == {(1, 3), (3, 5)}


def test_unchanged_total_emits_nothing(spark):
    base = _base(spark, play_events=plays(FX_PLAYS + [(9000, 3, 0), (9500, 3, None)]), song_feed=songs(FX_SONGS))
    changes = music.play_time_changelog_job(spark, base)
    assert changes.count() == 9
    assert changes.where("kafka_offset >= 6").count() == 0


def test_zero_first_duration_adds_a_zero_total(spark):
    base = _base(spark, play_events=plays([(0, 5, None), (10, 5, 0), (20, 5, 0), (30, 5, 4)]), song_feed=songs([]))
    rows = sorted((r.kafka_offset, r.is_add, r.playTime) for r in music.play_time_changelog_job(spark, base).collect())
    assert rows == [(1, True, 0), (3, False, 0), (3, True, 4)]
    assert {(r.song_id, r.playTime) for r in music.play_time_totals_job(spark, base).collect()} == {(5, 4)}
