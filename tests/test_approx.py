"""Approximate summaries stay within their stated error against exact answers."""

from __future__ import annotations

import math

from compare import duck

from streamtally.plans import music, words


def test_distinct_songs_per_hour(spark, sf001):
    got = {r.window_start: r.distinct_songs for r in music.approx_distinct_songs_per_hour_job(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in duck(sf001).execute(music.EXACT_DISTINCT_SONGS_PER_HOUR_SQL).fetchall()}
    assert set(got) == set(exact)
    for w, n in exact.items():
        if n <= 100:
            assert got[w] == n
        assert abs(got[w] - n) <= 0.05 * n


def test_duration_quantiles_rank_error(spark, sf001):
    got = {r.song_id: r for r in music.approx_duration_quantiles_job(spark, sf001).collect()}
    values = {}
    for song, d in duck(sf001).execute(music.EXACT_DURATIONS_SQL).fetchall():
        values.setdefault(song, []).append(d)
    assert set(got) == set(values)
    for song, ds in values.items():
        ds.sort()
        n = len(ds)
        row = got[song]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ds) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf001):
    got = {r.song_id: r.est_plays for r in music.heavy_hitter_songs_job(spark, sf001).collect()}
    counts = dict(duck(sf001).execute(
        "SELECT song_id, count(*) FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM play_events) "
        "WHERE song_id IS NOT NULL GROUP BY song_id").fetchall())
    n = sum(counts.values())
    assert all(s in got for s, c in counts.items() if c >= 0.01 * n)
    assert all(counts[s] >= 0.005 * n and abs(est - counts[s]) <= math.ceil(0.001 * n) for s, est in got.items())


def test_distinct_words_per_window(spark, odd):
    got = {r.window_start: r.distinct_words for r in words.approx_distinct_words_per_window_job(spark, odd).collect()}
    exact = {r[0]: r[2] for r in duck(odd).execute(words.EXACT_DISTINCT_WORDS_PER_WINDOW_SQL).fetchall()}
    assert set(got) == set(exact)
    within_5 = sum(abs(got[w] - n) <= 0.05 * n for w, n in exact.items())
    assert within_5 >= 0.95 * len(exact)
    for w, n in exact.items():
        assert abs(got[w] - n) <= 0.15 * n
        if n <= 100:
            assert got[w] == n


def test_heavy_hitter_words_bounds(spark, odd):
    got = {r.word: r.est_count for r in words.heavy_hitter_words_job(spark, odd).collect()}
    counts = {r.word: r["count"] for r in words.word_count_job(spark, odd).collect()}
    n = sum(counts.values())
    assert all(w in got for w, c in counts.items() if c >= 0.001 * n)
    assert all(counts[w] >= 0.0005 * n and abs(est - counts[w]) <= math.ceil(0.0005 * n) for w, est in got.items())
