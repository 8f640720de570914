"""Forecasts and departures equal a direct per-song computation over the dense window grid."""

from __future__ import annotations

import numpy as np
import pandas as pd
from compare import duck
from fixtures import at

from streamtally.operators.trends import departures, trend_forecast
from streamtally.plans import music

PLAYS = "(SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM play_events WHERE song_id IS NOT NULL)"


def _dense(hourly):
    """Least-squares forecast of the hour after the last one, per song, from a full grid."""
    lo, hi = hourly["h"].min(), hourly["h"].max()
    xs, out = np.arange(hi - lo + 1, dtype=float), {}
    for song, grp in hourly.groupby("song_id"):
        ys = np.zeros(len(xs))
        ys[grp["h"].to_numpy() - lo] = grp["y"]
        slope, intercept = np.polyfit(xs, ys, 1)
        out[song] = max(intercept + slope * len(xs), 0.0), ys[-1], ys.sum()
    return out


def _hourly(base):
    hourly = duck(base).execute(f"SELECT song_id, epoch_us(ts) // 3600000000 AS h, sum(duration)::DOUBLE AS y FROM {PLAYS} GROUP BY 1, 2").df()
    return hourly.assign(y=hourly["y"].fillna(0.0))


def test_forecast_matches_dense_least_squares(spark, sf001):
    got = music.song_play_forecast_job(spark, sf001).toPandas().set_index("song_id")
    want = _dense(_hourly(sf001))
    assert set(got.index) == set(want)
    for song, (forecast, last, total) in want.items():
        row = got.loc[song]
        assert np.allclose([row.forecast_play_time, row.last_hour_play_time, row.history_play_time], [forecast, last, total], rtol=1e-6, atol=1)


def test_forecast_beats_the_zero_forecast_on_a_held_out_hour(spark):
    """Made-up songs with steady, rising and falling play time; the last hour is not shown to the model."""
    rng = np.random.default_rng(1)
    actual, rows = {}, []
    for song in range(30):
        level, slope = rng.uniform(50, 100), rng.uniform(-3, 3)
        values = np.maximum(0, level + slope * np.arange(12) + rng.normal(0, 2, 12))
        rows += [(song, at(3_600_000 * h), float(v)) for h, v in enumerate(values[:-1])]
        actual[song] = values[-1]
    got = {r.song: r.forecast for r in trend_forecast(spark.createDataFrame(rows, "song INT, window_start TIMESTAMP, v DOUBLE"), "song", "v", 3_600_000).collect()}
    errors = [abs(got[s] - v) / v for s, v in actual.items()]
    assert np.mean(errors) < 0.1


def test_departures_match_dense_scores(spark, sf001):
    counts = duck(sf001).execute(f"SELECT song_id, epoch_us(ts) // 5000000 AS w, count(*)::DOUBLE AS c FROM {PLAYS} GROUP BY 1, 2").df()
    flagged = set()
    for song, grp in counts.groupby("song_id"):
        seen, first = dict(zip(grp["w"], grp["c"])), grp["w"].min()
        dense = np.zeros(grp["w"].max() - first + 1)
        dense[grp["w"].to_numpy() - first] = grp["c"]
        for w, c in seen.items():
            past = dense[:w - first]
            if len(past) >= 120 and max(c, past.mean()) >= 3 and abs(c - past.mean()) / np.sqrt(past.var() + 1.0) >= 4.0 - 1e-9:
                flagged.add((song, int(w)))
    got = music.play_volume_anomalies_job(spark, sf001).toPandas()
    assert {(r.song_id, int(pd.Timestamp(r.window_start).value // 5_000_000_000)) for r in got.itertuples()} == flagged != set()


def test_falls_are_flagged_and_new_songs_are_not(spark):
    """Made-up plays: one song falls from 40 plays to 3, another has just begun."""
    rows = [(1, at(5_000 * w), 40 + w % 3) for w in range(200)] + [(1, at(5_000 * 200), 3)] + [(2, at(5_000 * (197 + w)), 30) for w in range(4)]
    found = departures(spark.createDataFrame(rows, "song INT, window_start TIMESTAMP, plays INT"), "song", "plays", 5_000).collect()
    assert [(r.song, r.plays) for r in found] == [(1, 3)] and found[0].score < -4
