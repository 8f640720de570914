"""Play-time jobs over the play-events and song-feed topics, as captured in tables.

A message is named by its log position ``(kafka_partition, kafka_offset)``; a capture may hold a
message twice and both copies count once. Every job takes ``(spark, base)`` and returns a
DataFrame; jobs whose product is a table write it below the shared work folder and return the
table as stored.

The ``*_SQL`` constants state results in DuckDB SQL over the same tables; tests compare the Spark
jobs with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.time import time_block, window_start
from streamtally.operators.catalog import latest_per_key
from streamtally.operators.joins import window_join
from streamtally.operators.messages import PLAY_KEY, SONG_KEY, distinct_messages
from streamtally.operators.prefix import ROW_BLOCK, cut_by_rows, even_tasks, running_aggregate
from streamtally.operators.quality import late_by_watermark, split_by_required
from streamtally.operators.sketches import distinct_estimate, heavy_hitters, quantiles
from streamtally.operators.totals import keyed_total, running_total, sum_changelog
from streamtally.operators.trends import departures, trend_forecast
from streamtally.operators.windows import tumbling_aggregate
from streamtally.session import work_path
from streamtally.sinks.tables import KeyedTable, save_and_load
from streamtally.sources.tables import read_table

# Window of the play/song join and of per-song window totals.
PLAY_WINDOW_MS = 5_000
PLAY_ORDER = ["ts", "kafka_partition", "kafka_offset"]


def plays(spark: SparkSession, base: str) -> DataFrame:
    """Distinct play messages."""
    return distinct_messages(read_table(spark, base, "play_events"), PLAY_KEY)


def songs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct song-feed messages."""
    return distinct_messages(read_table(spark, base, "song_feed"), SONG_KEY)


def _keyed_plays(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Distinct plays that name a song, with these columns or all. Copies of a message are identical
    rows, so the filter runs before the deduplication and reaches the scan."""
    named = read_table(spark, base, "play_events").where(F.col("song_id").isNotNull())
    return distinct_messages(named, PLAY_KEY, ["song_id", *columns] if columns else None)


# --- totals and changelog ---------------------------------------------------------------------

def play_time_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Current total play time per song, stored as a table."""
    totals = keyed_total(_keyed_plays(spark, base, "duration"), "song_id", "duration", "playTime")
    return save_and_load(spark, totals, work_path(spark, "play_time_totals"))


def play_time_by_song_name_job(spark: SparkSession, base: str) -> DataFrame:
    """Total play time and plays per song, labelled with the song's latest catalog name."""
    totals = _keyed_plays(spark, base, "duration").groupBy("song_id").agg(
        F.sum("duration").alias("playTime"), F.count(F.lit(1)).alias("plays"))
    names = latest_per_key(songs(spark, base), "id", ["name"], ["ts", "kafka_partition", "kafka_offset"])
    named = totals.join(names, totals.song_id == names.id, "left")
    return named.select("song_id", "name", "playTime", "plays")


def play_changes(spark: SparkSession, base: str, keep=("kafka_partition", "kafka_offset")) -> DataFrame:
    """Retract/add changes of per-song totals, plays taken in (ts, partition, offset) order."""
    ordered = cut_by_rows(_keyed_plays(spark, base), ["song_id"], PLAY_ORDER)
    return sum_changelog(ordered, "song_id", "duration", PLAY_ORDER, F.col(ROW_BLOCK), out="playTime", keep=list(keep))


def play_time_changelog_job(spark: SparkSession, base: str) -> DataFrame:
    """Per-song play-time totals as a retract/add changelog, one change per total-changing play."""
    return play_changes(spark, base)


def changelog_merge_totals_job(spark: SparkSession, base: str, root: str | None = None, batch_ms: int = 3_600_000) -> DataFrame:
    """Keep a per-song totals table by merging the changelog into it, hour by hour.

    Each batch of changes is merged as upserts (adds) and deletes (retractions not followed by an
    add). The first batch is merged a second time at the end, since merging an old one again must
    change nothing. Called again on the same ``root``, the job brings the table up to date.
    """
    changes = play_changes(spark, base, keep=PLAY_ORDER).withColumn("_batch", time_block("ts", batch_ms))
    # Stored by batch, so each merge reads only its own partition of the changes.
    changes = save_and_load(spark, changes.withColumn("retracted", ~F.col("is_add")), work_path(spark, "play_changes"), partition_by=["_batch"])
    table = KeyedTable(spark, root or work_path(spark, "play_totals_merged"), changes.drop("_batch").schema, ["song_id"],
                       [*PLAY_ORDER, "is_add"], deleted="retracted")
    batches = sorted(r[0] for r in changes.select("_batch").distinct().collect())
    for batch in batches + batches[:1]:
        table.merge(changes.where(F.col("_batch") == batch))
    return table.read().select("song_id", "playTime")


# --- windows, joins and running totals ---------------------------------------------------------

def song_window_play_time_job(spark: SparkSession, base: str) -> DataFrame:
    """Play time and play count per song per 5-second tumbling window; late plays included."""
    return tumbling_aggregate(_keyed_plays(spark, base), ["song_id"], "ts", PLAY_WINDOW_MS,
                              [F.sum("duration").alias("play_time"), F.count(F.lit(1)).alias("plays")])


def play_song_pairs(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct plays joined to the distinct song-feed rows of the same song and window."""
    p = plays.select(
        "song_id", "duration", F.col("ts").alias("play_ts"),
        F.col("kafka_partition").alias("play_partition"), F.col("kafka_offset").alias("play_offset"))
    s = songs.select(
        "id", "name", F.col("ts").alias("song_ts"),
        F.col("kafka_partition").alias("song_partition"), F.col("kafka_offset").alias("song_offset"))
    return window_join(p, s, ["song_id"], ["id"], "play_ts", "song_ts", PLAY_WINDOW_MS)


def play_song_window_join_job(spark: SparkSession, base: str) -> DataFrame:
    """Plays joined to song-feed rows of the same song within a shared 5-second window."""
    return play_song_pairs(_keyed_plays(spark, base), songs(spark, base)).select(
        "window_start", "window_end", "song_id", "name", "duration",
        "play_partition", "play_offset", "song_partition", "song_offset")


def unmatched_plays_job(spark: SparkSession, base: str) -> DataFrame:
    """Plays with no song-feed row for their song in their 5-second window."""
    p = _keyed_plays(spark, base, "ts")
    s = read_table(spark, base, "song_feed").select("id", F.col("ts").alias("song_ts"))
    missing = window_join(p, s, ["song_id"], ["id"], "ts", "song_ts", PLAY_WINDOW_MS, how="left_anti")
    return missing.select("kafka_partition", "kafka_offset", "ts", "song_id", "window_start")


PAIR_ORDER = ["window_start", "play_ts", "play_partition", "play_offset", "song_ts", "song_partition", "song_offset"]


def running_play_time_of_pairs(pairs: DataFrame, order: Sequence[str] = PAIR_ORDER, keep: Sequence[str] = ()) -> DataFrame:
    """Never-resetting play-time total per song over joined (play, song) pairs, cut by rows.

    Pairs are ordered by window, then play, then song row; ``name`` is the song name of the
    song's first pair, kept for all later pairs.
    """
    ran = running_total(pairs.withColumnRenamed("name", "_pair_name"), "song_id", "duration", order,
                        F.col(ROW_BLOCK), out="total", first_of={"name": "_pair_name"})
    return ran.select("song_id", "name", "total", "duration", "window_start",
                      "play_partition", "play_offset", "song_partition", "song_offset", *keep)


# The order of pairs as far as plays decide it.
MATCH_ORDER = PAIR_ORDER[:4]


def match_plays(plays: DataFrame, songs: DataFrame, alike: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Distinct plays that have song-feed rows in their window, and the distinct rows numbered within song and window.

    A play has the number of its rows in ``n_songs``, the name in the first of them, and in ``played`` what its pairs
    add to the song's total. ``alike`` names more columns in which a play and a row must agree.
    """
    keys = ["song_id", "window_start", *alike]
    window = window_start("ts", PLAY_WINDOW_MS).alias("window_start")
    rows = songs.select(F.col("id").alias("song_id"), window, "name", F.col("ts").alias("song_ts"), F.col("kafka_partition").alias("song_partition"),
                        F.col("kafka_offset").alias("song_offset"), *alike)
    numbered = rows.withColumn("nth", F.row_number().over(Window.partitionBy(*keys).orderBy("song_ts", "song_partition", "song_offset")))
    found = numbered.groupBy(*keys).agg(F.max("nth").cast("long").alias("n_songs"), F.min_by("name", "nth").alias("first_name"))
    played = plays.select("song_id", "duration", window, F.col("ts").alias("play_ts"), F.col("kafka_partition").alias("play_partition"),
                          F.col("kafka_offset").alias("play_offset"), *alike)
    return played.join(found, keys).withColumn("played", F.col("duration") * F.col("n_songs")), numbered.drop("name", "song_ts")


def running_play_time_of_matches(matched: DataFrame, numbered: DataFrame, order: Sequence[str] = MATCH_ORDER, keep: Sequence[str] = (),
                                 alike: Sequence[str] = ()) -> DataFrame:
    """``running_play_time_of_pairs`` for what ``match_plays`` returns, the plays cut by rows.

    A hot song has many plays and many song rows in a window, and a pair of each. So totals run over the plays, and pairs
    are made last, each with the play's total less what its later pairs add.
    """
    keys = ["song_id", "window_start", *alike]
    ran = running_total(matched, "song_id", "played", order, F.col(ROW_BLOCK), out="_after", first_of={"name": "first_name"})
    # Few plays can have many pairs, so tasks are dealt by the number of pairs.
    tasks = even_tasks(matched.sparkSession, matched.agg(F.sum("n_songs")).first()[0] or 0)
    pairs = ran.repartition(tasks, *keys).join(numbered.repartition(tasks, *keys), keys)
    later = F.coalesce("duration", F.lit(0)) * (F.col("n_songs") - F.col("nth"))
    return pairs.select("song_id", "name", (F.col("_after") - later).alias("total"), "duration", "window_start",
                        "play_partition", "play_offset", "song_partition", "song_offset", *keep)


def running_play_time(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Running play time per named song over distinct plays and song-feed rows."""
    matched, numbered = match_plays(plays, songs)
    return running_play_time_of_matches(cut_by_rows(matched, ["song_id"], MATCH_ORDER), numbered)


def running_play_time_job(spark: SparkSession, base: str) -> DataFrame:
    """Running play time per named song: 5-second window join, then a running total per song."""
    return running_play_time(_keyed_plays(spark, base), songs(spark, base))


def plays_with_song_version_job(spark: SparkSession, base: str) -> DataFrame:
    """Every play with the song details that were current when it was played, however old.

    Plays and song versions of a song are put in one order, in which the last version before a play is a
    running maximum. So no play is compared with many versions, and a hot song is spread over tasks.
    Plays without a song, or before its first version, have no details.
    """
    details, position = ["album", "artist", "name", "genre"], ["kafka_partition", "kafka_offset"]
    played = plays(spark, base)
    version = F.struct(F.col("ts").alias("version_ts"), *position, *details)
    versions = songs(spark, base).select("ts", *position, F.col("id").alias("song_id"), F.lit(False).alias("is_play"), version.alias("version"))
    both = played.where("song_id is not null").withColumn("is_play", F.lit(True)).unionByName(versions, allowMissingColumns=True)
    order = ["ts", "is_play", *position]
    found = running_aggregate(cut_by_rows(both, ["song_id"], order), ["song_id"], order, F.col(ROW_BLOCK), "version", fn="max", through="current")
    columns = [*position, "ts", "song_id", "duration"]
    matched = found.where("is_play").select(*columns, *(F.col(f"current.{c}").alias(c) for c in [*details, "version_ts"]))
    return matched.unionByName(played.where("song_id is null").select(*columns), allowMissingColumns=True)


# --- catalog and data quality ----------------------------------------------------------------

def song_catalog_latest_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Song catalog: each song's latest published version, upserted into a table keyed by id.

    Called again on the same ``root``, the job updates the songs that have a newer version there.
    """
    latest = latest_per_key(
        songs(spark, base).withColumn("version_ts", F.col("ts")), "id",
        ["album", "artist", "name", "genre", "version_ts", "kafka_partition", "kafka_offset"], PLAY_ORDER, count_as="versions")
    # Of two readings of one version, the one that has counted more versions is newer.
    table = KeyedTable(spark, root or work_path(spark, "song_catalog"), latest.schema, ["id"],
                       ["version_ts", "kafka_partition", "kafka_offset", "versions"])
    table.merge(latest)
    return table.read().drop("kafka_partition", "kafka_offset")


def _quarantined(spark: SparkSession, rows: DataFrame, required: Sequence[str], label: str) -> DataFrame:
    """Store ``rows`` as a clean and a quarantine table and return the latter."""
    stored = save_and_load(spark, split_by_required(rows, required), work_path(spark, label), partition_by=["table"])
    return stored.where(F.col("table") == "quarantine").drop("table")


def quarantine_invalid_plays_job(spark: SparkSession, base: str) -> DataFrame:
    """Plays missing song_id or duration, set aside; valid plays go to the clean table."""
    return _quarantined(spark, plays(spark, base), ["song_id", "duration"], "plays_checked")


def quarantine_invalid_songs_job(spark: SparkSession, base: str) -> DataFrame:
    """Song-feed messages missing a required field, set aside; valid songs go to the clean table."""
    bad = _quarantined(spark, songs(spark, base), ["id", "album", "artist", "name", "genre"], "songs_checked")
    return bad.select("kafka_partition", "kafka_offset", "id", "reason")


def late_plays_by_watermark_job(spark: SparkSession, base: str, delay_ms: int = 0) -> DataFrame:
    """Plays behind the event-time watermark of their topic partition (what a windowed stream drops)."""
    late = late_by_watermark(plays(spark, base), "kafka_partition", "kafka_offset", "ts", delay_ms)
    return late.select("kafka_partition", "kafka_offset", "ts", "lateness_ms")


# --- approximate summaries -------------------------------------------------------------------

def approx_distinct_songs_per_hour_job(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct songs played per hour."""
    out = tumbling_aggregate(plays(spark, base), [], "ts", 3_600_000,
                             [distinct_estimate("song_id").alias("distinct_songs")])
    return out.select("window_start", "distinct_songs")


def approx_duration_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile play duration per song, with exact counts."""
    valid = _keyed_plays(spark, base, "duration").where(F.col("duration").isNotNull())
    q = valid.groupBy("song_id").agg(F.count(F.lit(1)).alias("n"), quantiles("duration", [0.5, 0.9, 0.99]).alias("q"))
    return q.select("song_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_songs_job(spark: SparkSession, base: str, fraction: float = 0.01) -> DataFrame:
    """Songs with at least ``fraction`` of all plays, with their play counts."""
    return heavy_hitters(_keyed_plays(spark, base, "song_id"), "song_id", fraction, out="est_plays")


# --- models over windowed play time ------------------------------------------------------------

def song_play_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """Next-hour play time per song: a least-squares trend over all past hours of play time."""
    hourly = tumbling_aggregate(_keyed_plays(spark, base), ["song_id"], "ts", 3_600_000,
                                [F.sum("duration").alias("play_time")])
    # Stored, since the trend needs the span of all hours besides those of each song.
    out = trend_forecast(save_and_load(spark, hourly, work_path(spark, "hourly_play_time")), "song_id", "play_time", 3_600_000)
    return out.select("song_id", "forecast_start", "forecast_end", F.col("forecast").alias("forecast_play_time"),
                      F.col("last_value").alias("last_hour_play_time"), F.col("history_total").alias("history_play_time"))


def play_volume_anomalies_job(spark: SparkSession, base: str) -> DataFrame:
    """Songs and 5-second windows with far more or far fewer plays than the song's earlier windows predict."""
    counts = tumbling_aggregate(_keyed_plays(spark, base, "ts"), ["song_id"], "ts", PLAY_WINDOW_MS,
                                [F.count(F.lit(1)).alias("plays")])
    return departures(counts, "song_id", "plays", PLAY_WINDOW_MS).select(
        "window_start", "window_end", "song_id", "plays", F.col("expected").alias("expected_plays"), "score")


# --- catalog reports ---------------------------------------------------------------------------

def normalized_genre(col: str = "genre"):
    """Genre folded for grouping: lower-cased, trimmed, inner runs of whitespace made one space."""
    return F.lower(F.trim(F.regexp_replace(F.col(col), r"\s+", " ")))


def genre_play_time_job(spark: SparkSession, base: str) -> DataFrame:
    """Play time, plays and songs per genre, each song counted under its latest catalog genre.

    Genre spellings that differ only in case or spacing are one genre; songs missing from the
    catalog or without a genre are grouped under a null genre.
    """
    per_song = _keyed_plays(spark, base, "duration").groupBy("song_id").agg(
        F.sum("duration").alias("play_time"), F.count(F.lit(1)).alias("plays"))
    genres = latest_per_key(songs(spark, base), "id", ["genre"], ["ts", "kafka_partition", "kafka_offset"])
    tagged = per_song.join(genres, per_song.song_id == genres.id, "left").withColumn("genre", normalized_genre())
    return tagged.groupBy("genre").agg(F.count(F.lit(1)).alias("songs"), F.sum("plays").alias("plays"),
                                       F.sum("play_time").alias("play_time"))


def top_songs_per_hour_job(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ``top`` most-played songs of each hour (ties broken by smaller song_id), with rank."""
    hourly = tumbling_aggregate(_keyed_plays(spark, base, "ts"), ["song_id"], "ts", 3_600_000,
                                [F.count(F.lit(1)).alias("plays")])
    ranked = hourly.withColumn("rank", F.row_number().over(
        Window.partitionBy("window_start").orderBy(F.col("plays").desc(), F.col("song_id"))))
    return ranked.where(F.col("rank") <= top).select("window_start", F.col("rank").cast("int").alias("rank"),
                                                     "song_id", "plays")


# --- DuckDB statements -------------------------------------------------------------------------

_PLAYS = "(SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM play_events)"
_SONGS = "(SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM song_feed)"

PLAY_TIME_TOTALS_SQL = f"""
SELECT song_id, sum(duration)::BIGINT AS playTime FROM {_PLAYS} WHERE song_id IS NOT NULL GROUP BY song_id
"""

PLAY_TIME_BY_SONG_NAME_SQL = f"""
WITH t AS (SELECT song_id, sum(duration)::BIGINT AS playTime, count(*)::BIGINT AS plays
           FROM {_PLAYS} WHERE song_id IS NOT NULL GROUP BY song_id),
n AS (SELECT id, arg_max({{'name': name}}, (ts, kafka_partition, kafka_offset)).name AS name
      FROM {_SONGS} GROUP BY id)
SELECT t.song_id, n.name, t.playTime, t.plays FROM t LEFT JOIN n ON t.song_id = n.id
"""

_RUNNING = f"""
SELECT *, sum(duration) OVER (PARTITION BY song_id ORDER BY ts, kafka_partition, kafka_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after_total,
          sum(duration) OVER (PARTITION BY song_id ORDER BY ts, kafka_partition, kafka_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_total
FROM {_PLAYS} WHERE song_id IS NOT NULL
"""

PLAY_TIME_CHANGELOG_SQL = f"""
WITH r AS ({_RUNNING})
SELECT false AS is_add, song_id, before_total::BIGINT AS playTime, kafka_partition, kafka_offset
FROM r WHERE after_total IS DISTINCT FROM before_total AND before_total IS NOT NULL
UNION ALL
SELECT true AS is_add, song_id, after_total::BIGINT AS playTime, kafka_partition, kafka_offset
FROM r WHERE after_total IS DISTINCT FROM before_total
"""

CHANGELOG_MERGE_TOTALS_SQL = f"""
SELECT song_id, sum(duration)::BIGINT AS playTime FROM {_PLAYS}
WHERE song_id IS NOT NULL GROUP BY song_id HAVING sum(duration) IS NOT NULL
"""

SONG_WINDOW_PLAY_TIME_SQL = f"""
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 5000000) AS window_end, song_id,
       sum(duration)::BIGINT AS play_time, count(*)::BIGINT AS plays
FROM (SELECT *, (epoch_us(ts) // 5000000) * 5000000 AS w FROM {_PLAYS} WHERE song_id IS NOT NULL)
GROUP BY w, song_id
"""

_PAIRS = f"""
SELECT p.song_id, s.name, p.duration, make_timestamp((epoch_us(p.ts) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(p.ts) // 5000000) * 5000000 + 5000000) AS window_end,
       p.ts AS play_ts, p.kafka_partition AS play_partition, p.kafka_offset AS play_offset,
       s.ts AS song_ts, s.kafka_partition AS song_partition, s.kafka_offset AS song_offset
FROM {_PLAYS} p JOIN {_SONGS} s
  ON p.song_id = s.id AND epoch_us(p.ts) // 5000000 = epoch_us(s.ts) // 5000000
"""

PLAY_SONG_WINDOW_JOIN_SQL = f"""
SELECT window_start, window_end, song_id, name, duration, play_partition, play_offset, song_partition, song_offset
FROM ({_PAIRS})
"""

UNMATCHED_PLAYS_SQL = f"""
SELECT p.kafka_partition, p.kafka_offset, p.ts, p.song_id,
       make_timestamp((epoch_us(p.ts) // 5000000) * 5000000) AS window_start
FROM {_PLAYS} p
WHERE p.song_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM song_feed s WHERE s.id = p.song_id AND epoch_us(s.ts) // 5000000 = epoch_us(p.ts) // 5000000)
"""

RUNNING_PLAY_TIME_SQL = f"""
SELECT song_id,
       first_value(name) OVER w AS name,
       sum(duration) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total,
       duration, window_start, play_partition, play_offset, song_partition, song_offset
FROM ({_PAIRS})
WINDOW w AS (PARTITION BY song_id ORDER BY window_start, play_ts, play_partition, play_offset,
                                           song_ts, song_partition, song_offset)
"""

SONG_CATALOG_LATEST_SQL = f"""
SELECT id, l.album, l.artist, l.name, l.genre, l.ts AS version_ts, versions
FROM (SELECT id, arg_max({{'album': album, 'artist': artist, 'name': name, 'genre': genre, 'ts': ts}},
                        (ts, kafka_partition, kafka_offset)) AS l, count(*)::BIGINT AS versions
      FROM {_SONGS} GROUP BY id)
"""

QUARANTINE_INVALID_PLAYS_SQL = f"""
SELECT kafka_partition, kafka_offset, ts, song_id, duration,
       CASE WHEN song_id IS NULL THEN 'null_song_id' ELSE 'null_duration' END AS reason
FROM {_PLAYS} WHERE song_id IS NULL OR duration IS NULL
"""

QUARANTINE_INVALID_SONGS_SQL = f"""
SELECT kafka_partition, kafka_offset, id,
       CASE WHEN id IS NULL THEN 'null_id' WHEN album IS NULL THEN 'null_album'
            WHEN artist IS NULL THEN 'null_artist' WHEN name IS NULL THEN 'null_name'
            ELSE 'null_genre' END AS reason
FROM {_SONGS}
WHERE id IS NULL OR album IS NULL OR artist IS NULL OR name IS NULL OR genre IS NULL
"""

LATE_PLAYS_BY_WATERMARK_SQL = f"""
SELECT kafka_partition, kafka_offset, ts, ((epoch_us(m) - epoch_us(ts)) // 1000)::BIGINT AS lateness_ms
FROM (SELECT *, max(ts) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM {_PLAYS})
WHERE ts < m
"""

HEAVY_HITTER_SONGS_SQL = f"""
WITH c AS (SELECT song_id, count(*)::BIGINT AS est_plays FROM {_PLAYS} WHERE song_id IS NOT NULL GROUP BY song_id)
SELECT song_id, est_plays FROM c WHERE est_plays >= 0.01 * (SELECT sum(est_plays) FROM c)
"""

# Exact statements the approximate jobs are checked against, within their stated error.
EXACT_DISTINCT_SONGS_PER_HOUR_SQL = f"""
SELECT make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS window_start,
       count(DISTINCT song_id)::DOUBLE AS distinct_songs
FROM {_PLAYS} GROUP BY 1
"""

EXACT_DURATIONS_SQL = f"""
SELECT song_id, duration FROM {_PLAYS} WHERE song_id IS NOT NULL AND duration IS NOT NULL
"""

GENRE_PLAY_TIME_SQL = f"""
WITH per_song AS (SELECT song_id, sum(duration) AS play_time, count(*) AS plays
                  FROM {_PLAYS} WHERE song_id IS NOT NULL GROUP BY song_id),
g AS (SELECT id, arg_max({{'genre': genre}}, (ts, kafka_partition, kafka_offset)).genre AS genre
      FROM {_SONGS} GROUP BY id)
SELECT lower(trim(regexp_replace(g.genre, '\\s+', ' ', 'g'))) AS genre, count(*)::BIGINT AS songs,
       sum(plays)::BIGINT AS plays, sum(play_time)::BIGINT AS play_time
FROM per_song LEFT JOIN g ON per_song.song_id = g.id
GROUP BY 1
"""

TOP_SONGS_PER_HOUR_SQL = f"""
SELECT window_start, rank::INTEGER AS rank, song_id, plays FROM (
  SELECT make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS window_start, song_id, count(*)::BIGINT AS plays,
         row_number() OVER (PARTITION BY epoch_us(ts) // 3600000000 ORDER BY count(*) DESC, song_id) AS rank
  FROM {_PLAYS} WHERE song_id IS NOT NULL GROUP BY epoch_us(ts) // 3600000000, song_id)
WHERE rank <= 10
"""

PLAYS_WITH_SONG_VERSION_SQL = f"""
WITH p AS {_PLAYS}, s AS (SELECT * FROM {_SONGS} WHERE id IS NOT NULL),
v AS (SELECT p.kafka_partition, p.kafka_offset, arg_max({{'a': album, 'b': artist, 'c': name, 'd': genre, 't': s.ts}},
                                                        (s.ts, s.kafka_partition, s.kafka_offset)) AS v
      FROM p JOIN s ON s.id = p.song_id AND s.ts <= p.ts GROUP BY ALL)
SELECT p.*, v.a AS album, v.b AS artist, v.c AS name, v.d AS genre, v.t AS version_ts FROM p LEFT JOIN v USING (kafka_partition, kafka_offset)
"""
