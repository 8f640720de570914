"""Streaming forms of the jobs: the same operators on ``readStream`` inputs.

Functions that return a DataFrame turn streams into streaming results, for a sink that the caller chooses.
Those named ``append_...`` run a stream to its end, or with ``every`` keep it running, and append results
below ``root`` that continue from one micro-batch to the next. Copies of a message are dropped
however late they arrive, after a restart too.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import NON_WORD, WHITESPACE
from streamtally.functions.time import tumbling, window_end
from streamtally.operators.messages import LINE_KEY, PLAY_KEY, SEQ_KEY, SONG_KEY, distinct_messages
from streamtally.operators.prefix import ROW_BLOCK, running_aggregate
from streamtally.operators.totals import IS_NEW, sum_changelog
from streamtally.operators.windows import tumbling_aggregate
from streamtally.operators.words import tokens, windowed_word_count, word_count
from streamtally.plans.music import MATCH_ORDER, PLAY_WINDOW_MS, match_plays, running_play_time_of_matches
from streamtally.plans.people import JOIN_WINDOW_MS, person_pairs
from streamtally.sinks.tables import KeyedTable
from streamtally.streaming.arrivals import ARRIVED, land_arrivals, landed_tables, pair_arrivals
from streamtally.streaming.running import append_running, results
from streamtally.streaming.sinks import each_batch

ORDERED_WORD = "line_id BIGINT, position INT, word STRING, count BIGINT"
PLAY_CHANGE = "is_add BOOLEAN, song_id BIGINT, playTime BIGINT, kafka_partition INT, kafka_offset BIGINT"
NAMED_PLAY_TOTAL = ("song_id BIGINT, name STRING, total BIGINT, duration BIGINT, window_start TIMESTAMP, play_partition INT, "
                    "play_offset BIGINT, song_partition INT, song_offset BIGINT")
# Ends the names of the batches that release what is left when an input ends.
_END = "-end"
_HOUR_MS = 3_600_000


def distinct_stream(df: DataFrame, key, ts: str = "ts", allowed_lateness: str | None = None) -> DataFrame:
    """Drop copies of a message on a stream.

    Without ``allowed_lateness`` every key ever seen stays in state, so a copy arriving at any
    time is dropped. With it (for example ``"1 day"``), the event-time watermark trails the
    latest ``ts`` by that much, keys are forgotten once the watermark passes them, and rows
    behind the watermark are dropped: state stays bounded on an endless stream.
    """
    if allowed_lateness is None:
        return distinct_messages(df, key)
    return df.withWatermark(ts, allowed_lateness).dropDuplicatesWithinWatermark(list(key))


def word_count_stream(lines: DataFrame, text: str = "value", pattern: str = NON_WORD, dedupe: bool = True) -> DataFrame:
    """Word totals over a stream of lines (``line_id`` deduplicated when ``dedupe``)."""
    src = distinct_messages(lines, LINE_KEY) if dedupe else lines
    return word_count(src, text, pattern)


def windowed_word_count_stream(lines: DataFrame, size_ms: int = 30_000, pattern: str = WHITESPACE,
                               watermark: str | None = None, allowed_lateness: str | None = None) -> DataFrame:
    """Per-window word counts over a stream of lines.

    Without ``watermark`` windows are published as they change (update mode) and late lines
    still update their window; ``allowed_lateness`` bounds the state by forgetting windows (and
    dropping lines) that far behind the latest line time. With a ``watermark`` delay, windows are
    emitted once closed (append mode) and lines behind the watermark are dropped.
    """
    src = lines
    if watermark is None and allowed_lateness is not None:
        deduped = distinct_stream(src, LINE_KEY, "ts", allowed_lateness)
        return windowed_word_count(deduped, "value", "ts", size_ms, pattern, windows=tumbling)
    if watermark is not None:
        src = src.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(list(LINE_KEY))
        return windowed_word_count(src, "value", "ts", size_ms, pattern, windows=tumbling)
    return windowed_word_count(distinct_messages(src, LINE_KEY), "value", "ts", size_ms, pattern)


def append_running_word_count(lines: DataFrame, root: str, pattern: str = NON_WORD, every: str | None = None) -> DataFrame:
    """One row per token occurrence with the word's count so far: micro-batches in order, lines in order within one."""
    occurrences = tokens(distinct_messages(lines, LINE_KEY), "value", keep=["line_id"], pattern=pattern)
    occurrences = occurrences.select("line_id", F.col("position").cast("int").alias("position"), "word", F.lit(1).cast("long").alias("count"))

    def emit(rows: DataFrame, order: list[str]) -> DataFrame:
        ran = running_aggregate(rows, ["word"], order, F.col(ROW_BLOCK), "count", through="_so_far")
        return ran.select("line_id", "position", "word", F.col("_so_far").alias("count"), IS_NEW)

    each_batch(occurrences, lambda batch, name: append_running(
        batch, name, root, ORDERED_WORD, "word", "count", ["line_id", "position"], emit), f"{root}/checkpoint", every=every)
    return results(lines.sparkSession, root, ORDERED_WORD).read()


def play_totals_stream(plays: DataFrame) -> DataFrame:
    """Per-song totals over a play stream, published as they change (update mode).

    The stream is exposed as a named table and the aggregate is written in SQL, the way a
    dynamic table over a stream is queried; Spark plans it as the same stateful aggregation.
    """
    keyed = distinct_messages(plays, PLAY_KEY).where(F.col("song_id").isNotNull())
    return query_as_table(keyed, "plays", "SELECT song_id, sum(duration) AS playTime FROM {plays} GROUP BY song_id")


def query_as_table(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Run ``sql`` with ``{name}`` standing for ``df`` (batch or stream) registered as a view.

    The view gets a unique name so concurrent queries in one session do not collide.
    """
    view = f"{name}_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql.format(**{name: view}))


def song_window_play_time_stream(plays: DataFrame, size_ms: int = 5_000,
                                 allowed_lateness: str | None = None) -> DataFrame:
    """Per-song, per-window play time and count over a play stream; late plays update their window.

    ``allowed_lateness`` bounds the state as in ``distinct_stream``.
    """
    keyed = distinct_stream(plays, PLAY_KEY, "ts", allowed_lateness).where(F.col("song_id").isNotNull())
    return tumbling_aggregate(keyed, ["song_id"], "ts", size_ms,
                              [F.sum("duration").alias("play_time"), F.count(F.lit(1)).alias("plays")])


def append_play_changes(plays: DataFrame, root: str, dedupe: bool = True, every: str | None = None) -> DataFrame:
    """Retract/add changelog of per-song totals as plays arrive.

    ``dedupe=False`` skips message deduplication for inputs that are already distinct.
    """
    keyed = (distinct_messages(plays, PLAY_KEY) if dedupe else plays).where(F.col("song_id").isNotNull())

    def emit(rows: DataFrame, order: list[str]) -> DataFrame:
        return sum_changelog(rows, "song_id", "duration", order, F.col(ROW_BLOCK), out="playTime", keep=["kafka_partition", "kafka_offset", IS_NEW])

    each_batch(keyed.select("song_id", "duration", "ts", "kafka_partition", "kafka_offset"), lambda batch, name: append_running(
        batch, name, root, PLAY_CHANGE, "song_id", "duration", ["ts", "kafka_partition", "kafka_offset"], emit), f"{root}/checkpoint", every=every)
    return results(plays.sparkSession, root, PLAY_CHANGE).read()


class _DueWindows:
    """Totals landed plays and songs window by window, once a window is past the lateness bound.

    What has been totalled is kept as one row: the time ``until`` which windows are done, and the batch ``since``
    which rows are new, as an input that ends releases all before it. Of pairs that are totalled, at least one row is new.
    """

    def __init__(self, plays: DataFrame, songs: DataFrame, root: str):
        self.spark, self.root = plays.sparkSession, root
        self.landed, self.ends = landed_tables(plays, songs, PLAY_WINDOW_MS, root), F.unix_micros(window_end("ts", PLAY_WINDOW_MS))
        self.progress = KeyedTable(self.spark, f"{root}/released", "id BIGINT, until BIGINT, since STRING, _batch STRING", ["id"], ["_batch"])

    def add(self, name: str, hours: set[int], until: int | None) -> None:
        """Total the windows that end by ``until``, in microseconds, after a batch with rows in ``hours``.

        Pairs that are past the bound already, because they came later than allowed for, are totalled now,
        behind what was released before.
        """
        last = self.progress.read(name).first()
        done, since = (last["until"], last["since"]) if last else (None, "")
        if until is not None:
            until = max(until, done or until)
            new, due = F.col(ARRIVED) > since, None
            if done is not None:
                new = F.when(self.ends > done, new).otherwise(F.col(ARRIVED) == name)
                due = hours.union(range((done - PLAY_WINDOW_MS * 1000) // (_HOUR_MS * 1000), until // (_HOUR_MS * 1000) + 1))
            self._total(name, self.ends <= until, new, due)
        self._note(name, done if until is None else until, since)

    def finish(self) -> None:
        """Total all windows that still wait, as the input has ended."""
        last = self.progress.read().first()
        if last and not last["_batch"].endswith(_END):
            name = last["_batch"] + _END
            self._total(name, F.lit(True) if last["until"] is None else self.ends > last["until"], F.col(ARRIVED) > last["since"])
            self._note(name, None, name)

    def _total(self, name: str, ready: Column, new: Column, hours: set[int] | None = None) -> None:
        # Batches up to this one, which "~" follows.
        plays, songs = (table.read(hours, name + "~").where(ready).withColumn("_new", new) for table in self.landed.values())
        # A new play pairs with all song rows of its window, and an old one with the new rows.
        songs = songs.withColumn("_new", F.explode(F.when(F.col("_new"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
        matched, numbered = match_plays(plays, songs, ["_new"])
        append_running(matched, name, self.root, NAMED_PLAY_TOTAL, "song_id", "played", MATCH_ORDER, lambda rows, order: running_play_time_of_matches(
            rows, numbered, order, keep=[IS_NEW], alike=["_new"]), first="first_name")

    def _note(self, name: str, until: int | None, since: str) -> None:
        self.progress.merge(self.spark.createDataFrame([(0, until, since, name)], self.progress.table.schema), name)


def append_running_play_time(plays: DataFrame, songs: DataFrame, root: str, lateness_ms: int | None = None,
                             more_to_come: bool = False, every: str | None = None) -> DataFrame:
    """Plays joined to songs in tumbling windows, then a running total per song in window order.

    Totals of a window appear once rows ``lateness_ms`` later than its end have arrived, and those of all
    windows when the input ends. Set ``more_to_come`` if a later run brings more of the input. Then the result
    is that of the batch job however the input is split; only rows later than ``lateness_ms`` come
    behind their window's turn. Without ``lateness_ms`` everything waits for the end of the input.
    """
    plays = plays.where(F.col("song_id").isNotNull())
    windows = _DueWindows(plays, songs, root)
    land_arrivals(plays, songs, (PLAY_KEY, SONG_KEY), PLAY_WINDOW_MS, root, lambda name, landed, hours, latest: windows.add(
        name, {*hours["left"], *hours["right"]}, None if lateness_ms is None else latest - lateness_ms * 1000), every)
    if not every and not more_to_come:
        windows.finish()
    return results(plays.sparkSession, root, NAMED_PLAY_TOTAL).read()


def append_person_pairs(grades: DataFrame, salaries: DataFrame, root: str, size_ms: int = JOIN_WINDOW_MS, every: str | None = None) -> DataFrame:
    """Grade/salary window join over two streams: each pair appended once, as soon as both rows are there."""
    pair, spark = partial(person_pairs, size_ms=size_ms), grades.sparkSession
    found = results(spark, root, pair(*(spark.createDataFrame([], side.schema) for side in (grades, salaries))).schema)
    pair_arrivals(grades, salaries, (SEQ_KEY, SEQ_KEY), size_ms, pair, root, found.add, every)
    return found.read()


def person_pairs_in_time_order(grades: DataFrame, salaries: DataFrame, size_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Grade/salary window join over two streams without copies whose ``ts`` never decreases, such as a clock stamp.

    Spark keeps the rows of open windows in its state and drops them once both streams are past the
    window, so a micro-batch costs the same however much came before. Rows behind the watermark would be lost;
    ``append_person_pairs`` takes rows in any order.
    """
    return person_pairs(*(side.withWatermark("ts", "0 seconds") for side in (grades, salaries)), size_ms)
