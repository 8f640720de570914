"""Physical plans: SQL-expressible jobs stay in the JVM, prune columns and push filters into the scan."""

from __future__ import annotations
from streamtally.plans import music, topics, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_jobs_have_no_python_steps(spark, sf001):
    for job in (words.word_count_job, words.running_word_count_job, music.running_play_time_job,
                music.play_time_changelog_job, music.late_plays_by_watermark_job):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_repeated_work_is_planned_once(spark, sf001):
    """The total of the counts comes from the exchange that the counts use, the span of the hours from the hours."""
    for job in (music.heavy_hitter_songs_job, music.song_play_forecast_job, words.heavy_hitter_words_job):
        df = job(spark, sf001)
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert final.count("play_events") + final.count("text_lines") <= 1, job.__name__


def test_frames_go_to_python_without_the_rest_of_the_row(spark, sf001):
    plan = _plan(topics.frame_validation_report_job(spark, sf001).where("topic = 'song-feed'"))
    assert "EqualTo(topic,song-feed)" in plan and "ArrowEvalPython" in plan and "decoded(value" in plan


def test_window_join_shuffles_by_key_and_window(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = music.play_song_window_join_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert joins and all("song_id" in line and "_lw" in line and "id#" in line and "_rw" in line for line in joins)


def test_copies_are_compared_after_rows_are_dealt(spark, sf001):
    """A task that scans a large file keeps none of its rows, which have hardly any copies among them."""
    plan = music.plays(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    executed = music.plays(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and executed.count("Exchange") == 1
    assert "HashAggregate" not in executed[executed.index("Exchange"):]
