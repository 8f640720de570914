"""Message-level cleanup shared by the jobs.

Topic captures can deliver one message more than once (a consumer re-reading after a restart).
A message is named by its position in the log, so copies are removed by that key. The shuffle is
on a key that is unique per message, which spreads evenly whatever the payload skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from streamtally.operators.prefix import even_tasks

# Log positions naming one message in each source.
PLAY_KEY = ("kafka_partition", "kafka_offset")
SONG_KEY = ("kafka_partition", "kafka_offset")
TOPIC_KEY = ("topic", "partition", "offset")
LINE_KEY = ("line_id",)
SEQ_KEY = ("seq",)


def distinct_messages(df: DataFrame, key: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per message, a message being the rows equal in ``key`` (its copies).

    Copies are equal in every column, so batch frames are aggregated by all that is read, which needs
    no sort; name the ``columns`` to read fewer. Rows are dealt by their key first: most have no copy, so a task that
    reads much of a file would gain nothing from keeping all its rows to compare them. They are counted before, which Parquet
    files answer quickly, so that a task keeps a bounded number of rows in memory. On a stream the seen keys are kept in the checkpointed
    state store, so a copy arriving in a later micro-batch or run is dropped too.
    """
    if df.isStreaming:
        return df.dropDuplicates(list(key))
    tasks = even_tasks(df.sparkSession, df.count())
    return (df.select(*dict.fromkeys([*key, *columns])) if columns else df).repartition(tasks, *key).distinct()
