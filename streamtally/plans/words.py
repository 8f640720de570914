"""Word-count jobs over the line stream table and the document table.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the tables, and returns a
DataFrame. ``text_lines`` may deliver a line twice (same ``line_id``); such copies count once.
``documents`` rows are counted as given, one record per document with its newlines.

The ``*_SQL`` constants state each result in DuckDB SQL over the same tables; tests compare the
Spark jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.text import NON_WORD, WHITESPACE
from streamtally.operators.messages import LINE_KEY, distinct_messages
from streamtally.operators.sketches import distinct_estimate, heavy_hitters
from streamtally.operators.windows import tumbling_aggregate
from streamtally.operators.words import running_word_count, tokens, windowed_word_count, word_count
from streamtally.session import work_path
from streamtally.sinks.tables import save_and_load
from streamtally.sources.tables import read_table


def _lines(spark: SparkSession, base: str, *more: str) -> DataFrame:
    """Distinct lines with their text and the columns in ``more``."""
    return distinct_messages(read_table(spark, base, "text_lines"), LINE_KEY, ["value", *more])


def word_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Count each distinct word over all text lines (non-word delimiters) and store the counts."""
    counts = word_count(_lines(spark, base), "value", NON_WORD)
    return save_and_load(spark, counts, work_path(spark, "word_count"))


def word_count_whitespace_job(spark: SparkSession, base: str) -> DataFrame:
    """Count each distinct whitespace-separated token over all text lines; punctuation stays."""
    return word_count(_lines(spark, base), "value", WHITESPACE)


def tokenize_words_job(spark: SparkSession, base: str) -> DataFrame:
    """One row per word token of each line, with its 0-based position (non-word delimiters)."""
    out = tokens(_lines(spark, base), "value", keep=["line_id"], pattern=NON_WORD)
    return out.select("line_id", F.col("position").cast("int").alias("position"), "word")


def tokenize_whitespace_job(spark: SparkSession, base: str) -> DataFrame:
    """One row per whitespace-separated token of each line, with its 0-based position."""
    out = tokens(_lines(spark, base), "value", keep=["line_id"], pattern=WHITESPACE)
    return out.select("line_id", F.col("position").cast("int").alias("position"), "word")


def running_word_count_job(spark: SparkSession, base: str) -> DataFrame:
    """For every token occurrence in line order, how often its word has occurred so far."""
    out = running_word_count(_lines(spark, base), "value", "line_id", NON_WORD)
    return out.select("line_id", "position", "word", "count")


def windowed_word_count_job(spark: SparkSession, base: str, size_ms: int = 30_000) -> DataFrame:
    """Whitespace word counts per 30-second tumbling window of line time, late lines included."""
    return windowed_word_count(_lines(spark, base, "ts"), "value", "ts", size_ms, WHITESPACE)


def document_word_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Word count over whole documents, each document one record (non-word delimiters)."""
    return word_count(read_table(spark, base, "documents"), "text", NON_WORD)


def document_word_count_whitespace_job(spark: SparkSession, base: str) -> DataFrame:
    """Whitespace word count over whole documents, punctuation kept."""
    return word_count(read_table(spark, base, "documents"), "text", WHITESPACE)


def document_running_word_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Running count per word over documents in ``doc_id`` order, one row per occurrence."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    out = running_word_count(docs, "text", "doc_id", NON_WORD, block_size=1 << 10)
    return out.select("doc_id", "position", "word", "count")


def approx_distinct_words_per_window_job(spark: SparkSession, base: str, size_ms: int = 30_000) -> DataFrame:
    """Estimated number of distinct words per 30-second window of line time (non-word delimiters)."""
    occ = tokens(_lines(spark, base, "ts").where(F.col("ts").isNotNull()), "value", keep=["ts"], pattern=NON_WORD,
                 position=None)
    # The sketch skips empty strings, and the empty token is a word: sketch a prefixed copy.
    out = tumbling_aggregate(occ, [], "ts", size_ms,
                             [distinct_estimate(F.concat(F.lit("w"), F.col("word"))).alias("distinct_words")])
    return out.select("window_start", "window_end", "distinct_words")


def heavy_hitter_words_job(spark: SparkSession, base: str, fraction: float = 0.001) -> DataFrame:
    """Words making up at least ``fraction`` of all tokens of the text lines, with their counts."""
    occ = tokens(_lines(spark, base), "value", pattern=NON_WORD, position=None)
    return heavy_hitters(occ, "word", fraction, out="est_count")


def trending_words_job(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The words of each hour whose use rose most clearly against the hour before.

    The score weighs a rise by how unlikely it is for a word of that frequency. Hours behind one without
    any word have nothing to be compared with and are left out.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600).alias("hour_start")
    found = tokens(_lines(spark, base, "ts").where("ts is not null").select("value", hour), "value", keep=["hour_start"], position=None)
    counts = found.where("word <> ''").groupBy("hour_start", "word").count()
    # Each count stands for its own hour, and as the earlier one for the next: one pass over the text.
    both = counts.select("word", F.inline(F.array(
        F.struct("hour_start", "count", F.lit(0).cast("long").alias("previous")),
        F.struct((F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"), F.lit(0).cast("long").alias("count"), F.col("count").alias("previous")))))
    compared = both.groupBy("hour_start", "word").agg(F.sum("count").alias("count"), F.sum("previous").alias("previous"))
    after_words = counts.select((F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start")).distinct()
    rise = (F.col("count") - F.col("previous")).cast("double")
    scored = compared.where("count > previous").join(after_words, "hour_start", "left_semi").withColumn("score", rise * rise / (F.col("count") + F.col("previous")))
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("hour_start", "rank", "word", "count", "previous", "score")


# --- DuckDB statements of the same results -------------------------------------------------

def _lower(text: str) -> str:
    # Full Unicode lower-casing maps capital dotted I (U+0130) to "i" plus a combining dot above
    # (U+0307); DuckDB's lower() uses the one-character mapping, so that case is spelled out.
    return f"lower(replace({text}, '\u0130', 'i\u0307'))"


def _tokens_sql(table: str, ident: str, text: str, pattern: str, distinct: bool, extra: str = "") -> str:
    """Tokens of ``text`` per row of ``table`` as the list ``toks``, with ``ident`` and ``extra``."""
    source = f"(SELECT DISTINCT ON ({ident}) * FROM {table})" if distinct else table
    extra_sel = f"{extra}, " if extra else ""
    extra_out = ", ".join(e.split(" AS ")[-1] for e in extra.split(",")) + ", " if extra else ""
    return f"""
    SELECT {ident}, {extra_out}CASE WHEN t = '' THEN ['']
                      WHEN r = '' THEN []::VARCHAR[]
                      ELSE regexp_split_to_array(r, '{pattern}') END AS toks
    FROM (SELECT {ident}, {extra_sel}{_lower(text)} AS t,
                 regexp_replace({_lower(text)}, '{pattern}$', '') AS r
          FROM {source} WHERE {text} IS NOT NULL)"""


_SQL_NON_WORD = "[^A-Za-z0-9_]+"
_SQL_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]+"

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(toks) AS word FROM ({_tokens_sql('text_lines', 'line_id', 'value', _SQL_NON_WORD, True)}))
GROUP BY word
"""

WORD_COUNT_WHITESPACE_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(toks) AS word FROM ({_tokens_sql('text_lines', 'line_id', 'value', _SQL_WHITESPACE, True)}))
GROUP BY word
"""

TOKENIZE_WORDS_SQL = f"""
SELECT line_id, (unnest(range(len(toks))))::INTEGER AS position, unnest(toks) AS word
FROM ({_tokens_sql('text_lines', 'line_id', 'value', _SQL_NON_WORD, True)})
"""

TOKENIZE_WHITESPACE_SQL = f"""
SELECT line_id, (unnest(range(len(toks))))::INTEGER AS position, unnest(toks) AS word
FROM ({_tokens_sql('text_lines', 'line_id', 'value', _SQL_WHITESPACE, True)})
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, position, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, position)::BIGINT AS count
FROM ({TOKENIZE_WORDS_SQL})
"""

WINDOWED_WORD_COUNT_SQL = f"""
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 30000000) AS window_end, word, count(*)::BIGINT AS count
FROM (SELECT w, unnest(toks) AS word
      FROM ({_tokens_sql('(SELECT * FROM text_lines WHERE ts IS NOT NULL)', 'line_id', 'value', _SQL_WHITESPACE, True,
                         '(epoch_us(ts) // 30000000) * 30000000 AS w')}))
GROUP BY w, word
"""

DOCUMENT_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(toks) AS word FROM ({_tokens_sql('documents', 'doc_id', 'text', _SQL_NON_WORD, False)}))
GROUP BY word
"""

DOCUMENT_WORD_COUNT_WHITESPACE_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(toks) AS word FROM ({_tokens_sql('documents', 'doc_id', 'text', _SQL_WHITESPACE, False)}))
GROUP BY word
"""

DOCUMENT_RUNNING_WORD_COUNT_SQL = f"""
SELECT doc_id, position, word,
       row_number() OVER (PARTITION BY word ORDER BY doc_id, position)::BIGINT AS count
FROM (SELECT doc_id, (unnest(range(len(toks))))::INTEGER AS position, unnest(toks) AS word
      FROM ({_tokens_sql('documents', 'doc_id', 'text', _SQL_NON_WORD, False)}))
"""

HEAVY_HITTER_WORDS_SQL = f"""
WITH c AS (SELECT word, count(*)::BIGINT AS est_count
           FROM (SELECT unnest(toks) AS word FROM ({_tokens_sql('text_lines', 'line_id', 'value', _SQL_NON_WORD, True)}))
           GROUP BY word)
SELECT word, est_count FROM c WHERE est_count >= 0.001 * (SELECT sum(est_count) FROM c)
"""

# Exact distinct words per window, the statement the estimate is checked against.
EXACT_DISTINCT_WORDS_PER_WINDOW_SQL = f"""
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 30000000) AS window_end,
       count(DISTINCT word)::DOUBLE AS distinct_words
FROM (SELECT w, unnest(toks) AS word
      FROM ({_tokens_sql('(SELECT * FROM text_lines WHERE ts IS NOT NULL)', 'line_id', 'value', _SQL_NON_WORD, True,
                         '(epoch_us(ts) // 30000000) * 30000000 AS w')}))
GROUP BY w
"""

TRENDING_WORDS_SQL = f"""
WITH w AS (SELECT h, unnest(toks) AS word
           FROM ({_tokens_sql('(SELECT * FROM text_lines WHERE ts IS NOT NULL)', 'line_id', 'value', _SQL_NON_WORD, True,
                              'epoch_us(ts) // 3600000000 AS h')})),
c AS (SELECT h, word, count(*)::BIGINT AS n FROM w WHERE word <> '' GROUP BY h, word),
s AS (SELECT c.h, c.word, c.n, coalesce(p.n, 0)::BIGINT AS previous,
             (c.n - coalesce(p.n, 0)) * (c.n - coalesce(p.n, 0)) / (c.n + coalesce(p.n, 0))::DOUBLE AS score
      FROM c LEFT JOIN c p ON p.h = c.h - 1 AND p.word = c.word
      WHERE c.n > coalesce(p.n, 0) AND c.h - 1 IN (SELECT h FROM c))
SELECT make_timestamp(h * 3600000000) AS hour_start, rank::INTEGER AS rank, word, n AS count, previous, score
FROM (SELECT *, row_number() OVER (PARTITION BY h ORDER BY score DESC, word) AS rank FROM s) WHERE rank <= 10
"""
