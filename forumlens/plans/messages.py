"""Jobs over the post message log: decoding, literal splitting, sliding-window
counts, per-window rankings and the closed-window leaderboard.

These read the log as a table; :mod:`forumlens.plans.stream_jobs` runs the
same operators as Structured Streaming queries, whose final state equals
these results.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.plans.common import stop_list, table
from forumlens.streaming import windows

# The moment the checks evaluate the closed-window queries at.
CHECK_AS_OF = datetime(2024, 3, 4, 20, 0, 0, tzinfo=timezone.utc)

DECODE_POST_MESSAGES_SQL = """
WITH m AS (
  SELECT msg_offset, msg_time AS ts,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM post_stream
)
SELECT msg_offset, ts,
       CASE WHEN json_exists(j, '$."topic"') THEN json_extract_string(j, '$."topic"') ELSE json_extract_string(j, '$."Topic"') END AS topic,
       CASE WHEN json_exists(j, '$."author"') THEN json_extract_string(j, '$."author"') ELSE json_extract_string(j, '$."Author"') END AS author,
       json_extract_string(j, '$."content"') AS content
FROM m
"""


def decode_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(msg_offset, ts, topic, author, content) for every message."""
    return windows.decode_posts(table(spark, tables_dir, "post_stream"))


SPLIT_MESSAGE_FIELDS_SQL = """
WITH s AS (SELECT msg_offset, msg_time AS ts, string_split(decode(value), '",') AS p FROM post_stream)
SELECT msg_offset, ts, p[1] AS topic, p[2] AS author, p[3] AS content FROM s
"""


def split_message_fields(spark: SparkSession, tables_dir: str, delimiter: str = windows.CONSOLE_DELIMITER) -> DataFrame:
    """Messages split at a literal delimiter, pieces 1-3 as topic, author, content."""
    return windows.split_fields(table(spark, tables_dir, "post_stream"), delimiter)


STREAM_MESSAGE_WORDS_SQL = f"""
WITH f AS ({SPLIT_MESSAGE_FIELDS_SQL}),
parts AS (SELECT msg_offset, ts, unnest(string_split(content, ': ')) AS part FROM f WHERE content IS NOT NULL),
toks AS (SELECT msg_offset, ts, unnest(string_split(part, ' ')) AS word FROM parts)
SELECT msg_offset, ts, word FROM toks
WHERE word NOT IN ('', '"content"', '"}}') AND word NOT IN (SELECT word FROM stop_words)
"""


def stream_message_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(msg_offset, ts, word): literal tokens of each message's content piece."""
    return windows.stream_words(table(spark, tables_dir, "post_stream"), stop_list(spark, tables_dir))


def _windowed(sql_rows: str, key: str) -> str:
    return f"""
SELECT date_trunc('minute', ts) - to_minutes(k) AS window_start,
       date_trunc('minute', ts) - to_minutes(k) + INTERVAL 2 MINUTE AS window_end,
       {key}, count(*) AS count
FROM ({sql_rows}) r, range(0, 2) AS t(k)
WHERE ts IS NOT NULL
GROUP BY 1, 2, 3
"""


AUTHOR_WINDOW_COUNTS_SQL = _windowed(DECODE_POST_MESSAGES_SQL, "author")


def author_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per author in two-minute windows sliding by one minute."""
    posts = windows.decode_posts(table(spark, tables_dir, "post_stream"))
    return windows.sliding_counts(posts, "author")


WORD_WINDOW_COUNTS_SQL = _windowed(
    r"""
WITH d AS (""" + DECODE_POST_MESSAGES_SQL + r"""),
pieces AS (SELECT ts, unnest(regexp_split_to_array(lower(content), '[\s\x{0B}\x{85}\p{Z}]+')) AS piece FROM d WHERE content IS NOT NULL),
stripped AS (SELECT ts, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS piece FROM pieces)
SELECT ts, regexp_replace(piece, '[[:punct:]]', '', 'g') AS word FROM stripped
WHERE piece NOT IN (SELECT word FROM stop_words) AND regexp_replace(piece, '[[:punct:]]', '', 'g') <> ''
""",
    "word",
)


def _message_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = windows.decode_posts(table(spark, tables_dir, "post_stream"))
    return windows.message_words(posts, stop_list(spark, tables_dir))


def word_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content words (stop words removed) per two-minute sliding window."""
    return windows.sliding_counts(_message_words(spark, tables_dir), "word")


LITERAL_WORD_WINDOW_COUNTS_SQL = _windowed(STREAM_MESSAGE_WORDS_SQL, "word")


def literal_word_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal message tokens per two-minute sliding window, by record time."""
    words = windows.stream_words(table(spark, tables_dir, "post_stream"), stop_list(spark, tables_dir))
    return windows.sliding_counts(words, "word")


def _per_window_top(counts_sql: str, key: str, k: int = 10) -> str:
    return f"""
SELECT window_start, window_end, rank, {key}, count FROM (
  SELECT window_start, window_end, {key}, count,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, {key}) AS INTEGER) AS rank
  FROM ({counts_sql}) c WHERE {key} IS NOT NULL
) r WHERE rank <= {k}
"""


TRENDING_AUTHORS_PER_WINDOW_SQL = _per_window_top(AUTHOR_WINDOW_COUNTS_SQL, "author")


def trending_authors_per_window(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most active authors of every window."""
    return windows.trending(author_window_counts(spark, tables_dir), "author", k)


TRENDING_WORDS_PER_WINDOW_SQL = _per_window_top(WORD_WINDOW_COUNTS_SQL, "word")


def trending_words_per_window(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used words of every window."""
    return windows.trending(word_window_counts(spark, tables_dir), "word", k)


GLOBAL_TOP_AUTHOR_WINDOWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, window_start, author NULLS LAST) AS INTEGER) AS rank, author, count
FROM ({AUTHOR_WINDOW_COUNTS_SQL}) c ORDER BY count DESC, window_start, author NULLS LAST LIMIT 10
"""


def global_top_author_windows(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` biggest author window counts over all windows, window hidden."""
    return windows.global_top(author_window_counts(spark, tables_dir), "author", k)


def _counts_before(spark: SparkSession, tables_dir: str, as_of: datetime) -> DataFrame:
    """Author window counts of the posts before ``as_of``, all that closed windows hold."""
    posts = windows.decode_posts(table(spark, tables_dir, "post_stream").where(F.col("msg_time") < windows.as_of_literal(as_of)))
    return windows.sliding_counts(posts, "author")


CLOSED_WINDOW_COUNTS_SQL = f"""
SELECT *, TIMESTAMPTZ '2024-03-04 20:00:00+00' AS as_of FROM ({AUTHOR_WINDOW_COUNTS_SQL}) c
WHERE window_end < TIMESTAMPTZ '2024-03-04 20:00:00+00'
"""


def closed_window_counts(spark: SparkSession, tables_dir: str, as_of: datetime = CHECK_AS_OF) -> DataFrame:
    """Author window counts of windows that ended before ``as_of``."""
    return windows.closed_windows(_counts_before(spark, tables_dir, as_of), as_of)


LATEST_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, count DESC, author) AS INTEGER) AS rank,
       window_start, window_end, author, count
FROM ({CLOSED_WINDOW_COUNTS_SQL}) c WHERE author IS NOT NULL
ORDER BY window_start DESC, count DESC, author LIMIT 10
"""


def latest_leaderboard(spark: SparkSession, tables_dir: str, as_of: datetime = CHECK_AS_OF, k: int = 10) -> DataFrame:
    """Leaderboard of the closed windows at ``as_of``: newest window first."""
    return windows.latest_leaderboard(_counts_before(spark, tables_dir, as_of), as_of, k)


def approx_window_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(window_start, window_end, authors_est): distinct authors per window (HLL++)."""
    posts = windows.decode_posts(table(spark, tables_dir, "post_stream"))
    return windows.sliding_distinct_estimate(posts, "author")
