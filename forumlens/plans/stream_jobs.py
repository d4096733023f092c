"""Streaming jobs run over the post message log table.

Each function starts its Structured Streaming query on the log (read as a
file stream), lets it consume everything available (``availableNow``), waits
for it and returns what the job wrote.  The same jobs run continuously with
a processing-time trigger by calling :mod:`forumlens.streaming.jobs`
directly with a Kafka or folder source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.plans.common import stop_list
from forumlens.plans.messages import AUTHOR_WINDOW_COUNTS_SQL, DECODE_POST_MESSAGES_SQL
from forumlens.session import work_dir
from forumlens.sources.tables import read_stream_table
from forumlens.streaming import jobs, windows


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stream_table(spark, tables_dir, "post_stream")


ARCHIVE_POST_STREAM_SQL = f"""
SELECT msg_offset, ts, topic, author, content, CAST(ts AS DATE) AS ingest_date FROM ({DECODE_POST_MESSAGES_SQL}) d
"""


def archive_post_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Decode the log into a post table partitioned by ingest date; the
    checkpoint makes a restarted job continue without loss or duplicates."""
    out = out or work_dir(spark, "archive")
    q = jobs.archive(_messages(spark, tables_dir), out + "/posts", out + "/checkpoint", available_now=True)
    q.awaitTermination()
    return spark.read.parquet(out + "/posts").select("msg_offset", "ts", "topic", "author", "content", "ingest_date")


def _run_leaderboard(spark: SparkSession, tables_dir: str, out: str) -> str:
    sink = out + "/leaderboard"
    jobs.run_one_trigger(jobs.leaderboard(_messages(spark, tables_dir), sink, out + "/checkpoint", trigger="1 minute"))
    return sink


# Once every window has closed, the last emission ranks all windows.
LIVE_AUTHOR_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, count DESC, author) AS INTEGER) AS rank,
       window_start, window_end, author, count
FROM ({AUTHOR_WINDOW_COUNTS_SQL}) c WHERE author IS NOT NULL
ORDER BY window_start DESC, count DESC, author LIMIT 10
"""


def live_author_leaderboard(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Run the leaderboard job on its one-minute trigger until it has published
    what the log holds, and return its last emission: rank, window_start,
    window_end, author, count."""
    out = out or work_dir(spark, "leaderboard")
    sink = _run_leaderboard(spark, tables_dir, out)
    schema = "author string, count bigint, start timestamp, end timestamp, current_timestamp timestamp"
    rows = spark.read.text(sink).select(F.from_json("value", schema).alias("m")).select("m.*")
    newest = rows.select(F.max("current_timestamp")).scalar()
    latest = rows.where(F.col("current_timestamp") == newest).select(
        F.col("start").alias("window_start"), F.col("end").alias("window_end"), "author", "count"
    ).distinct()
    order = Window.orderBy(F.col("window_start").desc(), F.col("count").desc(), F.col("author").asc())
    # At most k rows: the ranking window runs over one emission.
    return latest.select(F.row_number().over(order).cast("int").alias("rank"), "window_start", "window_end", "author", "count")


DASHBOARD_LEADERBOARD_SQL = f"""
SELECT coalesce(list(author ORDER BY rank), []) AS authors, coalesce(list(count ORDER BY rank), []) AS counts
FROM ({LIVE_AUTHOR_LEADERBOARD_SQL}) b
"""


def dashboard_leaderboard(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The chart's two aligned arrays (authors, counts) from the newest
    published leaderboard emission."""
    out = out or work_dir(spark, "dashboard")
    sink = _run_leaderboard(spark, tables_dir, out)
    return jobs.read_leaderboard(spark, sink)


def _console(spark: SparkSession, keys: DataFrame, key: str, name: str) -> DataFrame:
    out = work_dir(spark, name)
    q = jobs.console_top(keys, key, out + "/printed", out + "/checkpoint", available_now=True, name=name)
    q.awaitTermination()
    printed = spark.read.parquet(out + "/printed")
    last = printed.select(F.max("batch_id")).scalar()
    return printed.where(F.col("batch_id") == last).select("rank", "window_start", "window_end", key, "count")


def console_top_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Console job: split raw messages, window them by arrival time and print
    the ten largest author counts each micro-batch; returns the last table."""
    fields = windows.split_fields(_messages(spark, tables_dir)).select("author")
    return _console(spark, jobs.arrival_time(fields), "author", "console_top_authors")


def console_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Console job: literal word tokens windowed by arrival time, the ten
    largest counts printed each micro-batch; returns the last table."""
    words = windows.stream_words(_messages(spark, tables_dir), stop_list(spark, tables_dir)).select("word")
    return _console(spark, jobs.arrival_time(words), "word", "console_top_words")


def bounded_author_windows(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Author window counts under a one-minute watermark, each window written
    once when final; windows still open at the end are not emitted."""
    out = out or work_dir(spark, "bounded")
    q = jobs.bounded_windows(_messages(spark, tables_dir), out + "/windows", out + "/checkpoint", available_now=True)
    q.awaitTermination()
    return spark.read.parquet(out + "/windows")


AUTHOR_SESSIONS_SQL = f"""
WITH p AS (
  SELECT DISTINCT d.author, d.ts, s.value FROM ({DECODE_POST_MESSAGES_SQL}) d JOIN post_stream s USING (msg_offset)
  WHERE d.author NOT IN ('', 'Null')
), g AS (
  SELECT author, ts, coalesce(ts - lag(ts) OVER (PARTITION BY author ORDER BY ts) > INTERVAL 30 MINUTE, true) AS new FROM p
), n AS (SELECT author, ts, sum(new::INT) OVER (PARTITION BY author ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM g)
SELECT author, min(ts) AS session_start, max(ts) AS session_end, count(*) AS posts FROM n GROUP BY author, visit
"""


def author_sessions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """(author, session_start, session_end, posts): each author's visits, with
    no pause over 30 minutes inside.

    The stream appends the posts to a log of its own, so a restarted job loses
    and repeats none; visits are formed from that log, where late posts count
    at their time and can join two visits.
    """
    out = out or work_dir(spark, "sessions")
    q = jobs.log_author_posts(_messages(spark, tables_dir), out + "/posts", out + "/checkpoint", available_now=True)
    q.awaitTermination()
    return windows.sessions(spark.read.parquet(out + "/posts").distinct(), "author")
