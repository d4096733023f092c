"""Message decoding and sliding-window counting that run unchanged on batch
and streaming DataFrames.

Windows are Spark's epoch-aligned ``window(ts, size, slide)`` buckets: with a
two-minute size and one-minute slide every instant lies in two windows
``[start, end)``.  The group key is (window, key), so the shuffle spreads over
windows as well as keys and a hot author only weighs on its own windows.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.messages import json_field, parse_object, split_pieces
from forumlens.functions.text import content_words, literal_stream_words
from forumlens.operators.ranking import top_k, top_k_per_group

WINDOW_SIZE = "2 minutes"
WINDOW_SLIDE = "1 minute"
# The delimiter the console jobs split raw messages on: double quote, comma.
CONSOLE_DELIMITER = '",'


def decode_posts(messages: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """(msg_offset, ts, topic, author, content) from JSON message bytes, and
    the columns that ``keep`` names.

    Lower-case keys win; ``Topic`` and ``Author`` are read only when the
    lower-case key is absent.  Unreadable values give null fields.
    """
    keep = list(keep)
    parsed = messages.select("msg_offset", F.col("msg_time").alias("ts"), parse_object(F.col("value")).alias("_m"), *keep)
    return parsed.select(
        "msg_offset", "ts",
        json_field(F.col("_m"), "topic", "Topic").alias("topic"),
        json_field(F.col("_m"), "author", "Author").alias("author"),
        json_field(F.col("_m"), "content").alias("content"), *keep,
    )


def split_fields(messages: DataFrame, delimiter: str = CONSOLE_DELIMITER) -> DataFrame:
    """(msg_offset, ts, topic, author, content): pieces 1-3 of the raw text
    split at a literal delimiter, kept exactly; missing pieces are null."""
    pieces = messages.select("msg_offset", F.col("msg_time").alias("ts"), split_pieces(F.col("value"), delimiter).alias("_p"))
    return pieces.select(
        "msg_offset", "ts",
        F.get("_p", 0).alias("topic"), F.get("_p", 1).alias("author"), F.get("_p", 2).alias("content"),
    )


def stream_words(messages: DataFrame, stop_words: Iterable[str], delimiter: str = CONSOLE_DELIMITER) -> DataFrame:
    """(msg_offset, ts, word): the console word job's literal tokens."""
    fields = split_fields(messages, delimiter)
    return literal_stream_words(fields, "content", stop_words, keep=["msg_offset", "ts"])


def message_words(posts: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """(ts, word): cleaned content words of decoded posts."""
    return content_words(posts.where(F.col("content").isNotNull()), "content", stop_words, keep=["ts"])


def sliding_counts(df: DataFrame, key: str, time_col: str = "ts", size: str = WINDOW_SIZE,
                   slide: str = WINDOW_SLIDE) -> DataFrame:
    """(window_start, window_end, key, count) per window and key value."""
    counts = df.groupBy(F.window(time_col, size, slide).alias("window"), key).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), key, "count"
    )


def sliding_distinct_estimate(df: DataFrame, key: str, time_col: str = "ts", rsd: float = 0.01,
                              size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """(window_start, window_end, <key>s_est): HyperLogLog++ distinct count per window."""
    est = df.groupBy(F.window(time_col, size, slide).alias("window")).agg(
        F.approx_count_distinct(key, rsd).cast("double").alias(f"{key}s_est")
    )
    return est.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), f"{key}s_est")


def sessions(df: DataFrame, key: str, time_col: str = "ts", pause_minutes: int = 30) -> DataFrame:
    """(key, session_start, session_end, posts): longest runs of a key's rows
    with no pause over ``pause_minutes``.

    Rows of one key in the same span of that length are always in one session,
    so they are summed first: a busy key brings a row for each span, not for
    each post, to the task that orders them.
    """
    pause = pause_minutes * 60_000_000
    at = F.unix_micros(time_col)
    spans = df.groupBy(key, F.floor(at / F.lit(pause)).alias("_span")).agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(key).orderBy("_span")
    new = F.coalesce(F.col("_first") - F.lag("_last").over(order) > pause, F.lit(True))
    numbered = spans.withColumn("_new", new.cast("int")).withColumn("_session", F.sum("_new").over(order))
    return numbered.groupBy(key, "_session").agg(
        F.timestamp_micros(F.min("_first")).alias("session_start"), F.timestamp_micros(F.max("_last")).alias("session_end"),
        F.sum("_n").alias("posts")).drop("_session")


def trending(counts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` largest counts of each window, ties by key ascending."""
    ranked = top_k_per_group(
        counts.where(F.col(key).isNotNull()), ["window_start"], [F.col("count").desc(), F.col(key).asc()], k
    )
    return ranked.select("window_start", "window_end", "rank", key, "count")


def global_top(counts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` largest window counts over all windows, window hidden."""
    order = [F.col("count").desc(), F.col("window_start").asc(), F.col(key).asc_nulls_last()]
    return top_k(counts, order, k).select("rank", key, "count")


def global_top_rows(counts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` largest window counts over all windows, windows shown."""
    order = [F.col("count").desc(), F.col("window_start").asc(), F.col(key).asc_nulls_last()]
    return top_k(counts, order, k).select("rank", "window_start", "window_end", key, "count")


def as_of_literal(as_of: datetime | Column) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")


def closed_windows(counts: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Counts whose window ended strictly before ``as_of``, with ``as_of`` added."""
    t = as_of_literal(as_of)
    return counts.where(F.col("window_end") < t).withColumn("as_of", t)


def latest_leaderboard(counts: DataFrame, as_of: datetime | Column, k: int = 10) -> DataFrame:
    """Closed windows' authors: newest window first, then most posts; ``k`` rows."""
    closed = closed_windows(counts, as_of).where(F.col("author").isNotNull())
    order = [F.col("window_start").desc(), F.col("count").desc(), F.col("author").asc()]
    return top_k(closed, order, k).select("rank", "window_start", "window_end", "author", "count")


def chart_series(ranked: DataFrame, label: str, value: str, by: list[str] | None = None,
                 rank_col: str = "rank") -> DataFrame:
    """Fold ranked rows into two aligned arrays (labels, values) in rank
    order, one pair per group of ``by`` (one row overall without ``by``)."""
    by = by or []
    item = F.struct(F.col(rank_col).alias("r"), F.col(label).alias("l"), F.col(value).alias("v"))
    grouped = ranked.groupBy(*by).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return grouped.select(
        *by,
        F.transform("_items", lambda x: x["l"]).alias(f"{label}s"),
        F.transform("_items", lambda x: x["v"]).alias(f"{value}s"),
    )
