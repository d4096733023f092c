"""Structured Streaming jobs over the post message log.

Every job takes a streaming DataFrame of messages ``(msg_offset, value,
msg_time)`` - a Kafka topic or a growing folder of log files - plus its own
checkpoint folder, so a stopped job resumes where it left off:

* :func:`archive` appends decoded posts to a date-partitioned table through
  the exactly-once file sink;
* :func:`leaderboard` keeps per-window author counts and publishes the ten-row
  leaderboard of the closed windows every trigger, at the cost of what changed;
* :func:`console_top` prints the ten largest window counts per micro-batch;
* :func:`bounded_windows` counts with a watermark in append mode, so each
  window is written once when final and state is dropped after it.

Sinks written from ``foreachBatch`` are keyed by batch id and overwritten on
replay, which makes the at-least-once batch delivery idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlens.functions.dates import utc_date
from forumlens.operators.clean import clean_author
from forumlens.streaming import windows


def _start(writer, trigger: str | None, available_now: bool, name: str):
    writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_one_trigger(query: StreamingQuery, poll_seconds: float = 0.2) -> None:
    """Let a timed query finish its first trigger, which takes all that its
    source holds, then stop it.  A failed query raises its error."""
    while not query.awaitTermination(poll_seconds):
        if query.status["message"] == "Waiting for next trigger":
            query.stop()


def ingest_date(ts: F.Column) -> F.Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return utc_date(ts)


def archive(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
            available_now: bool = False) -> StreamingQuery:
    """Append decoded posts to a Parquet table partitioned by ``ingest_date``."""
    posts = windows.decode_posts(messages).withColumn("ingest_date", ingest_date(F.col("ts")))
    writer = (
        posts.writeStream.format("parquet").outputMode("append")
        .option("path", path).option("checkpointLocation", checkpoint)
        .partitionBy("ingest_date")
    )
    return _start(writer, trigger, available_now, "archive_post_stream")


LEADERBOARD_MESSAGE_FIELDS = ("window", "author", "count", "start", "end", "current_timestamp")


def leaderboard_messages(counts: DataFrame, as_of: dt.datetime, k: int = 10) -> DataFrame:
    """Leaderboard rows at ``as_of`` as JSON messages with window{start,end},
    author, count, start, end and current_timestamp."""
    board = windows.latest_leaderboard(counts, as_of, k)
    now = F.lit(as_of).cast("timestamp")
    fields = board.select(
        F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias("window"),
        "author", "count",
        F.col("window_start").alias("start"), F.col("window_end").alias("end"),
        now.alias("current_timestamp"),
    )
    return fields.select(F.to_json(F.struct(*LEADERBOARD_MESSAGE_FIELDS), {"ignoreNullFields": "false"}).alias("value"))


def leaderboard(messages: DataFrame, sink: str, checkpoint: str, trigger: str = "1 minute",
                available_now: bool = False, k: int = 10,
                clock: Callable[[], dt.datetime] | None = None,
                sink_format: str = "text", sink_options: dict[str, str] | None = None, late: str = "1 day") -> StreamingQuery:
    """Per-window author counts; every trigger publishes the leaderboard of
    the closed windows as of the trigger time.

    Posts count when they are up to ``late`` behind the newest one; counts of
    older windows leave the state.  A trigger ranks only the counts that it
    changed and those of the windows that the last leaderboard reached back to,
    kept in ``<checkpoint>-recent``.  Older windows can't come back to the
    leaderboard, since counts never fall.

    With ``sink_format="kafka"`` the messages go to a Kafka topic; otherwise
    each batch's messages are written to ``sink/batch=<id>`` (replays
    overwrite the same folder).
    """
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    posts = windows.decode_posts(messages).withWatermark("ts", late)
    counts = windows.sliding_counts(posts, "author")
    recent_path = checkpoint.rstrip("/") + "-recent/batch="

    def publish(batch: DataFrame, batch_id: int) -> None:
        now, recent = clock(), batch.where(F.col("author").isNotNull())
        if batch_id:
            recent = recent.unionByName(batch.sparkSession.read.schema(recent.schema).parquet(f"{recent_path}{batch_id - 1}"))
        recent = recent.groupBy("window_start", "window_end", "author").agg(F.max("count").alias("count")).persist()
        shown = windows.latest_leaderboard(recent, now, k).agg(F.count("*"), F.min("window_start")).first()
        needed = recent.where(F.col("window_start") >= F.lit(shown[1])) if shown[0] == k else recent
        needed.write.mode("overwrite").parquet(f"{recent_path}{batch_id}")
        out = leaderboard_messages(recent, now, k)
        if sink_format == "kafka":
            out.write.format("kafka").options(**(sink_options or {})).save()
        else:
            out.coalesce(1).write.mode("overwrite").format(sink_format).save(f"{sink.rstrip('/')}/batch={batch_id}")
        recent.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _start(writer, trigger, available_now, "live_author_leaderboard")


def read_leaderboard(spark, source: str, k: int = 10) -> DataFrame:
    """Bounded read of published leaderboard messages: the newest emission
    (largest current_timestamp), repeats counted once, as two aligned arrays."""
    schema = "window struct<start: timestamp, end: timestamp>, author string, count bigint, " \
             "start timestamp, end timestamp, current_timestamp timestamp"
    rows = spark.read.text(source).select(F.from_json("value", schema).alias("m")).select("m.*")
    newest = rows.select(F.max("current_timestamp")).scalar()
    latest = rows.where(F.col("current_timestamp") == newest).select("start", "author", "count").distinct()
    key = F.struct(
        (-F.unix_micros("start")).alias("s"), (-F.col("count")).alias("c"), F.col("author").alias("a"),
        F.col("count").alias("n"),
    )
    ordered = latest.agg(F.slice(F.sort_array(F.collect_list(key)), 1, k).alias("rows"))
    return ordered.select(
        F.coalesce(F.transform("rows", lambda r: r["a"]), F.array().cast("array<string>")).alias("authors"),
        F.coalesce(F.transform("rows", lambda r: r["n"]), F.array().cast("array<bigint>")).alias("counts"),
    )


def console_top(keys: DataFrame, key: str, record_to: str | None, checkpoint: str, k: int = 10,
                trigger: str | None = None, available_now: bool = False, name: str = "console_top") -> StreamingQuery:
    """Window ``keys`` (rows with ``ts`` and ``key``) and print the ``k``
    largest window counts of all windows every micro-batch (complete mode).

    When ``record_to`` is set, every printed table is also written there,
    keyed by batch id.
    """
    counts = windows.sliding_counts(keys, key)

    def show(batch: DataFrame, batch_id: int) -> None:
        # k rows, cached so printing and recording rank the state once.
        top = windows.global_top_rows(batch, key, k).persist()
        top.show(k, truncate=False)
        if record_to:
            top.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
                f"{record_to.rstrip('/')}/batch={batch_id}"
            )
        top.unpersist()

    writer = counts.writeStream.outputMode("complete").foreachBatch(show).option("checkpointLocation", checkpoint)
    return _start(writer, trigger, available_now, name)


def arrival_time(df: DataFrame) -> DataFrame:
    """Stamp rows with processing time, as the console jobs window them."""
    return df.withColumn("ts", F.current_timestamp())


def bounded_windows(messages: DataFrame, path: str, checkpoint: str, delay: str = "1 minute",
                    trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Author window counts with a watermark: each window is appended once,
    when the watermark passes its end; posts older than the watermark are
    dropped and the state of finished windows is released."""
    posts = windows.decode_posts(messages).withWatermark("ts", delay)
    counts = windows.sliding_counts(posts, "author")
    writer = (
        counts.writeStream.format("parquet").outputMode("append")
        .option("path", path).option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger, available_now, "bounded_author_windows")


def log_author_posts(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                     available_now: bool = False) -> StreamingQuery:
    """Append (author, ts, digest) of every post with a known author; a message
    sent again has the same digest of its value and the same time."""
    digests = messages.select("msg_offset", F.sha2("value", 256).alias("digest"), "value", "msg_time")
    posts = windows.decode_posts(digests, keep=("digest",)).where(clean_author(F.col("author")).isNotNull())
    writer = (
        posts.select("author", "ts", "digest").writeStream.format("parquet").outputMode("append")
        .option("path", path).option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger, available_now, "log_author_posts")


def update_log(counts: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
               available_now: bool = False, name: str = "window_counts") -> StreamingQuery:
    """Keep a streaming aggregate's result as a change log.

    Update mode emits only the groups a micro-batch changed; each batch's
    rows are written to ``path/batch_id=<id>`` (overwritten on replay), so
    a trigger costs the size of its changes, not of the whole state.  Read
    the current result with :func:`read_latest`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger, available_now, name)


def read_latest(spark, path: str, keys: list[str]) -> DataFrame:
    """The newest row of every key in a change log written by :func:`update_log`."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def trending_job(keys: DataFrame, key: str, sink: str, checkpoint: str, k: int = 10,
                 trigger: str | None = None, available_now: bool = False,
                 name: str = "trending") -> StreamingQuery:
    """Per-window top ``k`` of a stream of (ts, key) rows.

    Streaming aggregations cannot rank, so the window counts are kept in
    complete mode and each micro-batch ranks them with ``row_number`` (a
    ``WindowGroupLimit`` plan) and writes the ranking to
    ``sink/batch=<id>``; the newest batch folder is the current ranking.
    """
    counts = windows.sliding_counts(keys, key)

    def rank(batch: DataFrame, batch_id: int) -> None:
        windows.trending(batch, key, k).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(rank).option("checkpointLocation", checkpoint)
    return _start(writer, trigger, available_now, name)


def read_newest_batch(spark, sink: str) -> DataFrame:
    """The rows of the newest ``batch=<id>`` folder below ``sink``."""
    rows = spark.read.parquet(sink)
    newest = rows.select(F.max("batch")).scalar()
    return rows.where(F.col("batch") == newest).drop("batch")


def bounded_leaderboard(spark, windows_path: str, as_of: dt.datetime, k: int = 10) -> DataFrame:
    """The leaderboard over the final windows written by :func:`bounded_windows`.

    In the bounded mode the state of finished windows is dropped, so the
    ranking reads the stored windows, which span all micro-batches.
    """
    return windows.latest_leaderboard(spark.read.parquet(windows_path), as_of, k)
