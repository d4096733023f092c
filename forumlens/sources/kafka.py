"""The post message log and the leaderboard feed on Kafka.

Needs Spark's Kafka connector on the classpath.  The message rows have the
same columns as the stored log (``msg_offset``, ``shard``, ``value``,
``msg_time``), so every job in :mod:`forumlens.streaming.jobs` runs on
either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_messages(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to ``topic`` as a stream of (msg_offset, shard, value, msg_time)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.selectExpr("offset AS msg_offset", "partition AS shard", "value", "timestamp AS msg_time")


def sink_options(servers: str, topic: str) -> dict[str, str]:
    """Options for writing a ``value`` column to a Kafka topic."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}
