"""Merging crawled posts into stored users, topics and posts.

Stored posts that came from a crawl keep the crawled post's id and time in
``source_post_id`` and ``source_crawled_at``; both are null for posts from
elsewhere, which a merge leaves alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.clean import clean_author
from forumlens.operators.ids import rank_ids, rank_rows
from forumlens.operators.ranking import top_k_per_group
from forumlens.operators.sizing import maybe_broadcast
from forumlens.session import checkpoint_root

SOURCE_COLUMNS = {"source_post_id": "bigint", "source_crawled_at": "timestamp"}


def loadable_posts(posts: DataFrame) -> DataFrame:
    """(source_post_id, source_crawled_at, topic, author, content): the latest
    crawled row of each post id among those with all fields and a real author.
    Ties go to the first topic, then author, then content."""
    whole = posts.withColumn("author", clean_author(F.col("author"))).select(
        F.col("post_id").alias("source_post_id"), F.col("crawled_at").alias("source_crawled_at"), "topic", "author", "content",
    ).na.drop(subset=["source_post_id", "topic", "author", "content"])
    order = [F.col("source_crawled_at").desc_nulls_last(), F.col("topic"), F.col("author"), F.col("content")]
    return top_k_per_group(whole, ["source_post_id"], order, 1).drop("rank")


def _largest(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0


def match_names(stored: DataFrame, names: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(added rows, ids by name) for ``names`` (name) against ``stored`` (key, name).

    A stored name that several rows share stands for its smallest id.  Names
    without a row get the ids after the largest stored one, in name order.
    """
    known = stored.groupBy("name").agg(F.min(key).alias(key))
    missing = names.distinct().join(maybe_broadcast(known), "name", "left_anti")
    added = rank_ids(missing, "name", key, base=_largest(stored, key) + 1)
    return added, known.unionByName(added)


def merge_posts(fresh: DataFrame, stored: DataFrame) -> DataFrame | None:
    """The post table after ``fresh`` posts (source columns, content, topic_id,
    user_id) have come in; None if they change nothing.

    A fresh post replaces the stored one with its source id if it was crawled
    later, and keeps that one's ``post_id``.  New posts get ids after the
    largest one, in order of their source ids.
    """
    checkpoint_root(stored.sparkSession)
    loaded = stored.where("source_post_id is not null").select(
        "source_post_id", "post_id", F.col("source_crawled_at").alias("_before"))
    compared = fresh.join(loaded, "source_post_id", "left")
    newer = F.col("post_id").isNull() | (F.col("source_crawled_at") > F.col("_before"))
    changed = compared.where(newer).drop("_before").checkpoint()
    if changed.isEmpty():
        return None
    new = rank_rows(changed.where("post_id is null").drop("post_id"), [F.col("source_post_id").asc()], "post_id", base=_largest(stored, "post_id") + 1)
    kept = stored.join(changed.select("source_post_id"), "source_post_id", "left_anti")
    return kept.unionByName(changed.where("post_id is not null")).unionByName(new).select(*stored.columns)
