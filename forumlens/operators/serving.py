"""The dashboard's relational model: users, topics, posts and post counts.

Facts (posts) join dimensions (users, topics) on integer keys.  Dimensions
are broadcast only behind a size check; beyond it the joins shuffle.
Aggregation happens before a join wherever it shrinks the fact side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.operators.ids import rank_ids, rank_rows
from forumlens.operators.sizing import maybe_broadcast

# Unicode white space at either end of a text (Java regex, \z = true end).
EDGE_SPACE = r"(?U)\A\s+|\s+\z"
BLANK = r"(?U)\A\s*\z"


def resolved_posts(posts: DataFrame, users: DataFrame, topics: DataFrame) -> DataFrame:
    """Posts whose user and topic both exist, with the two names attached."""
    u = maybe_broadcast(users.select("user_id", F.col("name").alias("author")))
    t = maybe_broadcast(topics.select("topic_id", F.col("name").alias("topic")))
    return posts.join(u, "user_id").join(t, "topic_id")


def post_feed(posts: DataFrame, users: DataFrame, topics: DataFrame) -> DataFrame:
    """(post_id, topic, author, content) for every resolved post."""
    return resolved_posts(posts, users, topics).select("post_id", "topic", "author", "content")


def topic_participants(posts: DataFrame, users: DataFrame, topics: DataFrame) -> DataFrame:
    """(topic_id, topic, user_id, author, posts) per user and topic."""
    pairs = posts.groupBy("topic_id", "user_id").agg(F.count(F.lit(1)).alias("posts"))
    return resolved_posts(pairs, users, topics).select("topic_id", "topic", "user_id", "author", "posts")


def nest_posts(owners: DataFrame, posts: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Each owner row with its posts as a sorted array of structs (empty when none).

    One array per owner is the requested shape; its size is that owner's post
    count, so the largest owner bounds the task memory of this step.
    """
    item = F.struct(*[F.col(c) for c in ["post_id", *fields]])
    nested = posts.groupBy(key).agg(F.sort_array(F.collect_list(item)).alias("posts"))
    empty = F.array().cast(nested.schema["posts"].dataType)
    return owners.join(nested, key, "left").withColumn("posts", F.coalesce("posts", empty))


def exists_flag(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return maybe_broadcast(dim.select(key).distinct().withColumn(flag, F.lit(True)))


def submission_reason(user_ok: Column, topic_ok: Column, content: Column) -> Column:
    blank = content.isNull() | content.rlike(BLANK)
    return (
        F.when(user_ok.isNull(), F.lit("user"))
        .when(topic_ok.isNull(), F.lit("topic"))
        .when(blank, F.lit("content"))
    )


def check_submissions(subs: DataFrame, users: DataFrame, topics: DataFrame) -> DataFrame:
    """Submissions with ``reject_reason`` (user, topic, content or null)."""
    checked = (
        subs.join(exists_flag(users, "user_id", "_user_ok"), "user_id", "left")
        .join(exists_flag(topics, "topic_id", "_topic_ok"), "topic_id", "left")
    )
    reason = submission_reason(F.col("_user_ok"), F.col("_topic_ok"), F.col("content"))
    return checked.withColumn("reject_reason", reason).drop("_user_ok", "_topic_ok")


def accept(checked: DataFrame, max_post_id: Column) -> DataFrame:
    """Accepted submissions with new post ids above ``max_post_id``, in
    (submitted_at, submission_id) order, content trimmed."""
    ok = checked.where(F.col("reject_reason").isNull())
    ranked = rank_rows(ok, [F.col("submitted_at").asc(), F.col("submission_id").asc()], "_pos", base=1)
    return ranked.select(
        "submission_id",
        (F.coalesce(max_post_id, F.lit(0)) + F.col("_pos")).cast("bigint").alias("post_id"),
        "user_id", "topic_id",
        F.regexp_replace("content", EDGE_SPACE, "").alias("content"),
    )


def removed_ids(removals: DataFrame, key: str) -> DataFrame:
    return maybe_broadcast(removals.where(F.col(key).isNotNull()).select(key).distinct())


def cascade_delete(posts: DataFrame, removals: DataFrame) -> DataFrame:
    """Posts of neither a removed user nor a removed topic."""
    kept = posts.join(removed_ids(removals, "user_id"), "user_id", "left_anti")
    return kept.join(removed_ids(removals, "topic_id"), "topic_id", "left_anti")


def post_counts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """(user_id, user_name, post_count) for every user, 0 when none."""
    counts = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("post_count"))
    return users.join(counts, "user_id", "left").select(
        "user_id", F.col("name").alias("user_name"), F.coalesce("post_count", F.lit(0)).cast("bigint").alias("post_count")
    )


def build_entities(complete: DataFrame) -> dict[str, DataFrame]:
    """users, topics, posts and post_counts from complete flat posts.

    Ids are 1-based ranks: names in code-point order for users and topics,
    (post_id nulls last, crawled_at, content) for posts.
    """
    users = rank_ids(complete, "author", "user_id", base=1)
    topics = rank_ids(complete, "topic", "topic_id", base=1)
    order = [F.col("post_id").asc_nulls_last(), F.col("crawled_at").asc_nulls_last(), F.col("content").asc_nulls_last()]
    ranked = rank_rows(complete.select("post_id", "crawled_at", "content", "topic", "author"), order, "id", base=1)
    posts = (
        ranked.join(maybe_broadcast(users), "author")
        .join(maybe_broadcast(topics), "topic")
        .select("id", "content", "topic_id", "user_id")
    )
    counts = posts.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("post_count"))
    post_count = users.join(counts, "user_id").select(
        F.col("user_id").alias("id"), F.col("author").alias("user_name"), "post_count"
    )
    return {
        "user": users.select(F.col("user_id").alias("id"), F.col("author").alias("name")),
        "topic": topics.select(F.col("topic_id").alias("id"), F.col("topic").alias("name")),
        "post": posts,
        "post_count": post_count,
    }
