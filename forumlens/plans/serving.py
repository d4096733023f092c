"""Serving-model jobs: the post feed, participation, nested listings,
submissions, removals, post counts, the entity loader and the export of the
member-post document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.messages import json_field, parse_object
from forumlens.operators import serving
from forumlens.operators.ids import rank_rows
from forumlens.operators.graph import complete_posts
from forumlens.plans.common import stored_table, table
from forumlens.session import work_dir
from forumlens.sources import store as st

POST_FEED_SQL = """
SELECT p.post_id, t.name AS topic, u.name AS author, p.content
FROM topic_posts p JOIN forum_users u USING (user_id) JOIN forum_topics t USING (topic_id)
"""


def post_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every resolvable post with its topic name and author name."""
    return serving.post_feed(
        table(spark, tables_dir, "topic_posts"), table(spark, tables_dir, "forum_users"),
        table(spark, tables_dir, "forum_topics"),
    )


TOPIC_PARTICIPANTS_SQL = """
SELECT p.topic_id, t.name AS topic, p.user_id, u.name AS author, count(*) AS posts
FROM topic_posts p JOIN forum_users u USING (user_id) JOIN forum_topics t USING (topic_id)
GROUP BY p.topic_id, t.name, p.user_id, u.name
"""


def topic_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic_id, topic, user_id, author, posts): who posted where, how often."""
    return serving.topic_participants(
        table(spark, tables_dir, "topic_posts"), table(spark, tables_dir, "forum_users"),
        table(spark, tables_dir, "forum_topics"),
    )


USER_POSTS_NESTED_SQL = """
SELECT u.user_id, u.name,
       coalesce(list({'post_id': p.post_id, 'topic_id': p.topic_id, 'content': p.content} ORDER BY p.post_id)
                FILTER (WHERE p.post_id IS NOT NULL), []) AS posts
FROM forum_users u LEFT JOIN topic_posts p USING (user_id) GROUP BY u.user_id, u.name
"""


def user_posts_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user with all of their posts nested, sorted by post id."""
    users = table(spark, tables_dir, "forum_users")
    posts = table(spark, tables_dir, "topic_posts")
    return serving.nest_posts(users, posts, "user_id", ["topic_id", "content"]).select("user_id", "name", "posts")


TOPIC_POSTS_NESTED_SQL = """
SELECT t.topic_id, t.name,
       coalesce(list({'post_id': p.post_id, 'user_id': p.user_id, 'content': p.content} ORDER BY p.post_id)
                FILTER (WHERE p.post_id IS NOT NULL), []) AS posts
FROM forum_topics t LEFT JOIN topic_posts p USING (topic_id) GROUP BY t.topic_id, t.name
"""


def topic_posts_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic with all of its posts nested, sorted by post id."""
    topics = table(spark, tables_dir, "forum_topics")
    posts = table(spark, tables_dir, "topic_posts")
    return serving.nest_posts(topics, posts, "topic_id", ["user_id", "content"]).select("topic_id", "name", "posts")


ACCEPT_SUBMISSIONS_SQL = r"""
WITH c AS (
  SELECT s.*, CASE
      WHEN s.user_id IS NULL OR s.user_id NOT IN (SELECT user_id FROM forum_users) THEN 'user'
      WHEN s.topic_id IS NULL OR s.topic_id NOT IN (SELECT topic_id FROM forum_topics) THEN 'topic'
      WHEN s.content IS NULL OR regexp_matches(s.content, '^[\s\x{0B}\x{85}\p{Z}]*$') THEN 'content' END AS reason
  FROM post_submissions s
)
SELECT submission_id,
       (SELECT max(post_id) FROM topic_posts) + row_number() OVER (ORDER BY submitted_at, submission_id) AS post_id,
       user_id, topic_id,
       regexp_replace(content, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS content
FROM c WHERE reason IS NULL
"""


def accept_submissions(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Validate submitted posts; append accepted ones to the post table of
    ``store``, with ids after its largest, and write the rejected ones with
    their reason."""
    store = store or work_dir(spark, "accept_submissions")
    posts = stored_table(spark, tables_dir, store, "topic_posts")
    checked = serving.check_submissions(
        table(spark, tables_dir, "post_submissions"), stored_table(spark, tables_dir, store, "forum_users"),
        stored_table(spark, tables_dir, store, "forum_topics"),
    ).checkpoint(eager=True)
    accepted = serving.accept(checked, posts.select(F.max("post_id")).scalar()).checkpoint(eager=True)
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in posts.schema if f.name not in accepted.columns]
    accepted.select("*", *others).select(*posts.columns).write.mode("append").parquet(st.current_path(spark, store, "topic_posts"))
    st.write_table(checked.where(F.col("reject_reason").isNotNull()), store, "rejected_submissions", mode="append")
    return accepted


CASCADE_REMOVALS_SQL = """
SELECT * FROM topic_posts
WHERE user_id NOT IN (SELECT user_id FROM removals WHERE user_id IS NOT NULL)
  AND topic_id NOT IN (SELECT topic_id FROM removals WHERE topic_id IS NOT NULL)
"""


def cascade_removals(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Delete removed users and topics and every post belonging to them from
    the tables of ``store``; readers see each old or new table whole."""
    store = store or work_dir(spark, "cascade_removals")
    removals = table(spark, tables_dir, "removals")
    users = stored_table(spark, tables_dir, store, "forum_users").join(serving.removed_ids(removals, "user_id"), "user_id", "left_anti")
    topics = stored_table(spark, tables_dir, store, "forum_topics").join(serving.removed_ids(removals, "topic_id"), "topic_id", "left_anti")
    stored = stored_table(spark, tables_dir, store, "topic_posts")
    posts = serving.cascade_delete(stored, removals)
    st.publish_together({"forum_users": users, "forum_topics": topics, "topic_posts": posts.select(*stored.columns)}, store)
    return st.read_current(spark, store, "topic_posts")


USER_POST_COUNTS_SQL = """
SELECT u.user_id, u.name AS user_name, count(p.post_id) AS post_count
FROM forum_users u LEFT JOIN topic_posts p USING (user_id) GROUP BY u.user_id, u.name
"""


def user_post_counts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Per-user post counts, published to ``store`` as a new version that
    replaces the previous one for readers all at once."""
    store = store or work_dir(spark, "user_post_counts")
    counts = serving.post_counts(stored_table(spark, tables_dir, store, "forum_users"), stored_table(spark, tables_dir, store, "topic_posts"))
    st.publish_version(counts, store, "post_count")
    return st.read_current(spark, store, "post_count")


POST_COUNT_CHART_SQL = f"""
SELECT coalesce(list(user_name ORDER BY user_id), []) AS labels, coalesce(list(post_count ORDER BY user_id), []) AS data
FROM ({USER_POST_COUNTS_SQL}) c
"""


def post_count_chart(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The stored post counts as the chart's two aligned arrays, labels and
    data, by user id.  The chart shows every user, so one row holds them all."""
    store = store or work_dir(spark, "post_count_chart")
    counts = user_post_counts(spark, tables_dir, store)
    rows = F.sort_array(F.collect_list(F.struct("user_id", "user_name", "post_count")))
    return counts.agg(rows.alias("rows")).select(F.col("rows.user_name").alias("labels"), F.col("rows.post_count").alias("data"))


ENTITY_FIELDS = {
    "user": ("forum_users", {"id": "user_id", "name": "name"}),
    "topic": ("forum_topics", {"id": "topic_id", "name": "name"}),
    "post": ("topic_posts", {"id": "post_id", "content": "content", "user": "user_id", "topic": "topic_id"}),
}


def list_entities(spark: SparkSession, tables_dir: str, entity: str, fields: list[str]) -> DataFrame:
    """All users, topics or posts with the chosen ``fields``; unknown names are errors."""
    if entity not in ENTITY_FIELDS:
        raise ValueError(f"unknown entity: {entity}")
    name, known = ENTITY_FIELDS[entity]
    if unknown := [f for f in fields if f not in known]:
        raise ValueError(f"unknown fields of {entity}: {', '.join(unknown)}")
    return table(spark, tables_dir, name).select(*(F.col(known[f]).alias(f) for f in fields))


ENTITY_LISTING_SQL = """
SELECT 'user' AS entity, user_id AS id, name, CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS BIGINT) AS topic_id FROM forum_users
UNION ALL SELECT 'topic', topic_id, name, NULL, NULL FROM forum_topics
UNION ALL SELECT 'post', post_id, NULL, user_id, topic_id FROM topic_posts
"""


def entity_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and topics by id and name, and posts by id, user and topic, in one table."""
    asked = {"user": ["id", "name"], "topic": ["id", "name"], "post": ["id", "user", "topic"]}
    users, topics, posts = (
        list_entities(spark, tables_dir, e, f).withColumnsRenamed({"user": "user_id", "topic": "topic_id"}).withColumn("entity", F.lit(e))
        for e, f in asked.items())
    every = users.unionByName(topics).unionByName(posts, allowMissingColumns=True)
    return every.select("entity", "id", "name", "user_id", "topic_id")


BUILD_ENTITIES_SQL = """
WITH c AS (SELECT * FROM forum_posts WHERE topic IS NOT NULL AND author IS NOT NULL AND content IS NOT NULL),
u AS (SELECT author, row_number() OVER (ORDER BY author) AS user_id FROM (SELECT DISTINCT author FROM c)),
t AS (SELECT topic, row_number() OVER (ORDER BY topic) AS topic_id FROM (SELECT DISTINCT topic FROM c))
SELECT row_number() OVER (ORDER BY post_id NULLS LAST, crawled_at NULLS LAST, content) AS id,
       content, topic_id, user_id
FROM c JOIN u USING (author) JOIN t USING (topic)
"""


def build_entities(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Fill the serving model from flat scraped posts; writes the user, topic,
    post and post count tables to ``store`` and returns the post table."""
    store = store or work_dir(spark, "entities")
    complete = complete_posts(table(spark, tables_dir, "forum_posts"))
    tables = serving.build_entities(complete)
    for name in ("user", "topic", "post_count"):
        st.write_table(tables[name], store, name)
    path = st.write_table(tables["post"], store, "post")
    return spark.read.parquet(path)


COLLECTION_TO_PARQUET_SQL = """
WITH d AS (SELECT doc_no, body FROM member_docs WHERE json_valid(body) AND json_type(body) = 'OBJECT')
SELECT doc_no, json_extract_string(body, '$."topic"') AS topic, json_extract_string(body, '$."author"') AS author,
       json_extract_string(body, '$."joinedDate"') AS joined_date, json_extract_string(body, '$."content"') AS content
FROM d
"""


def documents_to_rows(docs: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) from (doc_no, body) JSON documents; the store's ``_id``
    and unknown keys are dropped, keys match case exactly.  The rows also have
    the columns of ``docs`` that ``keep`` names."""
    parsed = docs.select("doc_no", "body", parse_object(F.col("body")).alias("_m"))
    rows = parsed.where(F.col("_m").isNotNull()).select(
        "doc_no",
        json_field(F.col("_m"), "topic").alias("topic"),
        json_field(F.col("_m"), "author").alias("author"),
        json_field(F.col("_m"), "joinedDate").alias("joined_date"),
        json_field(F.col("_m"), "content").alias("content"), *keep,
    )
    rejected = parsed.where(F.col("_m").isNull()).select("doc_no", "body")
    return rows, rejected


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """A JSON-lines collection export as (doc_no, body), doc_no = line number
    within the export order of the files."""
    lines = spark.read.text(path).select(
        F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("body")
    )
    ranked = rank_rows(lines, [F.col("_file"), F.col("_pos")], "doc_no", base=1)
    return ranked.select("doc_no", "body")


def collection_to_parquet(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Export the member-post documents to Parquet (replacing an earlier
    export); unreadable documents go to a rejected table beside it."""
    dst = dst or work_dir(spark, "member_posts")
    rows, rejected = documents_to_rows(table(spark, tables_dir, "member_docs"))
    rows.write.mode("overwrite").parquet(dst + "/rows")
    rejected.write.mode("overwrite").parquet(dst + "/rejected")
    return spark.read.parquet(dst + "/rows")
