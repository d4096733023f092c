"""Loading a crawl into the dashboard's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import merge
from forumlens.operators.sizing import maybe_broadcast
from forumlens.plans.common import stored_table, table
from forumlens.session import checkpoint_root, work_dir
from forumlens.sources import store as st

LOAD_CRAWL_INTO_STORE_SQL = """
WITH c AS (
  SELECT post_id, topic, author, content FROM forum_posts
  WHERE post_id IS NOT NULL AND topic IS NOT NULL AND author NOT IN ('', 'Null') AND content IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY crawled_at DESC, topic, author, content) = 1
),
u AS (SELECT name, min(user_id) AS id FROM forum_users GROUP BY name),
t AS (SELECT name, min(topic_id) AS id FROM forum_topics GROUP BY name),
nu AS (SELECT author AS name, row_number() OVER (ORDER BY author) + (SELECT coalesce(max(user_id), 0) FROM forum_users) AS id
       FROM (SELECT DISTINCT author FROM c WHERE author NOT IN (SELECT name FROM u))),
nt AS (SELECT topic AS name, row_number() OVER (ORDER BY topic) + (SELECT coalesce(max(topic_id), 0) FROM forum_topics) AS id
       FROM (SELECT DISTINCT topic FROM c WHERE topic NOT IN (SELECT name FROM t)))
SELECT c.post_id AS source_post_id, u.id AS user_id, t.id AS topic_id, c.content
FROM c JOIN (FROM u UNION ALL FROM nu) u ON u.name = c.author JOIN (FROM t UNION ALL FROM nt) t ON t.name = c.topic
"""


def load_crawl_into_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge the scraped posts into the users, topics and posts of ``store``.

    Names that the store lacks are added; posts come in, or replace an older
    version of themselves.  Readers see all three tables change at once, and a
    crawl that brings nothing new writes nothing.  Returns the stored posts
    that came from crawls: source_post_id, user_id, topic_id, content.
    """
    store = store or work_dir(spark, "crawl_store")
    checkpoint_root(spark)
    users, topics, posts = (stored_table(spark, tables_dir, store, t) for t in ("forum_users", "forum_topics", "topic_posts"))
    missing = {name: F.lit(None).cast(kind) for name, kind in merge.SOURCE_COLUMNS.items() if name not in posts.columns}
    posts = posts.withColumns(missing)
    crawled = merge.loadable_posts(table(spark, tables_dir, "forum_posts")).checkpoint()
    new_users, user_ids = merge.match_names(users, crawled.select(F.col("author").alias("name")), "user_id")
    new_topics, topic_ids = merge.match_names(topics, crawled.select(F.col("topic").alias("name")), "topic_id")
    fresh = (
        crawled.join(maybe_broadcast(user_ids.withColumnRenamed("name", "author")), "author")
        .join(maybe_broadcast(topic_ids.withColumnRenamed("name", "topic")), "topic").drop("author", "topic")
    )
    merged = merge.merge_posts(fresh, posts)
    if merged is not None:
        st.publish_together({
            "forum_users": users.unionByName(new_users), "forum_topics": topics.unionByName(new_topics), "topic_posts": merged}, store)
        posts = st.read_current(spark, store, "topic_posts")
    return posts.where("source_post_id is not null").select("source_post_id", "user_id", "topic_id", "content")
