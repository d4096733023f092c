"""Post-level jobs: validation, cleaning, cohorts and author activity.

Each function takes a session and a folder of Parquet tables and returns a
DataFrame; the ``*_SQL`` constants state the same result in SQL over the
tables (used by the tests as an independent check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.dates import utc_date
from forumlens.operators import activity, clean, keywords
from forumlens.plans.common import stop_list, table
from forumlens.plans.keywords import TOP_COHORT_WORDS_SQL
from forumlens.session import checkpoint_root, work_dir

VALIDATE_POSTS_SQL = """
SELECT *, CASE WHEN topic IS NULL OR topic = '' THEN 'topic'
               WHEN author IS NULL OR author = '' THEN 'author' END AS reject_reason
FROM forum_posts
"""


def validate_posts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every scraped post with ``reject_reason``: the first missing required
    field (topic, then author; null or ''), null when the post is accepted.

    Accepted rows are written to ``out/clean_posts`` and rejected rows, with
    their reason, to ``out/quarantine``.
    """
    out = out or work_dir(spark, "validated_posts")
    checked = clean.validate_records(table(spark, tables_dir, "forum_posts"))
    checked.where(F.col("reject_reason").isNull()).drop("reject_reason").write.mode("overwrite").parquet(out + "/clean_posts")
    checked.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(out + "/quarantine")
    return checked


CLEAN_AUTHOR_NAMES_SQL = """
SELECT post_id, topic, CASE WHEN author IN ('', 'Null') THEN NULL ELSE author END AS author
FROM forum_posts
"""


def clean_author_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author placeholders ('' and 'Null') become real nulls."""
    posts = table(spark, tables_dir, "forum_posts")
    return posts.select("post_id", "topic", clean.clean_author(F.col("author")).alias("author"))


DROP_INCOMPLETE_POSTS_SQL = """
SELECT * FROM forum_posts
WHERE topic IS NOT NULL AND author IS NOT NULL AND content IS NOT NULL
"""


def drop_incomplete_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete posts: topic, author and content all non-null."""
    return clean.drop_incomplete(table(spark, tables_dir, "forum_posts"))


COHORT_POSTS_SQL = """
SELECT post_id, topic, author, joined_date FROM forum_posts
WHERE suffix(joined_date, '2008')
"""


def cohort_posts(spark: SparkSession, tables_dir: str, year: int = 2008) -> DataFrame:
    """Posts whose join-date text ends with ``year``."""
    posts = table(spark, tables_dir, "forum_posts").select("post_id", "topic", "author", "joined_date")
    return clean.filter_cohort(posts, year)


AUTHOR_ACTIVITY_SQL = """
SELECT author,
       arg_min_null(joined_date, (post_id IS NULL, post_id, joined_date IS NULL, joined_date)) AS joined_date,
       count(*) AS num_of_posts
FROM forum_posts GROUP BY author
"""


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per author with the join date of the author's first post."""
    return activity.author_activity(table(spark, tables_dir, "forum_posts")).select(
        "author", "joined_date", "num_of_posts"
    )


AUTHOR_TOPICS_SQL = """
SELECT author,
       arg_min_null(joined_date, (post_id IS NULL, post_id, joined_date IS NULL, joined_date)) AS joined_date,
       string_agg(topic, ' ' ORDER BY post_id ASC NULLS LAST, topic ASC) AS topics,
       count(*) AS num_of_posts
FROM forum_posts WHERE topic IS NOT NULL GROUP BY author
"""


def author_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: every post title in posting order, with the post count."""
    return activity.author_topics(table(spark, tables_dir, "forum_posts")).select(
        "author", "joined_date", "topics", "num_of_posts"
    )


TOP_AUTHORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY num_of_posts DESC, author ASC NULLS LAST) AS INTEGER) AS rank,
       author, joined_date, num_of_posts
FROM ({AUTHOR_ACTIVITY_SQL}) a
ORDER BY num_of_posts DESC, author ASC NULLS LAST LIMIT 20
"""


def top_authors(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most active authors."""
    return activity.top_authors(activity.author_activity(table(spark, tables_dir, "forum_posts")), k)


COHORT_SIZES_SQL = """
SELECT CASE WHEN regexp_matches(joined_date, '[0-9]{4}$') THEN CAST(right(joined_date, 4) AS INTEGER) END AS join_year,
       count(DISTINCT author) AS authors
FROM forum_posts WHERE author IS NOT NULL GROUP BY 1
"""


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct authors per join year, to find the largest cohort."""
    return activity.cohort_sizes(table(spark, tables_dir, "forum_posts"))


# The report returns the 2008 cohort's top title words.
COHORT_KEYWORD_REPORT_SQL = TOP_COHORT_WORDS_SQL


def cohort_keyword_report(spark: SparkSession, tables_dir: str, year: int = 2008, k: int = 40,
                          out: str | None = None) -> DataFrame:
    """The member-study job: writes author activity and author titles (most
    active first) and returns the ``year`` cohort's top ``k`` title words.

    Everything is computed from the posts themselves (never from the joined
    title strings), so a cohort word count does not depend on how titles
    were concatenated.
    """
    from forumlens.operators import keywords
    from forumlens.plans.common import stop_list
    out = out or work_dir(spark, "cohort_report")
    posts = table(spark, tables_dir, "forum_posts")
    order = [F.col("num_of_posts").desc(), F.col("author").asc_nulls_last()]
    activity.author_activity(posts).select("author", "joined_date", "num_of_posts").orderBy(*order) \
        .write.mode("overwrite").parquet(out + "/author_activity")
    activity.author_topics(posts).select("author", "joined_date", "topics", "num_of_posts").orderBy(*order) \
        .write.mode("overwrite").parquet(out + "/author_topics")
    counts = keywords.cohort_word_counts(posts.select("topic", "joined_date"), stop_list(spark, tables_dir), year)
    top = keywords.top_cohort_words(counts, k)
    top.write.mode("overwrite").parquet(out + "/top_cohort_words")
    return spark.read.parquet(out + "/top_cohort_words")


def anomalous_authors(spark: SparkSession, tables_dir: str, threshold: float = 3.5) -> DataFrame:
    """Authors whose activity is far from the forum's typical author.

    Per author of complete posts: posts, distinct topics, mean content length
    and the share of posts in the author's busiest topic.  Each measure gets
    a robust z-score against all authors (median and median absolute
    deviation, from approximate percentiles), and an author is flagged when
    any score exceeds ``threshold``.  Returns author, the four measures, the
    largest score and the measure behind it.
    """
    posts = clean.drop_incomplete(table(spark, tables_dir, "forum_posts").select(
        "topic", clean.clean_author(F.col("author")).alias("author"), "content"))
    per_topic = posts.groupBy("author", "topic").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("content")).alias("chars"))
    per_author = per_topic.groupBy("author").agg(
        F.sum("n").alias("posts"),
        F.count(F.lit(1)).alias("topics"),
        (F.sum("chars") / F.sum("n")).alias("mean_length"),
        (F.max("n") / F.sum("n")).alias("top_topic_share"),
    )
    measures = ["posts", "topics", "mean_length", "top_topic_share"]
    checkpoint_root(spark)
    per_author = per_author.checkpoint(eager=True)
    zs = []
    for m in measures:
        # Medians and deviations are scalar subqueries over the per-author table.
        med = per_author.select(F.percentile_approx(m, 0.5)).scalar()
        dev = F.abs(F.col(m) - med)
        mad = per_author.select(F.percentile_approx(dev, 0.5)).scalar()
        aad = per_author.select(F.avg(dev)).scalar()
        # Scale: 1.4826 x MAD, or 1.2533 x mean absolute deviation when over
        # half the authors share the median value (MAD = 0).
        scale = F.greatest(F.lit(1.4826) * mad, F.lit(1.2533) * aad)
        z = F.coalesce(F.try_divide(dev, scale), F.lit(0.0))
        zs.append(F.struct(z.alias("z"), F.lit(m).alias("measure")))
    scored = per_author
    top = F.greatest(*zs)
    flagged = scored.withColumn("_top", top).where(F.col("_top.z") > threshold)
    return flagged.select(
        "author", "posts", "topics", "mean_length", "top_topic_share",
        F.col("_top.z").alias("score"), F.col("_top.measure").alias("measure"),
    )


LATEST_POST_VERSIONS_SQL = """
SELECT post_id, topic, author, content, joined_date, ts, thread_url, crawled_at, versions FROM (
  SELECT *, count(*) OVER (PARTITION BY post_id) AS versions,
         row_number() OVER (PARTITION BY post_id ORDER BY crawled_at DESC, content DESC NULLS LAST, topic DESC NULLS LAST,
                            author DESC NULLS LAST, thread_url DESC, joined_date DESC NULLS LAST,
                            ts DESC NULLS LAST) AS pick
  FROM forum_posts WHERE post_id IS NOT NULL
) v WHERE pick = 1
"""


def latest_post_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id: the most recently crawled version of the post,
    with ``versions`` = how many crawled rows share that id (re-crawls and
    edits).  Rows without a post id cannot be matched and are left out.

    A ``max_by`` aggregate keeps this a map-side-combined group-by instead of
    a window sort of every row.
    """
    return latest_versions(table(spark, tables_dir, "forum_posts"))


def latest_versions(posts: DataFrame) -> DataFrame:
    """The rows of :func:`latest_post_versions` from a post table."""
    posts = posts.where(F.col("post_id").isNotNull())
    cols = ["topic", "author", "content", "joined_date", "ts", "thread_url", "crawled_at"]
    key = F.struct(
        F.col("crawled_at"), F.col("content").isNotNull().alias("c0"), F.col("content"),
        F.col("topic").isNotNull().alias("t0"), F.col("topic"),
        F.col("author").isNotNull().alias("a0"), F.col("author"), F.col("thread_url"),
        F.col("joined_date"), F.col("ts"),
    )
    latest = posts.groupBy("post_id").agg(
        F.max_by(F.struct(*cols), key).alias("_v"), F.count(F.lit(1)).alias("versions")
    )
    return latest.select("post_id", *[F.col(f"_v.{c}").alias(c) for c in cols], "versions")


AUTHOR_FIRST_SEEN_SQL = """
SELECT author, min(ts) AS first_post, max(ts) AS last_post,
       count(DISTINCT CAST(ts AS DATE)) AS active_days, count(*) AS posts
FROM forum_posts
WHERE topic IS NOT NULL AND author NOT IN ('', 'Null') AND content IS NOT NULL AND ts IS NOT NULL
GROUP BY author
"""


def author_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author of complete posts with a post time: first and last post
    time, number of distinct UTC days with a post, and posts (repeats
    counted), to tell newcomers, regulars and lapsed members apart.
    Placeholder authors are nobody and have no row."""
    posts = clean.drop_incomplete(table(spark, tables_dir, "forum_posts")).where(
        F.col("ts").isNotNull() & clean.clean_author(F.col("author")).isNotNull())
    return posts.groupBy("author").agg(
        F.min("ts").alias("first_post"), F.max("ts").alias("last_post"),
        F.count_distinct(utc_date(F.col("ts"))).alias("active_days"), F.count(F.lit(1)).alias("posts"),
    )


THREAD_LIFECYCLE_SQL = f"""
WITH v AS ({LATEST_POST_VERSIONS_SQL}),
c AS (SELECT * FROM v WHERE topic IS NOT NULL AND author IS NOT NULL AND content IS NOT NULL
                        AND thread_url IS NOT NULL),
pa AS (SELECT thread_url, author, count(*) AS n FROM c WHERE author NOT IN ('', 'Null') GROUP BY thread_url, author),
top AS (SELECT thread_url, author, n, count(*) OVER (PARTITION BY thread_url) AS authors,
               row_number() OVER (PARTITION BY thread_url ORDER BY n DESC, author) AS pick FROM pa),
t AS (SELECT thread_url, count(*) AS posts, min(ts) AS first_post, max(ts) AS last_post,
             count(DISTINCT CAST(ts AS DATE)) AS active_days FROM c GROUP BY thread_url)
SELECT t.thread_url, t.posts, coalesce(top.authors, 0) AS authors, top.author AS top_author,
       top.n AS top_author_posts, top.n / t.posts AS top_author_share, t.first_post, t.last_post, t.active_days
FROM t LEFT JOIN top ON t.thread_url = top.thread_url AND top.pick = 1
"""


def thread_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per thread url: posts, distinct authors, the busiest author with its
    posts and share, first and last post time and active UTC days, to tell
    live threads from dead ones and discussions from one-person threads.

    Each post id counts once, as its latest crawled version; only complete
    posts with a thread url count.  Placeholder authors ('' and 'Null')
    count as posts but not as authors; a thread without a known author has
    0 authors and no busiest author.  Threads are keyed by url, since
    distinct threads can share a title.  The posts are reduced once to one row per
    thread, author and UTC day (map-side combined, so a megathread is summed
    per task) and materialised: both branches read that small table, so the
    post table is scanned and shuffled by post id only once.  Each branch
    reduces to one row per thread before the join; the busiest author is the
    most posts, then the first name.
    """
    latest = latest_versions(table(spark, tables_dir, "forum_posts"))
    posts = clean.drop_incomplete(latest, ("topic", "author", "content", "thread_url"))
    checkpoint_root(spark)
    days = posts.groupBy("thread_url", clean.clean_author(F.col("author")).alias("author"),
                         utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi"),
    ).checkpoint(eager=True)
    totals = days.groupBy("thread_url").agg(
        F.sum("n").alias("posts"), F.min("lo").alias("first_post"), F.max("hi").alias("last_post"),
        F.count_distinct("day").alias("active_days"),
    )
    per_author = days.where(F.col("author").isNotNull()).groupBy("thread_url", "author").agg(F.sum("n").alias("n"))
    top = per_author.groupBy("thread_url").agg(
        F.count(F.lit(1)).alias("authors"),
        F.min_by(F.struct("author", "n"), F.struct((-F.col("n")).alias("neg_n"), F.col("author"))).alias("_top"),
    )
    return totals.join(top, "thread_url", "left").select(
        "thread_url", "posts", F.coalesce("authors", F.lit(0)).alias("authors"),
        F.col("_top.author").alias("top_author"), F.col("_top.n").alias("top_author_posts"),
        (F.col("_top.n") / F.col("posts")).alias("top_author_share"),
        "first_post", "last_post", "active_days",
    )
