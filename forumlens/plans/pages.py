"""Jobs over stored web pages: post, topic and link extraction for the two
forum layouts, crawl reach, and the three crawl jobs that validate the
extracted items and publish or store them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.messages import encode_json
from forumlens.operators import crawl
from forumlens.operators.clean import split_valid
from forumlens.operators.extract import extract
from forumlens.plans.common import table
from forumlens.session import work_dir


def _extract(spark: SparkSession, tables_dir: str, profile: str, errors_to: str | None = None) -> DataFrame:
    """The items of a profile; pages that can't be read go to ``errors_to``."""
    items, errors = extract(table(spark, tables_dir, "forum_pages"), profile)
    errors.write.mode("append").parquet(errors_to or work_dir(spark, "page_errors"))
    return items


def thread_posts_from_pages(spark: SparkSession, tables_dir: str, errors_to: str | None = None) -> DataFrame:
    """(page_id, position, topic, author, content) of techforum thread pages;
    missing, cut-off or unreadable pages are written to ``errors_to``."""
    return _extract(spark, tables_dir, "thread", errors_to)


def member_posts_from_pages(spark: SparkSession, tables_dir: str, errors_to: str | None = None) -> DataFrame:
    """(page_id, position, topic, author, joined_date) of techforum thread pages."""
    return _extract(spark, tables_dir, "members", errors_to)


def raw_thread_posts_from_pages(spark: SparkSession, tables_dir: str, errors_to: str | None = None) -> DataFrame:
    """Posts by the early layout rules: exact post class, styled-name fallback,
    post texts concatenated without separator."""
    return _extract(spark, tables_dir, "raw", errors_to)


def board_topics_from_pages(spark: SparkSession, tables_dir: str, errors_to: str | None = None) -> DataFrame:
    """(page_id, position, topic, url) of parents-board listing pages."""
    return _extract(spark, tables_dir, "board_topics", errors_to)


def board_posts_from_pages(spark: SparkSession, tables_dir: str, errors_to: str | None = None) -> DataFrame:
    """(page_id, position, author, content) of parents-board thread pages."""
    return _extract(spark, tables_dir, "board_posts", errors_to)


def thread_links_from_pages(spark: SparkSession, tables_dir: str, errors_to: str | None = None) -> DataFrame:
    """(page_id, position, src_url, dst_url): absolute thread links of listings."""
    return _extract(spark, tables_dir, "links", errors_to)


def next_page_links(spark: SparkSession, tables_dir: str, errors_to: str | None = None) -> DataFrame:
    """(page_id, src_url, dst_url): the next-page link of each page."""
    return _extract(spark, tables_dir, "next", errors_to).select("page_id", "src_url", "dst_url")


def crawl_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(url, depth) of the stored pages a crawl from the listing start pages reaches."""
    pages = table(spark, tables_dir, "forum_pages")
    fetched = pages.where(F.col("http_status") == 200)
    links, _ = extract(fetched, "crawl")
    seeds = crawl.listing_seeds(pages.select("url"))
    reached = crawl.reachable(seeds, links)
    stored = fetched.select("url").distinct()
    return reached.join(stored, "url", "left_semi").select("url", F.col("depth").cast("int").alias("depth"))


def thread_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(thread_url, layout, pages, last_page, missing_pages, posts): how much
    of each thread of both layouts the stored pages hold, and its posts.

    Only thread pages reach Python, and each is parsed once, by its own
    layout's post rules; the parser returns authors only, so no post text
    crosses back to the JVM.
    """
    pages = table(spark, tables_dir, "forum_pages")
    kept = crawl.thread_pages(pages)
    threads = pages.where(
        F.col("url").rlike(crawl.TECHFORUM_THREAD_PAGE) | F.col("url").rlike(crawl.BOARD_THREAD_PAGE)
    )
    post_pages = extract(threads, "post_authors")[0].select("page_id")
    return crawl.thread_depth(kept, post_pages)


def publish_messages(messages: DataFrame, sink: str, fmt: str = "text", options: dict[str, str] | None = None) -> None:
    """Send each row's ``value`` as one unkeyed message.

    ``fmt="kafka"`` writes to a Kafka topic (``options`` carry the servers and
    topic); the default appends JSON lines to a folder acting as the stream.
    """
    writer = messages.select("value").write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode("append").format(fmt).save(sink)


def crawl_publish_posts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Extract thread posts, quarantine those missing topic or author, and
    publish every valid post as a JSON message ``{topic, author, content}``."""
    out = out or work_dir(spark, "crawl_publish")
    posts = thread_posts_from_pages(spark, tables_dir, errors_to=out + "/page_errors")
    accepted, rejected = split_valid(posts, ("topic", "author"))
    rejected.write.mode("append").parquet(out + "/rejected")
    messages = accepted.select("page_id", "position", encode_json("topic", "author", "content").alias("value"))
    messages = messages.checkpoint(eager=True)
    publish_messages(messages, out + "/post_stream")
    return messages


def crawl_member_collection(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Extract member posts with join dates, quarantine incomplete ones and
    append the rest as JSON documents {topic, author, joinedDate} to a collection."""
    out = out or work_dir(spark, "crawl_members")
    posts = member_posts_from_pages(spark, tables_dir, errors_to=out + "/page_errors")
    accepted, rejected = split_valid(posts, ("topic", "author"))
    rejected.write.mode("append").parquet(out + "/rejected")
    accepted = accepted.checkpoint(eager=True)
    docs = accepted.select(encode_json("topic", "author", F.col("joined_date").alias("joinedDate")).alias("value"))
    docs.write.mode("append").text(out + "/collection")
    return accepted.select("page_id", "position", "topic", "author", "joined_date")


def crawl_board_collection(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Topic items and post items of the parents board, appended to one
    JSON-lines collection: topics as {topic}, posts as {author, content}."""
    out = out or work_dir(spark, "crawl_board")
    null = F.lit(None).cast("string")
    topics = _extract(spark, tables_dir, "board_topics", out + "/page_errors").select(
        "page_id", F.lit("topic").alias("kind"), "position", "topic", null.alias("author"), null.alias("content")
    )
    posts = _extract(spark, tables_dir, "board_posts", out + "/post_page_errors").select(
        "page_id", F.lit("post").alias("kind"), "position", null.alias("topic"), "author", "content"
    )
    items = topics.unionByName(posts).checkpoint(eager=True)
    doc = F.when(F.col("kind") == "topic", encode_json("topic")).otherwise(encode_json("author", "content"))
    items.select(doc.alias("value")).write.mode("append").text(out + "/collection")
    return items


def crawl_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links the crawl could not follow: every url linked (thread or
    next-page link) from a stored page with status 200 that has no stored
    copy with status 200.  One row per url: url, linked_from = distinct
    pages linking to it, stored_status = the highest status of its stored
    copies (null when never fetched) - the re-crawl list."""
    pages = table(spark, tables_dir, "forum_pages")
    fetched = pages.where(F.col("http_status") == 200)
    links, _ = extract(fetched, "crawl")
    targets = links.groupBy(F.col("dst_url").alias("url")).agg(F.count_distinct("src_url").alias("linked_from"))
    ok = fetched.select("url").distinct()
    status = pages.groupBy("url").agg(F.max("http_status").alias("stored_status"))
    return (
        targets.join(ok, "url", "left_anti")
        .join(status, "url", "left")
        .select("url", "linked_from", "stored_status")
    )
