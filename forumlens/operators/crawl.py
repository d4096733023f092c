"""Reach of a crawl over stored pages: breadth-first depth of every page
reachable from seed urls through thread and next-page links.

Depth comes from long chains of next-page links.  A table of jumps, made by
doubling, leads 1, 2, 4, 8 ... links along them, so a thread of thousands of
pages takes a dozen joins.  Rounds are needed only for changes between chains,
as from a listing to its threads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.sizing import maybe_broadcast
from forumlens.session import checkpoint_root

# Seed urls: page 1 of a techforum board listing, or of a parents-board forum.
TECHFORUM_LISTING = r"^[a-z][a-z0-9+.-]*://[^/?#]+/forums/[^/?#]+\.[0-9]+/$"
BOARD_LISTING = r"^[a-z][a-z0-9+.-]*://[^/?#]+/viewforum\.php\?f=[0-9]+$"


def listing_seeds(urls: DataFrame) -> DataFrame:
    """(url) of stored listing start pages."""
    return urls.where(F.col("url").rlike(TECHFORUM_LISTING) | F.col("url").rlike(BOARD_LISTING)).select("url").distinct()


def _shortest(found: DataFrame) -> DataFrame:
    return found.groupBy("url").agg(F.min("depth").alias("depth"))


def _jumps(edges: DataFrame) -> list[DataFrame]:
    """(url, next) tables: where 1, 2, 4 ... links lead that are the last one of their page."""
    step = edges.groupBy("url").agg(F.max_by("next", F.struct("position", "next")).alias("next")).where("url <> next").checkpoint()
    tables, pages, length = [], step.count(), 1
    while length <= pages and not step.isEmpty():
        tables.append(maybe_broadcast(step))
        further = step.select(F.col("url").alias("_from"), F.col("next").alias("url")).join(tables[-1], "url")
        step = further.select(F.col("_from").alias("url"), "next").where("url <> next").checkpoint()
        length *= 2
    return tables


def reachable(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(url, depth) of every url reachable from ``seeds`` over ``links``
    (src_url, dst_url), with the smallest number of links needed.

    If the links have a ``position`` in their page, the last of each page is
    the one that chains follow; it should be the next-page link.
    """
    checkpoint_root(seeds.sparkSession)
    position = F.max("position") if "position" in links.columns else F.lit(0)
    edges = links.groupBy(F.col("src_url").alias("url"), F.col("dst_url").alias("next")).agg(position.alias("position")).checkpoint()
    jumps = _jumps(edges)
    edges = maybe_broadcast(edges.select("url", "next"))

    def better(found: DataFrame, than: DataFrame) -> DataFrame:
        """Urls found for the first time, or nearer than before."""
        known = than.select("url", F.col("depth").alias("_before"))
        return found.join(known, "url", "left").where("_before is null or depth < _before").select("url", "depth")

    heads = seeds.select("url").distinct().withColumn("depth", F.lit(0)).checkpoint()
    visited = heads.limit(0)
    while not heads.isEmpty():
        found = heads
        for k, jump in enumerate(jumps):
            ahead = found.join(jump, "url").select(F.col("next").alias("url"), (F.col("depth") + (1 << k)).alias("depth"))
            found = _shortest(found.unionByName(ahead)).checkpoint()
        new = better(found, visited).checkpoint()
        visited = _shortest(visited.unionByName(new)).checkpoint()
        onward = new.join(edges, "url").select(F.col("next").alias("url"), (F.col("depth") + 1).alias("depth"))
        heads = better(_shortest(onward), visited).checkpoint()
    return visited


# Thread pages of the two layouts: group 1 is the thread's first-page url,
# group 2 the optional page suffix (a page number, or a post offset).
TECHFORUM_THREAD_PAGE = r"^([a-z][a-z0-9+.-]*://[^/?#]+/threads/[^/?#]+/)(?:page-([0-9]+))?$"
BOARD_THREAD_PAGE = r"^([a-z][a-z0-9+.-]*://[^/?#]+/viewtopic\.php\?t=[0-9]+)(?:&start=([0-9]+))?$"


def thread_pages(pages: DataFrame, board_page_size: int = 10) -> DataFrame:
    """(page_id, thread_url, layout, page_no) of the stored thread pages.

    Only fetches with status 200 count; a page fetched more than once (or
    stored under two urls of the same page number) is kept once, as its
    latest fetch.  Parents-board pages carry a post offset, turned into a
    page number by the board's page size.
    """
    ok = pages.where(F.col("http_status") == 200).select("page_id", "url", "fetched_at")
    tf = F.col("url").rlike(TECHFORUM_THREAD_PAGE)
    bd = F.col("url").rlike(BOARD_THREAD_PAGE)
    tf_page = F.regexp_extract("url", TECHFORUM_THREAD_PAGE, 2)
    bd_start = F.regexp_extract("url", BOARD_THREAD_PAGE, 2)
    keyed = ok.where(tf | bd).select(
        "page_id",
        "fetched_at",
        F.when(tf, F.regexp_extract("url", TECHFORUM_THREAD_PAGE, 1))
        .otherwise(F.regexp_extract("url", BOARD_THREAD_PAGE, 1)).alias("thread_url"),
        F.when(tf, F.lit("techforum")).otherwise(F.lit("board")).alias("layout"),
        F.when(tf, F.when(tf_page == "", F.lit(1)).otherwise(tf_page.cast("int")))
        .otherwise(F.when(bd_start == "", F.lit(1))
                   .otherwise(F.floor(bd_start.cast("long") / board_page_size).cast("int") + 1))
        .alias("page_no"),
    )
    return keyed.groupBy("thread_url", "layout", "page_no").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )


def thread_depth(pages: DataFrame, post_pages: DataFrame) -> DataFrame:
    """(thread_url, layout, pages, last_page, missing_pages, posts) per thread.

    ``pages`` is :func:`thread_pages`; ``post_pages`` has one row per
    extracted post with its ``page_id``.  ``pages`` counts the stored page
    numbers, ``missing_pages`` those below the highest stored one that were
    never stored (the crawl's gaps), and ``posts`` the posts of the kept
    copies.  Post counts are combined per page before the join and per
    thread before the final shuffle, so a huge thread is summed map-side.
    """
    per_page = post_pages.groupBy("page_id").agg(F.count(F.lit(1)).alias("_posts"))
    rows = pages.join(per_page, "page_id", "left")
    agg = rows.groupBy("thread_url", "layout").agg(
        F.count(F.lit(1)).alias("pages"),
        F.max("page_no").alias("last_page"),
        F.sum(F.coalesce("_posts", F.lit(0))).alias("posts"),
    )
    return agg.select(
        "thread_url", "layout", "pages", "last_page",
        (F.col("last_page") - F.col("pages")).cast("int").alias("missing_pages"),
        F.col("posts").cast("bigint").alias("posts"),
    )
