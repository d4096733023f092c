"""Extraction and crawl jobs on the given page table: post counts against a
plain text scan of the html, and exact round trips of what the crawl jobs
publish and store."""

import json
import re

from pyspark.sql import functions as F

from forumlens.plans import pages as pp
from forumlens.sources.tables import read_table


def _pages(spark, tables):
    rows = read_table(spark, tables, "forum_pages").select("page_id", "html").collect()
    return {r.page_id: r.html for r in rows if r.html is not None and "</html>" in r.html}


def _per_page(df):
    return {r.page_id: r.n for r in df.groupBy("page_id").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_post_counts_match_markup(spark, sf001):
    html = _pages(spark, sf001)
    thread = re.compile(r'<article\b[^>]*\bdata-content="post')
    member = re.compile(r'<article\b[^>]*\bclass="message message--post')
    raw = re.compile(r'<article\b[^>]*\bclass="message message--post js-post js-inlineModContainer  "')
    for fn, pattern in ((pp.thread_posts_from_pages, thread), (pp.member_posts_from_pages, member),
                        (pp.raw_thread_posts_from_pages, raw)):
        want = {pid: len(pattern.findall(h)) for pid, h in html.items()}
        want = {k: v for k, v in want.items() if v}
        assert _per_page(fn(spark, sf001)) == want


def test_positions_are_consecutive(spark, sf001):
    df = pp.thread_posts_from_pages(spark, sf001)
    bad = df.groupBy("page_id").agg(F.min("position").alias("lo"), F.max("position").alias("hi"), F.count(F.lit(1)).alias("n"))
    assert bad.where((F.col("lo") != 1) | (F.col("hi") != F.col("n"))).count() == 0


def test_published_messages_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "crawl")
    published = pp.crawl_publish_posts(spark, sf001, out=out)
    posts = pp.thread_posts_from_pages(spark, sf001)
    valid = posts.where((F.col("topic") != "") & (F.col("author") != ""))
    back = {(r.page_id, r.position): tuple(json.loads(r.value).items()) for r in published.collect()}
    want = {(r.page_id, r.position): (("topic", r.topic), ("author", r.author), ("content", r.content)) for r in valid.collect()}
    assert back == want
    lines = spark.read.text(out + "/post_stream").count()
    assert lines == len(want)
    rejected = spark.read.parquet(out + "/rejected")
    assert rejected.count() + len(want) == posts.count()


def test_member_documents_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "members")
    rows = pp.crawl_member_collection(spark, sf001, out=out).collect()
    docs = [json.loads(r.value) for r in spark.read.text(out + "/collection").collect()]
    assert sorted(tuple(d.items()) for d in docs) == sorted(
        (("topic", r.topic), ("author", r.author), ("joinedDate", r.joined_date)) for r in rows
    )


def test_crawl_gaps_match_brute_force(spark, sf001):
    from forumlens.operators.extract import extract

    pages = read_table(spark, sf001, "forum_pages")
    rows = pages.select("url", "http_status").collect()
    ok = {r.url for r in rows if r.http_status == 200}
    status = {}
    for r in rows:
        status[r.url] = max(status.get(r.url, r.http_status), r.http_status)
    links = extract(pages.where(F.col("http_status") == 200), "crawl")[0].collect()
    sources = {}
    for r in links:
        sources.setdefault(r.dst_url, set()).add(r.src_url)
    want = {u: (len(s), status.get(u)) for u, s in sources.items() if u not in ok}
    got = {r.url: (r.linked_from, r.stored_status) for r in pp.crawl_gaps(spark, sf001).collect()}
    assert got == want
    assert want
