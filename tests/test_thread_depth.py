"""Thread depth against a plain Python count over the stored pages, and the
url rules on hand-made odd rows."""

import datetime as dt
from urllib.parse import parse_qs, urlsplit

import pytest

from forumlens.operators import crawl
from forumlens.plans import pages as pp
from forumlens.sources.tables import read_table


def _thread_key(url):
    """(thread_url, layout, page_no) by plain url parsing, or None."""
    if url is None:
        return None
    parts = urlsplit(url)
    segs = parts.path.split("/")
    if parts.path.startswith("/threads/") and not parts.query and not parts.fragment:
        # /threads/<slug>/ or /threads/<slug>/page-N
        if len(segs) == 4 and segs[2] and segs[3] == "":
            return f"{parts.scheme}://{parts.netloc}/threads/{segs[2]}/", "techforum", 1
        if len(segs) == 4 and segs[2] and segs[3].startswith("page-") and segs[3][5:].isdigit():
            return f"{parts.scheme}://{parts.netloc}/threads/{segs[2]}/", "techforum", int(segs[3][5:])
        return None
    if parts.path == "/viewtopic.php" and not parts.fragment:
        q = parse_qs(parts.query, keep_blank_values=True)
        keys = parts.query.split("&")
        if not keys[0].startswith("t=") or not q.get("t", [""])[0].isdigit() or len(q["t"]) != 1:
            return None
        base = f"{parts.scheme}://{parts.netloc}/viewtopic.php?{keys[0]}"
        if len(keys) == 1:
            return base, "board", 1
        if len(keys) == 2 and keys[1].startswith("start=") and keys[1][6:].isdigit():
            return base, "board", int(keys[1][6:]) // 10 + 1
    return None


def _brute_force(page_rows, post_page_ids):
    posts_on = {}
    for pid in post_page_ids:
        posts_on[pid] = posts_on.get(pid, 0) + 1
    latest = {}
    for r in page_rows:
        key = _thread_key(r.url) if r.http_status == 200 else None
        if key is None:
            continue
        order = (r.fetched_at, r.page_id)
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, r.page_id)
    out = {}
    for (thread, layout, page_no), (_, pid) in latest.items():
        n, last, posts = out.get((thread, layout), (0, 0, 0))
        out[(thread, layout)] = (n + 1, max(last, page_no), posts + posts_on.get(pid, 0))
    return {k: (n, last, last - n, posts) for k, (n, last, posts) in out.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_thread_depth_matches_plain_count(spark, data_root, folder):
    import os

    tables = os.path.join(data_root, folder)
    pages = read_table(spark, tables, "forum_pages").select("page_id", "url", "fetched_at", "http_status").collect()
    post_ids = [r.page_id for r in pp.thread_posts_from_pages(spark, tables).select("page_id").collect()]
    post_ids += [r.page_id for r in pp.board_posts_from_pages(spark, tables).select("page_id").collect()]
    want = _brute_force(pages, post_ids)
    got = {
        (r.thread_url, r.layout): (r.pages, r.last_page, r.missing_pages, r.posts)
        for r in pp.thread_depth(spark, tables).collect()
    }
    assert want
    assert got == want


def test_thread_depth_odd_rows(spark):
    t0 = dt.datetime(2024, 1, 1)
    later = dt.datetime(2024, 1, 2)
    tf = "https://techforum.example.test/threads/x.1/"
    bd = "https://parents.example.test/viewtopic.php?t=5"
    rows = [
        (1, tf, t0, 200),
        (2, tf, later, 200),               # re-fetch: the later copy counts
        (3, tf + "page-1", t0, 200),       # page 1 under a second url: kept once
        (4, tf + "page-4", t0, 200),       # pages 2 and 3 were never stored
        (5, tf + "page-2", t0, 404),       # not stored
        (6, bd + "&start=20", t0, 200),    # third page of the topic
        (7, "https://techforum.example.test/forums/news.2/", t0, 200),  # listing
        (8, None, t0, 200),
        (9, bd + "&start=20", t0, 503),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, http_status int")
    posts = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (4,), (4,), (6,), (5,)], "page_id long")
    got = {r.thread_url: r.asDict() for r in crawl.thread_depth(crawl.thread_pages(pages), posts).collect()}
    assert set(got) == {tf, bd}
    # page 1: the latest of ids 1, 2 and 3 (id 3 at t0 is older than id 2)
    assert (got[tf]["pages"], got[tf]["last_page"], got[tf]["missing_pages"], got[tf]["posts"]) == (2, 4, 2, 4)
    assert (got[bd]["layout"], got[bd]["pages"], got[bd]["last_page"], got[bd]["missing_pages"], got[bd]["posts"]) == (
        "board", 1, 3, 2, 1)
