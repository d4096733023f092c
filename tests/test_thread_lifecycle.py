"""Thread lifecycle on hand-made posts: re-crawled posts count once, ties
for the busiest author go to the first name, placeholder authors are posts
but not authors, incomplete rows are left out."""

import datetime as dt

from forumlens.plans import posts as jobs
from forumlens.sources.tables import SCHEMAS


def test_thread_lifecycle_odd_rows(spark, tmp_path):
    d1 = dt.datetime(2024, 3, 1, 10)
    d2 = dt.datetime(2024, 3, 2, 23, 59)
    crawl1 = dt.datetime(2024, 4, 1)
    crawl2 = dt.datetime(2024, 4, 2)
    a = "https://techforum.example.test/threads/a.1/"
    b = "https://techforum.example.test/threads/b.2/"
    c = "https://techforum.example.test/threads/c.3/"
    rows = [
        (1, "A", "zed", "hi", "Jan 1, 2020", d1, a, crawl1),
        (1, "A", "zed", "hi (edited)", "Jan 1, 2020", d1, a, crawl2),  # re-crawl of post 1
        (2, "A", "amy", "yo", "Jan 1, 2021", d2, a, crawl1),
        (3, "A", "bob", None, "Jan 1, 2021", d2, a, crawl1),            # no content
        (4, "A", "bob", "x", "Jan 1, 2021", d2, None, crawl1),          # no thread url
        (5, "B", "cat", "one", "Jan 1, 2022", None, b, crawl1),         # no post time
        (6, "B", "cat", "two", "Jan 1, 2022", d1, b, crawl1),
        (7, "B", "dan", "three", "Jan 1, 2022", d1, b, crawl1),
        (None, "B", "eve", "no id", "Jan 1, 2022", d1, b, crawl1),      # cannot be matched
        (8, "B", "Null", "anon", "Jan 1, 2022", d2, b, crawl1),         # placeholder author
        (9, "B", "Null", "anon", "Jan 1, 2022", d2, b, crawl1),
        (10, "B", "Null", "anon", "Jan 1, 2022", d2, b, crawl1),
        (11, "C", "", "only anon", "Jan 1, 2022", d1, c, crawl1),
    ]
    spark.createDataFrame(rows, SCHEMAS["forum_posts"]).write.parquet(str(tmp_path / "forum_posts.parquet"))
    got = {r.thread_url: r.asDict() for r in jobs.thread_lifecycle(spark, str(tmp_path)).collect()}
    assert set(got) == {a, b, c}
    ra, rb, rc = got[a], got[b], got[c]
    assert (ra["posts"], ra["authors"], ra["top_author"], ra["top_author_posts"]) == (2, 2, "amy", 1)
    assert ra["top_author_share"] == 0.5
    assert (ra["first_post"], ra["last_post"], ra["active_days"]) == (d1, d2, 2)
    # the three placeholder posts count as posts, not as a busiest author
    assert (rb["posts"], rb["authors"], rb["top_author"], rb["top_author_posts"]) == (6, 2, "cat", 2)
    assert (rb["first_post"], rb["last_post"], rb["active_days"]) == (d1, d2, 2)
    assert (rc["posts"], rc["authors"], rc["top_author"], rc["top_author_posts"], rc["top_author_share"]) == (
        1, 0, None, None, None)
