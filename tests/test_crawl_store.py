"""Merging crawls into the store, on rows made up for the tests."""

import datetime as dt

import pytest

from forumlens.plans import serving
from forumlens.plans.crawl_store import load_crawl_into_store
from forumlens.sources import store as st

POSTS = "post_id bigint, topic string, author string, content string, joined_date string, ts timestamp, thread_url string, crawled_at timestamp"
DAY = dt.datetime(2024, 3, 4)


def crawl(spark, folder, rows):
    """A folder with a crawl of ``rows`` (post_id, topic, author, content, days) and a small store."""
    posts = [(i, t, a, c, None, None, "u", DAY + dt.timedelta(days=d)) for i, t, a, c, d in rows]
    spark.createDataFrame(posts, POSTS).write.parquet(f"{folder}/forum_posts.parquet")
    spark.createDataFrame([(5, "ann"), (3, "ann"), (9, "bob")], "user_id bigint, name string").write.parquet(f"{folder}/forum_users.parquet")
    spark.createDataFrame([(2, "T")], "topic_id bigint, name string").write.parquet(f"{folder}/forum_topics.parquet")
    stored = [(7, "form post", 2, 9)]
    spark.createDataFrame(stored, "post_id bigint, content string, topic_id bigint, user_id bigint").write.parquet(f"{folder}/topic_posts.parquet")
    spark.createDataFrame([], "removal_id bigint, user_id bigint, topic_id bigint, removed_at timestamp").write.parquet(f"{folder}/removals.parquet")
    return str(folder)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_crawls_merge_once_and_newer_versions_replace(spark, tmp_path):
    store = str(tmp_path / "store")
    first = crawl(spark, tmp_path / "a", [
        (1, "T", "ann", "old", 0), (1, "T", "ann", "new", 1), (2, "B", "zoe", "x", 0), (3, "A", "cat", "y", 0), (3, "A", "bob", "y", 0),
        (None, "T", "ann", "no id", 0), (4, "T", "Null", "nobody", 0), (5, None, "ann", "no topic", 0)])
    expected = [(1, 3, 2, "new"), (2, 10, 4, "x"), (3, 9, 3, "y")]
    assert rows(load_crawl_into_store(spark, first, store)) == expected
    path = st.current_path(spark, store, "topic_posts")
    assert rows(load_crawl_into_store(spark, first, store)) == expected
    assert st.current_path(spark, store, "topic_posts") == path
    assert rows(st.read_current(spark, store, "forum_users")) == [(3, "ann"), (5, "ann"), (9, "bob"), (10, "zoe")]

    second = crawl(spark, tmp_path / "b", [(1, "T", "ann", "older", 0), (2, "C", "zoe", "edited", 2), (8, "A", "ann", "z", 2)])
    assert rows(load_crawl_into_store(spark, second, store)) == [(1, 3, 2, "new"), (2, 10, 5, "edited"), (3, 9, 3, "y"), (8, 3, 3, "z")]
    posts = {r["post_id"]: (r["source_post_id"], r["content"]) for r in st.read_current(spark, store, "topic_posts").collect()}
    assert posts == {7: (None, "form post"), 8: (1, "new"), 9: (2, "edited"), 10: (3, "y"), 11: (8, "z")}
    assert serving.cascade_removals(spark, second, store).columns == ["post_id", "content", "topic_id", "user_id", "source_post_id", "source_crawled_at"]


def test_tables_published_together_appear_together(spark, tmp_path, monkeypatch):
    store, one = str(tmp_path), spark.range(1)
    st.publish_version(one, store, "a")
    st.publish_together({"a": spark.range(2), "b": spark.range(2)}, store)
    create = st._create_file

    def stopped(session, folder, name):
        if name.startswith(st.COMPLETE):
            raise RuntimeError("stopped")
        create(session, folder, name)

    monkeypatch.setattr(st, "_create_file", stopped)
    with pytest.raises(RuntimeError):
        st.publish_together({"a": spark.range(3), "b": spark.range(3)}, store)
    assert [st.read_current(spark, store, t).count() for t in "ab"] == [2, 2]
