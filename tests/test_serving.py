"""Serving-model jobs on small made-up tables, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from forumlens.operators import serving
from forumlens.sources import store as st

USERS = [(1, "ann"), (2, " bob"), (3, "ann")]
TOPICS = [(10, "GPUs"), (11, "GPUs")]
POSTS = [(100, "hi", 10, 1), (101, "yo", 11, 3), (102, "  ", 10, 9), (103, "x", 99, 2), (104, "z", 10, 1)]


def _tables(spark):
    users = spark.createDataFrame(USERS, "user_id long, name string")
    topics = spark.createDataFrame(TOPICS, "topic_id long, name string")
    posts = spark.createDataFrame(POSTS, "post_id long, content string, topic_id long, user_id long")
    return users, topics, posts


def test_feed_and_participants(spark):
    users, topics, posts = _tables(spark)
    feed = sorted(tuple(r) for r in serving.post_feed(posts, users, topics).collect())
    assert feed == [(100, "GPUs", "ann", "hi"), (101, "GPUs", "ann", "yo"), (104, "GPUs", "ann", "z")]
    parts = sorted(tuple(r) for r in serving.topic_participants(posts, users, topics).collect())
    assert parts == [(10, "GPUs", 1, "ann", 2), (11, "GPUs", 3, "ann", 1)]


def test_nested_and_counts(spark):
    users, topics, posts = _tables(spark)
    nested = {r.user_id: [p.post_id for p in r.posts] for r in serving.nest_posts(users, posts, "user_id", ["topic_id", "content"]).collect()}
    assert nested == {1: [100, 104], 2: [103], 3: [101]}
    counts = sorted(tuple(r) for r in serving.post_counts(users, posts).collect())
    assert counts == [(1, "ann", 2), (2, " bob", 1), (3, "ann", 1)]


def test_submissions(spark):
    users, topics, posts = _tables(spark)
    t0 = dt.datetime(2024, 1, 1, 12, 0, 0)
    subs = spark.createDataFrame([
        (1, 1, 10, "  hello ", t0),
        (2, 1, 10, "  hello ", t0 + dt.timedelta(seconds=3)),  # a double submission
        (3, None, 10, "x", t0),
        (4, 2, 55, "x", t0),
        (5, 2, 11, " \t ", t0),
        (6, 7, None, None, t0),
    ], "submission_id long, user_id long, topic_id long, content string, submitted_at timestamp")
    checked = serving.check_submissions(subs, users, topics)
    reasons = {r.submission_id: r.reject_reason for r in checked.collect()}
    assert reasons == {1: None, 2: None, 3: "user", 4: "topic", 5: "content", 6: "user"}
    accepted = serving.accept(checked, F.lit(104))
    assert sorted((r.submission_id, r.post_id, r.content) for r in accepted.collect()) == [(1, 105, "hello"), (2, 106, "hello")]


def test_cascade(spark):
    _, _, posts = _tables(spark)
    removals = spark.createDataFrame([(1, 1, None), (2, None, 11), (3, 1, None), (4, 42, None)], "removal_id long, user_id long, topic_id long")
    kept = sorted(r.post_id for r in serving.cascade_delete(posts, removals).collect())
    assert kept == [102, 103]


def test_published_versions_replace_whole_table(spark, tmp_path):
    users, _, posts = _tables(spark)
    store = str(tmp_path / "store")
    st.publish_version(serving.post_counts(users, posts), store, "post_count")
    st.publish_version(serving.post_counts(users.where("user_id < 3"), posts), store, "post_count")
    assert sorted(r.user_id for r in st.read_current(spark, store, "post_count").collect()) == [1, 2]


def test_read_entities(spark, tmp_path):
    users, _, _ = _tables(spark)
    store = str(tmp_path / "store")
    st.write_table(users, store, "user")
    assert sorted(r.name for r in st.read_entities(spark, store, "user", ["name"]).collect()) == [" bob", "ann", "ann"]
