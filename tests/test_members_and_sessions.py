"""Members, visits, topic words and stored posts, mostly on small rows made up for these tests."""

import datetime as dt
import math

from forumlens.operators.keywords import busy_topics, topic_keywords, topic_words
from forumlens.plans import members, posts, stream_jobs
from forumlens.streaming import windows
from pyspark.sql import functions as F


def test_join_dates(spark):
    texts = {
        "Mar 5, 2008": dt.date(2008, 3, 5), "05 Mar 2008": dt.date(2008, 3, 5), "Feb 29, 2008": dt.date(2008, 2, 29),
        "Feb 29, 2007": None, "Yesterday": None, "": None, "mar 5, 2008": None, "Mar 5, 2008\n": None, "Mar 0, 2008": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = {r.t: r.d for r in rows.select("t", members.join_date(F.col("t")).alias("d")).collect()}
    assert got == texts | {None: None}


def test_members_of_both_sources(spark):
    posts = spark.createDataFrame(
        [("ann", "Mar 5, 2008", 1), ("ann", "Yesterday", 1), ("ann", None, None), ("Null", "Mar 5, 2008", 2), (None, None, 3)],
        "author string, joined_date string, post_id long")
    docs = spark.createDataFrame([("ann", "4 Mar 2008", "{1}"), ("bob", None, "{2}"), ("bob", None, "{2}")],
                                 "author string, joined_date string, body string")
    got = sorted(tuple(r) for r in members.members(posts, docs).collect())
    assert got == [("ann", dt.date(2008, 3, 4), 1, 1), ("bob", None, 0, 1)]


def test_sessions_end_after_a_pause_of_more_than_thirty_minutes(spark):
    noon = dt.datetime(2024, 3, 1, 12)
    minutes = [0, 30, 60, 90.0001, 120, 500]
    rows = [("ann", noon + dt.timedelta(minutes=m)) for m in minutes] + [("bob", noon)]
    got = windows.sessions(spark.createDataFrame(rows[::-1], "author string, ts timestamp"), "author")
    assert sorted((r.author, (r.session_start - noon).total_seconds() // 60, r.posts) for r in got.collect()) == [
        ("ann", 0, 3), ("ann", 90, 2), ("ann", 500, 1), ("bob", 0, 1)]


def test_topic_keywords_leave_out_words_of_every_topic(spark):
    words = [("a", "all"), ("a", "x"), ("a", "x"), ("a", "w"), ("b", "all"), ("b", "w"), ("c", "all")]
    got = topic_keywords(spark.createDataFrame(words, "topic string, word string"), 1).collect()
    assert sorted((r.topic, r.rank, r.word, r["count"]) for r in got) == [("a", 1, "x", 2), ("b", 1, "w", 1)]


def test_topic_keywords_with_null_topics_and_words(spark):
    words = [(None, "x"), (None, "n"), ("a", "x"), ("a", None), ("a", "y"), ("a", "y"), ("b", "z")]
    got = topic_keywords(spark.createDataFrame(words, "topic string, word string")).collect()
    assert sorted((r.topic, r.rank, r.word, r["count"], round(r.score, 9)) for r in got) == [
        ("a", 1, "y", 2, round(math.log(3) / 2, 9)), ("a", 2, "x", 1, round(math.log(3 / 2) / 4, 9)),
        ("b", 1, "z", 1, round(math.log(3), 9))]


def test_words_of_a_topic_are_counted_without_moving_them(spark):
    posts = spark.createDataFrame([("busy", "The cat, a cat")] * 500 + [(f"quiet {i}", "dog dog it's") for i in range(1500)],
                                  "topic string, content string")
    assert busy_topics(posts) == ["busy"]
    words = topic_words(posts, ["the", "a"])
    counts = words.groupBy("topic", "word").agg(F.sum("times").alias("n"))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Union")]
    assert counts.groupBy("word").agg(F.sum("n"), F.count("*")).orderBy("word").collect() == [
        ("cat", 1000, 1), ("dog", 3000, 1500), ("its", 1500, 1500)]
    places = words.select("topic", F.spark_partition_id()).distinct()
    assert places.count() == 1501


def test_no_posts_have_no_topic_keywords(spark):
    posts = spark.createDataFrame([], "topic string, content string")
    assert topic_keywords(topic_words(posts, ["the"])).isEmpty()


def test_stopped_jobs_resume_without_counting_twice(spark, sf0001, tmp_path):
    for job in (stream_jobs.author_sessions, stream_jobs.live_author_leaderboard):
        out = str(tmp_path / job.__name__)
        once = sorted(job(spark, sf0001, out).collect())
        assert once and sorted(job(spark, sf0001, out).collect()) == once


def test_validation_stores_accepted_and_rejected_posts(spark, odd, tmp_path):
    out = str(tmp_path)
    checked = posts.validate_posts(spark, odd, out)
    accepted, rejected = spark.read.parquet(out + "/clean_posts"), spark.read.parquet(out + "/quarantine")
    assert accepted.count() + rejected.count() == checked.count()
    assert rejected.count() == checked.where("reject_reason IS NOT NULL").count() > 0
    assert accepted.where("topic IS NULL OR topic = '' OR author IS NULL OR author = ''").isEmpty()
