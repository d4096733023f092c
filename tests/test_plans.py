"""Plan checks: Python runs only in page parsing; scans read only the
columns a job needs."""

import re

import pytest

from forumlens.plans import graph, keywords, messages, posts, serving

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = [
    posts.author_activity, posts.author_topics, posts.top_authors, posts.cohort_sizes, posts.latest_post_versions,
    keywords.post_words, keywords.title_tokens, keywords.term_frequencies, keywords.top_keywords,
    keywords.lemmatized_words, keywords.top_cohort_words, keywords.approx_top_words,
    graph.author_graph_edges, graph.co_participant_pairs, graph.author_triangles, graph.author_components,
    messages.decode_post_messages, messages.word_window_counts, messages.trending_authors_per_window,
    messages.latest_leaderboard, serving.post_feed, serving.user_posts_nested,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("job,schema", [
    (posts.author_activity, "struct<post_id:bigint,author:string,joined_date:string>"),
    (messages.latest_leaderboard, "struct<value:binary,msg_time:timestamp>"),
    (keywords.post_words, "struct<post_id:bigint,content:string>"),
], ids=lambda x: getattr(x, "__name__", "schema"))
def test_scan_reads_only_needed_columns(spark, sf0001, job, schema):
    plan = _plan(job(spark, sf0001))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) == [schema]
