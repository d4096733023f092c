"""Results do not depend on how many tasks the shuffles use."""

import pytest

from forumlens.plans import graph, keywords, messages, pages, posts, serving

JOBS = [
    graph.author_ids, graph.author_components, keywords.top_keywords, messages.trending_authors_per_window,
    posts.author_topics, serving.build_entities, posts.thread_lifecycle, pages.thread_depth,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_same_result_with_other_partition_counts(spark, sf0001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = job(spark, sf0001)
            results.append(sorted(map(tuple, df.collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
