"""Crawl reach against a plain breadth-first search, and the estimating jobs
against exact counts on the given tables."""

from collections import deque

from pyspark.sql import functions as F

from forumlens.functions.text import content_words
from forumlens.operators import crawl
from forumlens.operators.clean import drop_incomplete
from forumlens.operators.extract import extract
from forumlens.operators.keywords import approx_top_words, word_counts
from forumlens.plans import graph as gp
from forumlens.plans import keywords as kp
from forumlens.plans import messages as mp
from forumlens.plans import pages as pp
from forumlens.plans.common import stop_list
from forumlens.sources.tables import read_table


def test_crawl_reach_matches_bfs(spark, sf001):
    pages = read_table(spark, sf001, "forum_pages")
    fetched = pages.where(F.col("http_status") == 200)
    links = extract(fetched, "links")[0].select("src_url", "dst_url").unionByName(
        extract(fetched, "next")[0].select("src_url", "dst_url")
    ).collect()
    urls = [r.url for r in pages.select("url").collect()]
    stored = {r.url for r in fetched.select("url").collect()}
    seeds = {r.url for r in crawl.listing_seeds(pages.select("url")).collect()}
    assert seeds
    adj = {}
    for r in links:
        adj.setdefault(r.src_url, []).append(r.dst_url)
    depth = {s: 0 for s in seeds}
    queue = deque(seeds)
    while queue:
        u = queue.popleft()
        for v in adj.get(u, []):
            if v not in depth:
                depth[v] = depth[u] + 1
                queue.append(v)
    want = {u: d for u, d in depth.items() if u in stored}
    got = {r.url: r.depth for r in pp.crawl_reach(spark, sf001).collect()}
    assert got == want
    assert len(urls) >= len(got)


def test_crawl_reach_takes_the_shortest_way(spark):
    links = spark.createDataFrame([("s", "a"), ("a", "b"), ("b", "c"), ("s", "c"), ("c", "d"), ("x", "y")], "src_url string, dst_url string")
    seeds = spark.createDataFrame([("s",)], "url string")
    got = {r.url: r.depth for r in crawl.reachable(seeds, links).collect()}
    assert got == {"s": 0, "a": 1, "c": 1, "b": 2, "d": 2}


def test_crawl_reach_with_back_links(spark):
    """Back-links to the seed and to earlier pages, a self-loop and cycles
    must not change depths."""
    pairs = [("s", "p1"), ("p1", "p2"), ("p2", "p3"), ("p3", "p4"), ("p4", "p5"), ("p5", "p6"),
             ("p2", "s"), ("p4", "p1"), ("p6", "p6"), ("p6", "p2"), ("s", "t1"), ("t1", "t2"),
             ("t2", "s"), ("p3", "t2"), ("q", "p1")]
    links = spark.createDataFrame(pairs, "src_url string, dst_url string")
    seeds = spark.createDataFrame([("s",)], "url string")
    adj = {}
    for a, b in pairs:
        adj.setdefault(a, []).append(b)
    want = {"s": 0}
    queue = deque(["s"])
    while queue:
        u = queue.popleft()
        for v in adj.get(u, []):
            if v not in want:
                want[v] = want[u] + 1
                queue.append(v)
    got = {r.url: r.depth for r in crawl.reachable(seeds, links).collect()}
    assert got == want


def test_long_chains_take_few_rounds(spark):
    """A listing of 40 pages, each with a thread; one thread has 5,000 pages,
    and one of its pages links back to the start."""
    pairs = [(f"l{i}", f"l{i + 1}", 2) for i in range(39)] + [(f"l{i}", f"t{i}-1", 1) for i in range(40)]
    pairs += [(f"t7-{i}", f"t7-{i + 1}", 1) for i in range(1, 5000)] + [("t7-5000", "l0", 1)]
    links = spark.createDataFrame(pairs, "src_url string, dst_url string, position int")
    got = {r.url: r.depth for r in crawl.reachable(spark.createDataFrame([("l0",)], "url string"), links).collect()}
    assert got == {f"l{i}": i for i in range(40)} | {f"t{i}-1": i + 1 for i in range(40)} | {f"t7-{i}": 7 + i for i in range(1, 5001)}


def test_approx_topic_reach(spark, sf001):
    est = {r.topic: r.authors_est for r in gp.approx_topic_reach(spark, sf001).collect()}
    posts = drop_incomplete(read_table(spark, sf001, "forum_posts"))
    exact = {r.topic: r.n for r in posts.groupBy("topic").agg(F.count_distinct("author").alias("n")).collect()}
    assert set(est) == set(exact)
    good = sum(abs(est[t] - exact[t]) <= 0.05 * exact[t] for t in exact)
    assert good >= 0.95 * len(exact)


def test_approx_window_authors(spark, sf001):
    est = {r.window_start: r.authors_est for r in mp.approx_window_authors(spark, sf001).collect()}
    counts = mp.author_window_counts(spark, sf001).where(F.col("author").isNotNull())
    exact = {r.window_start: r.n for r in counts.groupBy("window_start").agg(F.count(F.lit(1)).alias("n")).collect()}
    good = sum(abs(est.get(w, 0) - n) <= 0.05 * n for w, n in exact.items())
    assert good >= 0.95 * len(exact)


def test_approx_top_words(spark, sf001):
    got = {r.word: r.count_est for r in kp.approx_top_words(spark, sf001).collect()}
    posts = drop_incomplete(read_table(spark, sf001, "forum_posts"))
    exact = {r.word: r["count"] for r in word_counts(content_words(posts, "content", stop_list(spark, sf001))).collect()}
    assert len(got) <= 200
    c200 = sorted(exact.values(), reverse=True)[min(199, len(exact) - 1)]
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.01 * exact[w]
        assert exact[w] >= 0.95 * c200
    for w, c in exact.items():
        if c >= 1.05 * c200:
            assert w in got


def test_sampled_triangle_estimate(spark, sf001):
    g = gp._author_graph(spark, sf001)
    exact = g.triangles().agg(F.sum("num_of_triangles")).first()[0] / 3
    from forumlens.operators.graph import sampled_triangle_estimate

    within = 0
    for seed in range(3):
        est = sampled_triangle_estimate(g.edges, seed=seed).first().triangles_est
        within += abs(est - exact) <= 0.10 * exact
    assert within >= 2
    est = gp.approx_triangle_total(spark, sf001).first().triangles_est
    assert abs(est - exact) <= 0.10 * exact


def test_flat_vocabulary_loses_no_frequent_word(spark):
    """300 words a little above 100,000 others, too close for the sketch to tell apart."""
    words = spark.range(100_000).select(F.explode(F.sequence(F.lit(1), F.when(F.col("id") < 300, 12).otherwise(10))), F.concat(F.lit("w"), "id").alias("word"))
    got = approx_top_words(words.select("word"), k=300).collect()
    assert {(r.word, r.count_est) for r in got} == {(f"w{i}", 12.0) for i in range(300)}
    assert approx_top_words(words.limit(0).select("word")).count() == 0
