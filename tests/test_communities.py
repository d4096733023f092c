"""Author communities against a plain Louvain run, and topic suggestions
against the most popular topics."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from forumlens.plans.graph import author_communities


def links_of(members):
    """Weights of linked pairs from {(topic, id)}."""
    topics = defaultdict(set)
    for topic, i in members:
        topics[topic].add(i)
    return Counter(pair for ids in topics.values() for pair in combinations(sorted(ids), 2))


def modularity(links, group):
    total, inside, degree = sum(links.values()), 0, Counter()
    for (a, b), w in links.items():
        inside += w * (group[a] == group[b])
        degree[group[a]] += w
        degree[group[b]] += w
    return inside / total - sum((d / 2 / total) ** 2 for d in degree.values())


def plain_louvain(links, nodes):
    """{node: group}: one node moves at a time, then groups become nodes."""
    of_node = {n: n for n in nodes}
    total = 2 * sum(links.values())
    while True:
        near, degree = defaultdict(Counter), Counter()
        for (a, b), w in links.items():
            degree[a] += w
            degree[b] += w
            if a != b:
                near[a][b] += w
                near[b][a] += w
        group = {n: n for n in set(of_node.values())}
        size, moved, any_moved = Counter(degree), True, False
        while moved:
            moved = False
            for n in sorted(group):
                to = Counter({group[n]: 0})
                for m, w in near[n].items():
                    to[group[m]] += w
                size[group[n]] -= degree[n]
                gain = {g: w - degree[n] * size[g] / total for g, w in to.items()}
                best = max(gain, key=gain.get)
                if gain[best] > gain[group[n]] + 1e-9:
                    group[n], moved, any_moved = best, True, True
                size[group[n]] += degree[n]
        of_node = {n: group[g] for n, g in of_node.items()}
        if not any_moved:
            return of_node
        merged = Counter()
        for (a, b), w in links.items():
            merged[tuple(sorted((group[a], group[b])))] += w
        links = merged


def test_forum_communities_are_as_good_as_louvains(spark, sf001, tmp_path):
    groups = dict(map(tuple, author_communities(spark, sf001, str(tmp_path)).collect()))
    posts = spark.read.parquet(os.path.join(sf001, "forum_posts.parquet")).where(
        "topic is not null and author not in ('', 'Null') and content is not null")
    links = links_of({tuple(r) for r in posts.select("topic", "author").distinct().collect()})
    assert groups.keys() == {r[0] for r in posts.select("author").distinct().collect()}
    members = defaultdict(set)
    for author, name in groups.items():
        members[name].add(author)
    assert all(name == min(authors) for name, authors in members.items())
    assert modularity(links, groups) >= 0.95 * modularity(links, plain_louvain(links, groups))
    words = spark.read.parquet(str(tmp_path / "keywords"))
    assert words.groupBy("community").count().agg(F.max("count")).first()[0] == 20


def plain_related(known, k):
    authors = defaultdict(set)
    for author, topic in known:
        authors[topic].add(author)
    out = set()
    for t, mine in authors.items():
        rated = sorted((-len(mine & a) / len(mine | a), o, len(mine & a)) for o, a in authors.items() if o != t and mine & a)
        out |= {(t, n, o, shared, -s) for n, (s, o, shared) in enumerate(rated[:k], 1)}
    return out
