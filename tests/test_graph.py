"""The author graph against brute force on small made-up post sets."""

import itertools
import random

import pytest

from forumlens.operators import graph, links
from forumlens.operators.ids import rank_ids
from forumlens.plans.graph import AuthorGraph, _component_summary, _graph_summary

SCHEMA = "topic string, author string, content string"


def _posts(seed, n_posts=120, n_authors=25, n_topics=12):
    rng = random.Random(seed)
    rows = []
    for _ in range(n_posts):
        rows.append((f"t{rng.randrange(n_topics)}", f"user {rng.randrange(n_authors)}", "text"))
    rows += [("t0", None, "x"), (None, "user 1", "x"), ("t1", "user 2", None), ("T0", "loner", ""),
             ("t3 ", "user 3 ", "x"), ("t2", "user 2", "x"), ("t2", "user 2", "x")]
    return rows


def _brute(rows):
    complete = [(t, a) for t, a, c in rows if t is not None and a is not None and c is not None]
    authors = sorted({a for _, a in complete})
    ids = {a: i for i, a in enumerate(authors)}
    by_topic = {}
    for t, a in complete:
        by_topic.setdefault(t, set()).add(ids[a])
    edges = {(max(x, y), min(x, y)) for members in by_topic.values() for x in members for y in members}
    parent = list(range(len(authors)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        rs, rd = find(s), find(d)
        if rs != rd:
            parent[max(rs, rd)] = min(rs, rd)
    comp = {}
    for v in range(len(authors)):
        members = [u for u in range(len(authors)) if find(u) == find(v)]
        comp[v] = min(members)
    adj = {v: set() for v in range(len(authors))}
    for s, d in edges:
        if s != d:
            adj[s].add(d)
            adj[d].add(s)
    tri = {v: 0 for v in adj}
    for x, y, z in itertools.combinations(range(len(authors)), 3):
        if y in adj[x] and z in adj[x] and z in adj[y]:
            for v in (x, y, z):
                tri[v] += 1
    return ids, edges, comp, tri


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_graph_matches_brute_force(spark, seed):
    rows = _posts(seed, n_authors=10 + 10 * seed)
    ids, edges, comp, tri = _brute(rows)
    g = AuthorGraph(spark.createDataFrame(rows, SCHEMA))
    assert {r.author: r.id for r in g.vertices.collect()} == ids
    assert {(r.src, r.dst) for r in g.edges.collect()} == edges
    assert g.edges.count() == len(edges)
    assert {r.id: r.component for r in g.components().collect()} == comp
    assert {r.id: r.num_of_triangles for r in g.triangles().collect()} == tri
    pairs = graph.ordered_pairs(g.edges).count()
    assert pairs == 2 * len(edges) - len(ids)


def test_salted_pairs_equal_plain_pairs(spark):
    rows = _posts(5, n_posts=300, n_authors=40, n_topics=3)
    g = AuthorGraph(spark.createDataFrame(rows, SCHEMA))
    plain = {(r.src, r.dst) for r in graph.canonical_edges(g.members).collect()}
    salted = {(r.src, r.dst) for r in graph.canonical_edges(g.members, bucket_size=3).collect()}
    assert plain == salted


def test_components_of_a_long_chain(spark):
    # A path 0-1-2-...-199 through two-author topics: one component.
    rows = [(f"t{i}", f"a{i:03d}", "x") for i in range(200)] + [(f"t{i}", f"a{i + 1:03d}", "x") for i in range(199)]
    g = AuthorGraph(spark.createDataFrame(rows, SCHEMA))
    comps = g.components()
    assert {r.component for r in comps.collect()} == {0}
    summary = _component_summary(comps).first()
    assert (summary.components, summary.largest, summary.in_focus, summary.outside_focus) == (1, 200, 200, 0)


def test_rank_ids_across_many_partitions(spark):
    names = [f"n{i:05d}" for i in range(3000)]
    random.Random(0).shuffle(names)
    df = spark.createDataFrame([(n,) for n in names + names[:100] + [None]], "name string").repartition(13)
    ids = rank_ids(df, "name", partitions=7)
    got = sorted((r.name, r.id) for r in ids.collect())
    assert got == [(n, i) for i, n in enumerate(sorted(names))]


def test_empty_graph(spark):
    g = AuthorGraph(spark.createDataFrame([], SCHEMA))
    assert g.vertices.count() == 0 and g.edges.count() == 0
    s = _component_summary(g.components()).first()
    assert tuple(s) == (0, 0, 0, 0)
    assert graph.sampled_triangle_estimate(g.edges).first().triangles_est == 0.0


def test_links_and_triangles_of_a_topic_where_everybody_writes(spark):
    # 4,000 authors share a topic: 8 million pairs and 11 billion triangles.
    rows = [("hello", f"a{i:04d}", "x") for i in range(4000)] + [("few", a, "x") for a in ("a0000", "b", "c")]
    g = AuthorGraph(spark.createDataFrame(rows, SCHEMA))
    inside = 3999 * 3998 // 2
    found = {r.author: r.num_of_triangles for r in g.triangles().collect()}
    assert (found.pop("a0000"), found.pop("b"), found.pop("c")) == (inside + 1, 1, 1) and set(found.values()) == {inside}
    pairs = 4000 * 3999 // 2 + 3
    assert tuple(_graph_summary(g).first()) == (4002, 2 * pairs + 4002, pairs + 4002)
    assert g.links.triangle_estimate(1000, 1).first()[0] == pytest.approx(4000 * inside / 3 + 1)


@pytest.mark.parametrize("large", [0, 2])
def test_triangles_of_small_links_in_several_tasks(spark, monkeypatch, large):
    monkeypatch.setattr(graph, "LARGE_TOPICS", large)
    monkeypatch.setattr(links, "LARGE_TOPICS", large)
    monkeypatch.setattr(links, "TASK_LINKS", 100)
    monkeypatch.setattr(links, "WEDGES", 50)
    rows = _posts(7, n_posts=200, n_authors=40, n_topics=25)
    _, edges, _, tri = _brute(rows)
    g = AuthorGraph(spark.createDataFrame(rows, SCHEMA))
    assert {r.id: r.num_of_triangles for r in g.triangles().collect()} == tri
    assert sorted(map(tuple, g.edges.collect())) == sorted(edges)
    assert _graph_summary(g).first().canonical_edges == len(edges)
