"""Community jobs over the author co-participation graph: ids, pairs, edges,
components, triangles, community keywords and profiles."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.dates import utc_date
from forumlens.functions.text import content_words
from forumlens.operators import graph
from forumlens.operators.clean import clean_author
from forumlens.operators.communities import communities
from forumlens.operators.keywords import term_frequencies, top_keywords
from forumlens.operators.links import Links
from forumlens.operators.ranking import top_k_per_group
from forumlens.operators.sizing import maybe_broadcast
from forumlens.plans.common import stop_list, table
from forumlens.session import checkpoint_root, work_dir

COMPLETE_SQL = """
SELECT * FROM forum_posts WHERE topic IS NOT NULL AND author IS NOT NULL AND content IS NOT NULL
"""

AUTHOR_IDS_SQL = f"""
SELECT author, CAST(row_number() OVER (ORDER BY author) - 1 AS BIGINT) AS id
FROM (SELECT DISTINCT author FROM ({COMPLETE_SQL}) c) a
"""

MEMBERS_SQL = f"""
SELECT DISTINCT c.topic, v.id FROM ({COMPLETE_SQL}) c JOIN ({AUTHOR_IDS_SQL}) v USING (author)
"""

AUTHOR_GRAPH_EDGES_SQL = f"""
SELECT DISTINCT a.id AS src, b.id AS dst
FROM ({MEMBERS_SQL}) a JOIN ({MEMBERS_SQL}) b ON a.topic = b.topic AND a.id >= b.id
"""

CO_PARTICIPANT_PAIRS_SQL = f"""
SELECT DISTINCT a.author AS src_author, b.author AS dst_author
FROM (SELECT DISTINCT topic, author FROM ({COMPLETE_SQL}) c) a
JOIN (SELECT DISTINCT topic, author FROM ({COMPLETE_SQL}) c) b ON a.topic = b.topic
"""

GRAPH_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM ({AUTHOR_IDS_SQL}) v) AS authors,
       (SELECT count(*) FROM ({CO_PARTICIPANT_PAIRS_SQL}) p) AS ordered_pairs,
       (SELECT count(*) FROM ({AUTHOR_GRAPH_EDGES_SQL}) e) AS canonical_edges
"""

# Reachability by recursion over the simple edges, then the smallest id.
AUTHOR_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT src AS a, dst AS b FROM ({AUTHOR_GRAPH_EDGES_SQL}) x WHERE src <> dst
  UNION SELECT dst, src FROM ({AUTHOR_GRAPH_EDGES_SQL}) x WHERE src <> dst
), reach(id, r) AS (
  SELECT id, id FROM ({AUTHOR_IDS_SQL}) v
  UNION SELECT reach.id, e.b FROM reach JOIN e ON reach.r = e.a
)
SELECT v.author, v.id, min(reach.r) AS component
FROM ({AUTHOR_IDS_SQL}) v JOIN reach USING (id) GROUP BY v.author, v.id
"""

COMPONENT_SUMMARY_SQL = f"""
WITH c AS ({AUTHOR_COMPONENTS_SQL}), s AS (SELECT component, count(*) AS n FROM c GROUP BY component)
SELECT (SELECT count(*) FROM s) AS components,
       coalesce((SELECT max(n) FROM s), 0) AS largest,
       (SELECT count(*) FROM c WHERE component = 0) AS in_focus,
       (SELECT count(*) FROM c WHERE component <> 0) AS outside_focus
"""

AUTHOR_TRIANGLES_SQL = f"""
WITH e AS (SELECT src, dst FROM ({AUTHOR_GRAPH_EDGES_SQL}) x WHERE src <> dst),
t AS (
  SELECT e1.src AS x, e1.dst AS y, e2.dst AS z
  FROM e e1 JOIN e e2 ON e1.src = e2.src AND e1.dst > e2.dst
  JOIN e e3 ON e3.src = e1.dst AND e3.dst = e2.dst
), corners AS (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t)
SELECT v.author, v.id, CAST(coalesce(c.n, 0) AS BIGINT) AS num_of_triangles
FROM ({AUTHOR_IDS_SQL}) v LEFT JOIN (SELECT id, count(*) AS n FROM corners GROUP BY id) c USING (id)
"""

TRIANGLE_AVERAGE_SQL = f"""
SELECT CAST(coalesce(sum(num_of_triangles), 0) AS BIGINT) AS total, count(*) AS authors,
       CAST(sum(num_of_triangles) AS DOUBLE) / nullif(count(*), 0) AS mean,
       CAST(floor(CAST(sum(num_of_triangles) AS DOUBLE) / nullif(count(*), 0)) AS BIGINT) AS mean_floor
FROM ({AUTHOR_TRIANGLES_SQL}) t
"""

COMPONENT_ACTIVITY_SQL = f"""
WITH c AS ({AUTHOR_COMPONENTS_SQL}),
a AS (SELECT component, count(*) AS authors FROM c GROUP BY component),
p AS (SELECT c.component, count(*) AS posts, count(DISTINCT x.topic) AS topics
      FROM ({COMPLETE_SQL}) x JOIN c USING (author) GROUP BY c.component)
SELECT a.component, a.authors, p.posts, p.topics FROM a JOIN p USING (component)
"""


class AuthorGraph:
    """The vertices and topic memberships of one input, built once and shared
    by the graph queries of a job."""

    def __init__(self, posts: DataFrame):
        self.complete = graph.complete_posts(posts.select("topic", "author", "content"))
        self.vertices = graph.author_ids(self.complete)
        # Materialised once: the pair join reads it on both sides, the star
        # links and sizes once more.
        self.members = graph.topic_members(self.complete, self.vertices).checkpoint(eager=True)

    @property
    def edges(self) -> DataFrame:
        """One row per linked pair, made anew by each reader: there may be far more than posts."""
        return graph.canonical_edges(self.members)

    @cached_property
    def links(self) -> Links:
        return Links(self.members)

    def components(self) -> DataFrame:
        return graph.connected_components(self.vertices, graph.star_links(self.members))

    def triangles(self) -> DataFrame:
        """(author, id, num_of_triangles) for every vertex, 0 when none."""
        return self.vertices.join(self.links.triangle_counts(), "id", "left").select(
            "author", "id", F.coalesce("n", F.lit(0)).cast("bigint").alias("num_of_triangles"))


def _author_graph(spark: SparkSession, tables_dir: str) -> AuthorGraph:
    return AuthorGraph(table(spark, tables_dir, "forum_posts"))


def author_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(author, id): rank of each author of complete posts, from 0."""
    return _author_graph(spark, tables_dir).vertices


def co_participant_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ordered pairs of authors sharing a topic, self-pairs included."""
    posts = table(spark, tables_dir, "forum_posts").select("topic", "author", "content")
    checkpoint_root(spark)
    members = graph.complete_posts(posts).select("topic", F.col("author").alias("id")).distinct()
    return graph.ordered_pairs(graph.canonical_edges(members)).toDF("src_author", "dst_author")


def author_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical integer edges (src >= dst) of the co-participation graph."""
    return _author_graph(spark, tables_dir).edges


def _graph_summary(g: AuthorGraph) -> DataFrame:
    # A link counts at both of its ends, and each author is paired with themselves.
    authors, ends = F.count(F.lit(1)), F.coalesce(F.sum("degree"), F.lit(0))
    return g.links.degrees().agg(
        authors.cast("bigint").alias("authors"),
        (ends + authors).cast("bigint").alias("ordered_pairs"),
        (ends / 2 + authors).cast("bigint").alias("canonical_edges"),
    )


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: authors, ordered pairs and canonical edges."""
    return _graph_summary(_author_graph(spark, tables_dir))


def author_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(author, id, component): the smallest id reachable from each author."""
    return _author_graph(spark, tables_dir).components()


def _component_summary(components: DataFrame, focus: int = 0) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(
        F.count(F.lit(1)).cast("bigint").alias("components"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("largest"),
        F.coalesce(F.sum(F.when(F.col("component") == focus, F.col("n"))), F.lit(0)).cast("bigint").alias("in_focus"),
        F.coalesce(F.sum(F.when(F.col("component") != focus, F.col("n"))), F.lit(0)).cast("bigint").alias("outside_focus"),
    )


def component_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: number of components, largest size, authors in and outside component 0."""
    return _component_summary(author_components(spark, tables_dir))


def author_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(author, id, num_of_triangles) for every author."""
    return _author_graph(spark, tables_dir).triangles()


def _triangle_average(counts: DataFrame) -> DataFrame:
    total = F.coalesce(F.sum("num_of_triangles"), F.lit(0)).cast("bigint")
    n = F.count(F.lit(1))
    mean = F.try_divide(F.sum("num_of_triangles").cast("double"), F.when(n > 0, n))
    return counts.agg(
        total.alias("total"), n.cast("bigint").alias("authors"),
        mean.alias("mean"), F.floor(mean).cast("bigint").alias("mean_floor"),
    )


def triangle_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: triangle total (each counted thrice), authors, mean, floor of mean."""
    return _triangle_average(author_triangles(spark, tables_dir))


def _community_keywords(g: AuthorGraph, components: DataFrame, stop: list[str], k: int) -> DataFrame:
    owner = maybe_broadcast(components.select("author", "component"))
    posts = g.complete.select("author", "content").join(owner, "author")
    words = content_words(posts, "content", stop, keep=["component"])
    counts = words.groupBy("component", "word").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["component"], [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select("component", "rank", "word", "count")


COMMUNITY_KEYWORDS_SQL = f"""
WITH c AS ({AUTHOR_COMPONENTS_SQL}),
pieces AS (
  SELECT c.component, unnest(regexp_split_to_array(lower(x.content), '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+')) AS piece
  FROM ({COMPLETE_SQL}) x JOIN c USING (author)
), stripped AS (
  SELECT component, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS piece FROM pieces
), words AS (
  SELECT component, regexp_replace(piece, '[[:punct:]]', '', 'g') AS word FROM stripped
  WHERE piece NOT IN (SELECT word FROM stop_words)
), counts AS (
  SELECT component, word, count(*) AS count FROM words WHERE word <> '' GROUP BY component, word
)
SELECT component, rank, word, count FROM (
  SELECT component, CAST(row_number() OVER (PARTITION BY component ORDER BY count DESC, word) AS INTEGER) AS rank,
         word, count FROM counts
) r WHERE rank <= 20
"""


def community_keywords(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most used words of each author community."""
    g = _author_graph(spark, tables_dir)
    return _community_keywords(g, g.components(), stop_list(spark, tables_dir), k)


def component_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community: authors, complete posts and distinct topics."""
    g = _author_graph(spark, tables_dir)
    comps = g.components()
    authors = comps.groupBy("component").agg(F.count(F.lit(1)).alias("authors"))
    owner = maybe_broadcast(comps.select("author", "component"))
    posts = g.complete.select("author", "topic").join(owner, "author")
    activity = posts.groupBy("component").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("topic").alias("topics")
    )
    return authors.join(activity, "component").select("component", "authors", "posts", "topics")


def approx_topic_reach(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """(topic, authors_est): HyperLogLog++ estimate of distinct authors per topic.

    Sketches merge map-side, so a megathread costs one small sketch per task
    instead of a shuffle of its distinct authors.
    """
    complete = graph.complete_posts(table(spark, tables_dir, "forum_posts").select("topic", "author", "content"))
    return complete.groupBy("topic").agg(
        F.approx_count_distinct("author", rsd).cast("double").alias("authors_est")
    )


def approx_triangle_total(spark: SparkSession, tables_dir: str, draws: int = 100_000, seed: int = 11) -> DataFrame:
    """(triangles_est): estimated number of distinct triangles.  Outside the
    largest topics it takes ``draws`` sampled pairs of neighbours, whatever the
    size of the graph."""
    return _author_graph(spark, tables_dir).links.triangle_estimate(draws, seed)


def community_graph_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The community job: builds the author graph from complete posts, writes
    the vertex, edge and keyword tables, logs the graph, component and
    triangle summaries, and returns per author its id, component, triangle
    count and degree."""
    out = out or work_dir(spark, "community_report")
    posts = table(spark, tables_dir, "forum_posts")
    g = AuthorGraph(posts)
    g.vertices.write.mode("overwrite").parquet(out + "/vertices")
    g.edges.write.mode("overwrite").parquet(out + "/edges")
    g.vertices = spark.read.parquet(out + "/vertices")
    stop = stop_list(spark, tables_dir)
    top_keywords(term_frequencies(posts.select("topic", "author", "content"), stop)).write.mode("overwrite").parquet(
        out + "/keywords"
    )
    comps = g.components().checkpoint(eager=True)
    tri = g.triangles().checkpoint(eager=True)
    for title, summary in (
        ("graph", _graph_summary(g)), ("components", _component_summary(comps)), ("triangles", _triangle_average(tri)),
    ):
        row = summary.first()
        print(f"{title} summary: {row.asDict() if row else {}}")
    return (
        comps.join(tri.select("id", "num_of_triangles"), "id")
        .join(g.links.degrees(), "id")
        .select("author", "id", "component", "num_of_triangles", F.col("degree").cast("bigint").alias("degree"))
    )


COMMUNITY_GRAPH_REPORT_SQL = f"""
WITH c AS ({AUTHOR_COMPONENTS_SQL}), t AS ({AUTHOR_TRIANGLES_SQL}),
d AS (SELECT id, count(*) AS degree FROM (
        SELECT src AS id FROM ({AUTHOR_GRAPH_EDGES_SQL}) e WHERE src <> dst
        UNION ALL SELECT dst FROM ({AUTHOR_GRAPH_EDGES_SQL}) e WHERE src <> dst) x GROUP BY id)
SELECT c.author, c.id, c.component, t.num_of_triangles, CAST(coalesce(d.degree, 0) AS BIGINT) AS degree
FROM c JOIN t USING (id) LEFT JOIN d USING (id)
"""



COMMUNITY_TRENDS_SQL = f"""
WITH c AS ({AUTHOR_COMPONENTS_SQL})
SELECT c.component, CAST(x.ts AS DATE) AS day, count(*) AS posts,
       count(DISTINCT CASE WHEN x.author NOT IN ('', 'Null') THEN x.author END) AS authors
FROM ({COMPLETE_SQL}) x JOIN c USING (author)
WHERE x.ts IS NOT NULL
GROUP BY 1, 2
"""


def community_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author community and UTC day: complete posts and distinct authors
    posting, to see which communities grow or fade.  Posts without a time are
    left out; placeholder authors count as posts, not as authors."""
    posts = table(spark, tables_dir, "forum_posts").select("topic", "author", "content", "ts")
    g = AuthorGraph(posts)
    owner = maybe_broadcast(g.components().select("author", "component"))
    timed = graph.complete_posts(posts).where(F.col("ts").isNotNull()).select("author", "ts").join(owner, "author")
    return timed.groupBy("component", utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct(clean_author(F.col("author"))).alias("authors")
    )


def author_communities(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """(author, community): groups of authors who mostly post together, each
    named after its first author.  Writes the 20 most used words of each group
    to ``out``/keywords.

    Unlike a component, which holds everyone linked through others, a group's
    members share more topics with each other than with the rest.  Placeholder
    authors are nobody.
    """
    out = out or work_dir(spark, "communities")
    posts = table(spark, tables_dir, "forum_posts").withColumn("author", clean_author(F.col("author")))
    g = AuthorGraph(posts)
    names = g.vertices.select(F.col("id").alias("community"), F.col("author").alias("_name"))
    groups = (
        communities(g.members).join(maybe_broadcast(names), "community").select("id", F.col("_name").alias("community"))
        .join(g.vertices, "id").select("author", "community").checkpoint()
    )
    words = _community_keywords(g, groups.withColumnRenamed("community", "component"), stop_list(spark, tables_dir), 20)
    words.withColumnRenamed("component", "community").write.parquet(f"{out}/keywords")
    return groups
