"""The author co-participation graph.

Two authors are linked when both wrote a complete post in the same topic (a
topic is its exact title).  Vertices carry the rank ids of
:mod:`forumlens.operators.ids`; edges are canonical ``(src, dst)`` with
``src >= dst``, one self-loop per author.

Scale notes
-----------
* Posts are reduced to distinct ``(topic, id)`` before any pairing, so a
  thread's size in posts never matters, only its number of authors.
* A topic with ``n`` authors yields ``n^2/2`` pairs.  They are formed in tiles
  of two buckets of authors, so no task pairs a megathread with itself.  Pairs
  of the largest topics are never shuffled.
* Components never build the pair set: each author is linked only to the
  smallest id of each of its topics (linear in distinct (topic, author)), and
  the large-star / small-star rounds of Kiveris et al. (SoCC 2014) converge
  in O(log n) rounds, each checkpointed.
* Degrees and triangles are counted in :mod:`forumlens.operators.links`
  without the pairs of the largest topics.  Edges point from the lower to the
  higher (degree, id), bounding out-degrees by O(sqrt(edges)) (Suri and
  Vassilvitskii, WWW 2011).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.clean import drop_incomplete
from forumlens.operators.ids import rank_ids
from forumlens.operators.ranking import top_k
from forumlens.operators.sizing import maybe_broadcast
from forumlens.session import checkpoint_root

# Members of a large group that a task pairs with as many others.
PAIR_BUCKET_SIZE = 1024

# Topics whose pairs are told apart by marks instead of a shuffle.
LARGE_TOPICS = 12


def complete_posts(posts: DataFrame) -> DataFrame:
    """Posts with topic, author and content all present."""
    return drop_incomplete(posts, ("topic", "author", "content"))


def author_ids(posts: DataFrame) -> DataFrame:
    """(author, id) for the authors of complete posts; id = rank of the name."""
    return rank_ids(complete_posts(posts), "author", "id")


def topic_members(posts: DataFrame, vertices: DataFrame) -> DataFrame:
    """Distinct (topic, id) of complete posts."""
    ta = complete_posts(posts).select("topic", "author").distinct()
    # A prolific author is a hot join key: broadcast the vertex table when it
    # is provably small, else rely on AQE's skew-join split.
    return ta.join(maybe_broadcast(vertices), "author").select("topic", "id")


def meetings(members: DataFrame, group: str, member: str, carried: tuple[str, ...] = (), bucket_size: int | None = None) -> DataFrame:
    """(group, src, dst) with src >= dst for each two members of a group, and each
    with itself; column ``c`` of ``carried`` comes along as src_c and dst_c.

    ``members`` has distinct (group, member) rows.  The members of a large group
    are dealt into buckets, and each two buckets meet in a tile of their own, so
    a task pairs at most ``bucket_size`` members with as many.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / (bucket_size or PAIR_BUCKET_SIZE)).cast("int").alias("_buckets"))
    dealt = members.join(maybe_broadcast(sizes), group).withColumn("_own", F.pmod(F.xxhash64(member), "_buckets").cast("int"))
    names = {member: "", **{c: f"_{c}" for c in carried}}
    left = dealt.select(group, *[F.col(c).alias(f"_left{n}") for c, n in names.items()], F.col("_own").alias("_row"),
                        F.explode(F.sequence(F.lit(0), "_own")).alias("_column"))
    right = dealt.select(group, *[F.col(c).alias(f"_right{n}") for c, n in names.items()],
                         F.explode(F.sequence("_own", F.col("_buckets") - 1)).alias("_row"), F.col("_own").alias("_column"))
    # Few members make many pairs: a fixed number of partitions keeps the tiles apart.
    tile, tasks = [group, "_row", "_column"], int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ahead = F.col("_left") >= F.col("_right")
    met = left.repartition(tasks, *tile).join(right.repartition(tasks, *tile), tile).where((F.col("_row") != F.col("_column")) | ahead)
    return met.select(
        group, *[F.when(ahead, F.col(f"_left{n}")).otherwise(F.col(f"_right{n}")).alias(f"src{n}") for n in names.values()],
        *[F.when(ahead, F.col(f"_right{n}")).otherwise(F.col(f"_left{n}")).alias(f"dst{n}") for n in names.values()])


def shared_groups(members: DataFrame, group: str, member: str = "id", carried: tuple[str, ...] = ()) -> DataFrame:
    """(src, dst, ..., shared) with src >= dst: in how many groups two members both
    are.  ``carried`` columns, which follow from the member, come along as in :func:`meetings`."""
    met = meetings(members, group, member, carried)
    return met.groupBy(*[c for c in met.columns if c != group]).agg(F.count("*").alias("shared"))


def marked_members(members: DataFrame) -> DataFrame:
    """(topic, id, bit, large) from distinct (topic, id) rows: ``bit`` marks one of the
    ``LARGE_TOPICS`` topics with most authors, else 0; ``large`` has the bits of all
    such topics that the author is in."""
    sizes = members.groupBy("topic").agg(F.count("*").alias("_authors"))
    largest = top_k(sizes, [F.col("_authors").desc(), F.col("topic")], LARGE_TOPICS, "_place")
    bits = largest.select("topic", F.expr("shiftleft(1L, _place - 1)").alias("_bit"))
    found = members.join(F.broadcast(bits), "topic", "left").select("topic", "id", F.coalesce("_bit", F.lit(0).cast("long")).alias("bit"))
    inside = found.where("bit > 0").groupBy("id").agg(F.sum("bit").alias("_large"))
    return found.join(maybe_broadcast(inside), "id", "left").select(
        "topic", "id", "bit", F.coalesce("_large", F.lit(0).cast("long")).alias("large"))


def small_links(marked: DataFrame, loops: bool = False, bucket_size: int | None = None) -> DataFrame:
    """(src, dst, src_large, dst_large), src > dst, for each two authors who meet in
    no large topic but in another; with ``loops`` also authors in no large topic with themselves."""
    met = meetings(marked.where("bit = 0"), "topic", "id", ("large",), bucket_size)
    apart = F.col("src_large").bitwiseAND(F.col("dst_large")) == 0
    return met.where(apart if loops else apart & (F.col("src") != F.col("dst"))).drop("topic").distinct()


def canonical_edges(members: DataFrame, bucket_size: int | None = None) -> DataFrame:
    """(src, dst) with src >= dst for every pair sharing a topic, self-loops kept.

    Most pairs meet in a few large topics.  Those are given by the first such
    topic that they share, so only the pairs of other topics are shuffled.
    """
    marked = marked_members(members).checkpoint()
    shared = F.col("src_large").bitwiseAND(F.col("dst_large"))
    large = meetings(marked.where("bit > 0"), "bit", "id", ("large",), bucket_size).where(shared.bitwiseAND(-shared) == F.col("bit"))
    return large.select("src", "dst").unionByName(small_links(marked, True, bucket_size).select("src", "dst"))


def ordered_pairs(edges: DataFrame) -> DataFrame:
    """Both directions of every canonical edge (self-loops once)."""
    there, back = F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(F.inline(F.when(F.col("src") == F.col("dst"), F.array(there)).otherwise(F.array(there, back))))


def star_links(members: DataFrame) -> DataFrame:
    """(u, v) with u > v: each author linked to the smallest id of its topic.

    The same components as the full pair graph from a linear number of links.
    """
    low = members.groupBy("topic").agg(F.min("id").alias("_low"))
    return (
        members.join(maybe_broadcast(low), "topic")
        .where(F.col("id") != F.col("_low"))
        .select(F.col("id").alias("u"), F.col("_low").alias("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    # Materialised, because AQE splits the hot key of a star's centre only when
    # the other side of the join is not itself an aggregate on that key.
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    return (
        both.join(low, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    # e is oriented u > v.
    low = e.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    joined = e.join(low, "u")
    leaves = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = low.select("u", F.col("m").alias("v"))
    return leaves.unionByName(centre).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    # Converged when every node has one parent and no parent has a parent;
    # both conditions are checked by one job.
    multi = e.groupBy("u").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1).select("u")
    chained = e.join(e.select(F.col("u").alias("v")), "v", "left_semi").select("u")
    return multi.unionByName(chained).isEmpty()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, root) for each id that ``links`` (u, v with u > v) join to a smaller
    one: the smallest id reachable.  Roots themselves have no row.

    Each round is checkpointed to the shared checkpoint folder, so lineage
    stays short and a lost executor recomputes at most one round.
    """
    checkpoint_root(links.sparkSession)
    e = links.select("u", "v").distinct().checkpoint()
    while not _is_star_forest(e):
        e = _small_star(_large_star(e).checkpoint()).checkpoint()
    return e.select(F.col("u").alias("id"), F.col("v").alias("root"))


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """(author, id, component): component = the smallest id reachable by
    ``links`` (u, v) with u > v."""
    return vertices.join(smallest_reachable(links), "id", "left").select(
        "author", "id", F.coalesce("root", "id").alias("component")
    )


def simple_edges(edges: DataFrame) -> DataFrame:
    """Canonical edges without self-loops."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst")


def degrees(edges: DataFrame) -> DataFrame:
    """(id, degree) over simple undirected edges; isolated vertices absent."""
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def oriented_edges(edges: DataFrame, deg: DataFrame) -> DataFrame:
    """(a, b) per simple edge, pointing from the lower to the higher (degree, id)."""
    ds = deg.select(F.col("id").alias("src"), F.col("degree").alias("ds"))
    dd = deg.select(F.col("id").alias("dst"), F.col("degree").alias("dd"))
    e = edges.join(ds, "src").join(dd, "dst")
    src_low = (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
    return e.select(
        F.when(src_low, F.col("src")).otherwise(F.col("dst")).alias("a"),
        F.when(src_low, F.col("dst")).otherwise(F.col("src")).alias("b"),
    )


def sampled_triangle_estimate(edges: DataFrame, draws: int = 100_000, seed: int = 11) -> DataFrame:
    """One row ``triangles_est``: the share of sampled wedges that close, times
    the number of wedges (Seshadhri et al., SDM 2013).

    With edges pointing to the higher (degree, id), every triangle has one
    wedge at its lowest corner.  About ``draws`` wedges are drawn, spread over
    the vertices by how many each has; seeded hashes make a run repeatable.
    """
    checkpoint_root(edges.sparkSession)
    simple = simple_edges(edges).checkpoint()
    out = oriented_edges(simple, degrees(simple)).groupBy("a").agg(F.sort_array(F.collect_list("b")).alias("ends"))
    hubs = out.withColumn("d", F.size("ends").cast("long")).where("d > 1").withColumn("wedges", F.expr("d * (d - 1) div 2")).checkpoint()
    total = hubs.agg(F.coalesce(F.sum("wedges"), F.lit(0))).first()[0]

    def chance(number: int) -> F.Column:
        return F.pmod(F.xxhash64("a", "draw", F.lit(seed), F.lit(number)), F.lit(1 << 30)) / float(1 << 30)

    share = F.floor(F.col("wedges") * draws / F.lit(float(max(total, 1))) + chance(0)).cast("int")
    drawn = (
        hubs.withColumn("draw", F.lit(0)).withColumn("times", share).where("times > 0")
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "times")))
        .withColumn("i", F.floor(chance(1) * F.col("d")).cast("int"))
        .withColumn("j", F.pmod(F.col("i") + 1 + F.floor(chance(2) * (F.col("d") - 1)), F.col("d")).cast("int"))
        .select(F.get("ends", F.col("i")).alias("x"), F.get("ends", F.col("j")).alias("y"))
    )
    closing = simple.distinct().withColumn("closes", F.lit(1))
    found = drawn.select(F.greatest("x", "y").alias("src"), F.least("x", "y").alias("dst")).join(closing, ["src", "dst"], "left")
    return found.agg((F.coalesce(F.avg(F.coalesce("closes", F.lit(0))), F.lit(0.0)) * float(total)).alias("triangles_est"))
