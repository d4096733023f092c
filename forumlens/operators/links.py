"""Links of the author graph counted without writing them all.

A topic with ``n`` authors links ``n^2 / 2`` pairs, so a few topics where
everybody writes hold nearly all links.  Each author is marked with which of
the ``LARGE_TOPICS`` largest topics they are in, one bit each: two authors are
linked there when their marks share a bit.  How many authors have a mark tells
how many links and triangles there are, whatever the size of those topics.  Only
the *small links*, between authors who meet in other topics alone, are written out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.operators.graph import (
    LARGE_TOPICS, degrees, marked_members, oriented_edges, sampled_triangle_estimate, small_links,
)
from forumlens.operators.sizing import maybe_broadcast
from forumlens.session import stored

# Small links that one task searches for triangles, and wedges it looks at together.
TASK_LINKS, WEDGES = 1_000_000, 4_000_000


class Links:
    """The links between the authors in ``members``, distinct (topic, id) rows."""

    def __init__(self, members: DataFrame):
        marked = stored(marked_members(members), "marked")
        self.small = stored(small_links(marked), "links")
        self.authors = stored(marked.select("id", "large").distinct(), "marks")
        self.marks = F.broadcast(stored(self.authors.groupBy("large").agg(F.count("*").alias("authors")), "mark_sizes"))
        self.count = self.authors.count()
        # How many authors share no large topic with a set of them.
        sets = members.sparkSession.range(1 << LARGE_TOPICS).select(F.col("id").alias("set"))
        apart = sets.join(self.marks, F.col("set").bitwiseAND(F.col("large")) == 0, "left").groupBy("set").agg(
            F.coalesce(F.sum("authors"), F.lit(0)).alias("apart"))
        self.apart = F.broadcast(stored(apart, "apart"))

    def _with_apart(self, df: DataFrame, marks: Column, name: str) -> DataFrame:
        """``df`` with the number of authors who share none of the topics in ``marks``."""
        return df.withColumn("_set", marks).join(
            self.apart.select(F.col("set").alias("_set"), F.col("apart").alias(name)), "_set").drop("_set")

    def _with_common(self, df: DataFrame, a: str, b: str) -> DataFrame:
        """``df`` with ``common``: the authors who share a large topic with both marks."""
        df = self._with_apart(self._with_apart(df, F.col(a), "_a"), F.col(b), "_b")
        df = self._with_apart(df, F.col(a).bitwiseOR(F.col(b)), "_ab")
        return df.withColumn("common", F.lit(self.count) - F.col("_a") - F.col("_b") + F.col("_ab")).drop("_a", "_b", "_ab")

    def degrees(self) -> DataFrame:
        """(id, degree) of every author: how many others they are linked to."""
        large = self._with_apart(self.authors, F.col("large"), "_apart").select(
            "id", (F.lit(self.count) - F.col("_apart") - (F.col("large") != 0).cast("int")).alias("_large"))
        return large.join(degrees(self.small), "id", "left").select(
            "id", (F.col("_large") + F.coalesce("degree", F.lit(0))).alias("degree"))

    def _by_mark(self) -> DataFrame:
        """(large, n): triangles of an author with these marks whose links are all in
        large topics, or all but the one opposite the author."""
        other = self.marks.select(F.col("large").alias("other"), F.col("authors").alias("others"))
        near = self._with_common(self.marks.join(other, F.col("large").bitwiseAND(F.col("other")) != 0), "large", "other")
        # The two authors themselves are among those near both.
        inside = near.groupBy("large").agg(
            (F.sum((F.col("others") - (F.col("large") == F.col("other")).cast("int")) * (F.col("common") - 2)) / 2).cast("long").alias("n"))
        # A small link lies opposite an author who shares a topic with both of its
        # ends: all links, less those with an end apart, plus those with both apart.
        ends = self.small.groupBy("src_large", "dst_large").agg(F.count("*").alias("n"))
        signed = ends.select(F.inline(F.array(
            F.struct(F.lit(0).cast("long").alias("set"), F.col("n").alias("n")), F.struct(F.col("src_large").alias("set"), (-F.col("n")).alias("n")),
            F.struct(F.col("dst_large").alias("set"), (-F.col("n")).alias("n")),
            F.struct(F.col("src_large").bitwiseOR(F.col("dst_large")).alias("set"), F.col("n").alias("n")))))
        signed = signed.groupBy("set").agg(F.sum("n").alias("n"))
        opposite = signed.join(self.marks, F.col("set").bitwiseAND(F.col("large")) == 0).groupBy("large").agg(F.sum("n").alias("n"))
        return inside.unionByName(opposite).groupBy("large").agg(F.sum("n").alias("n"))

    def _mixed(self) -> DataFrame:
        """(id, n): triangles with one small link, at its ends, and with two, at all corners."""
        ends = self.small.select("src", "dst", "src_large", "dst_large").unionByName(self.small.select(
            F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("dst_large").alias("src_large"), F.col("src_large").alias("dst_large")))
        near = stored(ends.groupBy(F.col("src").alias("id"), F.col("src_large").alias("large"), F.col("dst_large").alias("other")).agg(
            F.count("*").alias("n")), "near")
        one = self._with_common(near, "large", "other").select("id", (F.col("n") * F.col("common")).alias("n"))
        # Of an author's neighbours, how many share a large topic with one of this mark.
        also = near.where("other <> 0").select("id", F.col("other").alias("_also"), F.col("n").alias("_n"))
        met = near.where("other <> 0").join(also, "id").where(F.col("other").bitwiseAND(F.col("_also")) != 0)
        met = stored(met.groupBy("id", "other").agg(F.first("n").alias("n"), (F.sum("_n") - 1).alias("met")).where("met > 0"), "met")
        centre = met.groupBy("id").agg((F.sum(F.col("n") * F.col("met")) / 2).cast("long").alias("n"))
        sides = ends.join(met.select(F.col("id").alias("src"), F.col("other").alias("dst_large"), "met"), ["src", "dst_large"])
        return one.unionByName(centre).unionByName(sides.select(F.col("dst").alias("id"), F.col("met").alias("n")))

    def _through_large(self) -> DataFrame:
        """(id, n) rows that add up to the triangles with a link in a large topic."""
        return self.authors.join(F.broadcast(self._by_mark()), "large").select("id", "n").unionByName(self._mixed())

    def triangle_counts(self) -> DataFrame:
        """(id, n): the triangles of each author who has any."""
        every = self._through_large().unionByName(corner_counts(self.small))
        return every.groupBy("id").agg(F.sum("n").alias("n")).where("n > 0")

    def triangle_estimate(self, draws: int, seed: int) -> DataFrame:
        """One row ``triangles_est``: triangles with a link in a large topic follow
        from the marks, those of small links from ``draws`` sampled wedges."""
        large = self._through_large().agg((F.coalesce(F.sum("n"), F.lit(0)) / 3).alias("_large"))
        return sampled_triangle_estimate(self.small, draws, seed).crossJoin(large).select(
            (F.col("triangles_est") + F.col("_large")).alias("triangles_est"))


def corner_counts(edges: DataFrame) -> DataFrame:
    """(id, n) rows that add up to the triangles at each vertex of ``edges`` (src > dst).

    Vertices are dealt into colours, and each three colours meet in a task that
    has all edges between them, so wedges are closed where they are formed.
    Edges point to the higher (degree, id), which keeps wedges few.
    """
    colours = max(1, int(np.ceil(np.sqrt(6 * edges.count() / TASK_LINKS))))
    pointed = oriented_edges(edges, maybe_broadcast(degrees(edges)))

    def colour(column: str) -> Column:
        return F.pmod(F.col(column), F.lit(colours)).cast("int")

    lists = pointed.groupBy("a", colour("b").alias("_b")).agg(F.collect_list("b").alias("ends"))
    three = F.array_sort(F.array(colour("a"), F.col("_b"), F.col("_c")))
    sent = lists.withColumn("_c", F.explode(F.sequence(F.lit(0), F.lit(colours - 1)))).select(three.alias("colours"), "a", "ends")
    tasks = colours * (colours + 1) * (colours + 2) // 6

    def count(table: pa.Table) -> pa.Table:
        wanted = np.array(table["colours"][0].as_py())
        own = np.unique(wanted)
        ends = table["ends"].combine_chunks()
        a = np.repeat(table["a"].to_numpy(), ends.value_lengths().to_numpy())
        ids, places = np.unique(np.concatenate([a, ends.flatten().to_numpy()]), return_inverse=True)
        # Corners of the wanted colours, and no others, have weights that add up like theirs.
        weight, total = 4 ** np.searchsorted(own, ids % colours), (4 ** np.searchsorted(own, wanted)).sum()
        found = closed_wedges(places[:len(a)], places[len(a):], len(ids), weight, total)
        some = found > 0
        return pa.table({"id": ids[some], "n": found[some]})

    return sent.repartition(tasks, "colours").groupBy("colours").applyInArrow(count, "id long, n long")


def closed_wedges(a: np.ndarray, b: np.ndarray, size: int, weight: np.ndarray, total: int) -> np.ndarray:
    """Triangles at each of ``size`` vertices, given edges ``a`` to ``b``; only
    those whose corners' ``weight`` adds up to ``total`` count."""
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    edges = np.sort(np.minimum(a, b) * size + np.maximum(a, b))
    later = np.searchsorted(a, a, side="right") - np.arange(len(a)) - 1
    before = np.concatenate([[0], np.cumsum(later)])
    found, start = np.zeros(size, dtype=np.int64), 0
    while start < len(a):
        stop = max(start + 1, int(np.searchsorted(before, before[start] + WEDGES, side="right")) - 1)
        first = np.repeat(np.arange(start, stop), later[start:stop])
        second = np.arange(before[start], before[stop]) - before[first] + first + 1
        y, z = b[first], b[second]
        wanted = y * size + z
        at = np.searchsorted(edges, wanted)
        closed = edges[np.minimum(at, len(edges) - 1)] == wanted
        x, y, z = a[first[closed]], y[closed], z[closed]
        here = weight[x] + weight[y] + weight[z] == total
        for corner in (x, y, z):
            found += np.bincount(corner[here], minlength=size)
        start = stop
    return found
