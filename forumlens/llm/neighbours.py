"""Approximate nearest neighbours of many vectors among all.

A k-means tree is fitted on a bounded sample, and every row is put into one of
its leaves.  Each query visits the leaves nearest to it; how many is
calibrated on queries whose true neighbours are known.  Queries and rows meet
in blocks of bounded size, however full a leaf is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.vector_tree import VectorTree
from forumlens.session import checkpoint_root

# Vectors that the tree is fitted on, at most, and those of them in a leaf.
SAMPLE_ROWS, SAMPLE_LEAF_ROWS = 30_000, 200
# Vectors of the sample that bound how far a query's neighbours can be.
BOUND_ROWS = 5_000
# Queries whose true neighbours are found to calibrate the search, and the share to reach.
CALIBRATION_QUERIES, RECALL = 200, 0.97
# Rows of a leaf, and queries to it, that are compared in one task.
BLOCK_ROWS, BLOCK_QUERIES = 4_096, 1_024


def usable(vector: Column) -> Column:
    """Not null, with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest_rows(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    """(query's place, row's place, distance) of each query's ``k`` nearest other rows; ties to smaller ids."""
    out = []
    for q, (query, own) in enumerate(zip(queries, query_ids)):
        distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
        distance[ids == own] = np.inf
        if len(ids) > k:
            near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
        else:
            near = np.arange(len(ids))
        near = near[np.lexsort((ids[near], distance[near]))][:k]
        near = near[distance[near] < np.inf]
        out.append((np.full(len(near), q), near, distance[near]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _first(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _calibrate(index: DataFrame, queries: DataFrame, tree: VectorTree, k: int) -> int:
    """Leaf visits with which some queries find RECALL of their true neighbours."""
    some = queries.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION_QUERIES).toArrow()
    ids, vectors = some["id"].to_numpy(), _matrix(some["vector"].combine_chunks())
    if not len(ids):
        return 1

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            q, at, score = _nearest_rows(vectors, ids, _matrix(batch.column(2)), rows, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[q]), pa.array(rows[at]), pa.array(score), batch.column(1).take(pa.array(at, pa.int64()))],
                names=["query_id", "id", "score", "leaf"])

    true = _first(index.mapInArrow(exact, "query_id long, id long, score double, leaf int"), k).select("query_id", "leaf").toPandas()
    order = {i: {leaf: n for n, leaf in enumerate(tree.visit(v, tree.leaves), 1)} for i, v in zip(ids.tolist(), vectors)}
    needed = np.sort([order[q][leaf] for q, leaf in zip(true["query_id"], true["leaf"])])
    return int(needed[min(len(needed) - 1, int(np.ceil(RECALL * len(needed))))]) if len(needed) else 1


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) for the rows where ``is_query`` holds.

    ``score`` is the Euclidean distance in double precision, ``rank`` starts
    at 1, and ties go to the smaller id.  Rows with a null id or an unusable
    vector take no part, nor do vectors of another length than most.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    whole = rows.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    plain = whole.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                         F.coalesce(is_query, F.lit(False)).alias("is_query"))
    length = plain.agg(F.mode(F.size("vector"))).first()[0]
    plain = plain.where(F.size("vector") == F.lit(length or 0))
    sample = plain.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("id", "vector").toArrow()
    points = _matrix(sample["vector"].combine_chunks())
    near_points, near_ids = points[:BOUND_ROWS].copy(), sample["id"].to_numpy()[:BOUND_ROWS]
    tree = VectorTree.fit(points, SAMPLE_LEAF_ROWS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = pa.array(tree.leaf_of(_matrix(batch.column(1))), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), leaf, batch.column(1), batch.column(2)], names=["id", "leaf", "vector", "is_query"])

    index = plain.mapInArrow(place, "id long, leaf int, vector array<double>, is_query boolean").checkpoint()
    queries = index.where("is_query").select("id", "vector")
    visits = _calibrate(index.select("id", "leaf", "vector"), queries, tree, k)
    sizes = np.zeros(tree.leaves, np.int64)
    for row in index.groupBy("leaf").count().collect():  # no more rows than the tree has leaves
        sizes[row["leaf"]] = row["count"]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1))
            found = [tree.visit(v, visits, k + 1, sizes) for v in vectors]
            # Some near rows of the sample: no neighbour is farther than the last of k.
            q, at, score = _nearest_rows(vectors, batch.column(0).to_numpy(), near_points, near_ids, k)
            known = [[{"id": int(near_ids[i]), "score": d} for i, d in zip(at[q == n], score[q == n])] for n in range(len(vectors))]
            bound = [x[-1]["score"] if len(x) == k else np.inf for x in known]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.list_(pa.int32())), pa.array(bound, pa.float64()), pa.array(known, near_type)],
                names=["id", "vector", "leaves", "bound", "known"])

    near_type = pa.list_(pa.struct([("id", pa.int64()), ("score", pa.float64())]))
    searches = queries.mapInArrow(
        visit, "id long, vector array<double>, leaves array<int>, bound double, known array<struct<id:long,score:double>>").checkpoint()
    visiting = searches.select("id", "vector", "bound", F.explode("leaves").alias("leaf"))
    asked = np.zeros(tree.leaves, np.int64)
    for row in visiting.groupBy("leaf").count().collect():
        asked[row["leaf"]] = row["count"]
    blocks = spark.createDataFrame(
        [(i, max(1, -(-int(n) // BLOCK_ROWS)), max(1, -(-int(q) // BLOCK_QUERIES))) for i, (n, q) in enumerate(zip(sizes, asked))],
        "leaf int, row_blocks int, query_blocks int")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return (
            df.join(F.broadcast(blocks), "leaf")
            .withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
            .drop("row_blocks", "query_blocks")
        )

    def compare(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        ids, query_ids = held["id"].to_numpy(), asking["id"].to_numpy()
        q, at, score = _nearest_rows(np.stack(asking["vector"]), query_ids, np.stack(held["vector"]), ids, k)
        near = score <= asking["bound"].to_numpy()[q]
        return pd.DataFrame({"query_id": query_ids[q][near], "id": ids[at][near], "score": score[near]})

    key = ["leaf", "row", "query"]
    found = dealt(visiting, "query", "row").groupBy(key).cogroup(
        dealt(index.select("id", "leaf", "vector"), "row", "query").groupBy(key)).applyInPandas(compare, "query_id long, id long, score double")
    known = searches.select(F.col("id").alias("query_id"), F.inline("known"))
    found = found.unionByName(known).groupBy("query_id", "id").agg(F.min("score").alias("score"))
    return _first(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
