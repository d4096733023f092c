"""k-means over integer vectors, with exact progressive search for centroids.

The Walsh-Hadamard transform multiplies all squared distances by the number
of components and puts what vectors have in common into few coefficients.
Squared coefficient differences, added from coarse to fine, are lower bounds
of the distance: a centroid whose sum exceeds a known distance is strictly
worse and is dropped; those left are compared in all coefficients.  All of it
is integer arithmetic, so results don't depend on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.session import checkpoint_root

COMPONENTS = 64
# Components times this are rounded down to integers.
SCALE = 256
# Larger integers could make a distance exceed 64 bits.
LARGEST = 1 << 24
# Coefficients seen after each step, from coarse to fine.
LEVELS = (4, 8, 16, 32, COMPONENTS)
# Vectors compared at a time.
ROWS_TOGETHER = 2_048


def transform(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, those with fewest sign changes first."""
    n = x.shape[1]
    signs = np.ones((1, 1), np.int64)
    while len(signs) < n:
        signs = np.block([[signs, signs], [signs, -signs]])
    order = np.argsort((np.diff(signs, axis=1) != 0).sum(axis=1))
    step = 1
    while step < n:
        pairs = x.reshape(len(x), n // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x[:, order]


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each row's nearest centroid; ties to smaller numbers.

    Both arguments are coefficients.
    """

    def added(row: np.ndarray, to: np.ndarray, begin: int, end: int) -> np.ndarray:
        return ((x[row, begin:end] - centroids[to, begin:end]) ** 2).sum(axis=1)

    rows = np.arange(len(x))
    row, to = (a.ravel() for a in np.indices((len(x), len(centroids))))
    total = added(row, to, 0, LEVELS[0])
    likely = total.reshape(len(x), len(centroids)).argmin(axis=1)
    known = added(rows, likely, 0, COMPONENTS)
    for begin, end in zip(LEVELS, LEVELS[1:]):
        left = total <= known[row]
        row, to, total = row[left], to[left], total[left]
        total = total + added(row, to, begin, end)
    order = np.lexsort((to, total, row))
    first = order[np.searchsorted(row[order], rows)]
    return to[first], total[first] // COMPONENTS


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), ROWS_TOGETHER):
            part = batch.slice(at, ROWS_TOGETHER)
            yield part, part.column(1).flatten().to_numpy().reshape(-1, COMPONENTS).astype(np.int64)


def integer_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector) with components floor(256 x).

    Left out are vectors that are null, have another number of components or
    one that is null, not finite or not within 65,536.
    """
    x = F.transform(F.col(vector_col), lambda v: F.floor(v.cast("double") * SCALE))
    usable = F.forall(F.col(vector_col), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < LARGEST // SCALE))
    kept = vectors.where((F.size(vector_col) == COMPONENTS) & usable)
    return kept.select(F.col(id_col).alias("id"), x.cast("array<int>").alias("vector"))


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) of each integer vector.

    ``vectors`` (id, vector) come from :func:`integer_vectors`.  The first
    centroids are the ``k`` vectors with the smallest SHA-256 of
    "seed:id"; each round moves every centroid to the rounded-down mean of
    its vectors, and one without vectors stays.  Fewer vectors than ``k`` are
    as many centroids; repeated ids are separate vectors, and a null id is
    an empty one.  An empty table gives an empty result.
    """
    checkpoint_root(vectors.sparkSession)
    digest = F.sha2(F.concat_ws(":", F.lit(seed), "id"), 256)
    chosen = vectors.orderBy(digest, "vector").select("vector").limit(k).collect()
    centroids = np.array([r[0] for r in chosen], np.int64).reshape(-1, COMPONENTS)

    def coefficients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _rows(batches):
            flat = pa.array(transform(x).astype(np.int32).ravel())
            ends = pa.array(np.arange(0, len(flat) + 1, COMPONENTS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, flat)], names=["id", "vector"])

    coded = vectors.mapInArrow(coefficients, vectors.schema).checkpoint()
    for _ in range(rounds):
        moved = _means(coded, centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    targets = transform(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _rows(batches):
            to, distance = nearest(x, targets)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(to.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    id_type = vectors.schema["id"].dataType.simpleString()
    assigned = coded.mapInArrow(assign, f"id {id_type}, cluster int, distance long").checkpoint()
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    rows = [(c, inertia.get(c, 0), sum(inertia.values()), x) for c, x in enumerate(centroids.tolist())]
    summary = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return assigned.join(F.broadcast(summary), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _means(coded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of the vectors nearest to each centroid.

    Each task sends one row of sums for each centroid that it met.
    """
    targets = transform(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(targets), np.int64), np.zeros(targets.shape, np.int64)
        for _, x in _rows(batches):
            to, _ = nearest(x, targets)
            count += np.bincount(to, minlength=len(targets))
            np.add.at(total, to, x)
        met = np.flatnonzero(count)
        values = np.column_stack([count[met], total[met]])
        place = np.tile(np.arange(COMPONENTS + 1), len(met))
        columns = [np.repeat(met, COMPONENTS + 1), place, values.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["cluster", "place", "value"])

    # At most 65 rows for each centroid, exact however many vectors there are.
    found = coded.mapInArrow(sums, "cluster long, place long, value long").groupBy("cluster", "place").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    table = np.zeros((len(centroids), COMPONENTS + 1), object)
    for r in found:
        table[r["cluster"], r["place"]] = int(r["value"])
    moved = centroids.copy()
    met = np.flatnonzero(table[:, 0])
    moved[met] = _undone(table[met, 1:]) // table[met, :1]
    return moved


def _undone(coefficients: np.ndarray) -> np.ndarray:
    """The rows whose :func:`transform` is ``coefficients``."""
    unit = transform(np.eye(COMPONENTS, dtype=np.int64)).astype(object)  # row i: coefficients of the i-th unit vector
    return coefficients @ unit.T // COMPONENTS
