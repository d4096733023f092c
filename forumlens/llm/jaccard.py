"""Near-duplicate documents by exact Jaccard similarity of word n-grams.

The overlaps of all documents are the product of the document by n-gram
incidence matrix with its transpose.  It is computed in blocks.  Min-hash keys
put documents that can be similar into the same block; in a block, overlap
counts are added up from the n-grams' document lists, and pairs below the
overlap that their sizes demand are discarded.  Documents with equal n-gram
sets are one row of the matrix, and a document that has joined a group leaves
the lists, so that a large group of copies costs about one pass over its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.textbytes import LOWER, find_words, mix, text_chunks, window_hashes
from forumlens.operators.graph import smallest_reachable
from forumlens.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# A pair of similarity s shares at least one key with probability
# 1 - (1 - s^ROWS)^BANDS: all but 4 in 10 million at 0.8, more above.
BANDS, ROWS = 49, 6
_FACTORS = np.random.default_rng(5).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Documents in a block of a large candidate group; every two blocks are compared.
BLOCK_DOCUMENTS = 4_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words.

    A-Z are lower-cased.  A text with fewer words has one run of them all, one
    without words an empty set.
    """
    found = find_words(LOWER[data], offsets)
    hashes = found.hashes()
    windows = window_hashes(hashes, words)
    for a, b in zip(found.first[:-1], found.first[1:]):
        if b - a >= words:
            yield np.unique(windows[a:b - words + 1])
        else:
            yield window_hashes(hashes[a:b], int(b - a)) if b > a else windows[:0]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Min-hash keys of a non-empty set; similar sets probably share one."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 256):
        np.minimum(least, (shingles[at:at + 256, None] * _FACTORS).min(axis=0), out=least)
    rows = mix(least).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys * np.uint64(31) + rows[:, k])
    return keys


def similar_groups(sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> np.ndarray:
    """For each set, the first one that it reaches by links of ``percent`` similarity.

    The rows of the product are taken in search order: a set's overlaps with
    all sets not yet reached are counted from the lists of its n-grams.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    group = np.full(count, -1)
    waiting = count
    for first in range(count):
        if group[first] >= 0:
            continue
        group[first], found = first, [first]
        waiting -= 1
        while found and waiting:
            row = found.pop()
            left, right = np.searchsorted(grams, sets[row], "left"), np.searchsorted(grams, sets[row], "right")
            lengths = right - left
            at = np.repeat(right - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
            overlap = np.bincount(owner[at], minlength=count)
            # 100 |A and B| >= percent |A or B|
            linked = (group < 0) & ((100 + percent) * overlap >= percent * (sizes + sizes[row])) & (overlap > 0)
            new = np.flatnonzero(linked)
            group[new] = first
            waiting -= len(new)
            found.extend(new.tolist())
            if 2 * waiting * sizes.mean() < len(owner):  # drop lists of sets already reached
                keep = group[owner] < 0
                grams, owner = grams[keep], owner[keep]
    return group


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, set_key, bands) of each document."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands = [], [], []
            for _, _, data, offsets in text_chunks(batch.column(1)):
                for s in shingle_sets(data, offsets, words):
                    counts.append(len(s))
                    high, low = mix(s).sum(dtype=np.uint64), mix(s * _FACTORS[0]).sum(dtype=np.uint64)
                    keys.append(int(high).to_bytes(8) + int(low).to_bytes(8) if len(s) else None)
                    bands.append(band_keys(s).view(np.int64) if len(s) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_key", "bands"])

    return docs.mapInArrow(profile, "id long, n_shingles long, set_key binary, bands array<long>")


def _block_links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(u, v) linking each document to the first of its group, from rows
    (block, id, text) that lie together and sorted by block."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            group = similar_groups(sets, percent) if len(ids) > 1 else np.zeros(len(ids), np.int64)
            own = np.array(ids, np.int64)
            far = group != np.arange(len(ids))
            return pa.RecordBatch.from_arrays([pa.array(own[far]), pa.array(own[group[far]])], names=["u", "v"])

        for batch in batches:
            names = batch.column(0).to_pylist()
            numbers = batch.column(1).to_pylist()
            at = 0
            for _, _, data, offsets in text_chunks(batch.column(2)):
                for s in shingle_sets(data, offsets, words):
                    if names[at] != block:
                        if len(ids) > 1:
                            yield links()
                        block, ids, sets = names[at], [], []
                    ids.append(numbers[at])
                    sets.append(s)
                    at += 1
        if len(ids) > 1:
            yield links()

    return texts.mapInArrow(compare, "u long, v long")


def _smallest_by_key(keys: DataFrame) -> DataFrame:
    """Distinct (u, v): each ``first`` and the smallest one that shares a key with it."""
    smallest = F.first("first").over(Window.partitionBy("key").orderBy("first"))
    return keys.select(F.col("first").alias("u"), smallest.alias("v")).where("u <> v").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_shingles, component_id) of every document.

    Documents link when their sets of ``words``-word runs have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id
    reachable by links, the document's own included.  Documents without words
    link with nothing.  Ids are integers; a null id has a null component and
    links with nothing, and repeated ids count as one document's rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = _profiles(source, words).checkpoint()
    usable = profiles.where(F.col("id").isNotNull() & F.col("set_key").isNotNull())
    # One document stands for all with the same set.
    sets = usable.groupBy("set_key").agg(F.min("id").alias("first"), F.min_by("bands", "id").alias("bands")).checkpoint()
    keys = sets.select("first", F.explode("bands").alias("key"))
    linked = smallest_reachable(_smallest_by_key(keys))
    candidates = linked.unionByName(linked.select("root", F.col("root").alias("id")).distinct())
    sizes = candidates.groupBy("root").agg(F.count(F.lit(1)).alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own")))
    placed = (
        candidates.join(sizes, "root").withColumn("blocks", blocks).withColumn("own", own)
        .select("id", "root", "own", F.explode(other).alias("other"))
        .select("id", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
    )
    texts = source.join(placed, "id").select("block", "id", "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    together = texts.repartition(parts, "block").sortWithinPartitions("block", "id")
    same_set = usable.join(sets.select("set_key", "first"), "set_key").where("id <> first").select(
        F.col("id").alias("u"), F.col("first").alias("v"))
    groups = smallest_reachable(_block_links(together, words, percent).unionByName(same_set))
    return (
        profiles.join(groups, "id", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id"))
    )
