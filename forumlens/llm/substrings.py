"""Remove passages of words that an earlier document already has.

The suffixes of all texts are split into groups small enough for a task by
word runs, longer ones where a run is common (see :mod:`forumlens.llm.passages`).  Each group's suffixes form a subtree of the
corpus's suffix tree.  Its nodes are named level by level: equal prefixes of
1, 2, 4, ... words get equal numbers, and two numbers together name a prefix
of the next length.  Nodes as deep as a window with several leaves are the
repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.passages import Kind, covered, repeated_spans, word_tokens
from forumlens.llm.textbytes import find_words, text_chunks

WINDOW_WORDS = 13


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers that are equal where both ``a`` and ``b`` are."""
    return np.unique(a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64), return_inverse=True)[1]


def subtree_nodes(words: np.ndarray, prefix: np.ndarray, depth: int) -> np.ndarray:
    """The node (from 1) at ``depth`` above each suffix, given words and prefix group by position."""
    node = np.unique(words, return_inverse=True)[1]
    have = 1
    while have < depth:
        step = min(have, depth - have)
        node = _pair(node, np.append(node[step:], np.zeros(step, node.dtype)))
        have += step
    return _pair(node, prefix) + 1


def repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans): ranges of words covered by ``width``-word passages that also
    start in a document with a smaller id.  Documents without any have no row.

    Ids are integers, one for each text; rows with a null id or text are left out.
    """

    def classes(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> np.ndarray:
        tokens = word_tokens(data, offsets)
        return subtree_nodes(tokens.values, np.repeat(group, np.diff(tokens.first)), width)

    return repeated_spans(docs, Kind(word_tokens, width, min(4, width), within=False), classes, id_col, text_col)


def remove_repeats(docs: DataFrame, width: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``text`` rid of the words in :func:`repeated_passages`, and
    n_words, n_removed and kept_sha256 (of the words left, joined by spaces).

    A text without repeats stays as it is; in others the white space after a
    removed word goes with it.  Null texts stay null and have no words.
    """
    spans = repeated_passages(docs, width, id_col, text_col).withColumnRenamed("id", "_id").withColumnRenamed("spans", "_spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(1).to_pylist()
            texts, total, removed, hashes = [], [], [], []
            for row, end, data, offsets in text_chunks(batch.column(0)):
                words = find_words(data, offsets)
                raw = data.tobytes()
                for i in range(end - row):
                    a, b = words.first[i], words.first[i + 1]
                    text = raw[offsets[i]:offsets[i + 1]]
                    kept = text.split()
                    gone = 0
                    if found[row + i]:
                        drop = covered(found[row + i], b - a)
                        kept = [w for w, d in zip(kept, drop) if not d]
                        ends = np.append(words.start[a + 1:b], offsets[i + 1])
                        text = raw[offsets[i]:words.start[a]] + b"".join(
                            raw[s:e] for s, e, d in zip(words.start[a:b], ends, drop) if not d)
                        gone = int(drop.sum())
                    texts.append(text.decode())
                    total.append(b - a)
                    removed.append(gone)
                    hashes.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            valid = batch.column(0).is_valid()
            yield pa.RecordBatch.from_arrays(
                [pc.if_else(valid, pa.array(texts, pa.string()), None), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(hashes, pa.string()), *batch.columns[2:]], names=names)

    rest = [c for c in docs.columns if c != text_col]
    names = [text_col, "n_words", "n_removed", "kept_sha256", *(f"_{i}" for i in range(len(rest)))]
    joined = docs.join(spans, F.col(id_col) == F.col("_id"), "left").select(
        text_col, "_spans", *(F.col(c).alias(f"_{i}") for i, c in enumerate(rest)))
    schema = f"`{text_col}` string, n_words long, n_removed long, kept_sha256 string" + "".join(
        f", _{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(rest))
    out = joined.mapInArrow(remove, schema)
    return out.select(*(F.col(text_col) if c == text_col else F.col(f"_{rest.index(c)}").alias(c) for c in docs.columns),
                      "n_words", "n_removed", "kept_sha256")
