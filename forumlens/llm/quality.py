"""Score documents for quality from statistics of their whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.boosting import Forest, fit_forest
from forumlens.llm.textbytes import LOWER, find_words, mix, text_chunks
from forumlens.session import checkpoint_root

# Labelled documents that a classifier is fitted on, at most.
TRAINING_ROWS = 40_000

# Kinds of bytes counted: space, line feed, lower case, upper case, digit,
# sentence marks, vertical bar, brackets and slashes, other ASCII, non-ASCII.
_KINDS = 10
_KIND = np.full(256, 8, np.uint8)
_KIND[[9, 13, 32]], _KIND[10] = 0, 1
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 2, 3, 4
_KIND[[ord(c) for c in ".,;:?"]], _KIND[ord("|")] = 5, 6
_KIND[[ord(c) for c in "()[]{}<>/\\=&"]] = 7
_KIND[128:] = 9
_LINE_END = np.zeros(256, bool)
_LINE_END[10] = True

STATISTICS = (
    "spaces", "line_feeds", "lower", "upper", "digits", "marks", "bars", "brackets", "other", "non_ascii",
    "log_words", "word_length", "distinct_words", "commonest_word", "distinct_lines", "line_words", "long_words",
)


def _per_text(doc: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes, and repeats of the commonest one, in each text."""
    keys = np.sort((doc.astype(np.uint64) << np.uint64(40)) | (mix(hashes) >> np.uint64(24)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    of = (keys[new] >> np.uint64(40)).astype(np.int64)
    most = np.zeros(count)
    np.maximum.at(most, of, np.diff(np.append(new, len(keys))))
    return np.bincount(of, minlength=count), most


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; all zero for an empty one."""
    count = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    doc = np.repeat(np.arange(count), np.diff(offsets))
    kinds = np.bincount(doc * _KINDS + _KIND[data], minlength=count * _KINDS).reshape(count, _KINDS) / size[:, None]
    words = find_words(LOWER[data], offsets)
    n_words = np.diff(words.first)
    word_doc, length = np.repeat(np.arange(count), n_words), words.end - words.start
    distinct, commonest = _per_text(word_doc, words.hashes(), count)
    lines = find_words(data, offsets, _LINE_END)
    n_lines = np.diff(lines.first)
    distinct_lines, _ = _per_text(np.repeat(np.arange(count), n_lines), lines.hashes(), count)
    n, m = np.maximum(n_words, 1), np.maximum(n_lines, 1)
    return np.column_stack([
        kinds, np.log1p(n_words), np.bincount(word_doc, length, count) / n, distinct / n, commonest / n,
        distinct_lines / m, np.log1p(n_words / m), np.bincount(word_doc, length > 15, count) / n,
    ])


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, statistics) of every document, in one pass over the texts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [text_statistics(data, offsets) for _, _, data, offsets in text_chunks(batch.column(1))]
            flat = np.concatenate(parts).astype(np.float32).ravel() if parts else np.zeros(0, np.float32)
            ends = np.arange(0, len(flat) + 1, len(STATISTICS), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, flat)], names=[id_col, "statistics"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(measure, f"`{id_col}` {kind}, statistics array<float>")


def fit_quality(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                max_rows: int = TRAINING_ROWS) -> Forest:
    """A classifier from the statistics of labelled documents.

    Of more than ``max_rows`` labelled documents, those with the smallest id
    hashes are used; that many short rows of numbers come to the driver.  Null
    labels and ids are left out.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("_label"))
    rows = measured.join(known, id_col).orderBy(F.xxhash64(F.col(id_col).cast("string")), id_col, "_label").limit(max_rows)
    got = rows.select("statistics", "_label").toPandas()
    x = np.stack(got["statistics"].to_numpy()) if len(got) else np.zeros((0, len(STATISTICS)))
    return fit_forest(x.astype(np.float64), got["_label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_rows: int = TRAINING_ROWS) -> DataFrame:
    """(id, score) for every row of ``docs``: how likely its label is 1.

    The classifier learns from ``labels`` (id, label) alone.  Null and empty
    texts have statistics of zero and are scored like any other.
    """
    checkpoint_root(docs.sparkSession)
    measured = with_statistics(docs, id_col, text_col).checkpoint()
    forest = fit_quality(measured, labels, id_col, label_col, max_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(forest.predict(x))], names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return measured.mapInArrow(score, f"`{id_col}` {kind}, score double")


def keep_quality(docs: DataFrame, forest: Forest, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, in one pass and without a shuffle."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [text_statistics(data, offsets) for _, _, data, offsets in text_chunks(batch.column(at))]
            if parts:
                yield batch.filter(pa.array(forest.predict(np.concatenate(parts).astype(np.float32).astype(np.float64)) >= least))

    at = docs.columns.index(text_col)
    return docs.mapInArrow(select, docs.schema)
