"""Remove byte strings that occur earlier in the corpus, in any document.

Stretches that can repeat come together in groups (see
:mod:`forumlens.llm.passages`).  A group's stretches are dealt into shards; the
shards' sorted suffixes are merged (see :mod:`forumlens.llm.bwt`), and intervals
with a common prefix as long as a string are its repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.bwt import common_prefixes
from forumlens.llm.passages import Kind, byte_tokens, covered, repeated_spans
from forumlens.llm.textbytes import text_chunks

STRING_BYTES = 100
SHARDS = 4


def repeated_strings(docs: DataFrame, width: int = STRING_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans): byte ranges covered by ``width``-byte strings that also start
    earlier: in a document with a smaller id, or before in the same one.

    Ids are integers, one for each text; rows with a null id or text are left
    out, and documents without repeats have no row.
    """

    def classes(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> np.ndarray:
        return common_prefixes(data, offsets, width, np.arange(len(group)) % SHARDS)

    return repeated_spans(docs, Kind(byte_tokens, width, max(1, width // 4), within=True), classes, id_col, text_col)


def cut_repeats(docs: DataFrame, width: int = STRING_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, removed, kept) of every document.

    ``removed`` lists the maximal removed ranges, ``kept`` has the bytes left,
    which may begin or end inside a character.  A null text counts as empty.
    """
    spans = repeated_strings(docs, width, id_col, text_col).withColumnRenamed("id", "_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(2).to_pylist()
            total, removed, ranges, kept = [], [], [], []
            for row, end, data, offsets in text_chunks(batch.column(1)):
                for i in range(end - row):
                    text = data[offsets[i]:offsets[i + 1]]
                    drop = covered(found[row + i], len(text)) if found[row + i] else np.zeros(len(text), bool)
                    edges = np.flatnonzero(np.diff(drop, prepend=False, append=False))
                    total.append(len(text))
                    removed.append(int(drop.sum()))
                    ranges.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                    kept.append(text[~drop].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(ranges, range_type), pa.array(kept, pa.binary())],
                names=[id_col, "n_bytes", "n_removed", "removed", "kept"])

    range_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kind = docs.schema[id_col].dataType.simpleString()
    joined = docs.select(id_col, text_col).join(spans, F.col(id_col) == F.col("_id"), "left").select(id_col, text_col, "spans")
    return joined.mapInArrow(cut, f"`{id_col}` {kind}, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept binary")
