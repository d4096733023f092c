"""Pack tokenised documents into fixed-length training sequences.

Documents are tokenised where they lie; only one small row per piece is
shuffled.  Pieces are dealt evenly into blocks, and each block is packed by
large-item matching: no sequence can hold three pieces longer than a third of
it, so those are matched in pairs first, and shorter ones go to the gap that
they fill best.  A block wastes at most about one sequence, whatever the size
of the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.token_files import BATCH_BYTES, shared_words
from forumlens.session import checkpoint_root

SEQUENCE_TOKENS = 4096
# Pieces packed together in one task.
BLOCK_PIECES = 25_000

PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Rows (id, piece, start, length, ids_crc32) of each document's tokens.

    A document is its text's ids and ``end_id``; one longer than ``capacity``
    is cut into pieces of that length, the last of which may be shorter.
    ``keep_ids`` adds the ids themselves.  Null and empty texts have the end id
    alone.
    """
    tokenizer = shared_words(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def rows(ids: pa.Array, found: list[tuple], tokens: list[bytes]) -> pa.RecordBatch:
        at, piece, start, length, crc = (np.array(x, np.int64) for x in zip(*found))
        columns = [ids.take(pa.array(at)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))]
        if keep_ids:
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(tokens), "<i4"))))
        return pa.RecordBatch.from_arrays(columns, names=names)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer()
        for batch in batches:
            size, found, tokens = 0, [], []
            for row, ids in enumerate(words.encode_column(batch.column(1))):
                ids += end
                size += len(ids)
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + capacity)]
                    found.append((row, piece, start, len(part) // 4, zlib.crc32(part)))
                    if keep_ids:
                        tokens.append(part)
                if size >= BATCH_BYTES or row == len(batch) - 1:
                    yield rows(batch.column(0), found, tokens)
                    size, found, tokens = 0, [], []

    names = [id_col, "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {PIECE_SCHEMA}" + ", ids array<int>" * keep_ids
    return docs.select(id_col, text_col).mapInArrow(pieces, schema)


def match_and_fill(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, in as few sequences as the method finds.

    Sets of lengths and gaps are the bits of an integer, so the best fit is
    found without a search.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    n_large = int(np.searchsorted(-lengths[order], -(capacity // 3), "left"))
    large: dict[int, list[int]] = {}
    sizes = 0
    for i in order[:n_large][::-1].tolist():
        large.setdefault(int(lengths[i]), []).append(i)
        sizes |= 1 << int(lengths[i])
    gaps: dict[int, list[int]] = {}
    free, opened = 0, 0

    def take(most: int) -> int | None:
        nonlocal sizes
        size = (sizes & ((1 << (most + 1)) - 1)).bit_length() - 1
        if size < 0:
            return None
        i = large[size].pop()
        if not large[size]:
            sizes ^= 1 << size
        return i

    def leave(gap: int, at: int) -> None:
        nonlocal free
        gaps.setdefault(gap, []).append(at)
        free |= 1 << gap

    while (i := take(capacity)) is not None:
        gap = capacity - int(lengths[i])
        sequence[i] = opened
        if (j := take(gap)) is not None:
            sequence[j], offset[j] = opened, lengths[i]
            gap -= int(lengths[j])
        leave(gap, opened)
        opened += 1
    for i in order[n_large:].tolist():
        size = int(lengths[i])
        fitting = free >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            at = gaps[gap].pop()
            if not gaps[gap]:
                free ^= 1 << gap
        else:
            gap, at = capacity, opened
            opened += 1
        sequence[i], offset[i] = at, capacity - gap
        leave(gap - size, at)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``pieces`` needs a column ``length`` of 1 to ``capacity``; other columns
    pass through.  They are checkpointed once, which fixes how they are dealt
    into blocks even if an executor is lost.
    """
    checkpoint_root(pieces.sparkSession)
    fixed = pieces.checkpoint()
    blocks = max(1, -(-fixed.count() // block_pieces))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = match_and_fill(group["length"].to_numpy(np.int64), capacity)
        return group.assign(sequence_id=group["_block"] * 2**32 + sequence, offset=offset).drop(columns="_block")

    dealt = fixed.withColumn("_block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_block").applyInPandas(place, f"{schema}, sequence_id long, offset long")
