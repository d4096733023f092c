"""Find every passage of a set length that also starts earlier in the corpus.

Comparing all windows of all texts would shuffle several times the corpus, so
this module first finds the few that can repeat:

1. Each window is filed under one of its short runs, the one with the smallest
   hash.  Neighbouring windows share it, and equal windows always do.
   Where a run stands in too much differing text for one task, its windows are
   filed under longer runs instead, at last under all of their tokens.
2. Only keys met more than once in the corpus stay.
3. The stretches of text filed under those keys are grouped by key, and a
   comparison of the caller's choice finds the equal windows in each group.

Work is done on tokens (words or bytes).  A stretch met twice in one task is
settled there, so that a passage in a third of all documents reaches its group
once for each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.textbytes import byte_values, find_words, slide, span_hashes, text_chunks, window_hashes

# Text bytes of neighbouring groups that are compared together.
GROUP_BYTES = 1 << 20

# Differing text under one key, above which its windows get longer runs.  It is
# estimated from this share of the texts, taken in pieces.
KEY_BYTES = 4 << 20
SAMPLED = 1 / 64
PIECE_BYTES = 1 << 14

# Tokens of a run up to which hashing it token by token is faster than by running sums.
SHORT_RUN = 8

NO_KEYS = np.zeros(0, np.uint64)


@dataclass
class Tokens:
    """Tokens of several texts: a 64-bit value and byte span each, and each text's first token."""

    values: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def word_tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    words = find_words(data, offsets)
    return Tokens(words.hashes(), words.start, words.end, words.first)


def byte_tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    at = np.arange(len(data) + 1)
    return Tokens(byte_values(data), at[:-1], at[1:], offsets)


@dataclass(frozen=True)
class Kind:
    """What repeats: windows of ``width`` tokens, filed under runs of ``run`` tokens."""

    tokens: Callable[[np.ndarray, np.ndarray], Tokens]
    width: int
    run: int
    within: bool  # whether repeats inside one document count

    def runs(self) -> list[int]:
        """Lengths of the runs to file windows under, each twice the one before."""
        lengths = [self.run]
        while lengths[-1] < self.width:
            lengths.append(min(2 * lengths[-1], self.width))
        return lengths


@dataclass
class Stretches:
    """Neighbouring windows under one key: windows ``begin`` to ``end`` of text ``text``.

    ``again`` marks those with the key's run in two places, as in periodic
    text; only they can repeat within themselves.
    """

    key: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    again: np.ndarray


def _file_windows(values: np.ndarray, kind: Kind, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's key among its runs of ``run`` tokens, and marks for ``again``."""
    reach = kind.width - run + 1
    if run <= SHORT_RUN:
        runs = window_hashes(values, run)
    else:
        at = np.arange(len(values) - run + 1)
        runs = span_hashes(values, at, at + run)
    key = slide(runs, reach, np.minimum)
    again = np.zeros(len(key), bool)
    if kind.within:
        # Places of the runs that are the smallest of some window.  The windows
        # of two equal ones up to ``reach`` apart form one stretch, and if it
        # repeats within itself, the window that starts at the first is in it.
        edge = np.zeros(reach - 1, np.uint64)
        place = np.flatnonzero(slide(np.concatenate([edge, key, edge]), reach, np.maximum) == runs)
        twice = place[:-1][(runs[place[1:]] == runs[place[:-1]]) & (place[1:] - place[:-1] <= reach)]
        again[twice[twice < len(again)]] = True
    return key, again


def _is_in(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which ``keys`` are among the sorted ``wanted``, of which there is one at least."""
    return wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys


def _join_windows(tokens: Tokens, kind: Kind, key: np.ndarray, marks: np.ndarray) -> Stretches:
    """Stretches of neighbouring windows with equal keys, without those that cross texts."""
    windows = len(key)
    counts = np.diff(tokens.first)
    text = np.repeat(np.arange(len(counts)), counts)
    whole = text[:windows] == text[kind.width - 1:]  # the window lies in one text
    change = np.ones(windows, bool)
    change[1:] = (key[1:] != key[:-1]) | (text[1:windows] != text[:windows - 1]) | (whole[1:] != whole[:-1])
    begin = np.flatnonzero(change)
    end = np.append(begin[1:], windows)
    again = np.logical_or.reduceat(marks, begin)
    keep = whole[begin]
    return Stretches(key[begin[keep]], text[begin[keep]], begin[keep], end[keep], again[keep])


def find_stretches(tokens: Tokens, kind: Kind, crowded: np.ndarray = NO_KEYS) -> Stretches:
    """All stretches of the texts; no window is filed under one of the sorted
    ``crowded`` keys if a longer run can take its place."""
    windows = len(tokens.values) - kind.width + 1
    if windows <= 0:
        return Stretches(np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3, np.zeros(0, bool))
    key, marks = _file_windows(tokens.values, kind, kind.run)
    for run in kind.runs()[1:] if len(crowded) else ():
        full = _is_in(key, crowded)
        if not full.any():
            break
        longer, more = _file_windows(tokens.values, kind, run)
        key, marks = np.where(full, longer, key), np.where(full, more, marks)
    return _join_windows(tokens, kind, key, marks)


def crowded_keys(texts: DataFrame, kind: Kind) -> np.ndarray:
    """Sorted keys, of runs of any length but the longest, whose differing
    stretches in the one column of ``texts`` take more than about KEY_BYTES."""
    share = SAMPLED

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for _, _, data, _ in text_chunks(batch.column(0)):
                begin = np.arange(0, len(data), PIECE_BYTES)
                begin = begin[rng.random(len(begin)) < share]
                if not len(begin):
                    continue
                pieces = [data[a:a + PIECE_BYTES] for a in begin]
                tokens = kind.tokens(np.concatenate(pieces), np.cumsum([0, *map(len, pieces)]))
                if len(tokens.values) < kind.width:
                    continue
                for run in kind.runs()[:-1]:
                    found = _join_windows(tokens, kind, *_file_windows(tokens.values, kind, run))
                    last = found.end + kind.width - 2
                    yield pa.RecordBatch.from_arrays([
                        pa.array(found.key.view(np.int64)),
                        pa.array(span_hashes(tokens.values, found.begin, last + 1).view(np.int64)),
                        pa.array(tokens.end[last] - tokens.start[found.begin])], names=["key", "content", "size"])

    differing = texts.mapInArrow(sample, "key long, content long, size long").groupBy("key", "content").agg(F.max("size").alias("size"))
    found = differing.groupBy("key").agg(F.sum("size").alias("size")).where(F.col("size") > KEY_BYTES * share).select("key").collect()
    return np.sort(np.array([r["key"] for r in found], np.int64).view(np.uint64))


def _repeated_keys(docs: DataFrame, kind: Kind, parts: int, crowded: np.ndarray) -> DataFrame:
    """(id, keys): each document's keys that the corpus has more than once.

    Keys travel in one row for each task's slice of texts and group.  A key met
    twice in a slice is known to repeat: its documents pass by the group, which
    hears of the key once.
    """
    question, known, notice = 0, 1, 2

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, data, offsets in text_chunks(batch.column(1)):
                found = find_stretches(kind.tokens(data, offsets), kind, crowded)
                _, place, counts = np.unique(found.key, return_inverse=True, return_counts=True)
                again = (counts[place] > 1) | found.again
                notices = np.unique(found.key[again])
                key = np.concatenate([found.key, notices])
                owner = np.concatenate([ids[row + found.text], np.zeros(len(notices), np.int64)])
                what = np.concatenate([np.where(again, known, question), np.full(len(notices), notice)]).astype(np.uint8)
                group = (np.where(what == known, owner.astype(np.uint64), key >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(group, kind="stable")
                cuts = np.searchsorted(group[order], np.arange(parts + 1))
                rows = [(g, *(x[order[a:b]].tobytes() for x in (key, owner, what)))
                        for g, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                yield pa.RecordBatch.from_pylist([dict(zip(("group", "key", "owner", "what"), r)) for r in rows], filed)

    def select(table: pa.Table) -> pa.Table:
        key, owner, what = (np.frombuffer(b"".join(table[name].to_pylist()), kind_) for name, kind_ in
                            (("key", np.uint64), ("owner", np.int64), ("what", np.uint8)))
        asked = what != known
        names, place = np.unique(key[asked], return_inverse=True)
        total = np.bincount(place, np.where(what[asked] == notice, 2, 1), len(names))
        at = np.minimum(np.searchsorted(names, key), max(len(names) - 1, 0))
        seen = np.where(names[at] == key, total[at], 2) if len(names) else np.full(len(key), 2)
        keep = (what == known) | (what == question) & (seen > 1)
        return pa.table({"id": owner[keep], "key": key[keep].view(np.int64)})

    filed = pa.schema([("group", pa.int32()), ("key", pa.binary()), ("owner", pa.binary()), ("what", pa.binary())])
    rows = docs.mapInArrow(file, "group int, key binary, owner binary, what binary")
    found = rows.groupBy("group").applyInArrow(select, "id long, key long")
    return found.groupBy("id").agg(F.collect_list("key").alias("keys"))


def _slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """``data[start:end]`` of each span as a binary column."""
    lengths = end - start
    ends = np.concatenate([[0], np.cumsum(lengths)])
    flat = data[np.repeat(start - ends[:-1], lengths) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(flat)]).cast(pa.binary())


def repeated_spans(docs: DataFrame, kind: Kind, classes: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans): the token ranges of ``docs`` that repeat earlier ones.

    Texts are joined to their keys by an outer join of the two columns alone.
    A caller that joins the spans to the same columns in the same way moves the
    texts only once, since Spark then reuses the exchange.

    ``classes(data, offsets, group)`` names the windows of several stretches,
    given as bytes with the number of the key that each is filed under: equal
    names for equal windows of one key, 0 for those known not to repeat.  It
    returns a name for each token position; only those where a window starts
    are used.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            keys = np.unique(batch.column(2).flatten().to_numpy().view(np.uint64))
            for row, _, data, offsets in text_chunks(batch.column(1)):
                tokens = kind.tokens(data, offsets)
                found = find_stretches(tokens, kind, crowded)
                keep = np.isin(found.key, keys)
                key, text, begin, end, again = (x[keep] for x in (found.key, found.text, found.begin, found.end, found.again))
                content = span_hashes(tokens.values, begin, end + kind.width - 1)
                owner = ids[row + text]
                order = np.lexsort((begin, owner, content, key))
                same = np.zeros(len(order), bool)
                same[1:] = (key[order][1:] == key[order][:-1]) & (content[order][1:] == content[order][:-1])
                first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
                settled = same if kind.within else same & (owner[order] != owner[first])
                local = begin - tokens.first[text]
                ask = order[~settled]
                done = order[settled]
                nothing = pa.nulls(len(done), pa.binary())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([key[ask], _spread(owner[done])]).view(np.int64)),
                    pa.array(np.concatenate([owner[ask], owner[done]])),
                    pa.array(np.concatenate([local[ask], local[done]])),
                    pa.array(np.concatenate([end[ask] - begin[ask], end[done] - begin[done]])),
                    pa.array(np.concatenate([again[ask], again[done]])),
                    pa.concat_arrays([_slices(data, tokens.start[begin[ask]], tokens.end[end[ask] + kind.width - 2]), nothing]),
                ], names=["key", "id", "start", "windows", "again", "content"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, kind.within):
            asked = table["content"].is_valid()
            settled, table = table.filter(pc.invert(asked)), table.filter(asked)
            yield _spans(*(settled[c].to_numpy() for c in ("id", "start", "windows")), kind.width)
            if not table.num_rows:
                continue
            table, same = _differing(table, kind.within)
            yield _spans(*(same[c].to_numpy() for c in ("id", "start", "windows")), kind.width)
            if not table.num_rows:
                continue
            key, owner, start, windows = (table[c].to_numpy() for c in ("key", "id", "start", "windows"))
            _, _, data, offsets = next(text_chunks(table["content"].combine_chunks(), 1 << 62))
            first = kind.tokens(data, offsets).first[:-1]
            step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            name = classes(data, offsets, np.cumsum(np.append(0, key[1:] != key[:-1])))[np.repeat(first, windows) + step]
            may = name > 0
            name, doc, at = name[may], np.repeat(owner, windows)[may], (np.repeat(start, windows) + step)[may]
            order = np.lexsort((at, doc, name))
            new = np.ones(len(order), bool)
            new[1:] = name[order][1:] != name[order][:-1]
            earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            later = doc[order] != doc[earliest]
            if kind.within:
                later |= at[order] != at[earliest]
            yield _spans(doc[order][later], at[order][later], np.ones(later.sum(), np.int64), kind.width)

    texts = docs.select(id_col, text_col)
    crowded = crowded_keys(texts.dropna().select(text_col), kind)
    keyed = _repeated_keys(texts.dropna().select(F.col(id_col).cast("long"), text_col), kind, parts, crowded)
    asked = texts.join(keyed, F.col(id_col) == F.col("id"), "left").select("id", text_col, "keys").mapInArrow(
        cut, "key long, id long, start long, windows long, again boolean, content binary")
    spans = asked.repartition(parts, "key").sortWithinPartitions("key").mapInArrow(compare, "id long, start long, end long")
    return spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _equal_stretches(table: pa.Table, within: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows to keep, in order, and rows of stretches equal to an earlier one of their key."""
    _, _, data, offsets = next(text_chunks(table["content"].combine_chunks(), 1 << 62))
    content = span_hashes(byte_values(data), offsets[:-1], offsets[1:])
    key, owner, start = (table[c].to_numpy() for c in ("key", "id", "start"))
    order = np.lexsort((start, owner, content, key))
    new = np.ones(len(order), bool)
    new[1:] = (key[order][1:] != key[order][:-1]) | (content[order][1:] != content[order][:-1])
    earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = ~new if within else owner[order] != owner[earliest]
    return np.sort(order[~later]), order[later]


def _differing(table: pa.Table, within: bool) -> tuple[pa.Table, pa.Table]:
    """Stretches to compare window by window, and those equal to an earlier one.

    Of equal stretches only the earliest is left, and nothing of a key that then
    has one stretch, unless that can repeat within itself.
    """
    left, same = _equal_stretches(table, within)
    key = table["key"].to_numpy()[left]
    alone = ~table["again"].to_numpy()[left]
    alone[1:] &= key[1:] != key[:-1]
    alone[:-1] &= key[1:] != key[:-1]
    return table.take(pa.array(left[~alone])), table.take(pa.array(same))


def _spread(ids: np.ndarray) -> np.ndarray:
    """Settled rows need no group: spread them by document."""
    return window_hashes(ids.astype(np.uint64), 1)


def _whole_groups(batches: Iterator[pa.RecordBatch], within: bool) -> Iterator[pa.Table]:
    """Rows sorted by key, cut between keys into tables of about GROUP_BYTES.

    Of a key with more, stretches equal to an earlier one leave first, settled.
    """
    held: list[pa.RecordBatch] = []
    limit = GROUP_BYTES
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= limit:
            table = pa.Table.from_batches(held)
            keys = table["key"].to_numpy()
            asked = table["content"][-1].is_valid
            cut = int(np.searchsorted(keys, keys[-1])) if asked else len(keys)
            if cut:
                yield table.slice(0, cut)
                table = table.slice(cut)
            else:
                left, same = _equal_stretches(table, within)
                settled = table.take(pa.array(same))
                yield settled.set_column(settled.schema.get_field_index("content"), "content", pa.nulls(len(same), pa.binary()))
                table = table.take(pa.array(left))
            held = table.combine_chunks().to_batches()
            limit = max(GROUP_BYTES, 2 * table.nbytes)
    if held:
        yield pa.Table.from_batches(held)


def _spans(ids: np.ndarray, start: np.ndarray, windows: np.ndarray, width: int) -> pa.RecordBatch:
    """(id, start, end) of tokens covered, with touching windows of a document joined."""
    order = np.lexsort((start, ids))
    ids, start = ids[order], start[order]
    end = start + windows[order] + width - 1
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (start[1:] > end[:-1])
    at = np.flatnonzero(new)
    last = np.maximum.reduceat(end, at) if len(at) else end
    return pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(start[at]), pa.array(last)], names=["id", "start", "end"])


def covered(spans: list[dict] | None, length: int) -> np.ndarray:
    """Which of ``length`` tokens lie in any span."""
    depth = np.zeros(length + 1, np.int64)
    for span in spans or ():
        depth[min(span["start"], length)] += 1
        depth[min(span["end"], length)] -= 1
    return np.cumsum(depth[:-1]) > 0
