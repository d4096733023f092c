"""Sorted suffixes of shards, merged as Burrows-Wheeler transforms are.

Each shard's suffixes are sorted once, by their first 8 bytes.  Interleaving the
sorted shards gives intervals of suffixes with a common prefix.  A merge step
goes from the suffixes of all intervals to their predecessors and deals these
out by the bytes that they add, which keeps the order that the suffixes had.
Since the intervals already order as many bytes as are known, each step doubles
the prefix.  A suffix that is alone has no repeats, and neither have its
predecessors, so both leave the merge.
"""

from __future__ import annotations

import numpy as np

# Bytes that fit a 64-bit integer.
SORTED_BYTES = 8


def first_bytes(data: np.ndarray, count: int) -> np.ndarray:
    """The next ``count`` bytes from each position, up to 8, as one integer that orders like them."""
    packed = np.zeros(len(data), np.uint64)
    for step in range(count):
        packed <<= np.uint64(8)
        packed[:len(data) - step] |= data[step:]
    return packed


def common_prefixes(data: np.ndarray, offsets: np.ndarray, depth: int, shard_of: np.ndarray) -> np.ndarray:
    """A number for each position of several strings: equal where the next
    ``depth`` bytes are, in their order, and 0 where these don't repeat or the string ends.

    ``shard_of`` puts each string into a shard.
    """
    lengths = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    known = min(SORTED_BYTES, depth)
    first = first_bytes(data, known)
    shard = np.where(place + known <= np.repeat(lengths, lengths), np.repeat(shard_of, lengths), -1)
    shards = [np.flatnonzero(shard == number) for number in np.unique(shard_of)]
    suffix = np.concatenate([np.zeros(0, np.int64), *(s[np.argsort(first[s])] for s in shards)])
    # A stable sort merges runs that are sorted already.
    suffix = suffix[np.argsort(first[suffix], kind="stable")]
    suffix, interval = _shared(suffix, first[suffix])
    while known < depth:
        step = min(known, depth - known)
        number = np.zeros(len(data), np.uint64)
        number[suffix] = interval
        inside = place[suffix] >= step
        before = suffix[inside] - step
        added = number[before] << np.uint64(32) | interval[inside]
        repeats = number[before] > 0
        before, added = before[repeats], added[repeats]
        dealt = np.argsort(added)
        suffix, interval = _shared(before[dealt], added[dealt])
        known += step
    names = np.zeros(len(data), np.int64)
    names[suffix] = interval
    return names


def _shared(suffix: np.ndarray, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted suffixes those whose prefix another one has, and the numbers of their intervals, from 1."""
    new = np.ones(len(suffix) + 1, bool)
    new[1:-1] = prefix[1:] != prefix[:-1]
    shared = ~(new[:-1] & new[1:])
    return suffix[shared], np.cumsum(new[:-1][shared], dtype=np.uint64)
