"""Whole Arrow text columns as byte arrays: words, word hashes and windows.

Splitting a column into Python strings costs more than all later work, so
these helpers find the words of many documents at once in the column's UTF-8
buffer.  ASCII delimiters never occur inside a multi-byte character, which
makes byte positions safe word boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text bytes handled at a time; the work arrays take about 60 bytes for each.
CHUNK_BYTES = 1 << 20

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20240304).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of slices with about ``limit`` bytes.

    A slice holds whole texts, so one longer than ``limit`` has its own.  Null
    texts are empty.
    """
    column = column.fill_null("").cast(pa.large_binary())
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        part = offsets[row:end + 1]
        yield row, end, data[part[0]:part[-1]], part - part[0]
        row = end


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span, from running sums."""
    power = np.full(len(values) + 1, _BASE, np.uint64)
    power[0] = 1
    np.cumprod(power, out=power)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=sums[1:])
    power[1:] = _INVERSE
    np.cumprod(power, out=power)
    return mix((sums[end] - sums[start]) * power[start])


@dataclass
class Words:
    """The words of several texts: byte spans, and each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(byte_values(self.data), self.start, self.end)


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit number for each byte."""
    return _BYTE_VALUES[data]


def find_words(data: np.ndarray, offsets: np.ndarray, delimiters: np.ndarray = SPACES,
               breaks: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes outside ``delimiters`` (a 256-entry table) in each
    text.  A word also ends before each byte marked in ``breaks``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~delimiters[data]
    cut = np.zeros(len(data) + 1, bool)
    if breaks is not None:
        cut[:-1] = breaks
    cut[offsets] = True
    here, before = inside[1:], inside[:-1]
    start = np.flatnonzero(here & (~before | cut))
    end = np.flatnonzero(before & (~here | cut))
    return Words(data, start, end, np.searchsorted(start, offsets))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive values (order matters)."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    factor = 1
    for k in range(width):
        factor = factor * _BASE % 2**64
        total += values[k:k + n] * np.uint64(factor)
    return mix(total)


def slide(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (np.minimum or np.maximum) over each run of ``width`` values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = choose(out[:len(out) - step], out[step:])
        have += step
    return out


_SPACE = re.compile(rb"[ \t-\r]")


def word_lists(text: bytes, limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The words between ASCII white space, those of about ``limit`` bytes at a time."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + limit)
        end = space.start() if space else len(text)
        yield text[at:end].split()
        at = end
