"""Vectorised word and shingle hashes of whole Arrow text columns.

Words are maximal runs of characters other than space and tab to carriage
return.  All work is done on the UTF-8 buffer of a batch with numpy, without a
Python loop over words.  Hashes have 64 bits and depend on content only, so
equal words hash alike in every task, and different words of one pair of
documents practically never do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are hashed in groups of about this many bytes to bound memory; a longer
# text is a group of its own.
GROUP_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _byte_codes(lower: bool) -> np.ndarray:
    byte = np.arange(256, dtype=np.uint64)
    if lower:
        upper = (byte >= ord("A")) & (byte <= ord("Z"))
        byte = np.where(upper, byte + np.uint64(32), byte)
    return mix(byte + np.uint64(1))


SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to ``size``."""
    if size <= GROUP_BYTES:
        size = GROUP_BYTES
        if size in _powers:
            return _powers[size]
    tables = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size + 1, base, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    if size == GROUP_BYTES:
        _powers[size] = (tables[0], tables[1])
    return tables[0], tables[1]


def text_groups(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into ``(first row, offsets, bytes)`` groups of bounded size.

    Null counts as empty text.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, offsets[row:last + 1] - offsets[row], raw[offsets[row]:offsets[last]]
        row = last


def word_spans(offsets: np.ndarray, raw: np.ndarray,
               separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the words of a group, and the first word of each text.

    ``separators`` marks the byte values that stand between words.
    """
    size = len(raw)
    inside = np.zeros(size + 1, dtype=bool)
    np.logical_not(separators[raw], out=inside[:size])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[1:-1]
    begins[borders] = inside[borders]          # a text border ends a word
    starts = np.flatnonzero(begins)
    stops = ~inside
    stops[1:] &= inside[:-1]
    stops[0] = False
    cut = borders[(borders > 0) & inside[borders]]
    cut = cut[inside[cut - 1]]
    stops[cut] = True
    ends = np.flatnonzero(stops)
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """One hash for the bytes of each span, with A-Z read as a-z if ``lower``."""
    power, inverse = _power_table(len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes(lower)[raw] * power[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def hash_runs(words: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """One hash for each run ``words[begin:stop]``, dependent on the order of its words."""
    power, inverse = _power_table(len(words))
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * power[:len(words)], out=sums[1:])
    return mix((sums[stops] - sums[begins]) * inverse[begins] + (stops - begins).astype(np.uint64))


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where those of each text begin.

    A text with fewer words, but at least one, gives its whole word sequence
    as its only shingle.
    """
    counts = np.diff(first)
    number = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(number)])
    if not len(words):
        return np.zeros(0, np.uint64), begin
    rolled = words.copy()
    for step in range(1, width):
        rolled *= _BASE
        rolled[:len(words) - step] += words[step:]
    index = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], number)
    shingles = rolled[index]
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        value = np.uint64(counts[text])
        for word in words[first[text]:first[text + 1]]:
            value = np.uint64((int(value) * int(_BASE) + int(word)) & 0xFFFFFFFFFFFFFFFF)
        shingles[begin[text]] = value
    return mix(shingles), begin


def text_shingles(column: pa.Array, width: int, lower: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, shingle hashes, beginnings)`` for each group of texts of a column."""
    for row, offsets, raw in text_groups(column):
        starts, ends, first = word_spans(offsets, raw)
        hashes, begin = shingle_hashes(hash_spans(raw, starts, ends, lower), first, width)
        yield row, hashes, begin
