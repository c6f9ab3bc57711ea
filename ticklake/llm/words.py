"""Words and word shingles of Arrow text columns as 64-bit keys, without a Python loop per word.

A word's key is a polynomial in its bytes, taken from running sums over the text's
buffer, so the cost is a few array operations per byte.  Texts are handled in
groups of about a megabyte; a longer text forms a group of its own.  Keys are taken from a
quarter of a megabyte at a time, so that a task holds little beside its batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 20
CUT_BYTES = 1 << 18

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[ord("A") : ord("Z") + 1] += 32

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@dataclass
class Words:
    """The words of consecutive texts of one batch."""

    first: int  # position of the first text in the batch
    bounds: np.ndarray  # where each text's words begin, and the end of the last
    keys: np.ndarray  # one key per word
    starts: np.ndarray  # byte position of each word in the batch's buffer
    ends: np.ndarray


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread every bit of the keys over all 64 bits."""
    keys = keys ^ (keys >> np.uint64(30))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    keys = keys ^ (keys >> np.uint64(27))
    keys = keys * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, BASE, dtype=np.uint64)
    down = np.full(size, INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8), offsets


def _groups(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    first, texts = 0, len(offsets) - 1
    while first < texts:
        last = int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1
        last = min(max(last, first + 1), texts)
        yield first, last
        first = last


def _cuts(data: np.ndarray, begin: int, end: int) -> Iterator[tuple[int, int]]:
    """Split a long stretch of bytes after white space; a word is never cut."""
    while begin < end:
        stop = min(begin + CUT_BYTES, end)
        if stop < end:
            spaces = np.flatnonzero(IS_SPACE[data[begin:stop]])
            while not len(spaces) and stop < end:
                stop = min(stop + CUT_BYTES, end)
                spaces = np.flatnonzero(IS_SPACE[data[begin:stop]])
            if stop < end:
                stop = begin + int(spaces[-1]) + 1
        yield begin, stop
        begin = stop


def _keys(data: np.ndarray, edges: np.ndarray, begin: int, end: int, fold: np.ndarray, breaks):
    piece = data[begin:end]
    word = ~IS_SPACE[piece]
    edge = np.zeros(len(piece) + 1, dtype=bool)
    edge[[0, -1]] = True
    edge[edges[(edges > begin) & (edges < end)] - begin] = True
    edge[1:] |= ~word
    edge[:-1] |= ~word
    if breaks is not None:
        kind = breaks[piece]
        edge[1:-1] |= kind[1:] != kind[:-1]
    starts = np.flatnonzero(word & edge[:-1])
    ends = np.flatnonzero(word & edge[1:]) + 1
    up, down = _powers(max(CUT_BYTES, 1 << int(len(piece) - 1).bit_length()))
    sums = np.zeros(len(piece) + 1, dtype=np.uint64)
    np.cumsum((fold[piece].astype(np.uint64) + np.uint64(1)) * up[: len(piece)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts + begin, ends + begin


def words(column, fold: np.ndarray = LOWER, breaks: np.ndarray | None = None) -> Iterator[Words]:
    """The words of a text column, group by group, in order.

    ``fold`` maps bytes before they are compared (``LOWER``: A-Z equal a-z).
    ``breaks`` gives each byte a class; a word then also ends where the class changes.
    """
    data, offsets = text_buffer(column)
    for first, last in _groups(offsets):
        edges = offsets[first : last + 1]
        found = [_keys(data, edges, a, b, fold, breaks) for a, b in _cuts(data, int(edges[0]), int(edges[-1]))]
        keys, starts, ends = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, t) for t in (np.uint64, np.int64, np.int64))
        del found  # else held until the next group
        yield Words(first, np.searchsorted(starts, edges), keys, starts, ends)


def shingles(keys: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every run of ``width`` words, and where each text's runs begin.

    A text with fewer words has one key, that of its whole word sequence; a text
    without words has none.
    """
    size = len(keys)
    padded = np.concatenate([keys, np.zeros(width, dtype=np.uint64)])
    runs = np.zeros(size, dtype=np.uint64)
    for step in range(width):
        runs = runs * np.uint64(BASE) + padded[step : step + size]
    counts = np.diff(bounds)
    valid = np.arange(size) + width <= np.repeat(bounds[1:], counts)
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        total = int(counts[text])
        for key in keys[bounds[text] : bounds[text + 1]]:
            total = (total * INVERSE + int(key)) & ((1 << 64) - 1)
        runs[bounds[text]] = total
        valid[bounds[text]] = True
    return mix(runs[valid]), np.concatenate([[0], np.cumsum(valid)])[bounds]
