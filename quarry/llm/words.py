"""Words and hashes of many texts at once, as numpy arrays over one byte buffer.

A batch of texts is one ``uint8`` array plus the offset at which each text starts.  Word bounds, word hashes
and hashes of word sequences are then a few vector operations per batch, with no Python object per word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_SLICE = 1 << 18

SPACES = np.ones(256, bool)  # what separates words: \x20 and \x09-\x0D
SPACES[[0x20, *range(0x09, 0x0E)]] = False
#: Letters, digits and everything outside ASCII, after lower-casing.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BYTE_VALUE = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * U64(2) + U64(1)


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, U64), np.full(n, pow(_BASE, -1, 1 << 64), U64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    up, down = _powers(1 << max(20, int(n).bit_length()))
    return up[:n], down[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of every bit over the whole 64-bit word."""
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return (h ^ (h >> U64(29))) * U64(0xFF51AFD7ED558CCD) ^ (h >> U64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column in one array, and where each text starts and the last ends; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def text_column(data: np.ndarray, at: np.ndarray) -> pa.Array:
    """The inverse of :func:`text_bytes`."""
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))).cast(pa.string())


def word_bounds(data: np.ndarray, at: np.ndarray, word: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text (one more entry at the end)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    inside = word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cut = at[(at > 0) & (at < len(data))]  # a word also ends where its text ends
    first[cut] = inside[cut]
    last[cut - 1] = inside[cut - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, at)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; works through slices of the bytes, so that temporaries stay small."""
    out, i = np.empty(len(starts), U64), 0
    while i < len(starts):
        a = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, a + _SLICE, side="right")))
        part = data[a : ends[j - 1]]
        up, down = powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, U64)
        np.cumsum(_BYTE_VALUE[part] * up[:-1], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - a] - sums[starts[i:j] - a]) * down[starts[i:j] - a]
        i = j
    return mixed(out)


def sequence_hashes(words: np.ndarray, length: int | np.ndarray, where: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``length`` words that start at each position of ``where``."""
    up, down = powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, U64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mixed((sums[where + length] - sums[where]) * down[where])


def full_windows(first: np.ndarray, length: int) -> np.ndarray:
    """Positions at which ``length`` words of one text start."""
    if not first[-1]:
        return np.zeros(0, np.int64)
    ends = np.repeat(first[1:], np.diff(first))
    where = np.arange(first[-1])
    return where[where + length <= ends]


def covered(n: int, where: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``length`` words that starts at one of ``where``."""
    steps = np.zeros(n + 1, np.int32)
    np.add.at(steps, where, 1)
    np.add.at(steps, where + length, -1)
    return np.cumsum(steps[:-1]) > 0


def runs(flags: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of set flags that do not cross a text: start, end, and the number of runs before each text."""
    begin, end = flags.copy(), flags.copy()
    begin[1:] &= ~flags[:-1]
    end[:-1] &= ~flags[1:]
    cut = first[(first > 0) & (first < len(flags))]
    begin[cut] = flags[cut]
    end[cut - 1] = flags[cut - 1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, first)


def sized(batches: Iterable[pa.RecordBatch], text: str, most: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of about ``most`` bytes of text; a longer text gets a table of its own size."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        at = text_bytes(batch.column(text))[1]
        row = 0
        while row < batch.num_rows:
            upto = max(row + 1, int(np.searchsorted(at, at[row] + most - size, side="right")) - 1)
            held.append(batch.slice(row, upto - row))
            size += int(at[upto] - at[row])
            row = upto
            if size >= most or row < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)
