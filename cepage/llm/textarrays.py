"""Texts of an Arrow column as one byte array, with vectorised spans and hashes.

Tasks work on a megabyte of text at a time, so memory does not depend on how
many rows an Arrow batch has; a single longer text forms a block of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
PADDING = 8
LONG_SPAN = 2048

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINISHER = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)

# Words are runs of anything but space, tab, newline, vertical tab, form feed
# and carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A"):ord("Z") + 1] += 32


class Texts(NamedTuple):
    """Consecutive rows of a column: row ``i`` is ``data[starts[i]:ends[i]]``.

    ``data`` has ``PADDING`` zero bytes after the last text.
    """

    first_row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def size(self) -> int:
        return len(self.data) - PADDING


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Yield the rows of a string column in blocks of bounded size; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    large = pa.types.is_large_string(column.type)
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        low, high = offsets[row], offsets[stop]
        data = np.zeros(high - low + PADDING, np.uint8)
        data[:high - low] = raw[low:high]
        yield Texts(row, data, offsets[row:stop] - low, offsets[row + 1:stop + 1] - low)
        row = stop


def word_spans(texts: Texts, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return start, end and row of every maximal run of bytes for which ``inside`` holds."""
    size = texts.size
    if not size:
        return (np.zeros(0, np.int64),) * 3
    held = inside[texts.data[:size]]
    before = np.empty(size, bool)
    before[0] = False
    before[1:] = held[:-1]
    full = texts.ends > texts.starts
    before[texts.starts[full]] = False
    starts = np.flatnonzero(held & ~before)
    after = np.empty(size, bool)
    after[-1] = False
    after[:-1] = held[1:]
    after[texts.ends[full] - 1] = False
    ends = np.flatnonzero(held & ~after) + 1
    rows = np.searchsorted(texts.starts, starts, "right") - 1
    return starts, ends, rows


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit value."""
    values = (values ^ (values >> _HALF)) * _FINISHER
    values = (values ^ (values >> _HALF)) * _FINISHER
    return values ^ (values >> _HALF)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's bytes; ``data`` must be padded."""
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * _MULTIPLIER
    words = np.ndarray(len(data) - 7, "<u8", data, 0, (1,))
    live = np.flatnonzero(lengths > 0)
    done = 0
    while live.size:
        if done >= LONG_SPAN:
            for i in live.tolist():
                digest = hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest()
                hashes[i] = np.uint64(int.from_bytes(digest, "little"))
            break
        left = lengths[live] - done
        value = words[starts[live] + done] & _LOW_BYTES[np.minimum(left, 8)]
        value = (hashes[live] ^ value) * _MULTIPLIER
        hashes[live] = value ^ (value >> _HALF)
        done += 8
        live = live[left > 8]
    return mix(hashes)


def hash_runs(words: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` consecutive words that begin at each position in ``first``."""
    hashes = np.zeros(len(first), np.uint64)
    for step in range(width):
        hashes = (hashes ^ words[first + step]) * _MULTIPLIER
        hashes ^= hashes >> _HALF
    return mix(hashes)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` consecutive words of one row; return hashes and first-word positions."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(rows[:count] == rows[width - 1:])
    return hash_runs(words, first, width), first


def gather_ranges(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the positions of all ranges ``[first, first + length)``, one range after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(firsts - before, lengths) + np.arange(total)
