"""Passages of 13 words that another document had first, found with count-min sketches.

Most windows of a corpus occur once, and shuffling them all costs more than the
texts.  So each partition first counts in a sketch; the merged sketch never counts
too few.  What is counted is each window's anchor, the run of 6 words in it with the
smallest hash: equal windows have equal anchors, and neighbouring windows mostly
share one, so that there are five times fewer of them.  Each further sketch counts
only what seems to repeat in those before it, and the last one counts windows.  Only
windows that seem to repeat in all are then grouped exactly.  Neighbouring ones
travel as one passage, and of equal passages one is looked into.

The sketches have a fixed size.  Beyond some 3 billion windows most anchors seem to
repeat, and more and more windows are grouped for nothing; the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepage.llm.blocks import map_texts
from cepage.llm.textarrays import Texts, gather_ranges, hash_runs, hash_spans, mix, text_blocks, word_spans
from cepage.session import discard, store

WINDOW_WORDS = 13
ANCHOR_WORDS = 6
# Sketches that count anchors; one more counts windows.
ANCHOR_SKETCHES = 3
# Cells of the first sketch, as a power of two; the others have half as many.
CELL_BITS = 29
# Cells are merged in slices of this many.
SLICE_BITS = 16
# A partition's sketch is passed on after this many anchors or windows.
SKETCHED_WINDOWS = 2 << 20
# A passage ends before one window in so many.
PASSAGE_WINDOWS = 16
# Removed runs of windows that every executor may hold; more are joined by shuffling the texts.
BROADCAST_RUNS = 500_000
NO_KEY = 2**63 - 1


class Windows(NamedTuple):
    """The windows of some texts: neighbouring ones of a text with the same anchor form a group."""

    words: np.ndarray  # the hash of every word
    rows: np.ndarray  # the row of every word
    first: np.ndarray  # each window's first word
    anchors: np.ndarray  # each group's anchor
    groups: np.ndarray  # each window's group


def find_windows(texts: Texts) -> Windows:
    starts, ends, rows = word_spans(texts)
    words = hash_spans(texts.data, starts, ends)
    count = max(len(words) - WINDOW_WORDS + 1, 0)
    first = np.flatnonzero(rows[:count] == rows[len(rows) - count:])
    smallest = hash_runs(words, np.arange(len(words) - ANCHOR_WORDS + 1 if count else 0), ANCHOR_WORDS)
    reach, wanted = 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while reach < wanted and count:
        step = min(reach, wanted - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    smallest, owner = smallest[first], rows[first]
    begins = np.ones(len(first), bool)
    begins[1:] = (smallest[1:] != smallest[:-1]) | (owner[1:] != owner[:-1])
    return Windows(words, rows, first, smallest[begins], np.cumsum(begins) - 1)


def cells(hashes: np.ndarray, sketch: int) -> np.ndarray:
    """Return the cell of each anchor or window in a sketch."""
    bits = CELL_BITS - (sketch > 0)
    return (mix(hashes + np.uint64(sketch)) >> np.uint64(64 - bits)).astype(np.uint32)


def _is_set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> np.uint32(3)] << (places & np.uint32(7)).astype(np.uint8)) & 128 > 0


def repeated_anchors(anchors: np.ndarray, sketches: list[np.ndarray]) -> np.ndarray:
    """Return the places of the anchors that count two or more in all sketches of anchors."""
    near = np.arange(len(anchors))
    for number, bits in enumerate(sketches[:ANCHOR_SKETCHES]):
        near = near[_is_set(bits, cells(anchors[near], number))]
    return near


def repeated_windows(windows: Windows, sketches: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return hash and first word of the windows that count two or more in all sketches."""
    held = np.zeros(len(windows.anchors), bool)
    held[repeated_anchors(windows.anchors, sketches)] = True
    first = windows.first[held[windows.groups]]
    hashes = hash_runs(windows.words, first, WINDOW_WORDS)
    for number, bits in enumerate(sketches[ANCHOR_SKETCHES:], ANCHOR_SKETCHES):
        near = _is_set(bits, cells(hashes, number))
        hashes, first = hashes[near], first[near]
    return hashes, first


def pack_cells(counted: np.ndarray) -> pa.RecordBatch:
    """Return cells by slice, as the gaps between them; two of a kind say as much as more.

    A gap takes one byte, after a byte of 255 for each 255 in it.
    """
    counted = np.sort(counted)
    wanted = np.ones(len(counted), bool)
    wanted[2:] = counted[2:] != counted[:-2]
    counted = counted[wanted]
    numbers, firsts = np.unique(counted >> np.uint32(SLICE_BITS), return_index=True)
    gaps = np.diff(counted, prepend=np.uint32(0))
    gaps[firsts] = counted[firsts] & np.uint32((1 << SLICE_BITS) - 1)
    ends = np.cumsum(gaps // np.uint32(255) + np.uint32(1), dtype=np.int64)
    data = np.full(ends[-1], 255, np.uint8)
    data[ends - 1] = gaps % np.uint32(255)
    offsets = np.append(np.where(firsts > 0, ends[firsts - 1], 0), ends[-1]).astype(np.int32)
    return pa.record_batch([pa.array(numbers.astype(np.int32)), pa.Array.from_buffers(
        pa.binary(), len(numbers), [None, pa.py_buffer(offsets), pa.py_buffer(data)])], names=["slice", "cells"])


def unpack_cells(data: np.ndarray) -> np.ndarray:
    """Return the cells of one slice from the gaps between them."""
    return np.cumsum(data, dtype=np.int64)[data != 255]


def _unpack(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size, "zstd"), np.uint8)


class PackedBits:
    """Bits that are sent compressed and arrive as an array."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __reduce__(self):
        return _unpack, (pa.compress(pa.py_buffer(self.bits), "zstd", asbytes=True), self.bits.nbytes)


def _sketch_partition(batches: Iterator[pa.RecordBatch], earlier: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []
    size = 0

    def finish():
        return pack_cells(cells(np.concatenate(held), len(earlier)))

    for batch in batches:
        for texts in text_blocks(batch.column(0)):
            windows = find_windows(texts)
            if len(earlier) < ANCHOR_SKETCHES:
                held.append(windows.anchors[repeated_anchors(windows.anchors, earlier)])
            else:
                held.append(repeated_windows(windows, earlier)[0])
            size += len(held[-1])
            if size >= SKETCHED_WINDOWS:
                yield finish()
                held, size = [], 0
    if size:
        yield finish()


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sketches slice by slice; return which cells count two or more."""
    current, counts = None, np.zeros(1 << SLICE_BITS, np.int64)

    def finish():
        if (counts > 1).any():
            yield pa.record_batch([pa.array([current], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()])],
                                  names=["slice", "repeated"])

    for batch in batches:
        for number, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            if number != current:
                yield from finish()
                current, counts = number, np.zeros(1 << SLICE_BITS, np.int64)
            np.add.at(counts, unpack_cells(np.frombuffer(packed.as_buffer(), np.uint8)), 1)
    yield from finish()


def repeated_cells(docs: DataFrame, text: str, earlier: list[Broadcast]) -> np.ndarray:
    """Return a bit for each cell of the merged sketch: whether it counts two or more.

    ``earlier`` has the broadcast sketches before this one; what does not repeat in them is not counted.
    """
    merged = (docs.select(text).mapInArrow(lambda batches: _sketch_partition(batches, [bits.value for bits in earlier]),
                                           "slice int, cells binary")
              .repartition("slice").sortWithinPartitions("slice")
              .mapInArrow(_merge_sketches, "slice int, repeated binary")).toArrow()
    width = 1 << (SLICE_BITS - 3)
    bits = np.zeros(1 << (CELL_BITS - (len(earlier) > 0) - 3), np.uint8)
    for number, held in zip(merged.column(0).to_pylist(), merged.column(1)):
        bits[number * width:(number + 1) * width] = np.frombuffer(held.as_buffer(), np.uint8)
    return bits


def passages(texts: Texts, sketches: list[np.ndarray]) -> list[pa.Array]:
    """List each text's runs of windows that seem to repeat: a hash of the run, its first word, and its windows.

    Runs also end where the words say so, so that a difference between two texts
    does not reach far.
    """
    windows = find_windows(texts)
    rows = windows.rows
    hashes, first = repeated_windows(windows, sketches)
    owner = rows[first]
    cut = np.ones(len(first), bool)
    cut[1:] = (first[1:] != first[:-1] + 1) | (owner[1:] != owner[:-1]) | (hashes[1:] % np.uint64(PASSAGE_WINDOWS) == 0)
    begins = np.flatnonzero(cut)
    sizes = np.diff(np.append(begins, len(first)))
    places = np.arange(len(first)) - np.repeat(begins, sizes)
    names = np.add.reduceat(mix(mix(hashes) + places.astype(np.uint64)), begins) if len(first) else hashes
    word_firsts = np.searchsorted(rows, np.arange(len(texts.starts)))
    parts = pa.StructArray.from_arrays(
        [pa.array(names.view(np.int64)), pa.array((first - word_firsts[owner])[begins].astype(np.int32)),
         pa.ListArray.from_arrays(np.append(begins, len(first)).astype(np.int32), hashes.view(np.int64))],
        names=["passage", "at", "windows"])
    ends = np.append(0, np.cumsum(np.bincount(owner[begins], minlength=len(texts.starts))))
    return [pa.ListArray.from_arrays(ends.astype(np.int32), parts)]


def later_windows(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Find the windows whose words also start in a document with a smaller key.

    Returns ``key`` (``NO_KEY`` for null), ``content`` (a hash of the text) and
    ``firsts`` and ``lasts``, the first window of each run and the one after its
    last, both ascending; rows without any are missing.
    """
    shared: list[Broadcast] = []
    for _ in range(ANCHOR_SKETCHES + 1):
        bits = repeated_cells(docs, text, shared)
        shared = [*shared, docs.sparkSession.sparkContext.broadcast(PackedBits(bits))]
    named = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"),
                        F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    listed = store(map_texts(named, "text", ["key", "content"],
                             "passages array<struct<passage:bigint,at:int,windows:array<bigint>>>",
                             lambda texts: passages(texts, [bits.value for bits in shared])).where(F.size("passages") > 0))
    found = listed.select("key", "content", F.inline("passages"))
    # The first document with a passage stands for all others: it alone may have the windows first.
    owners = store(found.groupBy("passage").agg(F.min("key").alias("first"), F.any_value("windows").alias("windows")))
    windows = owners.select("passage", "first", F.posexplode("windows").alias("place", "window")).repartition("window")
    earliest = windows.groupBy("window").agg(F.min("first").alias("earliest"))
    inner = (windows.join(earliest, "window").where("first > earliest")
             .groupBy("passage").agg(F.collect_list("place").alias("places")))
    known = owners.select("passage", "first").join(inner, "passage", "left")
    size = F.size("windows")
    whole = F.array(F.struct(F.col("at").alias("first"), (F.col("at") + size).alias("last")))
    some = F.transform("places", lambda place: F.struct((F.col("at") + place).alias("first"),
                                                        (F.col("at") + place + 1).alias("last")))
    later = store(found.join(known, "passage")
                  .select("key", "content", F.when(F.col("key") > F.col("first"), whole).otherwise(some).alias("runs"))
                  .where("runs is not null")
                  .groupBy("key", "content").agg(F.flatten(F.collect_set("runs")).alias("runs"))
                  # Where one run ends and the next begins, the two are one.
                  .select("key", "content",
                          F.array_sort(F.array_except("runs.first", "runs.last")).alias("firsts"),
                          F.array_sort(F.array_except("runs.last", "runs.first")).alias("lasts")))
    discard(listed)
    discard(owners)
    return later


def keep_words(texts: Texts, rows_of: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Remove the words that runs of windows cover.

    ``rows_of``, ``first`` and ``last`` give each run's row, first window and the
    one after its last.  Returns words and removed words of each row, the bytes of
    all kept words with a space after each, and how many of these bytes each row has.
    """
    starts, ends, rows = word_spans(texts)
    count = np.bincount(rows, minlength=len(texts.starts))
    change = np.zeros(len(rows) + 1, np.int64)
    before = (np.cumsum(count) - count)[rows_of]
    np.add.at(change, before + first, 1)
    np.add.at(change, before + last + WINDOW_WORDS - 1, -1)
    kept = np.cumsum(change[:-1]) == 0
    lengths = (ends - starts + 1)[kept]
    data = texts.data[gather_ranges(starts[kept], lengths)]
    data[np.cumsum(lengths) - 1] = 0x20
    left = np.bincount(rows[kept], minlength=len(texts.starts))
    sizes = np.bincount(rows[kept], lengths, minlength=len(texts.starts)).astype(np.int64)
    return count, count - left, data, sizes


def remove_later_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Remove each word inside a run of 13 words that a document with a smaller key has too.

    Returns ``key``, ``n_words``, ``n_removed``, ``kept`` (the other words, with
    one space between them) and ``kept_sha256`` for each row.  A null text has no
    words.  Rows with the same key count as one document, so they take nothing
    from each other; a null key counts as the largest.  Other columns are not read.
    ``key`` must be an integer.  Windows are told apart by 64-bit hashes.
    """
    later = later_windows(docs, text, key)
    held = later.agg(F.sum(F.size("firsts"))).first()[0] or 0
    if held <= BROADCAST_RUNS:
        later = F.broadcast(later)
    named = docs.select(F.col(key).alias("own"), F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"),
                        F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    joined = named.join(later, ["key", "content"], "left").select("own", "text", "firsts", "lasts")

    def remove(batches):
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                part = batch.slice(texts.first_row, len(texts.starts))
                counts = part.column(2).value_lengths().fill_null(0).to_numpy()
                rows_of = np.repeat(np.arange(len(counts)), counts)
                first, last = (part.column(i).flatten().to_numpy() for i in (2, 3))
                total, removed, data, sizes = keep_words(texts, rows_of, first, last)
                ends = np.cumsum(sizes)
                kept = [data[end - size:end - 1].tobytes() if size else b"" for end, size in zip(ends, sizes)]
                yield pa.record_batch([
                    part.column(0), pa.array(total), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string()),
                    pa.array([hashlib.sha256(words).hexdigest() for words in kept], pa.string())],
                    names=[key, "n_words", "n_removed", "kept", "kept_sha256"])

    return joined.mapInArrow(remove, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words bigint, "
                             "n_removed bigint, kept string, kept_sha256 string")
