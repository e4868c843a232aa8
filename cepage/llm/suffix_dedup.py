"""Byte strings of 200 bytes or more that occur twice anywhere in a corpus.

Equal strings must meet in one task.  Every 200-byte window is therefore filed
under the smallest hash of the 64-byte grams inside it, and neighbouring windows
with the same smallest hash travel as one fragment.  Fragments whose hash occurs
once cannot hold a repeat.  The rest go, one copy of each, through a suffix array
in two stages: suffixes smaller than their successors are sorted directly, the
others follow from scans over the buckets of first bytes.  Neighbours in the
array that agree on 200 bytes are repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepage.llm.blocks import map_texts
from cepage.llm.textarrays import Texts, gather_ranges, hash_spans, mix
from cepage.session import discard, store

REPEAT_BYTES = 200
GRAM_BYTES = 64
GRAMS = REPEAT_BYTES - GRAM_BYTES + 1
FRAGMENT_WINDOWS = 1024
SORT_BYTES = 4 << 20
BROADCAST_ITEMS = 500_000

_PLACE = np.uint64(0xFFFF)
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0x165667B19E3779F9)]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the smallest of every ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    padded[:len(values)] = values
    parts = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(parts, axis=1).reshape(-1)
    back = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def fragments(texts: Texts) -> tuple[np.ndarray, ...]:
    """Cut the windows of each text into fragments with one smallest hash.

    Returns row, start in the text, number of windows, hash, whether the hashed
    gram occurs twice within the fragment, and a hash of the fragment's bytes.
    One gram lies in at most ``GRAMS`` windows, so a longer fragment has it twice.
    """
    size = texts.size
    if size < REPEAT_BYTES:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, np.uint64))
    hashes = np.ndarray(size, "<u8", texts.data, 0, (1,)) * _FACTORS[0]
    for width, factor in zip((8, 16, 32), _FACTORS[1:]):
        hashes = (hashes[:-width] ^ (hashes[:-width] >> np.uint64(29))) * factor + hashes[width:]
    hashes = mix(hashes[:size - GRAM_BYTES + 1]) & ~_PLACE
    places = np.arange(len(hashes), dtype=np.uint64) & _PLACE
    first = _sliding_minimum(hashes | places, GRAMS)
    last = _sliding_minimum(hashes | (_PLACE - places), GRAMS)
    twice = (first & _PLACE) != _PLACE - (last & _PLACE)
    least = first >> np.uint64(16)

    windows = np.maximum(texts.ends - texts.starts - REPEAT_BYTES + 1, 0)
    inside = gather_ranges(texts.starts, windows)
    if not len(inside):
        return fragments(texts._replace(data=texts.data[-8:]))
    chosen = least[inside]
    cut = np.ones(len(inside), bool)
    cut[1:] = (chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1] + 1)
    begins = np.flatnonzero(cut)
    lengths = np.diff(np.append(begins, len(inside)))
    pieces = -(-lengths // FRAGMENT_WINDOWS)
    steps = gather_ranges(np.zeros(len(pieces), np.int64), pieces) * FRAGMENT_WINDOWS
    counts = np.minimum(np.repeat(lengths, pieces) - steps, FRAGMENT_WINDOWS)
    begins = np.repeat(begins, pieces) + steps
    starts = inside[begins]
    rows = np.searchsorted(texts.starts, starts, "right") - 1
    inner = (np.add.reduceat(twice[inside], begins) > 0) | (counts > GRAMS)
    content = hash_spans(texts.data, starts, starts + counts + REPEAT_BYTES - 1)
    return rows, starts - texts.starts[rows], counts, chosen[begins], inner, content


def _fragment_lists(texts: Texts) -> list[pa.Array]:
    rows, starts, counts, keys, inner, content = fragments(texts)
    parts = pa.StructArray.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(content.view(np.int64)), pa.array(starts.astype(np.int32)),
         pa.array(counts.astype(np.int32)), pa.array(inner)], names=["key", "content", "start", "windows", "inner"])
    ends = np.append(0, np.cumsum(np.bincount(rows, minlength=len(texts.starts))))
    return [pa.ListArray.from_arrays(ends.astype(np.int32), parts)]


def sort_suffixes(data: np.ndarray, wanted: np.ndarray, depth: int = REPEAT_BYTES) -> np.ndarray:
    """Return the ``wanted`` positions of ``data`` in the order of their first ``depth`` bytes.

    ``data`` holds strings that each end in a zero byte, and ``depth`` zero bytes
    at the end.  Positions whose suffixes agree on ``depth`` bytes come in any order.
    """
    size = len(data)
    rise = np.flatnonzero(data[1:] != data[:-1])
    following = np.searchsorted(rise, np.arange(size - 1))
    ordered = np.append(rise, size - 2)[following]
    smaller = np.append(data[ordered] < data[ordered + 1], True)
    smaller |= data == 0
    # A larger suffix is placed by its successor, so successors are needed up to a smaller one.
    anchors = np.flatnonzero(smaller)
    needed = np.zeros(size + 1, np.int32)
    np.add.at(needed, wanted, 1)
    np.add.at(needed, anchors[np.searchsorted(anchors, wanted)] + 1, -1)
    needed = np.cumsum(needed[:-1]) > 0

    direct = _sort_directly(data, np.flatnonzero(needed & smaller), depth)
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    bounds = np.searchsorted(data[direct], np.arange(257))
    larger = needed & ~smaller
    output = []
    for byte in range(256):
        front = np.concatenate([np.zeros(0, np.int64), *induced[byte]])
        bucket = [front]
        while front.size:  # runs of one byte lie in one bucket
            front = front[front > 0] - 1
            front = front[larger[front] & (data[front] == byte)]
            bucket.append(front)
        bucket.append(direct[bounds[byte]:bounds[byte + 1]])
        scanned = np.concatenate(bucket)
        if not scanned.size:
            continue
        output.append(scanned)
        before = scanned[scanned > 0] - 1
        before = before[larger[before] & (data[before] > byte)]
        before = before[np.argsort(data[before], kind="stable")]
        values, firsts = np.unique(data[before], return_index=True)
        for value, part in zip(values.tolist(), np.split(before, firsts[1:])):
            induced[value].append(part)
    keep = np.zeros(size, bool)
    keep[wanted] = True
    found = np.concatenate([np.zeros(0, np.int64), *output])
    return found[keep[found]]


def _sort_directly(data: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes eight bytes at a time; only those still tied go on."""
    words = np.ndarray(len(data) - 7, ">u8", data, 0, (1,))
    groups = np.zeros(len(places), np.int64)
    tied = np.arange(len(places))
    for done in range(0, depth, 8):
        if not tied.size:
            break
        at = places[tied]
        values = words[np.minimum(at + done, len(words) - 1)].astype(np.uint64)
        order = np.argsort(values, kind="stable") if not done else np.lexsort((values, groups[tied]))
        places[tied] = at[order]
        values, held = values[order], groups[tied]
        fresh = np.ones(len(tied), bool)
        fresh[1:] = (values[1:] != values[:-1]) | (held[1:] != held[:-1])
        groups[tied] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        alone = fresh & np.append(fresh[1:], True)
        tied = tied[~alone]
    return places


def repeated_windows(data: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return which of the sorted-out ``windows`` (positions) occur at another of them too."""
    order = sort_suffixes(data, windows)
    words = np.ndarray(len(data) - 7, "<u8", data, 0, (1,))
    equal = np.arange(len(order) - 1)
    for done in range(0, REPEAT_BYTES, 8):
        equal = equal[words[order[equal] + done] == words[order[equal + 1] + done]]
    twice = np.zeros(len(data), bool)
    twice[order[equal]] = True
    twice[order[equal + 1]] = True
    return twice[windows]


def _find_repeats(batches):
    """Sort the fragments of whole hashes together; see ``repeated_spans``."""
    names = ["key", "content", "first", "last"]

    def finish(rows):
        if not rows:
            return
        keys, contents, copies, counts, texts = zip(*rows)
        counts, copies = np.array(counts), np.array(copies)
        joined = b"\0".join(texts) + bytes(REPEAT_BYTES + 8)
        firsts = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
        windows = gather_ranges(firsts, counts)
        owner = np.repeat(np.arange(len(counts)), counts)
        twice = repeated_windows(np.frombuffer(joined, np.uint8), windows) | (copies[owner] > 1)
        edge = np.diff(np.concatenate([[0], twice.astype(np.int8), [0]]))
        edge_owner = np.append(owner, -1)
        split = np.flatnonzero(twice[1:] & twice[:-1] & (owner[1:] != owner[:-1])) + 1
        begins = np.union1d(np.flatnonzero(edge == 1), split)
        ends = np.union1d(np.flatnonzero(edge == -1), split)
        at = edge_owner[begins]
        base = np.cumsum(counts) - counts
        yield pa.record_batch([pa.array(np.array(keys)[at]), pa.array(np.array(contents)[at]),
                               pa.array((begins - base[at]).astype(np.int32)),
                               pa.array((ends - base[at]).astype(np.int32))], names=names)

    held, size, last = [], 0, None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if size >= SORT_BYTES and row[0] != last:
                yield from finish(held)
                held, size = [], 0
            held.append(row)
            size += len(row[4])
            last = row[0]
    yield from finish(held)


def _broadcast_lists(table: DataFrame, column: str) -> DataFrame:
    """Mark a stored table for broadcasting if its lists have at most ``BROADCAST_ITEMS`` items in all."""
    items = table.agg(F.sum(F.size(column))).first()[0] or 0
    return F.broadcast(table) if items <= BROADCAST_ITEMS else table


def repeated_spans(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Find where the texts have windows of 200 bytes that occur anywhere else.

    Returns ``row`` (a hash of key and text) and ``runs``, an array of (first,
    last) with the first window of each run and the one after its last; rows
    without repeats are missing.
    """
    named = docs.select(F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    lists = store(map_texts(named, "text", ["row"], "parts array<struct<key:bigint,content:bigint,start:int,"
                            "windows:int,inner:boolean>>", _fragment_lists))
    parts = lists.select("row", F.explode("parts").alias("part")).select("row", "part.*")
    repeated = (parts.groupBy("key").agg(F.count("*").alias("n"), F.max("inner").alias("inner"))
                .where("n > 1 or inner").select("key"))
    parts = store(parts.join(repeated, "key", "left_semi").drop("inner"))
    discard(lists)
    # One copy of each distinct fragment is sorted; how often it occurs is known.
    owners = (parts.groupBy("key", "content")
              .agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "windows")).alias("at"))
              .groupBy("at.row").agg(F.collect_list(F.struct("key", "content", "copies", "at.start", "at.windows"))
                                     .alias("owned")))
    pieces = (named.join(_broadcast_lists(store(owners), "owned"), "row")
              .dropDuplicates(["row"])
              .select(F.encode("text", "UTF-8").alias("bytes"), F.explode("owned").alias("part"))
              .select("part.key", "part.content", "part.copies", "part.windows",
                      F.substring("bytes", F.col("part.start") + 1, F.col("part.windows") + REPEAT_BYTES - 1)
                      .alias("bytes")))
    found = (pieces.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_find_repeats, "key bigint, content bigint, first int, last int"))
    return (parts.join(found, ["key", "content"])
            .groupBy("row").agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"),
                                                       (F.col("start") + F.col("last")).alias("last"))).alias("runs")))


def removed_bytes(size: int, runs: np.ndarray) -> np.ndarray:
    """Return which bytes of a text the windows of all runs cover."""
    change = np.zeros(size + 1, np.int64)
    if len(runs):
        np.add.at(change, runs[:, 0], 1)
        np.add.at(change, runs[:, 1] + REPEAT_BYTES - 1, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Remove every byte of a repeated 200-byte string, all its copies included.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes), ``kept`` (binary: a cut may fall inside a character) and
    ``kept_sha256`` for each row.  A null text counts as empty.
    """
    runs = store(repeated_spans(docs, text, key))
    joined = (docs.select(F.xxhash64(key, text).alias("row"), F.col(key).alias("key"),
                          F.coalesce(F.encode(text, "UTF-8"), F.lit(b"")).alias("bytes"))
              .join(_broadcast_lists(runs, "runs"), "row", "left").select("key", "bytes", "runs"))
    key_type = docs.schema[key].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            out = []
            for content, found in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(content.as_buffer(), np.uint8)
                if found.is_valid:
                    pairs = found.values.flatten()
                    gone = removed_bytes(len(data), np.stack([pair.to_numpy() for pair in pairs], axis=1))
                    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                    kept = data[~gone].tobytes()
                else:
                    spans, kept = 0, data.tobytes()
                out.append((len(data), len(data) - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(),) * 3 + (pa.binary(), pa.string()))]
            if out:
                yield pa.record_batch([batch.column(0), *columns],
                                      names=[key, "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return joined.mapInArrow(cut, f"`{key}` {key_type}, n_bytes bigint, n_removed bigint, n_spans bigint, "
                             "kept binary, kept_sha256 string")
