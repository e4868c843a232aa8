"""Benchmark passages inside documents, found by greedy string tiling.

Runs of five words that a document shares with a benchmark item are seeds, found
by a running hash.  Each match is as long as the hashes agree; the longest one is
marked first and what overlaps it is cut back, until only shorter ones are left.
An item counts as leaked when the marked tiles cover enough of it, in any order,
so a passage with its sentences moved about is found as well.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cepage.llm.blocks import free_name, map_texts
from cepage.llm.textarrays import LOWER_CASE, Texts, gather_ranges, hash_spans, text_blocks, word_spans
from cepage.session import store

SEED_WORDS = 5
COVERAGE = 0.5
# Benchmark text that is held by every task at a time.
SLICE_BYTES = 64 << 20
FILTER_BITS = 22

_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
# Words are runs of letters and digits; case and punctuation do not matter.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True


def text_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return hash and row of every word."""
    texts = texts._replace(data=LOWER_CASE[texts.data])
    starts, ends, rows = word_spans(texts, WORD_BYTES)
    return hash_spans(texts.data, starts, ends), rows


class Phrases:
    """Word sequences one after another, of which any two stretches compare at once.

    Sums of word hashes, each times a power of one base, give the Karp-Rabin hash
    of every stretch.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        powers = np.full(len(words) + 1, _BASE)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self.sums = np.append(np.uint64(0), np.cumsum(words * powers[:-1]))
        self.back = np.full(len(words) + 1, _INVERSE)
        self.back[0] = 1
        np.cumprod(self.back, out=self.back)

    def hashes(self, first: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """Return the hash of the ``size`` words from each place."""
        return (self.sums[first + size] - self.sums[first]) * self.back[first]

    def seeds(self, width: int) -> np.ndarray:
        return self.hashes(np.arange(max(len(self.words) - width + 1, 0)), width)


class Benchmark(NamedTuple):
    """Items as one sequence of words, and their seeds sorted by hash and by the word before."""

    keys: list
    phrases: Phrases
    bounds: np.ndarray
    seeds: np.ndarray
    before: np.ndarray
    places: np.ndarray
    filter: np.ndarray
    short: dict[tuple, list[int]]


def build_benchmark(keys: list, column: pa.Array) -> Benchmark:
    words, counts = [np.zeros(0, np.uint64)], []
    for texts in text_blocks(column):
        hashes, rows = text_words(texts)
        words.append(hashes)
        counts.append(np.bincount(rows, minlength=len(texts.starts)))
    sizes = np.concatenate([np.zeros(0, np.int64), *counts])
    phrases, bounds = Phrases(np.concatenate(words)), np.append(0, np.cumsum(sizes))
    places = gather_ranges(bounds[:-1], np.maximum(sizes - SEED_WORDS + 1, 0))
    seeds, before = phrases.hashes(places, SEED_WORDS), words_before(phrases.words, places, bounds[:-1])
    order = np.lexsort((before, seeds))
    held = np.zeros(1 << FILTER_BITS, bool)
    held[seeds >> np.uint64(64 - FILTER_BITS)] = True
    short: dict[tuple, list[int]] = {}
    for item in np.flatnonzero((sizes > 0) & (sizes < SEED_WORDS)).tolist():
        short.setdefault(tuple(phrases.words[bounds[item]:bounds[item + 1]].tolist()), []).append(item)
    return Benchmark(keys, phrases, bounds, seeds[order], before[order], places[order], held, short)


def words_before(words: np.ndarray, places: np.ndarray, starts: np.ndarray, none: int = 0) -> np.ndarray:
    """Return the word before each place, or ``none`` where a sequence starts."""
    found = words[np.maximum(places - 1, 0)] if len(words) else words
    found[np.isin(places, starts)] = none
    return found


def _bisect(values: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, right: bool) -> np.ndarray:
    """Return where each wanted value belongs in its own sorted stretch of ``values``."""
    low, high = low.copy(), high.copy()
    while (low < high).any():
        middle = (low + high) // 2
        held = values[np.minimum(middle, len(values) - 1)]
        up = (low < high) & ((held <= wanted) if right else (held < wanted))
        low, high = np.where(up, middle + 1, low), np.where(up | (low >= high), high, middle)
    return low


def matches(text: Phrases, bounds: np.ndarray, benchmark: Benchmark) -> tuple[np.ndarray, ...]:
    """Find the longest matches between texts and items that hold at least one seed.

    Returns for each where it starts among the words of the texts and of the
    items, and its words.  Seeds that only go on with a match are never paired, so
    text that repeats itself costs no more than its words.
    """
    seeds = text.seeds(SEED_WORDS)
    places = np.flatnonzero(benchmark.filter[seeds >> np.uint64(64 - FILTER_BITS)])
    rows = np.searchsorted(bounds, places, "right") - 1
    places = places[places + SEED_WORDS <= bounds[rows + 1]]
    low, high = (np.searchsorted(benchmark.seeds, seeds[places], side) for side in ("left", "right"))
    places, low, high = places[low < high], low[low < high], high[low < high]
    # Where the words before are equal too, the match has started earlier.
    before = words_before(text.words, places, bounds[:-1], 1)
    same_low, same_high = (_bisect(benchmark.before, before, low, high, right) for right in (False, True))
    firsts, counts = np.concatenate([low, same_high]), np.concatenate([same_low - low, high - same_high])
    in_text = np.repeat(np.concatenate([places, places]), counts)
    in_items = benchmark.places[gather_ranges(firsts, counts)]

    rows, items = (np.searchsorted(ends, at, "right") - 1 for ends, at in ((bounds, in_text), (benchmark.bounds, in_items)))
    most = np.minimum(bounds[rows + 1] - in_text, benchmark.bounds[items + 1] - in_items)
    sizes = np.minimum(most, SEED_WORDS)
    step = 1 << int(most.max(initial=1)).bit_length()
    while step:
        able = np.flatnonzero(sizes + step <= most)
        longer = sizes[able] + step
        equal = text.hashes(in_text[able], longer) == benchmark.phrases.hashes(in_items[able], longer)
        sizes[able[equal]] += step
        step //= 2
    return in_text, in_items, sizes


def greedy_tiles(item_places: np.ndarray, text_places: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """Mark the longest non-overlapping matches, given where they start in item and text.

    Returns tiles as (first word in the item, first word in the text, words).
    Of matches of equal length the first in the item, then in the text, wins.
    """
    waiting = list(zip((-sizes).tolist(), item_places.tolist(), text_places.tolist()))
    heapq.heapify(waiting)
    free_item = np.ones(int((item_places + sizes).max()), bool)
    text_base = int(text_places.min())
    free_text = np.ones(int((text_places + sizes).max()) - text_base, bool)
    tiles = []
    while waiting:
        negative, i, t = heapq.heappop(waiting)
        n, at = -negative, t - text_base
        free = free_item[i:i + n] & free_text[at:at + n]
        if free.all():
            tiles.append((i, t, n))
            free_item[i:i + n] = free_text[at:at + n] = False
        elif free.any():
            edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]])))
            for start, end in edges.reshape(-1, 2).tolist():
                if end - start >= SEED_WORDS:
                    heapq.heappush(waiting, (start - end, i + start, t + start))
    return tiles


def leaked_items(texts: Texts, benchmark: Benchmark) -> list[list[tuple[int, float]]]:
    """Return number and coverage of each item that leaked into each text."""
    found: list[list[tuple[int, float]]] = [[] for _ in range(len(texts.starts))]
    words, rows = text_words(texts)
    counts = np.bincount(rows, minlength=len(texts.starts))
    bounds = np.append(0, np.cumsum(counts))
    for row in np.flatnonzero((counts > 0) & (counts < SEED_WORDS)).tolist() if benchmark.short else ():
        found[row] = [(item, 1.0) for item in benchmark.short.get(tuple(words[bounds[row]:bounds[row + 1]].tolist()), ())]
    if not len(benchmark.seeds) or len(words) < SEED_WORDS:
        return found
    in_text, in_items, sizes = matches(Phrases(words), bounds, benchmark)
    if not len(sizes):
        return found
    owners, items = (np.searchsorted(ends, at, "right") - 1 for ends, at in ((bounds, in_text), (benchmark.bounds, in_items)))
    pair = owners * len(benchmark.keys) + items
    order = np.argsort(pair, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1):
        row, item = divmod(int(pair[group[0]]), len(benchmark.keys))
        first, size = benchmark.bounds[item], benchmark.bounds[item + 1] - benchmark.bounds[item]
        if sizes[group].sum() < COVERAGE * size:
            continue
        tiles = greedy_tiles(in_items[group] - first, in_text[group], sizes[group])
        covered = sum(n for _, _, n in tiles) / int(size)
        if covered >= COVERAGE:
            found[row].append((item, covered))
    return found


def benchmark_slices(benchmark: DataFrame, text: str, key: str):
    """Yield the benchmark in slices of about ``SLICE_BYTES``, whatever its size, and whether more follow."""
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = int(size // SLICE_BYTES) + 1
    items = benchmark.select(key, text).where(F.col(text).isNotNull())
    for number in range(count):
        part = items.where(F.pmod(F.xxhash64(text), F.lit(count)) == number).orderBy(key, text).toArrow()
        yield build_benchmark(part.column(0).to_pylist(), part.column(1).combine_chunks()), number + 1 < count


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               out: str = "leaks", kept: list[str] | None = None) -> DataFrame:
    """Add ``out``: which benchmark items each text contains, and which part of each.

    ``out`` is an array of (item, coverage), empty for a text without leaks, for
    null and for an empty text; null and empty items never match.  An item of
    fewer than five words is found by chance in many texts, so it only matches a
    text that has the same words and no others.  Repeated rows are searched each.
    ``kept`` names the other columns to return, by default all.
    """
    context = docs.sparkSession.sparkContext
    kept = docs.columns if kept is None else kept
    key_type = benchmark.schema[item].dataType
    added = f"array<struct<item:{key_type.simpleString()},coverage:double>>"
    arrow_type = pa.list_(pa.struct([("item", to_arrow_type(key_type)), ("coverage", pa.float64())]))

    def finder(shared):
        def find(texts: Texts) -> list[pa.Array]:
            keys = shared.value.keys
            return [pa.array([[{"item": keys[number], "coverage": share} for number, share in row]
                              for row in leaked_items(texts, shared.value)], arrow_type)]
        return find

    parts: list[str] = []
    for held, more in benchmark_slices(benchmark, text, item):
        shared = context.broadcast(held)
        # The text is passed on only while more of the benchmark is to come.
        carried = [*kept, *parts, *([text] if more and text not in kept else [])]
        name = free_name(docs, f"part_{len(parts) + 1}")
        searched = map_texts(docs, text, carried, f"{name} {added}", finder(shared))
        if more:  # one slice is searched for before the next takes its place in memory
            searched = store(searched)
            shared.unpersist()
        docs = searched
        parts.append(name)
    return docs.select(*[F.col(f"`{name}`") for name in kept], F.concat(*parts).alias(out))


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Return ``key``, ``contaminated``, ``coverage`` (the largest, else 0) and ``item_ids`` of every row."""
    found = with_leaks(docs, benchmark, text, kept=[key])
    return found.select(
        key, (F.size("leaks") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"),
        F.array_sort("leaks.item").alias("item_ids"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Keep the rows whose text has no benchmark item, with all their columns.

    Null and empty texts stay, and so do repeated rows.
    """
    leaks = free_name(docs, "leaks")
    return with_leaks(docs, benchmark, text, out=leaks).where(F.size(leaks) == 0).drop(leaks)
