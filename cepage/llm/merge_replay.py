"""Byte-level BPE by replaying the merges over all new words of a block of texts at once.

An inverted index from token pair to word positions yields, rank by rank, every
place where a merge applies; only the two neighbours of a merged pair are looked
up again.  Words already replayed by a worker process are kept in a lexicon of
bounded size, so a word costs about one replay per worker and not one per
occurrence.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cepage.llm.textarrays import Texts, gather_ranges, hash_spans, text_blocks

LEXICON_WORDS = 600_000
NO_RANK = np.int32(2**31 - 1)
RANK_BAND = 512
OTHER, LETTER, NUMBER, SPACE = range(4)
# Letters that form a word of their own with an apostrophe before them.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    kinds = np.zeros(0x110000, np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):
        characters = "".join(map(chr, range(first, last)))
        for kind, name in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
            for run in regex.finditer(name, characters):
                kinds[first + run.start():first + run.end()] = kind
    return kinds


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """Return the kind of the character that each UTF-8 byte belongs to."""
    table = _character_kinds()
    kinds = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if lead.size:
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        first, second, third, fourth = (padded[lead + i].astype(np.int32) for i in range(4))
        two, three = first < 0xE0, first < 0xF0
        points = np.where(two, (first & 31) << 6 | second & 63, np.where(
            three, (first & 15) << 12 | (second & 63) << 6 | third & 63,
            (first & 7) << 18 | (second & 63) << 12 | (third & 63) << 6 | fourth & 63))
        found = table[np.minimum(points, 0x10FFFF)]
        kinds[lead] = found
        kinds[lead + 1] = found
        kinds[lead[~two] + 2] = found[~two]
        kinds[lead[~three] + 3] = found[~three]
    return kinds


def split_words(texts: Texts) -> np.ndarray:
    """Return where each word of the split pattern starts; words cover every byte.

    A word is a contraction, or a run of letters, digits or other characters
    with at most one space before it, or white space: all of it at the end of a
    text, else without its last character.
    """
    size = texts.size
    if not size:
        return np.zeros(0, np.int64)
    data = texts.data[:size]
    kinds = _byte_kinds(data)
    change = np.empty(size, bool)
    change[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:])
    row_starts = texts.starts[texts.ends > texts.starts]
    change[row_starts] = True
    runs = np.flatnonzero(change)
    run_kinds = kinds[runs]
    run_ends = np.append(runs[1:], size)
    new_row = np.zeros(size + 1, bool)
    new_row[row_starts] = True
    new_row[size] = True
    inner = ~new_row[run_ends]

    # White space before a word gives its last character away.
    gaps = np.flatnonzero((run_kinds == SPACE) & inner)
    ends = run_ends[gaps]
    last = data[ends - 1]
    width = np.where(last < 0x80, 1, np.where(data[np.maximum(ends - 2, 0)] >= 0xC0, 2, 3))
    final = ends - width
    change[final] = True
    joined = data[final] == 0x20
    change[ends[joined]] = False

    marks = np.flatnonzero((run_kinds == OTHER) & inner & (run_ends - runs == 1) & (data[runs] == 0x27)
                           & change[runs])
    marks = marks[run_kinds[marks + 1] == LETTER] if marks.size else marks
    for mark in marks.tolist():
        start, end = int(run_ends[mark]), int(run_ends[mark + 1])
        for letters in CONTRACTIONS:
            stop = start + len(letters)
            if stop <= end and data[start:stop].tobytes() == letters:
                change[start] = False
                if stop < end:
                    change[stop] = True
                break
    return np.flatnonzero(change)


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one word by merging its lowest-ranked pair until none is left."""
    if word in ranks:
        return [ranks[word]]
    parts = [word[i:i + 1] for i in range(len(word))]
    while len(parts) > 1:
        found = [ranks.get(a + b, NO_RANK) for a, b in zip(parts, parts[1:])]
        best = min(found)
        if best == NO_RANK:
            break
        at = found.index(best)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[part] for part in parts]


class MergeTable:
    """The ranks of a vocabulary file, and which pairs of tokens merge into which."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_firsts = np.cumsum(self.token_lengths) - self.token_lengths
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.int64(2**62))
        self.pair_ranks = np.append(np.fromiter(pairs.values(), np.int32, len(pairs))[order], NO_RANK)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        keys[(left < 0) | (right < 0)] = -1
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return self.token_bytes[gather_ranges(self.token_firsts[ids], self.token_lengths[ids])]


@lru_cache(maxsize=2)
def load_merges(path: str) -> MergeTable:
    """Read a file of ``base64-token rank`` lines."""
    with open(path, "rb") as lines:
        return MergeTable({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def replay_merges(words: np.ndarray, lengths: np.ndarray, merges: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Encode words given as concatenated bytes; return all ids and how many each word has."""
    size = len(words)
    ends = np.cumsum(lengths)
    # Position ``size`` stands for "no neighbour".
    token = np.append(merges.byte_ids[words], np.int32(-1))
    after = np.arange(1, size + 2)
    after[ends - 1] = size
    after[size] = size
    before = np.arange(-1, size)
    before[ends - lengths] = size
    before = np.append(before, size)
    rank = merges.pair_rank(token, token[after])
    rank[size] = NO_RANK
    disordered: list[np.ndarray] = []

    for high in range(RANK_BAND, merges.size + RANK_BAND, RANK_BAND):
        places = np.flatnonzero(rank < high)
        if not places.size:
            continue
        places = places[np.argsort(rank[places], kind="stable")]
        found, firsts = np.unique(rank[places], return_index=True)
        index = dict(zip(found.tolist(), np.split(places, firsts[1:])))
        added: dict[int, list[int]] = {}
        waiting = found.tolist()
        while waiting:
            current = heapq.heappop(waiting)
            at = index.pop(current, None)
            if current in added:
                more = np.array(added.pop(current))
                at = np.unique(more if at is None else np.concatenate([at, more]))
            elif at is None:
                continue
            at = at[rank[at] == current]
            if not at.size:
                continue
            following = after[at]
            if at.size > 1 and (following[:-1] == at[1:]).any():
                at = _leftmost(at, following)
                following = after[at]
            beyond = after[following]
            token[at] = current
            token[following] = -1
            rank[following] = NO_RANK
            after[at] = beyond
            before[beyond] = at
            before[size] = size
            previous = before[at]
            touched = np.concatenate([at, previous])
            fresh = merges.pair_rank(token[touched], token[after[touched]])
            rank[touched] = fresh
            rank[size] = NO_RANK
            near = fresh < high
            if near.any():
                touched, fresh = touched[near], fresh[near]
                early = fresh < current
                if early.any():
                    disordered.append(touched[early])
                for place, value in zip(touched.tolist(), fresh.tolist()):
                    if value in added:
                        added[value].append(place)
                    else:
                        added[value] = [place]
                        heapq.heappush(waiting, value)
    kept = token[:size] >= 0
    counts = np.add.reduceat(kept, ends - lengths, dtype=np.int64) if size else np.zeros(0, np.int64)
    ids = token[:size][kept]
    if disordered:
        ids, counts = _replace_words(np.unique(np.searchsorted(ends, np.concatenate(disordered), "right")),
                                     words, lengths, ids, counts, merges)
    return ids, counts


def _leftmost(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of places where the same merge overlaps itself, keep every second from the left."""
    chosen, blocked = [], -1
    for place, after in zip(at.tolist(), following.tolist()):
        if place != blocked:
            chosen.append(place)
            blocked = after
    return np.array(chosen)


def _replace_words(which, words, lengths, ids, counts, merges):
    """Encode some words one by one: those where a merge made an earlier-ranked pair."""
    firsts = np.cumsum(lengths) - lengths
    parts = np.split(ids, np.cumsum(counts)[:-1])
    for i in which.tolist():
        parts[i] = np.array(merge_word(words[firsts[i]:firsts[i] + lengths[i]].tobytes(), merges.ranks), np.int32)
    return np.concatenate(parts), np.array([len(part) for part in parts], np.int64)


class Lexicon:
    """Token ids of the distinct words met so far, found by the words' hashes."""

    def __init__(self, merges: MergeTable):
        self.merges = merges
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.firsts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def learn(self, hashes: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> None:
        """Add words that are not known yet."""
        ids, counts = replay_merges(words, lengths, self.merges)
        firsts = len(self.ids) + np.cumsum(counts) - counts
        merged = np.concatenate([self.hashes, hashes])
        order = np.argsort(merged)
        self.hashes = merged[order]
        self.firsts = np.concatenate([self.firsts, firsts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.ids = np.concatenate([self.ids, ids])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's place in the lexicon, and whether it is there."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes


@lru_cache(maxsize=1)
def _lexicon(path: str) -> Lexicon:
    return Lexicon(load_merges(path))


def encode_column(column: pa.Array, path: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Encode a string column block by block.

    Yields the first row, all ids of the block, and the number of ids of each row.
    """
    lexicon = _lexicon(path)
    for texts in text_blocks(column):
        if len(lexicon.hashes) > LEXICON_WORDS:
            lexicon.clear()
        starts = split_words(texts)
        if not len(starts):
            yield texts.first_row, np.zeros(0, np.int32), np.zeros(len(texts.starts), np.int64)
            continue
        ends = np.append(starts[1:], texts.size)
        hashes, places, numbers = np.unique(hash_spans(texts.data, starts, ends), return_index=True, return_inverse=True)
        new = ~lexicon.find(hashes)[1]
        if new.any():
            firsts = starts[places[new]]
            lengths = ends[places[new]] - firsts
            lexicon.learn(hashes[new], texts.data[gather_ranges(firsts, lengths)], lengths)
        at = lexicon.find(hashes)[0][numbers]
        counts = lexicon.counts[at]
        before = np.append(0, np.cumsum(counts))
        bounds = np.searchsorted(starts, np.append(texts.starts, texts.size))
        yield texts.first_row, lexicon.ids[gather_ranges(lexicon.firsts[at], counts)], np.diff(before[bounds])


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode whole texts to token ids and decode them again.

    Returns ``key``, ``ids`` (array<int>) and ``decoded`` (binary).  A null or
    empty text has no ids.  Repeated rows are encoded each; other columns are
    not read.
    """
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>, decoded binary"

    def encode(batches):
        merges = load_merges(vocabulary)
        for batch in batches:
            for first, ids, counts in encode_column(batch.column(1), vocabulary):
                ends = np.append(0, np.cumsum(counts))
                lengths = np.append(0, np.cumsum(merges.token_lengths[ids]))[ends]
                decoded = pa.Array.from_buffers(pa.binary(), len(counts), [
                    None, pa.py_buffer(lengths.astype(np.int32)), pa.py_buffer(merges.decode(ids))])
                yield pa.record_batch([batch.column(0).slice(first, len(counts)),
                                       pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32)),
                                       decoded], names=[key, "ids", "decoded"])

    return docs.select(key, text).mapInArrow(encode, schema)


def token_digests(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode and decode whole texts, returning digests instead of the ids and bytes.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256``.  Null counts as empty.
    """
    schema = (f"`{key}` {docs.schema[key].dataType.simpleString()}, n_tokens bigint, "
              "ids_sha256 string, decoded_sha256 string")

    def digest(batches):
        merges = load_merges(vocabulary)
        for batch in batches:
            for first, ids, counts in encode_column(batch.column(1), vocabulary):
                ends = np.append(0, np.cumsum(counts))
                cuts = np.append(0, np.cumsum(merges.token_lengths[ids]))[ends]
                decoded, wide = merges.decode(ids), ids.astype("<u4")
                yield pa.record_batch([
                    batch.column(0).slice(first, len(counts)), pa.array(counts),
                    pa.array([hashlib.sha256(wide[a:b]).hexdigest() for a, b in zip(ends, ends[1:])]),
                    pa.array([hashlib.sha256(decoded[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])])],
                    names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(key, text).mapInArrow(digest, schema)
