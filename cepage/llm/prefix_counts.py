"""Token counts of a SentencePiece BPE model at every prefix of a text.

The last token of a prefix is the one piece that ends there and that the merges
leave apart from the last token of the prefix before it, so a prefix costs one
token more than that shorter prefix.  The table of counts answers how long a text
is, whether it fits a budget and where to cut it, without encoding it again.

Merges never cross from a character to a space after it, so the table is filled
once per distinct word; words in sorted order share the entries of their common
beginning.
"""

from __future__ import annotations

from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from cepage.llm.textarrays import gather_ranges, hash_spans, text_blocks

SPACE = "▁"
TABLE_WORDS = 600_000
KNOWN_PAIRS = 2_000_000


class PieceMerges:
    """The pieces of a model with their merge order."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        model = self.model
        normal = [i for i in range(model.vocab_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.order = {model.id_to_piece(i): -model.get_score(i) for i in normal}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.order):
            raise ValueError("the model has pieces with a space after another character")
        # Lengths of the pieces that end in given characters, longest first.
        self.lengths: dict[str, list[int]] = {}
        for piece in sorted(self.order, key=len, reverse=True):
            sizes = self.lengths.setdefault(piece[-2:], [])
            if len(piece) > 1 and len(piece) not in sizes:
                sizes.append(len(piece))
        self.known: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Merge characters, best pair first and the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            found = [self.order.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(found)
            if best == np.inf:
                break
            at = found.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens come out of the merges as they are."""
        pair = (left, right)
        if pair not in self.known:
            if len(self.known) >= KNOWN_PAIRS:
                self.known.clear()
            self.known[pair] = self.merge(left + right) == ([left, right] if left else [right])
        return self.known[pair]

    def fill(self, words: list[str]) -> list[list[int]]:
        """Return the counts at every prefix of each word; ``words`` must be sorted."""
        tables, last, counts, previous = [], [""], [0], ""
        order, lengths, known = self.order, self.lengths, self.known
        for word in words:
            shared = len(commonprefix((previous, word)))
            del last[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for size in lengths.get(word[end - 2 if end > 1 else 0:end], ()):
                    if size <= end:
                        piece = word[end - size:end]
                        if piece in order:
                            apart = known.get((last[end - size], piece))
                            if apart is None:
                                apart = self.apart(last[end - size], piece)
                            if apart:
                                last.append(piece)
                                counts.append(counts[end - size] + 1)
                                break
                else:
                    piece = word[end - 1]
                    last.append(piece)
                    # A character without a piece is written as its bytes.
                    counts.append(counts[end - 1] + (1 if piece in order else len(piece.encode())))
            tables.append(counts[1:])
            previous = word
        return tables


class CountTable:
    """Counts at every prefix of the distinct words met so far, found by the words' hashes."""

    def __init__(self, path: str):
        self.merges = PieceMerges(path)
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.firsts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        order = sorted(range(len(words)), key=words.__getitem__)
        tables = self.merges.fill([words[i] for i in order])
        lengths = np.array([len(table) for table in tables], np.int64)
        firsts = len(self.counts) + np.cumsum(lengths) - lengths
        merged = np.concatenate([self.hashes, hashes[order]])
        by_hash = np.argsort(merged)
        self.hashes = merged[by_hash]
        self.firsts = np.concatenate([self.firsts, firsts])[by_hash]
        self.lengths = np.concatenate([self.lengths, lengths])[by_hash]
        self.counts = np.concatenate([self.counts, *(np.array(table, np.int32) for table in tables)])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the place of each hash, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the places of words given as spans, filling in those that are new."""
        hashes = hash_spans(data, starts, ends)
        distinct, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > TABLE_WORDS:
            self.clear()
        new = np.flatnonzero(self.find(distinct) < 0)
        if new.size:
            words = [data[a:b].tobytes().decode().replace(" ", SPACE)
                     for a, b in zip(starts[first[new]], ends[first[new]])]
            self.learn(distinct[new], words)
        return self.find(distinct)[number]


@lru_cache(maxsize=1)
def _table(path: str) -> CountTable:
    return CountTable(path)


def _model_text(column: pa.Array) -> pa.Array:
    """Texts as the model reads them: one space before each text that is not empty, and its space sign as a space."""
    column = pc.replace_substring(pc.fill_null(column, ""), SPACE, " ")
    return pc.if_else(pc.equal(pc.binary_length(column), 0), column,
                      pc.binary_join_element_wise(pa.scalar(" ", column.type), column, pa.scalar("", column.type)))


def count_tokens(docs: DataFrame, model: str, limit: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Count the tokens of whole texts, and find the longest beginning within ``limit`` tokens.

    Returns ``key``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` and
    ``fitting_chars``: how many characters can be kept so that what is left has
    at most ``limit`` tokens.  Begin and end tokens do not count.  A null or
    empty text has no bytes and no tokens.
    """
    schema = (f"`{key}` {docs.schema[key].dataType.simpleString()}, n_bytes bigint, n_tokens bigint, "
              "over_limit boolean, fitting_chars bigint")

    def count(batches):
        table = _table(model)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            for texts in text_blocks(_model_text(batch.column(1))):
                rows = len(texts.starts)
                space = texts.data[:texts.size] == 0x20
                begins = space.copy()
                begins[1:] &= ~space[:-1]
                begins[texts.starts[texts.ends > texts.starts]] = True
                starts = np.flatnonzero(begins)
                ends = np.append(starts[1:], texts.size)
                at = table.look_up(texts.data, starts, ends)
                totals = table.counts[table.firsts[at] + table.lengths[at] - 1] if len(at) else np.zeros(0, np.int64)
                tokens = np.append(0, np.cumsum(totals, dtype=np.int64))
                first, last = np.searchsorted(starts, texts.starts), np.searchsorted(starts, texts.ends)
                n_tokens = tokens[last] - tokens[first]
                chars = np.append(0, np.cumsum(table.lengths[at]))
                fitting = chars[last] - chars[first]
                for row in np.flatnonzero(n_tokens > limit).tolist():
                    budget = tokens[first[row]] + limit
                    word = int(np.searchsorted(tokens, budget, "right")) - 1
                    inside = table.counts[gather_ranges(table.firsts[at[word:word + 1]], table.lengths[at[word:word + 1]])]
                    within = np.flatnonzero(inside <= budget - tokens[word])
                    fitting[row] = chars[word] - chars[first[row]] + (within[-1] + 1 if within.size else 0)
                fitting -= texts.ends > texts.starts  # the space before the text
                yield pa.record_batch([
                    batch.column(0).slice(texts.first_row, rows), sizes.slice(texts.first_row, rows),
                    pa.array(n_tokens), pa.array(n_tokens > limit), pa.array(np.maximum(fitting, 0))],
                    names=[key, "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    return docs.select(key, text).mapInArrow(count, schema)
