"""The highest-scoring documents for each of many queries, by the words they share.

Every task indexes its own documents, so no posting is shuffled.  For a query, the
lists of its rare words are added up first.  Their sums then act as one more list
with a known highest score, beside the long lists of frequent words: documents are
taken from the lists that can still lift one into the results, and looked up in the
others only while their score may be high enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cepage.llm.blocks import map_texts
from cepage.llm.string_tiling import text_words
from cepage.llm.textarrays import Texts, text_blocks
from cepage.session import store

RESULTS = 50
# Query text that is searched for in one pass over the documents.
QUERY_BYTES = 16 << 20
# Postings that a task indexes at a time.
INDEX_POSTINGS = 4 << 20
# A query's shortest lists are added up while they have no more postings than this share of the documents.
SHORT_SHARE = 0.25

PostingList = tuple[np.ndarray, np.ndarray]


class Queries(NamedTuple):
    """Keys of the queries, the numbers of each one's words, and the sorted hashes of all these words."""

    keys: list
    terms: list[np.ndarray]
    vocabulary: np.ndarray


def build_queries(keys: list, column: pa.Array) -> Queries:
    """Collect the distinct words of each key; rows with one key are one query."""
    words: dict = {}
    row = 0
    for texts in text_blocks(column):
        hashes, rows = text_words(texts)
        for own in np.split(hashes, np.searchsorted(rows, np.arange(1, len(texts.starts)))):
            words.setdefault(keys[row], []).append(own)
            row += 1
    joined = [np.unique(np.concatenate(parts)) for parts in words.values()]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *joined]))
    return Queries(list(words), [np.searchsorted(vocabulary, own) for own in joined], vocabulary)


def _count_terms(texts: Texts, vocabulary: np.ndarray) -> list:
    """Number of words of each text, and how often it holds each word of the vocabulary."""
    hashes, rows = text_words(texts)
    lengths = np.bincount(rows, minlength=len(texts.starts))
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[at] == hashes
    else:
        at, known = rows, np.zeros(len(rows), bool)
    pairs, counts = np.unique(rows[known] * max(len(vocabulary), 1) + at[known], return_counts=True)
    owner, terms = np.divmod(pairs, max(len(vocabulary), 1))
    offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts.starts)))).astype(np.int32)
    return [lengths, pa.ListArray.from_arrays(offsets, terms.astype(np.int32)),
            pa.ListArray.from_arrays(offsets, counts.astype(np.int32))]


def term_weights(documents: int, frequencies: np.ndarray) -> np.ndarray:
    """Return each word's weight: the rarer, the higher."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequencies],
                    np.int64)


def _sum_lists(lists: list[PostingList]) -> PostingList:
    """Add up the scores of each document over several lists."""
    docs, scores = (np.concatenate(parts) for parts in zip(*lists))
    order = np.argsort(docs, kind="stable")
    docs, scores = docs[order], scores[order]
    firsts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    return docs[firsts], np.add.reduceat(scores, firsts)


def _look_up(found: PostingList, docs: np.ndarray) -> np.ndarray:
    """Return the list's scores of the given documents, 0 for those that it lacks."""
    at = np.minimum(np.searchsorted(found[0], docs), len(found[0]) - 1)
    return np.where(found[0][at] == docs, found[1][at], 0)


def best_candidates(lists: list[PostingList], documents: int, results: int, least: int) -> PostingList:
    """Return the documents that may be among the ``results`` best, with their whole scores.

    Each list has ascending documents and their scores above 0.  Documents that
    score below ``least`` may be left out.
    """
    lists = sorted(lists, key=lambda item: len(item[0]))
    sizes = np.cumsum([len(docs) for docs, _ in lists])
    short = max(int(np.searchsorted(sizes, SHORT_SHARE * documents, "right")), 1)
    lists = [_sum_lists(lists[:short]), *lists[short:]]
    bounds = np.array([scores.max() for _, scores in lists])
    order = np.argsort(-bounds, kind="stable")
    lists, bounds = [lists[i] for i in order], bounds[order]
    beyond = np.append(np.cumsum(bounds[::-1])[::-1], 0)

    # Whole scores of a few promising documents show how high a score has to be.
    docs, scores = lists[0]
    if len(docs) > results:
        seeds = np.sort(docs[np.argpartition(scores, -results)[-results:]])
        whole = sum(_look_up(item, seeds) for item in lists)
        least = max(least, int(whole.min()))

    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for number, item in enumerate(lists):
        if beyond[number] >= least:
            docs, scores = _sum_lists([(docs, scores), item])
        else:  # a document that is only in the lists from here on scores too little
            scores = scores + _look_up(item, docs)
        able = scores + beyond[number + 1] >= least
        docs, scores = docs[able], scores[able]
    return docs, scores


class _Ranking:
    """The best documents of one query so far."""

    def __init__(self, results: int):
        self.results = results
        self.keys = np.zeros(0, np.int64)
        self.scores = np.zeros(0, np.int64)
        self.least = 1

    def add(self, keys: np.ndarray, scores: np.ndarray) -> None:
        keys, scores = np.concatenate([self.keys, keys]), np.concatenate([self.scores, scores])
        order = np.lexsort((keys, -scores))[:self.results]
        self.keys, self.scores = keys[order], scores[order]
        if len(order) == self.results:
            self.least = int(self.scores[-1])


def _search_postings(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, documents: int,
                     words: int, results: int) -> Iterator[pa.RecordBatch]:
    """Rank the documents of one partition for every query."""
    rankings = [_Ranking(results) for _ in queries.keys]

    def search(rows: list[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(rows).combine_chunks()
        keys, lengths = (table.column(i).to_numpy() for i in (0, 1))
        terms, counts = (table.column(i).combine_chunks() for i in (2, 3))
        owner = np.repeat(np.arange(len(keys)), terms.value_lengths().to_numpy())
        terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        length_part = 50 + 50 * lengths * documents // words
        scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length_part[owner]))
        order = np.argsort(terms, kind="stable")
        order = order[scores[order] > 0]
        owner, scores = owner[order], scores[order]
        bounds = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        for ranking, own in zip(rankings, queries.terms):
            lists = [(owner[a:b], scores[a:b]) for a, b in zip(bounds[own].tolist(), bounds[own + 1].tolist()) if a < b]
            if lists:
                found, totals = best_candidates(lists, len(keys), results, ranking.least)
                ranking.add(keys[found], totals)

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column(2).flatten())
        if size >= INDEX_POSTINGS:
            search(held)
            held, size = [], 0
    if size:
        search(held)
    for number, ranking in enumerate(rankings):
        if len(ranking.keys):
            yield pa.record_batch([pa.array(np.full(len(ranking.keys), number, np.int32)), pa.array(ranking.keys),
                                   pa.array(ranking.scores)], names=["query", "key", "score"])


def _search_slice(docs: DataFrame, queries: Queries, item_type: str, text: str, key: str, results: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(queries.vocabulary)
    # The largest number stands for a missing key, which comes last among equal scores.
    named = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1)).alias("key"), F.col(text).alias("text"))
    postings = store(map_texts(named, "text", ["key"], "length bigint, terms array<int>, counts array<int>",
                               lambda texts: _count_terms(texts, vocabulary.value)).where("length > 0"))
    documents, words = postings.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequencies = np.zeros(len(queries.vocabulary), np.int64)
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequencies[held.column(0).to_numpy()] = held.column(1).to_numpy()
    shared = spark.sparkContext.broadcast((queries, term_weights(documents, frequencies)))

    def search(batches):
        return _search_postings(batches, *shared.value, documents, words, results)

    names = spark.createDataFrame(list(enumerate(queries.keys)), f"query int, item {item_type}")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    found = (postings.mapInArrow(search, "query int, key bigint, score bigint")
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= results))
    return found.join(F.broadcast(names), "query").select(
        "item", "rank", F.when(F.col("key") < 2**63 - 1, F.col("key")).alias("key"), "score")


def search(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id",
           results: int = RESULTS) -> DataFrame:
    """Return the ``results`` highest-scoring documents of each item: item, ``rank``, key and ``score``.

    Words are runs of letters and digits, A-Z as a-z.  A word counts more the
    rarer it is, and a document less the longer it is; documents that score 0 are
    left out, and equal scores come by ascending key, a null key last.  Null and
    empty texts have no words: such items have no results.  Items with the same id
    are one; repeated documents rank one by one.  ``key`` must be an integer.
    """
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = int(size // QUERY_BYTES) + 1
    item_type = items.schema[item].dataType.simpleString()
    found = None
    for part in range(parts):
        rows = items.select(item, text).where(F.pmod(F.xxhash64(item), F.lit(parts)) == part).toArrow()
        queries = build_queries(rows.column(0).to_pylist(), rows.column(1).combine_chunks())
        ranked = _search_slice(docs, queries, item_type, text, key, results)
        found = ranked if found is None else found.unionByName(ranked)
    return found.select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")
