"""Vectors of another label that score almost as high for an anchor as its own kind.

Anchors are joined into a minimum spanning tree.  A vector's score for an anchor
differs from its score for the anchor's parent by no more than the length of the
edge times the vector's length.  Going down the tree, only vectors whose bounds
reach into a range of wanted scores are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIVES = 5
NEGATIVES = 5
# A negative scores between these shares, in percent, of the positive's score.
LOW, HIGH = 80, 100
# Components are counted in steps of one part in so many.
STEPS = 256
# Anchors that are held by every task at a time, and vectors that are bounded together.
BLOCK_ANCHORS = 2048
BLOCK_VECTORS = 2048

FOUND = "anchor bigint, positive bigint, positive_score bigint, other bigint, score bigint"


class Ranges(NamedTuple):
    """Wanted scores of one anchor: for each positive its key and the lowest and highest score."""

    positives: np.ndarray
    scores: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Anchors(NamedTuple):
    """Anchors in an order in which each comes after its parent in the tree."""

    keys: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def whole_steps(column: pa.Array, width: int) -> np.ndarray:
    """Return vectors in whole steps, one in each row; missing components at the end are 0."""
    lengths = column.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    vectors = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))))
    vectors[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.floor(
        STEPS * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return vectors


def join_anchors(keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Anchors:
    """Join anchors by a minimum spanning tree, adding the nearest one each time."""
    count = len(keys)
    order, parents, edges = [0], np.full(count, -1), np.zeros(count)
    nearest = np.linalg.norm(vectors - vectors[0], axis=1)
    near_to = np.zeros(count, np.int64)
    nearest[0] = np.inf
    for place in range(1, count):
        best = int(np.argmin(nearest))
        parents[place], edges[place] = near_to[best], nearest[best]
        order.append(best)
        distance = np.linalg.norm(vectors - vectors[best], axis=1)
        closer = distance < nearest
        closer[order] = False
        nearest[closer] = distance[closer]
        near_to[closer] = place
        nearest[best] = np.inf
    return Anchors(keys[order], labels[order], vectors[order], parents, edges)


class _Best:
    """The highest-scoring vectors of one range so far."""

    def __init__(self, count: int):
        self.count = count
        self.keys = np.zeros(0, np.int64)
        self.scores = np.zeros(0)
        self.least = -np.inf

    def add(self, keys: np.ndarray, scores: np.ndarray) -> None:
        keys, scores = np.concatenate([self.keys, keys]), np.concatenate([self.scores, scores])
        order = np.lexsort((keys, -scores))[:self.count]
        self.keys, self.scores = keys[order], scores[order]
        if len(order) == self.count:
            self.least = self.scores[-1]


def search_ranges(batches: Iterator[pa.RecordBatch], anchors: Anchors, ranges: list[Ranges], same_label: bool,
                  count: int) -> Iterator[pa.RecordBatch]:
    """Find the ``count`` highest scores of one partition's vectors within each range of each anchor."""
    best = [[_Best(count) for _ in own.positives] for own in ranges]

    def search(keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        width = vectors.shape[1]
        own = np.zeros((len(anchors.keys), max(width, anchors.vectors.shape[1])))
        own[:, :anchors.vectors.shape[1]] = anchors.vectors
        own = own[:, :width]  # where vectors end, components of anchors count for nothing
        lengths = np.linalg.norm(vectors, axis=1)
        # Sums of rounded numbers stay within this distance of the true ones.
        slack = 1 + 1e-9 * lengths * np.linalg.norm(own, axis=1).max(initial=0)
        low, high = (np.empty((len(anchors.keys), len(keys))) for _ in range(2))
        for number, wanted in enumerate(ranges):
            parent = anchors.parents[number]
            if parent < 0:
                low[number] = high[number] = vectors @ own[number]
            else:
                reach = anchors.edges[number] * lengths + slack
                low[number], high[number] = low[parent] - reach, high[parent] + reach
            fits = (labels == anchors.labels[number]) == same_label
            near = np.zeros(len(keys), bool)
            for least, most, held in zip(wanted.low, wanted.high, best[number]):
                near |= (high[number] >= max(least, held.least)) & (low[number] <= most)
            near = np.flatnonzero(near & fits & (keys != anchors.keys[number]))
            if not near.size:
                continue
            scores = vectors[near] @ own[number]
            low[number, near] = high[number, near] = scores
            for least, most, held in zip(wanted.low, wanted.high, best[number]):
                inside = (scores >= max(least, held.least)) & (scores <= most)
                if inside.any():
                    held.add(keys[near[inside]], scores[inside])

    for batch in batches:
        for first in range(0, len(batch), BLOCK_VECTORS):
            part = batch.slice(first, BLOCK_VECTORS)
            search(part.column(0).to_numpy(), part.column(1).to_numpy(), whole_steps(part.column(2), 0))
    for key, wanted, held in zip(anchors.keys.tolist(), ranges, best):
        for positive, positive_score, top in zip(wanted.positives.tolist(), wanted.scores.tolist(), held):
            if len(top.keys):
                same = [pa.array(np.full(len(top.keys), int(value))) for value in (key, positive, positive_score)]
                yield pa.record_batch([*same, pa.array(top.keys), pa.array(top.scores.astype(np.int64))],
                                      names=["anchor", "positive", "positive_score", "other", "score"])


def _search(vectors: DataFrame, anchors: Anchors, ranges: list[Ranges], same_label: bool, count: int) -> DataFrame:
    """Search all vectors and number the ``count`` highest scores of each range."""
    shared = vectors.sparkSession.sparkContext.broadcast((anchors, ranges))
    best = Window.partitionBy("anchor", "positive", "positive_score").orderBy(F.desc("score"), "other")
    return (vectors.mapInArrow(lambda batches: search_ranges(batches, *shared.value, same_label, count), FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count))


def wanted_ranges(anchors: Anchors, found: pa.Table) -> list[Ranges]:
    """Return the scores a negative may have, for each anchor and each of its positives."""
    owner, positives, scores = (found.column(name).to_numpy() for name in ("anchor", "other", "score"))
    order = np.argsort(owner, kind="stable")
    bounds = (np.searchsorted(owner[order], anchors.keys, side) for side in ("left", "right"))
    ranges = []
    for first, last in zip(*bounds):
        pairs = np.unique(np.stack([positives[order[first:last]], scores[order[first:last]]]), axis=1)
        ranges.append(Ranges(*pairs, -(-LOW * pairs[1] // 100), HIGH * pairs[1] // 100))
    return ranges


def mine_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Return for each anchor and positive the vectors of other labels that score just below the positive.

    A score is the inner product with the anchor, with components rounded down to
    1/256 and counted in such steps.  An anchor's positives are the highest-scoring
    rows of its label; negatives score from 80 to 100 % of the positive.  Equal
    scores come by ascending key.  Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null key or label, or a null vector or one with a null or
    non-finite component, take no part.  A shorter vector counts as ending in
    zeros.  Repeated rows each take part, but one key is one anchor and never its
    own positive.  Scores are exact up to 2**53.  ``key`` and ``label`` must be integers.
    """
    ready = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"),
                           F.col(vector).alias("vector"), is_anchor.alias("chosen")).where(
        F.col("key").isNotNull() & F.col("label").isNotNull()
        & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)))
    chosen = ready.where("chosen").groupBy("key").agg(F.min(F.struct("label", "vector")).alias("row")).select("key", "row.*")
    parts = chosen.count() // BLOCK_ANCHORS + 1
    ready = ready.select("key", "label", "vector")
    mined = None
    for part in range(parts):
        rows = chosen.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part).orderBy("key").toArrow().combine_chunks()
        if len(rows):
            held = join_anchors(rows.column(0).to_numpy(), rows.column(1).to_numpy(),
                                whole_steps(rows.column(2).combine_chunks(), 1))
        else:
            held = Anchors(*(np.zeros(0, np.int64),) * 2, np.zeros((0, 1)), *(np.zeros(0, np.int64),) * 2)
        everything = Ranges(np.zeros(1, np.int64), np.zeros(1, np.int64), np.array([-np.inf]), np.array([np.inf]))
        found = _search(ready, held, [everything] * len(held.keys), True, positives).toArrow()
        near = _search(ready, held, wanted_ranges(held, found), False, negatives)
        mined = near if mined is None else mined.unionByName(near)
    return mined.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
