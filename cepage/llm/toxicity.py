"""Toxic texts, learnt from confirmed toxic examples and unlabelled text.

Only positive labels are trusted: an unlabelled text may be toxic too.  The
classifier minimises the positive-unlabelled risk, which takes the share of
toxic texts out of the unlabelled loss and never lets what is left go below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cepage.llm.blocks import free_name, map_texts
from cepage.llm.ngrams import BUCKETS, character_buckets, fixed_sample, sigmoid, word_buckets
from cepage.llm.textarrays import LOWER_CASE, Texts, hash_spans, shingle_hashes, text_blocks, word_spans

GRAM_BYTES = 5
COPY_WORDS = 5
POSITIVE_ROWS = 2000
UNLABELLED_ROWS = 4000
FIT_BLOCK = 1 << 18  # bytes of text looked at at a time while fitting
FEATURES = 4000
# How many standard deviations more often than chance a feature is in toxic texts.
SURPRISE = 6.0
STEPS = 200
RATE = 0.05
DECAY = 1e-4
THRESHOLD = 0.5


@dataclass
class ToxicityModel:
    """``numbers`` maps a bucket to its feature, 0 for none; ``weights[0]`` is the bias."""

    numbers: np.ndarray
    weights: np.ndarray

    def present(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and number of each feature in each text, once."""
        rows, buckets = _features(texts, self.numbers > 0)
        pairs = np.unique(rows * len(self.weights) + self.numbers[buckets])
        return np.divmod(pairs, len(self.weights))

    def score(self, texts: Texts) -> np.ndarray:
        rows, features = self.present(texts)
        return sigmoid(self.weights[0] + np.bincount(rows, self.weights[features], len(texts.starts)))


def _features(texts: Texts, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Return rows and buckets of byte n-grams and words without regard to case."""
    texts = texts._replace(data=LOWER_CASE[texts.data])
    grams = character_buckets(texts, GRAM_BYTES)
    words, rows, _, _ = word_buckets(texts)
    if wanted is None:
        at = np.flatnonzero(grams)
    else:
        at = np.flatnonzero(wanted[grams])
        held = wanted[words]
        words, rows = words[held], rows[held]
    gram_rows = np.searchsorted(texts.starts, at, "right") - 1
    return np.concatenate([gram_rows, rows]), np.concatenate([grams[at], words])


def _document_counts(column: pa.Array) -> np.ndarray:
    """Count in how many texts each bucket occurs."""
    counts = np.zeros(BUCKETS)
    for texts in text_blocks(column, FIT_BLOCK):
        rows, buckets = _features(texts)
        counts += np.bincount(np.unique(rows * BUCKETS + buckets) % BUCKETS, minlength=BUCKETS)
    return counts


def _without_copies(column: pa.Array) -> pa.Array:
    """Keep one of the texts whose smallest hash of five words is the same.

    The chance phrases of a text that has many near copies would otherwise look
    like signs of its class.
    """
    signs = np.zeros(len(column), np.uint64)
    for texts in text_blocks(column, FIT_BLOCK):
        starts, ends, rows = word_spans(texts)
        hashes, first = shingle_hashes(hash_spans(texts.data, starts, ends), rows, COPY_WORDS)
        smallest = np.arange(texts.first_row, texts.first_row + len(texts.starts), dtype=np.uint64)
        found, begins = np.unique(rows[first], return_index=True)
        if len(found):
            smallest[found] = np.minimum.reduceat(hashes, begins)
        signs[texts.first_row:texts.first_row + len(smallest)] = smallest
    return column.take(pa.array(np.unique(signs, return_index=True)[1]))


def fit_toxicity(positive: pa.Array, unlabelled: pa.Array, prior: float) -> ToxicityModel:
    """Fit on toxic texts and a sample of all texts, of which a share ``prior`` is toxic.

    Without toxic texts every score is near zero.
    """
    numbers = np.zeros(BUCKETS, np.int32)
    weights = np.array([-10.0])
    if not len(positive) or not len(unlabelled):
        return ToxicityModel(numbers, weights)
    positive, unlabelled = _without_copies(positive), _without_copies(unlabelled)
    toxic, other = _document_counts(positive), _document_counts(unlabelled)
    expected = (other + 0.5) / (len(unlabelled) + 1) * len(positive)
    surprise = (toxic - expected) / np.sqrt(expected + 1)
    chosen = np.argsort(-surprise, kind="stable")[:FEATURES]
    chosen = chosen[(surprise[chosen] > SURPRISE) & (chosen > 0)]
    numbers[chosen] = np.arange(1, len(chosen) + 1)
    model = ToxicityModel(numbers, np.zeros(len(chosen) + 1))
    sets = [_present(model, column) for column in (positive, unlabelled)]

    def outputs(which):
        rows, features, size = sets[which]
        return model.weights[0] + np.bincount(rows, model.weights[features], size)

    def gradient(which, slopes):
        rows, features, size = sets[which]
        total = np.bincount(features, slopes[rows], len(model.weights))
        total[0] = slopes.sum()
        return total / size

    mean, square = np.zeros(len(model.weights)), np.zeros(len(model.weights))
    for step in range(1, STEPS + 1):
        on_toxic, on_all = outputs(0), outputs(1)
        negative_risk = np.logaddexp(0, on_all).mean() - prior * np.logaddexp(0, on_toxic).mean()
        slope = gradient(1, sigmoid(on_all)) - prior * gradient(0, sigmoid(on_toxic))
        if negative_risk >= 0:
            slope += prior * gradient(0, -sigmoid(-on_toxic))
        else:
            slope = -slope
        slope += DECAY * model.weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        model.weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def _present(model: ToxicityModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    found = [(texts.first_row + rows, features) for texts in text_blocks(column, FIT_BLOCK)
             for rows, features in [model.present(texts)]]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]), len(column)


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                   text: str = "text", key: str = "doc_id", label: str = "toxic") -> ToxicityModel:
    """Fit on at most ``POSITIVE_ROWS`` toxic and ``UNLABELLED_ROWS`` other documents.

    ``usable`` is a condition on ``key`` for rows that may be learnt from.  The
    share of toxic texts comes from all usable labels.  The sample is fitted in a
    task, so that only the weights reach the driver.
    """
    usable = F.lit(True) if usable is None else usable
    known = labels.where(usable & F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label)
    share = known.agg(F.avg((F.col(label) == 1).cast("double"))).first()[0] or 0.0
    toxic = fixed_sample(known.where(F.col(label) == 1).distinct(), key, POSITIVE_ROWS)
    others = fixed_sample(docs.where(usable & F.col(key).isNotNull()), key, UNLABELLED_ROWS)
    # Both lists are small by their limits, so they can go to every task.
    wanted = (toxic.withColumn("_toxic", F.lit(True))
              .unionByName(others.withColumn("_toxic", F.lit(False))).distinct())

    def fit(batches):
        batches = list(batches)
        if not batches:
            return
        flags, texts = (column.combine_chunks() for column in pa.Table.from_batches(batches).columns)
        model = fit_toxicity(texts.filter(flags), texts.filter(pc.invert(flags)), share)
        buckets = np.flatnonzero(model.numbers)
        yield pa.record_batch([np.append(0, buckets), np.append(model.weights[0], model.weights[model.numbers[buckets]])],
                              names=["bucket", "weight"])

    fitted = (docs.select(key, text).join(F.broadcast(wanted), key).repartition(1).sortWithinPartitions(key, "_toxic")
              .select("_toxic", text)
              .mapInArrow(fit, "bucket bigint, weight double").toArrow())
    if not fitted.num_rows:
        return fit_toxicity(pa.array([], "string"), pa.array([], "string"), share)
    # Bucket 0 is never a feature and carries the bias.
    buckets, weights = (column.to_numpy() for column in fitted.columns)
    numbers = np.zeros(BUCKETS, np.int32)
    numbers[buckets[1:]] = np.arange(1, len(buckets))
    return ToxicityModel(numbers, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Return ``key`` and ``score`` (0 to 1) of every row; a null or empty text gets the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text, [key], "score double", lambda texts: [shared.value.score(texts)])


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Keep the rows whose text scores below ``THRESHOLD``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    toxic = free_name(docs, "toxic")
    flagged = map_texts(docs, text, docs.columns, f"{toxic} boolean",
                        lambda texts: [shared.value.score(texts) >= THRESHOLD])
    return flagged.where(~F.col(toxic)).drop(toxic)
