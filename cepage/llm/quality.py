"""Quality of texts: counted properties, fixed limits on them, and a learnt verdict.

The verdict comes from a logistic regression on hashed word and character
n-grams.  Its outputs are turned into probabilities on rows that it was not
fitted on, so that the fixed threshold means the same for every training set.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cepage.llm.blocks import map_texts
from cepage.llm.ngrams import BUCKETS, character_buckets, fixed_sample, row_sums, sigmoid, word_buckets
from cepage.llm.textarrays import Texts, hash_spans, shingle_hashes, text_blocks, word_spans

GRAM_BYTES = (2, 4)
TRAINING_ROWS = 3000
FIT_BLOCK = 1 << 18  # bytes of text looked at at a time while fitting
CALIBRATION_PART = 5  # one training row in so many
MIN_TEXTS = 3  # rarer n-grams are not learnt
STEPS = 100
RATE = 0.08
DECAY = 1e-5
# Texts that are more likely bad than good go.
THRESHOLD = 0.5

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Count words, their characters, symbols, repeated lines and words in repeated triples per text."""
    count = len(texts.starts)
    data = texts.data[:texts.size]
    starts, ends, rows = word_spans(texts)
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    symbols = np.append(0, np.cumsum(SYMBOLS[data]))

    triples, first = shingle_hashes(hash_spans(texts.data, starts, ends), rows, 3)
    repeated = np.zeros(len(starts) + 2, bool)
    again = first[_seen_twice(triples, rows[first])]
    for step in range(3):
        repeated[again + step] = True

    not_break = np.ones(256, bool)
    not_break[0x0A] = False
    line_starts, line_ends, line_rows = word_spans(texts, not_break)
    filled = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends, line_rows = line_starts[filled], line_ends[filled], line_rows[filled]
    lines = hash_spans(texts.data, line_starts, line_ends)
    distinct = np.unique(np.stack([line_rows.astype(np.uint64), lines]), axis=1)[0].astype(np.int64)
    return {
        "n_words": np.bincount(rows, minlength=count),
        "word_chars": np.bincount(rows, characters[ends] - characters[starts], count).astype(np.int64),
        "n_symbols": symbols[texts.ends] - symbols[texts.starts],
        "n_dup_lines": np.bincount(line_rows, minlength=count) - np.bincount(distinct, minlength=count),
        "n_repeat_words": np.bincount(rows[repeated[:len(rows)]], minlength=count),
    }


def _seen_twice(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return where a hash occurs more than once in its row."""
    order = np.lexsort((hashes, rows))
    same = (hashes[order][1:] == hashes[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    twice = np.zeros(len(hashes), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice


@dataclass
class QualityModel:
    """A weight for every bucket of every kind of n-gram, and the calibration of their sum."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def output(self, texts: Texts) -> np.ndarray:
        """Add the mean weight of each kind of n-gram."""
        count = len(texts.starts)
        total = np.zeros(count)
        for kind, width in enumerate(GRAM_BYTES):
            sums = row_sums(self.weights[kind][character_buckets(texts, width)], texts)
            total += sums / np.maximum(texts.ends - texts.starts, 1)
        words, rows, pairs, pair_rows = word_buckets(texts)
        for kind, (buckets, where) in enumerate(((words, rows), (pairs, pair_rows)), len(GRAM_BYTES)):
            sums = np.bincount(where, self.weights[kind][buckets], count)
            total += sums / np.maximum(np.bincount(where, minlength=count), 1)
        return total

    def probability(self, texts: Texts) -> np.ndarray:
        return sigmoid(self.slope * self.output(texts) + self.shift)


def _shares(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row, feature and share of each kind's n-grams in each text."""
    found = []
    for texts in text_blocks(column, FIT_BLOCK):
        kinds = []
        for width in GRAM_BYTES:
            grams = character_buckets(texts, width)
            at = np.flatnonzero(grams)
            kinds.append((grams[at], np.searchsorted(texts.starts, at, "right") - 1))
        words, rows, pairs, pair_rows = word_buckets(texts)
        for kind, (buckets, rows) in enumerate([*kinds, (words, rows), (pairs, pair_rows)]):
            keys, counts = np.unique(rows * BUCKETS + buckets, return_counts=True)
            at, buckets = np.divmod(keys, BUCKETS)
            sizes = np.bincount(at, counts, len(texts.starts))
            found.append(((at + texts.first_row).astype(np.int32), (buckets + kind * BUCKETS).astype(np.int32),
                          (counts / sizes[at]).astype(np.float32)))
    return tuple(np.concatenate(part) for part in zip(*found))


def fit_quality(column: pa.Array, good: np.ndarray, share: float) -> QualityModel:
    """Fit on texts and whether each is good, of which outside this sample a ``share`` is.

    With one class only, every text gets its verdict.
    """
    kinds = len(GRAM_BYTES) + 2
    model = QualityModel(np.zeros((kinds, BUCKETS), np.float32))
    if not len(column) or good.all() or not good.any():
        model.shift = -10.0 if len(column) and not good.any() else 10.0
        return model
    rows, features, shares = _shares(column)
    common = np.bincount(features, minlength=kinds * BUCKETS)[features] >= MIN_TEXTS
    rows, features, shares = rows[common], features[common], shares[common]
    used = np.flatnonzero(np.bincount(features, minlength=kinds * BUCKETS))
    place = np.zeros(kinds * BUCKETS, np.int32)
    place[used] = np.arange(len(used))
    numbers = place[features]
    # Rare n-grams have small shares; without a common scale they would never be learnt.
    scale = 1 / np.sqrt(np.bincount(numbers, shares**2) / len(column) + 1e-6)
    values = shares * scale[numbers]
    fitted = np.arange(len(column)) % CALIBRATION_PART != 0
    weights, mean, square = np.zeros(len(used)), np.zeros(len(used)), np.zeros(len(used))
    bias = np.log(good.mean() / (1 - good.mean()))
    for step in range(1, STEPS + 1):
        slopes = np.where(fitted, sigmoid(np.bincount(rows, values * weights[numbers], len(column)) + bias) - good, 0)
        gradient = np.bincount(numbers, values * slopes[rows]) / fitted.sum() + DECAY * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    model.weights.reshape(-1)[used] = weights * scale
    outputs = np.bincount(rows, values * weights[numbers], len(column))
    model.slope, model.shift = _calibrate(outputs[~fitted], good[~fitted], bias)
    model.shift += np.log(share / (1 - share)) - bias
    return model


def _calibrate(outputs: np.ndarray, good: np.ndarray, bias: float) -> tuple[float, float]:
    """Fit slope and shift by Newton steps; targets are pulled in a little so that the slope stays finite."""
    ones = good.sum()
    target = np.where(good, (ones + 1) / (ones + 2), 1 / (len(good) - ones + 2))
    design = np.stack([outputs, np.ones(len(outputs))], axis=1)
    fit = np.array([1.0, bias])
    for _ in range(50):
        chance = sigmoid(design @ fit)
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (chance - target))
        fit -= np.clip(step, -1, 1)
    return float(fit[0]), float(fit[1])


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                  text: str = "text", key: str = "doc_id", label: str = "quality") -> QualityModel:
    """Fit on at most ``TRAINING_ROWS`` labelled documents, half of them bad where there are enough.

    The sample is fitted in a task, so that only the weights reach the driver.
    Null keys and null labels are not learnt from, null texts count as empty, and each row
    of a repeated key takes part.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()
                         & (F.lit(True) if usable is None else usable))
    share = known.agg(F.avg((F.col(label) == 1).cast("double"))).first()[0] or 0.0
    picked = [fixed_sample(known.where((F.col(label) == 1) == F.lit(good)).distinct(), key, TRAINING_ROWS // 2)
              .withColumn("_good", F.lit(good)) for good in (True, False)]

    def fit(batches):
        batches = list(batches)
        if not batches:
            return
        good, texts = (column.combine_chunks() for column in pa.Table.from_batches(batches).columns)
        model = fit_quality(texts, good.to_numpy(zero_copy_only=False), share)
        used = np.flatnonzero(model.weights)
        # The last two rows carry the calibration.
        yield pa.record_batch([np.append(used, [-1, -2]),
                               np.append(model.weights.reshape(-1)[used].astype(float), [model.slope, model.shift])],
                              names=["feature", "weight"])

    fitted = (docs.select(key, text).join(F.broadcast(picked[0].unionByName(picked[1])), key)
              .withColumn("_order", F.xxhash64(F.col(key), F.lit("order")))
              .repartition(1).sortWithinPartitions("_order", key, text).select("_good", text)
              .mapInArrow(fit, "feature bigint, weight double").toArrow())
    model = fit_quality(pa.array([], "string"), np.zeros(0, bool), share)
    if fitted.num_rows:
        features, weights = (column.to_numpy() for column in fitted.columns)
        model.weights.reshape(-1)[features[:-2]] = weights[:-2]
        model.slope, model.shift = float(weights[-2]), float(weights[-1])
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Count each text's properties and judge it.

    Returns ``key``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too few words, or too many in repeated
    triples), ``probability`` of being good, and ``kept``.  A null or empty text
    has no words and is not kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: Texts) -> list[np.ndarray]:
        counts = text_counts(texts)
        words, repeated = counts["n_words"], counts["n_repeat_words"]
        failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
        chance = shared.value.probability(texts)
        return [*counts.values(), failed, chance, ~failed & (chance >= THRESHOLD)]

    return map_texts(docs, text, [key], "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                     "n_repeat_words bigint, base_failed boolean, probability double, kept boolean", judge)
