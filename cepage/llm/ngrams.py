"""Hashed word and character n-grams of texts, and sums over them per text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepage.llm.textarrays import Texts, hash_spans, mix, word_spans

BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
_SHIFT = np.uint64(64 - BUCKET_BITS)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def character_buckets(texts: Texts, width: int) -> np.ndarray:
    """Return the bucket of the ``width`` bytes (at most 8) from each position.

    Bucket 0 stands for positions whose bytes would run into the next text.
    """
    if not texts.size:
        return np.zeros(0, np.int64)
    words = np.ndarray(texts.size, "<u8", texts.data, 0, (1,))
    buckets = ((words << np.uint64(8 * (8 - width))) * _MULTIPLIER >> _SHIFT).astype(np.int64)
    for back in range(1, width):
        last = texts.ends - back
        buckets[last[last >= texts.starts]] = 0
    return buckets


def word_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return buckets and rows of all words, then of all pairs of neighbouring words.

    A pair's hash is the exclusive or of its words, so that all words that
    follow themselves share one bucket.
    """
    starts, ends, rows = word_spans(texts)
    hashes = hash_spans(texts.data, starts, ends)
    paired = np.flatnonzero(rows[1:] == rows[:-1]) if len(rows) else rows
    pairs = mix((hashes[paired] ^ hashes[paired + 1]) + np.uint64(1)) if len(paired) else hashes[:0]
    return ((hashes >> _SHIFT).astype(np.int64), rows, (pairs >> _SHIFT).astype(np.int64), rows[paired])


def row_sums(values: np.ndarray, texts: Texts) -> np.ndarray:
    """Add up a value for each byte position over each text."""
    sums = np.zeros(len(texts.starts))
    full = texts.ends > texts.starts
    if full.any():
        sums[full] = np.add.reduceat(values, texts.starts[full])
    return sums


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -35, 35)))


def fixed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Return at most ``rows`` keys, the same ones whatever the partitioning."""
    return df.select(key).orderBy(F.xxhash64(F.col(key), F.lit("sample")), key).limit(rows)


