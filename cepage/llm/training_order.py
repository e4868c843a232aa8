"""Token sequences in a shuffled training order, cut into shards.

Documents are encoded and packed into sequences of equal length.  A keyed
Feistel network with cycle-walking permutes the numbers of all sequences, so
each has one global slot without sorting random keys and the same key always
gives the same order.  Slots are cut into shards, each a file of records of equal length, so
a slot's file and offset are known from its number and a reader can resume at any slot.
"""

from __future__ import annotations

import hashlib
import json
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cepage.llm.merge_replay import encode_column, load_merges
from cepage.llm.textarrays import mix
from cepage.session import discard, store

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
ROUNDS = 4
COUNT_DIGITS = 10
# Token ids repeat over long distances, so large pages and a high level save a seventh of the packed table.
PACKED_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9", "parquet.page.size": str(8 << 20)}


def pack_sequences(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS,
                   text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode texts and pack them into sequences of ``length`` tokens.

    The first unused id ends every document.  Ids are little-endian unsigned
    16-bit integers, or 32-bit ones for a vocabulary of over 65,535 tokens.  The
    last sequence of each input partition is filled up with the end id.  Returns
    ``part``, ``place`` (within the part), ``n_tokens`` (without filling),
    ``doc_ids`` (documents with tokens in the sequence, in order) and
    ``tokens`` (binary).  A null or empty text gives its end id alone.
    """
    key_type = docs.schema[key].dataType.simpleString()
    schema = f"part int, place bigint, n_tokens int, doc_ids array<{key_type}>, tokens binary"

    def pack(batches):
        end = load_merges(vocabulary).size
        kind = "<u2" if end < 2**16 else "<u4"
        part, place = TaskContext.get().partitionId(), 0
        tokens, keys, ends = np.zeros(0, kind), None, np.zeros(0, np.int64)

        def sequences(tokens, keys, ends, count):
            """The first ``count`` sequences; ``ends``: where each document's tokens end."""
            cuts = np.arange(count + 1) * length
            first = np.searchsorted(ends, cuts[:-1], "right")
            last = np.searchsorted(ends, np.minimum(cuts[1:], len(tokens)) - 1, "right") + 1
            held = last - first
            inner = np.repeat(first - (np.cumsum(held) - held), held) + np.arange(held.sum())
            sizes = np.minimum(cuts[1:], len(tokens)) - cuts[:-1]
            padded = np.full(count * length, end, kind)
            padded[:min(len(tokens), count * length)] = tokens[:count * length]
            stride = length * padded.itemsize
            return pa.record_batch([
                pa.array(np.full(count, part, np.int32)), pa.array(np.arange(place, place + count)),
                pa.array(sizes.astype(np.int32)),
                pa.ListArray.from_arrays(np.append(0, np.cumsum(held)).astype(np.int32), keys.take(pa.array(inner))),
                pa.Array.from_buffers(pa.binary(), count, [
                    None, pa.py_buffer(np.arange(0, (count + 1) * stride, stride, dtype=np.int32)),
                    pa.py_buffer(padded)]),
            ], names=["part", "place", "n_tokens", "doc_ids", "tokens"])

        for batch in batches:
            for first_row, ids, counts in encode_column(batch.column(1), vocabulary):
                stops = np.cumsum(counts)
                fresh = np.insert(ids.astype(kind), stops, end)
                ends = np.concatenate([ends, len(tokens) + stops + np.arange(1, len(stops) + 1)])
                tokens = np.concatenate([tokens, fresh])
                new_keys = batch.column(0).slice(first_row, len(counts))
                keys = new_keys if keys is None else pa.concat_arrays([keys, new_keys])
                count = len(tokens) // length
                if count:
                    yield sequences(tokens, keys, ends, count)
                    place += count
                    done = int(np.searchsorted(ends, count * length, "right"))
                    tokens, keys, ends = tokens[count * length:], keys.slice(done), ends[done:] - count * length
        if len(tokens):
            yield sequences(tokens, keys, ends, 1)

    return docs.select(key, text).mapInArrow(pack, schema)


def permute(numbers: np.ndarray, total: int, key: str) -> np.ndarray:
    """Map the numbers ``0 .. total - 1`` onto themselves in an order fixed by ``key``.

    A Feistel network permutes the smallest even power of two that holds
    ``total``.  A result outside the range is permuted again until it falls
    inside, which takes fewer than four turns on average.
    """
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    round_keys = [np.frombuffer(hashlib.blake2b(f"{key}:{i}".encode(), digest_size=8).digest(), "<u8")[0]
                  for i in range(ROUNDS)]
    values = numbers.astype(np.uint64)
    walking = np.arange(len(values))
    while walking.size:
        left, right = values[walking] >> half, values[walking] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix(right ^ round_key) & mask)
        values[walking] = left << half | right
        walking = walking[values[walking] >= total]
    return values.astype(np.int64)


def training_order(sequences: DataFrame, key: str, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Give every packed sequence its ``slot``, and the ``shard`` that holds this slot.

    ``sequences`` must be a written table, as its rows are read more than once.
    """
    spark = sequences.sparkSession
    # One number per input partition.
    sizes = dict(sequences.groupBy("part").agg(F.count("*")).collect())
    parts = sorted(sizes)
    total = sum(sizes.values())
    before = dict(zip(parts, accumulate([0, *(sizes[p] for p in parts)])))
    offsets = spark.createDataFrame([(p, before[p]) for p in parts], "part int, before bigint")

    @F.pandas_udf("bigint")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, key))

    return (sequences.join(F.broadcast(offsets), "part")
            .withColumn("slot", slot(F.col("before") + F.col("place")))
            .withColumn("shard", F.floor(F.col("slot") / shard_sequences).cast("int"))
            .select("slot", "shard", "n_tokens", "doc_ids", "tokens"))


def write_shards(sequences: DataFrame, path: str, key: str, shard_sequences: int = SHARD_SEQUENCES) -> None:
    """Write packed sequences in training order, one binary file for each shard.

    The file in ``<path>/shard=<number>`` starts with the shard's sequences in the
    order of their slots, each as its tokens and a newline, so that all take the same
    number of bytes.  Behind them are a line of JSON with ``n_tokens`` and ``doc_ids`` of every
    sequence, and a line with two numbers of ``COUNT_DIGITS`` digits: how many
    sequences there are and how many bytes each takes.
    """
    ordered = training_order(sequences, key, shard_sequences)
    contents = F.sort_array(F.collect_list(F.struct("slot", "n_tokens", "doc_ids")))
    listed = F.to_json(F.transform(contents, lambda s: F.struct(s["n_tokens"], s["doc_ids"])))
    numbers = [F.lpad(n.cast("string"), COUNT_DIGITS, "0") for n in (F.count("*"), F.max(F.octet_length("tokens")) + 1)]
    ends = ordered.groupBy("shard").agg(F.concat(listed, F.lit("\n"), *numbers).alias("record"))
    records = (ordered.select("shard", "slot", F.col("tokens").cast("string").alias("record"))
               .unionByName(ends.withColumn("slot", F.lit(2**63 - 1))))
    shards = max(1, -(-sequences.count() // shard_sequences))
    # A shard lies in one partition, so it becomes one file.
    (records.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot")
     .select("shard", "record").write.partitionBy("shard").option("lineSep", "\n").text(path))


def read_shards(spark: SparkSession, path: str, first_slot: int = 0, shard_sequences: int = SHARD_SEQUENCES,
                key_type: str = "bigint") -> DataFrame:
    """Read the sequences from ``first_slot`` on; files of earlier shards are not opened.

    Returns ``slot``, ``shard``, ``offset`` (the byte of the shard's file where the
    sequence starts), ``n_tokens``, ``doc_ids`` and ``tokens``.  ``shard_sequences``
    and ``key_type`` (of the documents' keys) must be those that the shards were written with.
    """
    files = spark.read.format("binaryFile").load(path)
    if "shard" not in files.columns:  # nothing was written
        files = files.withColumn("shard", F.lit(0))
    schema = f"slot bigint, shard int, offset bigint, n_tokens int, doc_ids array<{key_type}>, tokens binary"
    types = to_arrow_schema(StructType.fromDDL(schema))

    def cut(batches):
        for batch in batches:
            for shard, content in zip(*batch.columns):
                data = np.frombuffer(content.as_buffer(), np.uint8)[:-1]  # without the last newline
                count, stride = (int(data[end - COUNT_DIGITS:end].tobytes()) for end in (len(data) - COUNT_DIGITS, len(data)))
                listed = json.loads(data[count * stride:len(data) - 2 * COUNT_DIGITS].tobytes())
                first = shard.as_py() * shard_sequences
                skipped = min(max(first_slot - first, 0), count)
                places = np.arange(skipped, count)
                tokens = np.ascontiguousarray(data[:count * stride].reshape(count, stride)[skipped:, :-1])
                ends = np.arange(len(places) + 1, dtype=np.int32) * np.int32(stride - 1)
                columns = [first + places, np.full(len(places), shard.as_py()), places * stride,
                           [entry["n_tokens"] for entry in listed[skipped:]], [entry["doc_ids"] for entry in listed[skipped:]]]
                yield pa.record_batch(
                    [pa.array(column, field.type) for column, field in zip(columns, types)]
                    + [pa.Array.from_buffers(pa.binary(), len(places), [None, pa.py_buffer(ends), pa.py_buffer(tokens)])],
                    names=types.names)

    return (files.where(F.col("shard") >= first_slot // shard_sequences).select("shard", "content")
            .mapInArrow(cut, schema))


def shuffled_sequences(docs: DataFrame, vocabulary: str, path: str, key: str = "epoch-0") -> DataFrame:
    """Encode, pack and order documents, write them as shards to ``path`` and return what was written."""
    packed = store(pack_sequences(docs, vocabulary), PACKED_OPTIONS)
    write_shards(packed, path, key)
    discard(packed)
    return read_shards(docs.sparkSession, path, key_type=docs.schema["doc_id"].dataType.simpleString())
