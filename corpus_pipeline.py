"""From raw documents to tokens: filter, deduplicate, decontaminate, mask secrets, encode.

Each stage takes the documents that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cepage.llm.jaccard_join import drop_near_duplicates
from cepage.llm.merge_replay import encode_texts
from cepage.llm.queries import tokenizer_file
from cepage.llm.secret_scan import mask_secrets
from cepage.llm.string_tiling import drop_contaminated
from cepage.llm.toxicity import drop_toxic, train_toxicity
from cepage.session import checkpoint_dir, discard, store


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that score as toxic.  Null and empty texts stay; equal rows fare alike."""
    return drop_toxic(docs, train_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each component of near duplicates.  Null and empty texts have none and stay."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.  Null and empty texts stay; equal rows fare alike."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays, repeated rows and null texts too."""
    return mask_secrets(docs, f"{checkpoint_dir(spark)}/ledgers/{os.urandom(8).hex()}")


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode the texts to token ids and decode them again, to be held against the texts.

    Null and empty texts have no ids; repeated rows are encoded each.
    """
    return encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each stage's result before the next.

    A stage's input is deleted as soon as its result is written.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        kept = store(stage(spark, docs, source_dir))
        if number:
            discard(docs)
        docs = kept
    return docs
