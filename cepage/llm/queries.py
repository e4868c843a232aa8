"""Jobs over a folder of Parquet tables, each with the settings meant for production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cepage.llm import (hard_negatives, jaccard_join, merge_replay, prefix_counts, quality, ranked_search, string_tiling,
                        suffix_dedup, toxicity, window_sketch)
from cepage.llm.secret_scan import RULES, find_secrets
from cepage.llm.training_order import shuffled_sequences
from cepage.session import checkpoint_dir

TOKEN_LIMIT = 4096
BASE_RULES = 3


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """Whether a document's labels are kept back for testing: one in five, by its key."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove every 200-byte string that occurs twice in the documents, as sizes and digests."""
    return suffix_dedup.remove_repeats(_table(spark, source_dir, "documents")).drop("kept")


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to its component of near duplicates."""
    return jaccard_join.near_duplicates(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count properties of each document and decide whether it is kept."""
    docs = _table(spark, source_dir, "documents")
    model = quality.train_quality(docs, _table(spark, source_dir, "labels"), ~held_out())
    return quality.score_quality(docs, model)


def document_secrets(spark: SparkSession, source_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Find secrets in each document, as counts, places and a digest of the three basic kinds.

    Pass the same ``ledger_path`` each time to scan only what is new.
    """
    path = ledger_path or f"{checkpoint_dir(spark)}/ledgers/{os.urandom(8).hex()}"
    found = find_secrets(_table(spark, source_dir, "documents"), path)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = {f"n_{rule.kind}": count(rule.kind) for rule in RULES[:BASE_RULES]}
    base = F.filter("spans", lambda s: s["rule"] <= BASE_RULES)
    return found.withColumns(counts).select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                                            listed(F.col("spans")).alias("spans"))


def training_sequences(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Encode and pack the documents, write them in shuffled training order as shards to ``path``, and read these."""
    path = path or f"{checkpoint_dir(spark)}/shards/{os.urandom(8).hex()}"
    return shuffled_sequences(_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), path)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode each document and decode it again, as digests."""
    return merge_replay.token_digests(_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Say for each document which benchmark items it contains."""
    return string_tiling.contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the toxicity of each document; labels of held-out documents are not learnt from."""
    docs = _table(spark, source_dir, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, source_dir, "labels"), ~held_out())
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's tokens against the limit."""
    return prefix_counts.count_tokens(_table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"),
                                      TOKEN_LIMIT)


def later_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages that a document with a smaller id has too, as sizes and digests."""
    return window_sketch.remove_later_copies(_table(spark, source_dir, "documents")).drop("kept")


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the documents that share the most telling words with each benchmark item."""
    return ranked_search.search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def embedding_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mine hard negatives for every hundredth vector; every seventh has its label moved on by one."""
    vectors = _table(spark, source_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
