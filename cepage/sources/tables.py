"""Declared schemas of the input tables and a reader that enforces them.

Each table is one Parquet dataset ``<source_dir>/<name>.parquet``.  Reading
with the declared schema keeps types stable across files, lets Parquet push
filters and prune columns, and fails early when a declared column is absent
instead of silently filling it with nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WINE_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("designation", T.StringType()),
    T.StructField("points", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("province", T.StringType()),
    T.StructField("region_1", T.StringType()),
    T.StructField("region_2", T.StringType()),
    T.StructField("taster_name", T.StringType()),
    T.StructField("taster_twitter_handle", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("variety", T.StringType()),
    T.StructField("winery", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

VARIETY_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("variety_index", T.DoubleType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

SCORE_CLASSES = T.StructType([
    T.StructField("class_index", T.IntegerType()),
    T.StructField("variety", T.StringType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

LABELS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("quality", T.IntegerType()),
    T.StructField("toxic", T.IntegerType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "wine_reviews": WINE_REVIEWS,
    "variety_scores": VARIETY_SCORES,
    "score_classes": SCORE_CLASSES,
    "stop_words": STOP_WORDS,
    "documents": DOCUMENTS,
    "labels": LABELS,
    "embeddings": EMBEDDINGS,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``source_dir`` with its declared schema.

    Raises ``ValueError`` when a declared column is missing from the files.
    Tables without a declared schema are read with the schema stored in
    their Parquet footers.
    """
    path = table_path(source_dir, name)
    declared = schema if schema is not None else TABLE_SCHEMAS.get(name)
    if declared is None:
        return spark.read.parquet(path)
    stored = spark.read.parquet(path).schema  # footer only, no data read
    stored_names = set(stored.fieldNames())
    missing = [f.name for f in declared.fields if f.name not in stored_names]
    if missing:
        raise ValueError(f"table {name} at {path} lacks declared columns {missing}")
    return spark.read.schema(declared).parquet(path)
