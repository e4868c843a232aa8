"""Text operators: cleaning, tokens, stop words and corpus stemming.

Cleaning, tokenizing and stop-word removal are Spark SQL expressions (the
stop-word test is an ``IN`` list, which Catalyst turns into a hash-set
lookup).  Stemming has no Spark built-in, so it is an Arrow-batched pandas
UDF that stems each distinct token of a batch once and keeps a per-worker
memo across batches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cepage.functions import text as textfn
from cepage.functions.porter2 import stem
from cepage.functions.stopwords import DEFAULT_ENGLISH_STOP_WORDS
from cepage.session import store

# Longest curated stop-word list that is shipped inside the plan.
MAX_STOP_WORDS = 100_000
_MEMO_LIMIT = 1_000_000
_memo: dict[str, str] = {}


def _stem_cached(token: str) -> str:
    hit = _memo.get(token)
    if hit is None:
        if len(_memo) >= _MEMO_LIMIT:
            _memo.clear()
        hit = stem(token)
        _memo[token] = hit
    return hit


@F.pandas_udf(T.ArrayType(T.StringType()))
def stem_arrays(tokens: pd.Series) -> pd.Series:
    """Stem every token of every list; null lists stay null."""
    return pd.Series([None if row is None else [_stem_cached(t) for t in row] for row in tokens])


@F.pandas_udf(T.StringType())
def stem_words(words: pd.Series) -> pd.Series:
    """Stem single tokens; nulls stay null."""
    return pd.Series([None if w is None else _stem_cached(w) for w in words])


def strip_special_chars(df: DataFrame, columns: list[str],
                        pattern: str = textfn.SPECIAL_CHARS) -> DataFrame:
    """Delete characters matching ``pattern`` from the named columns, in one projection."""
    wanted = set(columns)
    return df.select(*[textfn.strip_special_chars(F.col(c), pattern).alias(c) if c in wanted else F.col(c)
                       for c in df.columns])


def tokenize(df: DataFrame, col: str, out: str = "tokens", keep_empty: bool = False) -> DataFrame:
    """Add lower-case white-space tokens of ``col``."""
    return df.withColumn(out, textfn.tokenize(F.col(col), keep_empty))


def stop_word_filter(tokens: Column, words) -> Column:
    """Keep tokens not in ``words`` (compared lower-cased); order and repeats kept."""
    lowered = sorted({w.lower() for w in words})
    return F.filter(tokens, lambda t: ~F.lower(t).isin(lowered))


def remove_stopwords(df: DataFrame, col: str, out: str = "filtered", words=None) -> DataFrame:
    """Drop stop words (default: Spark's English list) from a token column."""
    words = DEFAULT_ENGLISH_STOP_WORDS if words is None else words
    return df.withColumn(out, stop_word_filter(F.col(col), words))


def curated_stop_words(stop_words: DataFrame, word_col: str = "word") -> DataFrame:
    """Trimmed, lower-cased, non-blank distinct words of a curated stop-word table, as ``word``."""
    cleaned = F.lower(F.regexp_replace(F.col(word_col), "^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$", ""))
    return stop_words.select(cleaned.alias("word")).where("word <> ''").distinct()


def remove_listed_words(df: DataFrame, col: str, listed: DataFrame, in_plan: int = MAX_STOP_WORDS) -> DataFrame:
    """Drop the words of a table with lower-case ``word`` from a token column; order and repeats are kept.

    A list of up to ``in_plan`` words is compiled into the plan; a longer one is
    joined to the tokens.
    """
    listed = store(listed.select("word"))
    words = listed.limit(in_plan + 1).collect()
    if len(words) <= in_plan:
        return df.withColumn(col, stop_word_filter(F.col(col), [row.word for row in words]))
    rows = store(df.withColumn("_row", F.monotonically_increasing_id()))
    tokens = rows.select("_row", F.posexplode(col).alias("place", "token"))
    kept = (tokens.join(listed, F.lower("token") == F.col("word"), "left_anti")
            .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("place", "token"))).alias("_kept")))
    left = F.coalesce(F.col("_kept.token"), F.array().cast("array<string>"))
    return (rows.join(kept, "_row", "left").withColumn(col, F.when(F.col(col).isNotNull(), left))
            .drop("_row", "_kept"))


def stem_tokens(df: DataFrame, col: str, out: str = "stemmed") -> DataFrame:
    """Add Porter2 stems of a token column, same length and order."""
    return df.withColumn(out, stem_arrays(F.col(col)))


def prepare_text(df: DataFrame, col: str, stem: bool = True, stop_words=None,
                 tokens: str = "tokens", filtered: str = "filtered", stemmed: str = "stemmed") -> DataFrame:
    """Clean, tokenize, remove stop words and stem ``col`` in one pass.

    Adds ``tokens``, ``filtered`` and ``stemmed``; with ``stem=False`` the
    stemmed column equals the filtered one.
    """
    out = df.withColumn(tokens, textfn.clean_tokens(F.col(col)))
    out = remove_stopwords(out, tokens, filtered, stop_words)
    if stem:
        return stem_tokens(out, filtered, stemmed)
    return out.withColumn(stemmed, F.col(filtered))


def token_dictionary(df: DataFrame, col: str, token: str = "token") -> DataFrame:
    """Per distinct token of an array column: occurrences and documents.

    One exploded pass of each row's tokens and one of its distinct tokens are
    unioned and summed in a single aggregate, so there is one shuffle, with
    map-side combining for frequent tokens.
    """
    occ = df.select(F.explode(F.col(col)).alias(token), F.lit(1).alias("o"), F.lit(0).alias("d"))
    docs = df.select(F.explode(F.array_distinct(F.col(col))).alias(token), F.lit(0).alias("o"),
                     F.lit(1).alias("d"))
    return (occ.unionByName(docs).groupBy(token)
            .agg(F.sum("o").cast("long").alias("occurrences"), F.sum("d").cast("long").alias("documents")))


def corpus_stem_dictionary(df: DataFrame, col: str) -> DataFrame:
    """Stem each distinct token once: token, stem, occurrences, documents."""
    counts = token_dictionary(df, col)
    return counts.select("token", stem_words(F.col("token")).alias("stem"), "occurrences", "documents")
