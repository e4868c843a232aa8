"""Stable hash buckets for reproducible splits and folds.

A row's side is a function of its key only, so it does not change with
partitioning, row order or re-runs, and copies of a key land together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SPLIT_SALT = "12345"
DEFAULT_FOLD_SALT = "fold"


def md5_bucket(key: Column, salt: str, modulus: int) -> Column:
    """First 8 hex digits of MD5('<salt>:' || key) as an unsigned int, mod ``modulus``."""
    digest = F.md5(F.concat(F.lit(salt + ":"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(modulus)).cast("int")


def split_bucket(key: Column, salt: str = DEFAULT_SPLIT_SALT) -> Column:
    """Bucket 0..99 of a key for a percentage split."""
    return md5_bucket(key, salt, 100)


def split_side(key: Column, train_percent: int = 70, salt: str = DEFAULT_SPLIT_SALT) -> Column:
    """'train' when the key's bucket is below ``train_percent``, else 'test'."""
    return F.when(split_bucket(key, salt) < F.lit(train_percent), F.lit("train")).otherwise(F.lit("test"))


def fold_of(key: Column, folds: int = 3, salt: str = DEFAULT_FOLD_SALT) -> Column:
    """Cross-validation fold 0..folds-1 of a key."""
    return md5_bucket(key, salt, folds)


def split_bucket_sql(key_sql: str, salt: str = DEFAULT_SPLIT_SALT, modulus: int = 100) -> str:
    """The same bucket as a DuckDB expression, for SQL statements of a query."""
    return (f"(('0x' || substr(md5('{salt}:' || CAST({key_sql} AS VARCHAR)), 1, 8))"
            f"::BIGINT % {modulus})")
