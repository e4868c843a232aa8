"""Class-level operators: frequencies, the frequent-class filter, class lists.

Class sizes are computed first, with a map-side partial aggregate, and stored.
A small class table is then broadcast, so rows are counted or filtered while they
are read and never shuffled by class: one class may hold a large share of all
rows.  A table of very many classes is joined by shuffling.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cepage.functions.positions import with_global_position
from cepage.operators.rows import is_missing
from cepage.session import broadcast_if_small, store

# A class needs more than this many rows, whatever the size of the table.  The
# classic setup on a full review table uses 3000.
CLASS_THRESHOLD = 180


def class_counts(df: DataFrame, label: str, out: str = "frequency") -> DataFrame:
    """One row per non-null label value with its row count."""
    return df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias(out))


def class_frequency(df: DataFrame, label: str, out: str = "frequency") -> DataFrame:
    """Add to every row the number of rows sharing its exact label; null gets 0."""
    counts = broadcast_if_small(store(class_counts(df, label, out)))
    return (df.join(counts, on=label, how="left")
            .select(*df.columns, F.coalesce(F.col(out), F.lit(0)).cast("long").alias(out)))


def frequent_class_table(df: DataFrame, label: str, threshold: float = CLASS_THRESHOLD,
                         out: str = "frequency") -> DataFrame:
    """Labels with strictly more than ``threshold`` rows."""
    return class_counts(df, label, out).where(F.col(out) > F.lit(threshold))


def keep_frequent_classes(df: DataFrame, label: str, threshold: float = CLASS_THRESHOLD, out: str = "frequency") -> DataFrame:
    """Keep rows whose label has more than ``threshold`` rows; adds ``out``.

    Counting happens before any cleaning, so every row, nulls elsewhere
    included, counts towards its class.
    """
    kept = broadcast_if_small(store(frequent_class_table(df, label, threshold, out)))
    return df.join(kept, on=label, how="inner").select(*df.columns, out)


def distinct_classes(df: DataFrame, label: str, threshold: float = CLASS_THRESHOLD) -> DataFrame:
    """The labels that pass the class threshold."""
    return frequent_class_table(df, label, threshold).select(label)


def count_classes(df: DataFrame, label: str, threshold: float = CLASS_THRESHOLD, out: str = "n_classes") -> DataFrame:
    """One row: how many labels pass the class threshold."""
    return frequent_class_table(df, label, threshold).agg(F.count(F.lit(1)).alias(out))


def sort_by_frequency(df: DataFrame, label: str, tie_keys: list[str],
                      freq: str = "frequency", out: str = "position") -> DataFrame:
    """Number rows by class size descending, then label, then ``tie_keys``."""
    order = [F.col(freq).desc(), F.col(label).asc_nulls_last()] + [F.col(k).asc() for k in tie_keys]
    return with_global_position(class_frequency(df, label, freq), order, out)


def preview_classes(df: DataFrame, label: str, threshold: float = CLASS_THRESHOLD, n: int = 20) -> DataFrame:
    """The first ``n`` kept labels by frequency, with a 1-based position.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n and a merge of at
    most ``n`` rows per partition.
    """
    kept = frequent_class_table(df, label, threshold)
    top = kept.orderBy(F.col("frequency").desc(), F.col(label).asc()).limit(n)
    w = Window.orderBy(F.col("frequency").desc(), F.col(label).asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), label, "frequency")


def index_by_frequency(df: DataFrame, col: str, out: str, freq: str = "frequency") -> DataFrame:
    """One row per distinct non-null value: its count and index by descending count.

    Ties are ordered by the value in code point order.  This is the label
    order of ``StringIndexer(stringOrderType="frequencyDesc")``.
    """
    counts = class_counts(df, col, freq)
    order = [F.col(freq).desc(), F.col(col).asc()]
    return (with_global_position(counts, order, "_pos")
            .select(col, freq, (F.col("_pos") - 1).cast("double").alias(out)))


def threshold_report(df: DataFrame, label: str, unused: Sequence[str] = ()) -> DataFrame:
    """For every class size: the classes of that size or more, their rows, and those without a missing value.

    Columns in ``unused`` may have missing values.  Running totals go over the
    distinct sizes, of which a table of n rows has fewer than the root of 2 n.
    """
    complete = reduce(and_, (~is_missing(df, name) for name in df.columns if name not in unused))
    total = df.count()  # one scalar
    sizes = (df.where(F.col(label).isNotNull()).groupBy(label)
             .agg(F.count(F.lit(1)).alias("class_size"), F.count_if(complete).alias("complete"))
             .groupBy("class_size").agg(F.count(F.lit(1)).alias("classes"), F.sum("complete").alias("complete")))
    larger = Window.orderBy(F.desc("class_size"))
    reviews = F.sum(F.col("class_size") * F.col("classes")).over(larger)
    return sizes.select("class_size", F.sum("classes").over(larger).alias("varieties"), reviews.alias("reviews"),
                        (reviews / total).alias("review_share"), F.sum("complete").over(larger).alias("complete_reviews"))
