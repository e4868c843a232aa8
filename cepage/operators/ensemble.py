"""The highest-confidence ensemble.

Each member scores the same rows; a row's answer comes from the member with
the highest top-class probability, the earlier member on ties.  This is one
``groupBy(row)`` with ``max`` over a struct ordered by (confidence, -member
rank, -score id), so there is no join between the members' outputs and the
aggregate combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confidence(probability: Column) -> Column:
    return F.array_max(probability)


def max_confidence(scores: DataFrame, row_key: str, member: str, members: list[str],
                   probability: str = "probability", tie_key: str | None = None,
                   carry: list[str] = ()) -> DataFrame:
    """Per ``row_key``: the winning member's row, with its confidence.

    ``members`` lists the member names in priority order; rows of other
    members are ignored.  ``carry`` columns of the winning row are returned.
    """
    rank = F.lit(len(members))
    for i, name in reversed(list(enumerate(members))):
        rank = F.when(F.col(member) == F.lit(name), F.lit(i)).otherwise(rank)
    tie = [(-F.col(tie_key)).alias("_tie")] if tie_key else []
    ranked = scores.where(F.col(member).isin(members)).select(
        row_key,
        F.struct(confidence(F.col(probability)).alias("confidence"), (-rank).alias("_rank"), *tie,
                 F.col(member).alias(member), *[F.col(c) for c in carry]).alias("_best"))
    best = ranked.groupBy(row_key).agg(F.max("_best").alias("_best"))
    return best.select(row_key, F.col(f"_best.{member}").alias(member), F.col("_best.confidence").alias("confidence"),
                       *[F.col(f"_best.{c}").alias(c) for c in carry])
