"""Keep a table with the current row of each key, from a log in which rows land repeatedly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepage.plans.reviews import REVIEWS
from cepage.session import checkpoint_dir
from cepage.streaming.counts import table_stream


def latest_rows(log: DataFrame, key: str, landed: str) -> DataFrame:
    """The row of each key that landed last, every column as it is; copies give one row."""
    last = log.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*log.columns), landed).alias("last"))
    return last.select("last.*")


def refresh_table(log: DataFrame, key: str, landed: str, path: str) -> DataFrame:
    """Take what has landed since the last run into the table under ``path`` and return the table.

    Each batch writes a whole new version from the one before it, so a batch that
    is repeated after a stop gives the same version again.  Readers of an older
    version are not disturbed; old versions stay until someone deletes them.
    """
    spark = log.sparkSession

    def merge(batch: DataFrame, number: int) -> None:
        fresh = latest_rows(batch, key, landed)
        if number:
            current = batch.sparkSession.read.schema(log.schema).parquet(f"{path}/table/version={number - 1}")
            fresh = latest_rows(current.unionByName(fresh), key, landed)
        fresh.write.mode("overwrite").parquet(f"{path}/table/version={number}")

    (log.writeStream.foreachBatch(merge).option("checkpointLocation", f"{path}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    versions = spark.read.parquet(f"{path}/table")
    newest = versions.agg(F.max("version")).first()[0]
    return spark.read.schema(log.schema).parquet(f"{path}/table/version={newest or 0}")


def refresh_review_table(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """The current record of each review; pass the same ``path`` each time to read only new files."""
    path = path or f"{checkpoint_dir(spark)}/current/{uuid.uuid4().hex}"
    return refresh_table(table_stream(spark, source_dir, REVIEWS), "review_id", "loaded_at", path)


REFRESH_REVIEW_TABLE_SQL = "SELECT DISTINCT ON (review_id) * FROM wine_reviews ORDER BY review_id, loaded_at DESC"
