"""Global 1-based positions in a total order, without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Here the rows are range-partitioned on the order keys (Spark samples the keys
to cut balanced ranges, so a hot key prefix is split across tasks), sorted
inside each partition, and numbered with ``monotonically_increasing_id``,
whose upper bits hold the partition and lower bits the place within it.  The
row count of each partition -- one small row per partition -- gives the
offsets.  The numbered rows are checkpointed to the shared checkpoint folder
first, so the offsets and the rows come from one computation of the
(sampled, hence not exactly repeatable) range partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cepage.session import checkpoint_dir

_LOW_BITS = 33


def with_global_position(df: DataFrame, order: list[Column], out: str = "position",
                         num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order``.

    Rows equal in every order key take consecutive positions in an
    unspecified order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    checkpoint_dir(spark)
    numbered = (ranged
                .withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_mid", _LOW_BITS))
                .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOW_BITS) - 1))
                .checkpoint(eager=True))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the running total is tiny and bounded by n.
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_local") + 1).cast("long"))
            .drop("_mid", "_part", "_local", "_offset"))
