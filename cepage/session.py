"""Spark session defaults and shared-storage helpers."""

from __future__ import annotations

import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

# The folder of every table that ``store`` has written.
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Settings every job relies on: UTC timestamps, adaptive execution for
# runtime broadcast / skew handling, Arrow for the few pandas UDFs, and stream
# state on disk, so that it does not have to fit into the heap.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "cepage",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster the master and memory come from ``spark-submit``; this helper
    is for local runs and tests.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder for checkpoints and intermediate tables, set up for ``DataFrame.checkpoint``.

    It is the folder given to ``setCheckpointDir`` or named by
    ``spark.checkpoint.dir``.  With neither, a local master gets a temporary
    folder; a cluster has no folder that all its machines share, so the job
    stops with an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            configured = tempfile.mkdtemp(prefix="cepage-checkpoint-")
        context.setCheckpointDir(configured)
    # Spark keeps its own files in a folder of a random name below the given one.
    return context.getCheckpointDir().rstrip("/").rpartition("/")[0]


def store(df: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return the written table.

    ``options`` are those of the Parquet writer.

    This cuts lineage: a lost executor costs a reread and not a recomputation.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.options(**(options or {})).parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    _STORED[stored] = path
    return stored


def discard(stored: DataFrame) -> None:
    """Delete a table that ``store`` wrote in this run and that nothing reads any more."""
    path = _STORED.pop(stored)
    jvm = stored.sparkSession.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(stored.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of jobs whose results nothing refers to any more.

    It does so when the driver collects garbage, which a driver with free memory may not do for hours.
    """
    spark.sparkContext._jvm.System.gc()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file is there, in any store that Spark can read."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether the path names one file and not a folder."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target).isFile()


def broadcast_if_small(table: DataFrame, rows: int = 500_000) -> DataFrame:
    """Mark a stored table of short rows for broadcasting if it has at most ``rows`` rows.

    A larger one is joined by shuffling.
    """
    return broadcast(table) if table.limit(rows + 1).count() <= rows else table


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Folder under the shared checkpoint folder for one streaming query."""
    return f"{checkpoint_dir(spark)}/streams/{name}"
