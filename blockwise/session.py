"""Session-level helpers: where durable intermediate data goes, and small-table checks.

Durable intermediate data (checkpoints, written tables, streaming state) goes to the folder the
cluster names in ``spark.checkpoint.dir``.  A local session without that setting gets a fresh
temporary folder; a cluster session without it is an error, because a machine-local folder would
not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a derived table that may be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000
# Target bytes per partition when a range shuffle sizes itself from the input.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# Spark pads file numbers to five digits; with more files their names would not sort in order.
MAX_RANGE_PARTITIONS = 99_999
# Spark reports an unknown size as (close to) Long.MaxValue.
UNKNOWN_SIZE = 1 << 62


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder on shared storage "
                "so that checkpoints and written tables survive executor loss"
            )
        configured = tempfile.mkdtemp(prefix="blockwise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run of ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/blockwise-work/{name}-{uuid.uuid4().hex}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint and cut its lineage.

    The result keeps its partitions exactly, so partition ids and in-partition row numbers
    computed on it are the same every time it is read.  The input is persisted while the
    checkpoint is written, so it is computed once rather than once for the action and again for
    the files; the cache is released afterwards.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def small_side(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Materialise a derived table and hint a broadcast only if its size is proven small
    (at most ``limit`` rows, by default ``BROADCAST_ROW_LIMIT``).

    Larger tables are returned as they are and joined by a shuffle.
    """
    frozen = freeze(df)
    if frozen.count() <= (BROADCAST_ROW_LIMIT if limit is None else limit):
        return F.broadcast(frozen)
    return frozen


def estimated_bytes(df: DataFrame) -> int:
    """The size in bytes of the tables that ``df`` is made from, as the optimizer knows it.

    Its estimate of ``df`` itself is of no use after a join, which it takes for the product of both sides.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(str(leaves.apply(k).stats().sizeInBytes())) for k in range(leaves.size()))


def range_partitions(df: DataFrame) -> int:
    """Partitions for a range shuffle of ``df``: the session's shuffle partitions, or more when
    the input is large, so that each holds about ``TARGET_PARTITION_BYTES``."""
    base = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = estimated_bytes(df)
    if size >= UNKNOWN_SIZE:
        return base
    return int(min(max(base, -(-size // TARGET_PARTITION_BYTES)), MAX_RANGE_PARTITIONS))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
