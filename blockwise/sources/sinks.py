"""Writers of key-ordered folders.

``write_ordered`` range-partitions on the key and sorts each partition, so the files of the
output folder, read in name order (Spark names them by partition number), give the rows in key
order.  No step gathers the rows on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from blockwise.operators.ranking import sort_keys
from blockwise.session import MAX_RANGE_PARTITIONS, range_partitions


def write_ordered(df: DataFrame, key: Sequence[str | Column], path: str, fmt: str = "parquet",
                  num_partitions: int | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` to ``path`` so that concatenating its files in name order follows ``key``.

    Names in ``key`` sort ascending with nulls last.
    """
    keys = sort_keys(key)
    n = min(num_partitions or range_partitions(df), MAX_RANGE_PARTITIONS)
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ordered.write.mode(mode).format(fmt).save(path)


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
