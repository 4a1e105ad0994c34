"""Result tables kept as the changes that each batch, or each run of a job, made.

A batch writes only what it adds, into a folder of its own that counts once it is complete; readers
merge the changes.  Every ``MERGE_EVERY`` batches their changes are merged into one folder, every
``MERGE_EVERY`` such folders into a larger one, and so on: few folders are left to read, and a row is
rewritten only once for each size.  Nothing is replaced or moved, so a stop at any moment leaves a
readable table, and a batch that runs again after a stop counts once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blockwise.sources.sinks import path_exists

MERGE_EVERY = 16


def _complete(spark: SparkSession, output: str) -> dict[tuple[int, int], str]:
    """The complete folders by the first and last batch whose changes they hold."""
    if not path_exists(spark, output):
        return {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(output)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    found = {}
    for name in sorted(f.getPath().getName() for f in listed):
        kind, *numbers = name.split("-")[:-1] or [""]
        if kind in ("batch", "merged") and path_exists(spark, f"{output}/{name}/_SUCCESS"):
            # Two complete runs of one batch hold the same rows.
            found.setdefault((int(numbers[0]), int(numbers[-1])), f"{output}/{name}")
    return found


def _read(spark: SparkSession, found: dict[tuple[int, int], str], schema: str | StructType) -> DataFrame:
    """The folders of ``found`` that no larger one holds already."""
    paths, covered = [], -1
    for first, last in sorted(found, key=lambda span: (span[0], -span[1])):
        if last > covered:
            paths.append(found[first, last])
            covered = last
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_changes(spark: SparkSession, output: str, schema: str | StructType) -> DataFrame:
    """All changes so far, those of merged batches as merged; no rows before the first batch."""
    return _read(spark, _complete(spark, output), schema)


def write_changes(changes: DataFrame, output: str, batch_id: int, schema: str | StructType,
                  merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add a batch's changes.  ``merge`` turns the changes of successive batches into fewer rows of the same
    schema and meaning."""
    spark = changes.sparkSession
    if (batch_id, batch_id) not in _complete(spark, output):
        changes.write.parquet(f"{output}/batch-{batch_id}-{uuid.uuid4().hex}")
    size = 1
    while (batch_id + 1) % (size * MERGE_EVERY) == 0:
        size *= MERGE_EVERY
    first = batch_id + 1 - size
    found = _complete(spark, output)
    if size > 1 and (first, batch_id) not in found:
        within = {span: path for span, path in found.items() if span[0] >= first}
        merge(_read(spark, within, schema)).write.parquet(f"{output}/merged-{first}-{batch_id}-{uuid.uuid4().hex}")


def upsert_rows(rows: DataFrame, output: str, keys: Sequence[str]) -> DataFrame:
    """Publish ``rows``, one for each of ``keys``, in place of earlier rows with the same keys, and return the
    whole table ``output``.  Rows with other keys stay.  One run at a time may publish to a table."""
    spark = rows.sparkSession
    run = max((last for _, last in _complete(spark, output)), default=-1) + 1
    stamped = rows.withColumn("__run", F.lit(run).cast("long"))

    def newest(changes: DataFrame) -> DataFrame:
        return changes.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(
            F.max_by(F.struct(*stamped.columns), "__run").alias("__row")).select("__row.*")

    write_changes(stamped, output, run, stamped.schema, newest)
    return newest(read_changes(spark, output, stamped.schema)).drop("__run")
