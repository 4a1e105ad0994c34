"""Continuous landing of integer files into the typed table of current valid values.

A copy of a file (a path and landing time) may arrive in pieces, after or together with a newer copy,
and may hold no valid line.  Each micro-batch adds its valid lines to the table, and one row without
a value for every copy it holds a line of; readers keep the lines of each path's newest copy.  Nothing
that is stored is replaced, so a stop at any moment neither loses nor doubles a row.  Invalid lines of
each batch go to ``quarantine/batch=<id>``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blockwise.session import freeze, small_side
from blockwise.sources import values
from blockwise.streaming.changes import read_changes, write_changes

TABLE_COLUMNS = ["dataset", "path", "line_no", "v", "landed_at"]
TABLE_SCHEMA = "dataset string, path string, line_no long, v long, landed_at timestamp"


def _current(rows: DataFrame) -> DataFrame:
    """The rows of each path's newest copy, repeated ones once."""
    # One row per path, written first so that a join on the path of a very large file can be split.
    newest = small_side(rows.where("v IS NULL").groupBy("path").agg(F.max("landed_at").alias("landed_at")))
    return rows.join(newest, ["path", "landed_at"]).select(*TABLE_COLUMNS).dropDuplicates(["path", "line_no", "v"])


def add_batch(batch: DataFrame, batch_id: int, table: str, quarantine: str) -> None:
    """Add one batch of landed lines to the typed ``table``."""
    parsed = freeze(values.parse_lines(batch).withColumn("dataset", values.dataset_of(F.col("path"))))
    parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "landed_at", "line", "reason") \
        .write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}"))
    copies = parsed.select("dataset", "path", F.lit(None).cast("long").alias("line_no"), F.lit(None).cast("long").alias("v"), "landed_at").distinct()
    valid = parsed.where(F.col("reason").isNull()).select(*TABLE_COLUMNS)
    write_changes(valid.unionByName(copies), table, batch_id, TABLE_SCHEMA, _current)


def ingest_values(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start the continuous ingest of a stream of landed lines (path, line_no, line, landed_at), for
    ``read_table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, batch_id, table, quarantine)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The typed table of current valid values."""
    return _current(read_changes(spark, table, TABLE_SCHEMA)).where("v IS NOT NULL")
