"""Sparse matrix-vector products kept current as matrix cells, or cells and vector entries, arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blockwise.operators.linalg import canonical_vector
from blockwise.session import small_side
from blockwise.streaming.changes import read_changes, write_changes

PRODUCTS = "matrix string, i long, y decimal(38,0)"
# Parts into which the cells of one column are dealt, so that a frequent column is not one task's.
COLUMN_PARTS = 8


def _added(changes: DataFrame) -> DataFrame:
    return changes.groupBy("matrix", "i").agg(F.sum("y").cast("decimal(38,0)").alias("y"))


def _keep_products(pairs: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Add up a stream of pairs (matrix, i, a, x) per matrix row.  Each batch writes its own sums only."""
    wide = "decimal(19,0)"
    products = pairs.select("matrix", "i", (F.col("a").cast(wide) * F.col("x").cast(wide)).alias("y"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(_added(batch), output, batch_id, PRODUCTS, _added)

    writer = products.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def matvec(cells: DataFrame, vector: DataFrame, output: str, checkpoint: str,
           available_now: bool = True) -> StreamingQuery:
    """Products of a stream of cells with a static vector table, for ``read_products``.

    The vector is summed per (matrix, j) once and joined to each batch of cells (broadcast when
    its size allows).
    """
    x = small_side(canonical_vector(vector))
    return _keep_products(cells.where(F.col("a").isNotNull()).join(x, ["matrix", "j"]), output, checkpoint, available_now)


def matvec_two_sided(cells: DataFrame, entries: DataFrame, output: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Products of a stream of cells with a stream of vector entries, for ``read_products``.

    Cells and entries are kept as state, each for the partners that are still to come, however late;
    so every pair is formed once, in the batch in which its second half arrives, and only adds to its
    row.  The state grows with both inputs: keep it in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``) when they are large.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(COLUMN_PARTS - 1))).alias("part")
    cells = cells.where(F.col("a").isNotNull()).select("matrix", "i", "j", "a", F.pmod(F.xxhash64("i"), F.lit(COLUMN_PARTS)).cast("int").alias("part"))
    entries = entries.where(F.col("x").isNotNull()).select("matrix", "j", "x", parts)
    return _keep_products(cells.join(entries, ["matrix", "j", "part"]), output, checkpoint, available_now)


def read_products(spark, output: str) -> DataFrame:
    """(matrix, i, y) from all pairs so far, one row for each matrix row that has any; a y beyond 64 bits
    is an error."""
    return _added(read_changes(spark, output, PRODUCTS)).select("matrix", "i", F.col("y").cast("long").alias("y"))
