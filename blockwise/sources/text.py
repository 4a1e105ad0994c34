"""Readers for raw text folders: one signed integer per line, or ``i j value`` matrix triples.

Files are read with ``spark.read.text``; each line becomes a row with its file path, and the
same validation as for landed line tables applies.  Line order within a file is not kept (a bag
of values, or a set of triples, does not depend on it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.sources import triples, values


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(path, line_no, line) for every line of the text files under ``path``; a plain text scan
    carries no line numbers, so line_no is NULL."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_value_text(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """The typed values (v) of text files holding one integer per line.

    With ``strict=True`` (the default) a line that is not one integer raises
    ``StrictModeError``; otherwise invalid lines are skipped.
    """
    parsed = values.parse_lines(text_lines(spark, path))
    if strict:
        bad = parsed.where(F.col("reason").isNotNull()).limit(1).collect()
        if bad:
            raise values.StrictModeError(f"{bad[0]['path']}: {bad[0]['reason']}: {bad[0]['line']!r}")
    return parsed.where(F.col("reason").isNull()).select("v")


def read_matrix_vector_text(spark: SparkSession, path: str, matrix: str = "m",
                            strict: bool = True) -> tuple[DataFrame, DataFrame]:
    """(cells (matrix, i, j, a), vector (matrix, j, x)) from text files of triples; lines with
    i = -1 are the vector.  Every row is labelled ``matrix``.  With ``strict=True`` an invalid
    line raises ``StrictModeError``."""
    lines = text_lines(spark, path)
    rows, bad = triples.read_matrix_vector(lines)
    if strict:
        first = bad.limit(1).collect()
        if first:
            raise values.StrictModeError(f"{first[0]['path']}: {first[0]['reason']}: {first[0]['line']!r}")
    cells, vector = triples.split_cells_vector(rows.withColumn("matrix", F.lit(matrix)))
    return cells, vector
