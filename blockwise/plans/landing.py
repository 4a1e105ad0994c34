"""Queries over landed text lines: ``value_lines`` (integer files) and ``triple_lines``
(matrix files), both (path, line_no, line, landed_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.operators.differences import row_differences
from blockwise.plans.landing_sql import PARSED_TRIPLE_LINES, PARSED_VALUE_LINES
from blockwise.session import freeze, small_side, table, work_path
from blockwise.sources import triples, values


def value_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "value_lines")


def triple_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "triple_lines")


READ_VALUES_SQL = f"WITH {PARSED_VALUE_LINES} SELECT path, line_no, landed_at, v FROM vl WHERE reason IS NULL"


def read_values(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed values of every valid landed line, copies included.  The other lines are written to
    ``quarantine`` with path, line_no, text and reason (by default a new folder below the session's
    checkpoint folder)."""
    valid, bad = values.read_values(value_lines(spark, folder))
    bad.write.mode("overwrite").parquet(quarantine or work_path(spark, "quarantined-value-lines"))
    return valid


QUARANTINE_VALUE_LINES_SQL = f"""
WITH {PARSED_VALUE_LINES} SELECT path, line_no, landed_at, line, reason FROM vl WHERE reason IS NOT NULL
"""


def quarantine_value_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line that is not one valid integer, with the reason."""
    _, bad = values.read_values(value_lines(spark, folder))
    return bad


VALUE_FILE_REPORT_SQL = f"""
WITH {PARSED_VALUE_LINES},
d AS (SELECT DISTINCT ON (path, landed_at, line_no) * FROM vl),
c AS (
  SELECT path, landed_at, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
         count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid
  FROM d GROUP BY path, landed_at
)
SELECT path, landed_at, split_part(path, '/', 3) AS dataset, n_lines, n_valid, n_invalid,
       landed_at = max(landed_at) OVER (PARTITION BY path) AS is_current
FROM c
"""


def value_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed copy of each integer file: line counts by validity and whether it is current."""
    return values.file_report(value_lines(spark, folder))


REDELIVERED_VALUE_FILES_SQL = """
WITH flagged AS (SELECT DISTINCT path FROM value_lines GROUP BY path, line_no HAVING count(*) >= 2),
u AS (SELECT DISTINCT path, landed_at, line_no, line FROM value_lines WHERE path IN (SELECT path FROM flagged)),
c AS (SELECT path, count(DISTINCT landed_at) AS n_copies, min(landed_at) AS first_landed_at,
             max(landed_at) AS last_landed_at FROM u GROUP BY path),
f AS (SELECT u.path, u.line_no, u.line FROM u JOIN c ON u.path = c.path AND u.landed_at = c.first_landed_at),
l AS (SELECT u.path, u.line_no, u.line FROM u JOIN c ON u.path = c.path AND u.landed_at = c.last_landed_at),
ch AS (
  SELECT coalesce(f.path, l.path) AS path, count(*) AS n FROM f FULL OUTER JOIN l ON f.path = l.path AND f.line_no = l.line_no
  WHERE f.line IS DISTINCT FROM l.line GROUP BY 1
)
SELECT c.path, c.n_copies, c.first_landed_at, c.last_landed_at,
       CASE WHEN c.n_copies > 1 THEN coalesce(ch.n, 0) ELSE 0 END AS n_changed
FROM c LEFT JOIN ch ON c.path = ch.path
"""


def redelivered_value_files(spark: SparkSession, folder: str) -> DataFrame:
    """Integer files landed more than once and how many lines differ between first and latest copy."""
    return values.redelivered_files(value_lines(spark, folder))


REDELIVERED_LINE_DIFF_SQL = """
WITH c AS (SELECT path, min(landed_at) AS first, max(landed_at) AS last FROM value_lines GROUP BY path),
l AS (SELECT DISTINCT ON (path, landed_at, line_no) path, line, landed_at = first AS b, landed_at = last AS a FROM value_lines JOIN c USING (path))
SELECT path, line, count(*) FILTER (b) AS n_before, count(*) FILTER (a) AS n_after FROM l GROUP BY path, line HAVING n_before <> n_after
"""


def redelivered_line_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that the first and the latest copies of integer files do not hold equally often."""
    lines = value_lines(spark, folder).select("path", "landed_at", "line_no", "line")
    copies = lines.groupBy("path").agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last")).where("first < last")
    landed = lines.join(small_side(copies), "path").where("landed_at IN (first, last)")
    landed = freeze(landed.dropDuplicates(["path", "landed_at", "line_no"]))
    return row_differences(landed.where("landed_at = first"), landed.where("landed_at = last"), ["path"], ["line"])


READ_MATRIX_VECTOR_SQL = f"WITH {PARSED_TRIPLE_LINES} SELECT matrix, kind, i, j, val FROM tl WHERE reason IS NULL"


def read_matrix_vector(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed cells and vector entries of every valid landed matrix line.  The other lines are
    written to ``quarantine`` with path, line_no, text and reason (by default a new folder below the
    session's checkpoint folder)."""
    rows, bad = triples.read_matrix_vector(triple_lines(spark, folder))
    bad.write.mode("overwrite").parquet(quarantine or work_path(spark, "quarantined-triple-lines"))
    return rows.select("matrix", "kind", "i", "j", "val")


QUARANTINE_TRIPLE_LINES_SQL = f"""
WITH {PARSED_TRIPLE_LINES} SELECT path, line_no, line, reason FROM tl WHERE reason IS NOT NULL
"""


def quarantine_triple_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed matrix line that is not a valid triple, with the reason."""
    _, bad = triples.read_matrix_vector(triple_lines(spark, folder))
    return bad


