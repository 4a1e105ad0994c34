"""Queries over ``cells`` (matrix, i, j, a) and ``vector_entries`` (matrix, j, x).

Several sparse matrices share the tables, each with its own vector.  NULL values are ignored,
missing cells and entries count as 0, and repeated listings add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockwise.operators import linalg
from blockwise.operators.link_rank import link_rank
from blockwise.session import table, work_path

POWER_STEPS = 3


def cells(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "cells")


def vector(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "vector_entries")


MATVEC_SQL = """
SELECT c.matrix, c.i, CAST(sum(c.a * e.x) AS BIGINT) AS y
FROM cells c JOIN vector_entries e ON c.matrix = e.matrix AND c.j = e.j
WHERE c.a IS NOT NULL AND e.x IS NOT NULL
GROUP BY c.matrix, c.i
"""


def matvec(spark: SparkSession, folder: str) -> DataFrame:
    """y = A x for every matrix, one row per row index with at least one pair."""
    return linalg.matvec(cells(spark, folder), vector(spark, folder))


MATVEC_BLOCKED_SQL = MATVEC_SQL


def matvec_blocked(spark: SparkSession, folder: str) -> DataFrame:
    """The same product from partial sums per (row, column block)."""
    return linalg.matvec_blocked(cells(spark, folder), vector(spark, folder))


MATVEC_DENSE_SQL = f"""
WITH sh AS (SELECT matrix, max(i) + 1 AS n FROM cells GROUP BY matrix),
rows AS (SELECT matrix, unnest(range(n)) AS i FROM sh),
p AS ({MATVEC_SQL})
SELECT rows.matrix, rows.i, coalesce(p.y, 0) AS y
FROM rows LEFT JOIN p ON rows.matrix = p.matrix AND rows.i = p.i
"""


def matvec_dense(spark: SparkSession, folder: str) -> DataFrame:
    """y = A x with a row for every row index 0..n_rows-1, 0 where nothing matches."""
    return linalg.matvec_dense(cells(spark, folder), vector(spark, folder))


CANONICAL_CELLS_SQL = """
SELECT matrix, i, j, CAST(sum(a) AS BIGINT) AS a FROM cells WHERE a IS NOT NULL GROUP BY matrix, i, j
"""


def canonical_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed cell, repeated listings added up."""
    return linalg.canonical_cells(cells(spark, folder))


MATRIX_SHAPE_SQL = """
WITH u AS (SELECT matrix, i, j FROM cells UNION ALL SELECT matrix, NULL AS i, j FROM vector_entries)
SELECT matrix, max(i) + 1 AS n_rows, max(j) + 1 AS n_cols FROM u GROUP BY matrix
"""


def matrix_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of each matrix from its cells and vector entries."""
    return linalg.matrix_shape(cells(spark, folder), vector(spark, folder))


def _power_step(prev: str) -> str:
    return f"""
  SELECT c.matrix, c.i AS j, CAST(sum(c.a * {prev}.y) AS BIGINT) AS y
  FROM cells c JOIN {prev} ON c.matrix = {prev}.matrix AND c.j = {prev}.j
  WHERE c.a IS NOT NULL GROUP BY c.matrix, c.i"""


MATVEC_POWER_SQL = f"""
WITH sh AS ({MATRIX_SHAPE_SQL}),
sq AS (SELECT matrix, n_rows AS n FROM sh WHERE n_rows = n_cols),
y0 AS (
  SELECT e.matrix, e.j, CAST(sum(e.x) AS BIGINT) AS y FROM vector_entries e JOIN sq ON e.matrix = sq.matrix
  WHERE e.x IS NOT NULL GROUP BY e.matrix, e.j
),
y1 AS ({_power_step("y0")}),
y2 AS ({_power_step("y1")}),
y3 AS ({_power_step("y2")}),
rows AS (SELECT matrix, unnest(range(n)) AS i FROM sq)
SELECT rows.matrix, rows.i, coalesce(y3.y, 0) AS y
FROM rows LEFT JOIN y3 ON rows.matrix = y3.matrix AND rows.i = y3.j
"""


def matvec_power(spark: SparkSession, folder: str) -> DataFrame:
    """y = A(A(Ax)) for every square matrix, a row for every row index."""
    return linalg.matvec_power(cells(spark, folder), vector(spark, folder), POWER_STEPS)


MATRIX_PROFILE_SQL = """
WITH names AS (SELECT matrix FROM cells UNION SELECT matrix FROM vector_entries),
pc AS (SELECT matrix, i, j, count(*) AS c FROM cells GROUP BY 1, 2, 3),
cs AS (
  SELECT matrix, count(*) AS n_cells, count(*) - count(a) AS n_null, count(*) FILTER (WHERE a = 0) AS n_zero
  FROM cells GROUP BY matrix
),
ds AS (
  SELECT matrix, count(*) AS n_distinct_cells, count(*) FILTER (WHERE c > 1) AS n_repeated_cells,
         count(DISTINCT i) AS n_rows_used
  FROM pc GROUP BY matrix
),
es AS (SELECT matrix, count(*) AS n_entries, count(DISTINCT j) AS n_distinct_entries FROM vector_entries GROUP BY matrix),
um AS (
  SELECT matrix, count(*) AS n_unmatched FROM (
    SELECT DISTINCT matrix, j FROM cells
    EXCEPT SELECT DISTINCT matrix, j FROM vector_entries
  ) GROUP BY matrix
)
SELECT names.matrix,
       coalesce(n_cells, 0) AS n_cells, coalesce(n_null, 0) AS n_null, coalesce(n_zero, 0) AS n_zero,
       coalesce(n_distinct_cells, 0) AS n_distinct_cells, coalesce(n_repeated_cells, 0) AS n_repeated_cells,
       coalesce(n_rows_used, 0) AS n_rows_used, coalesce(n_entries, 0) AS n_entries,
       coalesce(n_distinct_entries, 0) AS n_distinct_entries, coalesce(n_unmatched, 0) AS n_unmatched
FROM names LEFT JOIN cs USING (matrix) LEFT JOIN ds USING (matrix) LEFT JOIN es USING (matrix)
LEFT JOIN um USING (matrix)
"""


def matrix_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per matrix, counts of listings, repeats, zeros, NULLs, used rows and vector coverage."""
    return linalg.matrix_profile(cells(spark, folder), vector(spark, folder))


GRAM_MATRIX_SQL = """
WITH c AS (SELECT matrix, i, j, sum(a) AS a FROM cells WHERE a IS NOT NULL GROUP BY matrix, i, j)
SELECT x.matrix, x.j AS j1, y.j AS j2, CAST(sum(x.a * y.a) AS BIGINT) AS g
FROM c x JOIN c y ON x.matrix = y.matrix AND x.i = y.i AND x.j <= y.j GROUP BY 1, 2, 3
"""


def gram_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The products of every two columns of each matrix that share a row, for least squares and
    column similarity."""
    return linalg.gram(cells(spark, folder))


def link_rank_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Rank the nodes of every link matrix in the cell table ``source`` and write the ranks to
    ``output``; nothing is written if the ranks are not exact enough."""
    ranks = link_rank(spark.read.parquet(source))
    ranks.write.mode("overwrite").parquet(output)
    return spark.read.schema(ranks.schema).parquet(output)


def link_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The importance of every node of each matrix, read as a table of links."""
    return link_rank_job(spark, f"{folder.rstrip('/')}/cells.parquet", work_path(spark, "link-rank"))
