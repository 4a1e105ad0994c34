"""Named queries over a folder of Parquet tables.

Each query is a function ``(spark, folder) -> DataFrame``.  Where a plain SQL statement can
state the result, it sits beside the query as an upper-case ``*_SQL`` constant written for
DuckDB over the same tables; the tests compare the two.
"""
