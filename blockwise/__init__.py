"""Exact numeric analytics on large tables, written as plain Spark DataFrame functions.

The package is organised by role:

* ``functions``  column expressions: exact means, integer parsing, sorted-array lookups, hashing.
* ``operators``  DataFrame -> DataFrame operators: aggregates, distributed ranking, buckets,
  quantiles, distances and sparse linear algebra.
* ``sources``    readers for landed text lines (integers and matrix triples) and ordered writers.
* ``plans``      named queries over a folder of tables, each a function of ``(spark, folder)``.
* ``streaming``  Structured Streaming versions of the aggregates and the ingest job.
"""

__version__ = "0.1.0"
