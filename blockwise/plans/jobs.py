"""Batch jobs over landed files: validate every line, keep each file's latest delivery, publish.

Each job is an entry point taking the landed line table (``source``, a Parquet folder of
(path, line_no, line, landed_at)) and output locations.  Running a job again on the same
input gives the same tables, and a job stopped part-way is resumed by running it again.  Invalid lines go to a quarantine table with their
path, line number, text and reason.

The ``(spark, folder)`` queries at the end run a job with outputs in a fresh folder below the
session's checkpoint root and return the published table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.operators import aggregates, distances, linalg
from blockwise.operators.ranking import group_count, hash_groups, rank_rows, sort_keys
from blockwise.plans.landing_sql import CURRENT_VALUE_LINES, PARSED_TRIPLE_LINES, PARSED_VALUE_LINES
from blockwise.plans.sql import exact_mean as duck_mean
from blockwise.session import freeze, range_partitions, work_path
from blockwise.sources import sinks, triples, values
from blockwise.streaming.changes import upsert_rows


class DisagreementError(AssertionError):
    """Raised when two ways of computing one result disagree."""


def check_agree(a: DataFrame, b: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> None:
    """Raise ``DisagreementError`` unless ``a`` and ``b`` hold the same rows (NULL-safe)."""
    ra = a.select(*keys, *[F.col(c).alias(f"__a_{c}") for c in cols])
    rb = b.select(*keys, *[F.col(c).alias(f"__b_{c}") for c in cols])
    joined = ra.join(rb, list(keys), "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"__a_{c}").eqNullSafe(F.col(f"__b_{c}"))
    bad = joined.where(~same).limit(5).collect()
    if bad:
        raise DisagreementError(f"results disagree on {len(bad)}+ rows, e.g. {bad[0]}")


def _current(spark: SparkSession, source: str, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """Current lines of every file, parsed: (dataset, path, line_no, v, landed_at), v NULL when
    invalid.  The invalid ones are written to ``quarantine``."""
    lines = spark.read.parquet(source)
    current = values.parse_lines(values.current_lines(lines)).withColumn("dataset", values.dataset_of(F.col("path")))
    # Parsed once: the quarantine and every result below read the same materialised lines.
    current = freeze(current)
    current.where(F.col("reason").isNotNull()).select("path", "line_no", "landed_at", "line", "reason") \
        .write.mode("overwrite").parquet(quarantine)
    return current.select("dataset", "path", "line_no", "v", "landed_at"), lines


def _groups(df: DataFrame):
    return hash_groups(F.concat_ws("\u0000", F.col("path"), F.col("line_no").cast("string")), group_count(df.count()))


def read_back(df: DataFrame, output: str, cols: Sequence[str]) -> DataFrame:
    """The table that ``df`` was written to, with the types of ``df``: folder names that look like
    numbers stay text, and a table without a row can be read."""
    return df.sparkSession.read.schema(df.schema).parquet(output).select(*cols)


def _publish(df: DataFrame, output: str, cols: Sequence[str]) -> DataFrame:
    return upsert_rows(df.select(*cols), output, ["dataset"])


def ingest_value_files_job(spark: SparkSession, source: str, output: str, quarantine: str) -> DataFrame:
    """Typed table of current valid values, partitioned by dataset.

    Only each path's latest copy counts (a later copy replaces all rows of an earlier one, even
    lines it lacks); identical repeated lines give one row.
    """
    current, _ = _current(spark, source, quarantine)
    valid = current.where(F.col("v").isNotNull())
    # Contiguous key ranges per task: each task writes a few datasets' folders, not all of them,
    # and a hot dataset is still spread over many tasks.
    valid.repartitionByRange(range_partitions(valid), "dataset", "path", "line_no") \
        .write.mode("overwrite").partitionBy("dataset").parquet(output)
    return read_back(valid, output, ["dataset", "path", "line_no", "v", "landed_at"])


def values_mean_job(spark: SparkSession, source: str, output: str, quarantine: str) -> DataFrame:
    """Per dataset, count and exact mean of the valid current values; the direct and the
    two-level results must agree before they are upserted by dataset."""
    current, _ = _current(spark, source, quarantine)
    direct = aggregates.mean(current, by=["dataset"])
    two_level = aggregates.mean_two_level(current, _groups(current), by=["dataset"])
    check_agree(direct, two_level, ["dataset"], ["n", "mean"])
    return _publish(direct, output, ["dataset", "n", "mean"])


def values_distinct_job(spark: SparkSession, source: str, output: str, quarantine: str) -> DataFrame:
    """Per dataset, the exact number of distinct valid current values (5, 05, +5 and a
    fullwidth 5 are one value); direct and two-level counts must agree."""
    current, _ = _current(spark, source, quarantine)
    direct = aggregates.count_distinct(current, by=["dataset"])
    two_level = aggregates.count_distinct_two_level(current, _groups(current), by=["dataset"])
    check_agree(direct, two_level, ["dataset"], ["n_distinct"])
    return _publish(direct, output, ["dataset", "n_distinct"])


def values_max_distance_job(spark: SparkSession, source: str, output: str, quarantine: str) -> DataFrame:
    """Per dataset, the largest distance between two valid current values; the all-pairs answer
    (max - min) and the blocked answer must agree."""
    current, _ = _current(spark, source, quarantine)
    direct = distances.max_pairwise_distance(current, by=["dataset"])
    blocked = distances.max_pairwise_distance_blocked(current, _groups(current), by=["dataset"])
    check_agree(direct, blocked, ["dataset"], ["max_distance"])
    return _publish(direct, output, ["dataset", "max_distance"])


def restated_results_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Publish how the results of datasets with files that were delivered again have changed."""
    found = values.restated_results(spark.read.parquet(source))
    found.write.mode("overwrite").parquet(output)
    return spark.read.schema(found.schema).parquet(output)


SORT_OUTPUT_COLUMNS = ["dataset", "pos", "v", "path", "line_no"]


def values_sort_job(spark: SparkSession, source: str, output: str, quarantine: str) -> DataFrame:
    """Every dataset's valid current values with 0-based positions by (v, path, line_no),
    written per dataset in position order."""
    current, _ = _current(spark, source, quarantine)
    valid = current.where(F.col("v").isNotNull()).select("dataset", "v", "path", "line_no")
    ranked = rank_rows(valid, ["v", "path", "line_no"], ["dataset"])
    keys = sort_keys(["dataset", "pos"])
    ranked.repartitionByRange(range_partitions(valid), *keys).sortWithinPartitions(*keys) \
        .write.mode("overwrite").partitionBy("dataset").parquet(output)
    return read_back(ranked, output, SORT_OUTPUT_COLUMNS)


def _parsed_triples(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of the landed matrix lines, parsed once and materialised."""
    parsed = freeze(triples.parse_triples(spark.read.parquet(source)))
    return triples.read_matrix_vector_parsed(parsed)


def ingest_triple_files_job(spark: SparkSession, source: str, output: str, quarantine: str) -> DataFrame:
    """Typed cell and vector tables (``output``/cells, ``output``/vector) of every valid line."""
    rows, bad = _parsed_triples(spark, source)
    bad.write.mode("overwrite").parquet(quarantine)
    rows.where(F.col("kind") == "cell").write.mode("overwrite").partitionBy("matrix").parquet(f"{output}/cells")
    rows.where(F.col("kind") == "vector").write.mode("overwrite").partitionBy("matrix").parquet(f"{output}/vector")
    cols = ["matrix", "path", "line_no", "kind", "i", "j", "val"]
    return read_back(rows, f"{output}/cells", cols).unionByName(read_back(rows, f"{output}/vector", cols))


def matvec_job(spark: SparkSession, source: str, output: str, quarantine: str) -> DataFrame:
    """Each landed matrix times its vector, written ordered by (matrix, i) to ``output``/product,
    with each matrix's shape in ``output``/shape."""
    rows, bad = _parsed_triples(spark, source)
    bad.write.mode("overwrite").parquet(quarantine)
    cells, vector = triples.split_cells_vector(rows)
    linalg.matrix_shape(cells, vector).write.mode("overwrite").parquet(f"{output}/shape")
    # Written once unsorted, so that the sort is sized by the product and not by an estimate of it.
    product, unsorted = linalg.matvec(cells, vector), work_path(spark, "unsorted-product")
    product.write.parquet(unsorted)
    sinks.write_ordered(spark.read.schema(product.schema).parquet(unsorted), ["matrix", "i"], f"{output}/product")
    return spark.read.schema(product.schema).parquet(f"{output}/product")


# ---------------------------------------------------------------- queries over a folder of tables

INGEST_VALUE_FILES_SQL = f"""
WITH {CURRENT_VALUE_LINES}
SELECT dataset, path, line_no, v, landed_at FROM cur WHERE reason IS NULL
"""


def _run(job, spark: SparkSession, folder: str, name: str, source_table: str) -> DataFrame:
    base = work_path(spark, name)
    source = f"{folder.rstrip('/')}/{source_table}.parquet"
    return job(spark, source, f"{base}/out", f"{base}/quarantine")


def ingest_value_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land the integer files into the typed table of current valid values."""
    return _run(ingest_value_files_job, spark, folder, "ingest_value_files", "value_lines")


VALUES_MEAN_JOB_SQL = f"""
WITH {CURRENT_VALUE_LINES}
SELECT dataset, count(v) AS n, {duck_mean("sum(v)", "count(v)")} AS mean FROM cur GROUP BY dataset
"""


def values_mean_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, count and exact mean of the valid current values."""
    return _run(values_mean_job, spark, folder, "values_mean_job", "value_lines")


VALUES_DISTINCT_JOB_SQL = f"""
WITH {CURRENT_VALUE_LINES}
SELECT dataset, count(DISTINCT v) AS n_distinct FROM cur GROUP BY dataset
"""


def values_distinct_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, the exact number of distinct valid current values."""
    return _run(values_distinct_job, spark, folder, "values_distinct_job", "value_lines")


VALUES_MAX_DISTANCE_JOB_SQL = f"""
WITH {CURRENT_VALUE_LINES}
SELECT dataset, max(v) - min(v) AS max_distance FROM cur GROUP BY dataset
"""


def values_max_distance_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, the largest distance between two valid current values."""
    return _run(values_max_distance_job, spark, folder, "values_max_distance_job", "value_lines")


VALUES_SORT_JOB_SQL = f"""
WITH {CURRENT_VALUE_LINES}
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY v, path, line_no) - 1 AS pos, v, path, line_no
FROM cur WHERE reason IS NULL
"""


def values_sort_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every dataset's valid current values in ascending order with positions."""
    return _run(values_sort_job, spark, folder, "values_sort_job", "value_lines")


INGEST_TRIPLE_FILES_SQL = f"""
WITH {PARSED_TRIPLE_LINES} SELECT matrix, path, line_no, kind, i, j, val FROM tl WHERE reason IS NULL
"""


def ingest_triple_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land the matrix files into typed cell and vector tables."""
    return _run(ingest_triple_files_job, spark, folder, "ingest_triple_files", "triple_lines")


MATVEC_JOB_SQL = f"""
WITH {PARSED_TRIPLE_LINES},
c AS (SELECT matrix, i, j, val AS a FROM tl WHERE reason IS NULL AND kind = 'cell'),
e AS (SELECT matrix, j, val AS x FROM tl WHERE reason IS NULL AND kind = 'vector')
SELECT c.matrix, c.i, CAST(sum(c.a * e.x) AS BIGINT) AS y
FROM c JOIN e ON c.matrix = e.matrix AND c.j = e.j GROUP BY c.matrix, c.i
"""


def matvec_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed matrix times its landed vector."""
    return _run(matvec_job, spark, folder, "matvec_job", "triple_lines")


def _restated_side(side: str, pick: str) -> str:
    return f"""
{side}_at AS (SELECT path, {pick}(landed_at) AS landed_at FROM value_lines GROUP BY path),
{side} AS (
  SELECT dataset, count(v) AS n, {duck_mean("sum(v)", "count(v)")} AS mean, count(DISTINCT v) AS d, max(v) - min(v) AS m
  FROM (SELECT DISTINCT split_part(path, '/', 3) AS dataset, path, line_no, v FROM vl JOIN {side}_at USING (path, landed_at))
  GROUP BY dataset
)"""


RESTATED_RESULTS_SQL = f"""
WITH {PARSED_VALUE_LINES}, {_restated_side("b", "min")}, {_restated_side("a", "max")},
again AS (SELECT DISTINCT split_part(path, '/', 3) AS dataset FROM value_lines GROUP BY path HAVING count(DISTINCT landed_at) > 1)
SELECT dataset, b.n AS n_before, a.n AS n_after, b.mean AS mean_before, a.mean AS mean_after,
       b.d AS n_distinct_before, a.d AS n_distinct_after, b.m AS max_distance_before, a.m AS max_distance_after
FROM again JOIN b USING (dataset) JOIN a USING (dataset)
"""


def restated_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's results before and after some of its files were delivered again."""
    return restated_results_job(spark, f"{folder.rstrip('/')}/value_lines.parquet", work_path(spark, "restated-results"))
