"""Queries over ``readings`` (reading_id, dataset, v, observed_at, loaded_at).

A dataset is a bag of signed integer readings; rows that share a reading_id are identical
re-delivered copies.  Unless a query says otherwise every row counts, copies included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.operators import aggregates, buckets, distances, distributions, quantiles, ranking, sketches
from blockwise.operators.ranking import group_count, hash_groups
from blockwise.plans.sql import exact_mean as duck_mean
from blockwise.session import freeze, table, work_path
from blockwise.sources import sinks
from blockwise.streaming.changes import upsert_rows

READINGS_COLUMNS = ["reading_id", "dataset", "v", "observed_at", "loaded_at"]
TOP_K = 10
EQUI_DEPTH_K = 10


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "readings")


def _sqrt_groups_of(df: DataFrame):
    """A group column of about sqrt(N) rows per group, from a hash of reading_id."""
    return hash_groups(F.col("reading_id"), group_count(df.count()))


# ---------------------------------------------------------------- means and counts

MEAN_BY_DATASET_SQL = f"""
SELECT dataset, count(v) AS n, {duck_mean("sum(v)", "count(v)")} AS mean
FROM readings GROUP BY dataset
"""


def mean_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, the count of non-null readings and their exact mean."""
    return aggregates.mean(readings(spark, folder), by=["dataset"])


MEAN_SQL = f"""
SELECT count(v) AS n, {duck_mean("sum(v)", "count(v)")} AS mean FROM readings
"""


def mean(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table count of non-null readings and their exact mean."""
    return aggregates.mean(readings(spark, folder))


MEAN_TWO_LEVEL_SQL = MEAN_SQL


def mean_two_level(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table mean from partial sums over groups of about sqrt(N) rows."""
    df = readings(spark, folder)
    return aggregates.mean_two_level(df, _sqrt_groups_of(df))


DISTINCT_BY_DATASET_SQL = """
SELECT dataset, count(DISTINCT v) AS n_distinct FROM readings GROUP BY dataset
"""


def distinct_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, the exact number of distinct non-null values."""
    return aggregates.count_distinct(readings(spark, folder), by=["dataset"])


COUNT_DISTINCT_SQL = "SELECT count(DISTINCT v) AS n_distinct FROM readings"


def count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table exact number of distinct non-null values."""
    return aggregates.count_distinct(readings(spark, folder))


COUNT_DISTINCT_TWO_LEVEL_SQL = COUNT_DISTINCT_SQL


def count_distinct_two_level(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table distinct count after deduplicating within groups of about sqrt(N) rows."""
    df = readings(spark, folder)
    return aggregates.count_distinct_two_level(df, _sqrt_groups_of(df))


DATASET_SUMMARY_SQL = f"""
SELECT dataset, count(*) AS n_rows, count(DISTINCT reading_id) AS n_ids,
       count(*) - count(v) AS n_null, count(DISTINCT v) AS n_distinct,
       min(v) AS min_v, max(v) AS max_v, CAST(sum(v) AS DECIMAL(38,0)) AS sum_v,
       {duck_mean("sum(v)", "count(v)")} AS mean
FROM readings GROUP BY dataset
"""


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per dataset."""
    return aggregates.profile(readings(spark, folder), by=["dataset"])


VALUE_FREQUENCIES_SQL = """
SELECT dataset, v, count(*) AS n FROM readings WHERE v IS NOT NULL GROUP BY dataset, v
"""


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows carry each distinct value within each dataset."""
    return aggregates.value_frequencies(readings(spark, folder), by=["dataset"])


MODE_BY_DATASET_SQL = """
SELECT dataset, v, n FROM (
  SELECT dataset, v, n, row_number() OVER (PARTITION BY dataset ORDER BY n DESC, v) AS rk
  FROM (SELECT dataset, v, count(*) AS n FROM readings WHERE v IS NOT NULL GROUP BY dataset, v)
) WHERE rk = 1
"""


def mode_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent non-null value of each dataset (smallest on ties) and its count."""
    return aggregates.mode(readings(spark, folder), by=["dataset"])


def approx_distinct_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, a HyperLogLog estimate of the distinct values (about 1% standard error)."""
    return aggregates.approx_count_distinct(readings(spark, folder), by=["dataset"])


LATE_AFTER_SECONDS = 3600

LATE_READINGS_BY_DATASET_SQL = f"""
SELECT dataset, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(observed_at) > {LATE_AFTER_SECONDS * 1_000_000}) AS n_late,
       CAST(max(epoch_us(loaded_at) - epoch_us(observed_at)) AS BIGINT) AS max_lag_us
FROM readings GROUP BY dataset
"""


def late_readings_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, how many rows arrived more than an hour after they were observed, and the
    largest arrival lag in microseconds: the delay a watermark on observed_at must allow."""
    df = readings(spark, folder)
    lag = F.unix_micros("loaded_at") - F.unix_micros("observed_at")
    return df.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lag > F.lit(LATE_AFTER_SECONDS * 1_000_000)).cast("long").alias("n_late"),
        F.max(lag).alias("max_lag_us"),
    )


# ---------------------------------------------------------------- positions and order statistics

POSITIONS_BY_DATASET_SQL = """
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY v NULLS LAST, reading_id) - 1 AS pos,
       reading_id, v
FROM readings
"""


def positions_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's 0-based position within its dataset by (v nulls last, reading_id)."""
    df = readings(spark, folder).select("dataset", "reading_id", "v")
    ranked = ranking.rank_rows(df, ["v", "reading_id"], ["dataset"])
    return ranked.select("dataset", "pos", "reading_id", "v")


SAMPLE_SORT_SQL = """
SELECT reading_id, v, row_number() OVER (ORDER BY v NULLS LAST, reading_id) - 1 AS pos FROM readings
"""


def sample_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Global ascending sort with 0-based positions, without a single-partition step."""
    df = readings(spark, folder).select("reading_id", "v")
    return ranking.sample_sort(df, ["v", "reading_id"])


DENSE_INDEX_SQL = "SELECT reading_id, row_number() OVER (ORDER BY reading_id) - 1 AS idx FROM readings"


def dense_index(spark: SparkSession, folder: str) -> DataFrame:
    """Number all readings 0..N-1 in reading_id order."""
    df = readings(spark, folder).select("reading_id")
    return ranking.dense_index(df, ["reading_id"])


BALANCED_GROUPS_SQL = """
SELECT reading_id, v, (row_number() OVER (ORDER BY v NULLS LAST, reading_id) - 1) % k AS g
FROM readings, (SELECT greatest(CAST(floor(sqrt(count(*))) AS BIGINT), 1) AS k FROM readings)
"""


def balanced_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Deal readings round-robin in (v, reading_id) order into floor(sqrt(N)) groups."""
    df = readings(spark, folder).select("reading_id", "v")
    return ranking.balanced_groups(df, ["v", "reading_id"])


MEDIAN_BY_DATASET_SQL = """
SELECT dataset, n, v AS median FROM (
  SELECT dataset, v, row_number() OVER (PARTITION BY dataset ORDER BY v, reading_id) - 1 AS pos,
         count(*) OVER (PARTITION BY dataset) AS n
  FROM readings WHERE v IS NOT NULL
) WHERE pos = (n - 1) // 2
"""


def median_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower median of each dataset's non-null readings."""
    return quantiles.lower_median(readings(spark, folder), by=["dataset"])


QUANTILES_BY_DATASET_SQL = """
WITH r AS (
  SELECT dataset, v, row_number() OVER (PARTITION BY dataset ORDER BY v, reading_id) - 1 AS pos,
         count(*) OVER (PARTITION BY dataset) AS n
  FROM readings WHERE v IS NOT NULL
), t AS (
  SELECT DISTINCT dataset, n, g.t FROM r, generate_series(1, 9) AS g(t)
)
SELECT t.dataset, CAST(t.t AS DOUBLE) / 10 AS q, r.v AS value
FROM t JOIN r ON r.dataset = t.dataset AND r.pos = greatest((t.t * t.n + 9) // 10 - 1, 0)
"""


def quantiles_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank deciles of each dataset's non-null readings."""
    return quantiles.nearest_rank_quantiles(readings(spark, folder), by=["dataset"])


def approx_quantiles_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Deciles per dataset from a quantile summary with rank error at most 0.1%."""
    return quantiles.approx_quantiles(readings(spark, folder), by=["dataset"])


TOP_VALUES_BY_DATASET_SQL = f"""
SELECT dataset, rank, reading_id, v FROM (
  SELECT dataset, reading_id, v, row_number() OVER (PARTITION BY dataset ORDER BY v DESC, reading_id) AS rank
  FROM (SELECT DISTINCT dataset, reading_id, v FROM readings WHERE v IS NOT NULL)
) WHERE rank <= {TOP_K}
"""


def top_values_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest readings of each dataset (copies once), ranked from 1."""
    df = readings(spark, folder).where(F.col("v").isNotNull()).select("dataset", "reading_id", "v")
    top = ranking.top_k(df, ["dataset"], [F.col("v").desc(), F.col("reading_id").asc()], TOP_K,
                        distinct_on=["reading_id"])
    return top.select("dataset", "rank", "reading_id", "v")


EQUI_DEPTH_BUCKETS_SQL = f"""
SELECT dataset, pos * {EQUI_DEPTH_K} // n AS bucket, count(*) AS n_rows, min(v) AS lo, max(v) AS hi FROM (
  SELECT dataset, v, row_number() OVER (PARTITION BY dataset ORDER BY v, reading_id) - 1 AS pos,
         count(*) OVER (PARTITION BY dataset) AS n
  FROM readings WHERE v IS NOT NULL
) GROUP BY 1, 2
"""


def equi_depth_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Ten buckets of equal row count per dataset, with sizes and value ranges."""
    df = readings(spark, folder).where(F.col("v").isNotNull()).select("dataset", "reading_id", "v")
    return buckets.equi_depth_buckets(df, EQUI_DEPTH_K, ["v", "reading_id"], ["dataset"])


MIN_GAP_BY_DATASET_SQL = """
SELECT dataset, min(gap) AS min_gap FROM (
  SELECT dataset, v - lag(v) OVER (PARTITION BY dataset ORDER BY v) AS gap
  FROM (SELECT DISTINCT dataset, v FROM readings WHERE v IS NOT NULL)
) GROUP BY dataset
"""


def min_gap_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, the smallest difference between two different values."""
    return distances.min_gap(readings(spark, folder), by=["dataset"])


# ---------------------------------------------------------------- distances

MAX_PAIRWISE_DISTANCE_SQL = "SELECT max(v) - min(v) AS max_distance FROM readings"


def max_pairwise_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Largest absolute difference between any two readings."""
    return distances.max_pairwise_distance(readings(spark, folder))


MAX_PAIRWISE_DISTANCE_BLOCKED_SQL = MAX_PAIRWISE_DISTANCE_SQL


def max_pairwise_distance_blocked(spark: SparkSession, folder: str) -> DataFrame:
    """The same from diameters of and maxima between about sqrt(N) groups."""
    df = readings(spark, folder)
    return distances.max_pairwise_distance_blocked(df, _sqrt_groups_of(df))


GROUP_DIAMETERS_SQL = "SELECT dataset, max(v) - min(v) AS diameter FROM readings GROUP BY dataset"


def group_diameters(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, the largest absolute difference between two of its readings."""
    return distances.group_diameters(readings(spark, folder), "dataset")


# ---------------------------------------------------------------- sampling and buckets

_HASH_BASE = """
base AS (SELECT reading_id, v FROM readings WHERE v IS NOT NULL),
cnt AS (SELECT count(*) AS n, CAST(floor(sqrt(count(*))) AS BIGINT) AS k FROM base),
spl AS (
  SELECT reading_id, v FROM base, cnt
  WHERE CAST(CAST(('0x' || substr(md5(CAST(reading_id AS VARCHAR)), 1, 8)) AS BIGINT) AS HUGEINT) * n
        <= CAST(k AS HUGEINT) * 4294967296
)"""

SAMPLE_SPLITTERS_SQL = f"WITH {_HASH_BASE} SELECT reading_id, v FROM spl"


def sample_splitters(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable hash sample of readings at rate floor(sqrt(N)) / N."""
    return buckets.sample_splitters(readings(spark, folder))


SAMPLED_BUCKET_OFFSETS_SQL = f"""
WITH {_HASH_BASE},
bk AS (SELECT (SELECT count(*) FROM spl WHERE spl.v <= b.v) AS bucket FROM base b)
SELECT bucket, count(*) AS n_rows, CAST(sum(count(*)) OVER (ORDER BY bucket) - count(*) AS BIGINT) AS start_pos
FROM bk GROUP BY bucket
"""


def sampled_bucket_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket sizes and start positions of all readings under hash-sampled splitters, about sqrt(N)
    of them."""
    df = readings(spark, folder).where(F.col("v").isNotNull()).select("reading_id", "v")
    return buckets.bucket_offsets_by_sort(df, buckets.sample_splitters(df))


DEFAULT_SCHEME = "fine"


def _scheme_cuts(spark: SparkSession, folder: str, scheme: str) -> list[int]:
    cuts = table(spark, folder, "cut_points").where(F.col("scheme") == scheme)
    return buckets.collect_sorted(cuts, "cut")


ASSIGN_BUCKETS_SQL = f"""
SELECT reading_id, v,
       CASE WHEN v IS NOT NULL THEN
         (SELECT count(*) FROM cut_points c WHERE c.scheme = '{DEFAULT_SCHEME}' AND c.cut <= r.v) END AS bucket
FROM readings r
"""


def assign_buckets(spark: SparkSession, folder: str, scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """Each reading's bucket under a cut scheme: how many cuts are <= its value."""
    cuts = _scheme_cuts(spark, folder, scheme)
    df = readings(spark, folder).select("reading_id", "v")
    return buckets.assign_buckets(df, cuts)


BUCKET_OFFSETS_SQL = f"""
WITH bk AS (
  SELECT (SELECT count(*) FROM cut_points c WHERE c.scheme = '{DEFAULT_SCHEME}' AND c.cut <= r.v) AS bucket
  FROM readings r WHERE v IS NOT NULL
)
SELECT bucket, count(*) AS n_rows, CAST(sum(count(*)) OVER (ORDER BY bucket) - count(*) AS BIGINT) AS start_pos
FROM bk GROUP BY bucket
"""


def bucket_offsets(spark: SparkSession, folder: str, scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """Size and start position of each non-empty bucket under a cut scheme."""
    cuts = _scheme_cuts(spark, folder, scheme)
    df = readings(spark, folder).where(F.col("v").isNotNull()).select("v")
    return buckets.bucket_offsets(buckets.assign_buckets(df, cuts))


CUT_HISTOGRAM_BY_DATASET_SQL = """
WITH s AS (SELECT DISTINCT scheme FROM cut_points),
rb AS (
  SELECT s.scheme, r.dataset,
         (SELECT count(*) FROM cut_points c WHERE c.scheme = s.scheme AND c.cut <= r.v) AS bucket
  FROM readings r, s WHERE r.v IS NOT NULL
)
SELECT scheme, dataset, bucket, count(*) AS n_rows FROM rb GROUP BY 1, 2, 3
"""


def cut_histogram_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per (scheme, dataset, bucket) for every cut scheme.

    The cut schemes form a small fixed table; each scheme's sorted cuts go into the plan and
    every reading is bucketed under all schemes in one scan, then counted with a partial
    aggregate per task.
    """
    cuts = table(spark, folder, "cut_points")
    schemes = sorted(r[0] for r in cuts.select("scheme").distinct().collect())
    df = readings(spark, folder).where(F.col("v").isNotNull()).select("dataset", "v")
    labelled = []
    for idx, scheme in enumerate(schemes):
        df = buckets.assign_buckets(df, _scheme_cuts(spark, folder, scheme), bucket_col=f"__b{idx}")
        labelled.append(F.struct(F.lit(scheme).alias("scheme"), F.col(f"__b{idx}").alias("bucket")))
    if not labelled:
        return spark.createDataFrame([], "scheme string, dataset string, bucket bigint, n_rows bigint")
    exploded = df.select("dataset", F.explode(F.array(*labelled)).alias("sb"))
    return exploded.groupBy(F.col("sb.scheme").alias("scheme"), "dataset", F.col("sb.bucket").alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------- written outputs

DEDUP_READINGS_SQL = "SELECT DISTINCT reading_id, dataset, v, observed_at, loaded_at FROM readings"


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per reading_id; copies are identical, so any one of them is kept."""
    return df.dropDuplicates(["reading_id"])


def write_deduplicated(spark: SparkSession, source: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated readings to ``path`` and return the written table."""
    deduplicate(source).select(*READINGS_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove re-delivered copies; the deduplicated table is written and read back."""
    return write_deduplicated(spark, readings(spark, folder), work_path(spark, "dedup_readings"))


WRITE_ORDERED_SQL = "SELECT reading_id, dataset, v, observed_at, loaded_at FROM readings"

WRITE_ORDER_KEY = ["dataset", "v", "reading_id"]


def write_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Write all readings in (dataset, v nulls last, reading_id) order across files; returns
    the written folder read back."""
    path = work_path(spark, "write_ordered")
    write_ordered_to(readings(spark, folder).select(*READINGS_COLUMNS), path)
    return spark.read.parquet(path)


def write_ordered_to(df: DataFrame, path: str) -> None:
    """Write ``df`` in (dataset, v nulls last, reading_id) order across the files of ``path``."""
    sinks.write_ordered(df, WRITE_ORDER_KEY, path)


# ---------------------------------------------------------------- distributions and outliers

MONTHLY_DRIFT_BY_DATASET_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) dataset, v, CAST(date_trunc('month', observed_at) AS DATE) AS m FROM readings WHERE v IS NOT NULL),
p AS (SELECT dataset, m, count(*) AS n, lag(m) OVER (PARTITION BY dataset ORDER BY m) AS m0, lag(count(*)) OVER (PARTITION BY dataset ORDER BY m) AS n0
      FROM r GROUP BY dataset, m),
u AS (SELECT dataset, m, v, 1 AS a, 0 AS b FROM r
      UNION ALL SELECT r.dataset, p.m, v, 0, 1 FROM r JOIN p ON r.dataset = p.dataset AND r.m = p.m0),
t AS (SELECT dataset, m, sum(a) OVER w AS a, sum(b) OVER w AS b FROM u WINDOW w AS (PARTITION BY dataset, m ORDER BY v))
SELECT dataset, m AS month_start, n, CAST(max(abs(a * n0 - b * n)) AS DOUBLE) / (CAST(n AS DOUBLE) * n0) AS drift
FROM t JOIN p USING (dataset, m) GROUP BY dataset, m, n, n0
"""


def monthly_drift_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """How far each dataset's distribution of values has moved from month to month."""
    seconds = F.unix_seconds("observed_at")
    day = F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(86400))) / 86400).cast("int"))  # in UTC
    unique = readings(spark, folder).dropDuplicates(["reading_id"])
    return distributions.drift(unique.select("dataset", F.trunc(day, "month").alias("month_start"), "v"), ["dataset"], "month_start")


OUTLIER_DEVIATIONS = 5

CLEAN_READINGS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (reading_id) reading_id, dataset, v FROM readings WHERE v IS NOT NULL),
p AS (SELECT dataset, v, row_number() OVER (PARTITION BY dataset ORDER BY v) - 1 AS k, count(*) OVER (PARTITION BY dataset) AS n FROM r),
d AS (SELECT r.*, p.v AS median, abs(CAST(r.v AS HUGEINT) - p.v) AS dev FROM r JOIN p ON r.dataset = p.dataset AND k = (n - 1) // 2),
q AS (SELECT dataset, dev, row_number() OVER (PARTITION BY dataset ORDER BY dev) - 1 AS k, count(*) OVER (PARTITION BY dataset) AS n FROM d)
SELECT reading_id, d.dataset, v, median, CAST(q.dev AS DECIMAL(38,0)) AS mad
FROM d JOIN q ON d.dataset = q.dataset AND k = (n - 1) // 2 WHERE d.dev > {OUTLIER_DEVIATIONS} * q.dev
"""


def clean_readings_job(spark: SparkSession, source: str, clean: str, outliers: str) -> DataFrame:
    """Write each reading of ``source`` once: to ``outliers`` (reading_id, dataset, v, median, mad)
    if it is further from its dataset's median than five times the median distance, else to
    ``clean`` with its columns unchanged.  Returns the outliers."""
    unique = freeze(spark.read.parquet(source).dropDuplicates(["reading_id"]))
    judged = freeze(distributions.with_deviation(unique, ["dataset"]))
    far = F.coalesce(F.col("deviation") > OUTLIER_DEVIATIONS * F.col("mad"), F.lit(False))
    judged.where(~far).select(*unique.columns).write.mode("overwrite").parquet(clean)
    found = judged.where(far).select("reading_id", "dataset", "v", "median", "mad")
    found.write.mode("overwrite").parquet(outliers)
    return spark.read.schema(found.schema).parquet(outliers)


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish readings without copies and outliers; returns the outliers."""
    base = work_path(spark, "clean-readings")
    return clean_readings_job(spark, f"{folder.rstrip('/')}/readings.parquet", f"{base}/clean", f"{base}/outliers")


def twin_datasets_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Publish, for each dataset of the readings in ``source``, the one whose values are distributed most
    alike: feeds that may measure the same thing, or arrive under two names."""
    unique = spark.read.parquet(source).select("reading_id", "dataset", "v").dropDuplicates(["reading_id"])
    return upsert_rows(distributions.nearest_distributions(unique, "dataset"), output, ["dataset"])


def twin_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Every dataset's twin and the gap between the two."""
    return twin_datasets_job(spark, f"{folder.rstrip('/')}/readings.parquet", work_path(spark, "twin-datasets"))


def distinct_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates of the distinct values per dataset and day, month and overall, and in total, from
    sketches that are stored by day."""
    store = work_path(spark, "distinct-sketches")
    sketches.add_days(readings(spark, folder), store)
    return sketches.distinct_rollup(spark, store)
