"""Queries that set readings beside what was known, or under way, at their time.

Copies of a reading (equal reading_id) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.functions.numeric import exact_mean
from blockwise.operators import timelines
from blockwise.plans.sql import exact_mean as duck_mean
from blockwise.session import freeze, table, work_path
from blockwise.sources.sinks import write_ordered

LOAD_DATASET = "grid-load"

LOAD_AT_READING_SQL = f"""
WITH r AS (SELECT DISTINCT ON (reading_id) reading_id, dataset, observed_at, v FROM readings),
l AS (SELECT DISTINCT ON (observed_at) reading_id AS load_id, observed_at AS load_observed_at, v AS load_v
      FROM r WHERE dataset = '{LOAD_DATASET}' AND v IS NOT NULL ORDER BY observed_at, reading_id DESC)
SELECT reading_id, dataset, observed_at, v, load_id, load_observed_at, load_v FROM r ASOF LEFT JOIN l ON r.observed_at >= l.load_observed_at
"""


def unique_readings(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "readings").dropDuplicates(["reading_id"])


def load_at_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with the latest grid load observed up to its time."""
    readings = freeze(unique_readings(spark, folder).select("reading_id", "dataset", "observed_at", "v"))
    loads = readings.where((F.col("dataset") == LOAD_DATASET) & F.col("v").isNotNull()).select(
        "observed_at", F.col("reading_id").alias("load_id"), F.col("observed_at").alias("load_observed_at"), F.col("v").alias("load_v"))
    return timelines.latest_before(readings, loads, "observed_at", ["load_id", "load_observed_at", "load_v"], tie=["load_id"])


DAY_BEFORE_READING_SQL = f"""
WITH r AS (SELECT DISTINCT ON (reading_id) reading_id, dataset, observed_at, v FROM readings),
f AS (SELECT reading_id, dataset, v, count(v) OVER w AS n_before, max(v) OVER w AS max_before, sum(v) OVER w AS s FROM r
      WINDOW w AS (PARTITION BY dataset ORDER BY observed_at RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT reading_id, dataset, v, n_before, max_before, {duck_mean("s", "n_before")} AS mean_before FROM f
"""


def day_before_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with the largest value and exact mean of its dataset in the 24 hours before it."""
    readings = freeze(unique_readings(spark, folder).select("reading_id", "dataset", "observed_at", "v"))
    framed = timelines.with_time_before(readings, ["dataset"], "observed_at", timelines.DAY_MICROS)
    return framed.select("reading_id", "dataset", "v", "n_before", "max_before", exact_mean("sum_before", "n_before").alias("mean_before"))


IN_TRANSIT_AT_LANDING_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) dataset, observed_at, loaded_at FROM readings),
l AS (SELECT DISTINCT path, landed_at, split_part(path, '/', 3) AS dataset FROM value_lines)
SELECT path, landed_at, l.dataset, count(r.dataset) AS n_in_transit, min(observed_at) AS oldest_observed_at
FROM l LEFT JOIN r ON r.dataset = l.dataset AND observed_at <= landed_at AND landed_at < loaded_at GROUP BY ALL
"""


def in_transit_at_landing(spark: SparkSession, folder: str) -> DataFrame:
    """For every landed file, how many readings of its dataset had been observed and not yet loaded."""
    landings = table(spark, folder, "value_lines").select("path", "landed_at").distinct()
    landings = freeze(landings.withColumn("dataset", F.get(F.split("path", "/"), F.lit(2))))
    under_way = unique_readings(spark, folder).where("observed_at < loaded_at").select("dataset", "observed_at", "loaded_at")
    found = timelines.interval_totals(under_way, landings, ["dataset"], "observed_at", "loaded_at", "landed_at")
    return landings.join(found, ["dataset", "landed_at"], "left").select(
        "path", "landed_at", "dataset", F.coalesce("n", F.lit(0)).cast("long").alias("n_in_transit"), F.col("earliest").alias("oldest_observed_at"))


DAILY_SERIES_SQL = f"""
WITH p AS (SELECT DISTINCT ON (dataset, observed_at) dataset, observed_at AS t, v FROM readings WHERE v IS NOT NULL
           ORDER BY dataset, observed_at, reading_id DESC),
h AS (SELECT *, min(t) OVER (PARTITION BY dataset) AS t0,
             coalesce(lead(t) OVER (PARTITION BY dataset ORDER BY t), date_trunc('day', t) + INTERVAL 1 DAY) AS u FROM p),
d AS (SELECT *, unnest(generate_series(date_trunc('day', t), date_trunc('day', u - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day FROM h),
s AS (SELECT dataset, day, count(*) FILTER (date_trunc('day', t) = day) AS n,
             sum(CAST(v AS HUGEINT) * (epoch_us(least(u, day + INTERVAL 1 DAY)) - epoch_us(greatest(t, day)))) AS total,
             epoch_us(day + INTERVAL 1 DAY) - epoch_us(greatest(day, any_value(t0))) AS length
      FROM d GROUP BY dataset, day)
SELECT dataset, CAST(day AS DATE) AS day, n, {duck_mean("total", "length")} AS mean FROM s
"""


def daily_series_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Publish the readings of ``source`` as one time-weighted mean for each dataset and day, in that order.

    Of readings at the same time the one with the greatest id counts."""
    readings = spark.read.parquet(source).where(F.col("v").isNotNull())
    points = readings.groupBy("dataset", "observed_at").agg(F.max_by("v", "reading_id").alias("v"))
    series = freeze(timelines.daily_means(freeze(points), ["dataset"], "observed_at"))
    write_ordered(series, ["dataset", "day"], output)
    return spark.read.schema(series.schema).parquet(output)


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every dataset's daily series."""
    return daily_series_job(spark, f"{folder.rstrip('/')}/readings.parquet", work_path(spark, "daily-series"))
