"""Exact aggregates over a bag of integers: means, distinct counts, frequencies and profiles.

Each comes in a grouped form (``by`` columns, possibly none).  Spark plans them as a partial
aggregate in every task, one shuffle of the partial results and a final aggregate, so a hot
group never gathers its rows in one task.  The two-level variants spell out a grouping of about
sqrt(N) rows per group and must give the same answer as the direct ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwise.functions.numeric import exact_mean, exact_sum


def mean(df: DataFrame, col: str = "v", by: Sequence[str] = ()) -> DataFrame:
    """Count of non-null values and their exact mean: (by..., n, mean)."""
    agg = df.groupBy(*by).agg(F.count(col).alias("n"), exact_sum(col).alias("__s"))
    return agg.select(*by, "n", exact_mean("__s", "n").alias("mean"))


def mean_two_level(df: DataFrame, group: Column, col: str = "v", by: Sequence[str] = ()) -> DataFrame:
    """The same as ``mean`` from partial sums and counts per group: the sum of group sums over the
    sum of group counts, never a mean of means."""
    parts = df.groupBy(*by, group.alias("__g")).agg(
        exact_sum(col).alias("__gs"), F.count(col).alias("__gn")
    )
    total = parts.groupBy(*by).agg(
        F.sum("__gs").cast("decimal(38,0)").alias("__s"),
        F.coalesce(F.sum("__gn"), F.lit(0)).cast("long").alias("n"),
    )
    return total.select(*by, "n", exact_mean("__s", "n").alias("mean"))


def count_distinct(df: DataFrame, col: str = "v", by: Sequence[str] = ()) -> DataFrame:
    """Exact number of distinct non-null values: (by..., n_distinct)."""
    return df.groupBy(*by).agg(F.count_distinct(col).cast("long").alias("n_distinct"))


def count_distinct_two_level(df: DataFrame, group: Column, col: str = "v",
                             by: Sequence[str] = ()) -> DataFrame:
    """Exact distinct count after deduplicating within groups.

    Each group keeps its distinct values with their numbers of rows; each value is owned by the
    group that has most of its rows (the smallest group on ties); the owners' counts are added.  A
    value in several groups is counted once.
    """
    local = df.where(F.col(col).isNotNull()).groupBy(*by, group.alias("__g"), col).agg(F.count(F.lit(1)).alias("__n"))
    best = F.max(F.struct(F.col("__n"), (-F.col("__g")).alias("__minus")))
    owners = local.groupBy(*by, col).agg((-best["__minus"]).alias("__g"))
    per_group = owners.groupBy(*by, "__g").agg(F.count(F.lit(1)).alias("__c"))
    counted = per_group.groupBy(*by).agg(F.sum("__c").cast("long").alias("n_distinct"))
    if not by:
        return counted.select(F.coalesce("n_distinct", F.lit(0).cast("long")).alias("n_distinct"))
    present = df.select(*by).distinct()
    return present.join(counted, list(by), "left").select(
        *by, F.coalesce("n_distinct", F.lit(0).cast("long")).alias("n_distinct")
    )


def value_frequencies(df: DataFrame, col: str = "v", by: Sequence[str] = ()) -> DataFrame:
    """How many rows carry each non-null value: (by..., col, n)."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(*by, col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def mode(df: DataFrame, col: str = "v", by: Sequence[str] = ()) -> DataFrame:
    """The most frequent non-null value (smallest on ties) and its count: (by..., col, n)."""
    freq = value_frequencies(df, col, by)
    best = freq.groupBy(*by).agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col(col).alias("val"))).alias("b"))
    return best.select(*by, F.col("b.val").alias(col), (-F.col("b.neg")).alias("n"))


def profile(df: DataFrame, col: str = "v", id_col: str = "reading_id", by: Sequence[str] = ()) -> DataFrame:
    """Row and null counts, distinct ids and values, extremes, exact sum and mean per group."""
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(id_col).cast("long").alias("n_ids"),
        F.count_if(F.col(col).isNull()).cast("long").alias("n_null"),
        F.count_distinct(col).cast("long").alias("n_distinct"),
        F.min(col).alias("min_v"),
        F.max(col).alias("max_v"),
        exact_sum(col).alias("sum_v"),
        F.count(col).alias("__n"),
    )
    return agg.select(
        *by, "n_rows", "n_ids", "n_null", "n_distinct", "min_v", "max_v",
        F.col("sum_v").cast("decimal(38,0)").alias("sum_v"), exact_mean("sum_v", "__n").alias("mean"),
    )


def approx_count_distinct(df: DataFrame, col: str = "v", by: Sequence[str] = (), log_k: int = 14) -> DataFrame:
    """Estimate of the distinct non-null values from a sketch of at most 2^``log_k`` slots per group.

    Groups with few distinct values are counted almost exactly, large ones to about one percent.
    """
    sketches = df.groupBy(*by).agg(F.hll_sketch_agg(F.col(col), F.lit(log_k)).alias("__sketch"))
    return sketches.select(*by, F.hll_sketch_estimate("__sketch").cast("double").alias("n_distinct_est"))


def value_range(df: DataFrame, col: str = "v", by: Sequence[str] = ()) -> DataFrame:
    """Smallest and largest non-null value and their difference (the largest pairwise distance)."""
    agg = df.groupBy(*by).agg(F.min(col).alias("min_v"), F.max(col).alias("max_v"))
    return agg.select(*by, "min_v", "max_v", (F.col("max_v") - F.col("min_v")).alias("diameter"))
