"""Numbers of distinct values at several levels of time, from small sketches that are kept.

A sketch (HyperLogLog) stands for the set of values of one group and day.  Sketches of wider groups
are made by merging those, so values are read once, and a value found on several days counts once.
Merging a sketch twice changes nothing: adding the same readings again is harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# 2 ** 14 registers: a standard error of 0.8%, so that 5% is six of them.
REGISTERS_LOG2 = 14


def add_days(readings: DataFrame, store: str, by: str = "dataset", on: str = "observed_at", col: str = "v") -> None:
    """Add the sketches of ``readings`` to the Parquet table ``store``, one for each ``by`` and UTC day
    of ``on``.  Nothing that is stored already is read."""
    seconds = F.unix_seconds(on)
    day = F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(86_400))) / 86_400).cast("int"))
    sketches = readings.where(F.col(col).isNotNull()).groupBy(F.col(by).alias("name"), day.alias("day")).agg(F.hll_sketch_agg(col, REGISTERS_LOG2).alias("sketch"))
    sketches.write.mode("append").parquet(store)


def distinct_rollup(spark: SparkSession, store: str, by: str = "dataset") -> DataFrame:
    """(level, by, period_start, n_distinct_est) from the stored sketches: for each ``day`` and ``month`` of a
    group, each group as a whole (level ``by``), and everything (``total``)."""
    def merged(df: DataFrame, *groups: Column) -> DataFrame:
        return df.groupBy(*groups).agg(F.hll_union_agg("sketch").alias("sketch"))

    day = merged(spark.read.parquet(store), F.col("name"), F.col("day").alias("period"))
    month = merged(day, F.col("name"), F.trunc("period", "month").alias("period"))
    whole = merged(month, F.col("name"))
    total = merged(whole)
    none = {"name": F.lit(None).cast("string"), "period": F.lit(None).cast("date")}
    levels = [("day", day), ("month", month), (by, whole.withColumn("period", none["period"])), ("total", total.where("sketch IS NOT NULL").withColumns(none))]
    found = [df.select(F.lit(level).alias("level"), F.col("name").alias(by), F.col("period").alias("period_start"),
                       F.hll_sketch_estimate("sketch").cast("double").alias("n_distinct_est")) for level, df in levels]
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])
