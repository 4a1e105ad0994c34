"""Continuously maintained aggregates over a stream of readings
(reading_id, dataset, v, observed_at, loaded_at)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blockwise.functions.numeric import exact_mean, exact_sum
from blockwise.sources.sinks import path_exists
from blockwise.streaming.changes import read_changes, write_changes


def _start(stream: DataFrame, mode: str, checkpoint: str, batch_fn, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _keep_adding(stream: DataFrame, output: str, checkpoint: str, available_now: bool, schema: str,
                 summed: Callable[[DataFrame], DataFrame], added: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Write each batch ``summed`` up; the rows of several batches are ``added`` up when they are read or merged."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(summed(batch), output, batch_id, schema, added)

    return _start(stream, "append", checkpoint, write, available_now)


MEANS = "dataset string, n long, s decimal(38,0)"


def _added_means(changes: DataFrame) -> DataFrame:
    return changes.groupBy("dataset").agg(F.sum("n").alias("n"), F.sum("s").cast("decimal(38,0)").alias("s"))


def mean_by_dataset(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per dataset, n and the exact mean of non-null v as rows arrive, for ``read_means``."""
    def summed(batch: DataFrame) -> DataFrame:
        return batch.groupBy("dataset").agg(F.count("v").alias("n"), exact_sum("v").alias("s"))

    return _keep_adding(stream, output, checkpoint, available_now, MEANS, summed, _added_means)


def read_means(spark: SparkSession, output: str) -> DataFrame:
    """(dataset, n, mean) of the rows so far."""
    return _added_means(read_changes(spark, output, MEANS)).select("dataset", "n", exact_mean("s", "n").alias("mean"))


DISTINCT_COUNTS = "dataset string, n_distinct long"


def _added_distinct(changes: DataFrame) -> DataFrame:
    return changes.groupBy("dataset").agg(F.sum("n_distinct").alias("n_distinct"))


def distinct_by_dataset(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per dataset, the exact number of distinct non-null v, however late a row arrives, for
    ``read_distinct_counts``.

    The state keeps each (dataset, value) once and lets it pass once, so that the numbers of the batches
    add up; a dataset whose values are all NULL keeps one NULL row and counts 0.
    """
    def summed(batch: DataFrame) -> DataFrame:
        return batch.groupBy("dataset").agg(F.count("v").alias("n_distinct"))

    unseen = stream.select("dataset", "v").dropDuplicates(["dataset", "v"])
    return _keep_adding(unseen, output, checkpoint, available_now, DISTINCT_COUNTS, summed, _added_distinct)


def read_distinct_counts(spark: SparkSession, output: str) -> DataFrame:
    """(dataset, n_distinct) of the rows so far."""
    return _added_distinct(read_changes(spark, output, DISTINCT_COUNTS))


RANGES = "dataset string, min_v long, max_v long"


def _added_ranges(changes: DataFrame) -> DataFrame:
    return changes.groupBy("dataset").agg(F.min("min_v").alias("min_v"), F.max("max_v").alias("max_v"))


def range_by_dataset(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per dataset, smallest and largest non-null v as rows arrive, for ``read_ranges``."""
    def summed(batch: DataFrame) -> DataFrame:
        return batch.groupBy("dataset").agg(F.min("v").alias("min_v"), F.max("v").alias("max_v"))

    return _keep_adding(stream, output, checkpoint, available_now, RANGES, summed, _added_ranges)


def read_ranges(spark: SparkSession, output: str) -> DataFrame:
    """(dataset, min_v, max_v, diameter) of the rows so far; diameter is max_v - min_v."""
    return _added_ranges(read_changes(spark, output, RANGES)).withColumn("diameter", F.col("max_v") - F.col("min_v"))


def store_unseen(batch: DataFrame, batch_id: int, output: str, columns: Sequence[str]) -> DataFrame:
    """Add those readings of the batch to the table ``output`` that it does not hold yet, and return them
    as written: reading_id and ``columns``.

    Copies of a reading are identical, loaded_at included, so a batch only reads those stored rows that lie
    between its first and last day of loaded_at.  Each batch writes a folder of its own, named by these days,
    with files in order of the day, so that other folders and other parts of a file are passed over.  The
    rows are written where their copies were compared, without another shuffle; a batch that runs again
    after a stop replaces its folder.
    """
    spark = batch.sparkSession
    day = F.to_date("loaded_at")
    first, last = batch.agg(*[F.coalesce(end(day), F.to_date(F.lit("1970-01-01"))) for end in (F.min, F.max)]).first()
    fresh = batch.select("reading_id", *columns, day.alias("loaded_day")).dropDuplicates(["reading_id"])
    if path_exists(spark, output):
        stored = spark.read.schema("reading_id long, loaded_day date, batch long, first_day date, last_day date").parquet(output)
        near = (F.col("last_day") >= first) & (F.col("first_day") <= last) & F.col("loaded_day").between(first, last)
        fresh = fresh.join(stored.where(near & (F.col("batch") != batch_id)), "reading_id", "left_anti")
    path = f"{output}/batch={batch_id}/first_day={first}/last_day={last}"
    fresh.sortWithinPartitions("loaded_day").write.mode("overwrite").parquet(path)
    return spark.read.schema(fresh.schema).parquet(path)


def dedup_readings(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each reading on once, in whatever order its copies arrive, to the Parquet table
    ``output``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store_unseen(batch, batch_id, output, ["dataset", "v", "observed_at", "loaded_at"])

    return _start(stream, "append", checkpoint, write, available_now)


def hourly_counts_by_dataset(stream: DataFrame, output: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Per dataset and UTC hour of observed_at: rows, non-null values and their exact sum.

    Late rows update their hour whenever they arrive: each batch adds what its rows change, and
    ``read_hourly_counts`` adds up the changes.
    """
    def summed(batch: DataFrame) -> DataFrame:
        return batch.groupBy("dataset", F.window("observed_at", "1 hour")["start"].alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count("v").alias("n_values"), exact_sum("v").alias("sum_v"))

    return _keep_adding(stream, output, checkpoint, available_now, HOURLY_COUNTS, summed, _added_hours)


HOURLY_COUNTS = "dataset string, window_start timestamp, n_rows long, n_values long, sum_v decimal(38,0)"


def _added_hours(changes: DataFrame) -> DataFrame:
    return changes.groupBy("dataset", "window_start").agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_values", "sum_v")])


def read_hourly_counts(spark, output: str) -> DataFrame:
    """The hourly result as (dataset, window_start, n_rows, n_values, sum_v)."""
    return _added_hours(read_changes(spark, output, HOURLY_COUNTS))


def windowed_mean_with_watermark(stream: DataFrame, output: str, checkpoint: str, delay: str = "1 hour",
                                 available_now: bool = True) -> StreamingQuery:
    """Hourly exact mean per dataset, emitted once when the watermark on observed_at passes the
    window's end; readings arriving after that are dropped.  Appends to the Parquet ``output``."""
    hours = stream.withWatermark("observed_at", delay).groupBy(
        "dataset", F.window("observed_at", "1 hour").alias("w")
    ).agg(F.count("v").alias("n"), exact_sum("v").alias("s"))
    out = hours.select("dataset", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "n", exact_mean("s", "n").alias("mean"))
    writer = (out.writeStream.outputMode("append").format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
