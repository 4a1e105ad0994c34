"""Bursts of readings, kept current while late readings still join or merge them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blockwise.streaming.aggregates import store_unseen
from blockwise.streaming.changes import read_changes, write_changes

GAP_MINUTES = 30
SLOTS = "dataset string, slot long, first timestamp, last timestamp, n long"


def _merged(slots: DataFrame) -> DataFrame:
    return slots.groupBy("dataset", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))


def bursts_by_dataset(stream: DataFrame, output: str, checkpoint: str, gap_minutes: int = GAP_MINUTES,
                      available_now: bool = True) -> StreamingQuery:
    """Follow a stream of readings; ``read_bursts`` gives the bursts of those that have arrived.

    Time is cut into slots as long as the gap that ends a burst, so that the readings of one slot are
    always in one burst.  A slot's first and last reading and their number are all that is kept of it,
    and these add up in any order of arrival.  Copies of a reading count once, also across batches.
    """
    slot = F.expr(f"unix_micros(observed_at) - pmod(unix_micros(observed_at), {gap_minutes * 60_000_000}L)")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = store_unseen(batch, batch_id, f"{output}/readings", ["dataset", "observed_at"])
        slots = fresh.groupBy("dataset", slot.alias("slot")).agg(F.min("observed_at").alias("first"), F.max("observed_at").alias("last"), F.count(F.lit(1)).alias("n"))
        write_changes(slots, f"{output}/slots", batch_id, SLOTS, _merged)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_bursts(spark: SparkSession, output: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """(dataset, burst_start, burst_end, n): the longest runs of readings in which each is observed less
    than the gap after the one before.  Bursts that a late reading has joined are one row."""
    # A dataset has no more slots than its time has, so one shuffle by dataset serves all that follows.
    slots = _merged(read_changes(spark, f"{output}/slots", SLOTS).repartition("dataset"))
    in_order = Window.partitionBy("dataset").orderBy("slot")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) >= gap_minutes * 60_000_000
    numbered = slots.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("burst", F.sum("starts").over(in_order))
    found = numbered.groupBy("dataset", "burst").agg(F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("n").alias("n"))
    return found.drop("burst")
