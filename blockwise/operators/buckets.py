"""Splitters, bucket numbers and bucket offsets: the layout of a distributed sort.

* ``sample_splitters`` draws a repeatable Bernoulli sample at rate floor(sqrt(N)) / N.
* ``assign_buckets`` numbers each row by how many splitters are <= its value, with a binary
  search over the sorted splitters held in the plan (splitter sets are small by construction).
* ``bucket_offsets`` gives each non-empty bucket its size and the exclusive prefix sum of the
  sizes before it; it works on one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockwise.functions.hashing import keep_at_rate
from blockwise.functions.search import LITERAL_ARRAY_LIMIT, sorted_literal, with_count_le
from blockwise.operators.ranking import group_count, rank_rows
from blockwise.session import freeze, small_side


def sample_splitters(df: DataFrame, col: str = "v", id_col: str = "reading_id", k: int | None = None,
                     seed: str = "") -> DataFrame:
    """Rows (id, value) kept by the hash draw at rate k / N over rows with a non-null value.

    N is their count and k defaults to floor(sqrt(N)).  Rows with the same id are kept or dropped
    together and repeated values stay; the sample's size is random and may be empty.
    """
    present = df.where(F.col(col).isNotNull())
    n = present.count()
    k = group_count(n) if k is None else k
    if n == 0:
        return present.select(id_col, col)
    return present.where(keep_at_rate(F.col(id_col), F.lit(k), F.lit(n), seed)).select(id_col, col)


def collect_sorted(values: DataFrame, col: str) -> list[int]:
    """The values of a small column, sorted, repeats kept, after checking the size."""
    n = values.count()
    if n > LITERAL_ARRAY_LIMIT:
        raise ValueError(f"{n} splitters exceed the limit of {LITERAL_ARRAY_LIMIT}")
    return sorted(r[0] for r in values.select(col).collect())


def assign_buckets(df: DataFrame, splitters: Sequence[int], col: str = "v", bucket_col: str = "bucket") -> DataFrame:
    """Add ``bucket_col`` = number of splitters <= value (repeats counted); NULL for a NULL value.

    A value equal to a splitter goes to the upper bucket; t splitters give buckets 0..t.
    """
    arr = sorted_literal(splitters)
    return with_count_le(df, arr, len(splitters), F.col(col), bucket_col)


def bucket_offsets(df: DataFrame, bucket_col: str = "bucket") -> DataFrame:
    """(bucket, n_rows, start_pos) for every non-empty bucket; start_pos counts lower buckets."""
    sizes = df.where(F.col(bucket_col).isNotNull()).groupBy(bucket_col).agg(F.count(F.lit(1)).alias("n_rows"))
    before = Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        bucket_col, "n_rows", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).cast("long").alias("start_pos")
    )


def bucket_offsets_by_sort(rows: DataFrame, splitters: DataFrame, col: str = "v",
                           num_partitions: int | None = None) -> DataFrame:
    """``bucket_offsets(assign_buckets(rows, splitters))`` for a splitter set of any size.

    Rows and splitters are counted per distinct value first, so a very frequent value is one row
    from then on.  Running totals over the sorted values then give each value its bucket (the
    splitters up to it) and the rows before it.  The totals are formed within each range partition
    and added to the sums of the partitions before, one row each.
    """
    both = rows.where(F.col(col).isNotNull()).select(F.col(col).alias("__v"), F.lit(1).alias("__n"), F.lit(0).alias("__s")) \
        .unionByName(splitters.select(F.col(col).alias("__v"), F.lit(0).alias("__n"), F.lit(1).alias("__s")))
    counts = both.groupBy("__v").agg(F.sum("__n").alias("__n"), F.sum("__s").alias("__s"))
    ranged = counts.repartitionByRange(num_partitions, "__v") if num_partitions else counts.repartitionByRange("__v")
    placed = freeze(ranged).withColumn("__pid", F.spark_partition_id())
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("__pid").agg(F.sum("__n").alias("__pn"), F.sum("__s").alias("__ps"))
    offsets = small_side(sums.select(F.col("__pid").alias("__at"), F.coalesce(F.sum("__pn").over(before), F.lit(0)).alias("__n0"),
                                     F.coalesce(F.sum("__ps").over(before), F.lit(0)).alias("__s0")))
    up_to = Window.partitionBy("__pid").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = placed.withColumn("__un", F.sum("__n").over(up_to)).withColumn("__us", F.sum("__s").over(up_to))
    found = totals.where("__n > 0").join(offsets, F.col("__pid") == F.col("__at"))
    return found.groupBy((F.col("__s0") + F.col("__us")).alias("bucket")).agg(
        F.sum("__n").alias("n_rows"), F.min(F.col("__n0") + F.col("__un") - F.col("__n")).alias("start_pos"))


def equi_depth_buckets(df: DataFrame, k: int, order_by: Sequence[str | Column], partition_by: Sequence[str],
                       col: str = "v", num_partitions: int | None = None) -> DataFrame:
    """Split each group's ordered rows into ``k`` buckets of equal row count.

    bucket = floor(pos * k / n); one row per non-empty bucket with n_rows, lo and hi.
    """
    ranked = rank_rows(df, order_by, partition_by, pos_col="__pos", num_partitions=num_partitions)
    if partition_by:
        sizes = small_side(df.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("__n")))
        with_n = ranked.join(sizes, list(partition_by))
    else:
        with_n = ranked.withColumn("__n", F.lit(df.count()).cast("long"))
    bucketed = with_n.withColumn("bucket", F.expr(f"(__pos * {int(k)}) div __n"))
    return bucketed.groupBy(*partition_by, "bucket").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(col).alias("lo"), F.max(col).alias("hi")
    )
