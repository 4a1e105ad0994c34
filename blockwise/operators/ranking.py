"""Global and per-group positions without funnelling rows through one partition.

A window ``row_number()`` over a whole table runs in one task, and one partitioned by a hot key
puts that key's rows in one task.  ``rank_rows`` instead:

1. range-partitions the rows on the full sort key (Spark samples the key to set the bounds, so a
   hot group or a hot value is split across many partitions because the key keeps going past it),
   and sorts each partition;
2. checkpoints the result, which fixes every row's partition and place in it;
3. counts the rows of each (partition, group) block and takes, per group, an exclusive prefix sum
   of the block sizes over the partitions: the block's first position;
4. adds each row's place within its partition (from ``monotonically_increasing_id``, which counts
   rows within a partition) to its block's start.

Step 3 works on one row per block, at most (partitions + groups) rows, and step 4 joins that small
table back by broadcast when its size allows.  The rows are shuffled once, by range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockwise.functions.numeric import isqrt_floor
from blockwise.session import freeze, range_partitions, small_side

_PID, _ROW, _N, _FIRST, _START = "__pid", "__row", "__n", "__first", "__start"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    return num_partitions or range_partitions(df)


def sort_keys(order_by: Sequence[str | Column]) -> list[Column]:
    """Ascending, nulls-last sort orders for names; Columns are used as given."""
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def rank_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    pos_col: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``pos_col``: the row's 0-based position within its ``partition_by`` group in
    ``order_by`` order (names sort ascending with nulls last).

    Positions are exactly 0..n-1 per group.  Rows equal on the whole key get consecutive positions
    in an unspecified order.  No step holds a whole group or the whole table in one task.
    """
    keys = [F.col(c).asc() for c in partition_by] + sort_keys(order_by)
    ranged = df.repartitionByRange(_partitions(df, num_partitions), *keys).sortWithinPartitions(*keys)
    indexed = (
        freeze(ranged)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
    )
    blocks = indexed.groupBy(_PID, *partition_by).agg(
        F.count(F.lit(1)).alias(_N), F.min(_ROW).alias(_FIRST)
    )
    before = Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        F.col(_PID).alias("__o_pid"),
        *[F.col(c).alias(f"__o_{c}") for c in partition_by],
        _FIRST,
        F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_START),
    )
    offsets = small_side(offsets)
    cond = [F.col(_PID) == F.col("__o_pid")] + [F.col(c).eqNullSafe(F.col(f"__o_{c}")) for c in partition_by]
    joined = indexed.join(offsets, reduce(lambda a, b: a & b, cond))
    pos = (F.col(_START) + F.col(_ROW) - F.col(_FIRST)).alias(pos_col)
    return joined.select(*df.columns, pos)


def dense_index(df: DataFrame, order_by: Sequence[str | Column], idx_col: str = "idx",
                num_partitions: int | None = None) -> DataFrame:
    """Number the rows 0..N-1 with no gaps in ``order_by`` order, independent of the input
    partitioning."""
    return rank_rows(df, order_by, pos_col=idx_col, num_partitions=num_partitions)


def group_count(n_rows: int) -> int:
    """floor(sqrt(n)), at least 1: the number of groups of about sqrt(n) rows each."""
    k = int(n_rows ** 0.5)
    while k * k > n_rows:
        k -= 1
    while (k + 1) * (k + 1) <= n_rows:
        k += 1
    return max(k, 1)


def balanced_groups(df: DataFrame, order_by: Sequence[str | Column], k: int | None = None,
                    group_col: str = "g", num_partitions: int | None = None) -> DataFrame:
    """Deal rows round-robin in ``order_by`` order into ``k`` groups (default floor(sqrt(N))).

    Group sizes differ by at most one whatever the value skew: g = position mod k.
    """
    if k is None:
        k = group_count(df.count())
    k = max(int(k), 1)
    ranked = rank_rows(df, order_by, pos_col="__pos", num_partitions=num_partitions)
    return ranked.withColumn(group_col, F.pmod(F.col("__pos"), F.lit(k))).drop("__pos")


def hash_groups(id_col: Column, k: Column | int) -> Column:
    """A cheap group number in 0..k-1 from a hash of a row id; groups are balanced in expectation
    and rows with the same id share a group."""
    kk = F.lit(k) if isinstance(k, int) else k
    return F.pmod(F.xxhash64(id_col), kk.cast("long"))


def sqrt_groups(n: Column) -> Column:
    """floor(sqrt(n)) groups, at least one."""
    return F.greatest(isqrt_floor(n), F.lit(1).cast("long"))


def sample_sort(df: DataFrame, order_by: Sequence[str | Column], pos_col: str = "pos",
                num_partitions: int | None = None) -> DataFrame:
    """Ascending global sort that gives each row its 0-based position (row numbers, not ranks)."""
    return rank_rows(df, order_by, pos_col=pos_col, num_partitions=num_partitions)


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int,
          distinct_on: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order_by`` order, with their 1-based rank.

    Rows equal on ``distinct_on`` (identical copies) count once.  A partial top-k runs in every
    task before the shuffle, so each task sends at most k keys per group.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.dense_rank().over(w).cast("long")).where(F.col(rank_col) <= k)
    if distinct_on:
        ranked = ranked.dropDuplicates([*partition_by, *distinct_on])
    return ranked
