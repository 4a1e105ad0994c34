"""Lookups in a small sorted array without scanning it per row.

``count_le`` gives the number of array elements that are <= a value (the upper-bound position)
by a binary search: one ``aggregate`` over the halving step sizes, so each row does
ceil(log2(len + 1)) comparisons instead of the len of ``size(filter(...))``.  It is a single
expression, so the optimizer can move filters across it without copying it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest sorted array embedded in a plan as a literal (32 MiB of BIGINTs).  Sampled sort
# splitters number about sqrt(N), so this covers tables of up to about 1.7e13 rows.
LITERAL_ARRAY_LIMIT = 1 << 22


def sorted_literal(values: Sequence[int]) -> Column:
    """An ascending BIGINT array literal (repeats kept)."""
    ordered = sorted(int(v) for v in values)
    if len(ordered) > LITERAL_ARRAY_LIMIT:
        raise ValueError(f"{len(ordered)} sorted values exceed the literal limit {LITERAL_ARRAY_LIMIT}")
    return F.lit(ordered).cast(T.ArrayType(T.LongType())) if ordered else F.array().cast(T.ArrayType(T.LongType()))


def count_le(arr: Column, length: int, value: Column) -> Column:
    """Number of elements of the ascending array ``arr`` (of size ``length``) that are <= ``value``.

    Repeats each count.  NULL ``value`` gives NULL.
    """
    steps = []
    step = 1
    while step * 2 <= length:
        step *= 2
    while length > 0 and step >= 1:
        steps.append(step)
        step //= 2
    if not steps:
        return F.when(value.isNotNull(), F.lit(0).cast("long"))

    def advance(acc: Column, s: Column) -> Column:
        cand = acc + s
        take = (cand <= F.lit(length)) & (F.element_at(arr, cand.cast("int")) <= value)
        return F.when(take, cand).otherwise(acc)

    search = F.aggregate(F.array(*[F.lit(s).cast("long") for s in steps]), F.lit(0).cast("long"), advance)
    return F.when(value.isNotNull(), search)


def with_count_le(df: DataFrame, arr: Column, length: int, value: Column, out: str) -> DataFrame:
    """Add column ``out`` = ``count_le(arr, length, value)``."""
    return df.withColumn(out, count_le(arr, length, value))
