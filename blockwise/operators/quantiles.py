"""Exact and approximate order statistics per group.

Exact statistics use the distributed positions of ``rank_rows``: the value at a target position
is found by an equi-join of the positioned rows with a small table of targets (one row per group
and quantile), so no group is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.operators.ranking import rank_rows
from blockwise.session import small_side

# The nine deciles as exact tenths.
DECILES = (1, 2, 3, 4, 5, 6, 7, 8, 9)


def _ranked_values(df: DataFrame, col: str, tie: str, by: Sequence[str], num_partitions: int | None):
    # Only these columns are shuffled and written while the rows get their positions.
    present = df.where(F.col(col).isNotNull()).select(*dict.fromkeys([*by, col, tie]))
    ranked = rank_rows(present, [col, tie], by, pos_col="__pos", num_partitions=num_partitions)
    sizes = present.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    return ranked, sizes


def values_at(ranked: DataFrame, targets: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Join positioned rows with a small (by..., __target, ...) table on (by..., position)."""
    t = small_side(targets.select(*[F.col(c).alias(f"__t_{c}") for c in by],
                                  *[c for c in targets.columns if c not in by]))
    cond = [F.col(c) == F.col(f"__t_{c}") for c in by] + [F.col("__pos") == F.col("__target")]
    extra = [c for c in targets.columns if c not in by and c != "__target"]
    return ranked.join(t, cond).select(*by, *extra, col)


def lower_median(df: DataFrame, col: str = "v", tie: str = "reading_id", by: Sequence[str] = (),
                 num_partitions: int | None = None) -> DataFrame:
    """(by..., n, median): the value at 0-based position floor((n - 1) / 2) of the sorted values."""
    ranked, sizes = _ranked_values(df, col, tie, by, num_partitions)
    targets = sizes.withColumn("__target", F.expr("(n - 1) div 2"))
    found = values_at(ranked, targets, by, col)
    return found.select(*by, "n", F.col(col).alias("median"))


def nearest_rank_quantiles(df: DataFrame, col: str = "v", tie: str = "reading_id", by: Sequence[str] = (),
                           tenths: Sequence[int] = DECILES, num_partitions: int | None = None) -> DataFrame:
    """(by..., q, value) for q = t/10: the value at position max(ceil(q * n) - 1, 0).

    ceil(t * n / 10) is computed in integers, so q * n never suffers floating-point error.
    """
    ranked, sizes = _ranked_values(df, col, tie, by, num_partitions)
    qs = F.explode(F.array(*[F.lit(int(t)) for t in tenths])).alias("__t")
    targets = sizes.select(*by, "n", qs).withColumn(
        "__target", F.greatest(F.expr("(__t * n + 9) div 10") - 1, F.lit(0).cast("long"))
    ).withColumn("q", F.expr("CAST(CAST(__t AS DECIMAL(2,0)) / 10 AS DOUBLE)"))
    found = values_at(ranked, targets.drop("n", "__t"), by, col)
    return found.select(*by, "q", F.col(col).alias("value"))


def approx_quantiles(df: DataFrame, col: str = "v", by: Sequence[str] = (), tenths: Sequence[int] = DECILES,
                     accuracy: int = 1000) -> DataFrame:
    """(by..., q, value) from Spark's mergeable quantile summary.

    The rank error is at most n / ``accuracy``; memory per group is O(accuracy) whatever n is.
    The summary works in doubles, so each answer is snapped back to the smallest of the group's
    values with that double (a broadcast equi-join on the double), which keeps it one of the
    group's values.
    """
    qs = [t / 10 for t in tenths]
    present = df.where(F.col(col).isNotNull())
    agg = present.groupBy(*by).agg(F.percentile_approx(F.col(col).cast("double"), qs, accuracy).alias("__vals"))
    answers = agg.select(*by, F.posexplode("__vals").alias("__i", "__d")).select(
        *[F.col(c).alias(f"__a_{c}") for c in by],
        F.element_at(F.array(*[F.lit(q) for q in qs]), (F.col("__i") + 1).cast("int")).alias("q"), "__d",
    )
    cond = [F.col(c) == F.col(f"__a_{c}") for c in by] + [F.col(col).cast("double") == F.col("__d")]
    snapped = present.join(small_side(answers), cond).groupBy(*by, "q").agg(F.min(col).alias("value"))
    return snapped.select(*by, "q", "value")
