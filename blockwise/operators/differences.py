"""What differs between two versions of a table, with how often each row occurs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.session import small_side


def row_differences(before: DataFrame, after: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """(keys..., cols..., n_before, n_after) for every row that does not occur equally often in both
    versions; null equals null.

    Checksums are compared first, one for each value of ``keys``: only rows under keys that differ are
    sent to be compared one by one.  A checksum is the number of rows and two sums of 64-bit hashes,
    which do not depend on the order of rows.
    """
    keys, cols = list(keys), list(cols)
    one, wide = F.lit(1).cast("long"), "decimal(38,0)"
    both = before.select(*keys, *cols, one.alias("__b"), (one - 1).alias("__a")).unionByName(after.select(*keys, *cols, (one - 1).alias("__b"), one.alias("__a")))
    sign = (F.col("__b") - F.col("__a")).cast("decimal(1,0)")
    sums = both.groupBy(*keys).agg(F.sum(sign).alias("n"), *[
        F.sum(F.xxhash64(F.lit(salt), *cols).cast("decimal(20,0)").cast(wide) * sign).alias(f"h{salt}") for salt in (1, 2)])
    differ = small_side(sums.where("n <> 0 OR h1 <> 0 OR h2 <> 0").select(*[F.col(k).alias(f"__of_{k}") for k in keys]))
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"__of_{k}"))
    counts = both.join(differ, same_key, "left_semi").groupBy(*keys, *cols).agg(F.sum("__b").alias("n_before"), F.sum("__a").alias("n_after"))
    return counts.where("n_before <> n_after")
