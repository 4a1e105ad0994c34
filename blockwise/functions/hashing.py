"""Repeatable hash-based sampling.

A row is kept by a Bernoulli draw whose uniform number comes from the MD5 of its id, so the
same rows are drawn on every run and by every recomputed task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The uniform number is the first 8 hex digits of the MD5, as an unsigned 32-bit integer,
# divided by 2^32.
HASH_SPACE = 4294967296


def md5_prefix(id_col: Column, seed: str = "") -> Column:
    """First 8 hex digits of MD5(seed followed by the decimal text of the id), as a BIGINT."""
    text = F.concat(F.lit(seed), id_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def keep_at_rate(id_col: Column, numerator: Column, denominator: Column, seed: str = "") -> Column:
    """True when md5_prefix / 2^32 <= numerator / denominator, compared exactly in integers."""
    lhs = md5_prefix(id_col, seed).cast("decimal(38,0)") * denominator.cast("decimal(20,0)")
    rhs = numerator.cast("decimal(20,0)") * F.lit(HASH_SPACE).cast("decimal(20,0)")
    return lhs <= rhs
