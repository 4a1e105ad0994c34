"""Exact integer sums and correctly rounded means.

``avg`` over BIGINT works in doubles and loses integers above 2^53, and a BIGINT ``sum`` can
overflow.  Sums are therefore kept as DECIMAL(38,0), and a mean ``s / n`` is formed from the
integer quotient and 54 exact digits of the fraction, before one final rounding to double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_SUM_TYPE = "decimal(38,0)"


def exact_sum(col: str | Column) -> Column:
    """Sum of a BIGINT column that can neither wrap nor lose precision."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(EXACT_SUM_TYPE))


def exact_mean(sum_col: str, count_col: str) -> Column:
    """``sum_col / count_col`` correctly rounded to double; NULL when the count is 0.

    ``sum_col`` is a DECIMAL(38,0) column and ``count_col`` a BIGINT column, both by name.
    The quotient fits a BIGINT because a mean lies between the smallest and largest value.
    """
    s, n = f"abs(`{sum_col}`)", f"nullif(`{count_col}`, 0)"
    digits, rest = [f"CAST({s} DIV {n} AS STRING)", "'.'"], f"({s} % {n})"
    for _ in range(3):
        scaled = f"({rest} * CAST(1000000000000000000 AS DECIMAL(19,0)))"
        digits.append(f"lpad(CAST({scaled} DIV {n} AS STRING), 18, '0')")
        rest = f"({scaled} % {n})"
    # A last digit tells a number just above the digits before it from one that ends there, which
    # decides between two doubles at the same distance.
    sign, more = f"if(`{sum_col}` < 0, '-', '')", f"if({rest} > 0, '1', '0')"
    return F.expr(f"CAST(concat({sign}, {', '.join(digits)}, {more}) AS DOUBLE)")


def isqrt_floor(n: Column) -> Column:
    """floor(sqrt(n)) for a non-negative BIGINT, corrected for floating-point error."""
    guess = F.floor(F.sqrt(n.cast("double"))).cast("long")
    down = F.when(guess * guess > n, guess - 1).otherwise(guess)
    return F.when((down + 1) * (down + 1) <= n, down + 1).otherwise(down)
