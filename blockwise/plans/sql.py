"""Shared pieces of the DuckDB statements that state query results."""

from __future__ import annotations


def exact_mean(total: str, count: str) -> str:
    """DuckDB expression for total / count correctly rounded to DOUBLE; NULL when count is 0.

    ``total`` is an integer sum (HUGEINT).  The absolute quotient, 54 digits of the fraction and a
    digit for what remains are formed exactly in integers and written as a decimal string, which
    DuckDB rounds once.
    """
    a = f"abs(CAST({total} AS HUGEINT))"
    n = f"CAST(nullif({count}, 0) AS HUGEINT)"
    digits, rest = [f"CAST({a} // {n} AS VARCHAR)", "'.'"], f"({a} % {n})"
    for _ in range(3):
        scaled = f"({rest} * CAST(1000000000000000000 AS HUGEINT))"
        digits.append(f"lpad(CAST({scaled} // {n} AS VARCHAR), 18, '0')")
        rest = f"({scaled} % {n})"
    sign = f"(CASE WHEN {total} < 0 THEN '-' ELSE '' END)"
    more = f"(CASE WHEN {rest} > 0 THEN '1' ELSE '0' END)"
    return f"CAST({' || '.join([sign, *digits, more])} AS DOUBLE)"
