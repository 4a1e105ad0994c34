"""Approximate aggregates stay within their promised error of the exact answers."""

from pyspark.sql import functions as F

from blockwise.plans import readings


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {r["dataset"]: r["n_distinct_est"] for r in readings.approx_distinct_by_dataset(spark, sf001).collect()}
    exact = {r["dataset"]: r["n_distinct"] for r in readings.distinct_by_dataset(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert (est[d] == 0) if n == 0 else abs(est[d] - n) <= 0.05 * n, (d, est[d], n)


def test_approx_quantiles_rank_error(spark, sf001):
    df = readings.readings(spark, sf001).where(F.col("v").isNotNull())
    approx = readings.approx_quantiles_by_dataset(spark, sf001).collect()
    by = {}
    for r in df.select("dataset", "v").collect():
        by.setdefault(r["dataset"], []).append(r["v"])
    seen = {}
    for r in approx:
        vals = by[r["dataset"]]
        n = len(vals)
        below = sum(1 for v in vals if v < r["value"])
        at_or_below = sum(1 for v in vals if v <= r["value"])
        assert r["value"] in vals
        assert below <= (r["q"] + 0.01) * n and at_or_below >= (r["q"] - 0.01) * n, (r, n)
        seen.setdefault(r["dataset"], []).append((r["q"], r["value"]))
    for d, qs in seen.items():
        qs.sort()
        assert len(qs) == 9 and all(a[1] <= b[1] for a, b in zip(qs, qs[1:]))
