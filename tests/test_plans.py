"""Plan checks: no Python evaluation, no single-partition step over raw rows, pruned scans."""

from blockwise.plans import matrices, readings


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark, sf001):
    for fn in (readings.mean_by_dataset, readings.positions_by_dataset, readings.cut_histogram_by_dataset,
               matrices.matvec, readings.quantiles_by_dataset):
        p = plan(fn(spark, sf001))
        assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p


def test_sort_has_no_single_partition_exchange(spark, sf001):
    df = readings.sample_sort(spark, sf001)
    df.collect()
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(readings.mean_by_dataset(spark, sf001))
    assert "ReadSchema: struct<dataset:string,v:bigint>" in p
    p = plan(readings.top_values_by_dataset(spark, sf001))
    assert "PushedFilters: [IsNotNull(v)]" in p
    assert "WindowGroupLimit" in p


def test_vector_side_is_broadcast(spark, sf001):
    p = plan(matrices.matvec(spark, sf001))
    assert "BroadcastHashJoin" in p
