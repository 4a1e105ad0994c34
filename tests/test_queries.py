"""Every named query with a SQL statement of its result, compared with DuckDB on sf0.01."""

import pytest

from blockwise.plans import jobs, landing, matrices, probes, readings
from tests.compare import assert_same

CASES = [
    (readings, n) for n in [
        "mean_by_dataset", "mean", "mean_two_level", "distinct_by_dataset", "count_distinct",
        "count_distinct_two_level", "dataset_summary", "value_frequencies", "mode_by_dataset",
        "positions_by_dataset", "sample_sort", "dense_index", "balanced_groups", "median_by_dataset",
        "quantiles_by_dataset", "top_values_by_dataset", "equi_depth_buckets", "min_gap_by_dataset",
        "max_pairwise_distance", "max_pairwise_distance_blocked", "group_diameters", "sample_splitters",
        "sampled_bucket_offsets", "assign_buckets", "bucket_offsets", "cut_histogram_by_dataset",
        "dedup_readings", "write_ordered", "late_readings_by_dataset", "monthly_drift_by_dataset", "clean_readings",
    ]
] + [
    (probes, n) for n in ["pair_distances", "close_pairs", "probe_eccentricity", "cross_group_distances", "nearest_probe"]
] + [
    (matrices, n) for n in ["matvec", "matvec_blocked", "matvec_dense", "canonical_cells", "matrix_shape",
                            "matvec_power", "matrix_profile", "gram_matrix"]
] + [
    (landing, n) for n in ["read_values", "quarantine_value_lines", "value_file_report", "redelivered_value_files",
                           "read_matrix_vector", "quarantine_triple_lines"]
]

JOB_CASES = [
    ("ingest_value_files", jobs.ingest_value_files),
    ("values_mean_job", jobs.values_mean_job_query),
    ("values_distinct_job", jobs.values_distinct_job_query),
    ("values_max_distance_job", jobs.values_max_distance_job_query),
    ("restated_results", jobs.restated_results),
    ("values_sort_job", jobs.values_sort_job_query),
    ("ingest_triple_files", jobs.ingest_triple_files),
    ("matvec_job", jobs.matvec_job_query),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql(spark, sf001, module, name):
    assert_same(getattr(module, name)(spark, sf001), sf001, getattr(module, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name,fn", JOB_CASES, ids=[n for n, _ in JOB_CASES])
def test_job_matches_sql(spark, sf001, name, fn):
    assert_same(fn(spark, sf001), sf001, getattr(jobs, f"{name.upper()}_SQL"))
