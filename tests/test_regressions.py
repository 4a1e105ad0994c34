"""Edge cases: non-square counts, sparse and repeated cells, many buckets, ties, precision,
overflow, empty input, spellings of one value, bad lines, NULLs and empty matrix rows."""

import random

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from blockwise.operators import aggregates, buckets, distances, linalg, ranking
from blockwise.sources import triples, values


def ints(spark, vals, parts=3):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v long").repartition(parts)


def cells_vec(spark, cells, vec):
    c = spark.createDataFrame([("m", *t) for t in cells], "matrix string, i long, j long, a long")
    v = spark.createDataFrame([("m", *t) for t in vec], "matrix string, j long, x long")
    return c, v


def product(df):
    return sorted((r["i"], r["y"]) for r in df.collect())


def test_every_pair_counts_for_non_square_n(spark):
    df = ints(spark, [1, 10])
    assert distances.max_pairwise_distance(df).first()[0] == 9
    assert distances.max_pairwise_distance(df, method="pairs", id_col="id").first()[0] == 9
    assert distances.max_pairwise_distance_blocked(df, ranking.hash_groups(F.col("id"), 1)).first()[0] == 9


def test_one_row(spark):
    df = ints(spark, [7])
    assert distances.max_pairwise_distance(df).first()[0] == 0
    assert distances.max_pairwise_distance(df, method="pairs", id_col="id").first()[0] == 0
    assert distances.max_pairwise_distance_blocked(df, ranking.hash_groups(F.col("id"), 1)).first()[0] == 0
    assert distances.pair_distances(df, "v", "id").count() == 0
    assert aggregates.mean(df).first()["mean"] == 7.0


def test_sparse_matrix_missing_means_zero(spark):
    c, v = cells_vec(spark, [(0, 0, 2), (1, 1, 3)], [(0, 5), (1, 7)])
    assert product(linalg.matvec(c, v)) == [(0, 10), (1, 21)]


def test_missing_vector_entry(spark):
    c, v = cells_vec(spark, [(0, 0, 2), (0, 1, 3)], [(0, 5)])
    assert product(linalg.matvec(c, v)) == [(0, 10)]
    assert product(linalg.matvec_blocked(c, v)) == [(0, 10)]


def test_duplicate_cells_add(spark):
    c, v = cells_vec(spark, [(0, 0, 2), (0, 0, 3)], [(0, 5)])
    assert product(linalg.matvec(c, v)) == [(0, 25)]
    assert sorted(tuple(r) for r in linalg.canonical_cells(c).collect()) == [("m", 0, 0, 5)]


def test_empty_row_and_dense_output(spark):
    c, v = cells_vec(spark, [(0, 0, 2), (2, 0, 3)], [(0, 5)])
    assert product(linalg.matvec(c, v)) == [(0, 10), (2, 15)]
    assert product(linalg.matvec_dense(c, v)) == [(0, 10), (1, 0), (2, 15)]


def test_matvec_power_square_only(spark):
    # A 2x2 square matrix [[1, 2], [0, 3]] and x = [1, 1]: A^3 x = [1 + 2*(1+3+9), 27] = [27, 27].
    c, v = cells_vec(spark, [(0, 0, 1), (0, 1, 2), (1, 1, 3)], [(0, 1), (1, 1)])
    assert product(linalg.matvec_power(c, v, 3)) == [(0, 27), (1, 27)]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_many_buckets_positions_equal_values(spark, parts):
    vals = list(range(10000))
    random.Random(5).shuffle(vals)
    df = ints(spark, vals, parts)
    got = ranking.sample_sort(df, ["v", "id"], num_partitions=100).select("pos", "v").collect()
    assert all(r["pos"] == r["v"] for r in got) and len(got) == 10000


def test_ties_get_consecutive_positions(spark):
    got = ranking.sample_sort(ints(spark, [5, 5, 1]), ["v", "id"]).select("pos", "v").collect()
    assert sorted((r["pos"], r["v"]) for r in got) == [(0, 1), (1, 5), (2, 5)]


def test_repeated_and_missing_splitters(spark):
    df = ints(spark, [1, 5, 9])
    got = buckets.assign_buckets(df, [5, 5]).orderBy("v").select("bucket").collect()
    assert [r[0] for r in got] == [0, 2, 2]
    got = buckets.assign_buckets(ints(spark, [3, 1, 2]), []).select("bucket").collect()
    assert [r[0] for r in got] == [0, 0, 0]


def test_positions_do_not_depend_on_partitioning(spark):
    vals = [random.Random(9).randint(-50, 50) for _ in range(500)]
    results = []
    for parts in (1, 3, 8):
        df = ints(spark, vals, parts)
        results.append(sorted(tuple(r) for r in ranking.dense_index(df, ["v", "id"]).collect()))
    assert results[0] == results[1] == results[2]
    sample = [sorted(tuple(r) for r in buckets.sample_splitters(ints(spark, vals, p), id_col="id").collect())
              for p in (1, 3, 8)]
    assert sample[0] == sample[1] == sample[2]


def test_mean_keeps_integers_above_2_53(spark):
    df = ints(spark, [2 ** 53, 1, 1, -(2 ** 53)])
    assert aggregates.mean(df).first()["mean"] == 0.5


def test_mean_sum_beyond_64_bits(spark):
    big = 2 ** 62
    df = ints(spark, [big, big, big, 1])
    assert aggregates.mean(df).first()["mean"] == float((3 * big + 1) / 4)


def test_distance_overflow_raises(spark):
    df = ints(spark, [2 ** 63 - 1, -1])
    with pytest.raises(ArithmeticException):
        distances.max_pairwise_distance(df).collect()


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long, v long")
    assert aggregates.count_distinct(df).first()[0] == 0
    assert aggregates.count_distinct_two_level(df, ranking.hash_groups(F.col("id"), 1)).first()[0] == 0
    m = aggregates.mean(df).first()
    assert m["n"] == 0 and m["mean"] is None
    assert distances.max_pairwise_distance(df).first()[0] is None
    assert distances.max_pairwise_distance_blocked(df, ranking.hash_groups(F.col("id"), 1)).first()[0] is None
    assert ranking.sample_sort(df, ["v", "id"]).count() == 0


def test_spellings_are_one_value(spark):
    # Made-up landed lines: three spellings of five, a fullwidth five and a padded one.
    lines = spark.createDataFrame(
        [("landing/values/d/x.txt", n, s) for n, s in enumerate(["5", "05", "+5", "５", " 5\r"])],
        "path string, line_no long, line string",
    ).withColumn("landed_at", F.current_timestamp())
    valid, bad = values.read_values(lines)
    assert bad.count() == 0
    assert aggregates.count_distinct(valid).first()[0] == 1


def test_bad_lines_and_strict_mode(spark):
    lines = spark.createDataFrame(
        [("landing/values/d/x.txt", n, s) for n, s in enumerate(["", "5.0", "x", "7"])],
        "path string, line_no long, line string",
    ).withColumn("landed_at", F.current_timestamp())
    valid, bad = values.read_values(lines)
    assert [r["v"] for r in valid.collect()] == [7]
    assert sorted(r["reason"] for r in bad.collect()) == ["blank", "not_integer", "not_integer"]
    with pytest.raises(values.StrictModeError):
        values.read_values(lines, strict=True)
    t = spark.createDataFrame([("landing/matrices/m/p.txt", 1, "1 2")], "path string, line_no long, line string")
    rows, bad = triples.read_matrix_vector(t)
    assert rows.count() == 0 and bad.first()["reason"] == "too_few_fields"


def test_nulls(spark):
    df = ints(spark, [1, None, 3])
    assert aggregates.mean(df).first()["mean"] == 2.0
    assert aggregates.count_distinct(df).first()[0] == 2
    assert distances.max_pairwise_distance(df).first()[0] == 2
    got = ranking.sample_sort(df, ["v", "id"]).orderBy("pos").select("v").collect()
    assert [r[0] for r in got] == [1, 3, None]


def test_bucket_offsets_by_sort_equals_lookup(spark):
    rng = random.Random(33)
    vals = [rng.choice([None, 5, 5, rng.randint(-100, 100)]) for _ in range(2000)]
    df = ints(spark, vals, 4)
    for spl in ([], [5], [5, 5], [-200], [200], sorted(rng.randint(-120, 120) for _ in range(40))):
        splitters = spark.createDataFrame([(s,) for s in spl], "v long")
        want = sorted(tuple(r) for r in buckets.bucket_offsets(buckets.assign_buckets(df, spl)).collect())
        got = sorted(tuple(r) for r in buckets.bucket_offsets_by_sort(df, splitters).collect())
        assert got == want, spl


def test_hot_group_is_split_across_partitions(spark):
    # A third of the rows share one dataset and one value.
    rows = [(i, "hot" if i % 3 == 0 else f"d{i % 7}", 0 if i % 3 == 0 else i % 50) for i in range(6000)]
    df = spark.createDataFrame(rows, "id long, dataset string, v long").repartition(4)
    ranked = ranking.rank_rows(df, ["v", "id"], ["dataset"], num_partitions=8)
    hot = ranked.where(F.col("dataset") == "hot")
    assert hot.select(F.spark_partition_id()).distinct().count() >= 3
    assert sorted(r["pos"] for r in hot.collect()) == list(range(2000))


def test_results_hold_without_broadcast(spark, monkeypatch):
    import blockwise.session as session

    monkeypatch.setattr(session, "BROADCAST_ROW_LIMIT", 0)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        c, v = cells_vec(spark, [(0, 0, 2), (0, 1, 3), (1, 1, 4), (1, 1, 1)], [(0, 5), (1, 7), (1, 1)])
        prod = linalg.matvec(c, v)
        assert product(prod) == [(0, 34), (1, 40)]
        assert "BroadcastHashJoin" not in prod._jdf.queryExecution().executedPlan().toString()
        vals = [random.Random(8).randint(-30, 30) for _ in range(700)]
        got = ranking.sample_sort(ints(spark, vals, 3), ["v", "id"], num_partitions=5).select("pos", "v").collect()
        assert sorted((r["pos"], r["v"]) for r in got) == list(enumerate(sorted(vals)))
    finally:
        for k, val in saved.items():
            if val is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, val)
