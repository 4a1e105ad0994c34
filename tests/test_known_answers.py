"""Known answers on three small inputs: an integer bag, a dense 4x4 matrix and a sort input."""

from pyspark.sql import functions as F

from blockwise.operators import aggregates, buckets, distances, linalg, ranking

# A bag of 37 signed integers with repeats.
BAG = [1, 2, 3, 6, 1, 6, 57, 567, 9, 5, 67, 3, 75, 7, 58, 59, 97, 6, 4, 4, 7, 9, 9, 8, 6, 3, -8, -433, 23,
       422, 5, 2, 444, 343, 5, 54, 412]
# A dense 4x4 matrix (row-major) and its vector; A x = [18, 25, 21, 23].
MATRIX = [[2, 3, 4, -1], [1, 5, 6, -2], [2, 3, 4, -4], [1, 5, 6, 0]]
VECTOR = [2, 3, 1, -1]
# Fourteen distinct integers, almost sorted.
SORT_INPUT = [2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 14, 15, 16, 13]


def bag(spark, values=BAG):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long").repartition(4)


def matrix(spark):
    cells = spark.createDataFrame(
        [("m", i, j, a) for i, row in enumerate(MATRIX) for j, a in enumerate(row)], "matrix string, i long, j long, a long")
    vec = spark.createDataFrame([("m", j, x) for j, x in enumerate(VECTOR)], "matrix string, j long, x long")
    return cells, vec


def test_mean_both_ways(spark):
    df = bag(spark)
    direct = aggregates.mean(df).first()
    two = aggregates.mean_two_level(df, ranking.hash_groups(F.col("id"), 6)).first()
    assert direct["n"] == two["n"] == 37
    assert direct["mean"] == two["mean"] == 2348 / 37


def test_distinct_both_ways(spark):
    df = bag(spark)
    assert aggregates.count_distinct(df).first()[0] == 24
    assert aggregates.count_distinct_two_level(df, ranking.hash_groups(F.col("id"), 6)).first()[0] == 24


def test_pairs_and_max_distance(spark):
    df = bag(spark)
    pairs = distances.pair_distances(df, "v", "id")
    assert pairs.count() == 666
    assert pairs.agg(F.max("distance")).first()[0] == 1000
    assert distances.max_pairwise_distance(df).first()[0] == 1000
    assert distances.max_pairwise_distance(df, method="pairs", id_col="id").first()[0] == 1000
    assert distances.max_pairwise_distance_blocked(df, ranking.hash_groups(F.col("id"), 6)).first()[0] == 1000


def test_balanced_group_sizes(spark):
    sizes = ranking.balanced_groups(bag(spark), ["v", "id"]).groupBy("g").count().collect()
    assert sorted(r["count"] for r in sizes) == [6, 6, 6, 6, 6, 7]


def test_matvec_dense_matrix(spark):
    cells, vec = matrix(spark)
    for product in (linalg.matvec(cells, vec), linalg.matvec_blocked(cells, vec)):
        assert sorted((r["i"], r["y"]) for r in product.collect()) == [(0, 18), (1, 25), (2, 21), (3, 23)]
    shape = linalg.matrix_shape(cells, vec).first()
    assert (shape["n_rows"], shape["n_cols"]) == (4, 4)


def test_sort_positions(spark):
    df = bag(spark, SORT_INPUT)
    got = ranking.sample_sort(df, ["v", "id"]).select("pos", "v").collect()
    assert sorted((r["pos"], r["v"]) for r in got) == list(enumerate(sorted(SORT_INPUT)))


def test_fixed_splitter_offsets(spark):
    df = bag(spark, SORT_INPUT)
    offsets = buckets.bucket_offsets(buckets.assign_buckets(df, [5, 12])).collect()
    assert sorted(tuple(r) for r in offsets) == [(0, 3, 0), (1, 6, 3), (2, 5, 9)]
