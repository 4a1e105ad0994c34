"""Properties: positions are a sorted permutation, variants agree, sums are exact, the product
matches NumPy, lookups match bisect."""

import bisect
import random
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blockwise.functions.numeric import exact_mean
from blockwise.functions.search import count_le, sorted_literal
from blockwise.operators import aggregates, distances, linalg, ranking

values = st.lists(st.one_of(st.none(), st.integers(-20, 20), st.integers(-(2 ** 62), 2 ** 62)), max_size=60)


@settings(max_examples=12, deadline=None)
@given(values, st.sampled_from([1, 2, 5]), st.sampled_from([1, 3, 7]))
def test_group_positions_are_sorted_permutations(spark, vals, parts, ranges):
    rows = [(i, f"g{i % 3}", v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "id long, g string, v long").repartition(parts)
    got = ranking.rank_rows(df, ["v", "id"], ["g"], num_partitions=ranges).collect()
    for g in {r[1] for r in rows}:
        mine = sorted((r["pos"], r["v"] is None, r["v"] or 0, r["id"]) for r in got if r["g"] == g)
        assert [m[0] for m in mine] == list(range(len(mine)))
        assert [m[1:] for m in mine] == sorted(m[1:] for m in mine)


@settings(max_examples=12, deadline=None)
@given(values, st.integers(1, 9))
def test_variants_agree_for_any_grouping(spark, vals, k):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v long")
    groups = ranking.hash_groups(F.col("id"), k)
    assert aggregates.mean(df).collect() == aggregates.mean_two_level(df, groups).collect()
    assert aggregates.count_distinct(df).collect() == aggregates.count_distinct_two_level(df, groups).collect()
    assert distances.max_pairwise_distance(df).collect() == distances.max_pairwise_distance_blocked(df, groups).collect()


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(-(2 ** 63), 2 ** 63 - 1), min_size=1, max_size=30))
def test_mean_is_correctly_rounded(spark, vals):
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    got = aggregates.mean(df).first()["mean"]
    assert got == float(Fraction(sum(vals), len(vals)))


def test_exact_mean_expression(spark):
    rng = random.Random(3)
    cases = [(rng.randint(-(10 ** 30), 10 ** 30), rng.randint(1, 10 ** 12)) for _ in range(300)]
    cases = [(s, n) for s, n in cases if abs(s // n) < 2 ** 63]
    df = spark.createDataFrame([(str(s), n) for s, n in cases], "s string, n long") \
        .select(F.col("s").cast("decimal(38,0)").alias("s"), "n")
    got = [r[0] for r in df.select(exact_mean("s", "n")).collect()]
    assert got == [float(Fraction(s, n)) for s, n in cases]


def test_count_le_matches_bisect(spark):
    rng = random.Random(4)
    arr = sorted(rng.randint(-1000, 1000) for _ in range(333))
    probes = [rng.randint(-1100, 1100) for _ in range(500)] + arr
    df = spark.createDataFrame([(p,) for p in probes], "v long")
    got = [r[0] for r in df.select(count_le(sorted_literal(arr), len(arr), F.col("v"))).collect()]
    assert got == [bisect.bisect_right(arr, p) for p in probes]


def test_matvec_matches_numpy(spark):
    rng = np.random.default_rng(7)
    a = rng.integers(-5, 6, size=(30, 20)) * (rng.random((30, 20)) < 0.3)
    x = rng.integers(-5, 6, size=20) * (rng.random(20) < 0.8)
    cells = spark.createDataFrame([("m", int(i), int(j), int(a[i, j])) for i, j in zip(*np.nonzero(a))],
                                  "matrix string, i long, j long, a long")
    vec = spark.createDataFrame([("m", int(j), int(x[j])) for j in np.nonzero(x)[0]], "matrix string, j long, x long")
    y = a @ x
    got = {r["i"]: r["y"] for r in linalg.matvec_dense(cells, vec).collect()}
    n_rows = int(np.nonzero(a)[0].max()) + 1
    assert got == {i: int(y[i]) for i in range(n_rows)}
    power = a[:20, :20]
    cells2 = cells.where("i < 20")
    y3 = power @ (power @ (power @ x))
    got3 = {r["i"]: r["y"] for r in linalg.matvec_power(cells2, vec, 3).collect()}
    assert got3 == {i: int(y3[i]) for i in range(20)}


def test_close_pairs_and_nearest_match_brute_force(spark):
    rng = random.Random(11)
    pts = [(i, rng.choice([None, 0, 100, 250] + [rng.randint(-2000, 2000)])) for i in range(120)]
    df = spark.createDataFrame(pts, "id long, v long")
    got = sorted(tuple(r) for r in distances.close_pairs(df, 100, "v", "id").collect())
    want = sorted((a, b, abs(va - vb)) for a, va in pts for b, vb in pts
                  if va is not None and vb is not None and a < b and abs(va - vb) <= 100)
    assert got == want
    queries = spark.createDataFrame([(k, rng.randint(-3000, 3000)) for k in range(200)], "k long, v long")
    present = [(v, i) for i, v in pts if v is not None]
    found = {r["k"]: (r["point_id"], r["distance"]) for r in distances.nearest_point(queries, present).collect()}
    for r in queries.collect():
        best = min(present, key=lambda p: (abs(r["v"] - p[0]), p[0], p[1]))
        assert found[r["k"]] == (best[1], abs(r["v"] - best[0]))


def test_min_gap_matches_brute_force(spark):
    rng = random.Random(12)
    rows = [(f"d{rng.randint(0, 3)}", rng.choice([None, rng.randint(-500, 500)])) for _ in range(400)]
    df = spark.createDataFrame(rows, "dataset string, v long")
    got = {r["dataset"]: r["min_gap"] for r in distances.min_gap(df, by=["dataset"]).collect()}
    for d in {r[0] for r in rows if r[1] is not None}:
        vs = sorted({v for dd, v in rows if dd == d and v is not None})
        assert got[d] == (min(b - a for a, b in zip(vs, vs[1:])) if len(vs) > 1 else None)
