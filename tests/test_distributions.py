"""Link ranks, products of columns, outliers and drift against brute force on small rows."""

import random

import numpy as np
import pytest

from blockwise.operators import linalg, link_rank
from blockwise.plans.readings import clean_readings_job

CELLS = "matrix string, i long, j long, a long"


def _solved(links, damping=0.85):
    """Ranks from the dense linear system."""
    nodes = sorted({x for link in links for x in link})
    n, at = len(nodes), {x: k for k, x in enumerate(nodes)}
    step = np.zeros((n, n))
    for to, source in set(links):
        step[at[to], at[source]] = 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - damping * step, np.full(n, (1 - damping) / n))))


def test_link_ranks_solve_the_linear_system(spark):
    rng = np.random.default_rng(3)
    # Node 0 is linked from everywhere; some nodes link nowhere and one links to itself.
    links = {"m": [(int(i), int(j)) for i, j in rng.integers(0, 40, (60, 2))] + [(0, k) for k in range(1, 30)] + [(7, 7)],
             "chain": [(k + 1, k) for k in range(12)], "one": [(5, 5)]}
    rows = [(m, i, j, 2) for m, own in links.items() for i, j in set(own)]
    rows += [("m", 90, 91, 3), ("m", 90, 91, -3), ("m", 92, 93, None), ("none", 1, 2, 0)]  # no links
    got = {(r["matrix"], r["node"]): r["rank"] for r in link_rank.link_rank(spark.createDataFrame(rows, CELLS)).collect()}
    want = {(m, node): rank for m, own in links.items() for node, rank in _solved(own).items()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-4 * want[k] for k in want)


def test_link_ranks_of_well_linked_nodes_need_few_steps(spark, monkeypatch):
    frozen, freeze = [], link_rank.freeze
    monkeypatch.setattr(link_rank, "freeze", lambda df: frozen.append(df.columns) or freeze(df))
    rng = np.random.default_rng(4)
    links = {(int(i), int(j)) for i, j in rng.integers(0, 60, (900, 2))} | {(60 + k, k) for k in range(60)}  # the last 60 link to none
    got = {r["node"]: r["rank"] for r in link_rank.link_rank(spark.createDataFrame([("m", i, j, 1) for i, j in links], CELLS)).collect()}
    want = _solved(links)
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) <= 1e-4 * want[k] for k in want)
    assert sum("term" in columns for columns in frozen) <= 4


def test_link_ranks_of_an_empty_table(spark):
    assert link_rank.link_rank(spark.createDataFrame([], CELLS)).count() == 0


def test_gram_of_a_row_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(linalg, "CELLS_PER_BLOCK", 4)
    rng = np.random.default_rng(5)
    dense = rng.integers(-3, 4, (3, 30))
    rows = [("m", i, j, int(dense[i, j])) for i in range(3) for j in range(30)]
    got = {(r["j1"], r["j2"]): r["g"] for r in linalg.gram(spark.createDataFrame(rows, CELLS)).collect()}
    product = dense.T @ dense
    assert got == {(a, b): int(product[a, b]) for a in range(30) for b in range(a, 30)}


def test_dense_rows_of_a_matrix_in_several_chunks(spark, monkeypatch):
    monkeypatch.setattr(linalg, "ROWS_PER_CHUNK", 10)
    sizes = spark.createDataFrame([("a", 95), ("b", 10), ("c", 0), ("d", None)], "matrix string, n_rows long")
    rows = sorted(tuple(r) for r in linalg.dense_rows(sizes).collect())
    assert rows == [("a", i) for i in range(95)] + [("b", i) for i in range(10)]


def test_clean_and_outliers_hold_every_reading_once(spark, tmp_path):
    low, high = -2 ** 63, 2 ** 63 - 1
    rows = [(1, "a", 5), (1, "a", 5), (2, "a", 5), (3, "a", 5), (4, "a", 6), (5, "a", None),  # mad is 0
            (6, "b", low), (7, "b", high), (8, "b", 0), (9, "c", None)]
    spark.createDataFrame(rows, "reading_id long, dataset string, v long").write.parquet(f"{tmp_path}/in")
    found = clean_readings_job(spark, f"{tmp_path}/in", f"{tmp_path}/clean", f"{tmp_path}/far")
    assert [tuple(r) for r in found.collect()] == [(4, "a", 6, 5, 0)]
    clean = spark.read.parquet(f"{tmp_path}/clean")
    assert clean.columns == ["reading_id", "dataset", "v"]
    assert sorted(r[0] for r in clean.collect()) == [1, 2, 3, 5, 6, 7, 8, 9]


def test_products_of_columns_are_added_up_where_they_are_formed(spark):
    cells = spark.createDataFrame([("m", i, j, i + j) for i in range(20) for j in range(20)], "matrix string, i long, j long, a long")
    plan = linalg.gram(cells)._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [line for line in plan if "Exchange" in line and "j2#" in line]
