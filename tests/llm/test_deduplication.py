"""SimHash groups and line deduplication against brute force on small made-up texts."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from blockwise.llm import components, line_dedup, simhash
from blockwise.llm.components import connected_components

SCHEMA = "doc_id long, text string, component_id string, U string"


def reference_print(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reference_groups(prints, radius):
    top = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= radius and top[a] != top[b]:
                top[a] = top[b] = min(top[a], top[b])
                changed = True
    return top


def near_copies(rng, n):
    words = [f"w{k}" for k in range(400)]
    texts = []
    for k in range(n):
        if texts and rng.random() < 0.6:
            own = rng.choice(texts).split()
            for _ in range(rng.randrange(3)):
                own[rng.randrange(len(own))] = rng.choice(words)
        else:
            own = rng.choices(words, k=rng.choice([1, 3, 60, 200]))
        texts.append(" ".join(own))
    return texts


def test_groups_equal_brute_force(spark):
    texts = near_copies(random.Random(5), 160) + [None, "", " \n\t", "ÄB C d e", "Äb c D e"]
    rows = [(k, t, "x", "y") for k, t in enumerate(texts)]
    got = {r.doc_id: (r.fp % 2 ** 64, r.component_id) for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {k: reference_print(t, 4) for k, t in enumerate(texts)}
    assert {k: v[0] for k, v in got.items()} == prints
    assert {k: v[1] for k, v in got.items()} == reference_groups(prints, 4)


def test_dense_ball_is_split_and_keeps_every_link(monkeypatch):
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", 5000)
    rng = np.random.default_rng(1)
    centre = int(rng.integers(2 ** 63))
    prints = sorted({centre ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for _ in range(60)})
    a, b = [], []
    for prefix in range(16):
        u, v = simhash._links(np.array(prints, np.uint64), prefix, 4, 4)
        a, b = a + u.tolist(), b + v.tolist()
    top = {p: p for p in prints}
    for _ in prints:
        for u, v in zip(a, b):
            assert (u, v) != (v, u)
            top[u] = top[v] = min(top[u], top[v])
    assert top == reference_groups({p: p for p in prints}, 4)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_every_radius_keeps_every_link(radius):
    rng = np.random.default_rng(radius)
    cases = [[3, 4, 6, 7]] + [sorted({int(x) for x in rng.integers(0, 1 << 10, 40)}) for _ in range(20)]
    for prints in cases:
        top = {p: p for p in prints}
        a, b = simhash._links(np.array(prints, np.uint64), 0, 50, radius)
        for _ in prints:
            for u, v in zip(a.tolist(), b.tolist()):
                top[u] = top[v] = min(top[u], top[v])
        assert top == reference_groups({p: p for p in prints}, radius)


def test_odd_rows_of_near_duplicates(spark):
    rows = [(3, "a b c d e", None, None), (3, "a b c d e", None, None), (None, "a b c d e", None, None), (9, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(df).collect())
    assert got == [(0, 3), (3, 3), (3, 3), (9, 9)]
    assert sorted((r.doc_id or 0) for r in simhash.keep_one_of_each(df).collect()) == [0, 3, 9]
    assert simhash.keep_one_of_each(df).columns == df.columns
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_different_texts_with_one_id_are_judged_apart(spark):
    rows = [(1, "a b c d e", None, None), (2, "a b c d e", None, None), (2, "quite another text about other things", None, None)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.doc_id, r[1]) for r in kept.collect()) == [(1, "a b c d e"), (2, "quite another text about other things")]


def test_components_of_a_long_path(spark):
    path = [(k, k + 1) for k in range(100, 140)] + [(7, 7), (1, 2), (2, 1)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(path, "u long, v long")).collect()}
    assert got == {k: 100 for k in range(101, 141)} | {2: 1}


def reference_cut(docs, min_words):
    """Removes every run of lines that stood before, by comparing all runs."""
    lines = [(d, k, line) for d, text in sorted(docs.items()) for k, line in enumerate(x for x in (text or "").split("\n") if x.split())]
    gone = set()
    for i, (d, k, _) in enumerate(lines):
        for j in range(i):
            n = 0
            while i + n < len(lines) and lines[i + n][0] == d and lines[j + n][0] == lines[j][0] and lines[i + n][2] == lines[j + n][2]:
                n += 1
            if sum(len(x[2].split()) for x in lines[i:i + n]) >= min_words:
                gone |= {(d, k + s) for s in range(n)}
    return {d: [x[2] for x in lines if x[0] == d and (x[0], x[1]) not in gone] for d in docs}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_line_runs_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    pool = [" ".join([f"l{k}"] * rng.choice([1, 1, 2, 4, 9])) for k in range(9)]
    docs = {d: "\n".join(rng.choice([*pool, "", f"only {d} {k}"]) for k in range(rng.randrange(1, 40))) for d in range(14)}
    docs |= {20: docs[3], 21: None, 22: "", 23: "\n".join([pool[0]] * 30)}
    rows = [(d, t, "x", "y") for d, t in docs.items()]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), min_words=8).collect()
    assert {r.doc_id: [x for x in (r.text or "").split("\n") if x.split()] for r in got} == reference_cut(docs, 8)
    assert {r.doc_id: r.text for r in got if r.doc_id in (21, 22)} == {21: None, 22: ""}


def test_odd_rows_of_line_dedup(spark):
    line = " ".join(["word"] * 60)
    rows = [(1, line, None, None), (1, line, None, None), (2, f"a\n{line}\n\nb", None, None), (3, "a\nb", None, None), (None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = line_dedup.drop_repeated_lines(df)
    assert got.columns == [*df.columns, "n_lines_cut"]
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == [(0, ""), (1, line), (1, line), (2, "a\nb"), (3, "a\nb")]
    assert line_dedup.drop_repeated_lines(df.limit(0)).count() == 0


def test_a_node_with_very_many_edges_is_split(spark):
    """Its edges are dealt to several tasks of the join with the nodes' smallest neighbours."""
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        edges = spark.range(0, 40_000, 1, 16).selectExpr("if(id % 2 = 0, 0, id) AS u", "id + 1 AS v")
        joined = components._with_least(edges)
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
