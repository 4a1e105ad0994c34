"""Order MinHash: likeness follows edits, and the order of passages counts."""

import random

from blockwise.llm.order_minhash import SKETCHES, add_fingerprints, fingerprint, likeness


def alike(a, b):
    a, b = fingerprint(a), fingerprint(b)
    return sum(a[k:k + 4] == b[k:k + 4] for k in range(0, len(a), 4)) / SKETCHES


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_likeness_falls_with_edits():
    rng = random.Random(1)
    text = words(rng, 600)
    scores = []
    for share in (0, 0.05, 0.25, 0.6):
        cut = int(len(text) * (1 - share))
        scores.append(alike(text, text[:cut] + words(rng, 600)[:len(text) - cut]))
    assert scores[0] == 1 and scores == sorted(scores, reverse=True) and scores[1] > 0.7 and scores[3] < 0.4
    assert alike(text, words(rng, 600)) < 0.05


def test_order_of_passages_counts():
    rng = random.Random(2)
    parts = [words(rng, 40) for _ in range(20)]
    moved = parts[:]
    rng.shuffle(moved)
    # Nearly all k-mers are the same; only their order differs.
    assert 0.2 < alike(" ".join(parts), " ".join(moved)) < 0.8


def test_repeats_count():
    assert alike("abcdefgh" * 50, "abcdefgh" * 500) < 0.5


def test_odd_texts(spark):
    assert fingerprint(None) == fingerprint("") == "0" * 4 * SKETCHES
    texts = [None, "", "a", "ab", "é" * 9, "😀 \x00", "a" * 300_000, "same", "same"]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, text string, print string")
    rows = add_fingerprints(df, {"text": "print"}).withColumn("same", likeness("print", "print")).collect()
    assert [r.print for r in sorted(rows)] == [fingerprint(t) for t in texts]
    assert {len(r.print) for r in rows} == {4 * SKETCHES} and {r.same for r in rows} == {1.0}
    assert len({fingerprint(t) for t in texts}) == 7
    assert add_fingerprints(df.limit(0), {"text": "print"}).count() == 0
