"""Quality rules, quality and toxicity classifiers and language identification on made-up texts."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np

from blockwise.llm import language_id, quality_classifier, quality_rules, toxicity

ODD = "doc_id long, text string, Score string, Kept string"


def reference_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    count, hit = Counter(windows), set()
    for k, w in enumerate(windows):
        if count[w] > 1:
            hit |= {k, k + 1, k + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(x in lines[:k] for k, x in enumerate(lines)), len(hit)


def test_statistics_equal_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        text = "".join(rng.choice(["a", "é", "#", "b b", "\n", " ", "\u00a0", "\x0b", "a b c "]) for _ in range(rng.randrange(60)))
        assert quality_rules.statistics(text) == reference_statistics(text)
    assert quality_rules.statistics(None) == (0, 0, 0, 0, 0)


def plain(rng, n=80):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(n))


def test_rules_reject_junk_in_any_order(spark, monkeypatch):
    rng = random.Random(4)
    texts = [plain(rng) for _ in range(10)] + [plain(rng).upper(), plain(rng).replace(" ", "# "), "a b c " * 40, "short", None, ""]
    df = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], ODD)
    kept = {r.doc_id for r in quality_rules.apply_rules(df).where("kept").collect()}
    monkeypatch.setattr(quality_rules, "order_rules", lambda texts, rules, col: list(rules)[::-1])
    assert kept == {r.doc_id for r in quality_rules.apply_rules(df).where("kept").collect()} == set(range(10))
    assert quality_rules.apply_rules(df.limit(0)).count() == 0


def test_cheap_and_strict_rules_come_first(spark):
    rules = {"slow": lambda t, w: sum(range(200_000)) > 0, "never": lambda t, w: False, "quick": lambda t, w: True}
    df = spark.createDataFrame([("some text",)] * 20, "text string")
    assert quality_rules.order_rules(df, rules) == ["quick", "slow", "never"]


def test_one_bad_passage_lowers_the_score():
    rng = random.Random(6)
    bad = lambda: " ".join([plain(rng, 150), plain(rng, 50).replace(" ", "$$ ")])
    texts = [plain(rng, 200) if k % 2 else bad() for k in range(200)]
    model = quality_classifier.AttentionModel().fit([quality_classifier.encode_passages(t) for t in texts], np.arange(200) % 2.0)
    score = model.score([plain(rng, 200) for _ in range(20)] + [bad() for _ in range(20)] + [None, ""])
    assert (score[:20] > 0.7).all() and (score[20:40] < 0.3).all() and score[40] == score[41]


def test_gibberish_scores_below_prose():
    """Both kinds of text have words of the same lengths and as many different ones."""
    rng = random.Random(12)
    syllables = ["ba", "ne", "ti", "lo", "sa", "re", "mi", "du"]
    words = ["".join(rng.choices(syllables, k=rng.randrange(1, 5))) for _ in range(400)]
    other = str.maketrans("abdeilmnorstu", "xqvkzwpjcfghy")
    text = lambda: " ".join(rng.choices(words, k=120))
    encode = quality_classifier.encode_passages
    model = quality_classifier.AttentionModel().fit([encode(text() if k % 2 else text().translate(other)) for k in range(200)], np.arange(200) % 2.0)
    score = model.score([text() for _ in range(20)] + [text().translate(other) for _ in range(20)])
    assert score[:20].min() > 0.9 and score[20:].max() < 0.1


def test_quality_and_toxicity_of_odd_tables(spark):
    df = spark.createDataFrame([(1, "a b", "x", "y"), (1, "a b", "x", "y"), (2, None, "x", "y"), (None, "", "x", "y")], ODD)
    none = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert [r.score for r in quality_classifier.score_quality(df, none).collect()] == [0.5] * 4
    assert [r.is_toxic for r in toxicity.score_toxicity(df, none).collect()] == [False] * 4
    assert quality_classifier.score_quality(df.limit(0), none).count() == toxicity.score_toxicity(df.limit(0), none).count() == 0


def test_chain_finds_abuse_and_its_kinds(spark):
    """The words of abuse are made up for this test: three kinds, each with words of its own."""
    rng = random.Random(7)
    abuse = [["zzidiotic", "zzidioten", "zzfool"], ["qqtrash", "qqscum", "qqdirt"], ["жжвон", "жжпрочь", "жжуйди"]]
    made = [rng.randrange(3) if k % 5 == 0 else None for k in range(600)]
    texts = [plain(rng) + ("" if m is None else " " + " ".join(rng.sample(abuse[m], 2))) for m in made]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    labels = df.selectExpr("doc_id", "cast(doc_id % 5 = 0 as int) as toxic").where("doc_id % 3 > 0")
    found = sorted(toxicity.score_toxicity(df, labels).collect())
    assert [r.is_toxic for r in found] == [r.doc_id % 5 == 0 for r in found]
    kinds = [tuple(k for k, p in enumerate(r.toxicity[:-1]) if p > 0.5) for r in found]
    assert all(len(k) == (m is not None) for k, m in zip(kinds, made))
    assert len({(k, m) for k, m in zip(kinds, made) if k}) == 3


def test_forward_backward_equals_all_paths():
    rng = np.random.default_rng(8)
    sizes, change = np.array([3, 1, 4]), rng.normal(size=(3, 3))
    score = rng.normal(size=(8, 3))
    found, moves = language_id.forward_backward(score, sizes, change)
    expected, counts, at = np.zeros((8, 3)), np.zeros((3, 3)), 0
    for n in sizes:
        paths = list(product(range(3), repeat=int(n)))
        weight = np.array([np.exp(sum(score[at + k, y] for k, y in enumerate(p)) + sum(change[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        for p, w in zip(paths, weight / weight.sum()):
            for k, y in enumerate(p):
                expected[at + k, y] += w
            for a, b in zip(p, p[1:]):
                counts[a, b] += w
        at += n
    assert np.allclose(found, expected) and np.allclose(moves, counts)


def test_long_words_are_read_to_their_end():
    none = frozenset()
    plain, other = (language_id.word_features("a" * 40 + middle + "a" * 40, none) for middle in ("aaa", "xyz"))
    assert len(plain) == len(other) == 4 + 81 and set(other) > set(plain)


def test_languages_on_unseen_and_mixed_texts(spark):
    rng = random.Random(9)
    words = {"xx": ["kam", "kamo", "bako", "kab"], "yy": ["silun", "silu", "netul", "niss"]}
    text = lambda lang, n=30: " ".join(rng.choice(words[lang]) + rng.choice(["", "a", "e"]) for _ in range(n))
    rows = [(k, text("xx" if k % 2 else "yy"), "xx" if k % 2 else "yy") for k in range(60)]
    rows += [(100, text("xx", 10) + " " + text("yy", 30), None), (101, None, "xx"), (102, "12 ?", None), (103, "", None), (None, text("yy"), None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify_language(df, train_where=df.doc_id % 3 > 0).collect()}
    assert all(got[k].lang_pred == rows[k][2] for k in range(60))
    assert got[100].lang_pred == "yy" and abs(got[100].lang_shares["xx"] - 0.25) < 0.1
    assert [(got[k].lang_pred, got[k].score) for k in (101, 102, 103)] == [("und", 0.0)] * 3
    assert got[None].lang_pred == "yy"
    assert language_id.identify_language(df.limit(0)).count() == 0


def test_an_id_with_many_texts_is_learned_from_once(spark, monkeypatch):
    texts = [(1, f"one {k}", "en") for k in range(40)] + [(2, "zwei drei", "de")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    seen = []
    monkeypatch.setattr(language_id, "fit_field", lambda rows, fit=language_id.fit_field: seen.append(rows) or fit(rows))
    assert language_id.identify_language(docs).count() == 41
    assert seen == [[("one 0", "en"), ("zwei drei", "de")]]
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "fit_chain", lambda rows, *a, fit=toxicity.fit_chain: seen.append(rows.count()) or fit(rows, *a))
    assert toxicity.score_toxicity(docs, labels).count() == 41
    assert seen[1] == 2


def test_numerals_are_no_letters():
    assert language_id.split_lines("½ ² Ⅷ ①\nab½cd 12 é") == [["ab", "cd", "é"]]
