"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

from blockwise.llm import collocations


def plain(rows, support, top):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                for k in range(len(words) - n + 1):
                    counts[lang, tuple(words[k:k + n])] += 1
    found = {key: n for key, n in counts.items() if n >= support and len(key[1]) > 1}
    covers = Counter()
    for (lang, words), n in found.items():
        for size in range(2, len(words)):
            for k in range(len(words) - size + 1):
                covers[lang, words[k:k + size]] = max(covers[lang, words[k:k + size]], n)
    result = []
    for lang in sizes:
        scored = []
        for (own, words), a in found.items():
            if own == lang and 100 * covers[lang, words] < 80 * a:
                cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(result)


def test_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 500)
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "York", "é", "x y", "data", "set", "\x00", "ZÉ"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", ".\n", "  "]) for _ in range(rng.randrange(60))))
            for _ in range(300)]
    rows += [("en", None), (None, ""), ("en", " \t"), ("fr", "once only"), ("en", "same " * 400)] + [("de", "a copied row of text")] * 40
    docs = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "phrase long, lang string, text string, size string").repartition(12)
    for support, top in [(30, 2000), (12, 7), (1, 50)]:
        found = collocations.collocations(docs, support=support, top=top)
        assert sorted(map(tuple, found.collect())) == plain(rows, support, top)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs).count() == 0
