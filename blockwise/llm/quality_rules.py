"""Quality rules as a short-circuit cascade, with the text statistics that go with them.

Each rule rejects a text or lets it pass, and one rejection decides.  How long each rule takes and
how much it rejects is measured on a sample; the rules then run in the order of rejections per
second, so that most bad texts are settled by a cheap rule.  The order changes the time, never the
verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.llm.rows import add_columns, bounded_sample, map_arrow

# Texts on which the rules are measured, at most.
SAMPLE_ROWS = 1000
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

Rule = Callable[[str, list[str]], bool]


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only


def repeated_words(words: Sequence[bytes], size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that the text has at least twice."""
    if len(words) <= size:
        return 0
    index: dict[bytes, int] = {}
    codes = np.array([index.setdefault(w, len(index)) for w in words], np.int64)
    windows = len(words) - size + 1
    key = codes[:windows]
    for k in range(1, size):
        if int(key.max() + 1) * len(index) >= 2 ** 62:
            key = np.unique(key, return_inverse=True)[1]
        key = key * len(index) + codes[k:k + windows]
    _, at, count = np.unique(key, return_inverse=True, return_counts=True)
    twice, hit = count[at] > 1, np.zeros(len(words), bool)
    for k in range(size):
        hit[k:k + windows] |= twice
    return int(hit.sum())


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines equal to an earlier line, repeated words."""
    text = text or ""
    words = _words(text)
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def _shouting(text: str, words: list) -> bool:
    """Over half of the ASCII letters are capitals."""
    byte = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    capital, letter = (byte >= 65) & (byte <= 90), ((byte | 32) >= 97) & ((byte | 32) <= 122)
    return 2 * int(capital.sum()) > int(letter.sum())


def _symbols(text: str, words: list) -> bool:
    """More than one symbol in five words."""
    return 5 * sum(map(text.count, SYMBOLS)) > len(words)


def _exclamations(text: str, words: list) -> bool:
    """More than one exclamation mark in four words."""
    return 4 * text.count("!") > len(words)


def _same_lines(text: str, words: list) -> bool:
    """Over half of at least four lines stand further up."""
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return len(lines) >= 4 and 2 * len(set(lines)) < len(lines)


def _one_word(text: str, words: list) -> bool:
    """One word makes up over 30 percent."""
    return bool(words) and 10 * Counter(words).most_common(1)[0][1] > 3 * len(words)


def _word_length(text: str, words: list) -> bool:
    """Words have less than two or more than 20 bytes on average."""
    size = sum(map(len, words))
    return size < 2 * len(words) or size > 20 * len(words)


RULES: dict[str, Rule] = {
    "shouting": _shouting, "symbols": _symbols, "exclamations": _exclamations,
    "same lines": _same_lines, "one word": _one_word, "word length": _word_length,
}


def order_rules(texts: DataFrame, rules: dict[str, Rule], text_col: str = "text") -> list[str]:
    """The rules' names by rejections per second on ``texts``, the highest first."""
    def measure(batches):
        for batch in batches:
            rows = [(t, _words(t)) for t in batch.column(0).to_pylist() if t]
            found = []
            for name, rule in rules.items():
                start = time.perf_counter()
                rejected = sum(rule(t, w) for t, w in rows)
                found.append((name, time.perf_counter() - start, float(rejected)))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["rule", "seconds", "rejected"])

    spent = map_arrow(texts.select(text_col), measure, "rule string, seconds double, rejected double")
    rates = spent.groupBy("rule").agg((F.sum("rejected") / F.greatest(F.sum("seconds"), F.lit(1e-9))).alias("rate"))
    rate = {r.rule: r.rate for r in rates.collect()}
    return sorted(rules, key=lambda name: -rate.get(name, 0.0))


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: dict[str, Rule] = RULES,
                min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """``docs`` with the text's statistics, ``base_failed`` (under ``min_words`` words, or a share of
    repeated words over ``max_repeated``) and ``kept`` (passes that and every rule).

    Null and empty texts have no words and fail the base check.  Repeated rows are judged alike;
    columns of these names are replaced.
    """
    ids = bounded_sample(docs.select(F.col(id_col).alias("id")).where("id is not null"), "id", SAMPLE_ROWS)
    # At most SAMPLE_ROWS ids, so the broadcast has a fixed bound.
    order = order_rules(docs.join(F.broadcast(ids.distinct()), docs[id_col] == F.col("id")), rules, text_col)
    cascade = [rules[name] for name in order]

    def judge(texts):
        rows = []
        for text in texts:
            found = statistics(text)
            failed = found[0] < min_words or found[4] > max_repeated * found[0]
            words = [] if failed else _words(text)
            rows.append((*found, failed, not failed and not any(rule(text, words) for rule in cascade)))
        return list(zip(*rows))

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return add_columns(docs, judge, [text_col], [*[(n, "bigint") for n in names], ("base_failed", "boolean"), ("kept", "boolean")])
