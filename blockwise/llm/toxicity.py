"""Toxic documents by a classifier chain.

The chain predicts toxicity categories one after another: first the kinds of abuse, which are found in
the texts labelled toxic as groups of features that occur together, in whatever language, and last the
label itself.  Each link is a linear model over the
words, beginnings and endings of words in a text, and over the probabilities that the links before
it gave.  While training, those probabilities come from models that did not see the row
(out-of-fold), so later links learn from predictions as good as they will get.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Set
from dataclasses import dataclass
from itertools import chain as joined

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.llm.rows import add_columns, bounded_sample, written

# Labelled rows that the chain is fitted on, at most.
TRAIN_ROWS = 12_000
# Features, the ones most associated with the label, and the least number of texts with one.
FEATURES, LEAST_TEXTS = 300, 4
FOLDS = 4
# Words that a worker remembers, and how long they may be; others are looked up anew.
WORDS_KEPT, LONGEST_KEPT = 1 << 18, 64
# Kinds of abuse that are told apart.
KINDS = 3

_LETTERS = re.compile(r"[^\W\d_]+")


def text_features(text: str | None) -> set[str]:
    """The distinct words in lower case, with their first four and six and last five letters."""
    return {f for w in _words(text) for f in _word_features(w)}


def _words(text: str | None) -> set[str]:
    return set(_LETTERS.findall((text or "").lower()))


def _word_features(word: str) -> tuple[str, ...]:
    return (word, word[:4] + "-", word[:6] + "-", "-" + word[-5:]) if len(word) > 4 else (word,)


class _KnownFeatures(dict):
    """The features of a word that a model knows, looked up once for each word."""

    def __init__(self, known: Set[str]):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> list[str]:
        found = [f for f in _word_features(word) if f in self.known]
        if len(self) >= WORDS_KEPT:
            self.clear()
        if len(word) <= LONGEST_KEPT:
            self[word] = found
        return found


@dataclass
class Chain:
    """Per category: weights by feature, weights of the earlier categories, and the constant."""
    names: list[str]
    weights: list[dict[str, float]]
    before: list[list[float]]
    constant: list[float]

    def known_features(self) -> _KnownFeatures:
        return _KnownFeatures(frozenset().union(*self.weights))

    def probabilities(self, text: str | None, known: _KnownFeatures) -> list[float]:
        # Sorted, so that sums do not depend on the order of a set.
        own = sorted(set(joined.from_iterable(map(known.__getitem__, _words(text)))))
        out: list[float] = []
        for weights, before, constant in zip(self.weights, self.before, self.constant):
            z = constant + sum(weights.get(f, 0.0) for f in own) + sum(map(operator.mul, before, out))
            out.append(1 / (1 + math.exp(-min(max(z, -30.0), 30.0))))
        return out


def _fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 12) -> np.ndarray:
    """Logistic regression with a constant as the last weight, by Newton's method; a step that does
    not lower the loss is halved."""
    x, w = np.hstack([x, np.ones((len(x), 1), np.float32)]), np.zeros(x.shape[1] + 1)

    def loss(w):
        z = x @ w.astype(np.float32)
        return float(np.mean(np.logaddexp(0, z) - y * z) + ridge / 2 * w @ w), z

    now, z = loss(w)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        grad = x.T @ (p - y) / len(y) + ridge * w
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + ridge * np.eye(len(w)), grad)
        after, z_after = loss(w - step)
        while after > now and np.abs(step).max() > 1e-6:
            step = step / 2
            after, z_after = loss(w - step)
        if after >= now:
            break
        w, now, z = w - step, after, z_after
    return w.astype(np.float32)


def _apply_linear(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def find_kinds(x: np.ndarray, kinds: int, starts: int = 8, steps: int = 30) -> np.ndarray:
    """The kind of each row of a 0/1 table of features, 0 for the most frequent one: k-means by the angle
    between rows, in which rare features count more, best of several starts.  -1 for rows without any."""
    some = x.any(axis=1)
    rows = x[some] * np.log1p(len(x) / np.maximum(x.sum(axis=0), 1))
    found = np.full(len(x), -1)
    if not len(rows):
        return found
    rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    rng, best = np.random.default_rng(0), (-1.0, None)
    for _ in range(starts):
        centres = rows[rng.choice(len(rows), 1)]
        while len(centres) < kinds:  # further ones far from those there are
            far = np.maximum(1 - (rows @ centres.T).max(axis=1), 1e-9)
            centres = np.vstack([centres, rows[rng.choice(len(rows), 1, p=far / far.sum())]])
        for _ in range(steps):
            own = (rows @ centres.T).argmax(axis=1)
            sums = np.array([rows[own == k].sum(axis=0) for k in range(kinds)])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        near = rows @ centres.T
        best = max(best, (float(near.max(axis=1).sum()), near.argmax(axis=1)), key=lambda b: b[0])
    order = np.argsort(-np.bincount(best[1], minlength=kinds), kind="stable")
    found[some] = np.argsort(order)[best[1]]
    return found


def fit_chain(labelled: DataFrame, text_col: str, label_col: str, id_col: str = "doc_id", kinds: int = KINDS) -> Chain:
    """Fit the chain on a bounded table of labelled texts.

    The features are chosen by a chi-square test that Spark computes; only the chosen ones' presence
    in each row comes to the driver.  Without a labelled row, or with one label only, the chain
    gives every text the share of toxic rows (0 without any).
    """
    names = [*(f"kind_{k + 1}" for k in range(kinds)), "toxic"]
    base = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    base = base.where("toxic is not null and text is not null")
    rows = add_columns(base, lambda texts: [[sorted(text_features(t)) for t in texts]], ["text"], [("features", "array<string>")])
    rows = written(rows.select("id", "features", "toxic"), "toxicity-rows")
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n or toxic in (0, n):
        rate = toxic / n if n else 0.0
        constant = float(np.log(max(rate, 1e-9) / max(1 - rate, 1e-9)))
        return Chain(names, [{} for _ in names], [[0.0] * k for k in range(len(names))], [constant] * len(names))
    counts = rows.select(F.explode("features").alias("f"), "toxic").groupBy("f").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    gap = F.col("toxic") * n - F.col("n") * toxic
    chi = gap * gap / (F.col("n") * (n - F.col("n") + 1.0))
    chosen = sorted(counts.where(F.col("n") >= LEAST_TEXTS).select("f", (gap > 0).alias("abusive"), chi.alias("chi"))
                    .orderBy(F.desc("chi"), "f").limit(FEATURES).collect())
    index = {r.f: k for k, r in enumerate(chosen)}
    place = add_columns(rows, lambda lists: [[[index[f] for f in own if f in index] for own in lists]], ["features"], [("features", "array<int>")])
    got = place.toPandas().sort_values(["id", "toxic"], ignore_index=True)
    x = np.zeros((len(got), len(chosen)), np.float32)
    for k, own in enumerate(got["features"]):
        x[k, own] = 1
    label = got["toxic"].to_numpy()
    kind = np.full(len(got), -1)
    kind[label == 1] = find_kinds(x[label == 1][:, [r.abusive for r in chosen]], kinds)
    fold = np.arange(len(got)) % FOLDS
    weights, before, constant = [], [], []
    for y in [*((kind == k).astype(np.float32) for k in range(kinds)), label.astype(np.float32)]:
        w = _fit_linear(x, y)
        weights.append({r.f: float(v) for r, v in zip(chosen, w)})
        before.append(w[len(chosen):-1].tolist())
        constant.append(float(w[-1]))
        unseen = np.zeros(len(y), np.float32)
        for k in range(FOLDS):
            unseen[fold == k] = _apply_linear(x[fold == k], _fit_linear(x[fold != k], y[fold != k]))
        x = np.hstack([x, unseen[:, None]])
    return Chain(names, weights, before, constant)


def score_toxicity(docs: DataFrame, labels: DataFrame, labelled_docs: DataFrame | None = None, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``toxicity`` (a probability per kind of abuse, and of the label) and ``is_toxic`` (the last one is
    over ``threshold``).

    The chain learns from at most ``TRAIN_ROWS`` rows of ``labels``, joined to the texts of
    ``labelled_docs`` (by default ``docs``); of rows that share an id, one text counts.  Null labels are left out.  Null and empty texts have
    no features and are not toxic unless most labelled texts are.  Repeated rows score alike.
    Columns of these names are replaced.
    """
    source = (docs if labelled_docs is None else labelled_docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = bounded_sample(labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, label_col), id_col, TRAIN_ROWS)
    # At most TRAIN_ROWS ids and labels, so the broadcast has a fixed bound.
    sample = source.join(F.broadcast(chosen.select(F.col(id_col).alias("key"), F.col(label_col).alias("label"))), F.col("id") == F.col("key"))
    # One text for each id and label: an id repeated in very many rows must not break the bound.
    sample = sample.groupBy("id", "label").agg(F.min("text").alias("text"))
    chain = fit_chain(sample, "text", "label", "id")
    names = ",".join(f"{c}:double" for c in chain.names)

    known = chain.known_features()

    def judge(texts):
        found = [chain.probabilities(t, known) for t in texts]
        return [[dict(zip(chain.names, p)) for p in found], [p[-1] > threshold for p in found]]

    return add_columns(docs, judge, [text_col], [("toxicity", f"struct<{names}>"), ("is_toxic", "boolean")])
