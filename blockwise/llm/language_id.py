"""Language identification, word by word, with a linear-chain conditional random field.

Each word gets a score per language from its beginning, its ending, its letter triples and, if it is
frequent, the word itself.  Learned transition scores tell how likely the language is to change from
one word to the next.  Forward-backward then gives every word's probabilities given its whole
line, so text that switches languages is labelled in parts.
"""

from __future__ import annotations

import re
import uuid
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.llm.rows import add_columns, bounded_sample

# Documents that the field is fitted on, at most, and passes over them.
TRAIN_ROWS, STEPS = 1500, 30
# Slots for hashed features; frequent words have their own.
SLOTS = 1 << 17
LEXICON_COUNT = 20
# Words whose scores a worker keeps; then it starts afresh.
WORDS_KEPT = 1 << 20

_LETTERS = re.compile(r"[^\W\d_]+")


def word_features(word: str, lexicon: frozenset[str]) -> list[int]:
    """Hashed affixes and letter triples of a word, and the word if it is in the lexicon."""
    w = f"<{word}>"
    names = [w[:3], w[:4], w[-3:], w[-4:], *(w[k:k + 3] for k in range(1, len(w) - 3))]
    if word in lexicon:
        names.append("=" + word)
    return [zlib.crc32(f"{k if k < 4 else 4}{n}".encode("utf-8", "surrogatepass")) % SLOTS for k, n in enumerate(names)]


def _layout(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences by falling length: their first positions, and how many have a t-th word."""
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    falling = sizes[order]
    alive = np.searchsorted(-falling, -np.arange(1, (falling[0] if len(falling) else 0) + 1), side="right")
    return starts, falling, alive


def forward_backward(score: np.ndarray, sizes: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's label, and the expected number of each transition.  ``score``
    holds the words of all sequences one after another, ``sizes`` the sequences' lengths."""
    emit = np.exp(score - score.max(axis=1, keepdims=True))
    moves = np.exp(change)
    starts, _, alive = _layout(sizes)
    ahead, back = emit.copy(), np.ones_like(emit)
    for t, n in enumerate(alive.tolist()):
        at = starts[:n] + t
        if t:
            ahead[at] *= ahead[at - 1] @ moves
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    counts = np.zeros_like(change)
    for t in range(len(alive) - 2, -1, -1):
        at = starts[:alive[t + 1]] + t
        later = emit[at + 1] * back[at + 1]
        back[at] = later @ moves.T
        back[at] /= back[at].sum(axis=1, keepdims=True)
        mass = np.einsum("ni,ij,nj->n", ahead[at], moves, later)
        counts += moves * ((ahead[at] / mass[:, None]).T @ later)
    both = ahead * back
    return both / both.sum(axis=1, keepdims=True), counts


@dataclass
class Field:
    """A fitted field.  Scores of words seen before are kept per worker."""
    languages: list[str]
    weights: np.ndarray
    change: np.ndarray
    lexicon: frozenset[str]
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def word_scores(self, words: list[str]) -> np.ndarray:
        lists = [word_features(w, self.lexicon) for w in words]
        flat, sizes = np.array([f for own in lists for f in own], np.int64), np.array([len(own) for own in lists])
        return np.add.reduceat(self.weights[flat], np.cumsum(sizes) - sizes)


class _Known:
    """The words that a worker has scored."""

    def __init__(self, model: Field):
        self.model, self.index, self.scores, self.used = model, {}, np.zeros((1 << 12, len(model.languages)), np.float32), 0

    def rows(self, words: list[str]) -> np.ndarray:
        get = self.index.get
        found = [get(w, -1) for w in words]
        at = np.array(found, np.int64)
        missing = np.flatnonzero(at < 0).tolist()
        if missing:
            new = list(dict.fromkeys([words[k] for k in missing]))
            while self.used + len(new) > len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.scores[self.used:self.used + len(new)] = self.model.word_scores(new)
            self.index.update(zip(new, range(self.used, self.used + len(new))))
            self.used += len(new)
            at[missing] = [self.index[words[k]] for k in missing]
        return self.scores[at]


_known: dict[str, _Known] = {}


def _worker_words(model: Field) -> _Known:
    if model.name not in _known or _known[model.name].used > WORDS_KEPT:
        _known.clear()
        _known[model.name] = _Known(model)
    return _known[model.name]


def _words(line: str) -> list[str]:
    """Runs of letters.  The pattern also takes numerals such as a half or a Roman four for letters."""
    found = _LETTERS.findall(line)
    if all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def split_lines(text: str | None) -> list[list[str]]:
    """The words of each line that has any, in lower case."""
    return [w for w in map(_words, (text or "").lower().split("\n")) if w]


def fit_field(rows: list[tuple[str, str]], seed: int = 0) -> Field:
    """Fit on (text, language) rows.  Halves of lines from different rows are also joined, so that
    the field sees changes of language."""
    languages = sorted({lang for _, lang in rows})
    rng = np.random.default_rng(seed)
    lines = [(line, languages.index(lang)) for text, lang in rows for line in split_lines(text)]
    other = rng.permutation(len(lines)) if lines else []
    sequences = [[(line, y)] if k % 4 else [(line[:len(line) // 2], y), (lines[o][0][len(lines[o][0]) // 2:], lines[o][1])]
                 for k, ((line, y), o) in enumerate(zip(lines, other))]
    index: dict[str, int] = {}
    words = np.array([index.setdefault(w, len(index)) for s in sequences for part, _ in s for w in part], np.int64)
    labels = np.array([y for s in sequences for part, y in s for _ in part], np.int64)
    sizes = np.array([sum(len(part) for part, _ in s) for s in sequences], np.int64)
    sizes = sizes[sizes > 0]
    count, n = np.bincount(words, minlength=len(index)), len(languages)
    lexicon = frozenset(w for w, k in index.items() if count[k] >= LEXICON_COUNT)
    model = Field(languages, np.zeros((SLOTS, n), np.float32), np.zeros((n, n)), lexicon)
    if n < 2 or not len(words):
        return model
    lists = [word_features(w, lexicon) for w in index]
    flat, width = np.array([f for own in lists for f in own], np.int64), np.array([len(own) for own in lists])
    first, owner = np.cumsum(width) - width, np.repeat(np.arange(len(lists)), width)
    truth, ends = np.eye(n)[labels], np.cumsum(sizes)
    inside = np.ones(len(words), bool)
    inside[ends - 1] = False
    seen = np.zeros((n, n))
    np.add.at(seen, (labels[:-1][inside[:-1]], labels[1:][inside[:-1]]), 1)
    square, turned = np.full((SLOTS, n), 1e-8), np.full((n, n), 1e-8)
    for _ in range(STEPS):
        score = np.add.reduceat(model.weights[flat], first)[words]
        found, moves = forward_backward(score, sizes, model.change)
        miss = truth - found
        by_word = np.column_stack([np.bincount(words, miss[:, k], len(index)) for k in range(n)])
        grad = np.column_stack([np.bincount(flat, by_word[owner, k], SLOTS) for k in range(n)]) / len(words) - 1e-6 * model.weights
        square += grad * grad
        model.weights += (0.3 * grad / np.sqrt(square)).astype(np.float32)
        turn = (seen - moves) / len(words) - 1e-4 * model.change
        turned += turn * turn
        model.change += 0.3 * turn / np.sqrt(turned)
    return model


def label_words(model: Field, texts: list[str | None]) -> tuple[list[list[list[str]]], np.ndarray]:
    """The words of each text's lines, and the probabilities of every word's language."""
    lines = [split_lines(t) for t in texts]
    words = [w for own in lines for line in own for w in line]
    if not words:
        return lines, np.zeros((0, len(model.languages)))
    sizes = np.array([len(line) for own in lines for line in own])
    return lines, forward_backward(_worker_words(model).rows(words).astype(np.float64), sizes, model.change)[0]


def identify_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                      train_where: F.Column | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, the language with the largest share of the words, ``score``, that
    share, and ``lang_shares``, the share of every learned language.

    The field learns from at most ``TRAIN_ROWS`` rows of ``docs`` with a text and a language that
    satisfy ``train_where``; of rows that share an id, one counts.  A text without a letter, null and empty ones too, gets ``und`` with
    score 0, as does every text if nothing can be learned.  Repeated rows are labelled alike;
    columns of these names are replaced.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
    known = known if train_where is None else known.where(train_where)
    ids = bounded_sample(known.select(F.col(id_col).alias("key")), "key", TRAIN_ROWS).distinct()
    # At most TRAIN_ROWS ids, so the broadcast has a fixed bound.
    rows = known.join(F.broadcast(ids), known[id_col] == F.col("key")).select("key", F.struct(F.col(text_col).alias("t"), F.col(lang_col).alias("l")).alias("own"))
    # One text for each id: an id repeated in very many rows must not break the bound.
    rows = rows.groupBy("key").agg(F.min("own").alias("own")).select("key", "own.*")
    model = fit_field([(r.t, r.l) for r in rows.orderBy("key").collect()])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts):
        model = shared.value
        lines, found = label_words(model, texts)
        made, at = [], 0
        for own in lines:
            n = sum(map(len, own))
            share = found[at:at + n].mean(axis=0) if n and model.languages else None
            at += n
            if share is None:
                made.append(("und", 0.0, {}))
            else:
                best = int(share.argmax())
                made.append((model.languages[best], float(min(share[best], 1.0)), dict(zip(model.languages, share.tolist()))))
        pred, score, shares = zip(*made)
        return [pred, score, pa.array([list(s.items()) for s in shares], pa.map_(pa.string(), pa.float64()))]

    return add_columns(docs, judge, [text_col], [("lang_pred", "string"), ("score", "double"), ("lang_shares", "map<string,double>")], slice_rows=1000)
