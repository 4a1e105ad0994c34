"""Text quality by attention-based multiple-instance learning.

Only whole documents are labelled, while what makes them good or bad may stand in one passage.  So
every passage of 50 words is encoded by itself, a gated attention layer learns from the document
labels how much each passage counts, and the weighted mean of the passages is scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.llm.rows import add_columns, bounded_sample

# Labelled documents that the model is fitted on, at most.
TRAIN_ROWS = 6000
# Passages of one document that the model is fitted on, at most, evenly spread over it; all are scored.
TRAIN_PASSAGES = 256
PASSAGE_WORDS = 50
HIDDEN, STEPS = 12, 250

# Characters told apart: kinds of bytes by number, and 0 for all others.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", ".,;:?", "!", "|", "#", "*", "$", "%", "&", "<>{}[]\\^~=_@", "()'\"-/"]
_KIND = np.zeros(256, np.int64)
for _k, _chars in enumerate(_KINDS):
    _KIND[list(_chars.encode())] = _k + 1
_KIND[128:] = len(_KINDS) + 1
# Letter pairs are dealt into so many groups, by a fixed rule; pairs with another character into none.
PAIRS = 64
_LETTER = np.zeros(256, np.int64)
for _k, _letter in enumerate(b"abcdefghijklmnopqrstuvwxyz"):
    _LETTER[[_letter, _letter - 32]] = _k + 1
_LETTER[128:] = np.arange(27, 155)
_PAIR = (_LETTER[:, None] * 2_654_435_761 + _LETTER * 40_503 >> 7) % PAIRS + 1
_PAIR = np.where((_LETTER[:, None] > 0) & (_LETTER > 0), _PAIR, 0)
WIDTH = len(_KINDS) + 2 + PAIRS + 3


def encode_passages(text: str | None) -> np.ndarray:
    """One row per passage: the share of each kind of character and of each group of letter pairs, which
    follow the words and the language; the share of different words, the mean word length and the log of
    the number of words.  A text without words is one passage of
    zeros."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.zeros((1, WIDTH), np.float32)
    starts = range(0, len(words), PASSAGE_WORDS)
    parts = [words[k:k + PASSAGE_WORDS] for k in starts]
    n = np.array([len(p) for p in parts])
    size = np.add.reduceat(np.fromiter(map(len, words), np.int64, len(words)) + 1, list(starts))
    chars = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    passage = np.repeat(np.arange(len(n)), size)

    def shares(found: np.ndarray, kinds: int) -> np.ndarray:
        count = np.bincount(passage[:len(found)] * kinds + found, minlength=len(n) * kinds)
        return count.reshape(-1, kinds) / size[:, None]

    distinct = np.array([len(set(p)) for p in parts]) / n
    pairs = shares(_PAIR[chars[:-1], chars[1:]], PAIRS + 1)[:, 1:]
    return np.column_stack([shares(_KIND[chars], len(_KINDS) + 2), pairs, distinct, size / n / 10, np.log(n)]).astype(np.float32)


def _encode_for_fit(text: str) -> np.ndarray:
    passages = encode_passages(text)
    return passages[np.linspace(0, len(passages) - 1, min(len(passages), TRAIN_PASSAGES)).astype(int)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention over a document's passages, and a linear score."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        new = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.mean, self.scale = np.zeros(WIDTH), np.ones(WIDTH)
        self.p = {"W": new(WIDTH, HIDDEN), "b": np.zeros(HIDDEN), "V": new(HIDDEN, HIDDEN), "U": new(HIDDEN, HIDDEN),
                  "w": new(HIDDEN), "c": new(HIDDEN), "d": np.zeros(1)}

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict:
        p, count = self.p, np.diff(first, append=len(x))
        doc = np.repeat(np.arange(len(first)), count)
        h = np.tanh(x @ p["W"] + p["b"])
        t, s = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        e = (t * s) @ p["w"]
        e = np.exp(e - np.maximum.reduceat(e, first)[doc])
        a = e / np.add.reduceat(e, first)[doc]
        z = np.add.reduceat(a[:, None] * h, first)
        return {"doc": doc, "h": h, "t": t, "s": s, "a": a, "z": z, "y": _sigmoid(z @ p["c"] + p["d"][0])}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray) -> AttentionModel:
        """Adam on the log-loss of the documents."""
        x, first = np.concatenate(bags).astype(float), np.cumsum([0, *map(len, bags)])[:-1]
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x, p = (x - self.mean) / self.scale, self.p
        m, v = ({k: np.zeros_like(a) for k, a in p.items()} for _ in range(2))
        for step in range(1, STEPS + 1):
            f = self._forward(x, first)
            doc, h, t, s, a = f["doc"], f["h"], f["t"], f["s"], f["a"]
            out = (f["y"] - labels) / len(labels)
            back = out[doc, None] * p["c"]
            pull = (h * back).sum(axis=1)
            de = a * (pull - np.add.reduceat(a * pull, first)[doc])
            gate = de[:, None] * p["w"]
            dt, ds = gate * s * (1 - t * t), gate * t * s * (1 - s)
            dh = (a[:, None] * back + dt @ p["V"].T + ds @ p["U"].T) * (1 - h * h)
            grad = {"W": x.T @ dh, "b": dh.sum(axis=0), "V": h.T @ dt, "U": h.T @ ds, "w": (t * s).T @ de, "c": f["z"].T @ out, "d": out.sum(keepdims=True)}
            for k in p:
                g = grad[k] + 1e-4 * p[k]
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                p[k] -= 0.03 * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-8)
        return self

    def score(self, texts: list[str | None]) -> np.ndarray:
        bags = [encode_passages(t) for t in texts]
        x = (np.concatenate(bags) - self.mean) / self.scale
        return self._forward(x, np.cumsum([0, *map(len, bags)])[:-1])["y"]


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", train_where: F.Column | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that a text's label is 1.

    The model learns from at most ``TRAIN_ROWS`` rows of ``labels`` (id, label) that satisfy
    ``train_where`` and have a text in ``docs``, and from ``TRAIN_PASSAGES`` passages of each; of rows that
    share an id, one text counts.
    Null labels and texts are left out of the fit; without any label every text scores 0.5.  Null and empty texts are scored as one empty passage.
    Repeated rows score alike; a column named ``score`` is replaced.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known if train_where is None else known.where(train_where)
    chosen = bounded_sample(known.select(F.col(id_col).alias("key"), F.col(label_col).alias("label")), "key", TRAIN_ROWS)
    # At most TRAIN_ROWS ids and labels, so the broadcast has a fixed bound.
    rows = docs.where(F.col(text_col).isNotNull()).join(F.broadcast(chosen), docs[id_col] == F.col("key"))
    # One text for each id and label: an id repeated in very many rows must not break the bound.
    rows = rows.groupBy("key", "label").agg(F.min(F.col(text_col)).alias("text"))
    encoded = add_columns(rows,
                          lambda texts: [pa.array([_encode_for_fit(t).tobytes() for t in texts], pa.binary())], ["text"], [("passages", "binary")])
    got = encoded.select("key", "label", "passages").orderBy("key", "passages").toPandas()
    model = AttentionModel()
    if len(got):
        model.fit([np.frombuffer(b, np.float32).reshape(-1, WIDTH) for b in got["passages"]], got["label"].to_numpy(float))
    else:
        model.p["c"][:] = 0
    return add_columns(docs, lambda texts: [pa.array(model.score(texts), pa.float64())], [text_col], [("score", "double")])
