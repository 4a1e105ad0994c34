"""SentencePiece encoding with sampled segmentations, and decoding.

A text's possible segmentations into vocabulary pieces form a lattice.  Its k samples without
replacement are the k segmentations with the largest log-probability plus Gumbel noise.  They are
found best-first, without listing the others: a queue holds sets of segmentations (all those that
leave a sampled path at one node), each with the largest perturbed score in the set, drawn from its
total mass.  That score is exact, so the set on top of the queue holds the next sample.

No piece crosses the start of a word, so each word's part of the lattice is built once and kept.
All random numbers come from the row's key, so a row gets the same samples wherever it is
processed.
"""

from __future__ import annotations

import heapq
import math
import re
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame

from blockwise.llm.rows import add_columns

# Segmentations drawn per text.
SAMPLES = 2
# Lattice edges that a worker keeps; then it starts afresh.
EDGES_KEPT = 3 << 21
# A node whose share of the probability is below e to this power cannot be drawn in doubles.
LEAST_MASS = -45.0

_UNIT = re.compile(r" ( *[^ ]*)")


def _words(text: str) -> list[str]:
    """The words of a text, each without the one space before it (the text's start counts as one).
    Further spaces stay with the word that follows."""
    return text.split(" ") if "  " not in " " + text else _UNIT.findall(" " + text)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id with a space for the word mark, their log-probabilities, the ids of the 256
    byte pieces, and which ids are ordinary pieces."""
    name: str
    pieces: list[bytes]
    log_prob: np.ndarray
    byte_ids: list[int]
    ordinary: np.ndarray


def load_vocabulary(path: str, sharpness: float = 1.0) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    A unigram model brings log-probabilities.  A BPE model only ranks its pieces (scores 0, -1, -2
    and so on); there a piece's probability follows its rank by Zipf's law.  ``sharpness`` below 1
    makes the samples more even.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    is_byte = np.array([model.is_byte(i) for i in ids])
    ordinary = ~is_byte & ~np.array([model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids])
    if is_byte.sum() != 256:
        raise ValueError("the model has no byte pieces, so not every text can be encoded")
    texts = [model.id_to_piece(i) for i in ids]
    if any(re.search("[^▁]▁", t) for t, own in zip(texts, ordinary) if own):
        raise ValueError("the model has pieces that cross the start of a word")
    scores = np.array([model.get_score(i) for i in ids])
    own = scores[ordinary]
    if (own == np.round(own)).all():
        scores = -np.log(1 + np.clip(-scores, 0, len(scores)))
        scores -= np.log(np.exp(scores[ordinary]).sum())
    scores = np.where(ordinary, scores, scores[ordinary].min()) * sharpness
    bytes_in_order = np.flatnonzero(is_byte)
    pieces = [bytes([int(t[1:-1], 16)]) if b else t.replace("▁", " ").encode() if o else b""
              for t, b, o in zip(texts, is_byte, ordinary)]
    byte_ids = [0] * 256
    for i in bytes_in_order:
        byte_ids[pieces[i][0]] = int(i)
    return Vocabulary(uuid.uuid4().hex, pieces, scores, byte_ids, ordinary)


_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit keys."""
    return ((_mix(x) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


class Lattice:
    """The lattices of all words seen so far, as flat arrays.  A node is a place between two
    characters of a word; its edges are the pieces that start there, the longest first."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # By length: hashes of all beginnings of pieces, with the piece's id where it is whole.
        by_length: dict[int, dict[int, int]] = {}
        for i in np.flatnonzero(vocabulary.ordinary):
            text, h = vocabulary.pieces[i].decode(), 0
            for n, c in enumerate(text, 1):
                h = (h * int(_BASE) + ord(c) + 1) % 2 ** 64
                by_length.setdefault(n, {}).setdefault(h, -1)
            by_length[len(text)][h] = int(i)
        self.longest = max(by_length)
        self.known = {n: tuple(np.array(x, t) for x, t in zip(zip(*sorted(v.items())), (np.uint64, np.int64))) for n, v in by_length.items()}
        self.clear()

    def clear(self) -> None:
        self.words: dict[str, int] = {}
        self.nodes = self.edges = 0
        room = EDGES_KEPT + (1 << 16)
        self.first = np.zeros(room, np.int32)  # of a node: its first edge
        self.cumulative = np.zeros(room, np.float32)  # of an edge: probability of it and those before it at the node
        self.log_share = np.zeros(room, np.float32)  # log-probability of the edge at its node
        self.piece = np.zeros(room, np.int32)  # an id, or minus a character that becomes bytes
        self.to = np.zeros(room, np.int32)  # the next node, or -1 at the end of the word

    def starts(self, units: list[str]) -> np.ndarray:
        """The first node of each word; new words are added."""
        get = self.words.get
        found = [get(u, -1) for u in units]
        nodes = np.array(found, np.int64)
        missing = np.flatnonzero(nodes < 0).tolist()
        if missing:
            new = list(dict.fromkeys([units[k] for k in missing]))
            for k in range(0, len(new), 4096):
                self._learn(new[k:k + 4096])
            nodes[missing] = [self.words[units[k]] for k in missing]
        return nodes

    def _learn(self, words: list[str]) -> None:
        units = [" " + w for w in words]
        code = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        size = np.fromiter(map(len, units), np.int64, len(units))
        left, n = np.repeat(np.cumsum(size), size) - np.arange(len(code)), len(code)
        found: list[tuple] = []  # per length: where such pieces start, their ids and log-probabilities
        h = np.zeros(n, np.uint64)
        at = np.arange(n)
        for length in range(1, self.longest + 1):
            at = at[left[at] >= length]
            if not len(at):
                break
            h[at] = h[at] * _BASE + (code[at + length - 1] + 1).astype(np.uint64)
            hashes, ids = self.known[length]
            where = np.minimum(np.searchsorted(hashes, h[at]), len(hashes) - 1)
            begins = hashes[where] == h[at]
            at, own = at[begins], ids[where[begins]]
            whole = own >= 0
            found.append((at[whole], np.full(int(whole.sum()), length), own[whole], self.vocabulary.log_prob[own[whole]]))
        # A character without a piece of its own becomes its bytes.
        other = np.ones(n, bool)
        other[found[0][0]] = False
        other = np.flatnonzero(other)
        byte = self.vocabulary.byte_ids
        width = 1 + (code[other] > 0x7F) + (code[other] > 0x7FF) + (code[other] > 0xFFFF)
        as_bytes = np.array([byte[c] if c < 128 else -c for c in code[other].tolist()], np.int64)
        found.insert(1, (other, np.ones(len(other), np.int64), as_bytes, self.vocabulary.log_prob[byte[0]] * width))
        start, length, piece, score = (np.concatenate(x) for x in zip(*found[::-1]))
        order = np.argsort(start, kind="stable")
        start, length, piece, score = start[order], length[order], piece[order], score[order]
        inside = length < left[start]
        # From the ends of the words backwards: the log of the mass from a node to its word's end.
        total = np.zeros(n + self.longest + 1)
        order = np.argsort(np.minimum(left[start], 32767).astype(np.int16) if left.max() < 32767 else left[start], kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(left[start[order]])) + 1):
            value = score[own] + np.where(inside[own], total[start[own] + length[own]], 0.0)
            first = np.flatnonzero(np.diff(start[own], prepend=-1))
            top = np.maximum.reduceat(value, first)
            spread = np.exp(value - np.repeat(top, np.diff(first, append=len(own))))
            total[start[own[first]]] = top + np.log(np.add.reduceat(spread, first))
        share = score + np.where(inside, total[start + length], 0.0) - total[start]
        count = np.bincount(start, minlength=n)
        first = np.cumsum(count) - count
        sums = np.cumsum(np.exp(share))
        cumulative = sums - np.concatenate([[0.0], sums])[first][start]
        cumulative[first + count - 1] = 2.0  # whatever the rounding, the last edge is taken at the latest
        e, v = self.edges, len(share)
        if e + v > len(self.to) or self.nodes + n > len(self.first):  # one very long word
            for name in ("first", "cumulative", "log_share", "piece", "to"):
                old = getattr(self, name)
                setattr(self, name, np.concatenate([old, np.zeros(max(v, n), old.dtype)]))
        self.first[self.nodes:self.nodes + n] = e + first
        self.cumulative[e:e + v], self.log_share[e:e + v], self.piece[e:e + v] = cumulative, share, piece
        self.to[e:e + v] = np.where(inside, self.nodes + start + length, -1)
        self.words.update(zip(words, (self.nodes + np.cumsum(size) - size).tolist()))
        self.nodes, self.edges = self.nodes + n, e + v

    def walk(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to the end of its word: all edges in order, and how many
        each path has.  ``keys`` seed the paths."""
        active, at, taken = np.arange(len(nodes)), nodes, []
        count = np.zeros(len(nodes), np.int64)
        while len(active):
            u = _uniform(keys[active] + np.uint64((len(taken) + 1) * int(_BASE) % 2 ** 64))
            edge = self.first[at]
            low = np.flatnonzero(u >= self.cumulative[edge])
            while len(low):
                edge[low] += 1
                low = low[u[low] >= self.cumulative[edge[low]]]
            taken.append((active, edge))
            count[active] += 1
            at = self.to[edge]
            more = at >= 0
            active, at = active[more], at[more]
        offset, out = np.cumsum(count) - count, np.empty(int(count.sum()), np.int64)
        for k, (who, edge) in enumerate(taken):
            out[offset[who] + k] = edge
        return out, count

    def edges_of(self, edge: int) -> range:
        """All edges of the node at which ``edge`` starts."""
        a = b = edge
        while self.cumulative[b] != 2.0:
            b += 1
        while a > 0 and self.cumulative[a - 1] != 2.0:
            a -= 1
        return range(a, b + 1)


_DRAW = 0xD1342543DE82EF95


class _Search:
    """The queue of one text.  ``nodes`` are its words' first nodes, ``key`` seeds its draws; no
    more than ``most`` sets are ever taken from the queue or looked at."""

    def __init__(self, lattice: Lattice, nodes: np.ndarray, key: int, most: int):
        self.lattice, self.nodes, self.key, self.draws, self.most = lattice, nodes, key, 0, most
        self.paths: list[np.ndarray] = []
        self.words: list[np.ndarray] = []  # per path: the word of each edge
        self.queue: list[tuple] = []
        self.bound = -math.log(-math.log(self.draw(1)[0]))  # the largest perturbed score of all
        self.prefix: tuple = (0, -1, 0, (), self.nodes, 0)

    def draw(self, n: int) -> np.ndarray:
        """The next ``n`` random numbers of this text."""
        first = np.uint64((self.key + self.draws * _DRAW) % 2 ** 64)
        self.draws += n
        return _uniform(first + np.arange(n, dtype=np.uint64) * np.uint64(_DRAW))

    def branch(self) -> bool:
        """Take the next set from the queue and choose the edge with which its sample leaves the
        path that the set was split from.  False if nothing is left."""
        if not self.queue:
            return False
        score, path, at, gone = heapq.heappop(self.queue)
        self.bound, lattice = -score, self.lattice
        free = [e for e in lattice.edges_of(int(self.paths[path][at])) if e not in gone]
        shares = np.cumsum(np.exp(lattice.log_share[free]))
        edge = free[min(int(np.searchsorted(shares, self.draw(1)[0] * shares[-1], side="right")), len(free) - 1)]
        word, to = int(self.words[path][at]), int(lattice.to[edge])
        rest = self.nodes[word + 1:]
        self.prefix = (path, edge, at, gone, np.concatenate([[to], rest]) if to >= 0 else rest, word if to >= 0 else word + 1)
        return True

    def finish(self, edges: np.ndarray, count: np.ndarray) -> None:
        """Complete the sample with the edges after the branch, and queue the sets of segmentations
        that leave it at each later node."""
        path, edge, at, gone, nodes, word = self.prefix
        words = np.repeat(np.arange(word, word + len(nodes)), count)
        if edge >= 0:
            own = int(self.words[path][at])
            edges = np.concatenate([self.paths[path][:at], [edge], edges])
            words = np.concatenate([self.words[path][:at], [own], words])
        self.paths.append(edges)
        self.words.append(words)
        share = self.lattice.log_share[edges].astype(np.float64)
        before = np.cumsum(share) - share
        end = int(np.searchsorted(-before, -LEAST_MASS))
        left = -np.expm1(share[at:end])
        if gone and len(left):
            gone = (*gone, int(edges[at]))
            free = [e for e in self.lattice.edges_of(gone[0]) if e not in gone]
            left[0] = np.exp(self.lattice.log_share[free].astype(np.float64)).sum()
        mass = before[at:end] + np.log(np.maximum(left, 1e-300))
        score = -np.logaddexp(-self.bound, np.log(-np.log(self.draw(len(left)))) - mass)
        score[left <= 0] = -np.inf
        for k in np.argsort(-score)[:self.most].tolist():
            if score[k] > -np.inf:
                heapq.heappush(self.queue, (-float(score[k]), len(self.paths) - 1, at + k, gone if gone and k == 0 else (int(edges[at + k]),)))


_lattices: dict[str, Lattice] = {}


def _lattice(vocabulary: Vocabulary) -> Lattice:
    """One lattice per Python worker."""
    if vocabulary.name not in _lattices:
        _lattices.clear()
        _lattices[vocabulary.name] = Lattice(vocabulary)
    return _lattices[vocabulary.name]


def _ids(lattice: Lattice, edges: np.ndarray) -> np.ndarray:
    ids = lattice.piece[edges]
    if len(ids) and ids.min() < 0:
        byte = lattice.vocabulary.byte_ids
        ids = np.array([x for i in ids.tolist() for x in ([i] if i >= 0 else [byte[b] for b in chr(-i).encode("utf-8", "surrogatepass")])], np.int32)
    return ids


def sample_segmentations(lattice: Lattice, keys: list, texts: list[str | None], samples: int, seed: int = 0) -> list[list[tuple]]:
    """Per text up to ``samples`` different segmentations (ids, log-probability, log of the
    inclusion probability), the best perturbed score first."""
    if lattice.edges > EDGES_KEPT:
        lattice.clear()
    units = [_words(text) if text else [] for text in texts]
    nodes, ends = lattice.starts([u for own in units for u in own]), np.cumsum([len(own) for own in units]).tolist()
    searches = [_Search(lattice, nodes[b - len(own):b], xxhash.xxh64_intdigest(str(key), seed), samples) if own else None
                for key, own, b in zip(keys, units, ends)]
    active = [s for s in searches if s]
    for turn in range(samples):
        if turn:
            active = [s for s in active if s.branch()]
        if not active:
            break
        nodes = [s.prefix[4] for s in active]
        sizes = [len(x) for x in nodes]
        seeds = np.repeat(np.array([s.key for s in active], np.uint64), sizes)
        place = np.concatenate([np.arange(n) for n in sizes]).astype(np.uint64)
        edges, count = lattice.walk(np.concatenate(nodes), _mix(seeds + (place + np.uint64(turn << 40)) * np.uint64(0xA24BAED4963EE407)))
        word_ends = np.cumsum(sizes)
        edge_ends = np.concatenate([[0], np.cumsum(count)])[word_ends]
        a = w = 0
        for s, b, v in zip(active, edge_ends.tolist(), word_ends.tolist()):
            s.finish(edges[a:b], count[w:v])
            a, w = b, v
    return [_results(lattice, s) if s else [] for s in searches]


def _results(lattice: Lattice, search: _Search) -> list[tuple]:
    limit = -search.queue[0][0] if search.queue else -math.inf  # the best score that was not sampled
    out = []
    for path in search.paths:
        log_prob = float(lattice.log_share[path].sum(dtype=np.float64))
        gap = log_prob - limit
        inclusion = gap if gap < -30 else math.log(-math.expm1(-math.exp(min(gap, 700.0))))
        out.append((_ids(lattice, path), log_prob, inclusion))
    return out


def decode_ids(vocabulary: Vocabulary, ids: list[int]) -> str:
    """The text of a sequence of piece ids."""
    pieces = vocabulary.pieces
    return b"".join([pieces[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text",
           samples: int = SAMPLES, seed: int = 0) -> DataFrame:
    """``docs`` with ``segmentations``: an array of up to ``samples`` different segmentations of
    the whole text, each with its piece ``ids``, ``log_prob`` (of the segmentation, given the
    text), ``log_inclusion`` (log of the probability that a draw like this one includes it) and
    ``decodes`` (its ids decode to the text again).

    A text with fewer segmentations gets all it has.  An empty text has none: an empty array; a
    null text gives null.  Rows equal in key and text get equal samples.  A column of that name is
    replaced.
    """
    kind = "array<struct<ids:array<int>,log_prob:double,log_inclusion:double,decodes:boolean>>"

    def sample(keys, texts):
        found = sample_segmentations(_lattice(vocabulary), keys, texts, samples, seed)
        every = [(*x, text) for own, text in zip(found, texts) for x in own]
        ids = [x[0] for x in every]
        flat = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32), pa.int32())
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), flat)
        same = pa.array([decode_ids(vocabulary, x[0].tolist()) == x[3] for x in every], pa.bool_())
        each = pa.StructArray.from_arrays([lists, pa.array([x[1] for x in every], pa.float64()), pa.array([x[2] for x in every], pa.float64()), same],
                                          names=["ids", "log_prob", "log_inclusion", "decodes"])
        ends = np.cumsum([0, *map(len, found)]).tolist()
        starts = pa.array([None if t is None else a for a, t in zip(ends, texts)] + [ends[-1]], pa.int32())
        return [pa.ListArray.from_arrays(starts, each)]

    return add_columns(docs, sample, [id_col, text_col], [("segmentations", kind)], slice_rows=128)


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``df`` with the text of the piece ids in ``ids_col``, as ``text_col``; null for null."""
    return add_columns(df, lambda lists: [[None if x is None else decode_ids(vocabulary, x) for x in lists]], [ids_col], [(text_col, "string")])
