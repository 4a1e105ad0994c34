"""Benchmark decontamination: finds test questions and answers inside documents.

The items' word windows go into one Aho-Corasick automaton, which reads each document once and
reports every window in it.  Text and items are normalised alike: ASCII letters in lower case,
words made of ASCII letters, digits and all characters beyond ASCII.  Hits are mapped back to
character offsets of the original text.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from bisect import bisect_right

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.llm.rows import add_columns

WINDOW = 13
# Bytes of item text in one automaton; its nodes take up to about 600 times that in each task.
# A larger benchmark is split over several automata, all applied in the same pass over the rows.
ITEM_BYTES = 1 << 19

# Words in the original text, so with capitals.
_WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
# Every ASCII byte that is no letter or digit becomes a space; bytes beyond ASCII stay.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def normal_words(text: str | None) -> list[bytes]:
    """The text's words in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def _as_text(words: list[bytes]) -> str:
    # One character per byte, with a space on either side, so that only whole words match.
    return " " + b" ".join(words).decode("latin-1") + " "


def build_automaton(items: list[tuple[str, str | None]], window: int) -> ahocorasick.Automaton:
    """An automaton over all windows of the (id, text) items; each tells its length in words and
    the ids of its items."""
    windows: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = normal_words(text)
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(_as_text(words[k:k + size]), (size, set()))[1].add(item)
    found = ahocorasick.Automaton()
    for pattern, what in windows.items():
        found.add_word(pattern, what)
    found.make_automaton()
    return found


def scan(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
    """The number of words, the hit word ranges (start, end) merged and in order, and the items."""
    words = normal_words(text)
    if not words or not len(automaton):
        return len(words), [], set()
    hits = list(automaton.iter(_as_text(words)))
    if not hits:
        return len(words), [], set()
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1).tolist()  # the space after each word
    spans, items = [], set()
    for end, (size, ids) in hits:
        last = bisect_right(ends, end)
        spans.append((last - size, last))
        items |= ids
    return len(words), _merged(spans), items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def offsets(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word ranges as character offsets (start, end) into the original text."""
    at = [m.span() for m in _WORD.finditer(text)]
    return [(at[start][0], at[end - 1][1]) for start, end in spans]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> list[list[tuple[str, str | None]]]:
    items = benchmark.select(F.col(id_col).cast("string").alias("i"), F.col(text_col).alias("t")).where("i is not null and t is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("t") + 16), F.lit(0))).first()[0]
    n = 1 + size // ITEM_BYTES
    part = F.pmod(F.xxhash64("i", "t"), F.lit(n))
    return [[(r.i, r.t) for r in items.where(part == k).toLocalIterator()] for k in range(n)]


_built: dict[str, ahocorasick.Automaton] = {}


def _automaton(name: str, items: list[tuple[str, str | None]], window: int) -> ahocorasick.Automaton:
    """The automaton of one block of items, built once per Python worker."""
    if name not in _built:
        _built.clear()
        _built[name] = build_automaton(items, window)
    return _built[name]


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items``
    (ids of the items found, sorted as text) and ``hit_offsets`` (start and end of each hit passage
    in the original text).

    A window is ``window`` consecutive words of an item; an item with fewer words is one window.
    Null and empty texts, of documents or items, have no words and no hits; items with a null id
    are ignored.  Repeated rows are judged alike.  Columns of these names are replaced.
    """
    columns = [("n_words", "bigint"), ("n_hit", "bigint"), ("items", "array<string>"),
               ("hit_offsets", "array<struct<start:bigint,end:bigint>>"), ("__spans", "array<array<bigint>>")]
    sc = docs.sparkSession.sparkContext
    out = docs
    for k, block in enumerate(_blocks(benchmark, item_id_col, item_text_col)):
        shared, name = sc.broadcast(block), uuid.uuid4().hex

        def judge(texts, items=None, spans=None, shared=shared, name=name):
            automaton = _automaton(name, shared.value, window)
            made = []
            for row, text in enumerate(texts):
                n, own, ids = scan(automaton, text)
                if items:
                    own, ids = _merged(own + [tuple(s) for s in spans[row]]), ids | set(items[row])
                where = [{"start": a, "end": b} for a, b in offsets(text, own)] if own else []
                made.append((n, sum(b - a for a, b in own), sorted(ids), where, own))
            return list(zip(*made))

        out = add_columns(out, judge, [text_col, "items", "__spans"] if k else [text_col], columns)
    return out.drop("__spans")


def is_contaminated(n_words: str = "n_words", n_hit: str = "n_hit") -> F.Column:
    """At least a twentieth of the words, and at least one, is inside test items."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def items_digest(items: list[str]) -> str:
    """SHA-256 of the comma-joined ids."""
    return hashlib.sha256(",".join(items).encode()).hexdigest()
