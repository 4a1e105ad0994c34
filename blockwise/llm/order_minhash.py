"""Fingerprints of texts that tell how much editing lies between them (Order MinHash).

A text's k-mers (runs of ``k`` characters) are numbered by occurrence, so that repeats count, and
hashed to a circle.  From each of ``SKETCHES`` points of the circle the ``TUPLE`` next k-mers are
selected, put in the order in which they stand in the text, and hashed together.  A fingerprint is
the row of these hashes.  MinHash alone sees only which k-mers two texts share; as a tuple also
keeps their order, moving passages about lowers the likeness as other edits do.

All points share one hash function and one sorting of the k-mers, so the work per character does
not grow with the number of points, and short texts need no rule of their own.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwise.llm.rows import add_columns

SKETCHES = 64
TUPLE = 2
K = 8
_DIGITS = 4  # hexadecimal digits of each hash


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grams(points: np.ndarray, k: int) -> np.ndarray:
    """A number for every run of ``k`` characters, put together from runs of half the length."""
    if k == 1:
        return points.astype(np.uint64)
    half = _grams(points, k // 2)
    whole = half[:len(half) - k // 2] * np.uint64(0x9E3779B97F4A7C15 ^ k << 1) + half[k // 2:]
    return whole if k % 2 == 0 else whole[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + points[k - 1:]


def fingerprint(text: str | None, k: int = K) -> str:
    """The Order MinHash of a text, four hexadecimal digits for each point.

    A text of fewer than ``k`` characters is a single k-mer; a null or empty text has none, and its
    fingerprint is all zeros, which no other text has.
    """
    if not text:
        return "0" * (SKETCHES * _DIGITS)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    k = min(k, len(points))
    grams = _mixed(_grams(points, k))
    n = len(grams)

    # The places take the low bits, so that sorting puts equal k-mers in text order.
    low = np.uint64(max(1, (n - 1).bit_length()))
    place = (np.uint64(1) << low) - np.uint64(1)
    circle = np.sort(grams >> low << low | np.arange(n, dtype=np.uint64))
    again = np.flatnonzero(circle[1:] >> low == circle[:-1] >> low) + 1
    if len(again):
        breaks = np.flatnonzero(np.diff(again, prepend=-1) != 1)
        occurrence = np.arange(len(again)) - np.repeat(breaks, np.diff(breaks, append=len(again))) + 1
        at = circle[again] & place
        circle[again] = _mixed(grams[at] + occurrence.astype(np.uint64)) >> low << low | at
        circle.sort()

    first = np.searchsorted(circle, np.arange(SKETCHES, dtype=np.uint64) << np.uint64(58))
    chosen = np.sort(circle[(first[:, None] + np.arange(min(TUPLE, n))) % n] & place, axis=1)
    hashes = np.zeros(SKETCHES, np.uint64)
    for gram in grams[chosen].T:
        hashes = _mixed(hashes * np.uint64(3) + gram)
    return np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype(">u2").tobytes().hex()


def add_fingerprints(df: DataFrame, columns: Mapping[str, str], k: int = K) -> DataFrame:
    """``df`` with a fingerprint for each text column: ``columns`` maps the text column's name to the
    new one's.  Every row keeps its other columns; repeated rows get equal fingerprints, an empty
    table stays empty, and a column that has a new one's name is replaced.  Nothing is shuffled.
    """
    def compute(*texts):
        return [[fingerprint(t, k) for t in column] for column in texts]

    return add_columns(df, compute, list(columns), [(new, "string") for new in columns.values()], slice_rows=64)


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of points at which two fingerprints agree: 1 for equal texts, near 0 for unrelated
    ones.  Null if either is null."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    size = F.lit(_DIGITS)
    equal = F.filter(F.sequence(F.lit(0), F.lit(SKETCHES - 1)), lambda i: F.substring(a, i * size + 1, size) == F.substring(b, i * size + 1, size))
    return F.when(a.isNotNull() & b.isNotNull(), F.size(equal) / F.lit(float(SKETCHES)))
