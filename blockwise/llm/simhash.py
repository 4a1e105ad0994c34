"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most r bits have a word midway: one that each of them reaches
by flipping at most half of r (rounded up) bits.  So every distinct fingerprint emits all its
variants within half the radius, and equal variants reveal every linked pair.

The variants of a fingerprint are sent to tasks in packets: a variant's first bits name its
bucket, a fingerprint goes once to each bucket that holds some of its variants, and the bucket's
task spells those variants out.  That moves tens of rows per fingerprint instead of thousands.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.llm.components import connected_components
from blockwise.llm.rows import add_columns, map_arrow, written

BITS = 64
SEED = 42
# Variants that one task holds at a time; larger buckets are worked off in parts.
VARIANTS_AT_ONCE = 1 << 22


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: ASCII lower case, words split at ASCII white space, every run of
    ``shingle`` words hashed with XXH64.  A bit is set if it is set in over half the hashes.  A
    shorter text is one shingle; without words the fingerprint is 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) + np.arange(len(words))).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[size - 1:])], dtype="<u8")
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


@lru_cache(maxsize=64)
def _masks(bits: int, flips: int) -> np.ndarray:
    """All 64-bit masks with at most ``flips`` of the lowest ``bits`` bits set."""
    found = [0]
    for n in range(1, flips + 1):
        found += [sum(1 << b for b in c) for c in combinations(range(bits), n)]
    return np.array(found, dtype=np.uint64)


def _ball(bits: int, flips: int) -> int:
    return sum(math.comb(bits, n) for n in range(flips + 1))


def _forest(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join the same nodes as a-b (indexes into nodes), one per node at most."""
    top = np.arange(len(nodes))
    while True:
        x, y = top[a], top[b]
        differ = x != y
        if not differ.any():
            break
        np.minimum.at(top, np.maximum(x, y)[differ], np.minimum(x, y)[differ])
        while (top[top] != top).any():
            top = top[top]
    moved = np.flatnonzero(top != np.arange(len(nodes)))
    return nodes[moved], nodes[top[moved]]


def _links(prints: np.ndarray, prefix: int, bits: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that have a common variant whose first ``bits`` bits are
    ``prefix``; a spanning forest of them."""
    half, low = (radius + 1) // 2, BITS - bits
    away = np.bitwise_count((prints >> np.uint64(low)) ^ np.uint64(prefix)) if bits else np.zeros(len(prints), np.uint8)
    near = away <= half
    prints, away = prints[near], away[near]
    if len(prints) < 2:
        return prints[:0], prints[:0]
    size = sum(int((away == d).sum()) * _ball(low, half - d) for d in range(half + 1))
    if size > VARIANTS_AT_ONCE and low > 4:
        parts = [_links(prints, prefix << 2 | k, bits + 2, radius) for k in range(4)]
        a, b = (np.concatenate(x) for x in zip(*parts))
        nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        return _forest(nodes, at[:len(a)], at[len(a):])
    base = (prints & np.uint64((1 << low) - 1)) | np.uint64(prefix << low)
    variants, owners = [], []
    for d in range(half + 1):
        own = np.flatnonzero(away == d)
        masks = _masks(low, half - d)
        variants.append((base[own][:, None] ^ masks).ravel())
        owners.append(np.repeat(own, len(masks)))
    z, owner = np.concatenate(variants), np.concatenate(owners)
    ranked = np.sort(z)
    shared = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    if not len(shared):
        return prints[:0], prints[:0]
    at = np.minimum(np.searchsorted(shared, z), len(shared) - 1)
    hit = np.flatnonzero(shared[at] == z)
    rank = at[hit]
    if radius % 2:
        # Two fingerprints that are both half a radius, rounded up, from the variant may be too far
        # apart; one that is nearer links to all others, so it comes first.
        rank = 2 * rank + (np.bitwise_count(prints[owner[hit]] ^ z[hit]) > radius // 2)
    order = hit[np.argsort(rank, kind="stable")]
    group, owner = at[order], owner[order]
    first = owner[np.searchsorted(group, np.arange(len(shared)))][group]
    pair = np.unique(first * len(prints) + owner)
    a, b = pair // len(prints), pair % len(prints)
    close = (a != b) & (np.bitwise_count(prints[a] ^ prints[b]) <= radius)
    return _forest(prints, a[close], b[close])


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Edges (u, v) that connect exactly the values of ``fp`` (distinct BIGINTs) which a chain of
    steps of at most ``radius`` differing bits connects."""
    half = (radius + 1) // 2
    total = prints.count() * _ball(BITS, half)
    # The number of buckets follows the number of variants, so a bucket stays the same size.
    bits = min(max(4, math.ceil(math.log2(max(1, total) / (VARIANTS_AT_ONCE / 2)))), 24)

    def packets(batches):
        flips = _masks(bits, half)
        for batch in batches:
            for k in range(0, batch.num_rows, 4096):
                own = batch.column(0).slice(k, 4096).to_numpy(zero_copy_only=False)
                to = (own.view(np.uint64) >> np.uint64(BITS - bits))[:, None] ^ flips
                yield pa.RecordBatch.from_arrays([pa.array(to.ravel().astype(np.int64)), pa.array(np.repeat(own, len(flips)))], names=["bucket", "fp"])

    def match(key, table):
        own = table.column("fp").to_numpy().view(np.uint64)
        a, b = _links(np.sort(own), key[0].as_py(), bits, radius)
        return pa.table({"u": a.view(np.int64), "v": b.view(np.int64)})

    sent = map_arrow(prints.select("fp"), packets, "bucket long, fp long")
    return sent.groupBy("bucket").applyInArrow(match, "u long, v long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, radius: int = 4) -> DataFrame:
    """(id, fp, component_id, text_hash) for every row: its fingerprint, the smallest id that links of at
    most ``radius`` differing bits reach, its own included, and a hash of its text.

    Null, empty and blank texts have fingerprint 0, linked like any other.  Repeated rows come out
    as often as they go in.  Rows with a null id get their component's smallest id that is not
    null, if it has one.  An empty table gives an empty result.
    """
    own = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def prints(texts):
        return [np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64)]

    hashed = add_columns(own, prints, ["text"], [("fp", "long")]).select("id", "fp", F.xxhash64("text").alias("text_hash"))
    hashed = written(hashed, "fingerprints")
    # Equal fingerprints are one node, whatever the number of copies.
    distinct = written(hashed.groupBy("fp").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(distinct, radius))
    placed = distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    placed = written(placed, "placed-fingerprints")
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(least, "root").select(F.col("fp").alias("node"), "component_id")
    return hashed.join(named, F.col("fp") == F.col("node")).select(F.col("id").alias(id_col), "fp", "component_id", "text_hash")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs`` that are the first of their component: the one with the smallest id.
    Rows that share an id are judged by their own texts; equal ones are kept once.  Rows with a null
    id are kept, once per text."""
    found = near_duplicates(docs, id_col, text_col, shingle, radius)
    others = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("__other"), F.col("text_hash").alias("__hash")).distinct()
    hashed = docs.withColumn("__own", F.xxhash64(docs[text_col]))
    kept = hashed.join(others, (F.col(id_col) == F.col("__other")) & (F.col("__own") == F.col("__hash")), "left_anti")
    return kept.dropDuplicates([id_col, "__own"]).drop("__own")
