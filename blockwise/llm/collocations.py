"""Phrases whose words occur together far more often than apart, per language.

Frequent phrases are found by the SON scheme.  The texts are dealt into ``SHARDS`` shards, and a
phrase that occurs ``support`` times in all occurs at least ``support / SHARDS`` times in one of
them.  Every shard is mined completely at that lower support, the phrases frequent in any shard are
united, and then all of these candidates are counted exactly over all texts.

A shard is as large as the corpus makes it, so no task holds one: tasks count the phrases of their
texts a chunk at a time and deal the phrases' hashes to buckets, where a shard's counts meet.  The
united candidates are a bitmap of bounded size over hash values.  A phrase that only shares its bit
with a candidate costs a little work in the last count, which goes by the phrase itself; none is lost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockwise.llm.rows import map_arrow, written

SHARDS = 3
# Words that a task counts at a time.
CHUNK_WORDS = 1 << 21
MAP_BITS = 29
_BREAK = b"\xff"  # in no UTF-8 text
_LETTERS = bytes(_BREAK[0] if c in b".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))


class _Chunk:
    """The words of some texts as numbers, 0 between pieces of text; equal words of different
    languages have different numbers."""

    def __init__(self):
        self.numbers, self.words, self.parts, self.size = count(1), {}, [], 0

    def add(self, lang: str, text: str) -> None:
        tokens = text.encode("utf-8", "surrogatepass").translate(_LETTERS).replace(_BREAK, b" " + _BREAK + b" ").split()
        known = self.words.get(lang)
        if known is None:
            known = self.words[lang] = defaultdict(self.numbers.__next__, {_BREAK: 0})
        self.parts += [np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens)), np.zeros(1, np.int64)]
        self.size += len(tokens) + 1

    def close(self) -> None:
        self.ids = np.concatenate(self.parts)
        total = next(self.numbers)
        self.spelled, self.lang, self.hashes = [b""] * total, [""] * total, np.zeros(total, np.uint64)
        for lang, known in self.words.items():
            seed = xxhash.xxh64_intdigest(lang.encode())
            for word, k in known.items():
                if k:
                    self.spelled[k], self.lang[k], self.hashes[k] = word, lang, xxhash.xxh64_intdigest(word, seed)

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: where every distinct phrase first stands, how often it occurs, and its
        hash.  A phrase is numbered by its beginning's number and its last word, so that the counts
        do not depend on hashes."""
        ids, rank, at, base = self.ids, self.ids.copy(), np.flatnonzero(self.ids), len(self.spelled)
        for size in range(1, longest + 1):
            at = at[:np.searchsorted(at, len(ids) - size + 1)]
            last = ids[at + size - 1]
            at, last = at[last > 0], last[last > 0]
            if not len(at):
                return
            keys = rank[at] * base + last if size > 1 else last
            order = np.argsort(keys)
            ranked = keys[order]
            fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
            rank[at[order]] = np.cumsum(fresh)
            starts = np.flatnonzero(fresh)
            first, times = at[order[starts]], np.diff(np.append(starts, len(ranked)))
            hashes = np.full(len(first), size, np.uint64)
            for k in range(size):
                hashes = (hashes ^ self.hashes[ids[first + k]]) * np.uint64(0x9E3779B97F4A7C15)
                hashes ^= hashes >> np.uint64(32)
            yield size, first, times, hashes


def _chunks(batches) -> Iterator[_Chunk]:
    chunk = _Chunk()
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                chunk.add(lang, text)
                if chunk.size >= CHUNK_WORDS:
                    chunk.close()
                    yield chunk
                    chunk = _Chunk()
    if chunk.size:
        chunk.close()
        yield chunk


def _candidate_map(texts: DataFrame, support: int, longest: int) -> np.ndarray:
    """The map of the phrases that are frequent in some shard, one bit for each hash beginning."""
    shards = max(1, min(SHARDS, support))
    enough = min(-(-support // shards), 255)
    bits = min(max(4, (2 * texts.rdd.getNumPartitions()).bit_length()), MAP_BITS - 3)
    own_bits = min(MAP_BITS - bits, 19)

    def deal(batches):
        from pyspark import TaskContext
        shard = TaskContext.get().partitionId() % shards
        for chunk in _chunks(batches):
            # A bucket for the hash's first bits; the next 24 tell its phrases apart, 8 more count them.
            found = [hashes >> np.uint64(40 - bits) << np.uint64(8) | np.minimum(times, 255).astype(np.uint64)
                     for _, _, times, hashes in chunk.phrases(longest)]
            packed = np.sort(np.concatenate(found or [np.zeros(0, np.uint64)]))
            ends = np.searchsorted(packed >> np.uint64(32), np.arange(1, 1 << bits, dtype=np.uint64))
            # Bytes of equal weight lie together: so they compress well.
            blobs = [x.view(np.uint8).reshape(-1, 4).T.tobytes() for x in np.split(packed.astype(np.uint32), ends)]
            yield pa.RecordBatch.from_arrays([pa.array([shard] * len(blobs), pa.int64()), pa.array(range(len(blobs)), pa.int64()),
                                              pa.array(blobs, pa.binary())], names=["shard", "bucket", "phrases"])

    def mine(key, table):
        parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(4, -1).T for x in table.column("phrases")]
        found = np.sort(np.ascontiguousarray(np.concatenate(parts)).view(np.uint32).ravel())
        own = np.zeros(1 << own_bits, np.uint8)
        if len(found):
            hashes = found >> np.uint32(8)
            starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            times = np.add.reduceat((found & np.uint32(255)).astype(np.int64), starts)
            own[hashes[starts[times >= enough]] >> np.uint32(24 - own_bits)] = 1
        return pa.table({"bucket": pa.array([key[1].as_py()], pa.int64()), "map": pa.array([np.packbits(own).tobytes()], pa.binary())})

    def unite(key, table):
        own = np.bitwise_or.reduce([np.frombuffer(x.as_buffer(), np.uint8) for x in table.column("map")])
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int64()), "map": pa.array([own.tobytes()], pa.binary())})

    dealt = map_arrow(texts, deal, "shard long, bucket long, phrases binary")
    mined = dealt.groupBy("shard", "bucket").applyInArrow(mine, "bucket long, map binary")
    united = mined.groupBy("bucket").applyInArrow(unite, "bucket long, map binary")
    whole = np.zeros((1 << bits, 1 << own_bits - 3), np.uint8)
    for row in united.toLocalIterator():
        whole[row["bucket"]] = np.frombuffer(row["map"], np.uint8)
    return whole.ravel()


def frequent_phrases(docs: DataFrame, support: int = 30, longest: int = 4, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, size, phrase, f): every phrase of 1 to ``longest`` words that occurs ``support`` times
    or more in a language, with its exact number of occurrences, overlapping ones included.  A row
    of size 0 gives the number of all words of the language.

    Letters A-Z are lower-cased.  Words end at spaces and tabs; phrases do not reach across
    ``. , ; : ! ?`` or line ends.  Null and empty texts have no words, repeated rows count each time,
    and a null language is ``und``.  An empty table gives no rows.
    """
    texts = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    candidates = docs.sparkSession.sparkContext.broadcast(_candidate_map(texts, support, longest))

    def recount(batches):
        known = candidates.value
        unused = np.uint64(62 - len(known).bit_length())
        for chunk in _chunks(batches):
            spelled, lang, ids = chunk.spelled, chunk.lang, chunk.ids
            words = defaultdict(int)
            for size, first, times, hashes in chunk.phrases(longest):
                if size == 1:
                    for k, n in zip(ids[first].tolist(), times.tolist()):
                        words[lang[k]] += n
                    yield _rows(list(words), 0, [b""] * len(words), list(words.values()))
                bit = hashes >> unused
                may = np.flatnonzero(known[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8) & 1)
                for part in np.array_split(may, len(may) // 50_000 + 1):
                    rows = ids[first[part][:, None] + np.arange(size)].tolist()
                    yield _rows([lang[r[0]] for r in rows], size, [b" ".join([spelled[k] for k in r]) for r in rows], times[part])

    counted = map_arrow(texts, recount, "lang string, size int, phrase string, c long")
    totals = counted.groupBy("lang", "size", "phrase").agg(F.sum("c").alias("f"))
    return totals.where((F.col("f") >= support) | (F.col("size") == 0))


def _rows(langs: list[str], size: int, phrases: list[bytes], counts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array([size] * len(langs), pa.int32()), pa.array(phrases, pa.string()),
                                       pa.array(counts, pa.int64())], names=["lang", "size", "phrase", "c"])


def collocations(docs: DataFrame, support: int = 30, longest: int = 4, top: int = 2000, covered_percent: int = 80,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to ``longest``
    words by how firmly they hold together.

    A phrase with ``a`` occurrences is cut in two where its score 2,000,000 * a / (l + r) is lowest,
    l and r being the occurrences of both parts; of equal cuts the first counts.  A phrase goes if a
    longer frequent one that contains it has at least ``covered_percent`` of its occurrences.  Ties
    go to the more frequent phrase, then to the first in byte order.  n is the number of the
    language's words.  See ``frequent_phrases`` for words, nulls and empty tables.
    """
    found = written(frequent_phrases(docs, support, longest, text_col, lang_col), "frequent-phrases")
    phrases = found.where("size > 1").select("lang", "size", "phrase", F.col("f").alias("a"))
    words = F.split("phrase", " ")

    def part(start, size) -> Column:
        return F.array_join(F.slice(words, start, size), " ")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda k: part(k, n))))
    covers = phrases.where("size > 2").select("lang", F.col("a").alias("by"), F.explode(inner).alias("phrase"))
    covers = covers.groupBy("lang", "phrase").agg(F.max("by").alias("by"))
    covered = F.lit(100).cast("decimal(3,0)") * F.col("by").cast("decimal(20,0)") >= F.lit(covered_percent).cast("decimal(3,0)") * F.col("a").cast("decimal(20,0)")
    kept = phrases.join(covers, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).drop("by")

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"head": part(F.lit(1), F.col("k")), "tail": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    counts = found.where("size > 0")
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
    cuts = cuts.withColumn("score", F.expr("(2000000 * CAST(a AS DECIMAL(20,0))) DIV (CAST(l AS DECIMAL(20,0)) + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    sizes = found.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
