"""Removal of repeated line runs with a distributed suffix array.

The texts' lines are read as one sequence of line ids per text.  Prefix doubling sorts all its
suffixes by their first 1, 2, 4, ... lines: a suffix's rank among 2h lines follows from its rank
among h lines and that of the suffix h lines further on.  Suffixes that share their first n lines
are neighbours in that order and form an interval of longest common prefix n or more; two
overlapping ranks name the interval.  Within an interval the first suffix in the order of the
texts is the original, and the n lines of the others are later copies.

A run counts if it has more than a given number of words.  Any longer run is made of runs that just
reach that number, so the doubling stops there, whatever the length of the texts.  Lines that
occur once end a run and are dropped before the first round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.llm.rows import add_columns, map_arrow, written

# A repeated run of lines is removed from this number of words on.
MIN_WORDS = 51
_WORD = r"[^ \t-\r]+"


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: the text's key (id, th), the line's number k among those
    lines, a 128-bit line id and its number of words."""
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(_WORD))
    each = docs.select("id", F.xxhash64("text").alias("th"), F.posexplode(lines).alias("k", "line"))
    return each.select("id", "th", "k", F.xxhash64("line").alias("a"), F.xxhash64(F.lit("line"), "line").alias("b"),
                       F.regexp_count("line", F.lit(_WORD)).alias("words"))


def _ranked(positions: DataFrame, name: str) -> DataFrame:
    """The positions (id, th, k, a, b, ...) whose pair (a, b) occurs more than once, with the
    pair's place in the sorted order in place of the pair.

    Pairs are counted before they are sorted, so a very frequent pair is one row in the sort; the
    join back is left to Spark's splitting of skewed partitions.
    """
    pairs = positions.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").select("a", "b")
    order = pairs.repartitionByRange("a", "b").sortWithinPartitions("a", "b")
    # Ids that rise with the order; written, so that they stay as they are.
    order = written(order.select(F.col("a").alias("x"), F.col("b").alias("y"), F.monotonically_increasing_id().alias("rank")), name)
    found = positions.join(order, (F.col("a") == F.col("x")) & (F.col("b") == F.col("y")))
    return found.drop("a", "b", "x", "y")


def _windows(found: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of repeated lines with ``min_words`` words that begin, and those that
    end, at each line of each text: (id, th, k, size)."""
    texts = found.groupBy("id", "th").agg(F.sort_array(F.collect_set(F.struct("k", "words"))).alias("lines"))

    def spell(batches):
        for batch in batches:
            rows: list[tuple[int, int, int]] = []
            for r, lines in enumerate(batch.column(2).to_pylist()):
                k = np.array([x["k"] for x in lines])
                total = np.concatenate([[0], np.cumsum([x["words"] for x in lines])])
                part = np.cumsum(np.diff(k, prepend=k[0]) != 1)  # lines in a row have the same number
                first, last = np.searchsorted(part, part), np.searchsorted(part, part, side="right")
                end = np.searchsorted(total, total[:-1] + min_words)  # after the run's last line
                start = np.searchsorted(total, total[1:] - min_words, side="right") - 1
                runs = {(int(s), int(e)) for s, e, top in zip(range(len(k)), end, last) if e <= top}
                runs |= {(int(s), e) for s, e, low in zip(start, range(1, len(k) + 1), first) if s >= low}
                rows += [(r, int(k[s]), e - s) for s, e in sorted(runs)]
            at, ks, sizes = (pa.array(x, t) for x, t in zip(zip(*rows) if rows else ((), (), ()), (pa.int64(), pa.int32(), pa.int32())))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), ks, sizes], names=["id", "th", "k", "size"])

    kind = texts.schema["id"].dataType.simpleString()
    return map_arrow(texts, spell, f"id {kind}, th long, k int, size int")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(id, th, k, size): runs of lines that occurred before, in an earlier text by id or earlier
    in the same text.  th is the XXH64 of the text; k counts only lines that have a word."""
    own = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("text is not null")
    ranks = written(_ranked(written(_lines(own), "lines"), "ranks-1"), "suffixes-1")
    windows = written(_windows(ranks, min_words), "line-windows")
    longest = windows.agg(F.max("size")).first()[0]
    key = ["id", "th", "k"]
    ranks = ranks.select(*key, "rank").distinct()
    later, level = None, 0
    while longest is not None and 1 << level <= longest:
        # The runs of 2^level lines up to twice that: two ranks that overlap cover them whole.
        here = windows.where((F.col("size") >= 1 << level) & (F.col("size") < 2 << level))
        named = _joined(here, ranks, 0, "a")
        named = _joined(named, ranks, F.col("size") - (1 << level), "b")
        named = written(named, "common-prefixes")
        interval = ["size", "a", "b"]
        originals = named.groupBy(*interval).agg(F.min(F.struct(*key)).alias("original"), F.count("*").alias("n")).where("n > 1")
        # Written first: a join can be split at a very frequent run only if no side is grouped by its key.
        originals = written(originals.select(*[F.col(c).alias(f"o_{c}") for c in interval], "original"), "first-runs")
        same = (F.col("size") == F.col("o_size")) & (F.col("a") == F.col("o_a")) & (F.col("b") == F.col("o_b"))
        copies = named.join(originals, same).where(~F.struct(*key).eqNullSafe(F.col("original"))).select(*key, "size")
        later = copies if later is None else later.union(copies)
        level += 1
        if 1 << level <= longest:
            pairs = _joined(ranks.withColumnRenamed("rank", "a"), ranks, 1 << (level - 1), "b")
            ranks = written(_ranked(pairs, "ranks-next"), "suffixes-next")
    return windows.limit(0) if later is None else later


def _joined(left: DataFrame, ranks: DataFrame, ahead: F.Column | int, name: str) -> DataFrame:
    """``left`` with the rank of the suffix ``ahead`` lines after its line k, as ``name``."""
    right = ranks.select(F.col("id").alias("r_id"), F.col("th").alias("r_th"), F.col("k").alias("r_k"), F.col("rank").alias(name))
    there = F.col("id").eqNullSafe(F.col("r_id")) & (F.col("th") == F.col("r_th")) & (F.col("k") + ahead == F.col("r_k"))
    return left.join(right, there).drop("r_id", "r_th", "r_k")


def _cut(text: str, runs: list[dict]) -> tuple[str, int]:
    """The text without the lines of the runs, and how many lines went.  A line without a word
    goes with the removed line before it."""
    gone = {k for run in runs for k in range(run["k"], run["k"] + run["size"])}
    kept, k, cut = [], -1, False
    for line in text.split("\n"):
        if _has_word(line):
            k += 1
            cut = k in gone
        if not cut:
            kept.append(line)
    return "\n".join(kept), len(gone)


def _has_word(line: str) -> bool:
    return bool(line.strip(" \t\n\v\f\r"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut out of the text, and ``n_lines_cut``.

    A run is one or more lines in a row, with at least ``min_words`` words, that stand in the same
    order elsewhere.  Its first occurrence stays: the one in the row with the smallest id, or
    further up in the same text.  Lines are compared exactly; lines without a word are skipped.

    Null and empty texts stay as they are.  Rows equal in id and text are one text and get the same
    result.  A null id sorts first.  A column named ``n_lines_cut`` is replaced.
    """
    runs = repeated_runs(docs, id_col, text_col, min_words)
    cuts = runs.groupBy("id", "th").agg(F.collect_set(F.struct("k", "size")).alias("__cuts"))
    cuts = cuts.select(F.col("id").alias("__id"), F.col("th").alias("__th"), "__cuts")
    here = docs[id_col].eqNullSafe(F.col("__id")) & (F.xxhash64(docs[text_col]) == F.col("__th"))
    joined = docs.join(cuts, here, "left").drop("__id", "__th")

    def rewrite(texts, runs):
        return list(zip(*[_cut(t, r) if r else (t, 0) for t, r in zip(texts, runs)]))

    cut = add_columns(joined, rewrite, [text_col, "__cuts"], [("__text", "string"), ("n_lines_cut", "int")]).drop("__cuts")
    return cut.select(*[F.col("__text").alias(c) if c == text_col else F.col(c) for c in cut.columns if c != "__text"])
