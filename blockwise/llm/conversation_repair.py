"""Conversations put back into the order of speakers that training needs, by the cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns in pairs.  Turns may
be kept, given another role or deleted, and empty turns inserted.  The cheapest way is a shortest
path: its nodes are (turn, whose turn it is), its edges are edits.

Every path's weight is a single integer.  Its high digits are the cost; its low digits, ``_WIDTH``
bits each and as many as the longest list of edits needs, spell the edits' letters from the first
on, with zeros at the end.  The least integer is therefore the cheapest list of edits and, among
equally cheap ones, the first in alphabetical order, and it can be read back from that integer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockwise.llm.rows import map_arrow

BLANK = " \t\n\v\f\r"
LETTERS = "\0DIKR"  # delete, insert, keep, re-role, by their digits
COST = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATED_COST = 1
_WIDTH = 3
# What may follow: at the start, after a system turn, after a user's, after an assistant's.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_ENDS = (0, 3)
_ROLES = {"u": "user", "a": "assistant"}


def _written(state: int) -> str:
    """The role of a turn written anew."""
    return "a" if state == 2 else "u"


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: tuple[str, ...]) -> tuple[int, str]:
    """(cost, letters of the edits) for turns given as their role's initial, followed by ``!`` if the
    text breaks off; a turn that must go is ``-``."""
    low = _WIDTH * 3 * (len(turns) + 1)
    letters, top = (1 << low) - 1, low - _WIDTH

    def edit(letter: str, rest: int | None, extra: int = 0) -> int | None:
        """The weight of ``rest`` with one more edit before it."""
        if rest is None:
            return None
        return (((rest >> low) + COST[letter] + extra) << low) + (LETTERS.index(letter) << top) + ((rest & letters) >> _WIDTH)

    def least(*weights: int | None) -> int | None:
        return min((w for w in weights if w is not None), default=None)

    def with_inserts(rest: list[int | None]) -> list[int | None]:
        """Up to two turns may be put in at each place; a third would only undo the first."""
        for _ in range(2):
            rest = [least(rest[q], edit("I", rest[_NEXT[q][_written(q)]])) for q in range(4)]
        return rest

    best = with_inserts([0 if q in _ENDS else None for q in range(4)])
    for turn in reversed(turns):
        after, best = best, []
        extra = TRUNCATED_COST if turn.endswith("!") else 0
        for q in range(4):
            ways = [edit("D", after[q])]
            if turn != "-":
                ways.append(edit("R", after[_NEXT[q][_written(q)]], extra))
                if turn[:1] in _NEXT[q]:
                    ways.append(edit("K", after[_NEXT[q][turn[:1]]], extra))
            best.append(least(*ways))
        best = with_inserts(best)
    spelled = best[0] & letters
    found = [LETTERS[spelled >> k & 7] for k in range(top, -1, -_WIDTH)]
    return best[0] >> low, "".join(found).rstrip("\0")


def repair(turns: list[tuple[int | None, str, str]]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired) of one conversation, given
    as (turn, role, text) in order; repaired has (role, text)."""
    seen, marks, faults = set(), [], [0, 0, 0]
    for _, role, text in turns:
        said = text.rstrip(BLANK)
        fault = 0 if not said else 1 if (role, text) in seen else 2 if said[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            faults[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        marks.append("-" if fault in (0, 1) else initial + "!" * (fault == 2))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = cheapest_edits(tuple(marks))
    repaired, rest, state = [], iter(turns), 0
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)[1:]
        if letter != "D":
            role = role if letter == "K" else _ROLES[_written(state)]
            repaired.append({"role": role, "text": text})
            state = _NEXT[state][role[0]]
    return gaps, *faults, illegal, cost, audit, repaired


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its id, ``gaps`` (turn numbers missing between its first and last),
    the number of ``blank``, ``duplicate`` and ``truncated`` turns (a turn counts under the first that
    applies) and of ``illegal`` neighbours, the ``cost`` of the repair, its ``audit`` (a letter for each
    edit: Delete, Insert, Keep, Re-role) and the ``repaired`` turns.

    Blank and duplicate turns are always deleted.  Turns are taken by number, nulls first, equal ones
    by role and text.  A null role or text is empty; rows with a null id form a conversation.  With
    ``conversations``, a table of ids, those without any turn have a row too, with zeros and nothing
    repaired.  Each task holds one conversation at a time.
    """
    own = turns.select(turns[conv_col].alias("conv"), turns[turn_col].cast("long").alias("turn"),
                       F.coalesce(turns[role_col], F.lit("")).alias("role"), F.coalesce(turns[text_col], F.lit("")).alias("text"), F.lit(True).alias("said"))
    if conversations is not None:
        none = F.lit(None)
        ids = conversations.select(F.col(conv_col).alias("conv")).distinct()
        own = own.unionByName(ids.select("conv", none.cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), F.lit(False).alias("said")))
    order = ["conv", F.col("turn").asc_nulls_first(), "role", "text"]
    schema = T.StructType([T.StructField(conv_col, turns.schema[conv_col].dataType)] + T._parse_datatype_string(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>").fields)

    def run(batches) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        kinds, done = to_arrow_schema(schema), []

        def flushed() -> pa.RecordBatch:
            columns = [pa.array(column, kind.type) for column, kind in zip(zip(*done), kinds)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names=kinds.names)

        current, rows = None, None
        for batch in batches:
            for conv, turn, role, text, said in zip(*[column.to_pylist() for column in batch.columns]):
                if rows is None or conv != current:
                    if rows is not None:
                        done.append((current, *repair(rows)))
                    current, rows = conv, []
                if said:
                    rows.append((turn, role, text))
            if done:
                yield flushed()
        if rows is not None:
            done.append((current, *repair(rows)))
            yield flushed()

    return map_arrow(own.repartition("conv").sortWithinPartitions(*order), run, schema)
