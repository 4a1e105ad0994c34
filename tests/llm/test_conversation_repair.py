"""Conversation repair against a search through all lists of edits."""

import itertools
import random
import re

from blockwise.llm.conversation_repair import cheapest_edits, repair, repair_conversations


def cheapest_by_trial(turns):
    """All lists of edits with at most two inserted turns at each place."""
    best = None
    gaps = ["", "u", "a", "ua", "au"]
    for inserted in itertools.product(gaps, repeat=len(turns) + 1):
        for kept in itertools.product("DKua", repeat=len(turns)):
            letters, roles, cost = "I" * len(inserted[0]), inserted[0], 2 * sum(map(len, inserted))
            for turn, way, more in zip(turns, kept, inserted[1:]):
                if turn == "-" and way != "D":
                    break
                letters += {"D": "D", "K": "K"}.get(way, "R") + "I" * len(more)
                roles += {"D": "", "K": turn[0]}.get(way, way) + more
                cost += {"D": 3, "K": 0}.get(way, 2) + (way != "D" and turn.endswith("!"))
            else:
                if re.fullmatch("(s?(ua)+)?", roles):
                    best = min(best or (99, ""), (cost, letters))
    return best


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(3)
    cases = [(), ("s",), ("u",), ("a!",), ("x",), ("-",)]
    cases += [tuple(rng.choice(["s", "u", "a", "x", "u!", "a!", "-"]) for _ in range(n)) for n in (2, 2, 2, 2, 3, 3, 3, 3, 3, 3, 3, 3)]
    for turns in cases:
        assert cheapest_edits(turns) == cheapest_by_trial(turns), turns


def test_long_conversations_stay_cheap():
    cost, audit = cheapest_edits(("u", "a") * 1000 + ("u",))
    assert (cost, audit) == (2, "K" * 2001 + "I")


def test_repair_of_made_up_turns():
    # Turns made up for the test.
    found = repair([(0, "user", "Hi."), (1, "user", "Hi."), (4, "assistant", "Hello"), (5, "tool", " \t"), (5, "user", "Bye!")])
    assert found == (2, 1, 1, 1, 3, 9, "KDKDKI", [{"role": r, "text": t} for r, t in [
        ("user", "Hi."), ("assistant", "Hello"), ("user", "Bye!"), ("assistant", "")]])


def test_tables_with_odd_rows(spark):
    # Conversations made up for the test.
    turns = spark.createDataFrame([
        (1, 1, "assistant", "B.", 0), (1, 0, "user", "A.", 0), (2, None, None, None, 0), (3, 0, "user", "Q?", 0), (3, 0, "user", "Q?", 0),
        (None, 7, "system", "S.", 0), (4, 0, "user", "x" * 200_000 + ".", 0), (4, 1, "assistant", "ok.", 0),
    ], "conv_id long, turn int, role string, text string, said int")
    ids = spark.createDataFrame([(5,), (1,), (5,)], "conv_id long")
    rows = {r.conv_id: r for r in repair_conversations(turns, conversations=ids).collect()}
    assert {k: (r.cost, r.audit) for k, r in rows.items()} == {
        1: (0, "KK"), 2: (3, "D"), 3: (5, "KDI"), None: (3, "D"), 4: (0, "KK"), 5: (0, "")}
    assert rows[3].duplicate == 1 and rows[5].repaired == [] and rows[2].blank == 1
    assert repair_conversations(turns.limit(0)).count() == 0
