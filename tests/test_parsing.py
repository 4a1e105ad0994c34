"""Integer and triple parsing against a direct Python statement of the same rules."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blockwise.sources import triples, values

LIMIT = 2 ** 63


def expected_integer(text):
    """(value, reason) by the rules, written plainly in Python."""
    t = text
    while t and ord(t[0]) <= 0x20:
        t = t[1:]
    while t and ord(t[-1]) <= 0x20:
        t = t[:-1]
    if t == "":
        return None, "blank"
    sign, digits = (t[0], t[1:]) if t[0] in "+-" else ("", t)
    if not digits or not all(unicodedata.category(c) == "Nd" for c in digits):
        return None, "not_integer"
    n = int("".join(str(unicodedata.decimal(c)) for c in digits))
    n = -n if sign == "-" else n
    if not -LIMIT <= n < LIMIT:
        return None, "out_of_range"
    return n, None


def expected_triple(line):
    if all(ord(c) <= 0x20 for c in line):
        return "blank"
    fields = line.split(" ")
    if len(fields) < 3:
        return "too_few_fields"
    parsed = [expected_integer(f) for f in fields[:3]]
    if any(r is not None for _, r in parsed):
        return "not_integer"
    if parsed[0][0] < -1:
        return "bad_row"
    return None


# Made-up line texts: edge characters, signs, zeros, several digit scripts and junk.
PIECES = [" ", "\t", "\r", "\x00", " ", " ", "\u0085", "+", "-", "0", "00", "7", "42", "9223372036854775807",
          "9223372036854775808", "1" * 25, "５", "٣", "𝟘", "x", ".", "e", "0x1f", "NULL"]
texts = st.lists(st.sampled_from(PIECES), max_size=6).map("".join)


def lines_df(spark, rows):
    return spark.createDataFrame([("landing/values/d/f.txt", i, t) for i, t in enumerate(rows)],
                                 "path string, line_no long, line string").withColumn("landed_at", F.current_timestamp())


def test_integer_cases(spark):
    cases = ["7", " -0 ", "+0042", "\t15\r", "９", "-9223372036854775808", "9223372036854775807",
             "9223372036854775808", "0" * 400 + "5", "5.0", "1e6", "0x1f", "n/a", "1 2", "-", "", "   ",
             "5 ", "5 ", "\u0085" + "5"]
    got = {r["line_no"]: (r["v"], r["reason"]) for r in values.parse_lines(lines_df(spark, cases)).collect()}
    assert [got[i] for i in range(len(cases))] == [expected_integer(c) for c in cases]


@settings(max_examples=15, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_integer_rule_matches_python(spark, rows):
    got = {r["line_no"]: (r["v"], r["reason"]) for r in values.parse_lines(lines_df(spark, rows)).collect()}
    assert [got[i] for i in range(len(rows))] == [expected_integer(t) for t in rows]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES + [" "] * 4), max_size=9).map("".join), min_size=1, max_size=40))
def test_triple_rule_matches_python(spark, rows):
    df = spark.createDataFrame([("landing/matrices/m/p.txt", i, t) for i, t in enumerate(rows)],
                               "path string, line_no long, line string")
    got = {r["line_no"]: r["reason"] for r in triples.parse_triples(df).collect()}
    assert [got[i] for i in range(len(rows))] == [expected_triple(t) for t in rows]


def test_triple_kinds(spark):
    rows = ["3 4 -5", "-1 2 7", "-2 0 1", "1  2 3", " 1 2 3", "1\t2\t3", "1 2 3 extra", "1 2 2.5", "+1 2 3\r"]
    df = spark.createDataFrame([("landing/matrices/mx/p.txt", i, t) for i, t in enumerate(rows)],
                               "path string, line_no long, line string")
    got = {r["line_no"]: r for r in triples.parse_triples(df).collect()}
    assert (got[0]["kind"], got[0]["i"], got[0]["j"], got[0]["val"], got[0]["matrix"]) == ("cell", 3, 4, -5, "mx")
    assert (got[1]["kind"], got[1]["i"], got[1]["j"], got[1]["val"]) == ("vector", None, 2, 7)
    assert [got[k]["reason"] for k in range(2, 9)] == ["bad_row", "not_integer", "not_integer", "too_few_fields",
                                                       None, "not_integer", None]
