"""Differences of tables, stored sketches and JSON fields against plain Python."""

import datetime as dt
import json
import os
import random
import tempfile
from collections import Counter, defaultdict

from blockwise.operators.differences import row_differences
from blockwise.operators.fields import json_fields
from blockwise.operators.sketches import add_days, distinct_rollup
from blockwise.plans import landing
from tests.compare import assert_same


def test_row_differences_count_repeats(spark):
    rng = random.Random(1)
    before = [(rng.choice(["a", "b", "c", None]), rng.choice(["x", "X", "x ", "", None])) for _ in range(80)]
    after = [r for r in before if r[0] == "a"] + [(k, rng.choice([v, "new"])) for k, v in before if k != "a"]
    rng.shuffle(after)
    kind = "k string, line string"
    found = row_differences(spark.createDataFrame(before, kind), spark.createDataFrame(after, kind), ["k"], ["line"])
    old, new = Counter(before), Counter(after)
    assert {(r.k, r.line): (r.n_before, r.n_after) for r in found.collect()} == {r: (old[r], new[r]) for r in old | new if old[r] != new[r]}


def test_line_differences_match_sql(spark, sf001):
    assert_same(landing.redelivered_line_diff(spark, sf001), sf001, landing.REDELIVERED_LINE_DIFF_SQL)


def test_rollup_is_close_at_every_level_and_grows_by_days(spark):
    rng = random.Random(2)
    t0 = dt.datetime(2026, 1, 30)
    rows = [(d, t0 + dt.timedelta(hours=rng.randrange(24 * 5)), rng.choice([None, rng.randrange(2000), rng.randrange(5)])) for d in "aab" for _ in range(5000)]
    store = os.path.join(tempfile.mkdtemp(prefix="blockwise-sketches-"), "store")
    # One day after another, the last one twice.
    days = sorted({t.date() for _, t, _ in rows})
    for day in [*days, days[-1]]:
        add_days(spark.createDataFrame([r for r in rows if r[1].date() == day], "dataset string, observed_at timestamp, v long"), store)
    want = defaultdict(set)
    for d, t, v in rows:
        if v is not None:
            for key in (("day", d, t.date()), ("month", d, t.date().replace(day=1)), ("dataset", d, None), ("total", None, None)):
                want[key].add(v)
    found = {tuple(r)[:3]: r.n_distinct_est for r in distinct_rollup(spark, store).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[k] - len(v)) <= 0.05 * len(v) for k, v in want.items())


def fields_of(text):
    """(path, type) pairs of a text by Python's parser, with its leniencies taken back."""
    def no_repeats(pairs):
        if len({k for k, _ in pairs}) < len(pairs):
            raise ValueError
        return dict(pairs)

    def refuse(_):
        raise ValueError

    def walk(path, value):
        names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
        yield path, names.get(type(value), "number")
        if isinstance(value, dict):
            for k, v in value.items():
                yield from walk(f"{path}/{k.replace('~', '~0').replace('/', '~1')}", v)

    if text is None:
        return [("", "missing")]
    try:
        return list(walk("", json.loads(text, object_pairs_hook=no_repeats, parse_constant=refuse)))
    except ValueError:
        return [("", "malformed")]


def test_json_fields(spark):
    texts = [None, None, "", " ", "1 2", "1,2", "1],[2", '{"a":1} x', '{"a":1}]', '{"a":1}}', '{"a":1}\x00', '{"a":1,"a":2}', r'{"b":{"c":1,"c":2}}', '[{"x":1,"x":2}]',
             "NaN", "01", "-0", "1e5", "1.5", "null", "true", '"x"', "[1,{\"in\":2}]", "{'a':1}", "\ufeff{}", ' {"a" : {"B/~c":null,"":[]}, "A":"1"}\n', '{"a":{"b":{"c":{"d":false}}}}',
             '{"a":1.5}', '{"a":12345678901234567890123}', '{"a":1}', '{"a":1}']
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    want = Counter(pair for t in texts for pair in fields_of(t))
    assert {(r.path, r.type): r.n for r in json_fields(df, "text").collect()} == want
    assert json_fields(df.limit(0), "text").count() == 0
