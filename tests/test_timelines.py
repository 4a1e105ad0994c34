"""Joins and frames along time against plain Python, with rows spread over many partitions."""

import datetime as dt
import random
from collections import Counter

import pytest

from blockwise.operators import timelines
from blockwise.plans import timelines as plans
from tests.compare import assert_same

T0 = dt.datetime(2026, 1, 1)


def moment(minutes):
    return None if minutes is None else T0 + dt.timedelta(minutes=minutes)


@pytest.fixture
def many_partitions(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", old)


def made_rows(seed, n):
    rng = random.Random(seed)
    return [(k, rng.choice(["hot"] * 6 + ["a", "b", None]), rng.choice([None] + list(range(40)) * 2 + [7] * 40), rng.choice([None, -2 ** 62, 2 ** 62, 3, 4, 5]))
            for k in range(n)]


@pytest.mark.parametrize("strict", [False, True])
def test_latest_before_equals_a_search(spark, many_partitions, strict):
    rows, others = made_rows(1, 400), made_rows(2, 60)
    schema = "id long, g string, at timestamp, v long"
    df = spark.createDataFrame([(i, g, moment(t), v) for i, g, t, v in rows], schema)
    right = spark.createDataFrame([(i, g, moment(t), v) for i, g, t, v in others], "other long, g string, at timestamp, w long")
    for by in (["g"], []):
        found = timelines.latest_before(df, right if by else right.drop("g"), "at", ["w", "other"], by, ["other"], strict)
        want = Counter()
        for i, g, t, v in rows:
            fits = [(s, j, w) for j, h, s, w in others if None not in (s, t) and (s < t or s == t and not strict) and (not by or h == g and g is not None)]
            _, j, w = max(fits, key=lambda x: x[:2], default=(None, None, None))
            want[i, g, moment(t), v, w, j] += 1
        assert Counter(map(tuple, found.collect())) == want


def test_time_before_equals_a_search(spark, monkeypatch):
    rows = [(i, g, t or 0, v) for i, g, t, v in made_rows(3, 300)]
    df = spark.createDataFrame([(i, g, moment(t), v) for i, g, t, v in rows], "id long, g string, at timestamp, v long")
    want = {}
    for i, g, t, _ in rows:
        fits = [v for _, h, s, v in rows if h == g and 0 < t - s <= 12 and v is not None]
        want[i] = (len(fits), sum(fits), max(fits, default=None))
    for size in (1_000_000, 50, 7):
        monkeypatch.setattr(timelines, "ROWS_PER_CELL", size)
        found = timelines.with_time_before(df, ["g"], "at", 12 * 60_000_000).collect()
        assert {r.id: (r.n_before, int(r.sum_before), r.max_before) for r in found} == want and len(found) == len(rows)


def test_intervals_hold_each_moment_once(spark, many_partitions):
    rng = random.Random(4)
    spans = [(k, rng.choice("aab"), s := rng.randrange(200), s + rng.choice([-3, 0, 1, 2, 5, 60, 300])) for k in range(150)]
    points = [(rng.choice("abc"), rng.randrange(250)) for _ in range(120)]
    intervals = spark.createDataFrame([(k, g, moment(s), moment(e)) for k, g, s, e in spans] + [(-1, None, moment(0), moment(9)), (-2, "a", None, moment(9))],
                                      "id long, g string, s timestamp, e timestamp")
    moments = spark.createDataFrame([(g, moment(t)) for g, t in points] + [("a", None), (None, moment(3))], "g string, at timestamp")
    want = Counter((k, moment(t)) for k, g, s, e in spans for h, t in set(points) if h == g and s <= t < e)
    pairs = timelines.interval_pairs(intervals, moments, ["g"], "s", "e", "at").select("id", "at").collect()
    assert Counter(map(tuple, pairs)) == want
    totals = {(r.g, r.at): (r.n, r.earliest) for r in timelines.interval_totals(intervals, moments, ["g"], "s", "e", "at").collect()}
    expected = {}
    for h, t in set(points):
        starts = [s for _, g, s, e in spans if h == g and s <= t < e]
        if starts:
            expected[h, moment(t)] = (len(starts), moment(min(starts)))
    assert totals == expected


def test_only_intervals_that_hold_a_moment_are_placed_twice(spark, monkeypatch):
    placed, latest_before = [], timelines.latest_before

    def counted(df, *args, **named):
        placed.append(df.count())
        return latest_before(df, *args, **named)

    monkeypatch.setattr(timelines, "latest_before", counted)
    intervals = spark.createDataFrame([("a", moment(t), moment(t + 1)) for t in range(100)] + [("a", moment(5), moment(5))], "g string, s timestamp, e timestamp")
    moments = spark.createDataFrame([("a", moment(7)), ("a", moment(50))], "g string, at timestamp")
    got = timelines.interval_totals(intervals, moments, ["g"], "s", "e", "at").collect()
    assert sorted(map(tuple, got)) == [("a", moment(t), 1, moment(t)) for t in (7, 50)]
    assert placed == [101, 2]


@pytest.mark.parametrize("name", ["load_at_reading", "day_before_reading", "in_transit_at_landing"])
def test_query_matches_sql(spark, sf001, name):
    assert_same(getattr(plans, name)(spark, sf001), sf001, getattr(plans, f"{name.upper()}_SQL"))


def test_daily_means_fill_days_and_keep_large_sums(spark, monkeypatch):
    day, hour = 1440, 60
    rows = [("a", 18 * hour, 8), ("a", 21 * hour, 4), ("a", 3 * day + 12 * hour, 10), ("a", 4 * day, None),
            ("b", -day, 2 ** 62), ("b", -day + 12 * hour, -2 ** 62 + 2), (None, 0, 7), ("c", None, 1)]
    df = spark.createDataFrame([(g, moment(t), v) for g, t, v in rows], "g string, at timestamp, v long")
    want = {("a", 0): (2, 6.0), ("a", 1): (0, 4.0), ("a", 2): (0, 4.0), ("a", 3): (1, 7.0), ("b", -1): (2, 1.0), (None, 0): (1, 7.0)}
    for size in (1_000_000, 1):
        monkeypatch.setattr(timelines, "ROWS_PER_CELL", size)
        got = timelines.daily_means(df, ["g"], "at").collect()
        assert {(r.g, (r.day - T0.date()).days): (r.n, r["mean"]) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("size", [1_000_000, 9])
def test_daily_series_equals_sql(spark, sf001, monkeypatch, size):
    monkeypatch.setattr(timelines, "ROWS_PER_CELL", size)
    assert_same(plans.daily_series(spark, sf001), sf001, plans.DAILY_SERIES_SQL)
