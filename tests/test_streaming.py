"""Streaming queries over small files the test writes, with a stop and a restart in between."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from blockwise.operators import aggregates as batch
from blockwise.operators import linalg
from blockwise.streaming import aggregates, bursts, changes, ingest, matrices

SCHEMA = "reading_id long, dataset string, v long, observed_at timestamp, loaded_at timestamp"


def reading_batches(spark):
    t0 = dt.datetime(2026, 1, 1)
    first = [(1, "a", 5, t0, t0), (2, "a", None, t0, t0), (3, "b", 2 ** 62, t0, t0), (3, "b", 2 ** 62, t0, t0)]
    # The second batch repeats reading 3, adds a late reading and a dataset of NULLs.
    late = t0 - dt.timedelta(days=3)
    second = [(3, "b", 2 ** 62, t0, t0), (4, "b", 2 ** 62, late, t0 + dt.timedelta(hours=2)),
              (5, "c", None, t0, t0 + dt.timedelta(hours=2)), (6, "a", -7, t0, t0 + dt.timedelta(hours=3))]
    return spark.createDataFrame(first, SCHEMA), spark.createDataFrame(second, SCHEMA)


def run_twice(spark, batches, start):
    base = tempfile.mkdtemp(prefix="blockwise-stream-test-")
    landing, out, ckpt = (os.path.join(base, p) for p in ("landing", "out", "ckpt"))
    for k, b in enumerate(batches):
        b.write.parquet(os.path.join(landing, f"slice-{k}"))
        stream = spark.readStream.schema(b.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "*"))
        start(stream, out, ckpt).awaitTermination()
    return out


def test_stream_mean_equals_batch(spark):
    b1, b2 = reading_batches(spark)
    out = run_twice(spark, [b1, b2], aggregates.mean_by_dataset)
    got = sorted(tuple(r) for r in aggregates.read_means(spark, out).collect())
    want = sorted(tuple(r) for r in batch.mean(b1.unionByName(b2), by=["dataset"]).collect())
    assert got == want


def test_stream_distinct_and_range(spark):
    b1, b2 = reading_batches(spark)
    out = run_twice(spark, [b1, b2], aggregates.distinct_by_dataset)
    got = {r["dataset"]: r["n_distinct"] for r in aggregates.read_distinct_counts(spark, out).collect()}
    assert got == {"a": 2, "b": 1, "c": 0}
    out = run_twice(spark, [b1, b2], aggregates.range_by_dataset)
    got = {r["dataset"]: (r["min_v"], r["max_v"], r["diameter"]) for r in aggregates.read_ranges(spark, out).collect()}
    assert got == {"a": (-7, 5, 12), "b": (2 ** 62, 2 ** 62, 0), "c": (None, None, None)}


def test_stream_dedup_once_across_restart(spark):
    b1, b2 = reading_batches(spark)
    out = run_twice(spark, [b1, b2], aggregates.dedup_readings)
    ids = sorted(r["reading_id"] for r in spark.read.parquet(out).collect())
    assert ids == [1, 2, 3, 4, 5, 6]


def test_hourly_counts_include_late_rows(spark):
    b1, b2 = reading_batches(spark)
    out = run_twice(spark, [b1, b2], aggregates.hourly_counts_by_dataset)
    got = {(r["dataset"], r["window_start"]): (r["n_rows"], r["n_values"], r["sum_v"])
           for r in aggregates.read_hourly_counts(spark, out).collect()}
    t0 = dt.datetime(2026, 1, 1)
    assert got[("b", t0 - dt.timedelta(days=3))] == (1, 1, 2 ** 62)
    assert got[("b", t0)] == (3, 3, 3 * 2 ** 62)


def test_stream_matvec(spark):
    cells = spark.createDataFrame([("m", 0, 0, 2), ("m", 0, 1, 3), ("m", 1, 1, None)], "matrix string, i long, j long, a long")
    more = spark.createDataFrame([("m", 0, 0, 2), ("m", 2, 1, 1)], "matrix string, i long, j long, a long")
    vec = spark.createDataFrame([("m", 0, 5), ("m", 1, 7)], "matrix string, j long, x long")
    out = run_twice(spark, [cells, more], lambda s, o, c: matrices.matvec(s, vec, o, c))
    got = sorted((r["i"], r["y"]) for r in matrices.read_products(spark, out).collect())
    assert got == [(0, 41), (2, 7)]


def test_stream_ingest_replaces_older_copies(spark):
    path = "landing/values/d1/f.txt"
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 3)
    schema = "path string, line_no long, line string, landed_at timestamp"
    # Made-up landed lines: a first copy, an identical repeat, then a shorter newer copy.
    first = spark.createDataFrame([(path, 1, "1", t1), (path, 2, "2", t1), (path, 3, "x", t1)], schema)
    repeat = spark.createDataFrame([(path, 1, "1", t1), ("landing/values/d2/g.txt", 1, "9", t1)], schema)
    newer = spark.createDataFrame([(path, 1, "10", t2), ("landing/values/d2/g.txt", 1, "n/a", t2)], schema)
    holder = {}

    def start(stream, out, ckpt):
        holder["t"] = f"{out}/table"
        return ingest.ingest_values(stream, f"{out}/table", f"{out}/quarantine", ckpt)

    run_twice(spark, [first, repeat, newer], start)
    got = sorted((r["dataset"], r["path"], r["line_no"], r["v"]) for r in ingest.read_table(spark, holder["t"]).collect())
    # The newer copy of g.txt holds no valid line, so its older rows are gone too.
    assert got == [("d1", path, 1, 10)]


def test_two_sided_products_equal_the_batch_result_after_every_batch(spark, monkeypatch):
    monkeypatch.setattr(changes, "MERGE_EVERY", 2)
    rng = random.Random(2)
    cells = [("m", rng.randrange(5), rng.choice([0, 0, 0, 1, 2, 3]), rng.choice([None, 0, 1, -4, 2 ** 40])) for _ in range(60)]
    entries = [("m", rng.randrange(5), rng.choice([None, 0, 3, -2])) for _ in range(12)]
    base = tempfile.mkdtemp(prefix="blockwise-stream-test-")
    kinds = {"cells": "matrix string, i long, j long, a long", "entries": "matrix string, j long, x long"}
    arrived = {"cells": [], "entries": []}
    # Entries come before, between and after the cells; the stream stops after each step.
    for step, (some_cells, some_entries) in enumerate([([], entries[:4]), (cells[:30], []), (cells[30:], entries[4:8]), ([], entries[8:])]):
        for name, rows in (("cells", some_cells), ("entries", some_entries)):
            arrived[name] += rows
            spark.createDataFrame(rows, kinds[name]).coalesce(1).write.parquet(f"{base}/{name}/{step}")
        streams = [spark.readStream.schema(kind).parquet(f"{base}/{name}/*") for name, kind in kinds.items()]
        matrices.matvec_two_sided(*streams, f"{base}/out", f"{base}/checkpoint").awaitTermination()
        want = linalg.matvec(*[spark.createDataFrame(arrived[name], kind) for name, kind in kinds.items()])
        assert sorted(matrices.read_products(spark, f"{base}/out").collect()) == sorted(want.collect())


def test_bursts_do_not_depend_on_the_order_of_arrival(spark):
    rng = random.Random(1)
    t0 = dt.datetime(2026, 1, 1)
    minutes = [0, 29, 58, 88, 118, 118, 140, 600, 629.9, 660, 3000, 3029, 3059]
    rows = [(k, d, None, t0 + dt.timedelta(minutes=m), t0) for d in "ab" for k, m in enumerate(minutes, 100 * ord(d)) if d == "a" or k % 2]
    want = []
    for d in "ab":
        burst = []
        for t in sorted(r[3] for r in rows if r[1] == d) + [dt.datetime.max]:
            if burst and t - burst[-1] >= dt.timedelta(minutes=30):
                want.append((d, burst[0], burst[-1], len(burst)))
                burst = []
            burst.append(t)
    rng.shuffle(rows)
    batches = [spark.createDataFrame(part, SCHEMA) for part in (rows[:9], rows[9:] + rows[:3], rows[5:8])]
    out = run_twice(spark, batches, bursts.bursts_by_dataset)
    assert sorted(map(tuple, bursts.read_bursts(spark, out).collect())) == sorted(want)


def test_readings_of_many_days_are_stored_in_few_files_and_shuffled_once_for_bursts(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(k, "a", k, t0 + dt.timedelta(days=k), t0 + dt.timedelta(days=k)) for k in range(60)]
    batches = [spark.createDataFrame(part, SCHEMA).coalesce(1) for part in (rows[:20] + rows[40:], rows[10:50], rows[:1])]
    out = run_twice(spark, batches, aggregates.dedup_readings)
    assert sorted(r["reading_id"] for r in spark.read.parquet(out).collect()) == list(range(60))
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(out) for name in names) < 60
    found = bursts.read_bursts(spark, run_twice(spark, batches, bursts.bursts_by_dataset))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, found.collect())) == [("a", r[3], r[3], 1) for r in rows]


def test_unfinished_and_repeated_writes_count_once(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="blockwise-stream-test-"), "out")
    batch = spark.createDataFrame([("m", 1, 5)], "matrix string, i long, y long").selectExpr("matrix", "i", "CAST(y AS DECIMAL(38,0)) AS y")
    for batch_id in (0, 1, 1):
        changes.write_changes(batch, out, batch_id, matrices.PRODUCTS, matrices._added)
    # A batch that was stopped while it wrote leaves a folder without its mark.
    batch.write.parquet(f"{out}/batch-2-stopped")
    os.remove(f"{out}/batch-2-stopped/_SUCCESS")
    assert matrices.read_products(spark, out).collect() == [("m", 1, 10)]


def test_merged_changes_are_read_once_and_few_folders_are_left(spark, monkeypatch):
    monkeypatch.setattr(changes, "MERGE_EVERY", 2)
    out = os.path.join(tempfile.mkdtemp(prefix="blockwise-stream-test-"), "out")
    for batch_id in range(7):
        batch = spark.createDataFrame([("d", batch_id, 10 ** batch_id)], "dataset string, n long, s long").selectExpr("dataset", "n", "CAST(s AS DECIMAL(38,0)) AS s")
        changes.write_changes(batch, out, batch_id, aggregates.MEANS, aggregates._added_means)
        got = aggregates._added_means(changes.read_changes(spark, out, aggregates.MEANS)).collect()
        assert got == [("d", sum(range(batch_id + 1)), int("1" * (batch_id + 1)))]
    # Batches 0 to 3, 4 to 5, and 6.
    assert changes.read_changes(spark, out, aggregates.MEANS).count() == 3


def test_upserted_rows_replace_those_of_their_keys(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="blockwise-upsert-test-"), "out")
    changes.upsert_rows(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "dataset string, n long"), out, ["dataset"])
    got = changes.upsert_rows(spark.createDataFrame([("b", None), (None, 4), ("01", 5)], "dataset string, n long"), out, ["dataset"])
    assert sorted(map(tuple, got.collect()), key=str) == [("01", 5), ("a", 1), ("b", None), (None, 4)]


def test_a_stop_while_lines_are_merged_loses_and_doubles_nothing(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="blockwise-stream-test-")
    schema = "path string, line_no long, line string, landed_at timestamp"
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 3)
    # Made-up landed lines; the second batch holds a newer copy of one file, the rest of another and an old copy.
    a, b, c = (f"landing/values/d/{name}.txt" for name in "abc")
    first = [(a, 1, "1", t1), (b, 1, "5", t1), (c, 1, "8", t2)]
    second = [(a, 1, "2", t2), (b, 2, "6", t1), (b, 1, "5", t1), (c, 2, "9", t1)]

    def run(rows=None, k=0):
        if rows:
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/landing/{k}")
        stream = spark.readStream.schema(schema).parquet(f"{base}/landing/*")
        ingest.ingest_values(stream, f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint").awaitTermination()
        return sorted((r["path"], r["line_no"], r["v"]) for r in ingest.read_table(spark, f"{base}/table").collect())

    assert run(first) == [(a, 1, 1), (b, 1, 5), (c, 1, 8)]
    monkeypatch.setattr(changes, "MERGE_EVERY", 2)
    merge = ingest._current

    def stopped(rows):
        raise RuntimeError("stopped")

    monkeypatch.setattr(ingest, "_current", stopped)
    with pytest.raises(StreamingQueryException):
        run(second, 1)
    monkeypatch.setattr(ingest, "_current", merge)
    want = [(a, 1, 2), (b, 1, 5), (b, 2, 6), (c, 1, 8)]
    assert sorted((r["path"], r["line_no"], r["v"]) for r in ingest.read_table(spark, f"{base}/table").collect()) == want
    assert run() == want
