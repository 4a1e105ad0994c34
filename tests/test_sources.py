"""Text readers and the key-ordered writer."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blockwise.operators import aggregates, linalg
from blockwise.sources import sinks, text, values


def write_text(lines):
    folder = tempfile.mkdtemp(prefix="blockwise-text-test-")
    with open(os.path.join(folder, "part.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))
    return folder


def test_read_value_text(spark):
    folder = write_text(["1", "2", "3", "6", "-8", " 05", "+5"])
    df = text.read_value_text(spark, folder)
    assert aggregates.mean(df).first()["mean"] == 14 / 7
    assert aggregates.count_distinct(df).first()[0] == 6


def test_read_value_text_strict(spark):
    folder = write_text(["1", "2.5"])
    with pytest.raises(values.StrictModeError):
        text.read_value_text(spark, folder)
    assert [r["v"] for r in text.read_value_text(spark, folder, strict=False).collect()] == [1]


def test_read_matrix_vector_text(spark):
    folder = write_text(["0 0 2", "0 1 3", "1 1 4", "-1 0 5", "-1 1 7"])
    cells, vector = text.read_matrix_vector_text(spark, folder)
    assert sorted((r["i"], r["y"]) for r in linalg.matvec(cells, vector).collect()) == [(0, 31), (1, 28)]


def test_write_ordered_files_follow_key_order(spark):
    rows = [(i, f"d{i % 3}", (i * 7919) % 101 if i % 13 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, dataset string, v long").repartition(7)
    out = os.path.join(tempfile.mkdtemp(prefix="blockwise-ordered-test-"), "out")
    sinks.write_ordered(df, ["dataset", "v", "id"], out, num_partitions=6)
    files = sorted(glob.glob(os.path.join(out, "part-*.parquet")))
    assert len(files) > 1
    got = [tuple(r.values()) for f in files for r in pq.read_table(f).to_pylist()]
    key = [(d, v is None, v if v is not None else 0, i) for i, d, v in got]
    assert key == sorted(key)
    assert sorted(got, key=lambda r: r[0]) == sorted([(i, d, v) for i, d, v in rows], key=lambda r: r[0])
    assert spark.read.parquet(out).where(F.col("v").isNull()).count() == sum(1 for r in rows if r[2] is None)
