"""Helpers shared by the text operators: Arrow batches, bounded samples, written tables."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockwise.session import work_path


_shipped: set[str] = set()


def map_arrow(df: DataFrame, run: Callable, schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow`` for functions of this package, which is sent to the executors once per
    application, so that it need not be installed there."""
    context, package = df.sparkSession.sparkContext, Path(__file__).parents[1]
    if context.applicationId not in _shipped and package.is_dir():
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='blockwise-')}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, compute: Callable[..., list], inputs: Sequence[str],
                fields: Sequence[tuple[str, str]], slice_rows: int = 256) -> DataFrame:
    """Append columns that Python computes from whole rows, a slice of an Arrow batch at a time.

    ``compute`` gets one Python list per input column and returns one list (or Arrow array) per
    field of ``fields`` (name, DDL type).  A column of ``df`` whose name equals a new one, in any
    case, is replaced.  No rows are shuffled.
    """
    names = [c.lower() for c in df.columns]
    at = [names.index(c.lower()) for c in inputs]
    new = T.StructType([T.StructField(n, T._parse_datatype_string(t)) for n, t in fields])
    taken = {n.lower() for n, _ in fields}
    kept = [i for i, n in enumerate(names) if n not in taken]
    schema = T.StructType([df.schema.fields[i] for i in kept] + new.fields)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type
        kinds = [to_arrow_type(f.dataType) for f in new.fields]
        for whole in batches:
            for start in range(0, whole.num_rows, slice_rows):
                batch = whole.slice(start, slice_rows)
                made = compute(*[batch.column(i).to_pylist() for i in at])
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, k) for x, k in zip(made, kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + arrays, names=schema.names)

    return map_arrow(df, run, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back: the lineage is cut and
    later reads do not depend on any executor."""
    spark, path = df.sparkSession, work_path(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of a table of ids, the same ones on every run: those whose key has
    the smallest hashes.  Every task keeps no more than ``rows`` candidates."""
    return df.orderBy(F.xxhash64(F.lit("sample"), F.col(key)), F.col(key)).limit(rows)


def crc_remainder(key: Column, divisor: int) -> Column:
    """CRC-32 of the key as text, modulo ``divisor``; splits rows into folds that never change."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(divisor))
