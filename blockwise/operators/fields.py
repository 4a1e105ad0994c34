"""The fields that a column of JSON texts holds, found from the data."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwise.session import freeze


def parsed(text: Column) -> Column:
    """The text as a variant; null where it is not exactly one JSON value or an object names a field twice.

    The parser stops after the first value and ignores what follows.  So the text is put in an array
    before a mark: only a single whole value leaves the mark in second place.
    """
    mark = uuid.uuid4().hex
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{mark}"]')))
    whole = (F.try_variant_get(array, "$[1]", "string") == mark) & F.try_variant_get(array, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(array, "$[0]", "variant"))


def kind(value: Column) -> Column:
    """The JSON type of a variant."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.when(name == "VOID", "null").when(name.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(name)).otherwise("number")


def json_fields(df: DataFrame, col: str) -> DataFrame:
    """(path, type, n): how many rows of ``df`` have a value of each type at each path of the JSON in ``col``.

    The whole text has the path ``''``; a field's is its object's, ``/`` and its name, with ``~`` as ``~0`` and
    ``/`` as ``~1``.  Elements of arrays have none.  Types are object, array, string, number, boolean and null,
    and for the whole text also missing (null) and malformed.  Texts nested deeper than 1,000 levels, or with
    numbers of over 1,000 digits, exceed the parser and count as malformed.

    Equal texts are parsed once.  Objects are opened level by level, as deep as the data go.
    """
    texts = df.groupBy(F.col(col).alias("text")).agg(F.count(F.lit(1)).alias("n"))
    level = freeze(texts.select(F.lit("").alias("path"), "text", "n", parsed(F.col("text")).alias("value")))
    odd = F.when(F.col("text").isNull(), "missing").when(F.col("value").isNull(), "malformed")
    level = level.select("path", "n", "value", F.coalesce(odd, kind(F.col("value"))).alias("type"))
    found = []
    while True:
        counts = freeze(level.groupBy("path", "type").agg(F.sum("n").alias("n")))
        found.append(counts)
        if counts.where("type = 'object'").isEmpty():
            return reduce(DataFrame.unionByName, found)
        name = F.replace(F.replace("key", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
        inside = level.where("type = 'object'").withColumnRenamed("value", "object").lateralJoin(
            df.sparkSession.tvf.variant_explode(F.col("object").outer()))
        level = freeze(inside.select(F.concat("path", F.lit("/"), name).alias("path"), "n", "value", kind(F.col("value")).alias("type")))
