"""Landed files of one signed integer per line, stored as a table of lines.

The line table has columns (path, line_no, line, landed_at); one file may land more than once.
A *copy* is one (path, landed_at); identical rows of one copy are the same line landed twice.
The dataset of a file is the third '/'-separated segment of its path
(``landing/values/<dataset>/...``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwise.functions.integers import evaluate_once, parse_integer
from blockwise.functions.numeric import exact_mean


def dataset_of(path: Column) -> Column:
    """Third '/'-separated segment of a landed path."""
    return F.element_at(F.split(path, "/", -1), 3)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed value ``v`` (NULL when invalid) and ``reason`` (NULL when valid)."""
    value, reason = parse_integer(F.col("line"))
    return evaluate_once(lines, {"v": value, "reason": reason})


class StrictModeError(ValueError):
    """Raised in strict mode when a landed line is not one integer."""


def read_values(lines: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into typed values and a quarantine.

    Returns ``(values, quarantine)``: values are (path, line_no, landed_at, v) for every valid
    row, copies included; the quarantine is (path, line_no, landed_at, line, reason) for every
    invalid row.  With ``strict=True`` the first invalid line raises ``StrictModeError``.
    """
    parsed = parse_lines(lines)
    values = parsed.where(F.col("reason").isNull()).select("path", "line_no", "landed_at", "v")
    quarantine = parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "landed_at", "line", "reason")
    if strict:
        bad = quarantine.limit(1).collect()
        if bad:
            b = bad[0]
            raise StrictModeError(f"{b['path']}:{b['line_no']}: {b['reason']}: {b['line']!r}")
    return values, quarantine


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (path, landed_at, line_no): identical repeated rows of a copy count once."""
    return lines.dropDuplicates(["path", "landed_at", "line_no"])


def current_lines(lines: DataFrame) -> DataFrame:
    """Lines of each path's latest copy (greatest landed_at), each line once.

    The latest landing per path is a small aggregate (one row per path) joined back by
    (path, landed_at); lines of older copies drop out even where the newer copy lacks them.
    """
    latest = lines.groupBy("path").agg(F.max("landed_at").alias("landed_at"))
    return distinct_lines(lines.join(latest, ["path", "landed_at"]))


def current_values(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(values, quarantine) of the current copies.

    values: (dataset, path, line_no, v, landed_at), one row per valid current line.
    quarantine: (path, line_no, landed_at, line, reason) for every invalid current line.
    """
    parsed = parse_lines(current_lines(lines)).withColumn("dataset", dataset_of(F.col("path")))
    values = parsed.where(F.col("reason").isNull()).select("dataset", "path", "line_no", "v", "landed_at")
    quarantine = parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "landed_at", "line", "reason")
    return values, quarantine


def file_report(lines: DataFrame) -> DataFrame:
    """One row per copy: (path, landed_at, dataset, n_lines, n_valid, n_invalid, is_current)."""
    parsed = parse_lines(distinct_lines(lines))
    copies = parsed.groupBy("path", "landed_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
        F.count_if(F.col("reason").isNotNull()).alias("n_invalid"),
    )
    latest = copies.groupBy("path").agg(F.max("landed_at").alias("__latest"))
    return copies.join(latest, "path").select(
        "path", "landed_at", dataset_of(F.col("path")).alias("dataset"),
        F.col("n_lines").cast("long"), F.col("n_valid").cast("long"), F.col("n_invalid").cast("long"),
        (F.col("landed_at") == F.col("__latest")).alias("is_current"),
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Paths with two or more rows for some line_no, and how their first and latest copies differ.

    (path, n_copies, first_landed_at, last_landed_at, n_changed); n_changed counts line numbers
    whose text differs between the two copies or that only one of them has.
    """
    repeated = lines.groupBy("path", "line_no").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= 2)
    flagged = repeated.select("path").distinct()
    copies = lines.join(flagged, "path").groupBy("path").agg(
        F.count_distinct("landed_at").cast("long").alias("n_copies"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"),
    )
    uniq = distinct_lines(lines.join(flagged, "path")).select("path", "landed_at", "line_no", "line")
    first = uniq.join(copies.select("path", F.col("first_landed_at").alias("landed_at")), ["path", "landed_at"]) \
        .select("path", "line_no", F.col("line").alias("l_first"))
    last = uniq.join(copies.select("path", F.col("last_landed_at").alias("landed_at")), ["path", "landed_at"]) \
        .select("path", "line_no", F.col("line").alias("l_last"))
    diff = first.join(last, ["path", "line_no"], "full_outer").where(
        ~F.col("l_first").eqNullSafe(F.col("l_last"))
    ).groupBy("path").agg(F.count(F.lit(1)).alias("n_changed"))
    return copies.join(diff, "path", "left").select(
        "path", "n_copies", "first_landed_at", "last_landed_at",
        F.when(F.col("n_copies") > 1, F.coalesce("n_changed", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_changed"),
    )


def restated_results(lines: DataFrame) -> DataFrame:
    """One row per dataset with a path that landed more than once: n, mean, n_distinct and
    max_distance of its valid values, by every path's first copy (``_before``) and by its latest
    (``_after``).

    Both sides are counted in one pass, first per value, so a frequent value is one row from then
    on.  mean and max_distance are NULL where no value is valid.
    """
    copies = lines.groupBy("path").agg(F.min("landed_at").alias("__first"), F.max("landed_at").alias("__last")) \
        .withColumn("dataset", dataset_of(F.col("path")))
    restated = copies.where(F.col("__first") < F.col("__last")).select("dataset").distinct()
    chosen = lines.join(copies.join(restated, "dataset", "left_semi"), "path") \
        .where(F.col("landed_at").isin(F.col("__first"), F.col("__last")))
    sides = {"before": "__first", "after": "__last"}
    per_value = parse_lines(distinct_lines(chosen)).groupBy("dataset", "v").agg(
        *[F.count_if((F.col("landed_at") == F.col(at)) & F.col("v").isNotNull()).alias(side) for side, at in sides.items()])
    v, found = F.col("v"), []
    for side in sides:
        times, here = F.col(side).cast("decimal(19,0)"), F.when(F.col(side) > 0, v)
        found += [F.sum(side).alias(f"n_{side}"), F.count(here).alias(f"n_distinct_{side}"),
                  F.sum(here.cast("decimal(19,0)") * times).cast("decimal(38,0)").alias(f"s_{side}"),
                  (F.max(here) - F.min(here)).alias(f"max_distance_{side}")]
    names = [f"{name}_{side}" for name in ("n", "mean", "n_distinct", "max_distance") for side in sides]
    means = {f"mean_{side}": exact_mean(f"s_{side}", f"n_{side}").alias(f"mean_{side}") for side in sides}
    return per_value.groupBy("dataset").agg(*found).select("dataset", *[means.get(name, F.col(name)) for name in names])
