"""Joins and frames along time: the latest earlier row, the stretch before each row, and the
intervals that hold a moment.  No group, however large, is gathered in one task, and no pair of rows
is formed that the result does not need.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockwise.functions.numeric import EXACT_SUM_TYPE, exact_mean
from blockwise.operators.ranking import rank_rows
from blockwise.session import freeze, range_partitions, small_side

# Rows of the fullest group that one cell of a trailing frame should hold at most.
ROWS_PER_CELL = 1_000_000
DAY_MICROS = 86_400_000_000


def _keys(cols: Sequence[str]) -> list[Column]:
    """The columns under other names, for the right side of ``_same``."""
    return [F.col(c).alias(f"__of_{c}") for c in cols]


def _same(cols: Sequence[str]) -> Column:
    """A join condition: equal in ``cols``, where two nulls are equal."""
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in cols])


def latest_before(df: DataFrame, others: DataFrame, on: str, take: Sequence[str], by: Sequence[str] = (),
                  tie: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Every row of ``df`` with the columns ``take`` of the latest row of ``others`` whose ``on`` is at or
    before its own (before it, if ``strict``) and which is equal in ``by``: an as-of join.

    Of several others at that moment the one with the greatest ``tie`` counts.  The new columns are
    null where there is none, or where ``on`` or a ``by`` column is null.

    Both tables are laid in one order and range-partitioned, so that a large group, or one moment with
    very many rows, lies in several partitions.  Within a partition the last row of ``others`` seen is
    carried on; each partition starts from the last one of the partitions before it.
    """
    others = others.dropna(subset=[on, *by])
    found = F.struct(on, *[F.col(c).alias(f"__tie{k}") for k, c in enumerate(tie)], *[F.col(c).alias(f"__take{k}") for k, c in enumerate(take)])
    # Rows equal in time and kind are told apart by a hash, so that they can be split.
    rows = df.select(*df.columns, F.lit(not strict).alias("__late"), F.xxhash64(*df.columns).alias("__spread"))
    seen = others.select(*by, on, found.alias("__found"), F.lit(strict).alias("__late"), F.lit(0).cast("long").alias("__spread"), F.lit(True).alias("__other"))
    order = [*by, on, "__late", "__found", "__spread"]
    both = rows.unionByName(seen, allowMissingColumns=True)
    placed = freeze(both.repartitionByRange(range_partitions(both), *order)).withColumn("__pid", F.spark_partition_id())

    blocks = placed.groupBy("__pid", *by).agg(F.max("__found").alias("__last"))
    before = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = small_side(blocks.select(*_keys(["__pid", *by]), F.max("__last").over(before).alias("__start")))
    up_to = Window.partitionBy("__pid", *by).orderBy(*order[len(by):]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = placed.withColumn("__last", F.last("__found", ignorenulls=True).over(up_to)).where("__other is null")
    latest = F.when(F.col(on).isNotNull(), F.coalesce("__last", "__start"))
    return within.join(starts, _same(["__pid", *by])).select(*df.columns, latest.alias("__latest")).select(
        *df.columns, *[F.col(f"__latest.__take{k}").alias(c) for k, c in enumerate(take)])


def _cells(df: DataFrame, stretch: Sequence[str], col: str, micros: int) -> int:
    """Into how many equal cells a stretch of ``micros`` is cut so that the fullest one's stay small."""
    fullest = df.groupBy(*stretch).agg(F.count(col).alias("n")).agg(F.max("n")).first()[0] or 0
    cells = max(1, -(-fullest // ROWS_PER_CELL))
    while micros % cells:
        cells += 1
    return cells


def with_time_before(df: DataFrame, by: Sequence[str], on: str, micros: int, col: str = "v") -> DataFrame:
    """``df`` with ``n_before``, ``sum_before`` and ``max_before``: the number, exact sum and maximum of the
    non-null ``col`` of those rows equal in ``by`` whose timestamp ``on`` is earlier than the row's own, by
    ``micros`` microseconds at most.

    Time is cut into cells, a whole number of which makes up the frame: as many as it takes for the
    fullest group's cells to stay small.  A row's frame is then the part of its own cell before it, the
    part of the frame's first cell from the same offset on, and whole cells between, whose totals are
    formed once.  Each row is read in two cells, whatever the length of the frame.
    """
    at = F.unix_micros(on)
    whole = df.withColumn("__frame", F.expr(f"(unix_micros(`{on}`) - pmod(unix_micros(`{on}`), {micros})) div {micros}"))
    cells = _cells(whole, [*by, "__frame"], col, micros)
    size = micros // cells
    placed = df.withColumns({"__offset": F.pmod(at, F.lit(size)), "__cell": F.expr(f"(unix_micros(`{on}`) - pmod(unix_micros(`{on}`), {size}L)) div {size}L")})

    own, past = (F.struct((F.col("__cell") + k).alias("__in"), F.lit(k > 0).alias("__past")) for k in (0, cells))
    rows = placed.select(*df.columns, "__offset", F.inline(F.when(F.col(col).isNull(), F.array(own)).otherwise(F.array(own, past))))
    keys = [*by, "__in"]
    earlier = Window.partitionBy(*keys).orderBy("__offset").rangeBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.desc("__offset")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    parts = {"a": (F.when(~F.col("__past"), F.col(col)), earlier), "b": (F.when(F.col("__past"), F.col(col)), later)}
    framed = rows.select("*", *[f(v.cast(kind)).over(w).alias(f"__{name}{part}") for part, (v, w) in parts.items()
                                for name, f, kind in (("n", F.count, "long"), ("s", F.sum, EXACT_SUM_TYPE), ("m", F.max, "long"))]).where("not __past")
    found = ["a", "b"]
    if cells > 1:
        totals = placed.groupBy(*by, F.col("__cell").alias("__in")).agg(
            F.count(col).alias("n"), F.sum(F.col(col).cast(EXACT_SUM_TYPE)).alias("s"), F.max(col).alias("m"))
        between = Window.partitionBy(*by).orderBy("__in").rangeBetween(1 - cells, -1)
        totals = totals.select(*_keys(keys), F.sum("n").over(between).alias("__nc"), F.sum("s").over(between).alias("__sc"), F.max("m").over(between).alias("__mc"))
        framed = framed.join(totals, _same(keys))
        found.append("c")

    def added(name: str, kind: str) -> Column:
        return reduce(lambda x, y: x + y, [F.coalesce(f"__{name}{part}", F.lit(0).cast(kind)) for part in found]).cast(kind)

    return framed.select(*df.columns, added("n", "long").alias("n_before"), added("s", EXACT_SUM_TYPE).alias("sum_before"),
                         F.greatest(*[f"__m{part}" for part in found]).alias("max_before"))


def _covered(intervals: DataFrame, points: DataFrame, by: Sequence[str], start: str, end: str, at: str) -> tuple[DataFrame, DataFrame]:
    """Both tables with the columns ``__level`` and ``__block``, in which an interval and a point of it are
    equal exactly once.

    The moments of a group are numbered.  An interval holds a run of numbers, which falls into at most
    two blocks of each length 1, 2, 4, ...; a point lies in one block of each length.
    """
    moments = rank_rows(points.select(*by, at).dropna().distinct(), [at], by, "__rank")
    moments = freeze(moments)
    ends = moments.select(*by, F.col(at).alias("__t"), F.col(at).alias("__last"), (F.col("__rank") + 1).alias("__n"))
    # Most intervals of a long table may hold no moment: these go before their starts are placed.
    reached = latest_before(intervals.withColumn("__t", F.col(end)), ends, "__t", ["__n", "__last"], by, strict=True).withColumnRenamed("__n", "__b")
    reached = freeze(reached.where(F.col("__last") >= F.col(start)).drop("__last"))
    reached = latest_before(reached.withColumn("__t", F.col(start)), ends, "__t", ["__n"], by, strict=True).withColumnRenamed("__n", "__a")
    held = reached.drop("__t").withColumn("__a", F.coalesce("__a", F.lit(0)))
    # At each length, the first block if its number is odd and the last one if its is even.
    blocks = F.expr("""flatten(transform(sequence(0, cast(log2(__b - __a) as int) + 1), l -> array(
        struct(l AS __level, shiftright(__a + shiftleft(1L, l) - 1, l) AS __block, shiftright(__a + shiftleft(1L, l) - 1, l) % 2 = 1 AS __odd),
        struct(l AS __level, shiftright(__b, l) - 1 AS __block, shiftright(__b, l) % 2 = 1 AS __odd))))""")
    inside = F.expr("__odd AND shiftleft(__block, __level) >= __a AND shiftleft(__block + 1, __level) <= __b")
    held = held.select("*", F.inline(blocks)).where(inside).drop("__odd", "__a", "__b")
    highest = moments.agg(F.max("__rank")).first()[0] or 0
    levels = moments.withColumn("__level", F.explode(F.sequence(F.lit(0), F.lit(highest.bit_length()))))
    return held, levels.withColumn("__block", F.expr("shiftright(__rank, __level)")).drop("__rank")


def interval_pairs(intervals: DataFrame, points: DataFrame, by: Sequence[str], start: str, end: str, at: str) -> DataFrame:
    """Every interval of ``intervals`` with every different moment ``at`` of ``points`` that it holds
    (start <= at < end) and that is equal in ``by``, each pair once.  Long and short intervals are
    joined alike, by equality."""
    held, levels = _covered(intervals, points, by, start, end, at)
    return held.join(levels, [*by, "__level", "__block"]).select(*intervals.columns, at)


def interval_totals(intervals: DataFrame, points: DataFrame, by: Sequence[str], start: str, end: str, at: str) -> DataFrame:
    """(by..., at, n, earliest) for every different moment of ``points`` that some interval holds: how many
    do (start <= at < end), and the earliest start among them.  Intervals are added up before they meet the
    moments, so the work does not grow with the number of pairs."""
    held, levels = _covered(intervals, points, by, start, end, at)
    sums = held.groupBy(*by, "__level", "__block").agg(F.count(F.lit(1)).alias("n"), F.min(start).alias("earliest"))
    return levels.join(sums, [*by, "__level", "__block"]).groupBy(*by, at).agg(F.sum("n").alias("n"), F.min("earliest").alias("earliest"))


def daily_means(df: DataFrame, by: Sequence[str], on: str, col: str = "v") -> DataFrame:
    """(by..., day, n, mean): a series without gaps from values seen at irregular times.

    A value holds until the next one of its group, the last one until the end of its UTC day.  The mean
    weighs each value with the time it held within the day, in exact integers; a group's first day starts
    with its first value.  ``n`` is the number of values seen that day, 0 on days filled in.  ``df`` holds
    one row for each group and time; rows without a time or value are left out.

    Neighbours in time are only sought within cells, a day or less.  What is left of a cell, the sum up
    to its last value and that value, is one row.
    """
    def cell_of(t: str, size: int) -> Column:
        return F.expr(f"({t} - pmod({t}, {size}L)) div {size}L")

    points = df.select(*by, F.unix_micros(on).alias("__t"), F.col(col).cast("decimal(19,0)").alias("__v")).dropna(subset=["__t", "__v"])
    size = DAY_MICROS // _cells(points.withColumn("__day", cell_of("__t", DAY_MICROS)), [*by, "__day"], "__v", DAY_MICROS)
    placed = points.withColumn("__cell", cell_of("__t", size))
    after = F.lead("__t").over(Window.partitionBy(*by, "__cell").orderBy("__t"))
    cells = placed.withColumn("__held", (after - F.col("__t")).cast("decimal(12,0)")).groupBy(*by, "__cell").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__t").alias("__first"), F.max("__t").alias("__last"), F.max_by("__v", "__t").alias("__v"),
        F.coalesce(F.sum((F.col("__v") * F.col("__held")).cast(EXACT_SUM_TYPE)), F.lit(0)).cast(EXACT_SUM_TYPE).alias("__sum"))

    in_order = Window.partitionBy(*by).orderBy("__cell")
    until = F.coalesce(F.lead("__first").over(in_order), (cell_of("__last", DAY_MICROS) + 1) * DAY_MICROS)
    start = F.when(F.lag("__first").over(in_order).isNull(), F.col("__first"))
    spans = cells.select("*", until.alias("__until"), start.alias("__start"), cell_of("__last", DAY_MICROS).alias("__own"))
    days = spans.withColumn("__day", F.explode(F.sequence("__own", cell_of("(__until - 1)", DAY_MICROS))))
    begin, own = F.col("__day") * DAY_MICROS, F.col("__day") == F.col("__own")
    held = (F.least("__until", begin + DAY_MICROS) - F.greatest("__last", begin)).cast("decimal(12,0)")
    totals = days.groupBy(*by, "__day").agg(
        F.sum(F.when(own, F.col("__n")).otherwise(0)).alias("n"), F.min(F.when(own, F.col("__start"))).alias("__start"),
        F.sum((F.col("__v") * held).cast(EXACT_SUM_TYPE) + F.when(own, F.col("__sum")).otherwise(0)).cast(EXACT_SUM_TYPE).alias("__sum"))
    totals = totals.withColumn("__length", F.coalesce(begin + DAY_MICROS - F.col("__start"), F.lit(DAY_MICROS)))
    return totals.select(*by, F.date_from_unix_date(F.col("__day").cast("int")).alias("day"), "n", exact_mean("__sum", "__length").alias("mean"))
