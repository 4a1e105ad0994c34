"""Distances on the integer line: pairs, diameters, cross-group maxima, band and nearest joins.

The only distance is abs(a - b) on scalars, so the largest distance in a set is max - min and
the largest distance between two sets is greatest(max_a - min_b, max_b - min_a).  Operators that
need the maximum use those identities in one aggregate; operators whose output *is* the pairs
(``pair_distances``, ``close_pairs``) are equi-joins on tiles or bands, never a cross join.
Differences are BIGINT; with ANSI mode on, one that does not fit raises instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwise.functions.search import sorted_literal, with_count_le
from blockwise.operators.aggregates import value_range
from blockwise.operators.ranking import hash_groups, rank_rows
from blockwise.session import small_side


def _present(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull())


def default_tiles(df: DataFrame) -> int:
    """Tiles for ``pair_distances``: about twice as many tile pairs as the cluster has cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    k = 1
    while k * (k + 1) // 2 < 2 * cores:
        k += 1
    return k


def pair_distances(df: DataFrame, col: str = "v", id_col: str = "id", tiles: int | None = None) -> DataFrame:
    """Every unordered pair of rows with a value, once: (id_a, id_b, distance), id_a < id_b.

    Rows are hashed into ``tiles`` blocks.  A row of block g is sent as the left side of tiles
    (g, g..k-1) and as the right side of tiles (0..g, g); the tiles are equi-joined, so each pair
    of blocks meets in exactly one task.  Each row is copied k times, so k follows the number of
    cores (``default_tiles``), not the number of rows.  Ids must be unique.
    """
    k = max(int(tiles or default_tiles(df)), 1)
    rows = _present(df, col).select(F.col(id_col).alias("__id"), F.col(col).alias("__v"),
                                    hash_groups(F.col(id_col), k).alias("__b"))
    left = rows.select(
        F.col("__id").alias("id_l"), F.col("__v").alias("v_l"), F.col("__b").alias("b_l"),
        F.explode(F.sequence(F.col("__b"), F.lit(k - 1).cast("long"))).alias("t_hi"),
    ).withColumn("t_lo", F.col("b_l"))
    right = rows.select(
        F.col("__id").alias("id_r"), F.col("__v").alias("v_r"), F.col("__b").alias("b_r"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("__b"))).alias("t_lo"),
    ).withColumn("t_hi", F.col("b_r"))
    left = left.repartition("t_lo", "t_hi")
    right = right.repartition("t_lo", "t_hi")
    joined = left.hint("shuffle_hash").join(right, ["t_lo", "t_hi"])
    keep = (F.col("b_l") != F.col("b_r")) | (F.col("id_l") < F.col("id_r"))
    return joined.where(keep).select(
        F.least("id_l", "id_r").alias("id_a"), F.greatest("id_l", "id_r").alias("id_b"),
        F.abs(F.col("v_l") - F.col("v_r")).alias("distance"),
    )


def max_pairwise_distance(df: DataFrame, col: str = "v", by: list[str] | tuple = (), method: str = "range",
                          id_col: str = "id") -> DataFrame:
    """Largest abs(x - y) over all pairs of rows with a value: 0 for one row, NULL for none.

    ``method="range"`` computes max - min in one scan; ``method="pairs"`` lists the pairs and is
    only for small inputs.
    """
    if method == "pairs":
        if by:
            raise ValueError("method='pairs' takes no grouping")
        has_rows = _present(df, col).limit(1).count() > 0
        best = pair_distances(df, col, id_col).agg(F.max("distance").alias("m"))
        single = F.lit(0 if has_rows else None).cast("long")
        return best.select(F.coalesce("m", single).alias("max_distance"))
    return value_range(df, col, by).select(*by, F.col("diameter").alias("max_distance"))


def group_diameters(df: DataFrame, group: str, col: str = "v") -> DataFrame:
    """(group, diameter): max - min of the group's non-null values; NULL when it has none."""
    return value_range(df, col, [group]).select(group, "diameter")


def cross_group_distances(df: DataFrame, group: str, col: str = "v") -> DataFrame:
    """(g_a, g_b, max_distance) for every pair of groups with values, g_a < g_b.

    Works on one row per group: greatest(max_a - min_b, max_b - min_a).
    """
    stats = _present(df, col).groupBy(group).agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    a = stats.select(F.col(group).alias("g_a"), F.col("lo").alias("lo_a"), F.col("hi").alias("hi_a"))
    b = stats.select(F.col(group).alias("g_b"), F.col("lo").alias("lo_b"), F.col("hi").alias("hi_b"))
    pairs = a.join(b, F.col("g_a") < F.col("g_b"))
    return pairs.select(
        "g_a", "g_b",
        F.greatest(F.col("hi_a") - F.col("lo_b"), F.col("hi_b") - F.col("lo_a")).alias("max_distance"),
    )


def max_pairwise_distance_blocked(df: DataFrame, group: Column, col: str = "v",
                                  by: list[str] | tuple = ()) -> DataFrame:
    """The largest pairwise distance (per ``by`` group) from group diameters and between-group
    maxima: (by..., max_distance).

    With one row (g, lo, hi) per group, the largest distance between two different groups is
    max over a != b of hi_a - lo_b.  It follows from the largest maximum and smallest minimum
    and, when one group holds both, the runners-up from the other groups, so about sqrt(N)
    groups need no list of group pairs.  Everything stays distributed: two small aggregates
    and a join on ``by``.
    """
    keys = list(by) if by else ["__all"]
    rows = _present(df, col)
    groups_of = df.select(*by).distinct() if by else None
    if not by:
        rows = rows.withColumn("__all", F.lit(0))
    stats = rows.groupBy(*keys, group.alias("g")).agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    best = stats.groupBy(*keys).agg(
        F.max(F.col("hi") - F.col("lo")).alias("within"),
        F.min(F.struct("lo", "g")).alias("l1"), F.max(F.struct("hi", "g")).alias("h1"),
        F.count(F.lit(1)).alias("k"),
    )
    runner = stats.join(small_side(best), keys).groupBy(*keys).agg(
        F.first("within").alias("within"), F.first("l1").alias("l1"), F.first("h1").alias("h1"),
        F.first("k").alias("k"),
        F.min(F.when(F.col("g") != F.col("l1.g"), F.col("lo"))).alias("l2"),
        F.max(F.when(F.col("g") != F.col("h1.g"), F.col("hi"))).alias("h2"),
    )
    between = F.when(
        F.col("k") >= 2,
        F.when(F.col("l1.g") != F.col("h1.g"), F.col("h1.hi") - F.col("l1.lo")).otherwise(
            F.greatest(F.col("h1.hi") - F.col("l2"), F.col("h2") - F.col("l1.lo"))
        ),
    )
    result = runner.select(*keys, F.greatest(F.col("within"), between).alias("max_distance"))
    if not by:
        # One row even without values: NULL, like max - min over nothing.
        return df.sparkSession.range(1).select(F.lit(0).alias("__all")).join(result, "__all", "left") \
            .select("max_distance")
    return groups_of.join(result, list(by), "left")


def close_pairs(df: DataFrame, d: int, col: str = "v", id_col: str = "id") -> DataFrame:
    """Every unordered pair with abs(v_a - v_b) <= d: (id_a, id_b, distance), id_a < id_b.

    Values are cut into bands of width max(d, 1); a pair within d lies in the same or adjacent
    bands, so each row joins the three bands around its own by equality.  Ids must be unique.
    """
    w = max(int(d), 1)
    rows = _present(df, col).select(F.col(id_col).alias("__id"), F.col(col).alias("__v"),
                                    F.expr(f"(`{col}` - pmod(`{col}`, {w}L)) div {w}L").alias("__band"))
    left = rows.select(F.col("__id").alias("id_a"), F.col("__v").alias("v_a"), F.col("__band").alias("band"))
    right = rows.select(
        F.col("__id").alias("id_b"), F.col("__v").alias("v_b"),
        F.explode(F.array(F.col("__band") - 1, F.col("__band"), F.col("__band") + 1)).alias("band"),
    )
    joined = left.join(right, "band").where(F.col("id_a") < F.col("id_b"))
    dist = F.abs(F.col("v_a") - F.col("v_b"))
    return joined.where(dist <= F.lit(int(d))).select("id_a", "id_b", dist.alias("distance"))


def eccentricity(df: DataFrame, col: str = "v", id_col: str = "id") -> DataFrame:
    """(id, eccentricity): distance to the farthest other row, greatest(v - min, max - v)."""
    rows = _present(df, col)
    ext = rows.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = F.lit(ext["lo"]).cast("long"), F.lit(ext["hi"]).cast("long")
    return rows.select(id_col, F.greatest(F.col(col) - lo, hi - F.col(col)).alias("eccentricity"))


def nearest_point(df: DataFrame, points: list[tuple[int, int]], col: str = "v") -> DataFrame:
    """Add (point_id, distance) of the nearest point to each row's value.

    ``points`` are (value, id) pairs of a small fixed point set.  Ties go to the smaller point
    value, then the smaller id.  Each row does a binary search for its neighbours among the
    sorted distinct point values.  Rows with a NULL value get NULLs.
    """
    best: dict[int, int] = {}
    for value, pid in points:
        if value is not None and (value not in best or pid < best[value]):
            best[value] = pid
    values = sorted(best)
    ids = [best[v] for v in values]
    m = len(values)
    arr = sorted_literal(values)
    id_arr = F.lit(ids).cast("array<long>") if m else F.lit(None).cast("array<long>")
    x = F.col(col)
    out = with_count_le(df, arr, m, x, "__idx")
    below = F.when(F.col("__idx") >= 1, F.element_at(arr, F.col("__idx").cast("int")))
    above = F.when(F.col("__idx") < m, F.element_at(arr, (F.col("__idx") + 1).cast("int")))
    d_below, d_above = x - below, above - x
    use_below = above.isNull() | (below.isNotNull() & (d_below <= d_above))
    pick = F.when(use_below, F.col("__idx")).otherwise(F.col("__idx") + 1)
    return out.select(
        *df.columns,
        F.when(x.isNotNull(), F.element_at(id_arr, pick.cast("int"))).alias("point_id"),
        F.when(x.isNotNull(), F.when(use_below, d_below).otherwise(d_above)).alias("distance"),
    )


def min_gap(df: DataFrame, col: str = "v", by: list[str] | tuple = (), num_partitions: int | None = None) -> DataFrame:
    """Smallest difference between two different values: (by..., min_gap), NULL below two values.

    The distinct values are positioned with ``rank_rows`` and each is joined to its successor
    by (group, position + 1), so neighbours meet without a per-group window.
    """
    distinct = _present(df, col).select(*by, col).distinct()
    ranked = rank_rows(distinct, [col], by, pos_col="__pos", num_partitions=num_partitions)
    nxt = ranked.select(*[F.col(c).alias(f"__n_{c}") for c in by], (F.col("__pos") - 1).alias("__pos"),
                        F.col(col).alias("__next"))
    cond = [F.col(c) == F.col(f"__n_{c}") for c in by] + [ranked["__pos"] == nxt["__pos"]]
    gaps = ranked.join(nxt, cond).select(*[ranked[c] for c in by], (F.col("__next") - ranked[col]).alias("gap"))
    best = gaps.groupBy(*by).agg(F.min("gap").alias("min_gap"))
    if not by:
        return best
    groups = distinct.select(*by).distinct()
    return groups.join(best, list(by), "left")
