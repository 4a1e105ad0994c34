"""Importance of the nodes of link tables, by repeated sparse products.

The rank of a node is (1 - d) / n plus d times the ranks handed on to it; a node hands its rank on
in equal parts along its links, and one without links to all nodes alike.  That last share is the
same for every node, so ranks are in proportion to x = 1 + d P x, where P only follows links.  x is
the sum of 1, dP1, (dP)^2 1 and so on.  When the largest entry of the newest term is e, all terms
after it add less than e times x to any entry, which bounds the relative error of every rank.

After a few steps a term is nearly a fixed multiple of the one before, and so are all that follow.  Their
sum is then added at once; what it misses of x is the next term, so the bound holds as before.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.functions.numeric import exact_sum
from blockwise.session import freeze, small_side

# Products between two checkpoints.
STEPS_PER_CHECK = 8
# Parts into which the links of one node are dealt, so that Spark can also split those of a node with
# very many: a table summed by the very keys of a join would keep them together.
LINK_PARTS = 4


class NotConvergedError(ArithmeticError):
    """Raised when the ranks do not reach the allowed error."""


def link_rank(cells: DataFrame, damping: float = 0.85, error: float = 1e-5) -> DataFrame:
    """(matrix, node, rank) for tables of cells (matrix, i, j, a), where column j links to row i if
    the listings of the cell do not add up to 0.  The ranks of a matrix add up to 1 and each is
    right to within ``error`` of itself; otherwise ``NotConvergedError`` is raised.
    """
    listed = cells.where(F.col("a").isNotNull()).groupBy("matrix", "i", "j").agg(exact_sum("a").alias("s"))
    links = freeze(listed.where(F.col("s") != 0).select("matrix", F.col("j").alias("node"), F.col("i").alias("to")))
    nodes = freeze(links.select("matrix", F.explode(F.array("node", "to")).alias("node")).distinct())
    linking = small_side(links.groupBy("matrix", "node").agg(F.count(F.lit(1)).alias("out")))
    links = freeze(links.join(linking, ["matrix", "node"]).select("matrix", "node", "to", (F.lit(damping) / F.col("out")).alias("hand_on")))
    # Nodes that link to none hand nothing back, so they only count once, at the end.
    among = links.join(linking.select("matrix", F.col("node").alias("to")), ["matrix", "to"], "left_semi")
    # A node's row to itself carries its total over to the next step.
    steps = among.select("matrix", "node", "to", F.lit(0.0).alias("keep"), "hand_on").unionByName(linking.select(
        "matrix", "node", F.col("node").alias("to"), F.lit(1.0).alias("keep"), F.lit(0.0).alias("hand_on")))
    part = F.pmod(F.xxhash64("to"), F.lit(LINK_PARTS)).cast("int").alias("part")
    steps = freeze(steps).select("*", part)
    parts = F.explode(F.sequence(F.lit(0), F.lit(LINK_PARTS - 1))).alias("part")

    state = linking.select("matrix", "node", *[F.lit(x).alias(c) for c, x in (("total", 1.0), ("term", 1.0), ("before", 0.0), ("ahead", 0.0))])
    # The terms of n nodes add up to no more than n * d^k after k steps, once nothing is added ahead.
    enough = math.log(max(linking.count(), 1) / error) / -math.log(damping)
    last, jump = math.inf, True
    for _ in range(2 * math.ceil(enough / STEPS_PER_CHECK) + 1):
        for _ in range(STEPS_PER_CHECK):
            ahead = F.col("ahead") * F.col("term")
            passed = F.col("hand_on") * (F.col("term") + ahead) - F.col("keep") * ahead
            state = steps.join(state.select("*", parts), ["matrix", "node", "part"]).groupBy("matrix", F.col("to").alias("node")).agg(
                F.sum(F.col("keep") * (F.col("total") + ahead) + passed).alias("total"), F.sum(passed).alias("term"),
                F.sum(F.col("keep") * F.col("term")).alias("before"), F.lit(0.0).alias("ahead"))
        state = freeze(state)
        largest = state.agg(F.max(F.abs("term"))).first()[0]
        if largest is None or largest <= error:
            break
        # Where adding ahead does not bring the end nearer than plain steps would, it is left out from then on.
        jump, last = jump and largest < last * damping ** STEPS_PER_CHECK, largest
        if jump:
            ratio = F.least(F.greatest(F.coalesce(F.try_divide(F.sum(F.col("term") * F.col("before")), F.sum(F.col("before") * F.col("before"))), F.lit(0.0)), F.lit(0.0)), F.lit(damping))
            ratios = small_side(state.groupBy("matrix").agg((ratio / (1 - ratio)).alias("ahead")))
            state = state.drop("ahead").join(ratios, "matrix")
    else:
        raise NotConvergedError(f"ranks are only known to within {largest} of themselves")
    # One more step, along all links, gives every node its total.
    handed = links.select("*", part).join(state.select("matrix", "node", "total", parts), ["matrix", "node", "part"]).select(
        "matrix", F.col("to").alias("node"), (F.col("hand_on") * F.col("total")).alias("total"))
    totals = freeze(handed.unionByName(nodes.select("matrix", "node", F.lit(1.0).alias("total"))).groupBy("matrix", "node").agg(F.sum("total").alias("total")))
    sums = small_side(totals.groupBy("matrix").agg(F.sum("total").alias("__sum")))
    return totals.join(sums, "matrix").select("matrix", "node", (F.col("total") / F.col("__sum")).alias("rank"))
