"""Sparse matrix-vector products over coordinate tables.

A matrix is a table of cells (matrix, i, j, a) and a vector a table of entries (matrix, j, x);
several named matrices share the tables.  Missing cells and entries count as 0, NULL values are
ignored, and repeated cells or entries add (every cell pairs with every entry of its column).

Entries are first summed per (matrix, j), which makes the join many-to-one; the product is
then one equi-join on (matrix, j) and one aggregate with a partial step in every task.  The
vector side is broadcast when its size is proven small and shuffled otherwise; skewed columns are
left to adaptive execution's skew-join splitting.  Sums are BIGINT, so with ANSI mode an overflow
raises instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.session import freeze, small_side

# Row numbers that are generated together.
ROWS_PER_CHUNK = 1 << 16
# Cells of one matrix row that are sent together, and blocks of columns for each shuffle partition, when the
# products of columns are formed.
CELLS_PER_BLOCK, BLOCKS_PER_PARTITION = 4096, 4


def canonical_cells(cells: DataFrame) -> DataFrame:
    """One row per (matrix, i, j) with a non-null value: a = sum of its listings."""
    return cells.where(F.col("a").isNotNull()).groupBy("matrix", "i", "j").agg(F.sum("a").alias("a"))


def canonical_vector(vector: DataFrame) -> DataFrame:
    """One row per (matrix, j) with a non-null entry: x = sum of its listings."""
    return vector.where(F.col("x").isNotNull()).groupBy("matrix", "j").agg(F.sum("x").alias("x"))


def _vector_side(vector: DataFrame) -> DataFrame:
    return small_side(canonical_vector(vector))


def matvec(cells: DataFrame, vector: DataFrame) -> DataFrame:
    """(matrix, i, y) with y = sum over j of a[i, j] * x[j], for rows with at least one pair."""
    x = _vector_side(vector)
    joined = cells.where(F.col("a").isNotNull()).join(x, ["matrix", "j"])
    return joined.groupBy("matrix", "i").agg(F.sum(F.col("a") * F.col("x")).alias("y"))


def matvec_blocked(cells: DataFrame, vector: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
    """The same product from partial dot products per (row, column block), then per row.

    Columns of a matrix with n_cols columns fall into s = floor(sqrt(n_cols)) blocks by j mod s,
    so no single step holds a whole long row.  ``blocks`` may give (matrix, s) directly.
    """
    if blocks is None:
        shape = matrix_shape(cells, vector)
        blocks = shape.select(
            "matrix", F.greatest(F.floor(F.sqrt(F.col("n_cols").cast("double"))), F.lit(1)).cast("long").alias("s")
        )
    x = _vector_side(vector)
    joined = cells.where(F.col("a").isNotNull()).join(x, ["matrix", "j"]).join(small_side(blocks), "matrix")
    partial = joined.groupBy("matrix", "i", F.pmod(F.col("j"), F.col("s")).alias("blk")).agg(
        F.sum(F.col("a") * F.col("x")).alias("part")
    )
    return partial.groupBy("matrix", "i").agg(F.sum("part").alias("y"))


def matrix_shape(cells: DataFrame, vector: DataFrame) -> DataFrame:
    """(matrix, n_rows, n_cols): max i + 1 over cells (NULL without cells) and max j + 1 over
    cells and entries together.  NULL values and repeats count like any listing."""
    both = cells.select("matrix", "i", "j").unionByName(
        vector.select("matrix", F.lit(None).cast("long").alias("i"), "j")
    )
    return both.groupBy("matrix").agg(
        (F.max("i") + 1).alias("n_rows"), (F.max("j") + 1).alias("n_cols")
    )


def dense_rows(sizes: DataFrame) -> DataFrame:
    """(matrix, i) for every i in 0..n_rows-1 of every matrix in ``sizes`` (matrix, n_rows).

    Each matrix is cut into chunks of row numbers, which are spread over the tasks before the
    numbers are generated, so that no matrix is generated in one task.
    """
    parts = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = sizes.where(F.col("n_rows") > 0).select(
        "matrix", "n_rows", F.explode(F.expr(f"sequence(0L, (n_rows - 1) div {ROWS_PER_CHUNK})")).alias("__chunk")
    ).repartition(parts, "matrix", "__chunk")
    first = F.col("__chunk") * ROWS_PER_CHUNK
    last = F.least(F.col("n_rows"), first + ROWS_PER_CHUNK) - 1
    return chunks.select("matrix", F.explode(F.sequence(first, last)).alias("i"))


def densify(product: DataFrame, sizes: DataFrame) -> DataFrame:
    """Give ``product`` (matrix, i, y) a row for every i in 0..n_rows-1, with 0 where absent."""
    full = dense_rows(sizes)
    return full.join(product, ["matrix", "i"], "left").select(
        "matrix", "i", F.coalesce("y", F.lit(0).cast("long")).alias("y")
    )


def matvec_dense(cells: DataFrame, vector: DataFrame) -> DataFrame:
    """``matvec`` with one row per (matrix, i) for i in 0..n_rows-1 of every matrix with cells."""
    sizes = cells.groupBy("matrix").agg((F.max("i") + 1).alias("n_rows"))
    return densify(matvec(cells, vector), sizes)


def matvec_power(cells: DataFrame, vector: DataFrame, steps: int = 3) -> DataFrame:
    """y = A(...(Ax)) applied ``steps`` times, for square matrices only (n_rows = n_cols).

    Each step is a sparse product of the canonical cells with the previous result; the cells
    are checkpointed once and each intermediate vector is checkpointed, so a lost executor only
    recomputes the current step.  The result has a row for every i in 0..n-1.
    """
    shape = matrix_shape(cells, vector)
    square = shape.where(F.col("n_rows") == F.col("n_cols")).select("matrix", "n_rows")
    square = small_side(square)
    a = freeze(canonical_cells(cells).join(square.select("matrix"), "matrix"))
    y = canonical_vector(vector).join(square.select("matrix"), "matrix").select(
        "matrix", "j", F.col("x").alias("y")
    )
    for _ in range(steps):
        nxt = a.join(y, ["matrix", "j"]).groupBy("matrix", "i").agg(F.sum(F.col("a") * F.col("y")).alias("y"))
        y = freeze(nxt.select("matrix", F.col("i").alias("j"), "y"))
    product = y.select("matrix", F.col("j").alias("i"), "y")
    return densify(product, square)


def gram(cells: DataFrame) -> DataFrame:
    """The transpose of every matrix times the matrix: (matrix, j1, j2, g) with j1 <= j2 for every
    two columns that share a row, g = sum over i of a[i, j1] * a[i, j2].

    The first columns are dealt into blocks.  A row's cells are sent once to each block that it has cells of, and
    are paired and added up there: far less is moved than the pairs.  Cells of a long row go in several pieces.
    """
    a = freeze(canonical_cells(cells))
    long_rows = a.groupBy("matrix", "i").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > CELLS_PER_BLOCK)
    pieces = small_side(long_rows.select("matrix", "i", F.expr(f"__n div {CELLS_PER_BLOCK} + 1").alias("__pieces")))
    piece = F.pmod(F.xxhash64("j"), F.coalesce("__pieces", F.lit(1).cast("long"))).alias("__piece")
    listed = F.collect_list(F.struct("j", "a"))
    right = a.join(pieces, ["matrix", "i"], "left").groupBy("matrix", "i", piece).agg(listed.alias("__right"))
    blocks = BLOCKS_PER_PARTITION * int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = a.groupBy("matrix", "i", F.pmod(F.xxhash64("j"), F.lit(blocks)).alias("__block")).agg(listed.alias("__left"), F.min("j").alias("__least"))
    later = F.filter("__right", lambda cell: cell["j"] >= F.col("__least"))
    sent = left.join(right, ["matrix", "i"]).select("matrix", "__block", "__left", later.alias("__right")).where(F.size("__right") > 0)
    # As plain arrays of numbers, which take half the space.
    sent = sent.select("matrix", "__block", *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("__left", "__right") for c in ("j", "a")])
    pairs = sent.repartition("matrix", "__block")
    for side, names in (("__left", ("j1", "__a1")), ("__right", ("j2", "__a2"))):
        pairs = pairs.select("*", F.inline(F.arrays_zip(f"{side}_j", f"{side}_a")).alias(*names)).drop(f"{side}_j", f"{side}_a")
    sums = pairs.where(F.col("j1") <= F.col("j2")).groupBy("matrix", "__block", "j1", "j2").agg(F.sum(F.col("__a1") * F.col("__a2")).alias("g"))
    return sums.drop("__block")


def matrix_profile(cells: DataFrame, vector: DataFrame) -> DataFrame:
    """Per matrix: cell and entry counts that show repeats, zeros, NULLs and coverage."""
    per_cell = cells.groupBy("matrix", "i", "j").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("a").isNull()).alias("nn"),
        F.count_if(F.col("a") == 0).alias("nz"),
    )
    cell_stats = per_cell.groupBy("matrix").agg(
        F.sum("c").alias("n_cells"), F.sum("nn").alias("n_null"), F.sum("nz").alias("n_zero"),
        F.count(F.lit(1)).alias("n_distinct_cells"), F.count_if(F.col("c") > 1).alias("n_repeated_cells"),
        F.count_distinct("i").alias("n_rows_used"),
    )
    entries = vector.groupBy("matrix", "j").agg(F.count(F.lit(1)).alias("c"))
    entry_stats = entries.groupBy("matrix").agg(
        F.sum("c").alias("n_entries"), F.count(F.lit(1)).alias("n_distinct_entries")
    )
    cols = per_cell.select("matrix", "j").distinct()
    unmatched = cols.join(entries.select("matrix", "j"), ["matrix", "j"], "left_anti").groupBy("matrix").agg(
        F.count(F.lit(1)).alias("n_unmatched")
    )
    names = cells.select("matrix").unionByName(vector.select("matrix")).distinct()
    out = names.join(cell_stats, "matrix", "left").join(entry_stats, "matrix", "left").join(unmatched, "matrix", "left")
    counts = ["n_cells", "n_null", "n_zero", "n_distinct_cells", "n_repeated_cells", "n_rows_used",
              "n_entries", "n_distinct_entries", "n_unmatched"]
    return out.select("matrix", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
