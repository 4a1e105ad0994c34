"""Landed matrix files of ``i j value`` lines, stored as a table of lines.

Fields are the pieces of a line between single spaces.  A line is valid when it has at least
three fields, the first three are integers (characters up to U+0020 around a field are ignored;
an empty field is invalid) and i >= -1; later fields are ignored.  Lines with i = -1 are entries
``j value`` of the matrix's vector, the rest are cells.  The matrix is the third
'/'-separated segment of the path (``landing/matrices/<matrix>/...``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.functions.integers import BLANK, NOT_INTEGER, ascii_digits, evaluate_once, is_blank, parse_ascii
from blockwise.sources.values import dataset_of

TOO_FEW_FIELDS = "too_few_fields"
BAD_ROW = "bad_row"


def parse_triples(lines: DataFrame) -> DataFrame:
    """Add matrix, kind, i, j, val and reason (NULL when valid) to each line."""
    # Digits are mapped to ASCII once per line; spaces and edge characters are left alone,
    # so splitting and trimming the mapped line gives the same fields.
    fields = F.split(ascii_digits(F.col("line")), " ", -1)
    parsed = [parse_ascii(F.try_element_at(fields, F.lit(k))) for k in (1, 2, 3)]
    (i, ri), (j, rj), (val, rv) = parsed
    enough = F.size(fields) >= 3
    reason = (
        F.when(is_blank(F.col("line")), F.lit(BLANK))
        .when(~enough, F.lit(TOO_FEW_FIELDS))
        .when(ri.isNotNull() | rj.isNotNull() | rv.isNotNull(), F.lit(NOT_INTEGER))
        .when(i < -1, F.lit(BAD_ROW))
    )
    is_vector = i == -1
    return evaluate_once(lines, {
        "matrix": dataset_of(F.col("path")),
        "kind": F.when(is_vector, F.lit("vector")).otherwise(F.lit("cell")),
        "i": F.when(~is_vector, i),
        "j": j,
        "val": val,
        "reason": reason,
    })


def read_matrix_vector(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed matrix lines into typed rows and a quarantine.

    Returns ``(rows, quarantine)``: rows are (matrix, path, line_no, kind, i, j, val) for every
    valid line, repeats kept; the quarantine is (path, line_no, line, reason).
    """
    return read_matrix_vector_parsed(parse_triples(lines))


def read_matrix_vector_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``read_matrix_vector`` for lines already passed through ``parse_triples``."""
    rows = parsed.where(F.col("reason").isNull()).select("matrix", "path", "line_no", "kind", "i", "j", "val")
    quarantine = parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")
    return rows, quarantine


def split_cells_vector(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows to (cells (matrix, i, j, a), vector (matrix, j, x))."""
    cells = rows.where(F.col("kind") == "cell").select("matrix", "i", "j", F.col("val").alias("a"))
    vector = rows.where(F.col("kind") == "vector").select("matrix", "j", F.col("val").alias("x"))
    return cells, vector
