"""DuckDB SQL fragments that state the line-validity rules of the landing queries.

They spell out, for DuckDB, the same rule as ``blockwise.functions.integers``: trim characters up
to U+0020, an optional sign and decimal digits of any script, a value that fits 64 bits.
"""

from __future__ import annotations

from blockwise.functions.integers import digit_translation

_SOURCE, _TARGET = digit_translation()
_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
_FORM = "'[+-]?[0-9]+'"


def trimmed(text: str) -> str:
    return f"regexp_replace({text}, {_TRIM}, '', 'g')"


def ascii_digits(t: str) -> str:
    """The text with every decimal digit mapped to its ASCII digit."""
    return f"translate({t}, '{_SOURCE}', '{_TARGET}')"


def parsed_value(a: str) -> str:
    """BIGINT value of a trimmed text already mapped by ``ascii_digits``; NULL when invalid."""
    digits = f"regexp_replace({a}, '^[+-]', '')"
    sig = f"(CASE WHEN ltrim({digits}, '0') = '' THEN '0' ELSE ltrim({digits}, '0') END)"
    sign = f"(CASE WHEN starts_with({a}, '-') THEN '-' ELSE '' END)"
    return (f"(CASE WHEN regexp_full_match({a}, {_FORM}) AND length({sig}) <= 19 "
            f"THEN TRY_CAST({sign} || {sig} AS BIGINT) END)")


def reason(a: str) -> str:
    """'blank', 'not_integer', 'out_of_range' or NULL for a trimmed, digit-mapped text."""
    return (f"(CASE WHEN {a} = '' THEN 'blank' WHEN NOT regexp_full_match({a}, {_FORM}) THEN 'not_integer' "
            f"WHEN {parsed_value(a)} IS NULL THEN 'out_of_range' END)")


# value_lines with trimmed text t, parsed value v and reason.
PARSED_VALUE_LINES = f"""
vl_t AS (SELECT *, {ascii_digits(trimmed("line"))} AS t FROM value_lines),
vl AS (SELECT path, line_no, line, landed_at, {parsed_value("t")} AS v, {reason("t")} AS reason FROM vl_t)"""

# Current copy of every path, each line once, parsed, with its dataset.
CURRENT_VALUE_LINES = f"""{PARSED_VALUE_LINES},
latest AS (SELECT path, max(landed_at) AS landed_at FROM value_lines GROUP BY path),
cur AS (
  SELECT DISTINCT ON (vl.path, vl.line_no) split_part(vl.path, '/', 3) AS dataset, vl.*
  FROM vl JOIN latest ON vl.path = latest.path AND vl.landed_at = latest.landed_at
)"""


def _field(k: int) -> str:
    return ascii_digits(trimmed(f"fields[{k}]"))


# triple_lines split into fields, with matrix, kind, i, j, val and reason.
PARSED_TRIPLE_LINES = f"""
tl_f AS (SELECT *, string_split(line, ' ') AS fields FROM triple_lines),
tl_t AS (SELECT *, {_field(1)} AS f1, {_field(2)} AS f2, {_field(3)} AS f3, len(fields) AS nf FROM tl_f),
tl_v AS (SELECT *, {parsed_value("f1")} AS pi, {parsed_value("f2")} AS pj, {parsed_value("f3")} AS pv FROM tl_t),
tl AS (
  SELECT path, line_no, line, split_part(path, '/', 3) AS matrix,
         CASE WHEN pi = -1 THEN 'vector' ELSE 'cell' END AS kind,
         CASE WHEN pi <> -1 THEN pi END AS i, pj AS j, pv AS val,
         CASE WHEN {trimmed("line")} = '' THEN 'blank'
              WHEN nf < 3 THEN 'too_few_fields'
              WHEN pi IS NULL OR pj IS NULL OR pv IS NULL THEN 'not_integer'
              WHEN pi < -1 THEN 'bad_row' END AS reason
  FROM tl_v
)"""
