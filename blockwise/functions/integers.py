"""Validation and parsing of signed 64-bit integers written as text.

A text is an integer when, after trimming characters up to U+0020 (space, tab, CR and the other
control characters) at both ends, it is an optional ``+`` or ``-`` followed by one or more decimal
digits of any script (Unicode category Nd, so fullwidth digits count), leading zeros allowed,
and its value fits in a signed 64-bit integer.  No-break spaces, decimals, exponents, hex, words,
a lone sign and two numbers on one line are not integers.

Parsing is two steps of Spark built-ins, with no Python per row:

1. ``translate`` maps every non-ASCII decimal digit to its ASCII digit and leaves every other
   character alone, so validity is unchanged and the rest needs only ASCII rules;
2. one anchored regular expression captures the sign and the digits after leading zeros, and
   ``try_cast`` rejects values outside 64 bits.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "blank"
NOT_INTEGER = "not_integer"
OUT_OF_RANGE = "out_of_range"

# Optional edge characters up to U+0020, sign, leading zeros, significant digits (at least one).
# \z anchors at the very end: Java's $ would also match before a final line separator.
INTEGER_PARTS = r"^[\x00-\x20]*([+-]?)0*([0-9]+)[\x00-\x20]*\z"
# Nothing but edge characters.
BLANK_TEXT = r"^[\x00-\x20]*\z"
# The longest significant-digit string that can fit a signed 64-bit integer.
MAX_DIGITS = 19


@lru_cache(maxsize=1)
def digit_zeros() -> tuple[int, ...]:
    """Code points of every digit zero of category Nd except ASCII.

    Unicode encodes each script's decimal digits as ten consecutive code points starting at zero,
    so the zeros describe all digits.
    """
    return tuple(
        cp
        for cp in range(0x80, sys.maxunicode + 1)
        if unicodedata.category(chr(cp)) == "Nd" and unicodedata.decimal(chr(cp)) == 0
    )


@lru_cache(maxsize=1)
def digit_translation() -> tuple[str, str]:
    """``translate`` arguments mapping every non-ASCII decimal digit to its ASCII digit."""
    source = "".join(chr(z + d) for z in digit_zeros() for d in range(10))
    target = "0123456789" * len(digit_zeros())
    return source, target


def ascii_digits(text: Column) -> Column:
    """The text with every decimal digit replaced by its ASCII digit."""
    source, target = digit_translation()
    return F.translate(text, source, target)


def parse_ascii(text: Column) -> tuple[Column, Column]:
    """(value, reason) for a text whose digits are already ASCII (see ``ascii_digits``).

    ``value`` is the BIGINT or NULL; ``reason`` is NULL for a valid integer, else ``blank``,
    ``not_integer`` or ``out_of_range``.
    """
    sign = F.regexp_extract(text, INTEGER_PARTS, 1)
    digits = F.regexp_extract(text, INTEGER_PARTS, 2)
    signed = F.concat(F.when(sign == "-", F.lit("-")).otherwise(F.lit("")), digits)
    value = F.when((digits != "") & (F.length(digits) <= MAX_DIGITS), signed.try_cast("long"))
    reason = (
        F.when(text.rlike(BLANK_TEXT), F.lit(BLANK))
        .when(digits == "", F.lit(NOT_INTEGER))
        .when(value.isNull(), F.lit(OUT_OF_RANGE))
    )
    return value, reason


def parse_integer(text: Column) -> tuple[Column, Column]:
    """(value, reason) for a raw text; see ``parse_ascii``."""
    return parse_ascii(ascii_digits(text))


def is_blank(text: Column) -> Column:
    """True when the text holds nothing but characters up to U+0020."""
    return text.rlike(BLANK_TEXT)


def evaluate_once(df, fields: dict[str, Column]):
    """Add ``fields`` to ``df`` so that each is computed once per row.

    The fields are projected as one struct, with shared subexpressions computed once, and
    expanded by ``inline``.  A later filter on them stays above the generator; pushed into the
    projection instead, it would copy the whole parse into the filter without that sharing.
    """
    packed = df.select("*", F.struct(*[c.alias(n) for n, c in fields.items()]).alias("__parsed"))
    return packed.select(*[F.col(f"`{c}`") for c in df.columns], F.inline(F.array("__parsed")))
